"""Competition metrics for products of the same drug."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from materia.functions.drugs import is_generic, is_innovator, is_marketed, split_codes
from materia.functions.text import clean
from materia.operators.cells import evaluate_once, parse_dates
from materia.operators.overlap import count_overlapping
from materia.plans.approved.history import current_products
from materia.plans.approved.star import PRODUCT_KEY
from materia.plans.markets.protection import FORMULATION_KEY
from materia.workspace import checkpoint

MARKET_KEY = ["ingredient", "df_route"]

# Roles used to count applications and companies within a market.
_INNOVATOR, _GENERIC, _HOLDER = range(3)


def _get_uppercased_products(products: DataFrame, *columns: str) -> DataFrame:
    return current_products(products, *columns).withColumns(
        {column: F.upper(column) for column in columns}
    )


def _get_competitors(products: DataFrame) -> DataFrame:
    """Return each market's distinct applications and active generic holders, by `role` and `name`.

    Applications that are neither innovator nor generic get a null role, so their market stays in
    the result. Grouping by name distributes large markets across tasks to avoid skew.
    """
    role = F.when(is_innovator("appl_type"), _INNOVATOR).when(
        is_generic("appl_type"), _GENERIC
    )
    application = (role, "appl_no", "approval_date")
    holder = (F.lit(_HOLDER), "active_holder", F.lit(None))
    stacked = F.stack(F.lit(2), *application, *holder).alias(
        "role", "name", "approval_date"
    )
    return (
        products.select(*MARKET_KEY, stacked)
        .filter(F.isnotnull("name"))
        .groupBy(*MARKET_KEY, "role", "name")
        .agg(F.min("approval_date").alias("first_approval"))
    )


def summarize_markets(products: DataFrame) -> DataFrame:
    """Count competitors and days to first generic approval per ingredient and dosage form."""
    is_marketed_generic = is_generic(clean("appl_type")) & is_marketed(
        clean("marketing_type")
    )
    with_holders = products.withColumn(
        "active_holder", F.when(is_marketed_generic, F.col("applicant"))
    )
    current = _get_uppercased_products(
        with_holders, *MARKET_KEY, "appl_type", "active_holder", "approval_date"
    )
    parsed = parse_dates(
        current.dropna(subset=MARKET_KEY), "approval_date", approval_prefix=True
    )
    has_innovator_role = F.col("role") == _INNOVATOR
    has_generic_role = F.col("role") == _GENERIC

    def value_if(condition: Column, column: str) -> Column:
        return F.when(condition, F.col(column))

    return (
        _get_competitors(parsed)
        .groupBy(*MARKET_KEY)
        .agg(
            F.count_if(has_innovator_role).alias("innovator_applications"),
            F.count_if(has_generic_role).alias("generic_applications"),
            F.count_if(F.col("role") == _HOLDER).alias("active_generic_holders"),
            F.min(value_if(has_innovator_role, "first_approval")).alias(
                "first_innovator_approval"
            ),
            F.min(value_if(has_generic_role, "first_approval")).alias(
                "first_generic_approval"
            ),
        )
        .withColumn(
            "lag_days", F.datediff("first_generic_approval", "first_innovator_approval")
        )
    )


def substitutes(products: DataFrame) -> DataFrame:
    """Count the substitutes a pharmacist may dispense for each marketed, A-rated product.

    Substitutes are other marketed products of the same formulation that share at least one A-code.
    """
    # Ineligible rows still supersede older ones, so keep them but null their values before the shuffle.
    is_candidate = F.upper("te_code").contains("A") & is_marketed(
        clean("marketing_type")
    )
    columns = [*FORMULATION_KEY, "appl_type", "te_code"]
    masked = products.withColumn("may_count", is_candidate).withColumns(
        {column: F.when(F.col("may_count"), F.col(column)) for column in columns}
    )
    current = _get_uppercased_products(masked, *columns)
    a_codes = F.filter(split_codes("te_code"), lambda code: code.startswith("A"))
    rated = evaluate_once(
        current.dropna(subset=FORMULATION_KEY),
        codes=F.sort_array(F.array_distinct(a_codes)),
    )
    eligible = rated.filter(F.array_size("codes") > 0).select(
        *PRODUCT_KEY,
        *FORMULATION_KEY,
        "codes",
        is_generic("appl_type").alias("is_generic"),
    )
    count_conditions = {"equivalents": F.lit(True), "generics": F.col("is_generic")}
    return count_overlapping(
        checkpoint(eligible), FORMULATION_KEY, "codes", count_conditions
    ).select(
        *PRODUCT_KEY,
        F.array_join("codes", ",").alias("a_codes"),
        (F.col("equivalents") - 1).alias("substitutes"),
        (F.col("generics") - F.col("is_generic").cast("long")).alias(
            "generic_substitutes"
        ),
    )
