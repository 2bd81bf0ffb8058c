"""Build the four star schema tables from the wide biologics listing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from materia.functions.flags import flag_from_condition
from materia.functions.text import applicable
from materia.operators.cells import clean_cells, null_column, parse_dates
from materia.operators.combine import lookup_join
from materia.operators.ordering import top_n_per_key

PRODUCT_COLUMNS = (
    "bla_number",
    "proper_name",
    "proprietary_name",
    "applicant",
    "dosage_form",
    "route",
    "strength",
    "reference_product_name",
    "is_reference_product_flag",
    "bla_approval_date",
)

# Maps each exclusivity end date column in the listing to its exclusivity type.
EXCLUSIVITY_TYPES = {
    "exclusivity_expiration_date": "ExclusivityExpirationDate",
    "first_interchangeable_exclusivity_exp_date": "FirstInterchangeableExclusivityExpDate",
    "ref_product_exclusivity_exp_date": "RefProductExclusivityExpDate",
    "orphan_exclusivity_exp_date": "OrphanExclusivityExpDate",
}


def build_product_rows(
    listings: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Map listing rows to products, flagging those that cite no reference as reference products."""
    reference_name = F.col("ref_product_proprietary_name")
    products = clean_cells(listings).withColumns(
        {
            "route": F.col("route_of_administration"),
            "reference_product_name": reference_name,
            "is_reference_product_flag": flag_from_condition(
                applicable(reference_name).isNull()
            ),
            "bla_approval_date": F.col("approval_date"),
        }
    )
    return parse_dates(
        products.select(*extra_columns, *PRODUCT_COLUMNS), "bla_approval_date"
    )


def build_product_dimension(
    listings: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    return build_product_rows(listings, scope).distinct()


def build_biosimilar_dimension(
    listings: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return distinct products that cite a reference product, preferring brand to proper name."""
    reference_name = F.coalesce(
        applicable("ref_product_proprietary_name"),
        applicable("ref_product_proper_name"),
    )
    is_interchangeable = F.isnotnull("first_interchangeable_exclusivity_exp_date")
    products = clean_cells(listings).select(
        *scope,
        "bla_number",
        F.col("proprietary_name").alias("biosimilar_proprietary_name"),
        F.col("proper_name").alias("biosimilar_proper_name"),
        reference_name.alias("reference_product_name"),
        null_column("reference_bla_number"),
        flag_from_condition(is_interchangeable).alias("interchangeability_flag"),
        F.coalesce("date_of_first_licensure", "approval_date").alias("licensure_date"),
    )
    biosimilars = products.filter(F.isnotnull("reference_product_name"))
    return parse_dates(biosimilars, "licensure_date").distinct()


def build_exclusivity_fact(listings: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Unpivot populated exclusivity cells into rows. Free-text values get a null end date."""
    wide = clean_cells(listings).select(
        *scope,
        "bla_number",
        applicable("ref_product_proprietary_name").alias("reference_product_name"),
        F.create_map(
            *[
                part
                for column, kind in EXCLUSIVITY_TYPES.items()
                for part in (F.lit(kind), column)
            ]
        ).alias("ends"),
    )
    unpivoted = wide.select(
        "*", F.explode("ends").alias("exclusivity_type", "exclusivity_end_date")
    )
    populated = unpivoted.drop("ends").filter(
        applicable("exclusivity_end_date").isNotNull()
    )
    return (
        parse_dates(populated, "exclusivity_end_date")
        .distinct()
        .select("*", null_column("notes"))
    )


def build_application_dimension(
    listings: DataFrame, order: Sequence[str] = ("row_id",), scope: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate the listing to one row per licence, keeping the first by `order`.

    The date of first licensure falls back to the approval date only when the listing has no
    licensure dates at all, as in older layouts. Otherwise, missing dates stay null.
    """
    cleaned = clean_cells(listings)
    dates = parse_dates(
        cleaned.select(*scope, F.col("date_of_first_licensure").alias("day")), "day"
    )
    valid_dates = dates.filter(F.isnotnull("day"))
    applications = parse_dates(
        top_n_per_key(cleaned, [*scope, "bla_number"], order),
        "date_of_first_licensure",
        "approval_date",
    )
    if scope:
        applications = lookup_join(
            applications,
            valid_dates.groupBy(*scope).agg(F.min("day").alias("day")),
            scope,
        )
    has_licensure_dates = F.isnotnull("day") if scope else valid_dates.exists()
    original_date = F.when(
        has_licensure_dates, F.col("date_of_first_licensure")
    ).otherwise(F.col("approval_date"))
    return applications.select(
        *scope,
        "bla_number",
        "applicant",
        F.coalesce("licensure", "marketing_status").alias("status"),
        original_date.alias("original_licensure_date"),
        F.col("approval_date").alias("last_update_date"),
    )


def star_tables(
    listings: DataFrame, order: Sequence[str] = ("row_id",), scope: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Build the four tables independently per `scope` group, with the `scope` columns first."""
    return {
        "pb_dim_product": build_product_dimension(listings, scope),
        "pb_dim_biosimilar": build_biosimilar_dimension(listings, scope),
        "pb_fact_exclusivity": build_exclusivity_fact(listings, scope),
        "pb_dim_application": build_application_dimension(listings, order, scope),
    }
