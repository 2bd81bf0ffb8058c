"""Patent and exclusivity end dates per product, and the reports derived from them."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from materia.functions.drugs import is_generic, is_innovator, is_marketed
from materia.functions.flags import is_yes
from materia.functions.names import name_key
from materia.operators.cells import clean_cells, evaluate_once, parse_dates
from materia.operators.combine import lookup_join
from materia.plans.approved.history import current_products, filter_keyed_rows
from materia.plans.approved.star import PRODUCT_KEY

# Default reference date for the forward-looking reports.
DEFAULT_AS_OF = date(2026, 1, 1)

# Products that match on these columns have the same formulation.
FORMULATION_KEY = ["ingredient", "df_route", "strength"]


def with_protection(
    products: DataFrame, patents: DataFrame, exclusivities: DataFrame
) -> DataFrame:
    """Add the last patent expiry, last exclusivity end and `protected_until` to distinct products.

    Patents with a delisting request are excluded. Both fact tables are aggregated to one row per
    product before the join.
    """
    expiry_col = "patent_expire_date_text"
    end_col = "exclusivity_date"
    listings = clean_cells(
        patents, *PRODUCT_KEY, "patent_no", expiry_col, "delist_flag"
    )
    is_eligible = F.isnotnull("patent_no") & ~is_yes("delist_flag")
    listings = listings.withColumn(expiry_col, F.when(is_eligible, F.col(expiry_col)))
    patent_summary = (
        parse_dates(listings, expiry_col, approval_prefix=True)
        .filter(F.isnotnull(expiry_col))
        .groupBy(*PRODUCT_KEY)
        .agg(
            F.count_distinct("patent_no").alias("patents"),
            F.max(expiry_col).alias("last_patent_expiry"),
        )
    )
    exclusivity_summary = (
        parse_dates(
            clean_cells(exclusivities, *PRODUCT_KEY, end_col),
            end_col,
            approval_prefix=True,
        )
        .groupBy(*PRODUCT_KEY)
        .agg(F.max(end_col).alias("last_exclusivity_end"))
    )
    return (
        products.join(patent_summary, PRODUCT_KEY, "left")
        .join(exclusivity_summary, PRODUCT_KEY, "left")
        .fillna(0, ["patents"])
        .withColumn(
            "protected_until", F.greatest("last_patent_expiry", "last_exclusivity_end")
        )
    )


def compute_protection_end_dates(
    products: DataFrame, patents: DataFrame, exclusivities: DataFrame
) -> DataFrame:
    """Apply `with_protection` to every product and add `driver`, the protection type that ends last."""
    product_keys = filter_keyed_rows(products.select(*PRODUCT_KEY)).distinct()
    protection_type = (
        F.when(F.isnull("protected_until"), "none")
        .when(F.col("protected_until") == F.col("last_patent_expiry"), "patent")
        .otherwise("exclusivity")
    )
    return with_protection(product_keys, patents, exclusivities).withColumn(
        "driver", protection_type
    )


def _is_marketed_innovator() -> Column:
    return is_innovator("appl_type") & is_marketed("marketing_type")


def build_cliff_calendar(
    products: DataFrame,
    patents: DataFrame,
    exclusivities: DataFrame,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Count marketed innovator products losing protection on or after `as_of`, by applicant and year."""
    current = current_products(
        products, "appl_type", "marketing_type", "applicant_full_name"
    )
    protected = with_protection(
        current.filter(_is_marketed_innovator()), patents, exclusivities
    )
    upcoming_expiries = evaluate_once(
        protected.filter(F.col("protected_until") >= as_of),
        applicant_key=name_key("applicant_full_name"),
    )
    yearly_counts = (
        upcoming_expiries.filter(F.isnotnull("applicant_key"))
        .groupBy("applicant_key", F.year("protected_until").alias("expiry_year"))
        .agg(
            F.count("*").alias("products"),
            F.count_distinct("appl_no").alias("applications"),
        )
    )
    applicant_window = Window.partitionBy("applicant_key")
    running_total = F.sum("products").over(applicant_window.orderBy("expiry_year"))
    return yearly_counts.withColumn(
        "cumulative_share", running_total / F.sum("products").over(applicant_window)
    )


def find_unprotected_without_generic(
    products: DataFrame,
    patents: DataFrame,
    exclusivities: DataFrame,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return marketed innovator products with no protection on `as_of` and no generic equivalent."""
    current = current_products(
        products, "trade_name", "appl_type", "marketing_type", *FORMULATION_KEY
    )
    current = current.withColumns({name: F.upper(name) for name in FORMULATION_KEY})
    innovators = current.filter(_is_marketed_innovator()).dropna(subset=FORMULATION_KEY)
    generic_formulations = (
        current.filter(is_generic("appl_type")).select(*FORMULATION_KEY).distinct()
    )
    protected_until = F.col("protected_until")
    unprotected = with_protection(innovators, patents, exclusivities).filter(
        protected_until.isNull() | (protected_until < as_of)
    )
    return lookup_join(
        unprotected, generic_formulations, FORMULATION_KEY, "left_anti"
    ).select(*PRODUCT_KEY, "trade_name", *FORMULATION_KEY, protected_until)
