"""The six tables of the approved-drug star schema.

`scope` lists extra grouping columns, such as a release's `file_id`. They come first in each table,
and each group is built independently, so one query plan can process many releases.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from materia.functions.drugs import first_code, is_marketed, split_codes
from materia.functions.flags import to_yes_no
from materia.functions.text import split_once
from materia.operators.cells import (
    clean_cells,
    conform_columns,
    null_column,
    parse_dates,
)
from materia.operators.ordering import first_non_null

PRODUCT_KEY = ["appl_no", "product_no"]

APPLICATION_COLUMNS = (
    "appl_no",
    "appl_type",
    "applicant_name",
    "appl_status",
    "first_approval_date",
    "last_update_date",
)
EXCLUSIVITY_COLUMNS = (
    *PRODUCT_KEY,
    "exclusivity_code",
    "exclusivity_end_date",
    "notes",
    "file_date",
)
PATENT_COLUMNS = (
    *PRODUCT_KEY,
    "patent_no",
    "patent_expiration",
    "drug_substance_flag",
    "drug_product_flag",
    "patent_use_code",
    "delist_requested",
    "pediatric_extension",
    "file_date",
)
PATENT_FLAGS = (
    "drug_substance_flag",
    "drug_product_flag",
    "delist_requested",
    "pediatric_extension",
)

# Product columns required by `aggregate_applications`.
ROLLUP_INPUTS = (
    "row_id",
    "appl_no",
    "appl_type",
    "applicant_full_name",
    "marketing_type",
    "approval_date",
)

# Maps raw table column names to their fact table names.
FACT_COLUMN_RENAMES = {
    "exclusivity_date": "exclusivity_end_date",
    "patent_expire_date_text": "patent_expiration",
    "delist_flag": "delist_requested",
    "submission_date": "file_date",
}


def aggregate_applications(
    products: DataFrame, *extra_aggs: Column, scope: Sequence[str] = ()
) -> DataFrame:
    """Aggregate to one row per application, including any `extra_aggs`. Supports streaming input.

    Type and holder each take the first non-null value by `row_id`. An application is active if
    any of its products is marketed.
    """
    keyed_rows = clean_cells(products).filter(F.isnotnull("appl_no"))
    status = F.when(F.bool_or(is_marketed("marketing_type")), "Active").otherwise(
        "Discontinued"
    )
    return (
        parse_dates(keyed_rows, "approval_date", approval_prefix=True)
        .groupBy(*scope, "appl_no")
        .agg(
            first_non_null("appl_type", "row_id").alias("appl_type"),
            first_non_null("applicant_full_name", "row_id").alias("applicant_name"),
            status.alias("appl_status"),
            F.min("approval_date").alias("first_approval_date"),
            *extra_aggs,
        )
    )


def build_application_dimension(
    products: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    applications = aggregate_applications(products, scope=scope)
    return applications.select("*", null_column("last_update_date", "date"))


def build_product_dimension(
    products: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return every product row with form and route split, Y/N flags and its first equivalence code."""
    dosage_form, route = split_once("df_route", ";")
    return clean_cells(products).select(
        *scope,
        *PRODUCT_KEY,
        "trade_name",
        F.col("ingredient").alias("active_ingredient"),
        "strength",
        dosage_form.alias("dosage_form"),
        route.alias("route"),
        to_yes_no("rld").alias("reference_listed_drug_flag"),
        to_yes_no("rs").alias("reference_standard_flag"),
        F.col("marketing_type").alias("marketing_status"),
        first_code("te_code").alias("te_code"),
        null_column("rxcui_ingredient"),
        null_column("rxcui_product"),
        null_column("last_update_date", "date"),
    )


def build_code_dimension(products: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the distinct therapeutic equivalence codes."""
    codes = products.select(*scope, F.explode(split_codes("te_code")).alias("te_code"))
    return codes.distinct().select("*", null_column("te_description"))


def build_product_code_bridge(
    products: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Build the bridge table between products and their past and present equivalence codes."""
    keyed_rows = clean_cells(products, *scope, *PRODUCT_KEY, "te_code").dropna(
        subset=PRODUCT_KEY
    )
    return keyed_rows.withColumn(
        "te_code", F.explode(split_codes("te_code"))
    ).distinct()


def _normalize_fact_rows(
    raw_df: DataFrame, columns: Sequence[str], *date_cols: str
) -> DataFrame:
    conformed = conform_columns(raw_df.withColumnsRenamed(FACT_COLUMN_RENAMES), columns)
    return parse_dates(clean_cells(conformed), *date_cols, approval_prefix=True)


def normalize_patent_rows(patents: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Conform patent rows to the fact schema with parsed dates and Y/N flags, keeping duplicates."""
    normalized = _normalize_fact_rows(
        patents, [*scope, *PATENT_COLUMNS], "patent_expiration", "file_date"
    )
    return normalized.withColumns({name: to_yes_no(name) for name in PATENT_FLAGS})


def build_patent_fact(patents: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Deduplicate patent listings after parsing, so different formats of a date yield one row."""
    return normalize_patent_rows(patents, scope).distinct()


def build_exclusivity_fact(
    exclusivities: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return distinct market exclusivity periods."""
    columns = [*scope, *EXCLUSIVITY_COLUMNS]
    return _normalize_fact_rows(
        exclusivities, columns, "exclusivity_end_date", "file_date"
    ).distinct()


def build_dimensions(
    products: DataFrame, scope: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Build the four tables derived from product rows."""
    return {
        "ob_dim_application": build_application_dimension(products, scope),
        "ob_dim_product": build_product_dimension(products, scope),
        "ob_dim_tecode": build_code_dimension(products, scope),
        "ob_dim_product_te": build_product_code_bridge(products, scope),
    }


def star_tables(
    products: DataFrame, patents: DataFrame, exclusivities: DataFrame
) -> dict[str, DataFrame]:
    return {
        "ob_fact_patent": build_patent_fact(patents),
        "ob_fact_exclusivity": build_exclusivity_fact(exclusivities),
        **build_dimensions(products),
    }
