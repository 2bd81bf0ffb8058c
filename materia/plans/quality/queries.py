"""Data quality reports for the raw row tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from materia.operators import profile
from materia.operators.cells import clean_cells
from materia.plans.quality import keys, values
from materia.sources.tables import read_table, read_tables
from materia.workspace import new_run_folder

ROW_TABLES = (
    "drug_products",
    "drug_patents",
    "drug_exclusivities",
    "biologic_listings",
)


def _read_row_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in ROW_TABLES}


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw string column: missing, padded, numeric and flag values, and maximum length."""
    return profile.profile_columns(_read_row_tables(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each raw string column's cardinality, to distinguish keys from categorical codes."""
    return profile.estimate_cardinality(_read_row_tables(spark, data_dir))


def unparsed_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report date and flag values that become null when cleaned, so none is lost silently."""
    return values.find_unparsed_values(_read_row_tables(spark, data_dir))


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate or incomplete product keys, and whether their rows conflict."""
    return keys.find_duplicate_product_keys(
        read_table(spark, data_dir, "drug_products")
    )


def orphan_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the percentage of patent and exclusivity keys that match no product, with examples."""
    products, patents, exclusivities = read_tables(
        spark, data_dir, "drug_products", "drug_patents", "drug_exclusivities"
    )
    fact_tables = {"ob_fact_patent": patents, "ob_fact_exclusivity": exclusivities}
    return keys.compute_orphan_rates(products, fact_tables)


def orphan_patent_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write patent rows as accepted or quarantined, and return the quarantined rows with reasons."""
    patents, products = read_tables(spark, data_dir, "drug_patents", "drug_products")
    out_dir = new_run_folder(spark, "orphan_patent_quarantine")
    quarantined = keys.quarantine_orphans(patents, products, out_dir)
    return clean_cells(
        quarantined, "appl_no", "product_no", "patent_no", "release_date", "reason"
    )
