"""Entry points that run the approved-drug jobs on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from materia.plans.approved import files, history, releases, star
from materia.sinks.files import report_rejected_rows
from materia.sources.delimited import filter_text_downloads
from materia.sources.rules import read_header_rules
from materia.sources.tables import read_table
from materia.workspace import new_run_folder

UPSERT_BATCHES = 3


def _read_text_downloads(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    return filter_text_downloads(read_table(spark, data_dir, "landed_files"), *kinds)


def ob_dim_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate product rows into one row per drug application."""
    return star.build_application_dimension(
        read_table(spark, data_dir, "drug_products")
    )


def ob_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every product row to the product dimension schema."""
    return star.build_product_dimension(read_table(spark, data_dir, "drug_products"))


def ob_dim_tecode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct therapeutic equivalence codes across all products."""
    return star.build_code_dimension(read_table(spark, data_dir, "drug_products"))


def ob_dim_product_te(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table between products and their past and present equivalence codes."""
    return star.build_product_code_bridge(read_table(spark, data_dir, "drug_products"))


def ob_fact_exclusivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct market exclusivity periods with parsed end dates."""
    return star.build_exclusivity_fact(
        read_table(spark, data_dir, "drug_exclusivities")
    )


def ob_fact_patent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct patent listings with parsed dates and Y/N flags."""
    return star.build_patent_fact(read_table(spark, data_dir, "drug_patents"))


def approved_drug_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each release archive's star schema tables and return its status and row counts."""
    return releases.ingest_releases(
        read_table(spark, data_dir, "landed_files"),
        read_header_rules(spark, data_dir),
        new_run_folder(spark, "approved_drug_ingest"),
    )


def products_file_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read standalone product files, reporting and skipping any that lack a required header."""
    text_files = _read_text_downloads(spark, data_dir, "products")
    output_dir = new_run_folder(spark, "products_file_read")
    report_rejected_rows(
        files.incomplete_product_files(text_files),
        output_dir,
        "incomplete_product_files",
    )
    return files.read_products(text_files)


def header_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each standalone file's header-to-column mapping, including collisions."""
    text_files = _read_text_downloads(spark, data_dir, *files.MATCHED_KINDS)
    return files.explain_headers(text_files, read_header_rules(spark, data_dir))


def patent_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the patent fact table from standalone patent files."""
    text_files = _read_text_downloads(spark, data_dir, "patent")
    return files.read_patents(text_files, read_header_rules(spark, data_dir))


def exclusivity_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the exclusivity fact table from standalone exclusivity files."""
    text_files = _read_text_downloads(spark, data_dir, "exclusivity")
    return files.read_exclusivities(text_files, read_header_rules(spark, data_dir))


def delimiter_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each application file's delimiter and count the lines that parse with it."""
    return files.describe_delimiters(
        _read_text_downloads(spark, data_dir, "application")
    )


def application_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the application dimension from application files."""
    text_files = _read_text_downloads(spark, data_dir, "application")
    return files.read_applications(text_files, read_header_rules(spark, data_dir))


def product_release_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert product rows into a stored table in arrival order and return the current products."""
    store = history.ProductStore(spark, new_run_folder(spark, "product_release_upsert"))
    products = read_table(spark, data_dir, "drug_products")
    for batch in history.split_by_arrival_time(products, UPSERT_BATCHES):
        store.apply(batch)
    return store.current.read()


def product_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each product's marketing status and application holder."""
    return history.build_status_history(read_table(spark, data_dir, "drug_products"))


def release_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products added, withdrawn, reinstated or transferred to a new holder per release."""
    return history.count_changes_per_release(
        read_table(spark, data_dir, "drug_products")
    )
