"""Entry points for the biologics jobs, each reading from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from materia.plans.biologics import biosimilars, star, workbooks
from materia.sources import listings
from materia.sources.rules import read_header_rules
from materia.sources.tables import RAW_LISTING_COLUMNS, read_table
from materia.workspace import new_run_folder


def _read_landed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = read_header_rules(spark, data_dir)["biologics"]
    return listings.read_listings(read_table(spark, data_dir, "landed_files"), rules)


def pb_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct biologic products, with reference products flagged."""
    return star.build_product_dimension(
        read_table(spark, data_dir, "biologic_listings")
    )


def pb_dim_biosimilar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return biosimilars with their reference product, interchangeability and licensure date."""
    return star.build_biosimilar_dimension(
        read_table(spark, data_dir, "biologic_listings")
    )


def pb_fact_exclusivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the listing's exclusivity columns into one row per period, with its type."""
    return star.build_exclusivity_fact(read_table(spark, data_dir, "biologic_listings"))


def pb_dim_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per biologics licence, with its applicant, status and dates."""
    return star.build_application_dimension(
        read_table(spark, data_dir, "biologic_listings")
    )


def biologics_folder_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each file in the biologics folder as usable, or give the reason it is skipped."""
    classified = listings.classify_biologics_files(
        read_table(spark, data_dir, "landed_files")
    )
    size = F.length("content").cast("long")
    return classified.select(
        "file_id", "file_name", size.alias("size_bytes"), "verdict"
    )


def preamble_csv_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every data cell of the standalone biologics CSVs, using each file's own header."""
    files = listings.filter_standalone_csv_files(
        read_table(spark, data_dir, "landed_files")
    )
    return listings.explode_table_cells(listings.with_records(files), keep=["file_id"])


def ragged_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dropped, repaired and intact records in each standalone biologics CSV."""
    files = listings.filter_standalone_csv_files(
        read_table(spark, data_dir, "landed_files")
    )
    return listings.count_record_statuses(
        listings.with_records(files), keep=["file_id"]
    )


def workbook_sheet_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell of the landed workbooks as text, with its file and sheet."""
    out_dir = new_run_folder(spark, "workbook_sheet_read")
    return workbooks.extract_workbook_cells(
        read_table(spark, data_dir, "landed_workbooks"), out_dir
    )


def workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four biologics tables from the landed workbooks and return per-sheet counts."""
    return workbooks.ingest_workbooks(
        read_table(spark, data_dir, "landed_workbooks"),
        read_header_rules(spark, data_dir)["biologics"],
        new_run_folder(spark, "workbook_ingest"),
    )


def biosimilar_reference_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each biosimilar's reference product name to a licence number."""
    return biosimilars.resolve_reference_links(
        read_table(spark, data_dir, "biologic_listings")
    )


def biosimilar_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the biosimilar count and time to first biosimilar approval per reference licence."""
    return biosimilars.summarize_competition(
        read_table(spark, data_dir, "biologic_listings")
    )
