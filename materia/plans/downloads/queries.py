"""Jobs that inspect the landed files in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from materia.plans.downloads import fallback, inspection
from materia.sinks.files import save
from materia.sources.delimited import filter_text_downloads
from materia.sources.tables import read_table
from materia.workspace import new_run_folder


def raw_download_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag text and CSV downloads that are actually images, PDFs, archives or error pages."""
    return inspection.scan_downloads(read_table(spark, data_dir, "landed_files"))


def repeated_download_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate downloads. Duplicates across releases mean a source served stale data."""
    return inspection.find_duplicate_downloads(
        read_table(spark, data_dir, "landed_files")
    )


def archive_member_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all landed archives into a members table and return it without `content`."""
    members = inspection.extract_archive_members(
        read_table(spark, data_dir, "landed_files")
    )
    return save(
        members, new_run_folder(spark, "archive_member_extract"), "members"
    ).drop("content")


def disguised_archive_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each text download's extraction outcome, unpacking any that are actually archives."""
    landed = read_table(spark, data_dir, "landed_files")
    return inspection.extract_text_downloads(landed).drop("content")


def text_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered, non-blank lines of all text downloads, regardless of encoding."""
    return inspection.explode_numbered_lines(
        filter_text_downloads(read_table(spark, data_dir, "landed_files"))
    )


def file_line_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first three lines of each text download."""
    return inspection.preview_files(
        filter_text_downloads(read_table(spark, data_dir, "landed_files"))
    )


def download_fallback_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one valid biologics download per month, falling back to earlier months if needed."""
    out_dir = new_run_folder(spark, "download_fallback_choice")
    return fallback.publish_selected_downloads(
        read_table(spark, data_dir, "landed_files"), out_dir
    )
