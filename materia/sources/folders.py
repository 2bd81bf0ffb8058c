"""Read folders of files as the `landed_files` and `staged_files` input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from materia.operators.ordering import with_global_row_number
from materia.sources.tables import create_summary_df
from materia.storage import list_empty_files


def _read_files_with_ids(spark: SparkSession, root: str) -> DataFrame:
    """Read the files under `root` with `folder`, `file_name` and a `file_id` in arrival order.

    Spark's scan skips empty files, so they are listed separately. Only file metadata is sorted;
    contents are joined in afterwards.
    """
    scan_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    )
    empty_files_df = create_summary_df(
        spark, list_empty_files(spark, root), "path string, millis bigint"
    )
    listing_df = scan_df.select("path", "modificationTime").union(
        empty_files_df.select("path", F.timestamp_millis("millis"))
    )
    timestamped_df = listing_df.withColumn(
        "received_at", F.col("modificationTime").cast("timestamp_ntz")
    )
    numbered_df = with_global_row_number(
        timestamped_df, ["received_at", "path"], "file_id"
    )
    return numbered_df.join(scan_df.select("path", "content"), "path", "left").select(
        "file_id",
        F.element_at(F.split("path", "/"), -2).alias("folder"),
        F.substring_index("path", "/", -1).alias("file_name"),
        "received_at",
        F.coalesce("content", F.lit(b"")).alias("content"),
    )


def read_landing_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read the downloads in `root/approved` and `root/biologics`.

    `release_date` comes from the file name's month prefix, as in `2025-03_data.zip`, falling back to
    the month the file was received. The downloader adds that prefix, so it is stripped from
    `file_name`.
    """
    prefix = F.regexp_substr("file_name", F.lit(r"^\d{4}-\d\d(?=_)"))
    month = F.try_to_date(prefix, "yyyy-MM")
    file_name = F.when(month.isNull(), F.col("file_name")).otherwise(
        F.split("file_name", "_", 2)[1]
    )
    return _read_files_with_ids(spark, root).select(
        "file_id",
        "folder",
        file_name.alias("file_name"),
        F.coalesce(month, F.trunc("received_at", "month")).alias("release_date"),
        "received_at",
        "content",
    )


def read_staging_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read the table files staged at `root/<batch number>/<table name>.csv`.

    `file_id` is a hash of the batch folder and file name, so it is stable across reads.
    """
    files_df = _read_files_with_ids(spark, root).select(
        F.xxhash64("folder", "file_name").alias("file_id"),
        F.col("folder").try_cast("long").alias("batch_id"),
        F.regexp_substr("file_name", F.lit(r".+(?=\.csv\z)")).alias("table_name"),
        "received_at",
        "content",
    )
    return files_df.dropna(subset=["batch_id", "table_name"])
