"""Streaming readers for the input tables."""

import math

from pyspark.sql import DataFrame, SparkSession

from materia.sources.tables import SCHEMAS, read_table, table_path
from materia.storage import count_data_files
from materia.workspace import new_run_folder

BACKFILL_BATCHES = 3

# Limits the work lost when a query is interrupted, regardless of backlog size.
MAX_FILES_PER_BATCH = 10_000


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from `folder` using the input table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def backfill(
    spark: SparkSession,
    data_dir: str,
    table: str,
    *columns: str,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Replay a stored input table, or selected `columns`, in roughly `batches` or more micro-batches.

    The file source reads whole files, so a table with too few is first copied into smaller files.
    Otherwise the table is read in place.
    """
    folder = table_path(data_dir, table)
    columns = columns or ("*",)
    if count_data_files(spark, folder) < batches:
        source_df = read_table(spark, data_dir, table).select(*columns)
        folder = f"{new_run_folder(spark, 'backfill')}/{table}"
        rows_per_file = math.ceil(source_df.count() / batches)
        source_df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
    files_per_batch = min(
        math.ceil(count_data_files(spark, folder) / batches), MAX_FILES_PER_BATCH
    )
    return read_parquet_stream(spark, folder, table, files_per_batch).select(*columns)
