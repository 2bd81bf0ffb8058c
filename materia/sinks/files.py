"""Read and write tables stored as folders of CSV or Parquet files.

Each function takes a parent folder and a table name, and only accesses that table's folder.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from materia.operators.combine import lookup_join
from materia.sinks.named_files import publish_single_file_folders
from materia.storage import make_folder
from materia.workspace import (
    run_with_metrics,
    run_concurrently_by_key,
    stash,
    get_parallelism,
)

log = logging.getLogger(__name__)

# Standard CSV: header row, quotes escaped by doubling, ISO dates, nulls as empty fields, no trimming.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Maximum records per file. Multiline CSV is not splittable, so each file is read by a single task.
CSV_FILE_RECORDS = 1_000_000

# Partitions up to this size (before quoting) are written as one file that a task can hold in memory.
SMALL_PARTITION_BYTES = 1 << 20

# Overwrite the entire table and write a success marker, regardless of the cluster's defaults.
_REPLACE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def write_csv(
    df: DataFrame, folder: str, table: str, partition_by: str | None = None
) -> None:
    """Overwrite a CSV table."""
    writer = df.write.options(
        **CSV_OPTIONS, **_REPLACE_OPTIONS, maxRecordsPerFile=CSV_FILE_RECORDS
    )
    writer.save(f"{folder}/{table}", "csv", mode="overwrite", partitionBy=partition_by)


def write_csv_tables(tables: Mapping[str, DataFrame], folder: str) -> None:
    """Overwrite several CSV tables concurrently."""
    spark = next(iter(tables.values())).sparkSession
    run_concurrently_by_key(
        spark, lambda name: write_csv(tables[name], folder, name), tables
    )


def read_csv(
    spark: SparkSession, folder: str, table: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table written by `write_csv`. Without a schema, all columns are strings."""
    reader = spark.read.options(**CSV_OPTIONS, multiLine="true")
    return reader.csv(f"{folder}/{table}", schema=schema)


def _csv_line(*cells: Column | str) -> Column:
    return F.concat(
        F.to_csv(F.struct(*cells), CSV_OPTIONS), F.lit(CSV_OPTIONS["lineSep"])
    )


def _publish_small_partitions(
    df: DataFrame, partitions_df: DataFrame, path: str
) -> DataFrame:
    """Write each small partition as a single file and return the partition values written.

    Row order is preserved. A partition is skipped if its folder contains other files or its value
    might need escaping in a path.
    """
    (partition_col,) = partitions_df.columns
    data_columns = df.drop(partition_col).columns
    partition_value = F.col(partition_col).cast("string")
    partitions_df = partitions_df.filter(partition_value.rlike(r"^[\w-]+\z"))
    numbered_df = df.withColumn("_position", F.monotonically_increasing_id())
    line = F.struct(
        "_position", _csv_line(*[f"`{name}`" for name in data_columns]).alias("text")
    )
    lines_df = lookup_join(
        numbered_df, partitions_df, partition_col, "left_semi"
    ).select(partition_col, line.alias("line"))
    body = F.sort_array(F.collect_list("line"))["text"]
    csv_text = F.concat_ws("", _csv_line(*map(F.lit, data_columns)), body)
    files_df = (
        lines_df.unionByName(partitions_df, allowMissingColumns=True)
        .repartition(get_parallelism(df.sparkSession), partition_col)
        .groupBy(partition_col)
        .agg(csv_text.cast("binary").alias("content"))
        .withColumn(
            "relative_path",
            F.concat(
                F.lit(f"{partition_col}="), partition_value, F.lit("/part-00000.csv")
            ),
        )
    )
    return publish_single_file_folders(files_df, path).select(partition_col)


def _overwrite_partitions(
    df: DataFrame, sizes_df: DataFrame, partition_col: str, path: str
) -> None:
    """Replace each partition listed in `sizes_df` using Spark's dynamic partition overwrite."""
    options = {**CSV_OPTIONS, "partitionOverwriteMode": "dynamic"}
    num_tasks = get_parallelism(df.sparkSession)

    def filter_partitions(condition: Column) -> DataFrame:
        return lookup_join(
            df,
            sizes_df.filter(condition).select(partition_col),
            partition_col,
            "left_semi",
        )

    def write(output_df: DataFrame, header: bool) -> None:
        writer = output_df.write.options(
            **options, maxRecordsPerFile=CSV_FILE_RECORDS
        ).partitionBy(partition_col)
        writer.csv(path, mode="overwrite", header=header)

    write(
        filter_partitions(~F.col("is_small")).hint("rebalance", partition_col),
        header=True,
    )
    write(
        filter_partitions(F.col("is_small")).repartition(num_tasks, partition_col),
        header=True,
    )
    header_cells = [F.lit(name).alias(name) for name in df.drop(partition_col).columns]
    headers_df = sizes_df.filter(F.col("row_count") == 0).select(
        partition_col, *header_cells
    )
    write(headers_df.repartition(num_tasks, partition_col), header=False)


def replace_csv_partitions(
    df: DataFrame, partitions_df: DataFrame, folder: str, table: str
) -> DataFrame:
    """Overwrite only the `folder/table/<column>=<value>` partitions listed in `partitions_df`.

    `partitions_df` has one column of distinct values, which must include all those in `df`. Large
    partitions are written by multiple tasks, and empty ones get a header-only file. Returns each
    partition's `row_count`.

    The cost of small partitions depends on their count rather than their size, so they are spread
    across all tasks. On a mounted file system, tasks write them directly: without its native library,
    Hadoop forks a process for every folder, file and checksum that Spark's writer creates there.
    """
    (partition_col,) = partitions_df.columns
    spark, path = df.sparkSession, f"{folder}/{table}"
    df = stash(df, table)
    cells = [
        F.col(f"`{name}`").cast("string") for name in df.drop(partition_col).columns
    ]
    line_bytes = F.octet_length(F.concat_ws("", *cells)) + len(cells)
    nonempty_sizes_df = df.groupBy(partition_col).agg(
        F.count("*").alias("row_count"),
        (F.sum(line_bytes) <= SMALL_PARTITION_BYTES).alias("is_small"),
    )
    sizes_df = stash(
        partitions_df.join(nonempty_sizes_df, partition_col, "left").fillna(
            {"row_count": 0, "is_small": True}
        )
    )

    pending_df = sizes_df
    if make_folder(spark, path).startswith("file:"):
        published_df = _publish_small_partitions(
            df, sizes_df.filter("is_small").select(partition_col), path
        )
        pending_df = sizes_df.join(published_df, partition_col, "left_anti")
    if not pending_df.isEmpty():
        _overwrite_partitions(df, pending_df, partition_col, path)
    return sizes_df.drop("is_small")


def save(
    df: DataFrame, folder: str, table: str, partition_by: str | list[str] | None = None
) -> DataFrame:
    """Overwrite a Parquet table and read it back, enabling column and partition pruning downstream."""
    path = f"{folder}/{table}"
    writer = df.write.options(**_REPLACE_OPTIONS)
    writer.parquet(path, mode="overwrite", partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def report_rejected_rows(rejects_df: DataFrame, folder: str, table: str) -> DataFrame:
    """Save a job's rejected rows and log a warning if there are any."""
    saved_df, metrics = run_with_metrics(
        lambda df: save(df, folder, table), rejects_df, rows=F.count("*")
    )
    if metrics["rows"]:
        log.warning("%s: %d, listed in %s/%s", table, metrics["rows"], folder, table)
    return saved_df
