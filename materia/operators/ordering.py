"""Order-dependent operators. Spark rows are unordered, so each takes explicit sort columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from materia.functions import ColumnOrName
from materia.functions.json_text import nested_literal
from materia.workspace import checkpoint

# `monotonically_increasing_id` stores a row's offset within its partition in the low 33 bits.
_ROW_OFFSET_BITS = 33


def first_non_null(value_col: str, order_by: ColumnOrName) -> Column:
    """Return an aggregate expression for the first non-null `value_col`, sorted by `order_by`."""
    order_by = F.col(order_by) if isinstance(order_by, str) else order_by
    return F.min_by(value_col, F.when(F.isnotnull(value_col), order_by))


def top_n_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    count: int = 1,
) -> DataFrame:
    """Return the first `count` rows per key, ranked by `order_by`. Null keys form one group.

    Spark also applies the limit before the shuffle, so a hot key shuffles at most `count` rows per
    input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number)
        .filter(F.col("_place") <= count)
        .drop("_place")
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Add a 1-based global row number without moving all rows to a single partition.

    `order_by` must break all ties. Rows are range-partitioned and sorted in parallel. A row's
    number is its position within its partition plus the row counts of all preceding partitions.
    Only those counts, one per partition, are collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = checkpoint(
        sorted_df.withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_id", _ROW_OFFSET_BITS).cast("int")
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    partition_starts = [1]
    for index in range(max(partition_sizes, default=0)):
        partition_starts.append(partition_starts[-1] + partition_sizes.get(index, 0))
    row_offset = F.col("_id").bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)
    partition_start = F.get(
        nested_literal(partition_starts, "array<bigint>"), partition_id
    )
    return indexed_df.withColumn(name, partition_start + row_offset).drop("_id")
