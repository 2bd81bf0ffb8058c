"""Profile every text column in a set of tables, scanning each table once."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from materia.functions.flags import is_flag
from materia.functions.numbers import is_integer
from materia.functions.text import clean
from materia.operators.cells import text_columns
from materia.operators.combine import union_all
from materia.sources.tables import create_summary_df

# HyperLogLog sketches with 2**14 registers: 16 KB each, and a standard error of 0.8%.
SKETCH_PRECISION = 14


def stack_columns(tables: Mapping[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Unpivot all text columns into (`column_id`, `raw`) rows.

    Also returns a lookup from `column_id` to `table_name` and `column_name`. Applying one
    expression to the unpivoted values keeps the query plan small regardless of table width.
    """
    columns, unpivoted_dfs = [], []
    for table_name, table in tables.items():
        text_cols = text_columns(table)
        unpivoted = table.select(
            F.posexplode(F.array(*text_cols)).alias("column_id", "raw")
        )
        unpivoted_dfs.append(
            unpivoted.withColumn("column_id", F.col("column_id") + len(columns))
        )
        columns += [(table_name, name) for name in text_cols]
    values = union_all(unpivoted_dfs)
    lookup_rows = [(column_id, *column) for column_id, column in enumerate(columns)]
    schema = "column_id int, table_name string, column_name string"
    return values, create_summary_df(values.sparkSession, lookup_rows, schema)


def _aggregate_per_column(
    tables: Mapping[str, DataFrame], *aggregates: Column
) -> DataFrame:
    """Aggregate each text column's `raw` and cleaned `value`; empty tables yield nulls."""
    values, column_lookup = stack_columns(tables)
    stats = (
        values.withColumn("value", clean("raw")).groupBy("column_id").agg(*aggregates)
    )
    return column_lookup.join(stats, "column_id", "left").drop("column_id")


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count missing, padded, integer and flag values per column, and find the maximum length."""
    value = F.col("value")
    return _aggregate_per_column(
        tables,
        F.count("*").alias("row_count"),
        F.count_if(value.isNull()).alias("missing"),
        F.count_if(value != F.col("raw")).alias("padded"),
        F.max(F.length(value)).alias("max_length"),
        F.count_if(is_integer("value")).alias("integers"),
        F.count_if(is_flag("value")).alias("flags"),
    ).fillna(0, ["row_count", "missing", "padded", "integers", "flags"])


def estimate_cardinality(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the exact non-missing count and the approximate distinct count for each column."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("value", SKETCH_PRECISION))
    return _aggregate_per_column(
        tables,
        F.count("value").alias("filled"),
        F.least(estimate, F.count("value")).alias("distinct_estimate"),
    ).fillna(0)
