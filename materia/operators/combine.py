"""Union and join helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from materia.operators.cells import evaluate_once


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: str | Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join a potentially skewed `df` to a `lookup_df` with few rows per join key.

    Adaptive query execution splits a skewed partition only when both sides come directly from a
    shuffle. A lookup table that was just grouped by the join key would skip its shuffle, leaving
    the hot key on a single task. Re-deriving the key forces a shuffle of the lookup table; Spark
    still broadcasts it if it is small enough.
    """
    join_keys = [join_keys] if isinstance(join_keys, str) else list(join_keys)
    return df.join(
        evaluate_once(lookup_df, **{name: F.col(name) for name in join_keys}),
        join_keys,
        how,
    )
