"""Column expressions. All of them run in the JVM and accept a column or a column name."""

from collections.abc import Callable, Hashable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

Built = TypeVar("Built")


def expression(build: Callable[..., Built]) -> Callable[..., Built]:
    """Decorate an expression builder to also accept a column name, caching the result per name.

    Every step of an expression is a JVM call, so a parser takes about 100 ms to build.
    Expressions are immutable, and the same few are reused across jobs and batches.
    """

    @lru_cache(maxsize=256)
    def build_cached(sc: SparkContext, column_name: str, *options: Hashable) -> Built:
        return build(F.col(column_name), *options)

    @wraps(build)
    def wrapper(column: ColumnOrName, *options: Hashable) -> Built:
        if isinstance(column, str):
            return build_cached(SparkContext.getOrCreate(), column, *options)
        return build(column, *options)

    return wrapper
