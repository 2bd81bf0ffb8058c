"""Small helpers for array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from materia.functions import ColumnOrName


def empty_if_null(values: ColumnOrName) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(values, F.array())


def occurrences(values: ColumnOrName, value: object) -> Column:
    """Count the occurrences of a non-null value in an array."""
    return F.array_size(values) - F.array_size(F.array_remove(values, value))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once regardless of how `func` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]
