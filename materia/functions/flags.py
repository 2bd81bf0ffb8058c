"""Parsing of yes/no flags. All parsers expect trimmed strings and are case-insensitive."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from materia.functions import expression

# Accepted flag values. Anything else, including T and F, is not a valid flag.
TRUE_VALUES = ("Y", "YES", "TRUE", "1")
FALSE_VALUES = ("N", "NO", "FALSE", "0")


def _map_flag(text: Column, if_true: object, if_false: object) -> Column:
    flag = F.upper(text)
    return F.when(flag.isin(*TRUE_VALUES), if_true).when(
        flag.isin(*FALSE_VALUES), if_false
    )


@expression
def to_yes_no(text: Column) -> Column:
    """Normalise a flag to 'Y' or 'N', or null if unrecognised."""
    return _map_flag(text, "Y", "N")


@expression
def to_boolean(text: Column) -> Column:
    """Convert a flag to a boolean, or null if unrecognised."""
    return _map_flag(text, True, False)


@expression
def is_yes(text: Column) -> Column:
    """Check whether the value is one of `TRUE_VALUES`; never null."""
    return F.coalesce(F.upper(text).isin(*TRUE_VALUES), F.lit(False))


@expression
def is_flag(text: Column) -> Column:
    """Check whether the value is a valid flag; null for null input."""
    allowed = TRUE_VALUES + FALSE_VALUES
    return (F.octet_length(text) <= max(map(len, allowed))) & F.upper(text).isin(
        *allowed
    )


def flag_from_condition(condition: Column) -> Column:
    """Return 'Y' where `condition` is true, otherwise 'N'."""
    return F.when(condition, "Y").otherwise("N")
