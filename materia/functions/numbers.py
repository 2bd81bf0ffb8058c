"""Validation of numeric strings: ASCII digits, with no exponent or thousands separators."""

from pyspark.sql import Column

from materia.functions import expression


def _is_number(text: Column, fraction_pattern: str) -> Column:
    # Signs and digits sort before the colon, which rules out most text without a regex.
    return (text < ":") & text.rlike(rf"^[+-]?[0-9]+({fraction_pattern})?\z")


@expression
def is_integer(text: Column) -> Column:
    """Check whether the text consists of digits with an optional sign."""
    return _is_number(text, "")


@expression
def is_whole_number(text: Column) -> Column:
    """Check whether the text is an integer, allowing an all-zero fractional part as in '12.0'."""
    return _is_number(text, r"\.0+")


@expression
def is_decimal(text: Column) -> Column:
    """Check whether the text is a number with an optional fractional part."""
    return _is_number(text, r"\.[0-9]+")
