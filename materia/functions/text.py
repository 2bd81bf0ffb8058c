"""String column helpers for trimming, null markers, splitting and joining."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from materia.functions import ColumnOrName, expression

# The characters with the Unicode White_Space property, as a string and as a regex.
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
WHITESPACE = ASCII_WHITESPACE + "".join(
    map(
        chr,
        (
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)
SPACE = r"\p{IsWhite_Space}"


@expression
def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    # Trim cost scales with the character set, so ASCII values (the common case) use a smaller one.
    # The sets are binary literals because their line breaks would otherwise garble explain output.
    set_index = F.when(F.length(text) == F.octet_length(text), 1).otherwise(2)
    trim_chars = F.elt(
        set_index, F.lit(ASCII_WHITESPACE.encode()), F.lit(WHITESPACE.encode())
    )
    return F.btrim(text, trim_chars.cast("string"))


def non_empty(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


@expression
def clean(text: Column) -> Column:
    """Trim the text, returning null if the result is empty."""
    return non_empty(strip(text))


@expression
def clean_each(cells: Column) -> Column:
    """Apply `clean` to each array element in two passes; in one, Spark would trim each twice."""
    return F.transform(F.transform(cells, strip), non_empty)


@expression
def applicable(text: Column) -> Column:
    """Convert 'N/A' (case-insensitive) to null. Expects trimmed input."""
    return F.when(F.upper(text) != "N/A", text)


@expression
def split_once(text: Column, separator: str) -> tuple[Column, Column]:
    """Split on the first `separator` and clean both parts; without a match, the second is null."""
    parts = F.split(text, separator, 2)
    return clean(F.get(parts, 0)), clean(F.get(parts, 1))


def serialize_cells(*cells: ColumnOrName) -> Column:
    """Serialise cleaned cells into a non-null string that uniquely identifies their values.

    A '~' in a cell is escaped as '~ '. Cells are trimmed, so no space ever follows a separator.
    """
    escaped = [F.replace(cell, F.lit("~"), F.lit("~ ")) for cell in cells]
    return F.array_join(F.array(*escaped), "~", null_replacement="")
