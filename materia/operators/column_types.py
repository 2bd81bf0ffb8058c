"""Infer a database type for a string column from its name and all of its values."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from materia.functions import expression
from materia.functions.dates import parse_date
from materia.functions.flags import is_flag, to_boolean
from materia.functions.numbers import is_decimal, is_integer, is_whole_number

# VARCHAR widths for concept ids, pack codes and other codes, and size tiers for all other text.
CONCEPT_ID_WIDTH = 20
PACK_CODE_WIDTH = 11
CODE_WIDTH = 50
TEXT_WIDTHS = (50, 200, 500)

# Numeric formats from narrowest to widest; each is a superset of the previous ones.
_INTEGER, _WHOLE_NUMBER, _DECIMAL, _NO_NUMBER = range(4)


@dataclass(frozen=True)
class Text:
    """A string of at most `width` code points, or unbounded if `width` is None."""

    width: int | None = None

    @property
    def sql(self) -> str:
        return "STRING" if self.width is None else f"VARCHAR({self.width})"

    def convert(self, value: Column) -> Column:
        return (
            value
            if self.width is None
            else F.when(F.length(value) <= self.width, value)
        )


@dataclass(frozen=True)
class Decimal:
    """A decimal in plain notation, rounded half away from zero to `scale` places."""

    precision: int
    scale: int

    @property
    def sql(self) -> str:
        return f"DECIMAL({self.precision},{self.scale})"

    def convert(self, value: Column) -> Column:
        return F.when(is_decimal(value), value.try_cast(self.sql))


class Integer:
    """A 64-bit integer. Also accepts formats such as '007' and '12.0'."""

    sql = "BIGINT"

    def convert(self, value: Column) -> Column:
        integer_part = F.substring_index(value, ".", 1)
        return F.when(is_whole_number(value), integer_part.try_cast(self.sql))


class Number:
    """A decimal of any length, cast to the nearest double. Loads also store the original string."""

    sql = "DOUBLE"

    def convert(self, value: Column) -> Column:
        return value.try_cast(self.sql)


class Bit:
    """An integer flag that accepts only '0' or '1'."""

    sql = "INT"

    def convert(self, value: Column) -> Column:
        return F.when(value == "0", 0).when(value == "1", 1)


class Boolean:
    sql = "BOOLEAN"

    def convert(self, value: Column) -> Column:
        return to_boolean(value)


class Date:
    sql = "DATE"

    def convert(self, value: Column) -> Column:
        return parse_date(value)


# Each type exposes its Spark type as `sql` and a `convert` that returns null for invalid values.
ColumnType = Text | Decimal | Integer | Number | Bit | Boolean | Date

# Maps each inferred type name to the column type that validates and converts its values.
INFERRED_TYPES: dict[str, ColumnType] = {
    "BOOLEAN": Boolean(),
    "DATE": Date(),
    "INTEGER": Integer(),
    "NUMERIC": Number(),
    "TEXT": Text(),
    **{
        Text(width).sql: Text(width)
        for width in (CONCEPT_ID_WIDTH, PACK_CODE_WIDTH, CODE_WIDTH, *TEXT_WIDTHS)
    },
}


@expression
def _narrowest_numeric_type(value: Column) -> Column:
    return (
        F.when(is_integer(value), _INTEGER)
        .when(~is_decimal(value), _NO_NUMBER)
        .when(is_whole_number(value), _WHOLE_NUMBER)
        .when(value.isNotNull(), _DECIMAL)
    )


def infer_types(cells_df: DataFrame) -> DataFrame:
    """Return the `inferred_type` for each `table_name` and `column_name` in long-format cells.

    The result also includes `filled` (non-null count), `max_length` and the lowest `column_no`.
    """
    value = F.col("cell_value")
    classified_df = cells_df.withColumn("number", _narrowest_numeric_type("cell_value"))
    stats_df = classified_df.groupBy("table_name", "column_name").agg(
        F.min("column_no").alias("column_no"),
        F.count(value).alias("filled"),
        F.max(F.length(value)).alias("max_length"),
        F.max("number").alias("widest"),
        F.bool_and(is_flag("cell_value")).alias("all_flags"),
    )
    widest_type = F.col("widest")
    name = F.lower("column_name")
    inferred_type = (
        F.when(name.contains("cui"), Text(CONCEPT_ID_WIDTH).sql)
        .when(name == "ndc11", Text(PACK_CODE_WIDTH).sql)
        .when(name.contains("flag"), "BOOLEAN")
        .when(name.contains("date"), "DATE")
        .when(F.col("filled") == 0, "TEXT")
        .when(widest_type == _INTEGER, "INTEGER")
        .when(name.contains("code"), Text(CODE_WIDTH).sql)
        .when(widest_type == _WHOLE_NUMBER, "INTEGER")
        .when(widest_type == _DECIMAL, "NUMERIC")
        .when(F.col("all_flags"), "BOOLEAN")
    )
    for width in TEXT_WIDTHS:
        inferred_type = inferred_type.when(
            F.col("max_length") <= width, Text(width).sql
        )
    inferred_df = stats_df.withColumn("inferred_type", inferred_type.otherwise("TEXT"))
    return inferred_df.drop("widest", "all_flags")


def is_convertible(value: Column, inferred_type: Column) -> Column:
    """Check whether `value` is non-null and can be converted to the row's `inferred_type`."""
    return F.coalesce(
        *[
            F.when(inferred_type == name, column_type.convert(value).isNotNull())
            for name, column_type in INFERRED_TYPES.items()
        ]
    )
