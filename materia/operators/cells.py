"""Helpers for cleaning, converting and reshaping DataFrame columns."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from materia.functions.dates import drop_approval_prefix, parse_date
from materia.functions.flags import to_boolean
from materia.functions.text import clean


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns, preventing repeated evaluation of expensive expressions.

    Predicate pushdown inlines projected expressions into filters, so a parsed value is parsed
    again for every reference in a filter. A generator acts as a pushdown barrier, and the one used
    here yields exactly one row per input row.
    """
    replaced_cols = ", ".join(name for name in df.columns if name in columns)
    other_cols = F.expr(f"* EXCEPT ({replaced_cols})" if replaced_cols else "*")
    values = F.struct(*[value.alias(name) for name, value in columns.items()])
    return df.select(other_cols, F.inline(F.array(values)))


def text_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def clean_cells(df: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` (all by default), trim strings and replace blank strings with null."""
    selected_df = df.select(*columns) if columns else df
    return selected_df.withColumns(
        {name: clean(name) for name in text_columns(selected_df)}
    )


def parse_dates(
    df: DataFrame, *columns: str, approval_prefix: bool = False
) -> DataFrame:
    """Parse cleaned string columns as dates, optionally stripping an 'Approved prior to' prefix."""
    if approval_prefix:
        df = df.withColumns({name: drop_approval_prefix(name) for name in columns})
    parsed_df = evaluate_once(df, **{name: parse_date(name) for name in columns})
    return parsed_df.selectExpr(*df.columns)


def flags_to_booleans(df: DataFrame) -> DataFrame:
    """Convert every column with 'flag' in its name to boolean."""
    flag_cols = [name for name in df.columns if "flag" in name.lower()]
    return df.withColumns({name: to_boolean(name) for name in flag_cols})


def null_column(name: str, data_type: str = "string") -> Column:
    """Return a typed null placeholder for a column that the source does not provide."""
    return F.lit(None).cast(data_type).alias(name)


def conform_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select `columns` in order, adding any missing from `df` as null string columns."""
    existing_cols = set(df.columns)
    return df.selectExpr(
        *[
            name if name in existing_cols else f"string(NULL) AS {name}"
            for name in columns
        ]
    )


def array_to_columns(
    df: DataFrame,
    array_col: str,
    columns: Iterable[str],
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Select `passthrough_cols`, followed by the elements of `array_col` aliased as `columns`."""
    element_exprs = [
        f"{array_col}[{index}] AS `{name}`" for index, name in enumerate(columns)
    ]
    return df.selectExpr(*passthrough_cols, *element_exprs)
