"""Detect date and flag values that fail to parse and would be lost during cleaning."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from materia.functions.dates import drop_approval_prefix, parse_date
from materia.functions.flags import is_flag
from materia.functions.text import clean
from materia.operators.cells import evaluate_once, text_columns
from materia.operators.profile import stack_columns

# Flag columns without the `_flag` suffix: reference listed drug and reference standard.
UNSUFFIXED_FLAG_COLUMNS = ("rld", "rs")

# Tables whose dates never have the 'Approved prior to' prefix.
PLAIN_DATE_TABLES = ("biologic_listings",)


def _is_date_or_flag_column(column: str) -> bool:
    return (
        "date" in column
        or column.endswith("_flag")
        or column in UNSUFFIXED_FLAG_COLUMNS
    )


def find_unparsed_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the distinct unparseable values in date and flag columns, with their row counts.

    Values are aggregated before parsing, so each is parsed once regardless of its frequency.
    """
    cells_df, columns_df = stack_columns(
        {
            name: df.select(*filter(_is_date_or_flag_column, text_columns(df)))
            for name, df in tables.items()
        }
    )
    counts_df = cells_df.groupBy("column_id", clean("raw").alias("raw_value")).agg(
        F.count("*").alias("row_count")
    )
    is_date_column = F.col("column_name").contains("date")
    has_plain_dates = F.col("table_name").isin(*PLAIN_DATE_TABLES)
    values_df = counts_df.join(F.broadcast(columns_df), "column_id").withColumn(
        "day",
        F.when(has_plain_dates, F.col("raw_value")).otherwise(
            drop_approval_prefix("raw_value")
        ),
    )
    is_invalid = F.when(is_date_column, parse_date("day").isNull()).otherwise(
        ~is_flag("raw_value")
    )
    return (
        evaluate_once(values_df, is_lost=F.isnotnull("raw_value") & is_invalid)
        .filter("is_lost")
        .select(
            "table_name",
            "column_name",
            "raw_value",
            F.when(is_date_column, "date").otherwise("flag").alias("expected"),
            "row_count",
        )
    )
