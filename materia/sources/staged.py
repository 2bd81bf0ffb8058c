"""Parse staged CSV tables as strings, using their headers exactly as written."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from materia.functions import expression
from materia.functions.arrays import occurrences
from materia.functions.content import as_utf8, decode_utf8, drop_byte_order_mark
from materia.functions.csv_text import (
    ends_inside_quotes,
    filled_records,
    first_filled_record,
    record_cells,
)
from materia.functions.json_text import nested_literal
from materia.functions.text import strip
from materia.operators.cells import evaluate_once, array_to_columns
from materia.operators.headers import exact_header_indexes, repeated_names

# Placeholders that export tools write for missing values. Case-sensitive: 'NONE' and 'Na' are data.
NULL_MARKERS = ("", "N/A", "n/a", "NA", "<NA>", "NULL", "null", "NaN", "nan", "None")


def clean_staged_value(cell: Column) -> Column:
    """Trim a cell and convert blanks and null markers to null."""
    trimmed = strip(cell)
    return F.when(~trimmed.isin(*NULL_MARKERS), trimmed)


def values_at(cells: Column, indexes: Column) -> Column:
    """Return the cleaned `cells` at `indexes`; null for an index that is -1 or out of bounds."""
    return F.transform(indexes, lambda index: clean_staged_value(F.get(cells, index)))


@expression
def _parse_records(content: Column) -> Column:
    return filled_records(drop_byte_order_mark(as_utf8(content)))


@expression
def _split_records(records: Column) -> Column:
    return F.transform(records, record_cells)


@expression
def _detect_parse_error(table: Column) -> Column:
    header_width = F.array_size(F.get(table, 0))
    return (
        F.when(~F.is_valid_utf8(as_utf8("content")), "not_utf8")
        .when(header_width.isNull(), "no_record")
        .when(
            ends_inside_quotes(F.try_element_at("records", F.lit(-1))),
            "ends_inside_quotes",
        )
        .when(
            F.exists(table, lambda cells: F.array_size(cells) > header_width),
            "record_too_long",
        )
    )


def parse_files(staged_df: DataFrame) -> DataFrame:
    """Replace `content` with `fault`, `header`, `row_count` and `rows` (arrays of raw cells).

    For an unreadable file, `fault` holds the parse error and the other three columns are null,
    because a partial load would hide the corruption.
    """
    records_df = staged_df.withColumn("records", _parse_records("content"))
    parsed_df = records_df.withColumn("parsed", _split_records("records"))
    return evaluate_once(parsed_df, fault=_detect_parse_error("parsed")).selectExpr(
        "* EXCEPT (content, records, parsed)",
        "if(fault IS NULL, parsed[0], NULL) AS header",
        "if(fault IS NULL, size(parsed) - 1, NULL) AS row_count",
        "if(fault IS NULL, slice(parsed, 2, size(parsed)), NULL) AS rows",
    )


def unreadable_files(files_df: DataFrame) -> DataFrame:
    """Return the files that failed to parse, with the error in `fault`."""
    return files_df.filter(F.isnotnull("fault")).select(
        "file_id", "batch_id", "table_name", "fault"
    )


def explode_file_cells(files_df: DataFrame) -> DataFrame:
    """Explode parsed files into one row per cell, padding short records with nulls."""
    rows_df = files_df.select(
        "file_id", "table_name", "header", F.posexplode("rows").alias("row", "cells")
    )
    cells_df = rows_df.select(
        "*", F.posexplode("header").alias("column", "column_name")
    )
    return cells_df.select(
        "file_id",
        (F.col("row") + 1).alias("row_no"),
        (F.col("column") + 1).alias("column_no"),
        "table_name",
        "column_name",
        clean_staged_value(F.get("cells", F.col("column"))).alias("cell_value"),
    )


@expression
def _indexed_values(cells: Column) -> Column:
    return values_at(cells, F.col("indexes"))


def extract_table_rows(
    files_df: DataFrame,
    table_name: str,
    columns: Mapping[str, str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Extract one table's rows from parsed files; `columns` maps headers to output column names.

    A duplicate header uses its first occurrence, and a missing header yields nulls. `keep` lists
    pass-through columns, which may be columns of `files_df` or `row_no`.
    """
    indexes = exact_header_indexes(
        F.col("header"), nested_literal(list(columns), "array<string>")
    )
    table_files_df = files_df.filter(F.col("table_name") == table_name).withColumn(
        "indexes", indexes
    )
    rows_df = table_files_df.select(
        "*", F.posexplode("rows").alias("row", "cells")
    ).withColumns({"row_no": F.col("row") + 1, "picked": _indexed_values("cells")})
    return array_to_columns(rows_df, "picked", columns.values(), keep)


def repeated_headers(staged_df: DataFrame) -> DataFrame:
    """Find duplicate column names in each file's header, even if the rest is malformed."""
    first_record_df = evaluate_once(
        staged_df, record=first_filled_record(decode_utf8("content"))
    )
    headers_df = evaluate_once(first_record_df, header=record_cells("record"))
    column_name = F.col("column_name")
    position_from_end = F.array_position(F.reverse("header"), column_name).cast("int")
    return headers_df.withColumn(
        "column_name", F.explode(repeated_names("header"))
    ).select(
        "file_id",
        "column_name",
        "batch_id",
        "table_name",
        occurrences("header", column_name).alias("occurrences"),
        F.array_position("header", column_name).cast("int").alias("first_position"),
        (F.array_size("header") + 1 - position_from_end).alias("last_position"),
    )
