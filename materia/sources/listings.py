"""Parse biologics listings: CSV with title rows, repeated headers, ragged records and footnotes.

Records are classified and numbered within a single row per file, so reading needs no shuffle.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from materia.functions import expression
from materia.functions.arrays import occurrences
from materia.functions.content import decode_utf8, head_matches, looks_zipped
from materia.functions.csv_text import all_records, record_cells
from materia.functions.text import clean_each, split_once
from materia.operators.cells import evaluate_once
from materia.operators.headers import HeaderRule, coalesce_source_columns, with_sources
from materia.sources.archives import unpack
from materia.sources.tables import RAW_LISTING_COLUMNS

# Manually maintained, curated tables stored in the raw folder.
CURATED_FILES = (
    "pb_dim_product.csv",
    "pb_dim_biosimilar.csv",
    "pb_fact_exclusivity.csv",
    "pb_dim_application.csv",
)

# A smaller download is an error message rather than a listing.
MIN_LISTING_BYTES = 1024

# Keywords that together distinguish the header from the title rows above it.
CHANGE_TYPE_HEADER = "n/r/u"
LICENCE_NUMBER_HEADER = "bla number"
HEADER_MARKERS = (CHANGE_TYPE_HEADER, LICENCE_NUMBER_HEADER, "applicant")

DROPPED_STATUSES = ("blank", "repeated_headers", "too_short")
RETAINED_STATUSES = ("padded", "cut", "whole")


def classify_biologics_files(landed_df: DataFrame) -> DataFrame:
    """Return the files in the biologics folder with a `verdict`: "usable" or a skip reason."""
    file_name = F.lower("file_name")
    file_status = (
        F.when(~file_name.rlike(r"\.(csv|xlsx|xls|zip)\z"), "wrong_type")
        .when(file_name.isin(*CURATED_FILES), "curated")
        .when(F.length("content") < MIN_LISTING_BYTES, "too_small")
        .when(head_matches("content", 200, "<html|<!doctype"), "html")
        .otherwise("usable")
    )
    return landed_df.filter(F.col("folder") == "biologics").withColumn(
        "verdict", file_status
    )


def usable_files(landed_df: DataFrame) -> DataFrame:
    return (
        classify_biologics_files(landed_df)
        .filter(F.col("verdict") == "usable")
        .drop("verdict")
    )


def filter_standalone_csv_files(df: DataFrame) -> DataFrame:
    """Return the usable CSV files, excluding ZIP archives with a .csv extension."""
    return usable_files(df).filter(
        F.col("file_name").ilike("%.csv") & ~looks_zipped("content")
    )


def extract_csv_files(landed_df: DataFrame) -> DataFrame:
    """Return one row per usable CSV, standalone (`member_no` 0) or zipped, with its `content`.

    An unreadable archive produces one row with null content.
    """
    is_zip = looks_zipped("content")
    files_df = usable_files(landed_df).filter(
        is_zip | F.col("file_name").ilike("%.csv")
    )
    csv_df = unpack(
        files_df.withColumn("first_no", is_zip.cast("int")), r"\.csv\Z", only=is_zip
    )
    metadata_cols = [name for name in landed_df.columns if name != "content"]
    return csv_df.select(
        *metadata_cols,
        F.greatest("member_no", "first_no").alias("member_no"),
        "content",
    )


def _contains_keyword(cells: Column, keyword: str) -> Column:
    return F.lower(F.concat_ws(",", cells)).contains(keyword)


@expression
def _find_header_position(records: Column) -> Column:
    """Return the 1-based position of the first record with all header markers, or <= 0 if none."""

    def scan_record(acc: Column, cells: Column) -> Column:
        is_header = reduce(
            operator.and_,
            [_contains_keyword(cells, marker) for marker in HEADER_MARKERS],
        )
        return F.when(acc > 0, acc).when(is_header, 1 - acc).otherwise(acc - 1)

    # The accumulator counts down until the header is found, then holds its positive position,
    # which short-circuits the check for the remaining records.
    return F.aggregate(records, F.lit(0), scan_record)


def split_at_header(tables_df: DataFrame) -> DataFrame:
    """Replace `records` (arrays of cleaned cells) with `header` and the `body` after it.

    `marker_found` is true if the header was detected; otherwise the first record is used.
    `preamble` is the number of records before the header.
    """
    header_position = F.col("marked")
    preamble_count = F.greatest(header_position - 1, F.lit(0))
    return evaluate_once(
        tables_df.withColumn("marked", _find_header_position("records")),
        marker_found=header_position > 0,
        preamble=preamble_count,
        header=F.get("records", preamble_count),
        body=F.slice("records", preamble_count + 2, F.array_size("records")),
    ).drop("records", "marked")


@expression
def _parse_clean_records(content: Column) -> Column:
    records = all_records(decode_utf8(content))
    return F.transform(records, lambda record: clean_each(record_cells(record)))


def with_records(tables_df: DataFrame) -> DataFrame:
    """Parse CSV `content` into the columns produced by `split_at_header`."""
    parsed_df = tables_df.withColumn("records", _parse_clean_records("content"))
    return split_at_header(parsed_df.drop("content"))


def record_fate(cells: Column) -> Column:
    """Classify a record against `header` as one of DROPPED_STATUSES or RETAINED_STATUSES."""
    cell_count = F.array_size(cells)
    header_width = F.array_size("header")
    repeats_header = (
        F.lower(F.get(cells, 0)) == CHANGE_TYPE_HEADER
    ) & _contains_keyword(cells, LICENCE_NUMBER_HEADER)
    return (
        F.when(F.forall(cells, F.isnull), "blank")
        .when(F.get(cells, 0).isNotNull() & repeats_header, "repeated_headers")
        .when(cell_count * 2 < header_width, "too_short")
        .when(cell_count < header_width, "padded")
        .when(cell_count > header_width, "cut")
        .otherwise("whole")
    )


@expression
def kept_records(body: Column) -> Column:
    """Filter `body` to the data records, those with a status in RETAINED_STATUSES."""
    return F.filter(body, lambda cells: record_fate(cells).isin(*RETAINED_STATUSES))


def count_record_statuses(tables_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return each table's preamble count and record counts by status, excluding the header."""
    classified_df = evaluate_once(tables_df, fates=F.transform("body", record_fate))
    statuses = (*DROPPED_STATUSES, *RETAINED_STATUSES)
    counts = [
        occurrences("fates", status).cast("long").alias(status) for status in statuses
    ]
    return classified_df.select(
        *keep, "marker_found", F.col("preamble").cast("long"), *counts
    )


def explode_table_cells(tables_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Explode retained records into one row per cell, padded or truncated to the header width."""
    records_df = tables_df.select(
        *keep, "header", F.posexplode(kept_records("body")).alias("row", "cells")
    )
    cells_df = records_df.select(
        "*", F.posexplode("header").alias("column", "column_name")
    )
    return cells_df.select(
        *keep,
        (F.col("row") + 1).alias("row_no"),
        (F.col("column") + 1).alias("column_no"),
        "column_name",
        F.get("cells", F.col("column")).alias("cell_value"),
    )


def _has_header_for(column: str) -> Column:
    return F.array_size(F.get("sources", RAW_LISTING_COLUMNS.index(column))) > 0


def align_listings(
    tables_df: DataFrame, rules: Sequence[HeaderRule], keep: Sequence[str]
) -> DataFrame:
    """Map the retained records of all tables to RAW_LISTING_COLUMNS and add `row_no`.

    A table that yields no records produces one row with the reason in `problem`, so a single
    pass returns both the data and the error report.
    """
    is_listing = _has_header_for("bla_number") & (
        _has_header_for("applicant")
        | _has_header_for("proprietary_name")
        | _has_header_for("proper_name")
    )
    empty_reason = (
        F.when(F.isnull("body"), "unreadable")
        .when(is_listing, "no_records")
        .otherwise("not_a_listing")
    )
    matched_df = evaluate_once(
        with_sources(tables_df, rules, RAW_LISTING_COLUMNS), why_empty=empty_reason
    )
    records_df = matched_df.select(
        *keep,
        "why_empty",
        "sources",
        F.posexplode_outer(F.when(is_listing, kept_records("body"))).alias(
            "index", "cells"
        ),
    )
    metadata_cols = {
        "row_no": F.col("index") + 1,
        "problem": F.when(F.isnull("index"), F.col("why_empty")),
        "has_route": _has_header_for("route_of_administration"),
    }
    aligned_df = coalesce_source_columns(
        records_df.withColumns(metadata_cols),
        RAW_LISTING_COLUMNS,
        keep=[*keep, *metadata_cols],
    )
    split_cols = zip(
        ("dosage_form", "route_of_administration"), split_once("dosage_form", ";")
    )
    return aligned_df.withColumns(
        {
            name: F.when(F.col("has_route"), F.col(name)).otherwise(part)
            for name, part in split_cols
        }
    ).drop("has_route")


def read_listings(landed_df: DataFrame, rules: Sequence[HeaderRule]) -> DataFrame:
    """Apply `align_listings` to every usable CSV in the biologics folder, standalone or zipped."""
    tables_df = with_records(extract_csv_files(landed_df))
    return align_listings(
        tables_df, rules, keep=["file_id", "release_date", "member_no"]
    )


def listing_rows(listings_df: DataFrame) -> DataFrame:
    """Return the data rows from the output of `read_listings`."""
    return listings_df.filter(F.isnotnull("row_no")).drop("problem")


def get_listing_errors(listings_df: DataFrame) -> DataFrame:
    """Return the tables from `read_listings` that produced no data rows, with the reason."""
    return listings_df.filter(F.isnotnull("problem")).select(
        "file_id", "member_no", "problem"
    )
