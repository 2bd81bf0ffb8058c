"""Jobs for biologics listings delivered as spreadsheet workbooks."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from materia.operators.combine import union_all
from materia.operators.headers import HeaderRule
from materia.plans.biologics import star
from materia.sinks.files import report_rejected_rows, write_csv_tables
from materia.sources.listings import listing_rows, explode_table_cells
from materia.sources.workbooks import (
    SHEET_KEY,
    read_sheets,
    align_sheet_listings,
    extract_workbook_files,
)
from materia.workspace import stash

log = logging.getLogger(__name__)


def extract_workbook_cells(landed_files: DataFrame, out_dir: str) -> DataFrame:
    """Return every data cell of the standalone and zipped workbooks, with its file and sheet.

    Unreadable archives, workbooks and sheets are skipped and reported in `out_dir`.
    """
    source_columns = [
        "file_id",
        "file_name",
        "member_no",
        "member_name",
        "sheet_no",
        "sheet_name",
    ]
    sheets = stash(read_sheets(extract_workbook_files(landed_files)), "sheets")
    unreadable = sheets.filter(F.isnotnull("fault")).select(
        *source_columns, "fault", "broken_part"
    )
    report_rejected_rows(unreadable, out_dir, "unreadable_workbooks")
    return explode_table_cells(sheets, keep=source_columns)


def _count_new_rows_per_sheet(df: DataFrame, count_column: str) -> DataFrame:
    """Emit a count of 1 per distinct row, keyed by the first sheet that contains it."""
    first_seen = df.groupBy(*df.drop(*SHEET_KEY).columns).agg(
        F.min(F.struct(*SHEET_KEY)).alias("sheet")
    )
    return first_seen.select("sheet.*", F.lit(1).alias(count_column))


def ingest_workbooks(
    landed_files: DataFrame, rules: Sequence[HeaderRule], out_dir: str
) -> DataFrame:
    """Write the four star schema tables as CSV and return each sheet's status and row counts.

    Each table row is attributed to the first sheet that contains it. If there are no listing rows,
    tables from a previous run are left unchanged.
    """
    listings = stash(
        align_sheet_listings(read_sheets(extract_workbook_files(landed_files)), rules),
        "listings",
    )
    rows = listing_rows(listings)
    if rows.isEmpty():
        log.warning("no listing rows: %s is left as it was", out_dir)
    else:
        write_csv_tables(star.star_tables(rows, (*SHEET_KEY, "row_no")), out_dir)

    tables_by_metric = {
        "products_added": star.build_product_rows(rows, SHEET_KEY),
        "biosimilars_added": star.build_biosimilar_dimension(rows, SHEET_KEY),
        "exclusivities_added": star.build_exclusivity_fact(rows, SHEET_KEY),
        "licences_added": rows.select(*SHEET_KEY, "bla_number"),
    }
    is_non_listing = F.col("problem").isin("unreadable", "not_a_listing")
    status = F.coalesce("fault", F.when(is_non_listing, "other").otherwise("listing"))
    sheets = listings.select(*SHEET_KEY, status.alias("status"), "row_no")
    return (
        union_all(
            [
                sheets,
                *[
                    _count_new_rows_per_sheet(table, metric)
                    for metric, table in tables_by_metric.items()
                ],
            ]
        )
        .groupBy(*SHEET_KEY)
        .agg(
            F.max("status").alias("status"),
            F.count("row_no").alias("listing_rows"),
            *[F.count(metric).alias(metric) for metric in tables_by_metric],
        )
    )
