"""Extract the four raw row tables from landed release archives and biologics listings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from materia.operators.cells import conform_columns
from materia.operators.combine import lookup_join, union_all
from materia.operators.ordering import with_global_row_number
from materia.plans.approved import files, star
from materia.plans.approved.releases import get_member_lines, extract_release_archives
from materia.sinks.files import save
from materia.sources.listings import listing_rows, read_listings
from materia.sources.rules import HeaderRules
from materia.sources.tables import (
    RAW_EXCLUSIVITY_COLUMNS,
    RAW_LISTING_COLUMNS,
    RAW_PATENT_COLUMNS,
    RAW_PRODUCT_COLUMNS,
)
from materia.sources.workbooks import (
    read_sheets,
    align_sheet_listings,
    extract_workbook_files,
)
from materia.workspace import checkpoint, new_run_folder

_ARRIVAL_COLUMNS = ("release_date", "received_at")
_LISTING_ORDER = ("file_id", "member_no", "sheet_no", "row_no")
_FACT_TO_RAW_COLUMNS = {fact: raw for raw, fact in star.FACT_COLUMN_RENAMES.items()}


def _extract_listing_rows(landed: DataFrame, rules: HeaderRules) -> DataFrame:
    sheets = read_sheets(extract_workbook_files(landed))
    sheet_listings = align_sheet_listings(sheets, rules["biologics"])
    csv_listings = read_listings(landed, rules["biologics"])
    return checkpoint(listing_rows(union_all([csv_listings, sheet_listings])))


def extract_row_tables(landed: DataFrame, rules: HeaderRules) -> dict[str, DataFrame]:
    """Extract the rows of all valid releases and all CSV and XLSX listings, in file order."""
    releases = save(
        extract_release_archives(landed),
        new_run_folder(landed.sparkSession, "releases"),
        "opened",
    )
    file_metadata = landed.select("file_id", *_ARRIVAL_COLUMNS)

    def build_table(
        lines: DataFrame, columns: Sequence[str], order_by: Sequence[str] = ()
    ) -> DataFrame:
        enriched = lookup_join(
            lines.drop(*_ARRIVAL_COLUMNS).withColumnsRenamed(_FACT_TO_RAW_COLUMNS),
            file_metadata,
            "file_id",
        )
        if order_by:
            enriched = with_global_row_number(enriched, order_by, "row_id")
            columns = ("row_id", *columns)
        return conform_columns(enriched, (*columns, *_ARRIVAL_COLUMNS))

    def read_facts(kind: str) -> DataFrame:
        return files.read_fact_lines(
            get_member_lines(releases, kind), rules, kind, ["file_id"]
        )

    products = files.read_products(get_member_lines(releases, "products"))
    return {
        "drug_products": build_table(
            products, RAW_PRODUCT_COLUMNS, ("file_id", "line_no")
        ),
        "drug_patents": build_table(read_facts("patent"), RAW_PATENT_COLUMNS),
        "drug_exclusivities": build_table(
            read_facts("exclusivity"), RAW_EXCLUSIVITY_COLUMNS
        ),
        "biologic_listings": build_table(
            _extract_listing_rows(landed, rules), RAW_LISTING_COLUMNS, _LISTING_ORDER
        ),
    }
