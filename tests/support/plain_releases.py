"""Reference parsers for approved-drug files and release archives, used to verify the Spark jobs."""

import re

from materia.plans.approved import star
from materia.sources.tables import RAW_PRODUCT_COLUMNS
from tests.support import plain_files as plain
from tests.support.awkward import PRODUCT_HEADER
from tests.support.plain_staged import to_date, to_flag


def product_rows(lines: list[str]) -> list[dict] | None:
    header, rows = plain.parse_delimited_text(lines, "~")
    required_columns = PRODUCT_HEADER.split("~")
    if not set(required_columns) <= set(header):
        return None
    indexes = [header.index(name) for name in required_columns]
    return [
        {
            "row_id": line_no,
            **{name: cells[i] for name, i in zip(RAW_PRODUCT_COLUMNS, indexes)},
        }
        for line_no, cells in rows.items()
    ]


def to_typed_rows(rows: list[dict], columns: tuple[str, ...]) -> set[tuple]:
    def cast_cell(name: str, cell: str | None):
        if name.endswith(("_date", "_expiration")):
            return to_date(re.sub("(?i)^approved prior to ", "", cell or ""))
        if name in star.PATENT_FLAGS:
            return {True: "Y", False: "N", None: None}[to_flag(cell)]
        return cell

    return {tuple(cast_cell(name, row[name]) for name in columns) for row in rows}


def read_release(content: bytes, aliases: list[dict]) -> tuple:
    """Return a release's status and, if it is valid, its products, patents and exclusivities."""
    members = plain.members(content)
    if members is None:
        return ("bad_archive",)
    lines_by_file = {
        name.rsplit("/")[-1].lower(): plain.lines(data) for name, data in members
    }
    if not {"products.txt", "patent.txt", "exclusivity.txt"} <= lines_by_file.keys():
        return ("missing_member",)
    products = product_rows(lines_by_file["products.txt"])
    if products is None:
        return ("bad_products",)
    facts = [
        to_typed_rows(
            plain.parse_matched_rows(
                lines_by_file[f"{file_kind}.txt"], aliases, file_kind
            ),
            columns,
        )
        for file_kind, columns in (
            ("patent", star.PATENT_COLUMNS),
            ("exclusivity", star.EXCLUSIVITY_COLUMNS),
        )
    ]
    return ("ok", products, *facts)
