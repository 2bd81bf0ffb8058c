"""Read XLSX worksheets as tables of string values.

A workbook is a ZIP archive of XML parts, so it is unpacked like any other archive and its parts
are read by Spark's XML parser. The legacy binary XLS format is not supported.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from materia.functions import expression
from materia.functions.arrays import empty_if_null, bind_once
from materia.functions.content import decode_utf8, looks_zipped
from materia.functions.text import clean_each
from materia.operators.cells import evaluate_once
from materia.operators.headers import HeaderRule
from materia.sources.archives import unpack, with_members
from materia.sources.listings import align_listings, split_at_header, usable_files
from materia.sources.tables import RAW_LISTING_COLUMNS

# Unique key of a sheet. Standalone workbooks use member 0, and workbook-level errors use sheet 0.
SHEET_KEY = ("file_id", "member_no", "sheet_no")

_XML_OPTIONS = {
    "ignoreNamespace": "true",
    "ignoreSurroundingSpaces": "false",
    "columnNameOfCorruptRecord": "malformed",
}
_WORKBOOK_NAME_PATTERN = r"(?i)\.xlsx?$"
_REQUIRED_PARTS_PATTERN = r"^xl/(?!(theme|drawings|charts|pivot\w+)/).*\.(xml|rels)$"
_ESCAPE_PATTERN = "_x([0-9A-Fa-f]{4})_"
_TIME_OF_DAY_PATTERN = r"(?<=^\d{4}-\d\d-\d\d) \d\d:\d\d:\d\d\z"
_SECONDS_PER_DAY = 24 * 60 * 60

_RICH_TEXT_SCHEMA = (
    "struct<t: struct<_VALUE: string>, r: array<struct<t: struct<_VALUE: string>>>>"
)
_WORKBOOK_SCHEMA = (
    "workbookPr struct<_date1904: string>, "
    "sheets struct<sheet: array<struct<_name: string, _id: string>>>"
)
_RELATIONSHIPS_SCHEMA = "Relationship array<struct<_Id: string, _Target: string>>"
_SHARED_STRINGS_SCHEMA = f"si array<{_RICH_TEXT_SCHEMA}>"
_STYLES_SCHEMA = (
    "numFmts struct<numFmt: array<struct<_numFmtId: int, _formatCode: string>>>, "
    "cellXfs struct<xf: array<struct<_numFmtId: int>>>"
)
_SHEET_SCHEMA = (
    "sheetData struct<row: array<struct<c: array<"
    f"struct<_r: string, _s: int, _t: string, v: string, is: {_RICH_TEXT_SCHEMA}>>>>>"
)

# IDs of the built-in number formats that display a date.
_DATE_FORMAT_IDS = [14, 15, 16, 17, 22]


def _parse_xml_part(name: Column | str, schema: str) -> Column:
    matching_members = F.filter("members", lambda member: member["name"] == F.lit(name))
    text = decode_utf8(F.get(matching_members, 0)["content"])
    return F.from_xml(text, f"{schema}, malformed string", _XML_OPTIONS)


def _unescape(text: Column) -> Column:
    """Decode the `_xHHHH_` escape sequences that XLSX uses for characters not allowed in XML."""

    def hex_to_char(code: Column) -> Column:
        return F.get(
            F.from_json(F.concat(F.lit('["\\u'), code, F.lit('"]')), "array<string>"), 0
        )

    def decode_escapes(text: Column) -> Column:
        codes = F.regexp_extract_all(text, F.lit(_ESCAPE_PATTERN))
        segments = F.zip_with(
            F.split(text, _ESCAPE_PATTERN),
            codes,
            lambda literal, code: F.concat_ws("", literal, hex_to_char(code)),
        )
        return F.when(text.contains("_x"), F.array_join(segments, "")).otherwise(text)

    return bind_once(text, decode_escapes)


def _extract_plain_text(rich: Column) -> Column:
    return _unescape(F.concat_ws("", rich["t"]["_VALUE"], rich["r"]["t"]["_VALUE"]))


@expression
def _detect_date_styles(styles: Column) -> Column:
    """Return one boolean per cell style, indicating whether it formats numbers as dates."""

    def is_date_format(num_fmt: Column) -> Column:
        return F.regexp_replace(
            num_fmt["_formatCode"], r'"[^"]*"|\[[^\]]*\]|\\.', ""
        ).rlike("(?i)[dy]")

    custom_date_ids = empty_if_null(
        F.filter(styles["numFmts"]["numFmt"], is_date_format)["_numFmtId"]
    )
    date_ids = F.concat(F.lit(_DATE_FORMAT_IDS), custom_date_ids)
    return F.transform(
        styles["cellXfs"]["xf"], lambda xf: F.array_contains(date_ids, xf["_numFmtId"])
    )


def _format_serial_date(serial: Column) -> Column:
    """Format a serial date (days since `day_zero`) as an ISO string, or null past the XLSX limit of 9999-12-31."""

    def to_iso_string(seconds: Column) -> Column:
        days = F.floor(seconds / _SECONDS_PER_DAY).cast("int")
        second_of_day = seconds % _SECONDS_PER_DAY
        # The 1900 date system incorrectly treats 1900 as a leap year.
        before_leap_day = (F.year("day_zero") < 1900) & (days < 60)
        iso_date = F.date_add("day_zero", days + before_leap_day.cast("int")).cast(
            "string"
        )
        time_parts = (
            F.floor(second_of_day / 3600),
            F.floor(second_of_day / 60) % 60,
            second_of_day % 60,
        )
        return F.concat_ws(
            " ",
            iso_date,
            F.when(second_of_day > 0, F.format_string("%02d:%02d:%02d", *time_parts)),
        )

    days_in_range = F.datediff(F.lit("9999-12-31"), "day_zero") + 1
    seconds = F.rint(serial * _SECONDS_PER_DAY)
    in_range = (seconds >= 0) & (seconds / _SECONDS_PER_DAY < days_in_range)
    return F.when(in_range, bind_once(seconds.cast("long"), to_iso_string))


def _format_number(number: Column) -> Column:
    """Format a number as a spreadsheet displays it, without scientific notation or trailing zeros."""
    decimal_text = number.try_cast("decimal(38,18)").cast("string")
    trimmed = F.regexp_replace(decimal_text, r"\.?0+\z", "")
    return F.when(trimmed.try_cast("double") == number, trimmed)


def _format_cell(cell: Column) -> Column:
    cell_type, value = cell["_t"], cell["v"]
    number = value.try_cast("double")
    formatted_date = F.when(
        F.get("date_styles", cell["_s"]), _format_serial_date(number)
    )
    iso_timestamp = F.translate(F.substring(value, 1, 19), "T", " ")
    return (
        F.when(cell_type == "s", F.get("strings", number.try_cast("int")))
        .when(cell_type == "inlineStr", _extract_plain_text(cell["is"]))
        .when(cell_type == "b", F.upper((value == "1").cast("string")))
        .when(cell_type == "d", F.replace(iso_timestamp, F.lit(" 00:00:00")))
        .when(cell_type != "n", _unescape(value))
        .otherwise(F.coalesce(formatted_date, _format_number(number), value))
    )


def _parse_column_number(cell: Column, index: Column) -> Column:
    """Return the 1-based column number (A7 -> 1, AB7 -> 28), or the cell's position if it has no reference."""
    letters = F.split(F.regexp_substr(cell["_r"], F.lit("^[A-Z]{1,3}")), "")
    column_no = F.aggregate(
        letters, F.lit(0), lambda acc, letter: acc * 26 + F.ascii(letter) - 64
    )
    return F.coalesce(column_no, index + 1)


@expression
def _to_sparse_rows(rows: Column) -> Column:
    def to_sparse_row(row: Column) -> Column:
        return F.struct(
            F.transform(row["c"], _parse_column_number).alias("columns"),
            F.transform(row["c"], _format_cell).alias("texts"),
        )

    return F.transform(rows, to_sparse_row)


@expression
def _to_dense_records(rows: Column) -> Column:
    """Expand each sparse row to the sheet's `width` columns, since XLSX omits empty cells."""

    def to_dense_record(row: Column) -> Column:
        def get_cell(column_no: Column) -> Column:
            return F.get(
                row["texts"],
                F.array_position(row["columns"], column_no).cast("int") - 1,
            )

        return clean_each(F.transform(F.sequence(F.lit(1), "width"), get_cell))

    return F.transform(rows, to_dense_record)


def extract_workbook_files(landed: DataFrame) -> DataFrame:
    """Return the usable workbooks in the biologics folder, both standalone and inside archives.

    Archive members are numbered from 1. An unreadable archive yields one row with null `content`.
    """
    is_standalone = F.col("file_name").rlike(_WORKBOOK_NAME_PATTERN)
    is_archive = F.col("file_name").ilike("%.zip") | looks_zipped("content")
    files = usable_files(landed).select(
        "file_id", "file_name", "release_date", "content"
    )
    return unpack(
        files.filter(is_standalone | is_archive),
        _WORKBOOK_NAME_PATTERN,
        only=~is_standalone,
    )


def _with_workbook_parts(workbooks: DataFrame) -> DataFrame:
    """Add the XML parts shared by all sheets, setting `broken_part` if one of them is invalid."""
    parts = evaluate_once(
        with_members(workbooks, _REQUIRED_PARTS_PATTERN),
        book=_parse_xml_part("xl/workbook.xml", _WORKBOOK_SCHEMA),
        links=_parse_xml_part("xl/_rels/workbook.xml.rels", _RELATIONSHIPS_SCHEMA),
        shared=_parse_xml_part("xl/sharedStrings.xml", _SHARED_STRINGS_SCHEMA),
        styles=_parse_xml_part("xl/styles.xml", _STYLES_SCHEMA),
    )
    broken_part = (
        F.when(F.isnull("members"), "container")
        .when(
            F.isnull("book.sheets.sheet") | F.isnotnull("book.malformed"), "sheet list"
        )
        .when(F.isnull("links") | F.isnotnull("links.malformed"), "relationships")
        .when(F.isnotnull("shared.malformed"), "shared strings")
        .when(F.isnotnull("styles.malformed"), "styles")
    )
    uses_1904_epoch = F.col("book.workbookPr._date1904").isin("1", "true")
    return evaluate_once(
        parts,
        broken_part=broken_part,
        strings=F.transform("shared.si", _extract_plain_text),
        date_styles=_detect_date_styles("styles"),
        day_zero=F.when(uses_1904_epoch, "1904-01-01")
        .otherwise("1899-12-30")
        .cast("date"),
    )


def _has_missing_shared_string(row: Column) -> Column:
    def is_string_missing(cell: Column) -> Column:
        string_index = cell["v"].try_cast("int")
        return (
            (cell["_t"] == "s")
            & string_index.isNotNull()
            & F.get("strings", string_index).isNull()
        )

    return F.exists(row["c"], is_string_missing)


def read_sheets(workbooks: DataFrame) -> DataFrame:
    """Return one row per sheet, with `sheet_no`, `sheet_name` and the `split_at_header` columns.

    Dates become ISO strings, including the time if present. Corrupt input yields a row with no
    records, `fault` set to 'bad_archive', 'bad_workbook' or 'bad_sheet', and the invalid part
    in `broken_part`.
    """
    sheet_entries = F.when(F.isnull("broken_part"), F.col("book.sheets.sheet"))
    sheets = _with_workbook_parts(workbooks).select(
        "*", F.posexplode_outer(sheet_entries).alias("index", "sheet")
    )
    relationship = F.get(
        F.filter("links.Relationship", lambda rel: rel["_Id"] == F.col("sheet._id")), 0
    )
    sheets = evaluate_once(
        sheets, path=F.regexp_replace(relationship["_Target"], "^(/xl/)?", "xl/")
    )
    sheets = evaluate_once(sheets, part=_parse_xml_part(F.col("path"), _SHEET_SCHEMA))
    rows = F.col("part.sheetData.row")
    is_corrupt = (
        F.isnull("part")
        | F.isnotnull("part.malformed")
        | F.exists(rows, _has_missing_shared_string)
    )
    fault = (
        F.when(F.isnull("content"), "bad_archive")
        .when(F.isnotnull("broken_part"), "bad_workbook")
        .when(is_corrupt, "bad_sheet")
    )
    sheets = evaluate_once(sheets, fault=fault)
    sparse_sheets = evaluate_once(
        sheets, rows=_to_sparse_rows(F.when(F.isnull("fault"), rows))
    )
    sheets_with_width = evaluate_once(
        sparse_sheets, width=F.array_max(F.transform("rows.columns", F.array_max))
    )
    return split_at_header(
        sheets_with_width.select(
            *[name for name in workbooks.columns if name != "content"],
            F.zeroifnull(F.col("index") + 1).alias("sheet_no"),
            F.col("sheet._name").alias("sheet_name"),
            "fault",
            F.when(F.isnotnull("fault"), F.coalesce("broken_part", "path")).alias(
                "broken_part"
            ),
            _to_dense_records("rows").alias("records"),
        )
    )


def align_sheet_listings(sheets: DataFrame, rules: Sequence[HeaderRule]) -> DataFrame:
    """Apply `align_listings` to sheets, keeping `fault` and stripping the time from date columns."""
    date_columns = [name for name in RAW_LISTING_COLUMNS if "date" in name]
    listings = align_listings(sheets, rules, [*SHEET_KEY, "fault"])
    return listings.withColumns(
        {
            name: F.regexp_replace(name, _TIME_OF_DAY_PATTERN, "")
            for name in date_columns
        }
    )
