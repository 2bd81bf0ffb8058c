"""Standard-library reference parsers for landed files, used to verify the Spark readers."""

import codecs
import csv
import io
import re
import unicodedata
import zipfile
from collections import Counter
from collections.abc import Iterator

from tests.support.data import DataFolder

WHITESPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
)
CURATED_FILE_PATTERN = re.compile(
    r"(?i)pb_(dim_product|dim_biosimilar|fact_exclusivity|dim_application)\.csv"
)


def clean(text: str | None) -> str | None:
    return (text or "").strip(WHITESPACE) or None


def name_key(text: str | None) -> str:
    return re.sub("[^a-z0-9]", "", unicodedata.normalize("NFKD", text or "").lower())


def members(content: bytes) -> list[tuple[str, bytes]] | None:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        return [
            (info.filename, archive.read(info))
            for info in archive.infolist()
            if not info.is_dir()
        ]
    except zipfile.BadZipFile:
        return None


def encoding(content: bytes) -> str:
    if content.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return "utf-16"
    if content[1:2] == b"\0":
        return "utf-16-le"
    return "utf-8" if content.decode(errors="ignore").encode() == content else "cp1252"


def lines(content: bytes) -> list[str]:
    text = content.decode(encoding(content).replace("utf-8", "utf-8-sig"), "replace")
    text = text.replace("\0", "").replace("\xa0", " ")
    return [line for line in re.split("[\r\n]", text) if clean(line)]


def iter_text_files(
    data: DataFolder, *prefixes: str
) -> Iterator[tuple[dict, list[str]]]:
    non_text_pattern = re.compile(
        rb"\xff\xd8\xff|\x89PNG|GIF8|%PDF|PK\x03\x04|\s*(?i:<!doctype html|<html)"
    )
    for file in data.rows("landed_files"):
        name = file["file_name"].lower()
        name_matches = name.startswith(prefixes or "") and name.endswith(".txt")
        if (
            file["folder"] == "approved"
            and name_matches
            and not non_text_pattern.match(file["content"][:256])
        ):
            yield file, lines(file["content"])


def delimiter(header: str) -> str | None:
    candidates = Counter(
        c for c in header if unicodedata.category(c)[0] not in "LN" and c not in " '\""
    )
    return candidates.most_common(1)[0][0] if candidates else None


def parse_delimited_text(
    text: list[str], separator: str | None
) -> tuple[list[str], dict[int, list]]:
    """Return the header and the cleaned, null-padded rows keyed by line number.

    Lines whose field count is incompatible with the header are dropped.
    """
    header, *body = [line.split(separator) for line in text] or [[]]
    num_columns = len(header)
    valid_rows = {
        line_no: [*map(clean, cells), *[None] * (num_columns - len(cells))]
        for line_no, cells in enumerate(body, start=2)
        if (len(cells) <= num_columns if separator else len(cells) == num_columns >= 2)
    }
    return [name.strip(WHITESPACE) for name in header], valid_rows


def resolve_header(
    header: list, aliases: list[dict], file_kind: str
) -> dict[str, tuple[str, list[int]]]:
    """Map each target column to its matching rule and source column indexes."""
    keys = [name_key(name) for name in header]
    rules = sorted(
        (a for a in aliases if a["file_kind"] == file_kind), key=lambda a: a["alias_id"]
    )
    column_mapping = {}
    for target in {rule["target_column"] for rule in rules}:
        target_rules = [
            (r["match_rule"], r["spelling"])
            for r in rules
            if r["target_column"] == target
        ]
        candidates = [
            (
                "alias",
                [i for i, key in enumerate(keys) if ("alias", key) in target_rules],
            )
        ]
        for spelling in (
            spelling for rule, spelling in target_rules if rule == "fallback"
        ):
            candidates.append(
                ("exact", [i for i, key in enumerate(keys) if key == spelling][:1])
            )
            candidates.append(
                ("contains", [i for i, key in enumerate(keys) if spelling in key][:1])
            )
        column_mapping[target] = next(
            (candidate for candidate in candidates if candidate[1]), ("none", [])
        )
    return column_mapping


def coalesce_source_cells(cells: list, column_mapping: dict) -> dict:
    return {
        target: next((cells[i] for i in sources if cells[i] is not None), None)
        for target, (_, sources) in column_mapping.items()
    }


def parse_matched_rows(
    text: list[str], aliases: list[dict], file_kind: str
) -> list[dict]:
    is_application = file_kind == "application"
    header, rows = parse_delimited_text(
        text, delimiter(text[0]) if is_application and text else "~"
    )
    if len(header) < 3 and not is_application:
        return []
    column_mapping = resolve_header(header, aliases, file_kind)
    return [coalesce_source_cells(cells, column_mapping) for cells in rows.values()]


def parse_csv_records(content: bytes) -> list[list[str]]:
    return list(
        csv.reader(io.StringIO(content.decode("utf-8-sig", "replace"), newline=""))
    )


def parse_csv_strict(content: bytes) -> list[list[str]] | None:
    """Return the non-empty records, or None for invalid UTF-8 or an unterminated quoted field."""
    if content.decode(errors="ignore").encode() != content:
        return None
    *records, last_record = parse_csv_records(content + b"\nend")
    return (
        [record for record in records if record]
        if last_record == ["end"] and records
        else None
    )


def usable_files(data: DataFolder) -> Iterator[dict]:
    for file in data.rows("landed_files"):
        name = file["file_name"].lower()
        content = file["content"]
        if (
            file["folder"] == "biologics"
            and name.endswith((".csv", ".xlsx", ".xls", ".zip"))
            and not CURATED_FILE_PATTERN.fullmatch(name)
            and len(content) >= 1024
            and not re.search(b"<html|<!doctype", content[:200].lower())
        ):
            yield file


def iter_standalone_listings(data: DataFolder) -> Iterator[dict]:
    for file in usable_files(data):
        if file["file_name"].lower().endswith(".csv") and not file[
            "content"
        ].startswith(b"PK"):
            yield file


def read_listing(content: bytes) -> tuple[list, list[list], Counter]:
    """Return the header, valid rows padded or truncated to its length, and parsing statistics."""
    records = parse_csv_records(content) or [[]]
    record_texts = [",".join(record).lower() for record in records]
    markers = ("n/r/u", "bla number", "applicant")
    header_candidates = [
        i
        for i, text in enumerate(record_texts)
        if all(marker in text for marker in markers)
    ]
    header_index = header_candidates[0] if header_candidates else 0
    header = [clean(name) for name in records[header_index]]
    num_columns = len(header)
    valid_rows = []
    stats = Counter(marker_found=bool(header_candidates), preamble=header_index)
    for record, text in zip(
        records[header_index + 1 :], record_texts[header_index + 1 :]
    ):
        cells = [clean(cell) for cell in record]
        if not any(cells):
            stats["blank"] += 1
        elif (cells[0] or "").lower() == "n/r/u" and "bla number" in text:
            stats["repeated_headers"] += 1
        elif len(cells) < num_columns / 2:
            stats["too_short"] += 1
        else:
            stats[
                (
                    "padded"
                    if len(cells) < num_columns
                    else "cut" if len(cells) > num_columns else "whole"
                )
            ] += 1
            valid_rows.append((cells + [None] * num_columns)[:num_columns])
    return header, valid_rows, stats


def listing_rows(data: DataFolder) -> list[dict]:
    """Return the rows of all listings in source order, with their file ID and release date."""
    aliases, rows = data.rows("header_aliases"), []
    for file in sorted(usable_files(data), key=lambda file: file["file_id"]):
        is_archive = file["content"].startswith(b"PK")
        standalone_entries = [(file["file_name"], file["content"])]
        entries = (members(file["content"]) or []) if is_archive else standalone_entries
        csv_contents = [
            content for name, content in entries if name.lower().endswith(".csv")
        ]
        for member_no, content in enumerate(csv_contents, start=int(is_archive)):
            header, valid_rows, _ = read_listing(content)
            column_mapping = resolve_header(header, aliases, "biologics")
            matched_columns = {
                target for target, (_, sources) in column_mapping.items() if sources
            }
            has_name = matched_columns & {
                "applicant",
                "proprietary_name",
                "proper_name",
            }
            if "bla_number" not in matched_columns or not has_name:
                continue
            for row_no, cells in enumerate(valid_rows, start=1):
                row = coalesce_source_cells(cells, column_mapping)
                if "route_of_administration" not in matched_columns:
                    form, _, route = (row["dosage_form"] or "").partition(";")
                    row.update(
                        dosage_form=clean(form), route_of_administration=clean(route)
                    )
                file_metadata = {
                    name: file[name] for name in ("file_id", "release_date")
                }
                rows.append(
                    {**file_metadata, "member_no": member_no, "row_no": row_no, **row}
                )
    return rows
