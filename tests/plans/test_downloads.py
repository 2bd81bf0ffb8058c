"""Test download inspection against a plain Python reference implementation."""

from datetime import date
from hashlib import sha256

from materia.plans.downloads import inspection, queries
from materia.sources.tables import read_table
from tests.support import plain_files as plain
from tests.support.data import assert_rows_equal


def fingerprint(content: bytes) -> tuple[int, str]:
    return len(content), sha256(content).hexdigest()


def test_archive_members(spark, data):
    expected = []
    for file in data.rows("landed_files"):
        if not file["content"].startswith(b"PK"):
            continue
        members = plain.members(file["content"])
        if members is None:
            expected.append((file["file_id"], 0, None, None, None, None))
        for member_no, (name, content) in enumerate(members or [], start=1):
            base_name = name.split("/")[-1].lower()
            expected.append(
                (file["file_id"], member_no, name, base_name, *fingerprint(content))
            )
    assert_rows_equal(queries.archive_member_extract(spark, data.path), expected)


def test_archive_extraction_preserves_member_bytes(spark, awkward):
    members_df = inspection.extract_archive_members(
        read_table(spark, awkward.path, "landed_files")
    )
    first_archive_df = members_df.filter("file_id = 1").select("member_name", "content")
    assert_rows_equal(
        first_archive_df, plain.members(awkward.rows("landed_files")[0]["content"])
    )


def describe_payload(name: str, content: bytes) -> tuple:
    null_fields = (None, None, None)
    if content.startswith(b"PK"):
        members = plain.members(content)
        text_members = [
            member for member in members or [] if member[0].lower().endswith(".txt")
        ]
        candidates = [
            member for member in text_members if name[:-4] in member[0].lower()
        ] + text_members
        if not candidates:
            return (
                "bad_archive" if members is None else "no_text_member",
                *null_fields,
            )
        return ("extracted", candidates[0][0], *fingerprint(candidates[0][1]))
    if content.startswith(b"%PDF"):
        return ("pdf", *null_fields)
    if b"<html" in content[:400].lower():
        return ("html", *null_fields)
    return ("plain", None, *fingerprint(content))


def test_archives_with_txt_extension_are_extracted(spark, data):
    expected = [
        (file["file_id"], *describe_payload(file["file_name"].lower(), file["content"]))
        for file in data.rows("landed_files")
        if file["folder"] == "approved" and file["file_name"].lower().endswith(".txt")
    ]
    assert_rows_equal(queries.disguised_archive_unwrap(spark, data.path), expected)


def test_numbered_lines(spark, data):
    expected = [
        (file["file_id"], line_no, plain.encoding(file["content"]), line)
        for file, lines in plain.iter_text_files(data)
        for line_no, line in enumerate(lines, start=1)
    ]
    assert_rows_equal(queries.text_file_lines(spark, data.path), expected)


def test_preview(spark, data):
    expected = [
        (
            file["file_id"],
            file["file_name"],
            *[*lines, None, None, None][:3],
            len(lines),
        )
        for file, lines in plain.iter_text_files(data)
    ]
    assert_rows_equal(queries.file_line_preview(spark, data.path), expected)


def is_valid_download(name: str, content: bytes) -> bool:
    head = content[:500].lower()
    first_line = head[:200].split(b"\n")[0]
    is_html = any(marker in head for marker in (b"<html", b"<!doctype", b"<script"))
    if name.lower().endswith(".csv"):
        is_html |= first_line.lstrip().startswith(b"<!") or b"html" in first_line[:50]
    return len(content) > 1024 and not is_html


def test_selects_first_valid_download_per_month(spark, data):
    def get_month_index(file: dict) -> int:
        return 12 * file["release_date"].year + file["release_date"].month - 1

    files, expected = data.rows("landed_files"), []
    candidates = [
        file
        for extension in (".csv", ".xlsx")
        for file in sorted(files, key=lambda file: file["file_id"])
        if file["folder"] == "biologics"
        and file["file_name"].lower().endswith(extension)
        and not plain.CURATED_FILE_PATTERN.fullmatch(file["file_name"])
    ]
    for month in range(
        min(map(get_month_index, files)), max(map(get_month_index, files)) + 1
    ):
        selected, rejected_count = (None, None, None), 0
        for file in (
            file
            for lag in range(8)
            for file in candidates
            if get_month_index(file) == month - lag
        ):
            if is_valid_download(file["file_name"], file["content"]):
                selected = (
                    file["file_id"],
                    file["file_name"],
                    month - get_month_index(file),
                )
                break
            rejected_count += 1
        expected.append(
            (date(month // 12, month % 12 + 1, 1), *selected, rejected_count)
        )
    assert_rows_equal(queries.download_fallback_choice(spark, data.path), expected)
