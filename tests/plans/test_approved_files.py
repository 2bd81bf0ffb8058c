"""Test the approved-drug file readers against a plain Python reference implementation."""

import re
from pathlib import Path

import pytest

from materia.plans.approved import files, queries, releases, sql, star
from materia.sources.delimited import filter_text_downloads
from materia.sources.rules import read_header_rules
from materia.sources.tables import read_table
from tests.support import plain_files as plain
from tests.support.data import (
    assert_rows_equal,
    to_csv_values,
    read_written_csv,
    collect_tuples,
)
from tests.support.plain_releases import product_rows, read_release, to_typed_rows


def release_counts(products: list[dict], patents: set, exclusivities: set) -> list[int]:
    product_codes = {
        (row["appl_no"], row["product_no"], code)
        for row in products
        for code in re.findall(r"[^,;\s]+", row["te_code"] or "")
    }
    applications = {row["appl_no"] for row in products} - {None}
    bridge = [key for key in product_codes if None not in key]
    tables = (
        applications,
        products,
        {key[2] for key in product_codes},
        bridge,
        patents,
        exclusivities,
    )
    return [len(table) for table in tables]


def test_archive_ingest_reports_row_counts_per_table(spark, data):
    aliases = data.rows("header_aliases")
    expected = []
    for file in data.rows("landed_files"):
        if file["folder"] == "approved" and file["file_name"].lower().endswith(".zip"):
            status, *tables = read_release(file["content"], aliases)
            counts = release_counts(*tables) if tables else [None] * 6
            expected.append((file["file_id"], status, *counts))
    assert_rows_equal(queries.approved_drug_ingest(spark, data.path), expected)


def test_rerun_overwrites_only_its_release_partition(spark, awkward, tmp_path):
    landed_df = read_table(spark, awkward.path, "landed_files")
    rules = read_header_rules(spark, awkward.path)
    releases.ingest_releases(landed_df, rules, str(tmp_path))
    releases.ingest_releases(landed_df.filter("file_id = 1"), rules, str(tmp_path))

    content = awkward.rows("landed_files")[0]["content"]
    _, products, patents, exclusivities = read_release(
        content, awkward.rows("header_aliases")
    )
    expected = {
        "ob_fact_patent": (star.PATENT_COLUMNS, patents),
        "ob_fact_exclusivity": (star.EXCLUSIVITY_COLUMNS, exclusivities),
    }
    for name, statement in (
        ("ob_dim_application", sql.APPLICATION_DIMENSION),
        ("ob_dim_product", sql.PRODUCT_DIMENSION),
        ("ob_dim_tecode", sql.CODE_DIMENSION),
        ("ob_dim_product_te", sql.PRODUCT_CODE_BRIDGE),
    ):
        table = awkward.query(statement, drug_products=products)
        expected[name] = (table.column_names, collect_tuples(table))
    for name, (columns, rows) in expected.items():
        assert_rows_equal(
            read_written_csv(tmp_path / name / "file_id=1", columns),
            to_csv_values(rows),
        )
    partitions = {path.name for path in Path(tmp_path).glob("*/file_id=*")}
    assert partitions == {"file_id=1", "file_id=2", "file_id=3"}


def test_product_files(spark, data):
    expected = [
        (file["file_id"], *row.values())
        for file, lines in plain.iter_text_files(data, "products")
        for row in product_rows(lines) or []
    ]
    assert_rows_equal(queries.products_file_read(spark, data.path), expected)


def test_product_files_with_missing_headers_are_reported(spark, awkward):
    text_files_df = filter_text_downloads(
        read_table(spark, awkward.path, "landed_files"), "products"
    )
    report_df = files.incomplete_product_files(text_files_df).selectExpr(
        "file_name", "size(absent_headers)"
    )
    assert_rows_equal(report_df, [("products_3.txt", 14), ("products_4.txt", 14)])


@pytest.mark.parametrize(
    ("query", "kind", "columns"),
    [
        (queries.patent_file_ingest, "patent", star.PATENT_COLUMNS),
        (queries.exclusivity_file_ingest, "exclusivity", star.EXCLUSIVITY_COLUMNS),
        (queries.application_file_ingest, "application", star.APPLICATION_COLUMNS),
    ],
)
def test_files_with_varying_headers(spark, data, query, kind, columns):
    aliases = data.rows("header_aliases")
    rows = [
        row
        for _, lines in plain.iter_text_files(data, kind)
        for row in plain.parse_matched_rows(lines, aliases, kind)
    ]
    assert_rows_equal(query(spark, data.path), to_typed_rows(rows, columns))


def test_header_resolution(spark, data):
    aliases = data.rows("header_aliases")
    expected = []
    for kind in ("patent", "exclusivity", "application"):
        for file, lines in filter(
            lambda entry: entry[1], plain.iter_text_files(data, kind)
        ):
            delimiter = plain.delimiter(lines[0]) if kind == "application" else "~"
            header, _ = plain.parse_delimited_text(lines, delimiter)
            for target, (rule, indices) in plain.resolve_header(
                header, aliases, kind
            ).items():
                first_match = (
                    (indices[0] + 1, header[indices[0]]) if indices else (None, None)
                )
                expected.append(
                    (file["file_id"], target, rule, len(indices), *first_match)
                )
    assert_rows_equal(queries.header_resolution(spark, data.path), expected)


def test_delimiter_detection(spark, data):
    expected = []
    for file, lines in filter(
        lambda entry: entry[1], plain.iter_text_files(data, "application")
    ):
        delimiter = plain.delimiter(lines[0])
        header, valid_rows = plain.parse_delimited_text(lines, delimiter)
        expected.append(
            (
                file["file_id"],
                delimiter,
                len(header),
                len(valid_rows),
                len(lines) - 1 - len(valid_rows),
            )
        )
    assert_rows_equal(queries.delimiter_detection(spark, data.path), expected)
