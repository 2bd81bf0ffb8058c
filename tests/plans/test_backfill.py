"""Test the backfill against a Python and SQL reference that processes each release independently."""

from materia.plans.approved import star
from materia.plans.refresh.backfill import Backfill
from materia.plans.refresh.sql import STAR_TABLES
from materia.sources.rules import read_header_rules, read_table_rules
from materia.sources.tables import read_table
from tests.support import plain_files as plain
from tests.support.data import assert_rows_equal
from tests.support.plain_releases import read_release
from tests.support.plain_staged import (
    StagedFile,
    expected_loaded_rows,
    read_staged,
    staged_cell,
)


def make_staged_file(name: str, columns, rows) -> StagedFile:
    staged_rows = [
        [None if cell is None else staged_cell(str(cell)) for cell in row]
        for row in rows
    ]
    return StagedFile(0, 0, name, list(columns), staged_rows)


def built(data, name: str, **source_tables) -> StagedFile:
    table = data.query(STAR_TABLES[name], **source_tables)
    return make_staged_file(
        name, table.column_names, map(dict.values, table.to_pylist())
    )


def stage_archives(data, name: str, archives: list[tuple]) -> list[StagedFile] | None:
    """Stage the named table from each valid archive. Return None if archives exist but none is valid."""
    tables = []
    for _, products, patents, exclusivities in (
        archive for archive in archives if archive[0] == "ok"
    ):
        if name == "ob_fact_patent":
            tables.append(make_staged_file(name, star.PATENT_COLUMNS, patents))
        elif name == "ob_fact_exclusivity":
            tables.append(
                make_staged_file(name, star.EXCLUSIVITY_COLUMNS, exclusivities)
            )
        else:
            tables.append(built(data, name, drug_products=products))
    return None if archives and not tables else tables


def stage_curated_files(name: str, files: list[dict]) -> list[StagedFile] | None:
    """Stage the curated files for the named table. Return None if any of them is unreadable."""
    matching_files = [
        file for file in files if file["file_name"].lower() == f"{name}.csv"
    ]
    tables = [
        StagedFile(0, 0, name, *read_staged(file["content"])) for file in matching_files
    ]
    return None if any(table.header is None for table in tables) else tables


def test_backfill_matches_ingesting_each_release_independently(
    spark, sample, schema, tmp_path
):
    landed_files = sample.rows("landed_files")
    aliases = sample.rows("header_aliases")
    rules = [
        rule for rule in sample.rows("table_rules") if rule["source_area"] != "concepts"
    ]
    all_listings = plain.listing_rows(sample)
    expected_summary = []
    expected_tables = {rule["table_name"]: [] for rule in rules}
    for release_date in {file["release_date"] for file in landed_files}:
        approved_files, biologics_files = (
            [
                file
                for file in landed_files
                if (file["release_date"], file["folder"]) == (release_date, folder)
            ]
            for folder in ("approved", "biologics")
        )
        zip_files = [
            file
            for file in approved_files
            if file["file_name"].lower().endswith(".zip")
        ]
        archives = [read_release(file["content"], aliases) for file in zip_files]
        curated_files = [
            file
            for file in biologics_files
            if plain.CURATED_FILE_PATTERN.fullmatch(file["file_name"])
        ]
        listings = [row for row in all_listings if row["release_date"] == release_date]
        for rule in rules:
            name = rule["table_name"]
            if rule["source_area"] == "approved":
                origin = "archives"
                tables = stage_archives(sample, name, archives)
            elif curated_files:
                origin = "curated"
                tables = stage_curated_files(name, curated_files)
            else:
                origin = "listings"
                tables = [built(sample, name, biologic_listings=listings)]
            if tables is None:
                expected_summary.append((release_date, name, origin, "failed", -1, 0))
                continue
            rows = expected_loaded_rows(tables, rule)
            null_count = sum(row.count(None) for row in rows)
            expected_summary.append(
                (
                    release_date,
                    name,
                    origin,
                    "loaded" if rows else "skipped",
                    len(rows),
                    null_count,
                )
            )
            expected_tables[name] += [(*row, release_date) for row in rows]

    header_rules = read_header_rules(spark, sample.path)
    backfill = Backfill(read_table(spark, sample.path, "landed_files"), header_rules)
    assert_rows_equal(
        backfill.run(read_table_rules(spark, sample.path), str(tmp_path), schema),
        expected_summary,
    )
    for name, rows in expected_tables.items():
        assert_rows_equal(schema.read(name), rows)
