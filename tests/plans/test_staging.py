"""Tests for staged CSV parsing, validation and loading against a pure Python reference."""

from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest

from materia.plans.staging import loading, queries, typed_loading, validation
from materia.plans.staging.gated_loading import ValidatedAppend
from materia.sinks.warehouse import CatalogSchema
from materia.sources.rules import read_table_rules
from materia.sources.staged import parse_files, unreadable_files
from materia.sources.tables import read_table
from tests.support import plain_staged as plain
from tests.support.data import assert_rows_equal
from tests.support.plain_files import parse_csv_records


@pytest.fixture
def staged(spark, awkward):
    return read_table(spark, awkward.path, "staged_files")


@pytest.fixture
def concept_rules(spark, awkward):
    return [
        rule
        for rule in read_table_rules(spark, awkward.path)
        if rule.source_area == "concepts"
    ]


def assert_loaded(target: CatalogSchema, files: list[plain.StagedFile], rules) -> None:
    for rule in rules:
        assert_rows_equal(
            target.read(rule.table_name), plain.expected_loaded_rows(files, vars(rule))
        )


def test_csv_scan_returns_one_row_per_cell(spark, data):
    expected = [
        (file.file_id, row_no, column_no, file.table_name, *cell)
        for file in plain.staged_files(data)
        for row_no, row in enumerate(file.rows, start=1)
        for column_no, cell in enumerate(zip(file.header, row), start=1)
    ]
    assert_rows_equal(queries.staged_csv_scan(spark, data.path), expected)


def test_unreadable_files_are_reported_with_error_code(staged, awkward):
    reported = unreadable_files(parse_files(staged)).collect()
    unreadable_ids = [
        file.file_id for file in plain.staged_files(awkward) if file.header is None
    ]
    assert sorted(row.file_id for row in reported) == unreadable_ids
    error_codes = {"not_utf8", "no_record", "ends_inside_quotes", "record_too_long"}
    assert {row.fault for row in reported} == error_codes


def test_detects_duplicate_headers(spark, data):
    expected = []
    for file in data.rows("staged_files"):
        header = next(filter(None, parse_csv_records(file["content"])), [])
        for name in set(header):
            positions = [
                pos for pos, column in enumerate(header, start=1) if column == name
            ]
            source = (file["file_id"], name, file["batch_id"], file["table_name"])
            expected += [(*source, len(positions), positions[0], positions[-1])] * (
                len(positions) > 1
            )
    assert_rows_equal(queries.duplicate_header_check(spark, data.path), expected)


def test_validation_findings_match_reference(spark, data):
    assert_rows_equal(
        queries.staged_batch_validation(spark, data.path), plain.findings(data)
    )


def test_only_errors_fail_a_batch(spark, staged, awkward, tmp_path):
    validation.validate_batches(
        staged, read_table_rules(spark, awkward.path), str(tmp_path)
    )
    passed_df = spark.read.parquet(str(tmp_path / "verdicts")).filter("passed")
    assert_rows_equal(
        passed_df.selectExpr("batch_id", "warnings > 0"), [(1, True), (2, True)]
    )


def test_replace_load_matches_reference(spark, data):
    files, expected = plain.staged_files(data), []
    for rule in data.rows("table_rules"):
        inputs = [file for file in files if file.table_name == rule["table_name"]]
        rows = plain.expected_loaded_rows(inputs, rule)
        value_counts = Counter(cell for row in rows for cell in row)
        counts = (
            sum(bool(file.rows) for file in inputs),
            sum(file.header is None for file in inputs),
        )
        expected.append(
            (
                rule["table_name"],
                *counts,
                len(rows),
                value_counts[None],
                value_counts[True],
            )
        )
    assert_rows_equal(queries.staged_load_replace(spark, data.path), expected)
    assert_loaded(
        CatalogSchema(spark, "raw"), files, read_table_rules(spark, data.path)
    )


def test_replace_load_filters_by_area_and_skips_tables_without_input_rows(
    spark, staged, awkward, concept_rules, schema
):
    rules = read_table_rules(spark, awkward.path)
    loading.replace_tables(
        staged.filter("batch_id = 1"), rules, schema, areas=["concepts"]
    )
    second_batch_df = staged.filter(
        "batch_id = 2 AND table_name = 'rxnorm_dim_product'"
    )
    loading.replace_tables(second_batch_df, rules, schema, areas=["concepts"])

    assert len(spark.catalog.listTables(schema.name)) == 3
    files = [
        file
        for file in plain.staged_files(awkward)
        if file.batch_id == (2 if file.table_name == "rxnorm_dim_product" else 1)
    ]
    assert_loaded(schema, files, concept_rules)


def test_validated_append_skips_batches_with_errors(spark, data):
    finding_counts = Counter(
        (batch_id, severity) for batch_id, _, _, severity, _ in plain.findings(data)
    )
    row_counts = Counter()
    for file in plain.staged_files(data):
        row_counts[file.batch_id] += len(file.rows)
    expected = [
        (
            batch_id,
            finding_counts[batch_id, "error"],
            finding_counts[batch_id, "warning"],
        )
        + (
            ("skipped", 0)
            if finding_counts[batch_id, "error"]
            else ("loaded", row_count)
        )
        for batch_id, row_count in row_counts.items()
    ]
    assert_rows_equal(queries.gated_append_load(spark, data.path), expected)


def test_validated_append_resumes_after_failure_and_can_be_forced(
    staged, awkward, concept_rules, schema, tmp_path, monkeypatch
):
    loader = ValidatedAppend(schema, concept_rules, str(tmp_path / "ledger"))
    append_once = CatalogSchema.append_once

    def fail_on_product_table(self, table, rows, load_id):
        if table == "rxnorm_dim_product":
            raise InterruptedError
        append_once(self, table, rows, load_id)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CatalogSchema, "append_once", fail_on_product_table)
        loader.run(staged.filter("batch_id <> 2"))
    files = plain.staged_files(awkward)

    decisions_df = loader.run(staged)
    assert_rows_equal(
        decisions_df.filter("decision = 'loaded'").select("batch_id"), [(1,), (2,)]
    )
    assert_loaded(schema, [file for file in files if file.batch_id <= 2], concept_rules)

    assert loader.run(staged, force=True).filter("decision = 'skipped'").isEmpty()
    assert_loaded(schema, files, concept_rules)


def parse_pack_row(row: tuple) -> tuple | None:
    *text_values, units, gtin, refrigerated, current = row
    length_limits = zip([*text_values, gtin], (20, 20, 11, 120, 120, 120))
    if any(len(text or "") > max_length for text, max_length in length_limits):
        return None
    if not {refrigerated, current} <= {"0", "1", None}:
        return None
    if units is not None:
        overflow_threshold = Decimal("99999999999999.99995")
        if (
            not plain.NUMBER_PATTERN.fullmatch(units)
            or abs(Decimal(units)) >= overflow_threshold
        ):
            return None
        units = Decimal(units).quantize(Decimal("0.0001"), ROUND_HALF_UP)
    return (
        *text_values,
        units,
        gtin,
        *[flag and int(flag) for flag in (refrigerated, current)],
    )


def test_typed_load_casts_to_declared_types_and_rejects_invalid_rows(spark, data):
    packs_df = queries.concept_typed_load(spark, data.path)
    files = [
        file
        for file in plain.staged_files(data)
        if file.table_name.endswith("productpack")
    ]
    parsed_rows = [
        parse_pack_row(row) for file in files for row in file.values(packs_df.columns)
    ]
    assert_rows_equal(packs_df, filter(None, parsed_rows))
    rejects_df = spark.table("dim.rxnorm_rejects").filter(
        "table_name = 'rxnorm_dim_productpack'"
    )
    assert rejects_df.count() == parsed_rows.count(None)


def test_typed_load_sorts_by_lookup_key_and_supports_append(staged, schema):
    typed_loading.load_concept_tables(staged, schema)
    initial_rows = schema.read("rxnorm_dim_product").collect()
    assert initial_rows == sorted(
        initial_rows, key=lambda product: product.ingredient_rxcui or ""
    )
    typed_loading.load_concept_tables(staged, schema, append=True)
    assert_rows_equal(schema.read("rxnorm_dim_product"), initial_rows * 2)


def test_typed_load_requires_all_three_tables(staged, schema):
    with pytest.raises(FileNotFoundError, match="rxnorm_dim_product$"):
        typed_loading.load_concept_tables(
            staged.filter("table_name <> 'rxnorm_dim_product'"), schema
        )


def test_type_inference_matches_reference(spark, data):
    expected = []
    for (table, column), cells in plain.group_cells_by_column(data).items():
        values = list(filter(None, cells))
        max_length = max(map(len, values), default=None)
        expected.append(
            (table, column, len(values), max_length, plain.infer_type(column, values))
        )
    assert_rows_equal(queries.column_type_inference(spark, data.path), expected)


def test_inferred_type_load_matches_reference(spark, data):
    expected = []
    for (table, column), cells in plain.group_cells_by_column(data).items():
        values = list(filter(None, cells))
        data_type = plain.infer_type(column, values)
        invalid_values = [
            value for value in values if not plain.is_castable(value, data_type)
        ]
        counts = (
            len(cells) - len(values),
            len(values) - len(invalid_values),
            len(invalid_values),
        )
        expected.append(
            (table, column, data_type, *counts, min(invalid_values, default=None))
        )
    assert_rows_equal(queries.inferred_type_load(spark, data.path), expected)

    files = [
        file for file in plain.staged_files(data) if file.table_name == "ob_fact_patent"
    ]
    columns = ["file_date", "drug_product_flag"]
    rows = [
        (plain.to_date(day), plain.to_flag(flag))
        for f in files
        for day, flag in f.values(columns)
    ]
    assert_rows_equal(spark.table("typed.ob_fact_patent").select(*columns), rows)


def test_sanitize_identifiers_avoids_collisions_and_preserves_valid_names():
    assert typed_loading.sanitize_identifiers(["Note", "note", "", "../x y"]) == {
        "Note": "note_",
        "note": "note",
        "": "unnamed",
        "../x y": "x_y",
    }
