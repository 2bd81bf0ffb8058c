"""Test the biologics folder jobs against a plain Python reference implementation."""

from materia.plans.biologics import queries, sql
from materia.sources.listings import read_listings
from materia.sources.tables import read_table
from tests.support import plain_files as plain
from tests.support.data import assert_rows_equal, assert_table_equal, collect_tuples


def test_standalone_listings_are_parsed_into_cells(spark, data):
    expected = []
    for file in plain.iter_standalone_listings(data):
        header, valid_rows, _ = plain.read_listing(file["content"])
        expected += [
            (file["file_id"], row_no, column_no, *cell)
            for row_no, cells in enumerate(valid_rows, start=1)
            for column_no, cell in enumerate(zip(header, cells), start=1)
        ]
    assert_rows_equal(queries.preamble_csv_read(spark, data.path), expected)


def test_ragged_record_audit_counts_records_by_outcome(spark, data):
    audit_df = queries.ragged_record_audit(spark, data.path)
    expected = []
    for file in plain.iter_standalone_listings(data):
        _, _, outcome_counts = plain.read_listing(file["content"])
        expected.append(
            (file["file_id"], *[outcome_counts[name] for name in audit_df.columns[1:]])
        )
    assert_rows_equal(audit_df, expected)


def curated_files(data) -> list[dict]:
    return [
        {**file, "table": file["file_name"].lower()[:-4]}
        for file in data.rows("landed_files")
        if file["folder"] == "biologics"
        and plain.CURATED_FILE_PATTERN.fullmatch(file["file_name"])
    ]


def test_falls_back_to_approval_date_when_no_row_has_a_licensure_date(
    spark, sample, tmp_path
):
    rows = [
        {
            "bla_number": "1",
            "approval_date": "2020-01-05",
            "date_of_first_licensure": "N/A",
        },
        {"bla_number": "2", "approval_date": "2021-01-05"},
    ]
    data = sample.derive(tmp_path, biologic_listings=rows)
    applications_df = queries.pb_dim_application(spark, data.path)
    assert (
        applications_df.filter("original_licensure_date = last_update_date").count()
        == 2
    )
    assert_table_equal(applications_df, data.query(sql.APPLICATION_DIMENSION))
