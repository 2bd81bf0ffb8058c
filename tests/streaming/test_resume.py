"""Tests that streams recover correctly from a failure between a batch write and its commit."""

from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from materia.plans.approved.history import ProductStore, split_by_arrival_time
from materia.plans.approved.sql import CURRENT_PRODUCT_TABLE, PATENT_FACT
from materia.plans.biologics.sql import PRODUCT_DIMENSION
from materia.sources.rules import read_header_rules
from materia.sources.tables import read_table
from materia.streaming import approved, biologics, concepts, queries, sql
from materia.streaming.feeds import read_parquet_stream
from tests.support import plain_files as plain
from tests.support.data import assert_rows_equal, assert_table_equal, collect_tuples


def inject_failure_after_batch(
    failing_batch_id: int, patch: pytest.MonkeyPatch
) -> None:
    foreach_batch = DataStreamWriter.foreachBatch

    def patched_foreach_batch(writer, write_batch):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id == failing_batch_id:
                raise InterruptedError

        return foreach_batch(writer, write_then_fail)

    patch.setattr(DataStreamWriter, "foreachBatch", patched_foreach_batch)


@pytest.mark.parametrize(
    ("job", "tables", "expected"),
    [
        (approved.append_patents, ["drug_patents"], PATENT_FACT),
        (approved.roll_up_applications, ["drug_products"], sql.APPLICATION_ROLLUP),
        (approved.watch_orphans, ["drug_patents", "drug_products"], sql.ORPHAN_STATUS),
        (concepts.track_pack_codes, ["service_responses"], sql.TRACKED_PACK_CODES),
        (concepts.track_health, ["service_responses"], sql.SERVICE_HEALTH),
    ],
    ids=["patents", "applications", "orphans", "pack codes", "health"],
)
def test_resumes_from_checkpoint(
    spark, awkward, tmp_path: Path, monkeypatch, job, tables, expected
):
    def write_input_chunk(chunk_index: int) -> None:
        for name in tables:
            table = awkward.table(name)
            (tmp_path / name).mkdir(exist_ok=True)
            pq.write_table(
                table[chunk_index::3], tmp_path / name / f"{chunk_index}.parquet"
            )

    def run_job():
        streams = [
            read_parquet_stream(spark, str(tmp_path / name), name, 1) for name in tables
        ]
        return job(*streams, str(tmp_path / "job"))

    write_input_chunk(2)
    write_input_chunk(0)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_failure_after_batch(1, patch)
        run_job()
    write_input_chunk(1)
    assert_table_equal(run_job(), awkward.query(expected))


def test_products_streamed_from_landed_files_match_reference(spark, data):
    rows_by_file = defaultdict(list)
    for row in plain.listing_rows(data):
        rows_by_file[row["file_id"]].append(row)
    releases = defaultdict(list)
    for rows in rows_by_file.values():
        for product in collect_tuples(
            data.query(PRODUCT_DIMENSION, biologic_listings=rows)
        ):
            releases[product].append(rows[0]["release_date"])
    expected = [
        (*product, len(dates), min(dates), max(dates))
        for product, dates in releases.items()
    ]
    assert_rows_equal(queries.stream_biologics_folder(spark, data.path), expected)


def test_release_merge_is_order_independent_and_idempotent(spark, awkward, tmp_path):
    early_df, late_df = split_by_arrival_time(
        read_table(spark, awkward.path, "drug_products"), 2
    )
    for batch_df in (late_df, early_df, late_df):
        store = ProductStore(spark, str(tmp_path))
        store.apply(batch_df)

    assert_table_equal(store.current.read(), awkward.query(CURRENT_PRODUCT_TABLE))
    missing_key_rows = [
        (row["row_id"],)
        for row in awkward.rows("drug_products")
        if not (plain.clean(row["appl_no"]) and plain.clean(row["product_no"]))
    ]
    assert_rows_equal(store.rejects.read().select("row_id"), missing_key_rows)


def test_files_are_not_double_counted_after_restart(
    spark, awkward, tmp_path, monkeypatch
):
    listing = next(
        row
        for row in awkward.rows("landed_files")
        if row["file_name"] == "Listing 2.CSV"
    )
    (tmp_path / "in").mkdir()
    for file_id in range(3):
        listing_table = awkward.shaped(
            "landed_files", [{**listing, "file_id": file_id}]
        )
        pq.write_table(listing_table, tmp_path / "in" / f"{file_id}.parquet")

    def run_job():
        stream_df = read_parquet_stream(spark, str(tmp_path / "in"), "landed_files", 1)
        rules = read_header_rules(spark, awkward.path)["biologics"]
        return biologics.track_distinct_products(
            stream_df, rules, str(tmp_path / "job")
        )

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_failure_after_batch(1, patch)
        run_job()
    assert_rows_equal(run_job().select("files").distinct(), [(3,)])
