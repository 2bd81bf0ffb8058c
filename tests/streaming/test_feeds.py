import pyarrow.parquet as pq

from materia.streaming.feeds import backfill, read_parquet_stream
from materia.streaming.runner import append_stream
from tests.support.data import assert_rows_equal, collect_tuples


def test_backfill_splits_single_file_into_micro_batches(spark, awkward, tmp_path):
    result_df = append_stream(
        backfill(spark, awkward.path, "lookup_names"), str(tmp_path)
    )
    assert_rows_equal(result_df, collect_tuples(awkward.table("lookup_names")))
    assert len(list((tmp_path / "table").glob("batch-*"))) == 3


def test_backfill_reads_multi_file_table_in_place(spark, awkward, tmp_path):
    table_dir = tmp_path / "lookup_names.parquet"
    table_dir.mkdir()
    for index in range(6):
        pq.write_table(
            awkward.table("lookup_names")[index::6], table_dir / f"{index}.parquet"
        )

    file_names_df = backfill(spark, str(tmp_path), "lookup_names").selectExpr(
        "_metadata.file_name"
    )
    result_df = append_stream(file_names_df, str(tmp_path / "job"))
    assert_rows_equal(
        result_df.distinct(), [(f"{index}.parquet",) for index in range(6)]
    )
    assert len(list((tmp_path / "job" / "table").glob("batch-*"))) == 3


def test_empty_source_directory_produces_empty_table(spark, tmp_path):
    (tmp_path / "incoming").mkdir()
    stream_df = read_parquet_stream(spark, str(tmp_path / "incoming"), "lookup_names")
    assert append_stream(stream_df, str(tmp_path / "job")).isEmpty()
