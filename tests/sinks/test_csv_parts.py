"""Tests for CSV partition overwrites. The edge-case values and truncated files are synthetic."""

from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from materia.sinks.files import replace_csv_partitions, write_csv
from materia.sources.tables import create_summary_df
from materia.workspace import generate_run_id
from tests.support.data import (
    assert_rows_equal,
    to_csv_values,
    read_written_csv,
    settings,
)

COLUMNS = ["text", "day"]
DAY = date(2020, 1, 5)
LARGE_ROWS = [(f"{number:0500}", DAY) for number in range(3000)]


def replace(spark, output_dir, partitions, key_type="long"):
    """Overwrite `partitions` (partition value to rows) and check the returned row counts."""
    all_rows = [(key, *row) for key, rows in partitions.items() for row in rows]
    df = create_summary_df(spark, all_rows, f"part {key_type}, text string, day date")
    keys_df = create_summary_df(
        spark, [(key,) for key in partitions], f"part {key_type}"
    )
    counts_df = replace_csv_partitions(df, keys_df, str(output_dir), "table")
    assert_rows_equal(counts_df, [(key, len(rows)) for key, rows in partitions.items()])


def assert_partitions_written(output_dir, partitions):
    dir_names = {path.name for path in (output_dir / "table").glob("part=*")}
    assert dir_names == {f"part={key}" for key in partitions}
    for key, rows in partitions.items():
        partition_dir = output_dir / "table" / f"part={key}"
        assert list(partition_dir.glob("*.csv"))
        assert_rows_equal(read_written_csv(partition_dir, COLUMNS), to_csv_values(rows))


def test_small_partitions_on_local_filesystem_write_one_file_each(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        DataFrameWriter, "csv", lambda *_, **__: pytest.fail("slow per folder")
    )
    for run in range(2):
        partitions = {
            key: [(f"run {run}", DAY)] * ((key + run) % 3) for key in range(-2, 40)
        }
        replace(spark, tmp_path, partitions)
        assert_partitions_written(tmp_path, partitions)
        assert len(list(tmp_path.glob("table/*/*"))) == len(partitions)


def test_small_partitions_on_non_local_filesystem_are_distributed_across_tasks(
    spark, tmp_path
):
    mount_table = f"store{generate_run_id()}"
    config_key = f"fs.viewfs.mounttable.{mount_table}.link./out"
    spark._jsc.hadoopConfiguration().set(config_key, tmp_path.as_uri())
    partitions = {key: [("a", DAY)] * (key % 2) for key in range(40)}
    replace(spark, f"viewfs://{mount_table}/out", partitions)
    assert_partitions_written(tmp_path, partitions)
    for digits in ("02468", "13579"):
        output_files = tmp_path.glob(f"table/part=*[{digits}]/part-*.csv")
        assert len({path.name.split("-")[1] for path in output_files}) > 1


def test_small_partition_bytes_match_unpartitioned_write(spark, tmp_path):
    texts = [
        "007",
        'a,"b"',
        "x\ny",
        "x\r\ny",
        "x\ry",
        "#1",
        "\\",
        '\\"',
        "é😀",
        " pad ",
        "a\0b",
    ]
    rows = [
        (1, text, day, text)
        for text in [*texts, "", None]
        for day in (date(999, 1, 5), None)
    ]
    df = create_summary_df(
        spark, rows, "part long, first string, day date, `a, b` string"
    )
    output_dir = tmp_path / "it's 100% é"
    replace_csv_partitions(df, df.select("part").distinct(), str(output_dir), "table")
    write_csv(df.drop("part").coalesce(1), str(output_dir), "whole")
    (partition_csv,), (table_csv,) = output_dir.glob(
        "table/part=1/*.csv"
    ), output_dir.glob("whole/*.csv")
    actual = partition_csv.read_bytes().split(b"\n")
    expected = table_csv.read_bytes().split(b"\n")
    assert (actual[0], sorted(actual)) == (expected[0], sorted(expected))


def test_small_partitions_preserve_row_order(spark, tmp_path):
    rows = [(text, DAY) for text in "bca"]
    replace(spark, tmp_path, dict.fromkeys(range(1000), rows))
    for key in range(1000):
        assert read_written_csv(
            tmp_path / f"table/part={key}", COLUMNS
        ) == to_csv_values(rows)


def test_overwrite_leaves_no_stale_rows_when_partition_size_changes(spark, tmp_path):
    unchanged = {3: [("kept", DAY)]}
    replace(spark, tmp_path, {1: [("old", DAY)], 2: LARGE_ROWS, **unchanged})
    for partitions in (
        {1: LARGE_ROWS, 2: []},
        {1: [("new", None)], 2: [("back", DAY)]},
    ):
        replace(spark, tmp_path, partitions)
        assert_partitions_written(tmp_path, partitions | unchanged)


def test_large_partition_is_written_by_multiple_tasks(spark, tmp_path):
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}):
        replace(spark, tmp_path, {1: LARGE_ROWS})
    assert_partitions_written(tmp_path, {1: LARGE_ROWS})
    assert len(list(tmp_path.glob("table/part=1/*.csv"))) > 1


def test_partition_is_overwritten_after_interrupted_write(spark, tmp_path):
    (tmp_path / "table/part=1").mkdir(parents=True)
    (tmp_path / "table/part=1/.1234.tmp").write_text("text,day\ncut o")
    replace(spark, tmp_path, {1: [("whole", DAY)]})
    assert_partitions_written(tmp_path, {1: [("whole", DAY)]})


def test_partition_values_are_escaped_to_prevent_path_traversal(spark, tmp_path):
    replace(
        spark, tmp_path, {"a/../../b": [("odd", DAY)], "c": [("plain", DAY)]}, "string"
    )
    assert_partitions_written(
        tmp_path, {"a%2F..%2F..%2Fb": [("odd", DAY)], "c": [("plain", DAY)]}
    )


def test_empty_input_writes_no_partitions(spark, tmp_path):
    replace(spark, tmp_path, {})
    assert_partitions_written(tmp_path, {})
