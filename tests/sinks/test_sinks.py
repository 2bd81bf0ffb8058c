"""Tests for sinks. Synthetic truncated files simulate writes interrupted by a crash."""

import os
from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from materia.sinks import keyed_table
from materia.sinks.files import read_csv, write_csv
from materia.sinks.warehouse import (
    JdbcSchema,
    TableLoadError,
    load_tables,
    raise_first_error,
)
from materia.sources.tables import create_summary_df
from tests.support.data import assert_rows_equal


def test_csv_round_trip(spark, tmp_path):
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
        "NULL",
        " pad ",
        "a\0b",
    ]
    rows = [(text, text, date(999, 1, 5)) for text in texts] * 2 + [(None, None, None)]
    df = create_summary_df(spark, rows, "first string, second string, day date")
    write_csv(df, str(tmp_path), "table")
    assert_rows_equal(read_csv(spark, str(tmp_path), "table", df.schema), rows)


def test_failed_table_load_does_not_block_other_tables(spark, schema):
    failing_df = spark.range(3).select(
        F.assert_true(F.col("id") < 2).cast("string").alias("text")
    )
    results = load_tables(schema, {"broken": failing_df, "sound": spark.range(3)})
    assert results["broken"].error is not None
    assert results["sound"].rows == schema.read("sound").count() == 3


def test_append_matches_columns_by_name_and_rejects_schema_mismatch(spark, schema):
    schema.create()
    schema.write(
        "pairs", create_summary_df(spark, [("a", "b")], "left string, right string")
    )
    schema.write(
        "pairs",
        create_summary_df(spark, [("d", "c")], "right string, left string"),
        append=True,
    )
    assert_rows_equal(schema.read("pairs"), [("a", "b"), ("c", "d")])
    with pytest.raises(ValueError, match="can't append"):
        schema.write("pairs", spark.range(1), append=True)


def test_append_preserves_schema_and_data_of_table_dropped_from_catalog(spark, schema):
    schema.create()
    schema.write("ids", spark.range(1))
    spark.sql(f"DROP TABLE {schema.name}.ids")
    with pytest.raises(ValueError, match="can't append"):
        schema.write("ids", spark.range(1).selectExpr("string(id) AS id"), append=True)
    schema.write("ids", spark.range(1, 2), append=True)
    assert_rows_equal(schema.read("ids"), [(0,), (1,)])


def test_append_once_recovers_from_crash_during_first_write(spark, schema):
    stale_temp_dir = Path(schema.location, "ids", "load-1", "_temporary")
    stale_temp_dir.mkdir(parents=True)
    (stale_temp_dir / "part-0.parquet").write_bytes(b"PAR1 cut off")
    schema.create()
    schema.append_once("ids", spark.range(2), "1")
    assert_rows_equal(schema.read("ids"), [(0,), (1,)])


def test_relative_location_resolves_against_working_directory(spark, schema, tmp_path):
    relative_schema = replace(schema, location=os.path.relpath(tmp_path / "it's here"))
    load_tables(relative_schema, {"ids": spark.range(1)})
    assert list((tmp_path / "it's here" / "ids").glob("version=1/*.parquet"))


def test_append_once_rejects_table_that_ignores_subdirectories(spark, schema):
    schema.create()
    spark.range(1).write.saveAsTable(f"{schema.name}.foreign_table")
    with pytest.raises(ValueError, match="ignores sub-folders"):
        schema.append_once("foreign_table", spark.range(1), "1")


def test_jdbc_writes_set_batch_size_and_partition_limit(spark, monkeypatch):
    calls = []
    monkeypatch.setattr(
        DataFrameWriter, "jdbc", lambda writer, *args: calls.append(args)
    )
    # The URL and password are dummy values; no connection is opened.
    target = JdbcSchema(
        spark, "jdbc:postgresql://db.invalid/drugs", options={"password": "made-up"}
    )
    target.write("ids", spark.range(1), append=True, types={"id": "INT"})

    options = {
        "batchsize": "1000",
        "numPartitions": "8",
        "createTableColumnTypes": "`id` INT",
    }
    assert calls == [
        (target.url, "raw.ids", "append", {**options, "password": "made-up"})
    ]
    assert "made-up" not in repr(target)


def test_jdbc_table_is_replaced_only_after_staging_write_succeeds(spark, monkeypatch):
    def fake_jdbc_write(writer, url, table, mode, options):
        operations.append(f"{mode} {table}")
        if "broken" in table:
            raise OSError("connection lost")

    # The session is a stub that records SQL statements, and the URL is a dummy value.
    operations = []
    session = SimpleNamespace(
        conf=SimpleNamespace(set=lambda *_: None), sql=operations.append
    )
    monkeypatch.setattr(DataFrameWriter, "jdbc", fake_jdbc_write)
    target = JdbcSchema(
        SimpleNamespace(newSession=lambda: session), "jdbc:postgresql://db.invalid/x"
    )
    target.create()
    with pytest.raises(OSError):
        target.write("broken", spark.range(1))
    target.write("ids", spark.range(1))
    assert operations == [
        "CREATE SCHEMA IF NOT EXISTS target.`raw`",
        "overwrite raw.broken_incoming",
        "overwrite raw.ids_incoming",
        "DROP TABLE IF EXISTS target.`raw`.`ids`",
        "ALTER TABLE target.`raw`.`ids_incoming` RENAME TO `raw`.`ids`",
    ]


def test_write_csv_limits_records_per_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("materia.sinks.files.CSV_FILE_RECORDS", 4)
    write_csv(spark.range(10, numPartitions=1), str(tmp_path), "ids")
    line_counts = sorted(
        len(path.read_text().splitlines()) for path in tmp_path.glob("ids/*.csv")
    )
    assert line_counts == [3, 5, 5]
    assert_rows_equal(
        read_csv(spark, str(tmp_path), "ids"), [(str(number),) for number in range(10)]
    )


def test_keyed_table_handles_snapshots_replays_and_incomplete_writes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_LAYERS", 2)

    def make_batch(*keys):
        return create_summary_df(
            spark, [(key, 1) for key in keys], "key string, seen bigint"
        )

    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("seen").alias("seen"))

    table = keyed_table.KeyedTable(
        spark, str(tmp_path), make_batch().schema, ["key"], buckets=1
    )
    assert table.read().isEmpty()
    for version, keys in [
        (0, ["a", "b", None]),
        (1, ["a"]),
        (2, [None]),
        (2, [None]),
        (3, ["a", "c"]),
    ]:
        table.merge(make_batch(*keys), sum_by_key, version)
    (tmp_path / "version=4/bucket=0/whole=true").mkdir(parents=True)
    (tmp_path / "version=4/bucket=0/whole=true/part-0.parquet").write_bytes(
        b"PAR1 cut off"
    )

    assert table.next_version() == 4
    assert_rows_equal(table.read(), [("a", 3), ("b", 1), (None, 2), ("c", 1)])
    assert {path.split("/")[-4] for path in table.read().inputFiles()} == {
        "version=2",
        "version=3",
    }


def test_single_key_merge_reads_and_writes_one_bucket(spark, tmp_path):
    table = keyed_table.KeyedTable(spark, str(tmp_path), spark.range(0).schema, ["id"])
    table.upsert(spark.range(200), 0)
    buckets_read = set()

    def deduplicate(df):
        buckets_read.update(
            path.split("/")[-3] for path in df.inputFiles() if "version=0" in path
        )
        return df.distinct()

    table.merge(spark.range(1), deduplicate, 1)
    assert (
        buckets_read == {path.name for path in tmp_path.glob("version=1/bucket=*")}
        and len(buckets_read) == 1
    )
    assert table.read().count() == 200


def test_failed_overwrite_reports_table_name_and_preserves_existing_rows(spark, schema):
    load_tables(schema, {"ids": spark.range(3)})
    failing_df = spark.range(0, 9, 1, 3).selectExpr(
        "if(id < 8, id, raise_error('made up')) AS id"
    )
    results = load_tables(schema, {"ids": failing_df})
    assert results["ids"].rows == -1
    with pytest.raises(TableLoadError, match="ids"):
        raise_first_error(results)
    assert_rows_equal(schema.read("ids"), [(0,), (1,), (2,)])
    load_tables(schema, {"ids": spark.range(1)})
    assert_rows_equal(schema.read("ids"), [(0,)])
