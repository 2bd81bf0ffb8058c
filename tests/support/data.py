"""Helpers for managing test data folders and comparing Spark output with expected results."""

import csv
import io
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from materia.sources.tables import SCHEMAS, create_summary_df

# Default values for columns that a test row does not set.
_COLUMN_DEFAULTS = {
    "release_date": date(2025, 1, 1),
    "received_at": datetime(2025, 1, 3),
    "fetched_at": datetime(2025, 1, 3),
    "http_status": 200,
}
_AUTO_ID_COLUMNS = ("row_id", "name_id", "file_id", "response_id")


class DataFolder:
    """A folder of input tables, readable without Spark."""

    def __init__(self, path: Path):
        self.path = str(path)

    def table(self, name: str) -> pa.Table:
        return pq.read_table(f"{self.path}/{name}.parquet")

    def rows(self, name: str) -> list[dict]:
        return self.table(name).to_pylist()

    def shaped(self, name: str, rows: Iterable[Mapping]) -> pa.Table:
        """Build an Arrow table from `rows` using the schema of input table `name`.

        Missing IDs are assigned sequentially. Other missing values use the column default or null.
        """
        rows_with_defaults = [
            {**_COLUMN_DEFAULTS, **dict.fromkeys(_AUTO_ID_COLUMNS, row_no), **row}
            for row_no, row in enumerate(rows, start=1)
        ]
        return pa.Table.from_pylist(rows_with_defaults, self.table(name).schema)

    def query(self, sql: str, **overrides: Iterable[Mapping]) -> pa.Table:
        """Run DuckDB SQL over the tables, replacing the rows of any named in `overrides`."""
        with duckdb.connect() as connection:
            for name in {name for name in SCHEMAS if name in sql} - overrides.keys():
                connection.read_parquet(f"{self.path}/{name}.parquet").create_view(name)
            for name, rows in overrides.items():
                connection.register(name, self.shaped(name, rows))
            return pa.table(connection.sql(sql))

    def derive(self, folder: Path, **tables: Iterable[Mapping]) -> "DataFolder":
        """Create a data folder from this one's config and `tables`, leaving other tables empty."""
        folder.mkdir(parents=True, exist_ok=True)
        config_tables = {
            name: self.rows(name) for name in ("table_rules", "header_aliases")
        }
        for name in SCHEMAS:
            rows = {**config_tables, **tables}.get(name, [])
            pq.write_table(self.shaped(name, rows), folder / f"{name}.parquet")
        return DataFolder(folder)


def _as_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def collect_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in _as_arrow(table).columns)))


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match, including duplicate counts and ignoring order."""
    actual_counts = Counter(
        collect_tuples(actual) if isinstance(actual, DataFrame) else map(tuple, actual)
    )
    expected_counts = Counter(map(tuple, expected))
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not (
        extra or missing
    ), f"{len(extra)} unexpected: {extra[:4]}\n{len(missing)} lacking: {missing[:4]}"


def assert_table_equal(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, column types and rows match, ignoring row order."""
    table = _as_arrow(actual)
    assert [(field.name, field.type) for field in table.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert_rows_equal(collect_tuples(table), collect_tuples(expected))


def read_written_csv(folder: Path, columns: Sequence[str]) -> list[list[str]]:
    """Read records from all CSV files in `folder`, asserting that each header matches `columns`."""
    records = []
    for path in folder.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file)
        assert header == list(columns)
        records += rows
    return records


def to_csv_values(rows: Iterable[Sequence]) -> list[list[str]]:
    """Format row values as they appear in CSV, with ISO dates and empty strings for nulls."""
    return [["" if cell is None else str(cell) for cell in row] for row in rows]


def evaluate(
    spark: SparkSession, column_fn, values: Sequence, data_type: str = "string"
) -> list:
    """Apply a column function to each of `values`."""
    column: Column = column_fn(F.col("value"))
    df = create_summary_df(spark, [(value,) for value in values], f"value {data_type}")
    return df.coalesce(1).select(column.alias("result")).toArrow()["result"].to_pylist()


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
