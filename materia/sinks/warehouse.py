"""Load tables into warehouse schemas in the Spark catalog or a JDBC database."""

import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from materia.storage import (
    list_completed_partitions,
    count_data_files,
    make_folder,
    write_success_marker,
    list_partition_values,
)
from materia.workspace import run_with_metrics, run_concurrently_by_key

log = logging.getLogger(__name__)

DEFAULT_SCHEMA = "raw"

# Rows per JDBC insert batch.
JDBC_BATCH_ROWS = 1000

# Sentinel row count that distinguishes a failed table from a skipped one in a load summary.
FAILED_ROWS = -1

ColumnTypes = Mapping[str, str]


class Schema(Protocol):
    """A target schema that tables are loaded into."""

    name: str

    def create(self) -> None:
        """Create the schema if it does not exist."""

    def write(
        self,
        table: str,
        df: DataFrame,
        append: bool = False,
        types: ColumnTypes | None = None,
    ) -> None:
        """Overwrite or append to a table. `types` overrides the SQL types of a new table."""


def quoted(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _build_column_ddl(df: DataFrame, types: ColumnTypes | None = None) -> str:
    column_types = {**dict(df.dtypes), **(types or {})}
    return (
        "("
        + ", ".join(f"{quoted(name)} {dtype}" for name, dtype in column_types.items())
        + ")"
    )


@dataclass(frozen=True)
class CatalogSchema:
    """Parquet tables in the Spark catalog, stored under `location` or the catalog's default location.

    An overwrite goes to `<table>/version=<n>`, and the table is repointed only after the write
    completes, so a failed load leaves the existing data readable. Earlier versions may be expired.
    """

    spark: SparkSession
    name: str = DEFAULT_SCHEMA
    location: str | None = None

    def create(self) -> None:
        location = self._location_clause(self.location) if self.location else ""
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted(self.name)} {location}")

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self._qualified(table))

    def write(
        self,
        table: str,
        df: DataFrame,
        append: bool = False,
        types: ColumnTypes | None = None,
    ) -> None:
        if append:
            self._ready_to_append(table, df, types).write.insertInto(
                self._qualified(table)
            )
            return
        self._refuse_managed(table)
        table_root = self._home(table)
        column_ddl = _build_column_ddl(df, types)
        versions = [
            int(version)
            for (version,) in list_partition_values(self.spark, table_root, "version")
        ]
        folder = f"{table_root}/version={max(versions, default=0) + 1}"
        df.write.parquet(folder)
        write_success_marker(self.spark, folder)
        self.spark.sql(f"DROP TABLE IF EXISTS {self._qualified(table)}")
        self._create_table(table, column_ddl, folder)

    def replace_parts(self, table: str, df: DataFrame, partition_col: str) -> None:
        """Overwrite only the partitions present in `df`, in a table partitioned by `partition_col`.

        The new partitions are committed after all tasks succeed.
        """
        self._refuse_managed(table)
        name = self._qualified(table)
        folder = f"{self._home(table)}/by_{partition_col}"
        writer = df.hint("rebalance", partition_col).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(folder, mode="overwrite", partitionBy=partition_col)
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.sql(
            f"CREATE TABLE {name} {_build_column_ddl(df)} USING parquet "
            f"PARTITIONED BY ({quoted(partition_col)}) {self._location_clause(folder)}"
        )
        self.spark.catalog.recoverPartitions(name)

    def append_once(self, table: str, df: DataFrame, load_id: str) -> None:
        """Append rows idempotently, so a retry creates no duplicates even after a crash.

        Each load writes to its own subfolder of the table, which a retry overwrites.
        """
        name = self._qualified(table)
        df = self._ready_to_append(table, df)
        metadata_rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
        metadata = {row.col_name: row.data_type for row in metadata_rows}
        if (
            "recursivefilelookup=true"
            not in metadata.get("Storage Properties", "").lower()
        ):
            raise ValueError(
                f"{name} ignores sub-folders; create it with recursiveFileLookup"
            )
        folder = f"{metadata['Location']}/load-{load_id}"
        df.write.parquet(folder, mode="overwrite")
        self.spark.catalog.refreshTable(name)

    def _qualified(self, table: str) -> str:
        return f"{quoted(self.name)}.{quoted(table)}"

    def _home(self, table: str) -> str:
        """Return the root folder that contains all versions of a table."""
        root = (
            self.location
            or self.spark.catalog.getDatabase(quoted(self.name)).locationUri
        )
        return f"{root}/{table}"

    def _location_clause(self, folder: str) -> str:
        folder = make_folder(self.spark, folder)
        return "LOCATION '" + folder.replace("\\", "\\\\").replace("'", "\\'") + "'"

    def _create_table(self, table: str, column_ddl: str, folder: str) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._qualified(table)} {column_ddl} USING parquet "
            f"OPTIONS (recursiveFileLookup 'true') {self._location_clause(folder)}"
        )

    def _refuse_managed(self, table: str) -> None:
        """Reject managed tables: dropping one would delete its folder, including the new version."""
        catalog = self.spark.catalog
        name = self._qualified(table)
        if catalog.tableExists(name) and catalog.getTable(name).tableType == "MANAGED":
            raise ValueError(
                f"{name} is managed by the catalog; drop it before loading into it"
            )

    def _stored_columns(self, folder: str) -> str | None:
        if count_data_files(self.spark, folder) == 0:
            return None
        try:
            return _build_column_ddl(
                self.spark.read.parquet(folder, recursiveFileLookup=True)
            )
        except AnalysisException as error:
            # The folder may contain only hidden files left by a crashed write.
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return None

    def _ready_to_append(
        self, table: str, df: DataFrame, types: ColumnTypes | None = None
    ) -> DataFrame:
        """Ensure the table exists, validate the schema of `df`, and reorder its columns to match.

        If the table is missing from the catalog but its files remain, the schema is inferred from
        those files, so a folder never mixes files with different schemas.
        """
        if not self.spark.catalog.tableExists(self._qualified(table)):
            table_root = self._home(table)
            folder = f"{table_root}/version={max(list_completed_partitions(self.spark, table_root, 'version'), default=0)}"
            column_ddl = self._stored_columns(folder) or _build_column_ddl(df, types)
            self._create_table(table, column_ddl, folder)
        existing_df = self.read(table)
        if dict(existing_df.dtypes) != dict(df.dtypes):
            raise ValueError(
                f"can't append {df.dtypes} to {table}, which has {existing_df.dtypes}"
            )
        return df.select(*map(quoted, existing_df.columns))


@dataclass(frozen=True)
class JdbcSchema:
    """A relational database schema, written with at most `connections` open connections per table.

    `options` are Spark's JDBC options, such as `user` and `password`. An overwrite goes to the
    staging table `<table>_incoming`, which is renamed only after the write completes, so a failed
    write preserves the existing data. Identifiers must match the case stored in the database.
    """

    spark: SparkSession
    url: str = field(repr=False)
    name: str = DEFAULT_SCHEMA
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def create(self) -> None:
        self._execute(f"CREATE SCHEMA IF NOT EXISTS target.{quoted(self.name)}")

    def write(
        self,
        table: str,
        df: DataFrame,
        append: bool = False,
        types: ColumnTypes | None = None,
    ) -> None:
        options = {
            "batchsize": str(JDBC_BATCH_ROWS),
            "numPartitions": str(self.connections),
        }
        column_defs = [
            f"{quoted(name)} {dtype}" for name, dtype in (types or {}).items()
        ]
        if column_defs:
            options["createTableColumnTypes"] = ", ".join(column_defs)
        options |= self.options
        if append:
            df.write.jdbc(self.url, f"{self.name}.{table}", "append", options)
            return
        schema = quoted(self.name)
        staging_table = f"{table}_incoming"
        df.write.jdbc(self.url, f"{self.name}.{staging_table}", "overwrite", options)
        self._execute(
            f"DROP TABLE IF EXISTS target.{schema}.{quoted(table)}",
            f"ALTER TABLE target.{schema}.{quoted(staging_table)} RENAME TO {schema}.{quoted(table)}",
        )

    def _execute(self, *statements: str) -> None:
        """Run SQL statements with the database registered as the `target` catalog."""
        # Use a separate session to keep credentials out of the caller's configuration.
        session = self.spark.newSession()
        catalog_key = "spark.sql.catalog.target"
        session.conf.set(
            catalog_key,
            "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog",
        )
        for option, value in {**self.options, "url": self.url}.items():
            session.conf.set(f"{catalog_key}.{option}", value)
        for statement in statements:
            session.sql(statement)


@dataclass(frozen=True)
class TableLoadResult:
    """Row count and extra `metrics` for one table load, or FAILED_ROWS and the `error` on failure."""

    rows: int = 0
    metrics: Mapping[str, object] = field(default_factory=dict)
    error: Exception | None = None


def load_tables(
    target: Schema,
    tables: Mapping[str, DataFrame],
    append: bool = False,
    metrics: Callable[[DataFrame], Mapping[str, Column]] = lambda df: {},
    filled: Collection[str] = (),
) -> dict[str, TableLoadResult]:
    """Load independent tables concurrently, collecting row counts and `metrics` during the write.

    Empty inputs are skipped, so a failed export can't overwrite good data. Tables in `filled` are
    known to be non-empty and bypass that check. A failed table doesn't stop the others; see
    `raise_first_error`.
    """

    def load_table(name: str) -> TableLoadResult:
        df = tables[name]
        try:
            if name not in filled and df.isEmpty():
                log.warning("%s.%s left alone: nothing to load", target.name, name)
                return TableLoadResult()
            _, observed_metrics = run_with_metrics(
                lambda observed_df: target.write(name, observed_df, append),
                df,
                rows=F.count("*"),
                **metrics(df),
            )
        except Exception as error:
            log.exception("%s.%s failed to load", target.name, name)
            return TableLoadResult(FAILED_ROWS, error=error)
        return TableLoadResult(observed_metrics.pop("rows"), observed_metrics)

    target.create()
    if not tables:
        return {}
    return run_concurrently_by_key(
        next(iter(tables.values())).sparkSession, load_table, tables
    )


class TableLoadError(RuntimeError):
    """Raised when one or more tables fail to load. Those tables retain their existing data."""


def raise_first_error(results: Mapping[str, TableLoadResult]) -> None:
    """Raise a `TableLoadError` listing any failed tables, chained from the first one's error."""
    failed_tables = [
        name for name, result in results.items() if result.error is not None
    ]
    if failed_tables:
        raise TableLoadError(f"failed to load {', '.join(failed_tables)}") from results[
            failed_tables[0]
        ].error
