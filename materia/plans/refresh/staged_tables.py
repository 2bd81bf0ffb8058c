"""Read and validate staged tables between the ingest and load steps."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from materia.operators import integrity
from materia.operators.combine import union_all
from materia.operators.integrity import TableRule, evidence_struct
from materia.sources.tables import create_summary_df
from materia.storage import is_complete
from materia.workspace import run_concurrently_by_key

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StagedTables:
    """The readable staged `tables`, and the names of those that exist but are `unreadable`."""

    tables: dict[str, DataFrame]
    unreadable: frozenset[str]


def read_staged_tables(
    spark: SparkSession, staging_dir: str, rules: Sequence[TableRule]
) -> StagedTables:
    """Read the Parquet table for each rule. Partially written tables are treated as missing."""

    def try_read_table(name: str) -> DataFrame | None:
        try:
            return spark.read.parquet(f"{staging_dir}/{name}")
        except (PySparkException, Py4JJavaError) as error:
            log.error("%s/%s is unreadable: %s", staging_dir, name, error)
            return None

    names = [
        rule.table_name
        for rule in rules
        if is_complete(spark, f"{staging_dir}/{rule.table_name}")
    ]
    results = run_concurrently_by_key(spark, try_read_table, names)
    tables = {name: df for name, df in results.items() if df is not None}
    return StagedTables(tables, frozenset(results.keys() - tables.keys()))


def validate_staged_tables(
    spark: SparkSession, staged: StagedTables, rules: Sequence[TableRule]
) -> DataFrame:
    """Run integrity checks for every rule, scanning each table once and only its key columns."""
    metadata_rows, evidence_dfs = [], []
    for rule in rules:
        name = rule.table_name
        df = staged.tables.get(rule.table_name)
        if df is None:
            kind = (
                integrity.UNREADABLE
                if name in staged.unreadable
                else integrity.EXPECTED
            )
            metadata_rows.append((name, kind, [], 0))
            continue
        columns = set(df.columns)
        metadata_rows.append((name, integrity.PRESENT, [], 0))
        for column in set(rule.required_columns) - columns:
            metadata_rows.append((name, integrity.ABSENT_COLUMN, [column], 0))
        probes = [
            p
            for p in integrity.get_required_probes(rule, rules)
            if columns.issuperset(p.columns)
        ]
        evidence_exprs = [
            evidence_struct(p.table_name, p.kind, F.array(*p.columns)) for p in probes
        ]
        if all(probe.kind == integrity.PARENT for probe in probes):
            evidence_exprs.append(evidence_struct(name, integrity.PRESENT))
        evidence_dfs.append(df.select(F.inline(F.array(*evidence_exprs))))
    metadata_df = create_summary_df(spark, metadata_rows, integrity.EVIDENCE_SCHEMA)
    return integrity.run_checks(union_all([metadata_df, *evidence_dfs]))
