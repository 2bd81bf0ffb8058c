"""Overwrite warehouse tables with rows from staged CSV files."""

import logging
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from materia.operators.cells import flags_to_booleans
from materia.operators.integrity import TableRule, get_rules_for_areas
from materia.plans.staging.validation import parse_known_files
from materia.sinks.files import save
from materia.sinks.warehouse import Schema, load_tables
from materia.sources.staged import extract_table_rows
from materia.sources.tables import create_summary_df
from materia.workspace import run_with_metrics, new_run_folder

log = logging.getLogger(__name__)


def materialize_by_table(files_df: DataFrame) -> DataFrame:
    """Materialize parsed files, partitioned by table, to avoid reparsing and allow partition pruning.

    Logs a warning if any files are unreadable. Those are also written, along with their `fault`.
    """
    run_dir = new_run_folder(files_df.sparkSession, "staged")
    materialized_df, metrics = run_with_metrics(
        lambda rows: save(rows, run_dir, "parsed", "table_name"),
        files_df,
        faults=F.count("fault"),
    )
    if metrics["faults"]:
        log.warning(
            "unreadable staged files: %d, listed in %s/parsed",
            metrics["faults"],
            run_dir,
        )
    return materialized_df


def conform_rows(files_df: DataFrame, rule: TableRule) -> DataFrame:
    """Return a table's rows with exactly the rule's columns: flags as booleans, others as strings."""
    column_mapping = {name: name for name in rule.column_names}
    return flags_to_booleans(
        extract_table_rows(files_df, rule.table_name, column_mapping)
    )


def _cell_count_metrics(rows: DataFrame) -> dict[str, Column]:
    null_exprs = [f"int({name} IS NULL)" for name in rows.columns]
    true_exprs = [
        f"int({name} IS TRUE)" for name, dtype in rows.dtypes if dtype == "boolean"
    ]
    return {
        "null_cells": F.expr(f"sum({' + '.join(null_exprs)})"),
        "true_flags": F.expr(f"sum({' + '.join(['0', *true_exprs])})"),
    }


def replace_tables(
    staged_df: DataFrame,
    rules: Sequence[TableRule],
    target: Schema,
    areas: Collection[str] | None = None,
) -> DataFrame:
    """Overwrite each table in the selected source `areas` with the rows from all its staged files.

    Unreadable files are counted and skipped. Returns per-table load metrics. A table that fails to
    load keeps its existing rows and reports `rows_loaded` as -1.
    """
    rules = get_rules_for_areas(rules, areas)
    files_df = materialize_by_table(parse_known_files(staged_df, rules))
    tables = {rule.table_name: conform_rows(files_df, rule) for rule in rules}
    results = load_tables(target, tables, metrics=_cell_count_metrics)
    summary_df = create_summary_df(
        staged_df.sparkSession,
        [
            (
                name,
                result.rows,
                result.metrics.get("null_cells"),
                result.metrics.get("true_flags"),
            )
            for name, result in results.items()
        ],
        "table_name string, rows_loaded bigint, null_cells bigint, true_flags bigint",
    )
    file_counts_df = files_df.groupBy("table_name").agg(
        F.count_if(F.col("row_count") > 0).alias("files_loaded"),
        F.count("fault").alias("files_failed"),
    )
    return (
        summary_df.join(file_counts_df, "table_name", "left")
        .select("table_name", "files_loaded", "files_failed", *summary_df.columns[1:])
        .fillna(0)
    )
