"""Validate staged batches. A batch is a folder that should contain a file for every table."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from materia.functions.json_text import nested_literal
from materia.operators import integrity
from materia.operators.cells import evaluate_once
from materia.operators.headers import exact_header_indexes, repeated_names
from materia.operators.integrity import TableRule, evidence_struct
from materia.sinks.files import save
from materia.sources.staged import parse_files, values_at

BATCH_KEY = ["batch_id"]


def parse_known_files(staged_df: DataFrame, rules: Sequence[TableRule]) -> DataFrame:
    """Parse only the staged files whose table has a rule."""
    return parse_files(
        staged_df.filter(F.col("table_name").isin([rule.table_name for rule in rules]))
    )


def _compute_file_metrics(files_df: DataFrame, rules: Sequence[TableRule]) -> DataFrame:
    """Compute file-level and row-level evidence for the integrity checks in a single pass."""
    table = F.col("table_name")
    header = F.col("header")
    table_rule = nested_literal(
        {
            rule.table_name: {
                "required": rule.required_columns,
                "probes": [
                    asdict(probe)
                    for probe in integrity.get_required_probes(rule, rules)
                ],
            }
            for rule in rules
        },
        "map<string, struct<required: array<string>, "
        "probes: array<struct<table_name: string, kind: string, columns: array<string>>>>>",
    )[table]

    def build_column_evidence(kind: str, names: Column) -> Column:
        return F.transform(
            names, lambda name: evidence_struct(table, kind, F.array(name))
        )

    def with_header_indexes(probe: Column) -> Column:
        return probe.withField(
            "indexes", exact_header_indexes(header, probe["columns"])
        )

    def can_evaluate(probe: Column) -> Column:
        return F.isnull("fault") & (F.array_min(probe["indexes"]) >= 0)

    def build_skipped_evidence(probe: Column) -> Column:
        return evidence_struct(
            probe["table_name"], integrity.UNSHOWN, F.array(probe["kind"])
        )

    def build_row_evidence(probe: Column) -> Column:
        return evidence_struct(
            probe["table_name"], probe["kind"], values_at(cells, probe["indexes"])
        )

    readable_evidence = F.concat(
        F.array(evidence_struct(table, integrity.PRESENT, rows=F.col("row_count"))),
        build_column_evidence(integrity.REPEATED_COLUMN, repeated_names(header)),
        build_column_evidence(
            integrity.ABSENT_COLUMN, F.array_except(table_rule["required"], header)
        ),
    )
    unreadable_evidence = F.array(evidence_struct(table, integrity.UNREADABLE))
    probes = F.transform(table_rule["probes"], with_header_indexes)
    cells = F.col("cells")
    evaluated_df = evaluate_once(
        files_df,
        probes=F.filter(probes, can_evaluate),
        of_file=F.concat(
            F.when(F.isnull("fault"), readable_evidence).otherwise(unreadable_evidence),
            F.transform(
                F.filter(probes, lambda probe: ~can_evaluate(probe)),
                build_skipped_evidence,
            ),
        ),
    )
    exploded_df = evaluated_df.select(
        *BATCH_KEY, "probes", "of_file", F.posexplode_outer("rows").alias("at", "cells")
    )
    file_evidence = F.when(F.col("at") > 0, F.array()).otherwise(F.col("of_file"))
    row_evidence = F.when(F.isnull("at"), F.array()).otherwise(
        F.transform("probes", build_row_evidence)
    )
    return exploded_df.select(
        *BATCH_KEY, F.inline(F.concat(file_evidence, row_evidence))
    )


def check_batches(
    staged_df: DataFrame, files_df: DataFrame, rules: Sequence[TableRule]
) -> DataFrame:
    """Check every batch in `staged_df` against every rule, using the parsed files in `files_df`."""
    table_names = F.lit([rule.table_name for rule in rules])
    expected_tables = F.transform(
        table_names, lambda name: evidence_struct(name, integrity.EXPECTED)
    )
    expected_df = (
        staged_df.select(*BATCH_KEY)
        .distinct()
        .select(*BATCH_KEY, F.inline(expected_tables))
    )
    return integrity.run_checks(
        expected_df.unionByName(_compute_file_metrics(files_df, rules)), BATCH_KEY
    )


def validate_batches(
    staged_df: DataFrame, rules: Sequence[TableRule], out_dir: str
) -> DataFrame:
    """Write the `checks`, `report` and `verdicts` tables for the batches and return the findings."""
    checks_df = save(
        check_batches(staged_df, parse_known_files(staged_df, rules), rules),
        out_dir,
        "checks",
    )
    save(integrity.report(checks_df, BATCH_KEY), out_dir, "report")
    save(integrity.verdicts(checks_df, BATCH_KEY), out_dir, "verdicts")
    return integrity.findings(checks_df, BATCH_KEY)
