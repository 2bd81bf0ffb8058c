"""The two configuration tables, loaded into Python objects because they drive query plans."""

from collections import defaultdict
from dataclasses import astuple

from pyspark.sql import DataFrame, Row, SparkSession

from materia.operators.headers import HeaderRule
from materia.operators.integrity import TableRule
from materia.sources import standard_rules
from materia.sources.tables import SCHEMAS, read_table, create_summary_df, table_path

MAX_CONFIGURATION_ROWS = 100_000

HeaderRules = dict[str, list[HeaderRule]]


def collect_configuration(df: DataFrame) -> list[Row]:
    """Collect a metadata table to the driver, raising if it exceeds MAX_CONFIGURATION_ROWS."""
    rows = df.take(MAX_CONFIGURATION_ROWS + 1)
    if len(rows) > MAX_CONFIGURATION_ROWS:
        raise ValueError(
            f"over {MAX_CONFIGURATION_ROWS} rows of {df.columns} to plan with"
        )
    return rows


def read_table_rules(spark: SparkSession, data_dir: str) -> list[TableRule]:
    rows = collect_configuration(read_table(spark, data_dir, "table_rules"))
    return [
        TableRule(
            *[tuple(value) if isinstance(value, list) else value for value in row]
        )
        for row in rows
    ]


def read_header_rules(spark: SparkSession, data_dir: str) -> HeaderRules:
    """Return the header rules by file kind; an unconfigured kind defaults to an empty list."""
    rows = collect_configuration(read_table(spark, data_dir, "header_aliases"))
    spellings = defaultdict(lambda: defaultdict(tuple))
    for row in sorted(rows, key=lambda row: row.alias_id):
        spellings[row.file_kind, row.target_column][row.match_rule] += (row.spelling,)
    rules = defaultdict(list)
    for (kind, target), by_match_rule in spellings.items():
        rules[kind].append(
            HeaderRule(target, by_match_rule["alias"], by_match_rule["fallback"])
        )
    return rules


def write_default_rules(spark: SparkSession, data_dir: str) -> None:
    """Write the default configuration tables to `data_dir`, skipping any that already exist."""
    alias_rows = [
        (kind, rule.target, match_rule, spelling)
        for kind, rules in standard_rules.HEADER_RULES.items()
        for rule in rules
        for match_rule, spellings in (
            ("alias", rule.aliases),
            ("fallback", rule.fallbacks),
        )
        for spelling in spellings
    ]
    rows_by_table = {
        "table_rules": map(astuple, standard_rules.TABLE_RULES),
        "header_aliases": [
            (alias_id, *row) for alias_id, row in enumerate(alias_rows, start=1)
        ],
    }
    for name, rows in rows_by_table.items():
        config_df = create_summary_df(spark, rows, SCHEMAS[name]).coalesce(1)
        config_df.write.parquet(table_path(data_dir, name), mode="ignore")
