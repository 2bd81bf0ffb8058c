"""Data quality checks for table structure, keys and referential integrity.

Regardless of storage format, each table is first converted to *evidence* rows containing a table
name, an evidence kind, a key and a row count. A single aggregation then computes all checks for
all tables. Equal keys are partially aggregated before the shuffle, so hot keys cause no skew, and
foreign keys are validated without a join.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ERROR_CHECKS = (
    "missing",
    "unreadable",
    "empty",
    "duplicate_columns",
    "missing_columns",
)
WARNING_CHECKS = ("duplicate_key", "null_key", "orphans")

# Table-level, column-level and row-level evidence kinds.
EXPECTED = "expected"
PRESENT = "present"
UNREADABLE = "unreadable"
REPEATED_COLUMN = "repeated"
ABSENT_COLUMN = "absent"
KEY, LINK, PARENT = "key", "link", "parent"

# Records that a file could not provide the evidence kind named in `key`, so its checks are skipped.
UNSHOWN = "unshown"

EVIDENCE_SCHEMA = "table_name string, kind string, key array<string>, rows bigint"


@dataclass(frozen=True)
class TableRule:
    """An output table's expected columns, key and foreign key (`link_columns`) to a parent."""

    table_name: str
    source_area: str
    column_names: tuple[str, ...]
    required_columns: tuple[str, ...] = ()
    key_columns: tuple[str, ...] = ()
    parent_table: str | None = None
    link_columns: tuple[str, ...] = ()


def get_rules_for_areas(
    rules: Sequence[TableRule], areas: Collection[str] | None
) -> list[TableRule]:
    """Return the rules for the given source areas, or all rules if `areas` is None."""
    unknown_areas = set(areas or ()) - {rule.source_area for rule in rules}
    if unknown_areas:
        raise ValueError(f"unknown source areas: {', '.join(sorted(unknown_areas))}")
    return [rule for rule in rules if areas is None or rule.source_area in areas]


@dataclass(frozen=True)
class Probe:
    """Columns to extract from each row as `kind` evidence for validating `table_name`."""

    table_name: str
    kind: str
    columns: tuple[str, ...]


def get_required_probes(rule: TableRule, rules: Sequence[TableRule]) -> list[Probe]:
    """Return probes for a table's key, its foreign key and the columns child tables reference."""
    probes = [Probe(rule.table_name, KEY, rule.key_columns)]
    if rule.parent_table:
        probes.append(Probe(rule.table_name, LINK, rule.link_columns))
    child_rules = [child for child in rules if child.parent_table == rule.table_name]
    probes += [
        Probe(child.table_name, PARENT, child.link_columns) for child in child_rules
    ]
    return [probe for probe in probes if probe.columns]


def evidence_struct(
    table_name: Column | str,
    kind: Column | str,
    key: Column | None = None,
    rows: Column | int = 1,
) -> Column:
    """Build an evidence record as a struct matching `EVIDENCE_SCHEMA`."""
    return F.struct(
        F.lit(table_name).alias("table_name"),
        F.lit(kind).alias("kind"),
        (F.array() if key is None else key).cast("array<string>").alias("key"),
        F.lit(rows).cast("long").alias("rows"),
    )


def run_checks(evidence_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Aggregate `evidence_struct` rows into `row_count` and violation counts per group and table.

    Row counts come from key or foreign key evidence, or from PRESENT if a table has neither. Key
    checks run only if every file involved provided its keys. Orphan checks run only if the parent
    provided rows: a missing, unreadable or empty parent already has its own error, so reporting
    orphans would be redundant. `linked_keys` counts the distinct foreign keys, and
    `orphan_examples` contains up to three orphaned keys.
    """
    kind, rows = F.col("kind"), F.col("rows")
    is_parent = kind == PARENT
    key_counts_df = evidence_df.groupBy(
        *group_cols,
        "table_name",
        F.when(is_parent, LINK).otherwise(kind).alias("kind"),
        "key",
    ).agg(
        F.sum(F.when(is_parent, 0).otherwise(rows)).alias("rows"),
        F.bool_or(is_parent).alias("in_parent"),
    )

    def sum_if(condition: Column, value: Column | int = 1) -> Column:
        return F.sum(F.when(condition, value).otherwise(0))

    has_null = F.array_size(F.array_compact("key")) < F.array_size("key")
    is_missing = sum_if(kind.isin(PRESENT, UNREADABLE)) == 0
    is_unreadable = sum_if(kind == UNREADABLE) > 0
    row_count = F.greatest(
        *[sum_if(kind == row_kind, rows) for row_kind in (PRESENT, KEY, LINK)]
    )
    is_foreign_key = (kind == LINK) & ~has_null & (rows > 0)
    is_orphan = is_foreign_key & ~F.col("in_parent")

    def is_complete(*kinds: str) -> Column:
        return sum_if((kind == UNSHOWN) & F.get("key", 0).isin(*kinds)) == 0

    can_check_orphans = F.bool_or("in_parent") & is_complete(LINK, PARENT)
    readable_table_checks = {
        "empty": (row_count == 0).cast("long"),
        "duplicate_columns": sum_if(kind == REPEATED_COLUMN),
        "missing_columns": sum_if(kind == ABSENT_COLUMN),
        "duplicate_key": F.when(
            is_complete(KEY), sum_if(kind == KEY, rows - 1)
        ).otherwise(0),
        "null_key": F.when(
            is_complete(KEY), sum_if((kind == KEY) & has_null, rows)
        ).otherwise(0),
        "orphans": F.when(can_check_orphans, sum_if(is_orphan)).otherwise(0),
    }
    # Use the min, the max and a hash-sampled key as examples to avoid collecting all orphans.
    orphan_key = F.when(is_orphan, F.array_join("key", "/"))
    sampled_key = F.min_by(orphan_key, F.when(is_orphan, F.xxhash64("key")))
    examples = F.array_distinct(
        F.array(F.min(orphan_key), sampled_key, F.max(orphan_key))
    )
    return key_counts_df.groupBy(*group_cols, "table_name").agg(
        row_count.alias("row_count"),
        sum_if(is_foreign_key).alias("linked_keys"),
        examples.alias("orphan_examples"),
        is_missing.cast("long").alias("missing"),
        is_unreadable.cast("long").alias("unreadable"),
        *[
            F.when(is_missing | is_unreadable, 0).otherwise(count).alias(name)
            for name, count in readable_table_checks.items()
        ],
    )


def report(checks_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row per `run_checks` check with violations, including orphan details."""
    id_cols = [*group_cols, "table_name", "linked_keys", "orphan_examples"]
    counts_df = checks_df.unpivot(
        id_cols, [*ERROR_CHECKS, *WARNING_CHECKS], "check_name", "n"
    )
    severity = F.when(F.col("check_name").isin(*ERROR_CHECKS), "error").otherwise(
        "warning"
    )
    is_orphan_check = F.col("check_name") == "orphans"
    return counts_df.filter(F.col("n") > 0).select(
        *group_cols,
        "table_name",
        "check_name",
        severity.alias("severity"),
        "n",
        F.when(is_orphan_check, F.try_divide(100 * F.col("n"), "linked_keys")).alias(
            "percent_of_keys"
        ),
        F.when(is_orphan_check, F.col("orphan_examples")).alias("examples"),
    )


def findings(checks_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the `report` without the orphan detail columns."""
    return report(checks_df, group_cols).drop("percent_of_keys", "examples")


def verdicts(checks_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return `errors`, `warnings` and `row_count` per group. Only errors fail the quality gate."""

    def count_failed_checks(check_names: Sequence[str]) -> Column:
        return sum(F.count_if(F.col(name) > 0) for name in check_names)

    summary_df = checks_df.groupBy(*group_cols).agg(
        count_failed_checks(ERROR_CHECKS).alias("errors"),
        count_failed_checks(WARNING_CHECKS).alias("warnings"),
        F.sum("row_count").alias("row_count"),
    )
    return summary_df.withColumn("passed", F.col("errors") == 0)
