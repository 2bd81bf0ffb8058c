"""Full refresh: ingest the sources, validate the staged tables, and load them if they pass."""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from materia.operators import integrity
from materia.operators.cells import conform_columns, flags_to_booleans
from materia.operators.combine import union_all
from materia.plans.approved import star as approved
from materia.plans.biologics import star as biologics
from materia.plans.concepts import ingest as concepts
from materia.plans.downloads.inspection import scan_downloads
from materia.plans.refresh.staged_tables import (
    StagedTables,
    validate_staged_tables,
    read_staged_tables,
)
from materia.sinks.files import save
from materia.sinks.warehouse import (
    TableLoadError,
    Schema,
    TableLoadResult,
    load_tables,
    raise_first_error,
)
from materia.sources.rules import read_table_rules
from materia.sources.tables import read_table, read_tables, create_summary_df
from materia.workspace import checkpoint, run_with_metrics, run_concurrently_by_key

log = logging.getLogger(__name__)

# Map each source area to its input tables and star schema builder.
SOURCE_AREAS: dict[str, tuple[Sequence[str], Callable[..., dict[str, DataFrame]]]] = {
    "approved": (
        ("drug_products", "drug_patents", "drug_exclusivities"),
        approved.star_tables,
    ),
    "biologics": (("biologic_listings",), biologics.star_tables),
    "concepts": (("lookup_names", "service_responses"), concepts.star_tables),
}

OK = "ok"
FAILED = "failed"
SKIPPED = "skipped"
BLOCKED = "blocked"


class ValidationFailed(Exception):
    """Raised when the staged tables fail validation."""


@dataclass(frozen=True)
class RefreshOptions:
    """Options for a refresh. `skip_ingest` reuses the tables staged by a previous run."""

    areas: Sequence[str] = tuple(SOURCE_AREAS)
    skip_ingest: bool = False
    skip_validation: bool = False
    scan_downloads: bool = False
    skip_load: bool = False
    append: bool = False
    force_load: bool = False


@dataclass(frozen=True)
class StepResult:
    """Result of a pipeline step: OK, FAILED, SKIPPED on request, or BLOCKED by failed validation."""

    name: str
    status: str
    seconds: float = 0.0
    detail: str | None = None


def _run_step(name: str, skip: bool, action: Callable[[], None]) -> StepResult:
    """Run a step, capturing exceptions as a FAILED result so the pipeline can continue."""
    if skip:
        return StepResult(name, SKIPPED)
    start_time = time.monotonic()
    try:
        action()
    except Exception as error:
        log.error(
            "%s failed: %s",
            name,
            error,
            exc_info=not isinstance(error, ValidationFailed),
        )
        return StepResult(name, FAILED, time.monotonic() - start_time, str(error))
    return StepResult(name, OK, time.monotonic() - start_time)


@dataclass
class Refresh:
    """A single refresh of `target` from `data_dir`.

    Writes the `staged` tables, validation `report` and `steps` log under `work_dir`.
    """

    spark: SparkSession
    data_dir: str
    work_dir: str
    target: Schema
    options: RefreshOptions = RefreshOptions()
    steps: list[StepResult] = field(default_factory=list, init=False)
    loads: dict[str, TableLoadResult] = field(default_factory=dict, init=False)
    checks: DataFrame | None = field(default=None, init=False)

    def __post_init__(self) -> None:
        self.rules = integrity.get_rules_for_areas(
            read_table_rules(self.spark, self.data_dir), self.options.areas
        )
        self.staging_dir = f"{self.work_dir}/staged"

    @property
    def succeeded(self) -> bool:
        return all(step.status in (OK, SKIPPED) for step in self.steps)

    def run(self) -> bool:
        """Run the pipeline and return whether all requested steps succeeded."""
        options = self.options
        start_time = time.monotonic()

        def ingest_area(area: str) -> StepResult:
            return _run_step(
                f"ingest {area}", options.skip_ingest, lambda: self._ingest(area)
            )

        ingest_results = run_concurrently_by_key(self.spark, ingest_area, options.areas)
        # Exclude sources that failed to ingest, since their previously staged tables are stale.
        active_rules = [
            rule
            for rule in self.rules
            if ingest_results[rule.source_area].status != FAILED
        ]
        staged = read_staged_tables(self.spark, self.staging_dir, active_rules)
        validation_result = _run_step(
            "validate", options.skip_validation, lambda: self._validate(staged)
        )
        if validation_result.status == FAILED and not (
            options.force_load or options.skip_load
        ):
            load_result = StepResult("load", BLOCKED)
        else:
            load_result = _run_step(
                "load", options.skip_load, lambda: self._load(staged)
            )

        self.steps = [*ingest_results.values(), validation_result, load_result]
        overall_result = StepResult(
            "overall", OK if self.succeeded else FAILED, time.monotonic() - start_time
        )
        self.steps.append(overall_result)
        for step in self.steps:
            log.info("%s: %s (%.1f s)", step.name, step.status, step.seconds)
        schema = "step string, status string, seconds double, detail string"
        save(
            create_summary_df(self.spark, map(astuple, self.steps), schema),
            self.work_dir,
            "steps",
        )
        return self.succeeded

    def raise_if_load_failed(self) -> None:
        """Raise `TableLoadError` if the load ran and failed, but not if validation blocked it."""
        for step in self.steps:
            if (step.name, step.status) == ("load", FAILED):
                raise TableLoadError(step.detail)

    def summary(self) -> DataFrame:
        """Return rows loaded per table (-1 on failure), plus any validation counts and warnings."""
        load_counts_df = create_summary_df(
            self.spark,
            [
                (
                    rule.table_name,
                    self.loads.get(rule.table_name, TableLoadResult()).rows,
                )
                for rule in self.rules
            ],
            "table_name string, rows_loaded bigint",
        )
        if self.checks is None:
            return load_counts_df
        return self.checks.join(load_counts_df, "table_name").select(
            "table_name",
            "row_count",
            F.col("duplicate_key").alias("duplicate_keys"),
            F.col("null_key").alias("null_keys"),
            F.col("orphans").alias("orphan_keys"),
            "rows_loaded",
        )

    def _ingest(self, area: str) -> None:
        input_names, build_tables = SOURCE_AREAS[area]
        tables = build_tables(*read_tables(self.spark, self.data_dir, *input_names))
        run_concurrently_by_key(
            self.spark, lambda name: save(tables[name], self.staging_dir, name), tables
        )

    def _validate(self, staged: StagedTables) -> None:
        self.checks = checkpoint(validate_staged_tables(self.spark, staged, self.rules))
        report_df = integrity.report(self.checks)
        if self.options.scan_downloads:
            report_df = union_all([report_df, self._failed_downloads()])
        _, metrics = run_with_metrics(
            lambda df: save(df, self.work_dir, "report"),
            report_df,
            errors=F.count_if(F.col("severity") == "error"),
        )
        if metrics["errors"]:
            raise ValidationFailed(
                f"{metrics['errors']} errors, listed in {self.work_dir}/report"
            )

    def _failed_downloads(self) -> DataFrame:
        scanned_df = scan_downloads(
            read_table(self.spark, self.data_dir, "landed_files")
        )
        failed_df = scanned_df.filter(
            F.col("is_error") & F.col("folder").isin(*self.options.areas)
        )
        return failed_df.groupBy(
            F.concat_ws("/", "folder", "file_name").alias("table_name"),
            F.concat(F.lit("download_is_"), "content_kind").alias("check_name"),
        ).agg(F.lit("error").alias("severity"), F.count("*").alias("n"))

    def _load(self, staged: StagedTables) -> None:
        columns_by_table = {rule.table_name: rule.column_names for rule in self.rules}
        tables = {
            name: flags_to_booleans(conform_columns(df, columns_by_table[name]))
            for name, df in staged.tables.items()
        }
        row_counts = (
            []
            if self.checks is None
            else self.checks.select("table_name", "row_count").collect()
        )
        non_empty_tables = [name for name, row_count in row_counts if row_count]
        self.loads = load_tables(
            self.target, tables, self.options.append, filled=non_empty_tables
        )
        raise_first_error(self.loads)
