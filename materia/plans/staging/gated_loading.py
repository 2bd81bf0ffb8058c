"""Append staged batches that pass validation, loading each file exactly once."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from materia.operators import integrity
from materia.operators.integrity import TableRule
from materia.operators.ordering import top_n_per_key
from materia.plans.staging.loading import materialize_by_table, conform_rows
from materia.plans.staging.validation import BATCH_KEY, check_batches, parse_known_files
from materia.sinks.files import save
from materia.sinks.warehouse import CatalogSchema
from materia.storage import list_completed_partitions
from materia.workspace import checkpoint, run_concurrently_by_key, generate_run_id

log = logging.getLogger(__name__)

_DECISIONS_SCHEMA = (
    "batch_id bigint, errors bigint, warnings bigint, decision string, rows_loaded bigint, "
    "load_id string, load int"
)


class ValidatedAppend:
    """An incremental load into `target` that tracks its progress in `ledger_dir`.

    Each run records its `reports`, accepted `files` and `decisions` under a new load number, appends
    the data, then writes a `done` commit marker. A load with decisions but no marker is retried on
    the next run, overwriting any partial output. Concurrent runs must not share a ledger.
    """

    def __init__(
        self, target: CatalogSchema, rules: Sequence[TableRule], ledger_dir: str
    ):
        self.spark = target.spark
        self.target = target
        self.rules = rules
        self.ledger_dir = ledger_dir

    def run(self, staged_df: DataFrame, force: bool = False) -> DataFrame:
        """Validate and append batches with unloaded files; return each batch's latest decision.

        A late-arriving file triggers revalidation of its whole batch. If the batch passes, only that
        file is appended; otherwise it is reported as skipped and its previously loaded rows remain.
        With `force`, batches are loaded despite validation errors.
        """
        self.target.create()
        previous_loads = self._recorded("decisions")
        for load_number in sorted(set(previous_loads) - set(self._recorded("done"))):
            log.warning("finishing interrupted load %d", load_number)
            accepted_df = staged_df.join(
                self._admitted([load_number]), "file_id", "left_semi"
            )
            self._append(self._parse(accepted_df), load_number)

        new_df = pending_df = staged_df
        if previous_loads:
            new_df = staged_df.join(
                self._admitted(previous_loads), "file_id", "left_anti"
            )
            pending_df = staged_df.join(
                new_df.select(*BATCH_KEY), BATCH_KEY, "left_semi"
            )
        load_number = max(previous_loads, default=-1) + 1
        files_df = self._parse(pending_df)
        self._decide(
            checkpoint(check_batches(pending_df, files_df, self.rules)),
            new_df,
            load_number,
            force,
        )
        self._append(files_df, load_number)
        latest_df = top_n_per_key(
            self._decisions([*previous_loads, load_number]), BATCH_KEY, [F.desc("load")]
        )
        return latest_df.drop("load_id", "load")

    def _parse(self, staged_df: DataFrame) -> DataFrame:
        return materialize_by_table(parse_known_files(staged_df, self.rules))

    def _decide(
        self, checks_df: DataFrame, new_df: DataFrame, load_number: int, force: bool
    ) -> None:
        is_accepted = F.col("passed") | force
        decisions_df = integrity.verdicts(checks_df, BATCH_KEY).select(
            *BATCH_KEY,
            "errors",
            "warnings",
            F.when(is_accepted, "loaded").otherwise("skipped").alias("decision"),
            F.when(is_accepted, F.col("row_count")).otherwise(0).alias("rows_loaded"),
            F.lit(generate_run_id()).alias("load_id"),
        )
        accepted_df = decisions_df.filter(F.col("decision") == "loaded")
        self._record(integrity.report(checks_df, BATCH_KEY), "reports", load_number)
        self._record(
            new_df.join(accepted_df, BATCH_KEY, "left_semi").select("file_id"),
            "files",
            load_number,
        )
        self._record(decisions_df, "decisions", load_number)

    def _append(self, files_df: DataFrame, load_number: int) -> None:
        accepted_df = files_df.join(
            self._admitted([load_number]), "file_id", "left_semi"
        )
        commit_marker_df = self._decisions([load_number]).select("load_id").limit(1)
        decision = commit_marker_df.first()

        def append_table(rule: TableRule) -> None:
            df = conform_rows(accepted_df, rule)
            self.target.append_once(rule.table_name, df, decision.load_id)

        if decision is not None:
            run_concurrently_by_key(self.spark, append_table, self.rules)
        self._record(commit_marker_df, "done", load_number)

    def _record(self, df: DataFrame, section: str, load_number: int) -> None:
        save(df, f"{self.ledger_dir}/{section}", f"load={load_number}")

    def _recorded(self, section: str) -> list[int]:
        return list_completed_partitions(
            self.spark, f"{self.ledger_dir}/{section}", "load"
        )

    def _decisions(self, load_numbers: Sequence[int]) -> DataFrame:
        base_path = f"{self.ledger_dir}/decisions"
        reader = self.spark.read.schema(_DECISIONS_SCHEMA).option("basePath", base_path)
        return reader.parquet(
            *[f"{base_path}/load={load_number}" for load_number in load_numbers]
        )

    def _admitted(self, load_numbers: Sequence[int]) -> DataFrame:
        paths = [
            f"{self.ledger_dir}/files/load={load_number}"
            for load_number in load_numbers
        ]
        return self.spark.read.schema("file_id bigint").parquet(*paths)
