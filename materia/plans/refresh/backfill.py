"""Backfill all monthly releases from raw downloads into warehouse tables partitioned by release.

All releases share one query plan per table, so the Spark job count does not grow with the date range.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from materia.operators.cells import conform_columns, flags_to_booleans
from materia.operators.combine import lookup_join, union_all
from materia.operators.integrity import TableRule
from materia.plans.approved.releases import (
    extract_release_archives,
    build_release_tables,
)
from materia.plans.biologics import star as biologics
from materia.plans.biologics.folder import SOURCE_ORDER
from materia.sinks.files import read_csv, write_csv
from materia.sinks.warehouse import FAILED_ROWS, CatalogSchema
from materia.sources.listings import (
    listing_rows,
    read_listings,
    classify_biologics_files,
)
from materia.sources.rules import HeaderRules
from materia.sources.staged import parse_files, clean_staged_value, extract_table_rows
from materia.workspace import (
    run_concurrently,
    run_concurrently_by_key,
    generate_run_id,
    stash,
)

log = logging.getLogger(__name__)

RELEASE_COLUMN = "release_date"


def _parse_curated_files(landed_df: DataFrame) -> DataFrame:
    files_df = classify_biologics_files(landed_df).filter(F.col("verdict") == "curated")
    table_name = F.substring_index(F.lower("file_name"), ".", 1).alias("table_name")
    return parse_files(files_df.select(RELEASE_COLUMN, table_name, "content"))


class Backfill:
    """Builds and loads the tables for every release in `landed_df`, reading each download once.

    If a release has any manually curated biologics table, all four biologics tables come from
    curated files and its listings are ignored, unless `ignore_curated` is set.
    """

    def __init__(
        self, landed_df: DataFrame, headers: HeaderRules, ignore_curated: bool = False
    ):
        self.spark = landed_df.sparkSession
        dates_df = landed_df.select("file_id", RELEASE_COLUMN)
        self.releases, archives_df, self.curated, listings_df = run_concurrently(
            self.spark,
            lambda: stash(dates_df.select(RELEASE_COLUMN).distinct()),
            lambda: stash(extract_release_archives(landed_df)),
            lambda: stash(
                _parse_curated_files(landed_df).filter(F.lit(not ignore_curated))
            ),
            lambda: stash(listing_rows(read_listings(landed_df, headers["biologics"]))),
        )
        self.archives = stash(
            archives_df.select("file_id", "status").join(dates_df, "file_id")
        )
        uncurated_df = lookup_join(
            listings_df,
            self.curated.select(RELEASE_COLUMN).distinct(),
            RELEASE_COLUMN,
            "left_anti",
        )
        self.built = biologics.star_tables(
            uncurated_df, SOURCE_ORDER, [RELEASE_COLUMN]
        ) | {
            name: lookup_join(df, self.archives.drop("status"), "file_id")
            for name, df in build_release_tables(archives_df, headers).items()
        }

    def run(
        self, rules: Sequence[TableRule], staging_dir: str, target: CatalogSchema
    ) -> DataFrame:
        """Stage the tables as CSV in a new subdirectory, load them, and return the load results.

        Only release partitions with incoming rows are overwritten. A release is marked 'failed' if
        its source is invalid and 'skipped' if it has no rows. In both cases its existing data is
        preserved and other tables still load.
        """
        rules = [rule for rule in rules if rule.table_name in self.built]
        run_dir = f"{staging_dir}/run-{generate_run_id()}"
        target.create()
        results = run_concurrently_by_key(
            self.spark, lambda rule: self._load(rule, run_dir, target), rules
        )
        return union_all(results.values())

    def _origins(self, rule: TableRule) -> DataFrame:
        """Return the table's source (`origin`) and source error flag (`is_broken`) per release."""
        if rule.source_area == "approved":
            files_df = self.archives
            origin = F.lit("archives")
            is_invalid = F.bool_and(F.col("status") != "ok")
        else:
            files_df = self.curated
            origin = F.when(F.isnull("is_broken"), "listings").otherwise("curated")
            is_invalid = F.bool_or(
                (F.col("table_name") == rule.table_name) & F.isnotnull("fault")
            )
        status_df = files_df.groupBy(RELEASE_COLUMN).agg(is_invalid.alias("is_broken"))
        return self.releases.join(status_df, RELEASE_COLUMN, "left").withColumn(
            "origin", origin
        )

    def _stage(self, rule: TableRule, origins_df: DataFrame, run_dir: str) -> DataFrame:
        """Write the table's rows from all valid releases to CSV, then read them back."""
        columns = [RELEASE_COLUMN, *rule.column_names]
        string_casts = {name: F.col(name).cast("string") for name in rule.column_names}
        df = conform_columns(self.built[rule.table_name], columns).withColumns(
            string_casts
        )
        if rule.source_area == "biologics":
            headers = {name: name for name in rule.column_names}
            df = df.unionByName(
                extract_table_rows(
                    self.curated, rule.table_name, headers, [RELEASE_COLUMN]
                )
            )
        df = lookup_join(
            df, origins_df.filter("is_broken"), RELEASE_COLUMN, "left_anti"
        )
        write_csv(df, run_dir, rule.table_name, partition_by=RELEASE_COLUMN)
        staged_df = read_csv(self.spark, run_dir, rule.table_name, df.schema)
        cleaned_columns = [
            clean_staged_value(F.col(name)).alias(name) for name in rule.column_names
        ]
        return flags_to_booleans(staged_df.select(*cleaned_columns, RELEASE_COLUMN))

    def _load(self, rule: TableRule, run_dir: str, target: CatalogSchema) -> DataFrame:
        origins_df = self._origins(rule)
        try:
            df = self._stage(rule, origins_df, run_dir)
            target.replace_parts(rule.table_name, df, RELEASE_COLUMN)
        except Exception:
            log.exception("%s.%s failed to load", target.name, rule.table_name)
            empty_metrics = dict.fromkeys(["rows", "nulls"], F.lit(None).cast("long"))
            return _build_load_results(
                origins_df.withColumns(empty_metrics), rule, failed=F.lit(True)
            )
        null_count = sum(F.isnull(name).cast("int") for name in rule.column_names)
        counts_df = df.groupBy(RELEASE_COLUMN).agg(
            F.count("*").alias("rows"), F.sum(null_count).alias("nulls")
        )
        return _build_load_results(
            origins_df.join(counts_df, RELEASE_COLUMN, "left"),
            rule,
            failed=F.col("is_broken"),
        )


def _build_load_results(
    counts_df: DataFrame, rule: TableRule, failed: Column
) -> DataFrame:
    status = (
        F.when(failed, "failed").when(F.isnull("rows"), "skipped").otherwise("loaded")
    )
    return counts_df.select(
        RELEASE_COLUMN,
        F.lit(rule.table_name).alias("table_name"),
        "origin",
        status.alias("status"),
        F.when(failed, FAILED_ROWS)
        .otherwise(F.zeroifnull("rows"))
        .alias("rows_loaded"),
        F.zeroifnull("nulls").alias("null_cells"),
    )
