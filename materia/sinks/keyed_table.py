"""A merge-on-read Parquet table that supports incremental upserts by key."""

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from materia.operators.ordering import top_n_per_key
from materia.sinks.files import save
from materia.storage import list_completed_partitions, list_partition_values
from materia.workspace import run_with_metrics

# Maximum layers per bucket before it is compacted. This bounds how many layers a read must merge.
MAX_LAYERS = 16


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per `key`, stored as versions 0, 1, 2, ... of only the changed rows.

    Rows are hashed into `buckets` by the `on` columns, a subset of the key that defaults to the full
    key. A batch reads, writes and compacts only the buckets it affects. The bucket count is fixed
    for the lifetime of the table, so choose it for the table's expected size.

    A version is committed once its write completes, and rewriting it overwrites it. An interrupted
    job can therefore retry its last batch with the same version number. Layers older than a
    bucket's latest full snapshot (`whole=true`) are no longer read and may be expired.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    on: Sequence[str] | None = None
    buckets: int = 16

    def next_version(self) -> int:
        return (
            max(list_completed_partitions(self.spark, self.path, "version"), default=-1)
            + 1
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        layers = self._layers(self.next_version())
        return self._latest(self._history(layers, layers))

    def upsert(self, changes_df: DataFrame, version: int) -> None:
        """Insert or replace the rows in `changes_df`, which must have one row per key."""
        output_df = changes_df.select(*self.schema.names)
        layers = self._layers(version)
        buckets_to_compact = [
            bucket for bucket, folders in layers.items() if len(folders) >= MAX_LAYERS
        ]
        if buckets_to_compact:
            versioned_df = output_df.withColumn("version", F.lit(version))
            output_df = self._latest(
                self._history(layers, buckets_to_compact).unionByName(versioned_df)
            )
        bucketed_df = output_df.withColumns(
            {"bucket": self._bucket(), "whole": self._bucket().isin(buckets_to_compact)}
        )
        save(
            bucketed_df.hint("rebalance", "bucket"),
            self.path,
            f"version={version}",
            ["bucket", "whole"],
        )

    def merge(
        self,
        batch_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        version: int,
    ) -> None:
        """Union a batch with stored rows matching its `on` columns, apply `combine`, and upsert.

        The batch is materialized first, so its input is parsed only once and Spark knows its size.
        A small batch can then be joined to the stored rows without shuffling their buckets.
        """
        df = batch_df.select(*self.schema.names)
        if version > 0:
            df, metrics = run_with_metrics(
                lambda observed_df: save(observed_df, self.path, "incoming"),
                df,
                buckets=F.to_json(F.collect_set(self._bucket())),
            )
            join_key = F.struct(*(self.on or self.key)).alias("touched")
            history_df = self._history(
                self._layers(version), json.loads(metrics["buckets"])
            )
            matched_df = history_df.select("*", join_key).join(
                df.select(join_key), "touched", "left_semi"
            )
            df = self._latest(matched_df).unionByName(df)
        self.upsert(combine(df), version)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*(self.on or self.key)), self.buckets)

    def _layers(self, before_version: int) -> dict[int, list[str]]:
        """List each bucket's folders from its last full snapshot to `before_version` (exclusive)."""
        partitions = list_partition_values(
            self.spark, self.path, "version", "bucket", "whole"
        )
        layers = {}
        for version, bucket, is_snapshot in sorted(
            partitions, key=lambda values: int(values[0])
        ):
            if int(version) < before_version:
                previous_folders = (
                    [] if is_snapshot == "true" else layers.get(int(bucket), [])
                )
                folder = (
                    f"{self.path}/version={version}/bucket={bucket}/whole={is_snapshot}"
                )
                layers[int(bucket)] = [*previous_folders, folder]
        return layers

    def _history(
        self, layers: dict[int, list[str]], buckets: Collection[int]
    ) -> DataFrame:
        """Read all rows in the given buckets' layers, along with their `version`."""
        schema = StructType(list(self.schema)).add("version", "long")
        folders = [folder for bucket in buckets for folder in layers.get(bucket, [])]
        if not folders:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*folders).select(*schema.names)

    def _latest(self, history_df: DataFrame) -> DataFrame:
        return top_n_per_key(history_df, self.key, [F.desc("version")]).select(
            *self.schema.names
        )
