"""Write a stream to a stored table until all available data is processed."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from materia.sinks.keyed_table import KeyedTable
from materia.storage import make_folder
from materia.workspace import SHUFFLE_PARTITIONS, get_parallelism

# Applied unless the session overrides them: on-disk RocksDB state, changelog checkpointing, and
# no row count tracking, since that metric costs a read for every write.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_SETTINGS_LOCK = threading.Lock()


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, no matter how late its duplicates arrive.

    A row is new only in the batch where its min and max batch timestamps are equal; a retried batch
    keeps its timestamp. Unlike `dropDuplicates`, partial aggregation collapses duplicates before
    the shuffle, so a heavily duplicated row doesn't cause skew.
    """
    grouped = stream_df.withColumn("batch_time", F.current_timestamp()).groupBy(
        *stream_df.columns
    )
    is_new = F.min("batch_time") == F.max("batch_time")
    return grouped.agg(is_new.alias("is_new")).filter("is_new").drop("is_new")


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the defaults while a query starts and copies the session config."""
    with _SETTINGS_LOCK:
        # State is never repartitioned, so size it to the cluster instead of the default 200 partitions.
        defaults = {
            **STATE_STORE_DEFAULTS,
            SHUFFLE_PARTITIONS: str(get_parallelism(spark)),
        }
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def _process_available_batches(
    stream_df: DataFrame, write_batch: Callable[[DataFrame, int], None], folder: str
) -> None:
    with _state_store_defaults(stream_df.sparkSession):
        query = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(write_batch)
            .option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()


def append_stream(stream_df: DataFrame, folder: str) -> DataFrame:
    """Append each batch to `folder/table` idempotently: a retried batch overwrites its own files."""
    spark = stream_df.sparkSession
    path = make_folder(spark, f"{folder}/table")

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.parquet(f"{path}/batch-{batch_id}", mode="overwrite")

    _process_available_batches(stream_df, append_batch, folder)
    return (
        spark.read.schema(stream_df.schema)
        .option("recursiveFileLookup", "true")
        .parquet(path)
    )


def upsert_stream(aggregates: DataFrame, key: Sequence[str], folder: str) -> DataFrame:
    """Upsert each batch's updated rows from a streaming aggregation into `folder/table`."""
    table = KeyedTable(
        aggregates.sparkSession, f"{folder}/table", aggregates.schema, key
    )
    _process_available_batches(aggregates, table.upsert, folder)
    return table.read()


def merge_stream(
    stream_df: DataFrame,
    prepare: Callable[[DataFrame], DataFrame],
    combine: Callable[[DataFrame], DataFrame],
    key: Sequence[str],
    folder: str,
    on: Sequence[str] | None = None,
) -> DataFrame:
    """Reduce each batch to one row per key with `prepare`, and merge it into `folder/table`."""
    table = KeyedTable(
        stream_df.sparkSession, f"{folder}/table", prepare(stream_df).schema, key, on
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(prepare(batch_df), combine, batch_id)

    _process_available_batches(stream_df, merge_batch, folder)
    return table.read()
