"""Utilities for storing intermediate results and running independent Spark jobs concurrently.

Intermediate results are written to `spark.checkpoint.dir`, which all executors can access,
so they survive executor loss.
"""

import uuid
from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR = "spark.checkpoint.dir"
WAREHOUSE_DIR = "spark.sql.warehouse.dir"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
MAX_CONCURRENT_JOBS = 8

Key = TypeVar("Key")
Result = TypeVar("Result")


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch folder, defaulting to one under the session's warehouse."""
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    return (
        root or f"{spark.conf.get(WAREHOUSE_DIR).rstrip('/')}/materia-scratch"
    ).rstrip("/")


def generate_run_id() -> str:
    """Generate a unique run ID that is safe to use in folder and schema names."""
    return uuid.uuid4().hex[:12]


def new_run_folder(spark: SparkSession, job: str) -> str:
    """Return a unique folder path under the scratch root for one run of a job."""
    return f"{get_scratch_root(spark)}/materia/{job}-{generate_run_id()}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to shared storage and return the checkpointed DataFrame."""
    spark = frame.sparkSession
    root = get_scratch_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return frame.checkpoint()


def stash(frame: DataFrame, name: str = "rows") -> DataFrame:
    """Materialize `frame` as Parquet and read it back.

    Unlike `checkpoint`, this allows column pruning and gives accurate sizes for join planning.
    """
    path = new_run_folder(frame.sparkSession, name)
    frame.write.parquet(path, compression="zstd")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize_with_count(
    frame: DataFrame, name: str = "rows"
) -> tuple[DataFrame, int]:
    """Materialize `frame` with `stash` and count its rows in the same pass."""
    materialized_df, metrics = run_with_metrics(
        partial(stash, name=name), frame, rows=F.count("*")
    )
    return materialized_df, metrics["rows"]


def run_with_metrics(
    action: Callable[[DataFrame], Result], frame: DataFrame, **metrics: Column
) -> tuple[Result, dict[str, Any]]:
    """Run `action` on `frame` and collect the aggregate `metrics` in the same pass."""
    observation = Observation()
    aliased_metrics = [metric.alias(name) for name, metric in metrics.items()]
    result = action(frame.observe(observation, *aliased_metrics))
    return result, observation.get


def get_parallelism(spark: SparkSession) -> int:
    """Return a partition count for compute-heavy work, since Spark sizes partitions by bytes alone."""
    shuffle_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS, None) or 0)
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs concurrently, so small jobs use the cores that large ones leave idle.

    Waits for all jobs to finish, then raises the first failure, if any.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def run_concurrently_by_key(
    spark: SparkSession, job: Callable[[Key], Result], keys: Collection[Key]
) -> dict[Key, Result]:
    """Run `job` for each key using `run_concurrently` and return the results by key."""
    return dict(
        zip(keys, run_concurrently(spark, *[partial(job, key) for key in keys]))
    )


def checkpoint_all(*frames: DataFrame) -> list[DataFrame]:
    """Checkpoint multiple DataFrames concurrently."""
    return run_concurrently(
        frames[0].sparkSession, *[partial(checkpoint, frame) for frame in frames]
    )
