"""Path and folder utilities backed by the same Hadoop file system that Spark writes to."""

import re
from collections.abc import Iterator

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Qualify `path` with an Arrow-compatible scheme, so it resolves identically in every task."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return re.sub(
        "^s3a:", "s3:", file_system.makeQualified(hadoop_path).toUri().toASCIIString()
    )


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create `folder` if it is missing, and return its absolute path."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    return file_system.makeQualified(hadoop_path).toString()


def count_data_files(spark: SparkSession, folder: str) -> int:
    """Count a table's data files recursively. Return 0 if `folder` is a file or doesn't exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    if not file_system.isDirectory(hadoop_path):
        return 0
    return file_system.getContentSummary(hadoop_path).getFileCount() - is_complete(
        spark, folder
    )


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` has the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_completed_partitions(spark: SparkSession, folder: str, name: str) -> list[int]:
    """Return the integer values of the completed `folder/name=n` partitions in ascending order."""
    file_system, pattern = _get_fs_and_path(spark, f"{folder}/{name}=*/_SUCCESS")
    markers = file_system.globStatus(pattern) or []
    return sorted(
        int(marker.getPath().getParent().getName().split("=")[1]) for marker in markers
    )


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the names of the files and folders whose paths match a glob pattern."""
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    return [
        status.getPath().getName()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def list_partition_values(
    spark: SparkSession, folder: str, *columns: str
) -> list[list[str]]:
    """Return the values of `columns` for each `name=value/name=value/...` partition in `folder`."""
    file_system, pattern = _get_fs_and_path(
        spark, "/".join([folder, *[f"{name}=*" for name in columns]])
    )
    paths = [
        status.getPath().toString() for status in file_system.globStatus(pattern) or []
    ]
    return [
        [part.split("=")[1] for part in path.split("/")[-len(columns) :]]
        for path in paths
    ]


def write_success_marker(spark: SparkSession, folder: str) -> None:
    """Write the `_SUCCESS` marker, which some clusters are configured to omit."""
    file_system, marker = _get_fs_and_path(spark, f"{folder}/_SUCCESS")
    file_system.createNewFile(marker)


def list_empty_files(spark: SparkSession, folder: str) -> Iterator[tuple[str, int]]:
    """Yield the path and modification time (ms) of each non-hidden, zero-byte file under `folder`."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    statuses = file_system.listFiles(hadoop_path, True)
    while statuses.hasNext():
        status = statuses.next()
        if status.getLen() == 0 and not status.getPath().getName().startswith(
            (".", "_")
        ):
            yield status.getPath().toString(), status.getModificationTime()
