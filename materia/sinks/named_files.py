"""Write binary content unchanged to per-row file paths, directly from Spark tasks.

Spark's built-in writers control file names and formats. Here, each task writes to a hidden
temporary file and renames it, so writes are atomic and task retries are idempotent.
"""

import posixpath
import uuid
from collections.abc import Iterator
from itertools import compress

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from materia.storage import qualified_uri
from materia.workspace import checkpoint, stash

_TEMP_SUFFIX = ".tmp"


def _write_file(file_system: fs.FileSystem, path: str, content: pa.Buffer) -> None:
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.{uuid.uuid4().hex}{_TEMP_SUFFIX}"
    file_system.create_dir(folder)
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    file_system.move(temp_path, path)


def publish_files(files_df: DataFrame, folder: str) -> DataFrame:
    """Write each row's binary `content` to `folder/<relative_path>`.

    Returns all columns except `content`, plus each file's `size_bytes` and `sha256`.
    """
    uri = qualified_uri(files_df.sparkSession, folder)
    files_df = files_df.withColumns(
        {
            "size_bytes": F.length("content").cast("long"),
            "sha256": F.sha2("content", 256),
        }
    )

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for path, content in zip(
                batch["relative_path"].to_pylist(), batch["content"]
            ):
                _write_file(file_system, f"{root}/{path}", content.as_buffer())
            yield batch.drop_columns("content")

    return checkpoint(
        files_df.mapInArrow(write_batches, files_df.drop("content").schema)
    )


def _has_sibling_files(file_system: fs.FileSystem, path: str) -> bool:
    folder, name = posixpath.split(path)
    entries = file_system.get_file_info(fs.FileSelector(folder, allow_not_found=True))
    return any(
        file.base_name != name and not file.path.endswith(_TEMP_SUFFIX)
        for file in entries
    )


def publish_single_file_folders(files_df: DataFrame, folder: str) -> DataFrame:
    """Write files as `publish_files` does, where each must be the only file in its subfolder.

    Subfolders that contain other files are skipped. Returns the rows that were written, without
    the `content` column.
    """
    uri = qualified_uri(files_df.sparkSession, folder)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            paths = [f"{root}/{path}" for path in batch["relative_path"].to_pylist()]
            write_mask = [not _has_sibling_files(file_system, path) for path in paths]
            for path, content in compress(zip(paths, batch["content"]), write_mask):
                _write_file(file_system, path, content.as_buffer())
            yield batch.drop_columns("content").filter(pa.array(write_mask, pa.bool_()))

    return stash(files_df.mapInArrow(write_batches, files_df.drop("content").schema))
