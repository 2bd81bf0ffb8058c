"""Read and write token ids as flat binary files that a training job can memory-map.

A directory contains shards sorted by ascending `doc_id`. All numbers are little-endian.

    <shard>.tokens    token ids of all documents in the shard, as uint16 or uint32
    <shard>.offsets   start offset of each document, plus the final end offset, as uint64
    <shard>.doc_ids   document ids, as int64; documents with a null id come last and have no entry
    manifest/         Parquet, one row per shard: `shard`, `id_bytes`, `n_docs`, `n_tokens`, `base`

`base` is the total token count of all preceding shards. Storing it in the manifest lets shards be
written independently. Readers only use shards listed in the manifest: each task attempt writes to
a unique file name, so partial output from a lost executor is never read.
"""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import partial
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from materia.llm.arrays import Lists, sizes_to_offsets, batch_slices
from materia.llm.words import (
    binary_array,
    distinct_chunks,
    join_chunks,
    text_batches,
    text_slices,
    sanitise_text,
)
from materia.sources.tables import create_summary_df
from materia.storage import exists, make_folder, qualified_uri
from materia.workspace import get_parallelism

_FILE_KINDS = ("tokens", "offsets", "doc_ids")
_SHARDS_SCHEMA = (
    "number bigint, shard string, id_bytes bigint, n_docs bigint, n_tokens bigint"
)
_MANIFEST_SCHEMA = f"{_SHARDS_SCHEMA}, base bigint"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"

# Larger batches have a lower fraction of distinct chunks, so deduplication saves more work.
_BATCH_BYTES = 20 << 20
_CHUNKS_PER_CALL = 128
_TOKENS_PER_READ = 2 << 20
_DOCS_PER_READ = 1 << 16


def _supports_chunked_encoding(config: dict) -> bool:
    """Check for plain byte-level BPE, where chunked and whole-text encoding give the same ids."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in config["added_tokens"]
        )
    )


def _encode_texts(texts: pa.Array, tokenizer: Tokenizer) -> Lists:
    encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
    token_ids = pa.array(
        (encode([text.as_py()])[0].ids for text in texts), pa.list_(pa.uint32())
    )
    return Lists(token_ids.values.to_numpy(), token_ids.offsets.to_numpy())


def _encode_chunks(
    texts: pa.Array, tokenizer: Tokenizer, token_bytes: np.ndarray
) -> Lists:
    """Encode each distinct chunk once, recovering chunk boundaries from cumulative byte lengths."""
    chunks, chunk_indexes = distinct_chunks(texts)
    token_ids = _encode_texts(join_chunks(chunks, _CHUNKS_PER_CALL), tokenizer).values
    chunk_ends = sizes_to_offsets(pc.binary_length(chunks).to_numpy())
    lookup = Lists(
        token_ids, np.searchsorted(sizes_to_offsets(token_bytes[token_ids]), chunk_ends)
    )
    parts = [
        chunk_indexes.take(row_slice).expand(lookup) for row_slice in text_slices(texts)
    ]
    sizes = np.concatenate([part.sizes for part in parts])
    return Lists(
        np.concatenate([part.values for part in parts]), sizes_to_offsets(sizes)
    )


def _load_encoder(
    definition: str, plain_specials: bool
) -> tuple[Callable[[pa.Array], Lists], int]:
    """Return a function that encodes texts as token ids, and the vocabulary's maximum id."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = plain_specials
    vocabulary = tokenizer.get_vocab()
    max_token_id = max(vocabulary.values())
    config = json.loads(definition)
    if not _supports_chunked_encoding(config):
        return partial(_encode_texts, tokenizer=tokenizer), max_token_id
    token_bytes = np.zeros(max_token_id + 1, np.int64)
    token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
    for token in config["added_tokens"]:
        token_bytes[token["id"]] = len(token["content"].encode())
    return (
        partial(_encode_chunks, tokenizer=tokenizer, token_bytes=token_bytes),
        max_token_id,
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    definition: Broadcast,
    end_id: int,
    plain_specials: bool,
) -> Iterator[pa.RecordBatch]:
    batches = text_batches(batches, _BATCH_BYTES)
    if (first_batch := next(batches, None)) is None:
        return
    encode, max_token_id = _load_encoder(definition.value, plain_specials)
    id_bytes = 2 if max(max_token_id, end_id) < 1 << 16 else 4
    partition_id = TaskContext.get().partitionId()
    shard = f"shard-{partition_id:06d}-{uuid.uuid4().hex[:12]}"
    filesystem, output_dir = fs.FileSystem.from_uri(uri)
    n_docs = n_tokens = 0
    with ExitStack() as stack:
        tokens_file, offsets_file, doc_ids_file = [
            stack.enter_context(
                filesystem.open_output_stream(f"{output_dir}/{shard}.{kind}")
            )
            for kind in _FILE_KINDS
        ]
        offsets_file.write(np.zeros(1, "<u8"))
        for batch in chain([first_batch], batches):
            ids = encode(batch["text"])
            end_offsets = n_tokens + sizes_to_offsets(ids.sizes + 1)[1:]
            tokens_file.write(
                np.insert(ids.values.astype(f"<u{id_bytes}"), ids.offsets[1:], end_id)
            )
            offsets_file.write(end_offsets.astype("<u8"))
            doc_ids_file.write(batch["doc_id"].drop_null().to_numpy().astype("<i8"))
            n_docs, n_tokens = n_docs + len(batch), int(end_offsets[-1])
    entry = dict(
        number=partition_id,
        shard=shard,
        id_bytes=id_bytes,
        n_docs=n_docs,
        n_tokens=n_tokens,
    )
    yield pa.RecordBatch.from_pylist([entry])


def write_token_files(
    docs_df: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    plain_specials: bool = False,
) -> DataFrame:
    """Tokenise documents, write the token ids to `output_dir`, and return the manifest.

    Each `text` is encoded in full and followed by `end_id`, so null or empty text produces only
    `end_id`. Every row is written: ties on `doc_id` are ordered by text hash, and null ids sort
    last. Other columns are ignored, and empty input produces an empty manifest. With
    `plain_specials`, special token strings in a document are encoded as ordinary text. Raises
    `FileExistsError` if the directory already contains a manifest.

    Executors write through Arrow file systems, so `output_dir` must be on a shared mount, HDFS,
    S3, GCS or Azure Data Lake.
    """
    spark = docs_df.sparkSession
    if exists(spark, f"{output_dir}/manifest"):
        raise FileExistsError(f"{output_dir} already holds token files")
    make_folder(spark, output_dir)
    write_partition = partial(
        _write_shard,
        uri=qualified_uri(spark, output_dir),
        definition=spark.sparkContext.broadcast(
            Path(tokenizer_path).read_text("utf-8")
        ),
        end_id=end_id,
        plain_specials=plain_specials,
    )
    # Range partitioning collects sampled keys on the driver, so use a hash instead of the text.
    # Duplicate rows are interchangeable; salting with the input partition id spreads large groups
    # of them across shards.
    sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text"), "origin"
    texts_df = docs_df.select(
        F.col("doc_id").cast("bigint"),
        sanitise_text().alias("text"),
        F.spark_partition_id().alias("origin"),
    )
    sorted_df = texts_df.repartitionByRange(
        get_parallelism(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    shards = sorted(sorted_df.mapInArrow(write_partition, _SHARDS_SCHEMA).collect())
    base_offsets = accumulate((shard.n_tokens for shard in shards), initial=0)
    manifest_df = create_summary_df(
        spark,
        [(*shard, base) for shard, base in zip(shards, base_offsets)],
        _MANIFEST_SCHEMA,
    )
    manifest_df.write.parquet(f"{output_dir}/manifest")
    return manifest_df


def _open(uri: str) -> pa.NativeFile:
    """Open a file for random access, using a memory map if local and range reads otherwise."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    return pa.memory_map(path) if is_local else filesystem.open_input_file(path)


def _read_index(uri: str) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield a shard's document ids and boundary offsets in batches of bounded size."""
    with _open(f"{uri}.offsets") as offsets_file, _open(
        f"{uri}.doc_ids"
    ) as doc_ids_file:
        offsets = np.frombuffer(offsets_file.read(8), "<i8")
        while buffer := offsets_file.read(8 * _DOCS_PER_READ):
            offsets = np.append(offsets[-1], np.frombuffer(buffer, "<i8"))
            non_null_ids = pa.array(
                np.frombuffer(doc_ids_file.read(len(buffer)), "<i8")
            )
            doc_ids = pa.concat_arrays(
                [
                    non_null_ids,
                    pa.nulls(len(offsets) - 1 - len(non_null_ids), pa.int64()),
                ]
            )
            for row_slice in batch_slices(np.diff(offsets), _TOKENS_PER_READ):
                yield doc_ids[row_slice], offsets[row_slice.start : row_slice.stop + 1]


def _read_shard(uri: str, id_bytes: int, base_offset: int) -> Iterator[pa.RecordBatch]:
    with _open(f"{uri}.tokens") as tokens_file:
        for doc_ids, offsets in _read_index(uri):
            buffer = tokens_file.read_buffer((offsets[-1] - offsets[0]) * id_bytes)
            token_ids = np.frombuffer(buffer, f"<u{id_bytes}").astype("<u4")
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": base_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": binary_array(token_ids, 4 * (offsets - offsets[0])).cast(
                        pa.binary()
                    ),
                }
            )


def _read_shards(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for entry in batch.to_pylist():
            yield from _read_shard(
                f"{uri}/{entry['shard']}", entry["id_bytes"], entry["base"]
            )


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` are packed as little-endian uint32, regardless of their width on disk. Documents are read
    in bounded batches, so task memory does not depend on shard size.
    """
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{input_dir}/manifest")
    read_partition = partial(_read_shards, uri=qualified_uri(spark, input_dir))
    return manifest_df.repartition(get_parallelism(spark), "shard").mapInArrow(
        read_partition, _DOCUMENTS_SCHEMA
    )
