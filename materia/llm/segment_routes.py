"""Fingerprint-based search for pairs of corpus segments that may share a word window (n-gram).

A document's windows are split into segments of `SEGMENT_WINDOWS`. A route links a segment to one that
shares a fingerprint and has a lower document id. Routes are candidate pairs, not verified matches.

Each occurrence is stored as a matrix column (fingerprint, doc_id, segment). Occurrences are
deduplicated twice: first within each batch of documents, so that even a very common passage is
shuffled only once per batch, and then across the corpus, in hash buckets of roughly equal size.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from materia.llm.arrays import (
    Lists,
    hash_integers,
    sizes_to_offsets,
    concat_ranges,
    hash_windows_per_list,
)
from materia.llm.words import WHITESPACE_RULE, find_words, text_batches
from materia.workspace import get_parallelism

SEGMENT_WINDOWS = 128

# This much text per bucket gives about a million occurrences, few enough for 48-bit fingerprints.
_BUCKET_TEXT_BYTES = 6 << 20
_FINGERPRINT_BITS = 48

_BATCH_BYTES = 4 << 20
_ROUTE_COLUMNS = ["doc_id", "segment", "source_id", "source_segment"]
_PAYLOAD_SCHEMA = "bucket bigint, sightings binary, routes binary"


def _pack_matrix(matrix: np.ndarray) -> bytes:
    """Compress a matrix of 64-bit integers after grouping bytes by significance (byte shuffle)."""
    byte_planes = (
        np.ascontiguousarray(matrix)
        .view(np.uint8)
        .reshape(*matrix.shape, 8)
        .swapaxes(1, 2)
    )
    return zstandard.compress(byte_planes.tobytes(), 1)


def _unpack_matrix(packed: bytes, n_rows: int) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8)
    byte_planes = byte_planes.reshape(n_rows, 8, len(byte_planes) // (8 * n_rows))
    return np.ascontiguousarray(byte_planes.swapaxes(1, 2)).view(np.int64)[:, :, 0]


def _pack_occurrences(occurrences: np.ndarray) -> bytes:
    occurrences[1:] = np.diff(occurrences[1:], prepend=0)
    return _pack_matrix(occurrences)


def _unpack_occurrences(packed: bytes) -> np.ndarray:
    occurrences = _unpack_matrix(packed, 3)
    return np.vstack([occurrences[0], occurrences[1:].cumsum(axis=1)])


def _distinct_routes(routes: np.ndarray) -> np.ndarray:
    return routes[:, ~pd.DataFrame(routes.T).duplicated().to_numpy()]


def _resolve_first_occurrences(
    occurrences: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of occurrences with their fingerprint's minimum doc id, and routes for the rest."""
    fingerprints, doc_ids, segments = occurrences
    codes, unique_fingerprints = pd.factorize(fingerprints)
    first_ids, first_segments = np.full(
        (2, len(unique_fingerprints)), np.iinfo(np.int64).max
    )
    np.minimum.at(first_ids, codes, doc_ids)
    is_first = doc_ids == first_ids[codes]
    np.minimum.at(first_segments, codes[is_first], segments[is_first])
    duplicate_codes = codes[~is_first]
    routes = np.vstack(
        [
            occurrences[1:, ~is_first],
            first_ids[duplicate_codes],
            first_segments[duplicate_codes],
        ]
    )
    return is_first, _distinct_routes(routes)


def _extract_occurrences(batch: pa.RecordBatch, window: int) -> np.ndarray:
    """Return a batch's fingerprint occurrences, deduplicated within each segment."""
    window_hashes = hash_windows_per_list(
        find_words(batch["text"], WHITESPACE_RULE).hashes(), window
    )
    doc_ids = batch["doc_id"].to_numpy()
    segments = concat_ranges(0, window_hashes.sizes) // SEGMENT_WINDOWS
    segment_keys = np.repeat(
        hash_integers(doc_ids), window_hashes.sizes
    ) + segments.astype(np.uint64)
    is_first = ~pd.Index(window_hashes.values + segment_keys).duplicated()
    columns = (
        window_hashes.values.view(np.int64),
        np.repeat(doc_ids, window_hashes.sizes),
        segments,
    )
    return np.vstack([column[is_first] for column in columns])


def _map_to_buckets(
    batches: Iterator[pa.RecordBatch], window: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield one occurrence payload per batch and bucket, attaching batch-local routes to one of them."""
    for batch in text_batches(batches, _BATCH_BYTES):
        occurrences = _extract_occurrences(batch.sort_by("doc_id"), window)
        if not occurrences.size:
            continue
        is_first, routes = _resolve_first_occurrences(occurrences)
        occurrences = occurrences.compress(is_first, axis=1)
        codes, bucket_ids = pd.factorize(
            hash_integers(occurrences[0]) % np.uint64(buckets)
        )
        occurrences[0] &= (1 << _FINGERPRINT_BITS) - 1
        order = np.argsort(
            codes.astype(np.min_scalar_type(len(bucket_ids))), kind="stable"
        )
        indices_by_bucket = Lists(order, sizes_to_offsets(np.bincount(codes))).each()
        local_routes = [None] * len(indices_by_bucket)
        local_routes[int(occurrences[0].sum()) % len(indices_by_bucket)] = _pack_matrix(
            routes
        )
        yield pa.record_batch(
            {
                "bucket": bucket_ids.astype(np.int64),
                "sightings": [
                    _pack_occurrences(occurrences.take(indices, axis=1))
                    for indices in indices_by_bucket
                ],
                "routes": local_routes,
            }
        )


def _reduce_bucket(parcels: pa.Table) -> pa.Table:
    _, routes = _resolve_first_occurrences(
        np.hstack(
            [_unpack_occurrences(packed) for packed in parcels["sightings"].to_pylist()]
        )
    )
    local_routes = [
        _unpack_matrix(packed, len(_ROUTE_COLUMNS))
        for packed in parcels["routes"].drop_null().to_pylist()
    ]
    return pa.table(list(np.hstack([routes, *local_routes])), _ROUTE_COLUMNS)


def find_routes(docs: DataFrame, window: int) -> DataFrame:
    """Return routes (`doc_id`, `segment`, `source_id`, `source_segment`) for texts with a non-null id.

    Each window that also occurs in a document with a lower id gets a route from its segment to a
    segment containing it. The exception is a fingerprint collision with a different window from an
    even lower id, which has a probability of about 1 in 10^8.
    """
    texts = docs.select("doc_id", "text").dropna()
    n_partitions = get_parallelism(docs.sparkSession)
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = n_partitions * max(
        math.ceil(text_bytes / _BUCKET_TEXT_BYTES / n_partitions), 1
    )
    payloads = texts.mapInArrow(
        partial(_map_to_buckets, window=window, buckets=n_buckets), _PAYLOAD_SCHEMA
    )
    payloads = payloads.withColumn("task", (F.col("bucket") % n_partitions).cast("int"))
    by_bucket = payloads.repartitionById(n_partitions, "task").groupBy("task", "bucket")
    schema = ", ".join(f"{name} bigint" for name in _ROUTE_COLUMNS)
    return by_bucket.applyInArrow(_reduce_bucket, schema).distinct()
