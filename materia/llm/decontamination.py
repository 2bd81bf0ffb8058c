"""Detect benchmark contamination in a corpus with a prefix-filtered set containment join.

Each window of a benchmark item is a set of (shingle, position) pairs. A document span that meets the
containment threshold must contain at least one of the set's first few shingles, under any fixed
ordering. Shingles are therefore sorted by ascending corpus frequency, and only that prefix is joined
with the documents, so frequent boilerplate generates no candidates unless it is itself a benchmark
window. Candidates pass length and position filters, then are verified word by word over a span of
the window's size.

The benchmark is the broadcast side of the join, one size-bounded block at a time. The corpus is
only scanned, never shuffled.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from materia.functions.arrays import empty_if_null
from materia.llm.arrays import (
    Lists,
    hash_windows,
    merge_spans,
    hash_integers,
    sizes_to_offsets,
    concat_ranges,
    batch_slices,
)
from materia.llm.words import (
    LOWERCASE_ALNUM_RULE,
    find_words,
    text_batches,
    text_key,
    text_slices,
    sanitise_text,
)
from materia.operators.cells import evaluate_once
from materia.operators.combine import lookup_join, union_all
from materia.workspace import stash

# Bytes of benchmark text to index and broadcast at a time. The index is about 15 times this size.
BLOCK_BYTES = 4 << 20

_SHINGLE_WORDS = 3
_CANDIDATE_BATCH_SIZE = 1 << 17
_PAD_ID = -1

_HITS_SCHEMA = pa.schema(
    {
        "key": pa.binary(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "item_ids": pa.list_(pa.string()),
    }
)


class _WindowIndex(NamedTuple):
    """A block's distinct windows, stored as rows of `vocabulary` indices padded with `_PAD_ID`.

    Window w belongs to the items `item_ids[item_offsets[w]:item_offsets[w + 1]]`.
    """

    vocabulary: pa.Array
    words: np.ndarray
    item_ids: pa.Array
    item_offsets: np.ndarray


class _PrefixIndex(NamedTuple):
    """Inverted index from prefix shingle to (window, position) postings, delimited by `offsets`."""

    shingles: np.ndarray
    offsets: np.ndarray
    windows: np.ndarray
    places: np.ndarray


def _window_dimensions(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's word count, shingle size in words, and shingle count."""
    lengths = (words != _PAD_ID).sum(axis=1)
    shingle_sizes = np.minimum(lengths, _SHINGLE_WORDS)
    return lengths, shingle_sizes, lengths - shingle_sizes + 1


def _min_required_matches(shingle_counts: np.ndarray, containment: float) -> np.ndarray:
    return np.maximum(np.ceil(np.round(containment * shingle_counts, 9)), 1).astype(
        np.int64
    )


def _index_windows(items: pa.Table, window: int) -> _WindowIndex:
    item_words = find_words(items["text"], LOWERCASE_ALNUM_RULE)
    encoded = item_words.to_arrow().dictionary_encode()
    window_counts = np.where(
        item_words.counts > 0, np.maximum(item_words.counts - window + 1, 1), 0
    )
    item_indices = np.repeat(np.arange(len(items)), window_counts)
    padded = np.append(encoded.indices.to_numpy(), np.full(window, _PAD_ID, np.int32))
    words = np.lib.stride_tricks.sliding_window_view(padded, window)
    words = words[concat_ranges(item_words.offsets[:-1], window_counts)]
    words[np.arange(window) >= item_words.counts[item_indices, None]] = _PAD_ID
    words, window_ids = np.unique(words, axis=0, return_inverse=True)
    window_ids, item_indices = np.divmod(
        np.unique(window_ids * len(items) + item_indices), len(items)
    )
    item_ids = items["item_id"].combine_chunks().dictionary_encode().take(item_indices)
    return _WindowIndex(
        encoded.dictionary, words, item_ids, sizes_to_offsets(np.bincount(window_ids))
    )


def _window_shingles(words: np.ndarray) -> Lists:
    """Return each window's shingle hashes, ordered by position."""
    _, shingle_sizes, shingle_counts = _window_dimensions(words)
    shingles = Lists(
        np.zeros(shingle_counts.sum(), np.uint64), sizes_to_offsets(shingle_counts)
    )
    for size in np.unique(shingle_sizes):
        for pos in range(words.shape[1] - size + 1):
            rows = np.flatnonzero((shingle_sizes == size) & (pos < shingle_counts))
            hashes = hash_windows(
                hash_integers(words[rows, pos : pos + size].ravel()), size
            )[::size]
            shingles.values[shingles.offsets[rows] + pos] = hashes
    return shingles


def _choose_prefixes(
    shingles: Lists, frequencies: pa.Table, containment: float
) -> _PrefixIndex:
    """Index each window's k + 1 rarest shingles, where k is the most that a match may be missing."""
    corpus_shingles = pd.Index(frequencies["shingle"].to_numpy().view(np.uint64))
    corpus_counts = np.append(frequencies["n"].to_numpy(), 0)[
        corpus_shingles.get_indexer(shingles.values)
    ]
    window_ids = shingles.owners
    positions = concat_ranges(0, shingles.sizes)
    max_missing = shingles.sizes - _min_required_matches(shingles.sizes, containment)
    selected = np.lexsort((corpus_counts, window_ids))[
        positions <= max_missing[window_ids]
    ]
    selected = selected[np.argsort(shingles.values[selected])]
    unique_shingles, counts = np.unique(shingles.values[selected], return_counts=True)
    return _PrefixIndex(
        unique_shingles,
        sizes_to_offsets(counts),
        window_ids[selected],
        positions[selected],
    )


def _encode_word_ids(texts: pa.Array, vocabulary: pa.Array) -> Lists:
    """Encode each text's words as vocabulary indices; unknown words map to `len(vocabulary)`."""
    words = find_words(texts, LOWERCASE_ALNUM_RULE)
    word_ids = pc.index_in(words.to_arrow(), vocabulary).fill_null(len(vocabulary))
    return Lists(word_ids.to_numpy(), words.offsets)


def _locate_shingles(
    words: Lists, shingle_sizes: np.ndarray, shingle_index: pd.Index
) -> np.ndarray:
    """Find indexed shingles in a batch. Returns two rows: word offsets and ids in `shingle_index`."""
    hashes, matches = hash_integers(words.values), []
    for size in shingle_sizes:
        shingle_ids = shingle_index.get_indexer(hash_windows(hashes, size))
        starts = np.flatnonzero(shingle_ids >= 0)
        starts = starts[
            starts + size <= words.offsets[words.offsets.searchsorted(starts, "right")]
        ]
        matches.append([starts, shingle_ids[starts]])
    return np.hstack(matches)


def _count_shingles(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    vocabulary, shingle_sizes, shingles = shared.value
    shingle_index = pd.Index(shingles)
    counts = np.zeros(len(shingles), np.int64)
    for batch in text_batches(batches):
        _, shingle_ids = _locate_shingles(
            _encode_word_ids(batch["text"], vocabulary), shingle_sizes, shingle_index
        )
        np.add.at(counts, shingle_ids, 1)
    yield pa.record_batch({"shingle": shingles.view(np.int64), "n": counts}).filter(
        counts > 0
    )


def _verify_candidates(
    words: Lists, starts: np.ndarray, windows: np.ndarray, containment: float
) -> np.ndarray:
    """Check whether each candidate span matches enough of its window's shingles by position."""
    _, shingle_sizes, shingle_counts = _window_dimensions(windows)
    positions = np.arange(windows.shape[1])
    is_match = words.values.take(starts[:, None] + positions, mode="clip") == windows
    # A shingle matches if the run of matching words ending at its last word is at least its size.
    runs = positions - np.maximum.accumulate(np.where(is_match, -1, positions), axis=1)
    return (runs >= shingle_sizes[:, None]).sum(axis=1) >= _min_required_matches(
        shingle_counts, containment
    )


def _find_hits(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, containment: float
) -> Iterator[pa.RecordBatch]:
    index = _WindowIndex(*shared.value[0])
    prefixes = _PrefixIndex(*shared.value[1])
    lengths, shingle_sizes, _ = _window_dimensions(index.words)
    shingle_sizes = np.unique(shingle_sizes)
    shingle_index = pd.Index(prefixes.shingles)
    posting_counts = np.diff(prefixes.offsets)
    item_counts = np.diff(index.item_offsets)
    for batch in text_batches(batches):
        words = _encode_word_ids(batch["text"], index.vocabulary)
        positions, shingle_ids = _locate_shingles(words, shingle_sizes, shingle_index)
        for chunk in batch_slices(posting_counts[shingle_ids], _CANDIDATE_BATCH_SIZE):
            postings = concat_ranges(
                prefixes.offsets[shingle_ids[chunk]], posting_counts[shingle_ids[chunk]]
            )
            match_positions = np.repeat(
                positions[chunk], posting_counts[shingle_ids[chunk]]
            )
            docs = words.offsets.searchsorted(match_positions, "right") - 1
            windows = prefixes.windows[postings]
            starts = match_positions - prefixes.places[postings]
            max_starts = words.sizes[docs] - lengths[windows]
            local_starts = starts - words.offsets[docs]
            is_hit = (
                (max_starts >= 0) & (local_starts >= 0) & (local_starts <= max_starts)
            )
            is_hit[is_hit] = _verify_candidates(
                words, starts[is_hit], index.words[windows[is_hit]], containment
            )

            hits = np.flatnonzero(is_hit)
            hit_docs, hit_counts = np.unique(docs[hits], return_counts=True)
            records = []
            for doc, doc_hits in zip(
                hit_docs,
                Lists(hits[docs[hits].argsort()], sizes_to_offsets(hit_counts)).each(),
            ):
                spans = merge_spans(
                    local_starts[doc_hits],
                    local_starts[doc_hits] + lengths[windows[doc_hits]],
                )
                hit_windows = np.unique(windows[doc_hits])
                items = index.item_ids.take(
                    concat_ranges(
                        index.item_offsets[hit_windows], item_counts[hit_windows]
                    )
                )
                records.append(
                    {
                        "key": batch["key"][doc].as_py(),
                        "spans": list(zip(*spans)),
                        "item_ids": sorted(items.unique().drop_null().to_pylist()),
                    }
                )
            yield pa.RecordBatch.from_pylist(records, _HITS_SCHEMA)


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield distinct items in hash-partitioned blocks that exceed `block_bytes` by at most one item."""
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitise_text().alias("text")
    ).distinct()
    item_bytes = F.octet_length(F.concat_ws("", "item_id", "text")) + 1
    total_bytes, max_item_bytes = items.agg(
        F.sum(item_bytes), F.max(item_bytes)
    ).first()
    if not total_bytes:
        return
    num_blocks = math.ceil(total_bytes / block_bytes)
    max_block_bytes = total_bytes
    while True:
        block_id = F.pmod(F.xxhash64("item_id", "text"), num_blocks)
        if num_blocks > 1:
            max_block_bytes = (
                items.groupBy(block_id)
                .agg(F.sum(item_bytes).alias("n"))
                .agg(F.max("n"))
                .first()[0]
            )
        if max_block_bytes <= block_bytes + max_item_bytes:
            break
        num_blocks = math.ceil(1.25 * num_blocks)
    for i in range(num_blocks):
        yield items.where(block_id == i).toArrow()


def _join_block(texts: DataFrame, index: _WindowIndex, containment: float) -> DataFrame:
    broadcast = texts.sparkSession.sparkContext.broadcast
    shingles = _window_shingles(index.words)
    shingle_sizes = np.unique(_window_dimensions(index.words)[1])
    shingles_bc = broadcast(
        (index.vocabulary, shingle_sizes, pd.unique(shingles.values))
    )
    count_shingles = partial(_count_shingles, shared=shingles_bc)
    frequencies = texts.select("text").mapInArrow(
        count_shingles, "shingle bigint, n bigint"
    )
    frequencies = frequencies.groupBy("shingle").agg(F.sum("n").alias("n")).toArrow()
    shingles_bc.destroy()

    indexes_bc = broadcast(
        (tuple(index), tuple(_choose_prefixes(shingles, frequencies, containment)))
    )
    find_hits = partial(_find_hits, shared=indexes_bc, containment=containment)
    hits = stash(
        texts.mapInArrow(find_hits, from_arrow_schema(_HITS_SCHEMA)).distinct(),
        "benchmark-hits",
    )
    indexes_bc.destroy()
    return hits


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by the union of sorted `spans`."""

    def make_state(word_count: Column, max_end: Column) -> Column:
        return F.struct(
            word_count.cast("long").alias("words"), max_end.cast("long").alias("reach")
        )

    def add_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc.reach, span.end)
        return make_state(
            acc.words + max_end - F.greatest(acc.reach, span.start), max_end
        )

    return F.aggregate(spans, make_state(F.lit(0), F.lit(0)), add_span).words


def _count_words(texts: pa.Array) -> pa.Array:
    counts = [
        find_words(texts[chunk], LOWERCASE_ALNUM_RULE).counts
        for chunk in text_slices(texts)
    ]
    return pa.array(np.concatenate(counts))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_hit_percent: int = 5,
    containment: float = 1.0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find where the windows of `benchmark` (`item_id`, `text`) occur in each `text` of `docs`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item's
    windows are its n-grams of `window` words, or the whole item if it is shorter. A window matches when
    at least a `containment` fraction of its three-word shingles match by position; 1 means exact match.

    Returns one row per input row: `doc_id`, the text's `key`, `n_words`, `n_hit` (words covered by a
    match), `hit_spans` (half-open, zero-based word ranges that may overlap), `item_ids` (sorted as
    strings) and `contaminated` (`n_hit` is positive and at least `min_hit_percent` of `n_words`).

    Results depend only on the text, so null and duplicate document ids have no effect. A null text on
    either side has no words. Items that share an id count as one, and items with a null id can match
    but are omitted from `item_ids`. Other columns are ignored.
    """
    texts = docs.select(
        "doc_id", text_key().alias("key"), sanitise_text().alias("text")
    )
    hit_dfs = [docs.sparkSession.createDataFrame(_HITS_SCHEMA.empty_table())]
    for items in _iter_benchmark_blocks(benchmark, block_bytes):
        if len(items) and len((index := _index_windows(items, window)).words):
            hit_dfs.append(_join_block(texts.drop("doc_id"), index, containment))

    def collect_distinct(col_name: str) -> Column:
        return F.array_sort(F.array_distinct(F.flatten(F.collect_list(col_name))))

    hits_by_text = (
        union_all(hit_dfs)
        .groupBy("key")
        .agg(
            collect_distinct("spans").alias("hit_spans"),
            collect_distinct("item_ids").alias("item_ids"),
        )
    )
    hits_by_text = hits_by_text.withColumn(
        "n_hit", _count_covered_words(F.col("hit_spans"))
    )
    word_counts = evaluate_once(
        texts, n_words=F.arrow_udf(_count_words, "bigint")("text")
    )
    n_hit = F.zeroifnull("n_hit")
    return lookup_join(word_counts.drop("text"), hits_by_text, "key").select(
        "doc_id",
        "key",
        "n_words",
        n_hit.alias("n_hit"),
        empty_if_null("hit_spans").alias("hit_spans"),
        empty_if_null("item_ids").alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= min_hit_percent * F.col("n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop rows that `find_contamination` flags with these `options`, leaving the rest unchanged."""
    findings = find_contamination(docs, benchmark, **options)
    contaminated_keys = stash(
        findings.where("contaminated").select("key").distinct(), "contaminated"
    )
    keyed_df = docs.select(text_key().alias("key"), F.struct("*").alias("row"))
    return lookup_join(keyed_df, contaminated_keys, "key", "left_anti").select("row.*")
