"""Exact substring deduplication across documents, using sharded suffix automata.

Reference passages (those that later documents may repeat) are partitioned into shards of bounded
size. Documents are streamed through a shard's automaton to compute matching statistics, and the
maximal spans that meet the length threshold are removed.

Broadcasting every shard to every executor would scan the corpus once per shard, which is quadratic,
and would pass all shards through the driver. Instead, a shuffle replicates each shard only to the
tasks that hold its readers: the segments to match against it, as found by `segment_routes`. A shard
with many readers is replicated across many tasks.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from materia.functions.arrays import bind_once
from materia.llm.arrays import merge_spans
from materia.llm.segment_routes import SEGMENT_WINDOWS, find_routes
from materia.llm.suffix_automaton import SuffixAutomaton
from materia.llm.words import WHITESPACE_RULE, find_words, text_batches, text_slices
from materia.operators.cells import evaluate_once
from materia.operators.combine import lookup_join
from materia.workspace import stash, get_parallelism

# Target number of reference segments per shard, and of readers per reference segment in each task.
SHARD_SEGMENTS = 512
_READERS_PER_SEGMENT = 8

_PASSAGE_BATCH_SIZE = 2048

_PASSAGES_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "replica": pa.int64(),
        "is_reader": pa.bool_(),
        "doc_id": pa.int64(),
        "version": pa.int64(),
        "segment": pa.int64(),
        "text": pa.binary(),
    }
)
_MATCHES_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "version", "start", "end"], pa.int64())
)
_REMOVAL_SCHEMA = pa.schema(
    {
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept_text": pa.binary(),
    }
)


def _assign_segments_to_shards(routes: DataFrame, shard_segments: int) -> DataFrame:
    """Assign segments to shard replicas, as references or readers, and group them by `doc_id`."""
    source_segments = routes.selectExpr(
        "source_id AS doc_id", "source_segment AS segment"
    ).distinct()
    n_shards = max(
        math.ceil(source_segments.count() / shard_segments),
        get_parallelism(routes.sparkSession),
    )

    def get_shard(doc_id_col: str, segment_col: str) -> Column:
        # Co-locate adjacent segments so a duplicated passage is matched against one shard, not two.
        segment_group = F.floor(F.col(segment_col) / math.ceil(shard_segments / 32))
        return F.pmod(F.xxhash64(doc_id_col, segment_group), n_shards).alias("shard")

    readers = routes.select(
        "doc_id", "segment", get_shard("source_id", "source_segment")
    ).distinct()
    n_replicas = F.ceil(F.count("*") / (_READERS_PER_SEGMENT * shard_segments))
    replica_counts = stash(
        readers.groupBy("shard").agg(n_replicas.alias("replicas")), "replicas"
    )
    readers = lookup_join(readers, replica_counts, "shard").withColumns(
        {
            "replica": F.pmod(F.xxhash64("doc_id", "segment"), "replicas"),
            "is_reader": F.lit(True),
        }
    )
    references = (
        lookup_join(
            source_segments.select("*", get_shard("doc_id", "segment")),
            replica_counts,
            "shard",
        )
        .withColumn("replica", F.explode(F.sequence(F.lit(0), F.col("replicas") - 1)))
        .withColumn("is_reader", F.lit(False))
    )
    assignment = F.struct("segment", "shard", "replica", "is_reader")
    all_segments = readers.unionByName(references)
    return all_segments.groupBy("doc_id").agg(
        F.collect_list(assignment).alias("deliveries")
    )


def _extract_passages(doc: pa.StructScalar, min_words: int) -> Iterator[dict]:
    words = doc["text"].as_py().split()
    doc_key = {name: doc[name].as_py() for name in ("doc_id", "version")}
    assignments = doc["deliveries"].values
    for offset in range(0, len(assignments), _PASSAGE_BATCH_SIZE):
        for assignment in assignments.slice(offset, _PASSAGE_BATCH_SIZE).to_pylist():
            start = assignment["segment"] * SEGMENT_WINDOWS
            text = b" ".join(words[start : start + SEGMENT_WINDOWS + min_words - 1])
            yield {**doc_key, **assignment, "text": text}


def _iter_passage_batches(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield passages in bounded batches, since each reference fans out to every replica of its shard."""
    docs = (doc for batch in text_batches(batches) for doc in batch.to_struct_array())
    passages = (
        passage for doc in docs for passage in _extract_passages(doc, min_words)
    )
    while chunk := list(islice(passages, _PASSAGE_BATCH_SIZE)):
        yield pa.RecordBatch.from_pylist(chunk, _PASSAGES_SCHEMA)


def _match_passages(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of reader passages that match an earlier document's reference passages.

    Input must be grouped by shard and replica, with references first (sorted by id), then readers.
    """
    passages = (passage for batch in batches for passage in batch.to_pylist())
    for _, replica_passages in groupby(passages, itemgetter("shard", "replica")):
        automaton, matches = SuffixAutomaton(), set()
        for passage in replica_passages:
            doc_id = passage["doc_id"]
            words = passage["text"].split()
            if not passage["is_reader"]:
                automaton.add(words, doc_id)
                continue
            word_offset = passage["segment"] * SEGMENT_WINDOWS
            for start, end in automaton.repeated_spans(words, doc_id, min_words):
                matches.add(
                    (doc_id, passage["version"], word_offset + start, word_offset + end)
                )
        if matches:
            yield pa.record_batch(list(zip(*matches)), _MATCHES_SCHEMA)


def _remove_spans(texts: pa.Array, matches: pa.Array) -> Iterator[dict]:
    """Remove each span with its trailing whitespace, and its leading whitespace if it ends the text."""
    words = find_words(texts, WHITESPACE_RULE)
    for row, (n_words, spans) in enumerate(
        zip(words.counts.tolist(), matches.to_pylist())
    ):
        if not spans:
            yield {"n_words": n_words, "n_removed": 0, "removed_spans": []}
            continue
        starts, ends = merge_spans(
            *np.array([(span["start"], span["end"]) for span in spans]).T
        )
        text = texts[row].as_py()
        byte_offsets = (
            words.starts[words.offsets[row] : words.offsets[row + 1]]
            - words.text_starts[row]
        )
        byte_offsets = np.append(byte_offsets, len(text))
        kept_text = b"".join(
            text[a:b]
            for a, b in zip([0, *byte_offsets[ends]], [*byte_offsets[starts], None])
        )
        yield {
            "n_words": n_words,
            "n_removed": (ends - starts).sum(),
            "removed_spans": list(zip(starts, ends)),
            "kept_text": kept_text.rstrip() if ends[-1] == n_words else kept_text,
        }


def _remove_spans_batch(texts: pa.Array, matches: pa.Array) -> pa.Array:
    results = [
        result
        for row_slice in text_slices(texts)
        for result in _remove_spans(texts[row_slice], matches[row_slice])
    ]
    return pa.array(results, pa.struct(_REMOVAL_SCHEMA))


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 13, shard_segments: int = SHARD_SEGMENTS
) -> DataFrame:
    """Remove passages of at least `min_words` words that also occur in a `text` with a lower `doc_id`.

    Text is split on ASCII whitespace and matched verbatim, always against the original input. Returns
    one row per input row: the full input `row` as a struct, `n_words`, `n_removed`, `removed_spans`
    (half-open, zero-based word offsets) and `kept_text` (the remaining text, whitespace preserved).

    A null text has no words and stays null. Rows with a null id are left unchanged and do not affect
    other rows. Rows with the same id are not matched against each other, and each is evaluated on its
    own text. Repeats within a single document are kept.
    """
    keyed_docs = docs.select(F.col("doc_id").cast("bigint"), F.struct("*").alias("row"))
    version = F.xxhash64("row.text", F.to_json("row"))

    def join_to_docs(other: DataFrame, how: str) -> DataFrame:
        # Both joins shuffle the same columns by the same key, so Spark shuffles the corpus only once.
        other = other.withColumnRenamed("doc_id", "key")
        return keyed_docs.join(
            other, F.col("doc_id").eqNullSafe(F.col("key")), how
        ).drop("key")

    routes = stash(
        find_routes(keyed_docs.select("doc_id", "row.text"), min_words), "routes"
    )
    assigned_docs = join_to_docs(
        _assign_segments_to_shards(routes, shard_segments), "inner"
    )
    passages = assigned_docs.select(
        "doc_id",
        version.alias("version"),
        F.coalesce("row.text", F.lit("")).cast("binary").alias("text"),
        "deliveries",
    ).mapInArrow(
        partial(_iter_passage_batches, min_words=min_words),
        from_arrow_schema(_PASSAGES_SCHEMA),
    )
    matches = (
        passages.repartition(get_parallelism(docs.sparkSession), "shard", "replica")
        .sortWithinPartitions("shard", "replica", "is_reader", "doc_id")
        .mapInArrow(
            partial(_match_passages, min_words=min_words),
            from_arrow_schema(_MATCHES_SCHEMA),
        )
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("version", "start", "end")).alias("matches"))
    )
    row_matches = bind_once(
        version,
        lambda row_version: F.filter(
            "matches", lambda match: match["version"] == row_version
        ),
    )
    docs_with_matches = evaluate_once(
        join_to_docs(matches, "left"),
        matches=F.when(F.isnotnull("matches"), row_matches),
    )
    remove_spans_udf = F.arrow_udf(
        _remove_spans_batch, from_arrow_schema(_REMOVAL_SCHEMA)
    )
    return (
        evaluate_once(
            docs_with_matches,
            cut=remove_spans_udf(F.col("row.text").cast("binary"), "matches"),
        )
        .select("row", "cut.*")
        .withColumn(
            "kept_text", F.coalesce(F.col("kept_text").cast("string"), "row.text")
        )
    )
