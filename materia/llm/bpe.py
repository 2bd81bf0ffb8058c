"""Byte-level BPE implemented with Spark higher-order functions and a literal map of merge ranks.

Texts are pre-tokenized into words one block at a time. Each block is a single row holding its distinct
words and its documents, so documents are never joined or shuffled. Words that occur in the most blocks
are encoded once for the whole corpus and cached, up to a byte limit; the rest are encoded per block.

During merging, a word is a byte array with four bytes per token: the UTF-8 encoding of a single
character, the token's *symbol*. Symbols sort in rank order and a match cannot start mid-symbol, so
`array_min` selects the next merge and `replace` applies it from left to right.
"""

import base64
import zlib
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from materia.functions import ColumnOrName
from materia.functions.arrays import bind_once
from materia.functions.json_text import nested_literal
from materia.llm.bpe_words import WordSplitter
from materia.llm.words import distinct_chunks, text_batches, sanitise_text
from materia.sources.tables import create_summary_df
from materia.storage import qualified_uri
from materia.workspace import new_run_folder, stash

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

# Larger blocks have fewer distinct words per byte, but use more memory.
BLOCK_BYTES = 4 << 20
_WORD_COUNT_BLOCK_BYTES = 8 << 20

# Upper bound on the size of the cached words and their ids; actual usage is about half of this.
WORD_CACHE_BYTES = 64 << 20
_WORD_CACHE_BLOCKS = 64

_FIRST_SYMBOL = 0x10000
_SYMBOL_BYTES = 4

_WORD_CACHE_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.list_(pa.int32())})
_BLOCK_SCHEMA = (
    "words array<binary>, known_ids array<array<int>>, "
    "doc_ids array<bigint>, word_numbers array<array<int>>"
)


def _rank_to_symbol(rank: int) -> str:
    return chr(_FIRST_SYMBOL + rank)


def _find_merge_pair(token: bytes, ranks: Mapping[bytes, int]) -> tuple[int, int]:
    """Return the ranks of the pair that merges into `token`, by replaying lower-ranked merges."""
    token_rank = ranks[token]
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        rank, i = min(
            (ranks.get(a + b, token_rank), i)
            for i, (a, b) in enumerate(pairwise(parts))
        )
        if rank >= token_rank:
            raise ValueError(f"token {token_rank} is not a merge of two earlier tokens")
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return ranks[parts[0]], ranks[parts[1]]


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token bytes indexed by rank (also the token id), and the merge rules."""

    pieces: Sequence[bytes]
    byte_ranks: Sequence[int]
    merges: Mapping[tuple[int, int], int]

    @classmethod
    def from_ranks(cls, ranks: Mapping[bytes, int]) -> "Vocabulary":
        """Build a vocabulary from a token-to-rank mapping.

        Raises ValueError if a single-byte token is missing or a longer token is not a valid merge.
        """
        single_bytes = [bytes([byte]) for byte in range(256)]
        if not ranks.keys() >= set(single_bytes):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        tokens = {rank: token for token, rank in ranks.items()}
        return cls(
            [tokens.get(rank, b"") for rank in range(max(tokens) + 1)],
            [ranks[byte] for byte in single_bytes],
            {
                _find_merge_pair(token, ranks): rank
                for token, rank in ranks.items()
                if len(token) > 1
            },
        )


@lru_cache(maxsize=2)
def read_vocabulary(path: str) -> Vocabulary:
    """Load a vocabulary from a rank file with one Base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().strip().splitlines())
    return Vocabulary.from_ranks(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


def _bucket_count(vocabulary: Vocabulary) -> int:
    return 1 << (len(vocabulary.merges) // 2).bit_length()


def _with_rank_map(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the constant column `rank_map`: symbol pair -> merged symbol followed by the pair.

    Spark map lookups are linear scans, so this is an array of small maps, bucketed by the CRC32 of
    the key. It is added as a scalar subquery because an inline literal would add megabytes to every
    plan description that the session retains.
    """
    buckets = [{} for _ in range(_bucket_count(vocabulary))]
    for (left, right), rank in vocabulary.merges.items():
        pair = _rank_to_symbol(left) + _rank_to_symbol(right)
        buckets[zlib.crc32(pair.encode()) % len(buckets)][pair.encode()] = (
            _rank_to_symbol(rank) + pair
        )
    ranks_df = create_summary_df(
        df.sparkSession, [(buckets,)], "ranks array<map<binary,string>>"
    )
    return df.withColumn("rank_map", ranks_df.scalar())


def _encode_word(word: Column, vocabulary: Vocabulary) -> Column:
    """Encode a non-empty binary word as token ids, using the `rank_map` column.

    Each aggregate step applies the lowest-ranked merge to all its occurrences, so a long run of one
    character needs few steps.
    """
    rank_map = F.col("rank_map")
    num_buckets = _bucket_count(vocabulary)
    byte_symbols = nested_literal(
        [_rank_to_symbol(rank) for rank in vocabulary.byte_ranks], "array<string>"
    )

    def extract_ngrams(symbols: Column, width: int) -> Column:
        last_start = F.octet_length(symbols) - width * _SYMBOL_BYTES + 1
        starts = F.sequence(
            F.lit(1), F.greatest(last_start, F.lit(1)), F.lit(_SYMBOL_BYTES)
        )
        return F.transform(
            starts, lambda start: F.substring(symbols, start, width * _SYMBOL_BYTES)
        )

    def lookup_merge(pair: Column) -> Column:
        return rank_map[F.crc32(pair).bitwiseAND(num_buckets - 1).cast("int")][pair]

    def make_state(symbols: Column, done: Column) -> Column:
        return F.struct(symbols.cast("binary").alias("symbols"), done.alias("done"))

    def apply_merge(symbols: Column, merge: Column) -> Column:
        merged = F.replace(
            symbols.cast("string"), merge.substr(2, 2), merge.substr(1, 1)
        )
        return make_state(F.coalesce(merged.cast("binary"), symbols), merge.isNull())

    def merge_step(acc: Column, _: Column) -> Column:
        best = F.array_min(F.transform(extract_ngrams(acc.symbols, 2), lookup_merge))
        return F.when(acc.done, acc).otherwise(
            bind_once(best, lambda merge: apply_merge(acc.symbols, merge))
        )

    def to_token_ids(final_state: Column) -> Column:
        symbols = extract_ngrams(final_state.symbols, 1)
        return F.transform(
            symbols, lambda symbol: F.ascii(symbol.cast("string")) - _FIRST_SYMBOL
        )

    characters = F.split(F.decode(word, "ISO-8859-1"), "")
    unmerged = F.array_join(
        F.transform(characters, lambda byte: byte_symbols[F.ascii(byte)]), ""
    )
    steps = F.array_repeat(F.lit(0), F.octet_length(word) - 1)
    return F.aggregate(
        steps, make_state(unmerged, F.lit(False)), merge_step, to_token_ids
    )


def decode_token_ids(ids: ColumnOrName, pieces: Sequence[bytes]) -> Column:
    """Concatenate `pieces[id]` for all `ids` into a binary value, skipping null and unknown ids."""
    lookup = nested_literal(
        [base64.b64encode(piece).decode() for piece in pieces], "array<binary>"
    )
    # Only strings can be concatenated in one pass. Casting to string and back preserves the bytes.
    lookup = lookup.cast("array<string>")
    return F.array_join(
        F.transform(ids, lambda token_id: F.get(lookup, token_id)), ""
    ).cast("binary")


def decode(ids: ColumnOrName, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. A null array decodes to null."""
    return decode_token_ids(ids, vocabulary.pieces)


def _extract_block_words(
    batches: Iterator[pa.RecordBatch], splitter: WordSplitter
) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches, _WORD_COUNT_BLOCK_BYTES):
        chunks, _ = distinct_chunks(batch["text"])
        yield pa.record_batch({"word": splitter.split(chunks)[0]})


def _encode_common_words(
    texts: DataFrame, vocabulary: Vocabulary, max_bytes: int
) -> str | None:
    """Write a cache (`word`, `ids`) of the words that occur in the most blocks, up to `max_bytes`.

    Returns the cache URI, or None if no words qualify. Tasks read it directly, bypassing the driver.
    """
    extract_words = partial(
        _extract_block_words, splitter=WordSplitter(vocabulary.pieces)
    )
    block_counts = (
        texts.select("text")
        .mapInArrow(extract_words, "word binary")
        .groupBy("word")
        .count()
    )
    freq_bin = F.floor(4 * F.log2("count")).alias("grade")
    recurring = stash(
        block_counts.filter(F.col("count") > 1).select("word", freq_bin),
        "recurring-words",
    )
    # Worst case: each byte of a word becomes a four-byte token id, plus an offset for each column.
    bin_sizes = recurring.groupBy("grade").agg(
        F.sum(5 * F.octet_length("word").cast("long") + 8)
    )
    selected_bins, total_bytes = [], 0
    for freq_bin, bin_bytes in sorted(bin_sizes.collect(), reverse=True):
        if total_bytes + bin_bytes <= max_bytes:
            selected_bins = [*selected_bins, freq_bin]
            total_bytes = total_bytes + bin_bytes
    if not selected_bins:
        return None
    spark = texts.sparkSession
    path = new_run_folder(texts.sparkSession, "common-words")
    cache_df = recurring.filter(F.col("grade").isin(selected_bins))
    cache_df = cache_df.groupBy(F.pmod(F.xxhash64("word"), _WORD_CACHE_BLOCKS))
    cache_df = _with_rank_map(
        cache_df.agg(F.collect_list("word").alias("word")), vocabulary
    )
    ids = F.transform("word", lambda word: _encode_word(word, vocabulary))
    cache_df.select(F.inline(F.arrays_zip("word", ids))).toDF(
        *_WORD_CACHE_SCHEMA.names
    ).write.parquet(path)
    return qualified_uri(spark, path)


def _read_word_cache(uri: str | None, field: pa.Field) -> pa.Array:
    if uri is None:
        return pa.array([], field.type)
    values = pq.read_table(uri, columns=[field.name], use_threads=False)[field.name]
    return values.cast(field.type).combine_chunks()


def _build_blocks(
    batches: Iterator[pa.RecordBatch], splitter: WordSplitter, common_uri: str | None
) -> Iterator[pa.RecordBatch]:
    cached_words, cached_ids = [
        _read_word_cache(common_uri, field) for field in _WORD_CACHE_SCHEMA
    ]
    for batch in text_batches(batches, BLOCK_BYTES):
        chunks, chunk_indices = distinct_chunks(batch["text"])
        words, word_indices = splitter.split(chunks)
        # Build the hash table on the block's words, which are the smaller side.
        block_indices = pc.index_in(cached_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[block_indices[block_indices >= 0]] = np.flatnonzero(
            block_indices >= 0
        )
        columns = {
            "words": words,
            "known_ids": cached_ids.take(
                pa.array(cache_indices, mask=cache_indices < 0)
            ),
            "doc_ids": batch["doc_id"],
            "word_numbers": chunk_indices.expand(word_indices).to_arrow(),
        }
        arrays = [
            pa.ListArray.from_arrays([0, len(column)], column)
            for column in columns.values()
        ]
        yield pa.record_batch(arrays, list(columns))


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily shrink Arrow batches, whose off-heap memory adds to the heap used for merging."""
    previous_limit = spark.conf.get(ARROW_BATCH_BYTES)
    spark.conf.set(ARROW_BATCH_BYTES, 2 * BLOCK_BYTES)
    try:
        yield
    finally:
        spark.conf.set(ARROW_BATCH_BYTES, previous_limit)


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, cache_bytes: int = WORD_CACHE_BYTES
) -> DataFrame:
    """Tokenize each full `text`, returning `doc_id` and token `ids` without special tokens.

    Returns one row per input row, including null and duplicate ids. A null or empty text has no
    tokens. Other columns are ignored. `cache_bytes` limits the word cache that each task loads and
    does not affect the result; set it to 0 if Arrow can't read the shared folder.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), sanitise_text().alias("text"))
    common_uri = (
        _encode_common_words(texts, vocabulary, cache_bytes) if cache_bytes else None
    )
    build_blocks = partial(
        _build_blocks, splitter=WordSplitter(vocabulary.pieces), common_uri=common_uri
    )
    blocks = _with_rank_map(texts.mapInArrow(build_blocks, _BLOCK_SCHEMA), vocabulary)

    def get_token_ids(word: Column, cached_ids: Column) -> Column:
        return F.coalesce(cached_ids, _encode_word(word, vocabulary))

    def build_docs(encoded_words: Column) -> Column:
        def build_doc(doc_id: Column, word_indices: Column) -> Column:
            ids = F.flatten(F.transform(word_indices, lambda i: encoded_words[i]))
            return F.struct(doc_id.alias("doc_id"), ids.alias("ids"))

        return F.zip_with("doc_ids", "word_numbers", build_doc)

    return blocks.select(
        F.inline(bind_once(F.zip_with("words", "known_ids", get_token_ids), build_docs))
    )
