"""Vectorised word splitting on UTF-8 buffers, without allocating a Python object per word."""

import string
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from materia.functions import ColumnOrName
from materia.llm.arrays import (
    Lists,
    hash_lists,
    hash_integers,
    sizes_to_offsets,
    concat_ranges,
    batch_slices,
)

# Target bytes of text per batch, which keeps task memory independent of partition size.
BATCH_BYTES = 2 << 20

# Per-row overhead added to the text size, so batches of very short texts are also bounded.
_ROW_BYTES = 256

_SPACE = ord(" ")
_ASCII_WHITE_SPACE = string.whitespace.encode()
_ASCII_SYMBOLS = bytes(code for code in range(128) if not chr(code).isalnum())

# Lookup table of the possible UTF-8 leading bytes of Unicode whitespace characters.
_MAY_BEGIN_WHITE_SPACE = np.isin(
    np.arange(256), [*range(_SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3]
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def _make_separator_table(separators: bytes) -> bytes:
    return bytes.maketrans(separators, b" " * len(separators))


# Word splitting rules: byte translation tables that map every separator to a space.
WHITESPACE_RULE = _make_separator_table(_ASCII_WHITE_SPACE)
LOWERCASE_WHITESPACE_RULE = WHITESPACE_RULE.lower()
LOWERCASE_ALNUM_RULE = _make_separator_table(_ASCII_SYMBOLS).lower()


def sanitise_text(text: ColumnOrName = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def text_key(text: ColumnOrName = "text") -> Column:
    """Return a 128-bit content hash for joining results back to rows without relying on row ids."""
    return F.unhex(F.md5(sanitise_text(text)))


def text_slices(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> list[slice]:
    """Return row slices of roughly `max_bytes` each, without splitting any text."""
    return batch_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, max_bytes
    )


def text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each has roughly `max_bytes` in its `text` column."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], max_bytes):
            # Arrow's pool retains freed memory; release it so NumPy can use it.
            pa.default_memory_pool().release_unused()
            yield batch[row_slice]


def _utf8_bytes(texts: pa.Array) -> Lists:
    _, offsets, data = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data or b"", np.uint8)
    return Lists(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from `data` and byte `offsets`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class Words(NamedTuple):
    """Word boundaries for a batch of texts stored in one byte buffer.

    Word i is `data[starts[i]:ends[i]]`, and text t contains words `offsets[t]:offsets[t + 1]`.
    Text t begins at `data[text_starts[t]]`; byte offsets within each text are preserved.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    text_starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> Lists:
        """Return a 64-bit hash of each full word, grouped by text. Reads in 8-byte blocks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_blocks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            return hash_integers(
                uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(ends - starts, 8)]
            )

        lengths = self.ends - self.starts
        hashes = hash_blocks(self.starts, self.ends) + lengths.astype(np.uint64)
        long_indexes = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_indexes] - 1) // 8
        tail_starts = np.repeat(
            self.starts[long_indexes], n_tail_blocks
        ) + 8 * concat_ranges(1, n_tail_blocks)
        tail_hashes = hash_blocks(
            tail_starts, np.repeat(self.ends[long_indexes], n_tail_blocks)
        )
        hashes[long_indexes] += hash_lists(
            Lists(tail_hashes, sizes_to_offsets(n_tail_blocks))
        )
        return Lists(hashes, self.offsets)

    def to_arrow(self) -> pa.Array:
        """Return the words of all texts as a flat Arrow binary array."""
        return binary_array(
            self.data[self.data != _SPACE], sizes_to_offsets(self.ends - self.starts)
        )


def find_words(texts: pa.Array | pa.ChunkedArray, rule: bytes) -> Words:
    """Split `texts` into words using a word splitting rule. Null texts produce no words."""
    raw_texts = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
    data = np.frombuffer(
        b" ".join([b"", *raw_texts, b" " * 8]).translate(rule), np.uint8
    )
    is_word_byte = data != _SPACE
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts = boundaries[::2] + 1
    ends = boundaries[1::2] + 1
    text_starts = (
        sizes_to_offsets(np.fromiter(map(len, raw_texts), np.int64, len(raw_texts)) + 1)
        + 1
    )
    return Words(
        data, starts, ends, np.searchsorted(starts, text_starts), text_starts[:-1]
    )


def distinct_chunks(texts: pa.Array) -> tuple[pa.Array, Lists]:
    """Split texts before each space that precedes a word, and dictionary-encode the chunks.

    Returns the distinct chunks and each text's chunk indexes. Concatenating a text's chunks
    restores the text. Most chunks are duplicates, so expensive per-word processing only needs to
    run on a small fraction of them.
    """
    data, offsets = _utf8_bytes(texts.fill_null(""))
    space_offsets = np.flatnonzero(data[:-1] == _SPACE)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_offsets] = ~_MAY_BEGIN_WHITE_SPACE[data[space_offsets + 1]]
    is_boundary[offsets[offsets > 0] - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = binary_array(data, boundaries).dictionary_encode()
    chunk_indexes = Lists(
        chunks.indices.to_numpy(), np.searchsorted(boundaries, offsets)
    )
    return chunks.dictionary.cast(pa.large_string()), chunk_indexes


def join_chunks(chunks: pa.Array, max_chunks: int) -> pa.Array:
    """Concatenate up to `max_chunks` adjacent chunks where `distinct_chunks` would split them."""
    data, offsets = _utf8_bytes(chunks)
    padded = np.append(data, np.uint8(_SPACE))
    starts = offsets[:-1]
    is_boundary = (padded[starts] == _SPACE) & ~_MAY_BEGIN_WHITE_SPACE[
        padded[starts + 1]
    ]
    can_merge = (
        is_boundary & (np.diff(offsets) > 1) & (np.arange(len(starts)) % max_chunks > 0)
    )
    return binary_array(data, np.append(starts[~can_merge], len(data))).cast(
        pa.large_string()
    )


def split_chunks(
    chunks: pa.Array, split_fn: Callable[[str], list[str]]
) -> tuple[pa.Array, Lists]:
    """Apply `split_fn` to `chunks`; return the distinct words and each chunk's word indexes."""
    word_lists = pa.array(
        map(split_fn, chunks.to_numpy(zero_copy_only=False)), pa.list_(pa.string())
    )
    words = word_lists.values.dictionary_encode()
    return words.dictionary, Lists(
        words.indices.to_numpy(), word_lists.offsets.to_numpy()
    )


def distinct_words(
    texts: pa.Array, split_fn: Callable[[str], list[str]]
) -> tuple[pa.Array, Lists]:
    """Apply `split_fn` chunk by chunk; return the distinct words and each text's word indexes."""
    chunks, chunk_indexes = distinct_chunks(texts)
    words, word_indexes = split_chunks(chunks, split_fn)
    return words, chunk_indexes.expand(word_indexes)
