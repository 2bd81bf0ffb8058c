"""Word shingle sets, one-permutation MinHash signatures and exact intersection sizes."""

import numpy as np
import pandas as pd
import pyarrow as pa

from materia.llm.arrays import (
    Lists,
    hash_lists,
    hash_integers,
    sizes_to_offsets,
    hash_windows_per_list,
)
from materia.llm.words import LOWERCASE_WHITESPACE_RULE, find_words

_EMPTY_BIN = np.iinfo(np.uint64).max
_SHINGLE_BATCH_SIZE = 2048


def shingle_sets(texts: pa.Array, shingle_size: int) -> Lists:
    """Return the distinct 64-bit hashes of each text's word shingles, in ascending order.

    A text with fewer than `shingle_size` words is a single shingle. A text with no words has none.
    """
    word_hashes = find_words(texts, LOWERCASE_WHITESPACE_RULE).hashes()
    shingles = hash_windows_per_list(word_hashes, shingle_size)
    is_short = (word_hashes.sizes > 0) & (word_hashes.sizes < shingle_size)
    values = np.insert(
        shingles.values,
        shingles.offsets[:-1][is_short],
        hash_lists(word_hashes.take(is_short)),
    )
    shingles = Lists(values, sizes_to_offsets(shingles.sizes + is_short))
    for text_shingles in shingles.each():
        text_shingles.sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[shingles.offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return Lists(
        values[unique_indices], np.searchsorted(unique_indices, shingles.offsets)
    )


def _hash_to_bin(hashes: np.ndarray, n_bins: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(n_bins) >> np.uint64(32)).astype(
        np.int64
    )


def minhash_signatures(sets: Lists, n_bins: int) -> np.ndarray:
    """Return one MinHash signature of `n_bins` values per set.

    Two sets agree in a bin with probability equal to their Jaccard similarity. A single hash
    determines both a shingle's bin and its rank within it. An empty bin copies the first non-empty
    bin in its own random probe sequence, which is the same for all sets (Shrivastava, "Optimal
    densification for fast and accurate minwise hashing", 2017).
    """
    min_hashes = np.full(len(sets.sizes) * n_bins, _EMPTY_BIN)
    np.minimum.at(
        min_hashes,
        sets.owners * n_bins + _hash_to_bin(sets.values, n_bins),
        sets.values,
    )
    is_filled = min_hashes != _EMPTY_BIN
    empty_indices = np.flatnonzero(~is_filled & np.repeat(sets.sizes > 0, n_bins))
    bin_ids = empty_indices % n_bins
    probe_hashes = np.arange(n_bins)
    while len(empty_indices):
        probe_hashes = hash_integers(probe_hashes)
        probe_indices = (
            empty_indices
            + (_hash_to_bin(probe_hashes, n_bins) - np.arange(n_bins))[bin_ids]
        )
        is_hit = is_filled[probe_indices]
        min_hashes[empty_indices[is_hit]] = min_hashes[probe_indices[is_hit]]
        empty_indices = empty_indices[~is_hit]
        bin_ids = bin_ids[~is_hit]
    return min_hashes.reshape(-1, n_bins)


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one row of `n_bands` LSH bucket keys per signature.

    Each band uses strided rather than adjacent bins. Hashes are salted with the bin index so that
    different bands do not share keys.
    """
    n_sets, n_bins = signatures.shape
    salted_hashes = hash_integers(signatures + np.arange(n_bins, dtype=np.uint64))
    return (
        salted_hashes.reshape(n_sets, n_bins // n_bands, n_bands)
        .sum(axis=1)
        .view(np.int64)
    )


def rows_per_band(
    threshold: float, n_bands: int, max_miss: float, max_rows: int = 16
) -> int:
    """Return the largest band size whose false negative rate at `threshold` is at most `max_miss`."""
    valid_sizes = [
        n_rows
        for n_rows in range(1, max_rows + 1)
        if (1 - threshold**n_rows) ** n_bands <= max_miss
    ]
    return max(valid_sizes, default=1)


def pairwise_overlaps(left: Lists, right: Lists) -> np.ndarray:
    """Return the intersection size of the sets at each index of `left` and `right`."""
    pairs = zip(left.each(), right.each())
    return np.array(
        [len(np.intersect1d(a, b, assume_unique=True)) for a, b in pairs], np.int64
    )


def overlap_matrix(left: Lists, right: Lists) -> np.ndarray:
    """Compute all-pairs intersection sizes of `left` and `right` by multiplying indicator matrices."""
    common_values = pd.Index(pd.unique(left.values)).intersection(
        pd.unique(right.values)
    )
    sides = [
        (side, side.owners, common_values.get_indexer(side.values))
        for side in (left, right)
    ]
    overlaps = np.zeros((len(left.sizes), len(right.sizes)), np.int64)
    for start in range(0, len(common_values), _SHINGLE_BATCH_SIZE):
        width = min(_SHINGLE_BATCH_SIZE, len(common_values) - start)
        indicators = []
        for side, row_indices, col_indices in sides:
            in_batch = (col_indices >= start) & (col_indices < start + width)
            indicators.append(np.zeros((len(side.sizes), width), np.float32))
            indicators[-1][row_indices[in_batch], col_indices[in_batch] - start] = 1
        overlaps += (indicators[0] @ indicators[1].T).astype(np.int64)
    return overlaps
