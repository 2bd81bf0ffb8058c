"""Executor-side NumPy helpers for ragged arrays, hashing and adjacency matrices."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The constants of the SplitMix64 generator.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    indices = np.repeat(starts - offsets[:-1], sizes)
    indices += np.arange(offsets[-1])
    return indices


def batch_slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into contiguous batches that exceed `limit` by less than their last item."""
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1)
    ).tolist()
    return [
        slice(start, stop) for start, stop in zip(starts, [*starts[1:], len(sizes)])
    ]


class Lists(NamedTuple):
    """A ragged numeric array stored flat: list i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def each(self) -> list[np.ndarray]:
        bounds = self.offsets.tolist()
        return [self.values[start:stop] for start, stop in zip(bounds, bounds[1:])]

    def sums(self) -> np.ndarray:
        non_empty = self.sizes > 0
        sums = np.zeros(len(non_empty), self.values.dtype)
        sums[non_empty] = np.add.reduceat(self.values, self.offsets[:-1][non_empty])
        return sums

    def take(self, indices: np.ndarray | slice) -> "Lists":
        sizes = self.sizes[indices]
        return Lists(
            self.values[concat_ranges(self.offsets[:-1][indices], sizes)],
            sizes_to_offsets(sizes),
        )

    def expand(self, lookup: "Lists") -> "Lists":
        """Replace each value i with the elements of list i in `lookup`."""
        expanded = lookup.take(self.values)
        return Lists(expanded.values, expanded.offsets[self.offsets])

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Return the SplitMix64 hash of each integer."""
    hashes = values.astype(np.uint64)
    hashes += _INCREMENT
    hashes ^= hashes >> np.uint64(30)
    hashes *= _FIRST_MULTIPLIER
    hashes ^= hashes >> np.uint64(27)
    hashes *= _SECOND_MULTIPLIER
    hashes ^= hashes >> np.uint64(31)
    return hashes


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of `window_size` hashes, indexed by start position."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    weighted_sums = np.zeros(n_windows, np.uint64)
    for offset, weight in enumerate(
        hash_integers(np.arange(window_size)) | np.uint64(1)
    ):
        weighted_sums += hashes[offset : offset + n_windows] * weight
    return hash_integers(weighted_sums)


def hash_windows_per_list(lists: Lists, window_size: int) -> Lists:
    """Hash the sliding windows within each list. Lists shorter than `window_size` yield none."""
    counts = np.maximum(lists.sizes - window_size + 1, 0)
    window_starts = concat_ranges(lists.offsets[:-1], counts)
    return Lists(
        hash_windows(lists.values, window_size)[window_starts], sizes_to_offsets(counts)
    )


def hash_lists(lists: Lists) -> np.ndarray:
    """Combine each list of hashes into one order-sensitive hash."""
    positional_hashes = hash_integers(
        lists.values + concat_ranges(0, lists.sizes).astype(np.uint64)
    )
    return hash_integers(Lists(positional_hashes, lists.offsets).sums())


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them sorted by start."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > max_ends[:-1]
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


def min_connected_ids(
    adjacency: np.ndarray, row_ids: np.ndarray, column_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum id in the connected component of each row and column of a boolean matrix.

    This gives one edge per row and column, with the same connectivity as the full matrix.
    """
    row_min_ids = row_ids.copy()
    column_min_ids = column_ids.copy()
    unvisited_rows = adjacency.any(axis=1)
    unvisited_columns = adjacency.any(axis=0)
    while unvisited_rows.any():
        rows = [np.array([unvisited_rows.argmax()])]
        columns = []
        while len(rows[-1]):
            unvisited_rows[rows[-1]] = False
            columns.append(
                np.flatnonzero(adjacency[rows[-1]].any(axis=0) & unvisited_columns)
            )
            unvisited_columns[columns[-1]] = False
            rows.append(
                np.flatnonzero(adjacency[:, columns[-1]].any(axis=1) & unvisited_rows)
            )
        rows = np.concatenate(rows)
        columns = np.concatenate(columns)
        min_id = min(row_ids[rows].min(), column_ids[columns].min())
        row_min_ids[rows] = column_min_ids[columns] = min_id
    return row_min_ids, column_min_ids
