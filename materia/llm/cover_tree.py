"""Cover trees and a dual-tree traversal to find all pairs that meet a cosine similarity threshold.

Uses chord distance between unit vectors, a metric that decreases as cosine similarity increases. See
Beygelzimer, Kakade and Langford, "Cover trees for nearest neighbor" (2006).
"""

import io
from typing import NamedTuple

import numpy as np

from materia.llm.arrays import concat_ranges

# Distances computed from a cosine near 1 lose half their precision, so bounds include this margin.
ROUNDING_TOLERANCE = 1e-6

_NODE_BATCH_SIZE = 256


def chord_distance(cosine: np.ndarray | float) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _partition_by_radius(unit_vectors: np.ndarray, radius: float) -> list[np.ndarray]:
    """Greedily group points within `radius` of a centre, with centres more than `radius` apart.

    Each group starts with its centre. Point 0 starts the first group, so a centre remains a centre
    on all lower levels.
    """
    uncovered = np.ones(len(unit_vectors), bool)
    groups = []
    for centre, centre_vector in enumerate(unit_vectors):
        if uncovered[centre]:
            in_group = uncovered[centre:] & (
                unit_vectors[centre:] @ centre_vector >= 1 - radius**2 / 2
            )
            in_group[0] = True
            groups.append(centre + np.flatnonzero(in_group))
            uncovered[groups[-1]] = False
    return groups


class CoverTree(NamedTuple):
    """An array-backed cover tree, with points stored in tree order and node 0 as the root.

    A node covers `size` points beginning at `start`. The first is its centre, and the covering `radius`
    is the distance to the farthest. A single-point node is a leaf and is treated as its own only child.
    """

    ids: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    start: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    child_count: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, weights: np.ndarray, vectors: np.ndarray
    ) -> "CoverTree":
        """Build a tree from finite, non-zero vectors, omitting levels where a node doesn't split."""
        # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
        vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        norms = np.linalg.norm(vectors, axis=1)
        unit_vectors = vectors / norms[:, None]
        order = np.arange(len(ids))
        spans, node_attrs = [(0, len(ids))], []
        for node, (start, size) in enumerate(spans):
            if size == 1:
                node_attrs.append((0.0, node, 1))
                continue
            members = order[start : start + size].copy()
            radius = chord_distance(
                (unit_vectors[members] @ unit_vectors[members[0]]).min()
            )
            if radius <= 4 * ROUNDING_TOLERANCE:
                groups = np.arange(size)[:, None]
            else:
                groups = _partition_by_radius(
                    unit_vectors[members],
                    2.0 ** np.floor(np.log2(radius - ROUNDING_TOLERANCE)),
                )
            node_attrs.append((radius, len(spans), len(groups)))
            order[start : start + size] = members[np.concatenate(groups)]
            for group in groups:
                spans.append((start, len(group)))
                start += len(group)
        node_arrays = map(np.array, [*zip(*spans), *zip(*node_attrs)])
        return cls(
            ids[order], weights[order], vectors[order], norms[order], *node_arrays
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "CoverTree":
        stream = io.BytesIO(data)
        return cls(*[np.load(stream) for _ in cls._fields])

    def to_bytes(self) -> bytes:
        stream = io.BytesIO()
        for array in self:
            np.save(stream, array)
        return stream.getvalue()

    def children(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self.first_child[nodes], self.child_count[nodes])

    def points(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self.start[nodes], self.size[nodes])


def find_links(left: CoverTree, right: CoverTree, threshold: float) -> np.ndarray:
    """Return a boolean matrix of `left` by `right` points with cosine similarity >= `threshold`.

    Both trees are traversed together. A node pair is pruned if the covering radii rule out any match,
    and accepted without further descent if they guarantee that every pair of points matches.
    """
    max_distance = chord_distance(threshold)
    links = np.zeros((len(left.ids), len(right.ids)), bool)
    root = np.zeros(1, np.int64)
    stack = [(root, root)]
    while stack:
        left_nodes, right_nodes = stack.pop()
        a = left.start[left_nodes]
        b = right.start[right_nodes]
        cosine = (
            left.vectors[a]
            @ right.vectors[b].T
            / np.outer(left.norms[a], right.norms[b])
        )
        distance = chord_distance(cosine)
        margin = (
            left.radius[left_nodes, None]
            + right.radius[right_nodes]
            + ROUNDING_TOLERANCE
        )
        is_leaf_pair = np.outer(
            left.size[left_nodes] == 1, right.size[right_nodes] == 1
        )
        linked = np.where(
            is_leaf_pair, cosine >= threshold, distance + margin <= max_distance
        )
        undecided = ~is_leaf_pair & ~linked & (distance - margin <= max_distance)
        for row in np.flatnonzero(linked.any(axis=1)):
            left_points = slice(a[row], a[row] + left.size[left_nodes[row]])
            links[left_points, right.points(right_nodes[linked[row]])] = True
        for row in np.flatnonzero(undecided.any(axis=1)):
            left_children = left.children(left_nodes[[row]])
            right_children = right.children(right_nodes[undecided[row]])
            for offset in range(0, len(left_children), _NODE_BATCH_SIZE):
                stack.append(
                    (left_children[offset : offset + _NODE_BATCH_SIZE], right_children)
                )
    return links
