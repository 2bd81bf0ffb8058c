"""Longest common subsequence (LCS) of two sequences, in linear memory."""

from collections import defaultdict
from collections.abc import Hashable, Sequence
from functools import lru_cache
from itertools import accumulate


def _lcs_prefix_lengths(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[int]:
    """Return the LCS length between `left` and each prefix of `right`.

    Bit-parallel: a DP table row is one integer with a zero bit at each increment (Hyyro, 2004).
    """
    positions = defaultdict(list)
    for pos, item in enumerate(right):
        positions[item].append(pos)

    @lru_cache(maxsize=256)
    def get_match_mask(item: Hashable) -> int:
        return sum(1 << pos for pos in positions[item])

    row = all_ones = (1 << len(right)) - 1
    for item in left:
        matched = row & get_match_mask(item)
        row = ((row + matched) | (row - matched)) & all_ones
    return [0, *accumulate(bit == "0" for bit in reversed(f"{row:0{len(right)}b}"))]


def lcs_indices(left: Sequence[Hashable], right: Sequence[Hashable]) -> set[int]:
    """Return the indices in `left` of an LCS with `right` (Hirschberg, 1975)."""
    common_items = set(left) & set(right)
    positions = [pos for pos, item in enumerate(left) if item in common_items]
    matched_positions = set()
    stack = [(positions, [item for item in right if item in common_items])]
    while stack:
        positions, right_items = stack.pop()
        left_items = [left[pos] for pos in positions]
        if left_items == right_items or (
            len(left_items) == 1 and left_items[0] in right_items
        ):
            matched_positions.update(positions)
        elif len(left_items) > 1 and right_items:
            mid = len(left_items) // 2
            prefix_lens = _lcs_prefix_lengths(left_items[:mid], right_items)
            suffix_lens = _lcs_prefix_lengths(
                left_items[mid:][::-1], right_items[::-1]
            )[::-1]
            split = max(
                range(len(right_items) + 1),
                key=lambda i: prefix_lens[i] + suffix_lens[i],
            )
            stack += [
                (positions[:mid], right_items[:split]),
                (positions[mid:], right_items[split:]),
            ]
    return matched_positions
