"""The algorithms that run inside tasks, against brute force."""

import random
import re

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from materia.llm import sketches
from materia.llm.alignment import lcs_indices
from materia.llm.arrays import Lists, min_connected_ids, merge_spans, hash_integers
from materia.llm.bpe_words import SPLIT_PATTERN
from materia.llm.cover_tree import CoverTree, chord_distance, find_links
from materia.llm.suffix_automaton import SuffixAutomaton
from materia.llm.words import (
    WHITESPACE_RULE,
    LOWERCASE_ALNUM_RULE,
    distinct_words,
    find_words,
)
from tests.llm.corpus import components

deterministic_settings = settings(
    derandomize=True, database=None, deadline=None, max_examples=200
)
texts = st.lists(st.none() | st.text("aaaaBBs' 7.\n\t\x00\x1cé  　€🙂", max_size=40))
symbols = st.lists(st.integers(0, 2), max_size=14)


@deterministic_settings
@given(texts)
def test_words_and_their_hashes(batch):
    for rule, pattern, fold in [
        (WHITESPACE_RULE, rb"[^ \t-\r]+", bytes),
        (LOWERCASE_ALNUM_RULE, rb"[a-z0-9\x80-\xff]+", bytes.lower),
    ]:
        expected = [re.findall(pattern, fold((text or "").encode())) for text in batch]
        found = find_words(pa.array(batch, pa.string()), rule)
        words = found.to_arrow().to_pylist()
        assert (words, list(found.counts)) == (
            sum(expected, []),
            list(map(len, expected)),
        )
        hashes = found.hashes().values
        assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


@deterministic_settings
@given(texts)
def test_splitting_distinct_chunks_equals_splitting_texts(batch):
    split = regex.compile(SPLIT_PATTERN).findall
    words, numbers = distinct_words(
        pa.array(["cut off", *batch], pa.string())[1:], split
    )
    assert [words.take(own).to_pylist() for own in numbers.each()] == [
        split(text or "") for text in batch
    ]


@deterministic_settings
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 5)), min_size=1))
def test_merged_spans_cover_the_same_and_never_touch(spans):
    starts, sizes = np.array(spans).T
    merged = list(zip(*merge_spans(starts, starts + sizes)))
    assert [at for span in merged for at in range(*span)] == sorted(
        {at for start, size in spans for at in range(start, start + size)}
    )
    assert all(left[1] < right[0] for left, right in zip(merged, merged[1:]))


@deterministic_settings
@given(st.lists(symbols, max_size=4), symbols, st.integers(0, 4))
def test_matching_statistics_see_only_lesser_ids(passages, words, doc_id):
    automaton = SuffixAutomaton()
    for source, passage in enumerate(passages):
        automaton.add(passage, source)
    runs = {()} | {
        tuple(p[a:b]) for p in passages[:doc_id] for b in range(15) for a in range(b)
    }
    assert list(automaton.matching_statistics(words, doc_id)) == [
        max(end - start for start in range(end + 1) if tuple(words[start:end]) in runs)
        for end in range(1, len(words) + 1)
    ]


@deterministic_settings
@given(symbols, symbols)
def test_common_subsequence_is_common_and_longest(ours, theirs):
    row = [0] * (len(theirs) + 1)
    for item in ours:
        above, row = row, [0]
        for at, other in enumerate(theirs):
            row.append(above[at] + 1 if item == other else max(above[at + 1], row[-1]))
    places = lcs_indices(ours, theirs)
    rest = iter(theirs)
    assert len(places) == row[-1]
    assert all(ours[place] in rest for place in sorted(places))


def test_one_edge_per_row_and_column_connects_what_all_links_do():
    links = np.random.default_rng(0).random((40, 30)) < 0.03
    rows = np.arange(40)[::-1]
    columns = np.arange(100, 130)
    expected = components(
        [*rows, *columns], [(rows[a], columns[b]) for a, b in np.argwhere(links)]
    )
    assert list(np.concatenate(min_connected_ids(links, rows, columns))) == list(
        expected.values()
    )


def test_dual_traversal_finds_exactly_the_close_pairs():
    rng = np.random.default_rng(1)
    for dimensions, threshold in [
        (2, 0.999),
        (3, 0.98),
        (8, 0.7),
        (64, 0.98),
        (5, -0.5),
    ]:
        centres = rng.normal(size=(30, dimensions))
        noise = rng.normal(size=(2, 300, dimensions)) * rng.choice(
            [0, 1e-9, 0.02, 0.15], (2, 300, 1)
        )
        left, right = [
            CoverTree.build(
                np.arange(300), np.ones(300, int), rng.choice(centres, 300) + offsets
            )
            for offsets in noise
        ]
        cosines = left.vectors @ right.vectors.T / np.outer(left.norms, right.norms)
        assert np.array_equal(find_links(left, right, threshold), cosines >= threshold)


def test_cover_tree_nodes_nest_cover_and_shrink():
    vectors = np.random.default_rng(2).normal(size=(400, 3))
    tree = CoverTree.build(np.arange(400), np.ones(400, int), vectors)
    units = tree.vectors / tree.norms[:, None]
    for node in np.flatnonzero(tree.size > 1):
        children = tree.children(np.array([node]))
        points = tree.points(np.array([node]))
        assert np.array_equal(tree.points(children), points)
        assert (
            chord_distance(units[points] @ units[points[0]]).max()
            <= tree.radius[node] + 1e-9
        )
        assert tree.radius[children].max() <= 2 ** np.floor(np.log2(tree.radius[node]))


def test_densified_signatures_estimate_the_similarity_of_small_and_large_sets():
    rng = random.Random(3)
    for size in (5, 50, 5000):
        agreement = []
        for _ in range(30):
            shingles = hash_integers(np.arange(size) + rng.randrange(10**15))
            both = np.concatenate([shingles, shingles[: size * 4 // 5]])
            a, b = sketches.minhash_signatures(
                Lists(both, np.array([0, size, len(both)])), 240
            )
            assert set(a) <= set(shingles)
            agreement.append((a == b).mean())
        assert abs(np.mean(agreement) - 0.8) < 0.03
