import random
from itertools import combinations

import pytest

from materia.llm.minhash_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_documents,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, components, random_words, table
from tests.support.data import assert_rows_equal


def brute_force(rows, threshold_percent):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingle_sets, 2)
        if None not in (a, b)
        and x
        and 100 * len(x & y) >= threshold_percent * len(x | y)
    ]
    groups = components([doc_id for doc_id, _ in rows], edges)
    return [
        (doc_id, len(shingles), groups[doc_id], groups[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    ]


@pytest.mark.parametrize("percent", [80, 85])
def test_large_cluster_near_threshold_matches_brute_force(spark, percent):
    rng = random.Random(percent)
    variants = [random_words(rng, 120)]
    for _ in range(200):
        variant = list(rng.choice(variants[:25]))
        for _ in range(rng.randrange(5)):
            variant[rng.randrange(120)] = random_words(rng, 1)[0]
        variants.append(variant)
    texts = [
        " ".join(words)
        for words in variants + [random_words(rng, 60) for _ in range(40)]
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    result_df = find_near_duplicate_documents(
        table(spark, rows), SimilarityConfig(percent / 100), 8192
    )
    assert_rows_equal(result_df, brute_force(rows, percent))


def test_edge_case_rows_and_threshold_boundary(spark):
    words = random_words(random.Random(0), 24)
    long_doc = random_words(random.Random(1), 300_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        "a b",
        "b a",
        "é",
        "É",
        " ".join(long_doc),
        " ".join(long_doc[9:]),
    ]
    texts += [" ".join(words), " ".join(words[:21]), " ".join(words[4:])]
    rows = [*enumerate(texts), (3, "x"), (None, "x"), (90, "b a"), (90, "c"), (91, "C")]
    result_df = find_near_duplicate_documents(
        table(spark, rows), SimilarityConfig(0.85)
    )
    assert_rows_equal(result_df, brute_force(rows, 85))


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    docs_df = table(
        spark, [(2, "a b"), (1, "A B"), (1, "A B"), (3, None), (4, None), (None, "a b")]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows_equal(
        deduped_df.select("doc_id", "text"),
        [(1, "A B"), (3, None), (4, None), (None, "a b")],
    )


def test_empty_table(spark):
    assert find_near_duplicate_documents(table(spark, [])).collect() == []
