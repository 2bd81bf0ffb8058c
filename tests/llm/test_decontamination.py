import random
import re

import pytest

from materia.llm.decontamination import (
    BLOCK_BYTES,
    drop_contaminated,
    find_contamination,
)
from materia.llm.inputs import SCHEMAS
from tests.llm.corpus import EDGE_CASE_TEXTS, random_words, table
from tests.support.data import assert_rows_equal, get_executed_plan


def tokenize_words(text):
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def brute_force(docs, items):
    ngram_index = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            ngram_index.setdefault(words[start : start + 13], set()).add(item_id)
    sizes = set(map(len, ngram_index))
    for doc_id, text in docs:
        words, hit_positions, matched_ids = tokenize_words(text), set(), set()
        for start in range(len(words)):
            for ngram in {
                words[start : start + size] for size in sizes
            } & ngram_index.keys():
                hit_positions.update(range(start, start + len(ngram)))
                matched_ids.update(ngram_index[ngram] - {None})
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        yield doc_id, len(words), len(hit_positions), ",".join(
            sorted(map(str, matched_ids))
        ), contaminated


def outcome(spark, docs, items, **options):
    result_df = find_contamination(
        table(spark, docs), table(spark, items, SCHEMAS["benchmark"]), **options
    )
    return result_df.selectExpr(
        "doc_id", "n_words", "n_hit", "array_join(item_ids, ',')", "contaminated"
    )


@pytest.mark.parametrize("vocabulary, block_bytes", [(3, BLOCK_BYTES), (1000, 1000)])
def test_matches_brute_force_with_single_and_multiple_blocks(
    spark, vocabulary, block_bytes
):
    rng = random.Random(vocabulary)
    items = [
        random_words(rng, rng.choice([6, 12, 13, 14, 40]), vocabulary)
        for _ in range(25)
    ]
    docs = []
    for doc_id in range(150):
        item = rng.choice(items)
        excerpt = item[rng.randrange(2) :][: rng.choice([12, 13, 50])]
        prefix, suffix = (
            random_words(rng, rng.choice([0, 200]), vocabulary) for _ in range(2)
        )
        docs.append((doc_id, ", ".join(prefix + excerpt + suffix).upper()))
    items = list(enumerate(map(" ".join, items)))
    assert_rows_equal(
        outcome(spark, docs, items, block_bytes=block_bytes), brute_force(docs, items)
    )


def test_edge_case_rows_and_threshold_boundary(spark):
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, "b c"),
        (10, "b c"),
        (10, "d"),
        (None, "e"),
        (11, "a " * 99),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "b",
        "c",
        "B-c d",
        "e",
        "x" + " y" * 19,
        "x" + " y" * 20,
        "a " * 200_000,
    ]
    docs = [*enumerate(texts), (None, "x"), (3, "x"), (3, "y")]
    assert_rows_equal(outcome(spark, docs, items), brute_force(docs, items))


def test_lower_containment_threshold_matches_edited_ngrams(spark):
    item = "a b c d e f g h i j k l m"
    docs = [(1, item.replace("g", "x")), (2, item.replace("d", "x").replace("j", "x"))]
    result_df = outcome(spark, docs, [(7, item)], containment=0.7)
    assert_rows_equal(result_df, [(1, 13, 13, "7", True), (2, 13, 0, "", False)])


def test_empty_tables(spark):
    assert_rows_equal(outcome(spark, [], [(1, "a")]), [])
    for items in ([], [(1, "...")]):
        assert_rows_equal(outcome(spark, [(1, "a")], items), [(1, 1, 0, "", False)])


def test_drop_contaminated_preserves_columns_and_clean_rows(spark):
    docs_df = table(
        spark, [(1, "a b"), (1, "b a"), (None, "a b"), (2, None), (2, None)]
    )
    clean_df = drop_contaminated(
        docs_df, table(spark, [(1, "a b")], SCHEMAS["benchmark"])
    )
    assert clean_df.columns == docs_df.columns
    assert_rows_equal(
        clean_df.select("doc_id", "text"), [(1, "b a"), (2, None), (2, None)]
    )


def test_udf_is_evaluated_once_when_result_is_filtered(spark):
    contaminated_df = outcome(spark, [(1, "a b")], [(1, "a")]).filter("contaminated")
    assert get_executed_plan(contaminated_df).count("ArrowEvalPython") == 1
