import random
import re

import pytest

from materia.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import EDGE_CASE_TEXTS, random_words, table
from tests.support.data import assert_rows_equal, get_executed_plan, settings


def brute_force(rows, size):
    def enumerate_ngrams(words):
        return enumerate(zip(*[words[i:] for i in range(size)]))

    docs = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    min_doc_ids = {}
    for doc_id, words in sorted(doc for doc in docs if doc[0] is not None):
        for _, ngram in enumerate_ngrams(words):
            min_doc_ids.setdefault(ngram, doc_id)
    for doc_id, words in docs:
        starts = [
            i
            for i, ngram in enumerate_ngrams(words)
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed = {i + offset for i in starts for offset in range(size)}
        kept_text = b" ".join(word for i, word in enumerate(words) if i not in removed)
        yield doc_id, len(words), len(removed), kept_text


def outcome(result_df):
    return [
        (
            doc.row.doc_id,
            doc.n_words,
            doc.n_removed,
            b" ".join((doc.kept_text or "").encode().split()),
        )
        for doc in result_df.collect()
    ]


@pytest.mark.parametrize("size, vocabulary", [(13, 10**6), (13, 2), (3, 30)])
def test_matches_brute_force_with_small_shards_and_frequent_passage(
    spark, size, vocabulary
):
    rng = random.Random(size)
    frequent_passage = random_words(rng, 20, vocabulary)
    docs = [random_words(rng, 700, vocabulary)]
    for _ in range(90):
        words = random_words(rng, rng.randrange(200), vocabulary) + frequent_passage * (
            rng.random() < 0.5
        )
        for source in rng.choices(docs, k=rng.randrange(3)):
            start = rng.randrange(len(source) + 1)
            words += source[start : start + rng.choice([size - 1, size, 300])]
        docs.append(words)
    rows = list(zip(rng.sample(range(-100, 100), len(docs)), map(" ".join, docs)))
    result_df = remove_repeated_passages(table(spark, rows), size, shard_segments=2)
    assert_rows_equal(outcome(result_df), brute_force(rows, size))


def test_edge_case_rows(spark):
    long_doc = random_words(random.Random(0), 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " ".join(long_doc),
        " ".join(long_doc[7:]),
        "a " * 50_000,
        "a a a b",
    ]
    rows = [
        *enumerate(texts),
        (None, "a a a"),
        (None, "p q r"),
        (50, "p q r p q r"),
        (50, "p q r"),
    ]
    rows += [(60, "x p q r"), (60, "x p q r"), (60, "p q r y z"), (2**63 - 1, "r y z")]
    rows += [(-(2**63), "q r y")]
    assert_rows_equal(
        outcome(remove_repeated_passages(table(spark, rows), 3)), brute_force(rows, 3)
    )


def test_fully_matches_passage_spanning_thousands_of_segments(spark):
    words = random_words(random.Random(1), 300_000)
    docs_df = table(
        spark, [(1, " ".join(words)), (2, " ".join(["own", *words[5:], "end"]))]
    )
    result_df = remove_repeated_passages(docs_df).filter("row.doc_id = 2")
    assert_rows_equal(outcome(result_df), [(2, 299_997, 299_995, b"own end")])


def test_preserves_whitespace_in_remaining_text(spark):
    docs_df = table(
        spark,
        [(1, "a b c"), (2, " One\n\ttwo a  b c\nthree  four a b c\n"), (3, "a b c")],
    )
    results_by_id = {
        doc.row.doc_id: doc for doc in remove_repeated_passages(docs_df, 3).collect()
    }
    assert [results_by_id[i].kept_text for i in (1, 2, 3)] == [
        "a b c",
        " One\n\ttwo three  four",
        "",
    ]
    assert results_by_id[2].removed_spans == [(2, 5), (7, 10)]
    assert list(results_by_id[2].row.asDict()) == docs_df.columns


def test_plan_scans_text_and_evaluates_udf_once(spark, sample):
    docs_df = spark.read.parquet(f"{sample.path}/documents.parquet")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(
            remove_repeated_passages(docs_df).filter("n_removed < n_words")
        )
    assert plan.count("ArrowEvalPython") == 1
    assert len(re.findall(r"FileScan parquet \[[^\]]*text#", plan)) == 1


def test_empty_table(spark):
    assert remove_repeated_passages(table(spark, [])).collect() == []
