import zlib

import pytest

from materia.llm import language
from materia.llm.inputs import read_corpus_table
from materia.llm.queries import document_languages
from tests.llm.corpus import table
from tests.support.data import evaluate

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    # Training data for two synthetic languages.
    rows = [("kala kalama maka laka", "aa")] * 2 + [("öri örit tiri kalamaka", "bb")]
    return language.train(
        table(
            spark, [*rows, ("zzz", None), (None, "cc"), ("42", "dd")], LABELLED_SCHEMA
        )
    )


def get_predictions(spark, model, texts):
    predictions = evaluate(
        spark, lambda text: language.identify_language(spark, model, text), texts
    )
    return [
        (prediction["lang_pred"], prediction["score"]) for prediction in predictions
    ]


def test_accuracy_on_held_out_documents(spark, sample):
    labels = {row["doc_id"]: row["lang"] for row in sample.rows("documents")}
    predictions = document_languages(spark, sample.path).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) / len(is_correct) > 0.98


def test_prefers_known_words_and_backs_off_to_characters(spark, model):
    texts = ["Kalamaka", "kalamala", "tiritiri", "qöq", "öri " + "kala " * 300_000]
    assert model.languages == ["aa", "bb"]
    assert [lang for lang, _ in get_predictions(spark, model, texts)] == [
        "bb",
        "aa",
        "bb",
        "bb",
        "aa",
    ]


def test_texts_without_known_features(spark, model):
    assert get_predictions(spark, model, [None, "", "12 + 3"]) == [("und", 0)] * 3
    assert get_predictions(spark, model, ["漢字"]) == [("aa", pytest.approx(2 / 3))]


def test_breaks_ties_alphabetically(spark):
    tied_model = language.train(
        table(spark, [("same", "yy"), ("same", "xx")], LABELLED_SCHEMA)
    )
    assert get_predictions(spark, tied_model, ["same"]) == [("xx", pytest.approx(0.5))]


def test_model_trained_on_empty_table_predicts_undetermined(spark):
    assert get_predictions(
        spark, language.train(table(spark, [], LABELLED_SCHEMA)), ["word"]
    ) == [("und", 0)]


def test_model_respects_max_entries(spark, sample):
    small_model = language.train(
        read_corpus_table(spark, sample.path, "documents"), max_entries=5000
    )
    assert 0 < sum(map(len, small_model.rows)) <= 5000


def test_language_filter_preserves_columns_and_matching_rows(spark, model):
    docs_df = table(
        spark, [(1, "kala"), (1, "kala"), (None, "öri"), (2, None), (3, "7")]
    )
    filtered_df = language.filter_by_language_score(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.text for row in filtered_df.collect()) == ["kala", "kala", "öri"]
