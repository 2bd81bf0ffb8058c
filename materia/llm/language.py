"""Word-based language identification with backoff to character n-grams.

Based on Jauhiainen, Lindén and Jauhiainen, "HeLI, a word-based backoff method for language
identification" (2016). An in-vocabulary word is scored by its log frequency in each language. Any
other word gets the mean score of its n-grams, using the largest n with at least one match in the model.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from materia.functions import ColumnOrName
from materia.llm.arrays import (
    Lists,
    hash_lists,
    hash_integers,
    sizes_to_offsets,
    hash_windows_per_list,
)
from materia.llm.words import distinct_words, text_batches, text_slices, sanitise_text
from materia.operators.combine import lookup_join
from materia.workspace import stash, materialize_with_count

UNDETERMINED = "und"

# Feature types are identified by their n-gram size, with 0 reserved for whole words.
_WHOLE_WORD = 0
_BACKOFF_ORDER = (_WHOLE_WORD, 4, 3, 2, 1)

_WORD_PATTERN = r"\p{L}[\p{L}\p{M}]*"
_BATCH_BYTES = 3 << 20

# A feature unseen in a language is treated as this many times rarer than the model's rarest feature.
_UNSEEN_PENALTY = 10.0


class LanguageModel(NamedTuple):
    """A sparse model storing each language's indices into `features` (`rows`) and their `gains`.

    A gain is a log frequency minus that of an unseen feature, so absent features need no entry.
    """

    languages: list[str]
    log_priors: np.ndarray
    features: np.ndarray
    rows: list[np.ndarray]
    gains: list[np.ndarray]


def _words(texts: pa.Array) -> tuple[pa.Array, Lists]:
    find_words = regex.compile(_WORD_PATTERN).findall
    return distinct_words(texts, lambda chunk: find_words(chunk.lower()))


def _hash_characters(words: pa.Array) -> Lists:
    """Hash the characters of each word after padding it with a space at both ends."""
    padded = (
        f" {'  '.join(words.to_numpy(zero_copy_only=False))} " if len(words) else ""
    )
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
    return Lists(
        hash_integers(code_points),
        sizes_to_offsets(pc.utf8_length(words).to_numpy() + 2),
    )


def _extract_features(char_hashes: Lists, ngram_size: int) -> Lists:
    if ngram_size == _WHOLE_WORD:
        return Lists(hash_lists(char_hashes), np.arange(len(char_hashes.offsets)))
    if ngram_size == 1:
        is_letter = char_hashes.values != hash_integers(np.array([ord(" ")]))
        char_hashes = Lists(
            char_hashes.values[is_letter], sizes_to_offsets(char_hashes.sizes - 2)
        )
    return hash_windows_per_list(char_hashes, ngram_size)


def _batch_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for batch in batches:
        for language in batch["lang"].unique():
            language_rows = batch.filter(pc.equal(batch["lang"], language))
            for sub_batch in text_batches([language_rows], _BATCH_BYTES):
                yield language, sub_batch


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, batch in _batch_by_language(batches):
        words, word_ids = _words(batch["text"])
        counts = np.bincount(word_ids.values, minlength=len(words))
        yield pa.record_batch(
            {"lang": pa.repeat(language, len(words)), "text": words, "n": counts}
        )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, batch in _batch_by_language(batches):
        char_hashes = _hash_characters(batch["text"])
        for ngram_size in _BACKOFF_ORDER:
            word_features = _extract_features(char_hashes, ngram_size)
            feature_ids, features = pd.factorize(word_features.values)
            counts = np.bincount(
                feature_ids, batch["n"].to_numpy()[word_features.owners]
            )
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(features)),
                    "size": np.full(len(features), ngram_size, np.int32),
                    "feature": features.view(np.int64),
                    "n": counts.astype(np.int64),
                }
            )


def _build_model(entries: pa.Table) -> LanguageModel:
    languages = sorted(entries["lang"].unique().to_pylist())
    lang_ids = pc.index_in(entries["lang"], pa.array(languages, pa.string())).to_numpy()
    ngram_sizes = entries["size"].to_numpy()
    totals = entries["total"].to_numpy()
    log_freqs = np.log(entries["n"].to_numpy() / totals)
    min_log_freqs = np.zeros(max(_BACKOFF_ORDER) + 1)
    np.minimum.at(min_log_freqs, ngram_sizes, log_freqs)
    gains = log_freqs - min_log_freqs[ngram_sizes] + np.log(_UNSEEN_PENALTY)
    word_counts = np.ones(len(languages))
    word_counts[lang_ids[ngram_sizes == _WHOLE_WORD]] = totals[
        ngram_sizes == _WHOLE_WORD
    ]
    features, feature_ids = np.unique(
        entries["feature"].to_numpy().view(np.uint64), return_inverse=True
    )
    lang_groups = Lists(
        np.argsort(lang_ids), sizes_to_offsets(np.bincount(lang_ids))
    ).each()
    return LanguageModel(
        languages,
        np.log(word_counts),
        features,
        [feature_ids[idx] for idx in lang_groups],
        [gains[idx] for idx in lang_groups],
    )


def train(docs: DataFrame, max_entries: int = 4_000_000) -> LanguageModel:
    """Train a model on the word and n-gram counts of every `text` with a non-null `lang`.

    The model keeps features whose relative frequency meets a threshold. Frequencies sum to 1, so the
    threshold can be set to leave at most `max_entries` for any corpus, which bounds the data that is
    collected and broadcast. Duplicate rows are counted each time. If there are no labelled words,
    the model has no languages. Other columns are ignored.
    """
    labelled = docs.where(F.isnotnull("lang")).select(
        F.make_valid_utf8("lang").alias("lang"), sanitise_text().alias("text")
    )
    total_count = F.sum("n").alias("n")
    word_counts = labelled.mapInArrow(
        _count_words, "lang string, text string, n bigint"
    )
    word_counts = word_counts.groupBy("lang", "text").agg(total_count)
    feature_counts = word_counts.mapInArrow(
        _count_features, "lang string, size int, feature bigint, n bigint"
    )
    feature_counts = stash(
        feature_counts.groupBy("lang", "size", "feature").agg(total_count),
        "language-counts",
    )
    totals, n_groups = materialize_with_count(
        feature_counts.groupBy("lang", "size").agg(F.sum("n").alias("total"))
    )
    is_frequent = F.col("n") / F.col("total") >= n_groups / max_entries
    return _build_model(
        lookup_join(feature_counts, totals, ["lang", "size"], "inner")
        .where(is_frequent)
        .toArrow()
    )


def _lookup_features(
    words: pa.Array, feature_index: pd.Index
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of word and feature ids, using each word's first matching backoff level."""
    char_hashes = _hash_characters(words)
    pending_ids = np.arange(len(words))
    word_ids, feature_ids = [], []
    for ngram_size in _BACKOFF_ORDER:
        word_features = _extract_features(char_hashes, ngram_size)
        indexer = feature_index.get_indexer(word_features.values)
        matched_positions = word_features.owners[indexer >= 0]
        word_ids.append(pending_ids[matched_positions])
        feature_ids.append(indexer[indexer >= 0])
        is_unmatched = np.bincount(matched_positions, minlength=len(pending_ids)) == 0
        char_hashes = char_hashes.take(is_unmatched)
        pending_ids = pending_ids[is_unmatched]
    return np.concatenate(word_ids), np.concatenate(feature_ids)


def _predict(
    texts: pa.Array, model: LanguageModel, feature_index: pd.Index
) -> pa.StructArray:
    words, word_ids = _words(texts)
    matched_word_ids, feature_ids = _lookup_features(words, feature_index)
    weights = 1 / np.bincount(matched_word_ids)[matched_word_ids]
    best_lang_ids = np.full(len(texts), len(model.languages))
    best_score, log_total = np.full((2, len(texts)), -np.inf)
    for lang_id, log_prior in enumerate(model.log_priors):
        gains = np.zeros(len(model.features))
        gains[model.rows[lang_id]] = model.gains[lang_id]
        word_scores = np.bincount(
            matched_word_ids, gains[feature_ids] * weights, len(words)
        )
        score = Lists(word_scores[word_ids.values], word_ids.offsets).sums() + log_prior
        best_lang_ids[(score > best_score) & (word_ids.sizes > 0)] = lang_id
        best_score = np.maximum(best_score, score)
        log_total = np.logaddexp(log_total, score)
    is_determined = best_lang_ids < len(model.languages)
    probability = np.zeros(len(texts))
    probability[is_determined] = np.exp(
        best_score[is_determined] - log_total[is_determined]
    )
    labels = pa.array([*model.languages, UNDETERMINED]).take(best_lang_ids)
    return pa.StructArray.from_arrays(
        [labels, pa.array(probability)], ["lang_pred", "score"]
    )


def identify_language(
    spark: SparkSession, model: LanguageModel, text: ColumnOrName = "text"
) -> Column:
    """Return a struct with the most likely language of the full text, `lang_pred`, and its `score`.

    The score is that language's posterior probability. The result is `und` with score 0 if the text
    is null or has no letters, or if the model has no languages. Text with only unseen letters falls
    back to the most common language. Ties are broken alphabetically.
    """
    broadcast_model = spark.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("lang_pred string, score double")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = LanguageModel(*broadcast_model.value)
        feature_index = pd.Index(local_model.features)
        for texts in batches:
            for row_slice in text_slices(texts, _BATCH_BYTES):
                yield _predict(texts[row_slice], local_model, feature_index)

    return predict_language(sanitise_text(text))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, whose language is identified with a score of at least `min_score`."""
    score = identify_language(docs.sparkSession, model)["score"]
    return docs.where(score >= min_score if min_score > 0 else score > 0)
