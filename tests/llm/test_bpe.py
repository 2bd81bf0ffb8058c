import random
import string
from hashlib import sha256

import numpy as np
import pytest
import tiktoken

from materia.llm import bpe
from materia.llm.bpe_words import SPLIT_PATTERN, WordSplitter
from materia.llm.inputs import resolve_tokenizer_path
from materia.llm.queries import RANKS_FILE, bpe_round_trip
from tests.llm.corpus import EDGE_CASE_TEXTS, table
from tests.support.data import assert_rows_equal, evaluate


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_vocabulary(resolve_tokenizer_path(RANKS_FILE))


@pytest.fixture(scope="module")
def encode(vocabulary):
    ranks = {piece: rank for rank, piece in enumerate(vocabulary.pieces)}
    options = dict(pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return tiktoken.Encoding("test", **options).encode_ordinary


def test_encoding_matches_tiktoken_and_round_trips(spark, sample, encode):
    expected = []
    for doc in sample.rows("documents"):
        text = doc["text"] or ""
        ids = np.array(encode(text), "<u4")
        digests = sha256(ids).hexdigest(), sha256(text.encode()).hexdigest()
        expected.append((doc["doc_id"], len(ids), *digests))
    assert_rows_equal(bpe_round_trip(spark, sample.path), expected)


@pytest.mark.parametrize("common_bytes", [0, bpe.WORD_CACHE_BYTES])
def test_round_trips_edge_cases_long_words_and_random_tokens(
    spark, vocabulary, encode, common_bytes
):
    rng = random.Random(0)
    random_text = b"".join(rng.choices(vocabulary.pieces, k=30_000)).decode(
        errors="ignore"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        random_text,
        "a" * 50_001,
        "hello" * 5000,
        " " * 9999,
        "long text " * 100_000,
    ]
    rows = [*enumerate(texts), (None, "x"), *[(3, "words in every block")] * 20]
    encoded_df = bpe.encode_documents(table(spark, rows), vocabulary, common_bytes)
    actual = encoded_df.withColumn("decoded", bpe.decode("ids", vocabulary)).collect()
    assert_rows_equal(
        [(doc.doc_id, tuple(doc.ids), bytes(doc.decoded)) for doc in actual],
        [
            (doc_id, tuple(encode(text or "")), (text or "").encode())
            for doc_id, text in rows
        ],
    )


def test_splitting_at_merge_boundaries_preserves_token_ids(vocabulary, encode):
    rng = random.Random(1)
    splitter = WordSplitter(vocabulary.pieces)
    subwords = [piece.decode(errors="ignore").strip() for piece in vocabulary.pieces]
    alphabets = [
        list(filter(str.isalpha, subwords)),
        string.ascii_lowercase,
        "ACGT",
        "的一是漢鬱é",
        "019",
    ]
    for alphabet in alphabets * 200:
        word = " " * rng.randrange(2) + "".join(
            rng.choices(alphabet, k=rng.randrange(1, 200))
        )
        pieces = list(splitter.cut_at_seams(word))
        assert all(pieces) and [
            token for piece in pieces for token in encode(piece)
        ] == encode(word)


def test_text_without_spaces_is_encoded_in_short_chunks(spark, vocabulary, encode):
    text = "".join(random.Random(2).choices(string.ascii_lowercase, k=200_000))
    assert max(map(len, WordSplitter(vocabulary.pieces).cut_at_seams(text))) < 100
    (doc,) = bpe.encode_documents(table(spark, [(1, text)]), vocabulary).collect()
    assert doc.ids == encode(text)


def test_decode_preserves_incomplete_utf8_sequences(spark, vocabulary):
    ids = [[vocabulary.byte_ranks[0xC3], None, 10**6, -1], [], None]
    decoded = evaluate(
        spark, lambda column: bpe.decode(column, vocabulary), ids, "array<int>"
    )
    assert decoded == [b"\xc3", b"", None]


def test_rejects_invalid_merge_ranks():
    single_bytes = {bytes([byte]): byte for byte in range(256)}
    with pytest.raises(ValueError, match="not a merge"):
        bpe.Vocabulary.from_ranks({**single_bytes, b"abc": 256})
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary.from_ranks({b"a": 0})


def test_empty_table(spark, vocabulary):
    assert bpe.encode_documents(table(spark, []), vocabulary).collect() == []
