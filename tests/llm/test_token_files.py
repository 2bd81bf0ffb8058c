import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from materia.llm.inputs import resolve_tokenizer_path
from materia.llm.queries import TOKENIZER_FILE, stored_token_ids
from materia.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import EDGE_CASE_TEXTS, table
from tests.support.data import assert_rows_equal


def make_encoder(name=TOKENIZER_FILE, plain_specials=False):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = plain_specials
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_documents_round_trip_at_expected_offsets(spark, sample):
    encode, expected, start = make_encoder(), [], 0
    for doc in sorted(sample.rows("documents"), key=lambda doc: doc["doc_id"]):
        ids = np.array([*encode(doc["text"]), 0], "<u4")
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows_equal(stored_token_ids(spark, sample.path), expected)


@pytest.mark.parametrize(
    "name, end_id, plain_specials",
    [
        (TOKENIZER_FILE, 0, False),
        (TOKENIZER_FILE, 70_000, True),
        ("word_bpe_49k.json", 0, False),
    ],
)
def test_edge_case_rows_round_trip_through_memmap_files(
    spark, tmp_path, name, end_id, plain_specials
):
    rows = [
        (-5, "long " * 100_000),
        *enumerate(EDGE_CASE_TEXTS),
        (20, "twice"),
        (20, "twice"),
        (None, "z"),
    ]
    encode = make_encoder(name, plain_specials)
    output_dir = tmp_path / "with space"
    expected = [[*encode(text), end_id] for _, text in rows]
    manifest_df = write_token_files(
        table(spark, rows),
        str(output_dir),
        resolve_tokenizer_path(name),
        end_id,
        plain_specials,
    )
    memmap_docs = []
    for shard in manifest_df.collect():
        assert shard.base == sum(map(len, memmap_docs))
        tokens = np.memmap(
            output_dir / f"{shard.shard}.tokens", f"<u{shard.id_bytes}", "r"
        )
        offsets = np.memmap(output_dir / f"{shard.shard}.offsets", "<u8", "r")
        memmap_docs += [
            tokens[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ]
    assert memmap_docs == expected

    (output_dir / "shard-000000-of-a-lost-executor.tokens").write_bytes(b"cut off")
    stored_docs = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    assert [doc.doc_id for doc in stored_docs] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(doc.ids, "<u4").tolist() for doc in stored_docs] == expected


def test_reads_shards_larger_than_one_batch(spark, tmp_path):
    docs_df = spark.range(600_000).selectExpr(
        "if(id < 500000, id, NULL) AS doc_id", "'a' AS text"
    )
    manifest_df = write_token_files(
        docs_df, str(tmp_path), resolve_tokenizer_path(TOKENIZER_FILE), 0
    )
    assert manifest_df.filter("n_docs > 100000").count() > 0
    offset_check = "if(start < 1000000, start = 2 * doc_id, doc_id IS NULL) AS in_place"
    stored_df = read_token_files(spark, str(tmp_path)).selectExpr(
        offset_check, "n_tokens", "ids"
    )
    ids = np.array([*make_encoder()("a"), 0], "<u4").tobytes()
    assert_rows_equal(
        stored_df.groupBy(stored_df.columns).count(), [(True, 2, ids, 600_000)]
    )


def test_writes_empty_table_and_rejects_overwrite(spark, tmp_path):
    write_token_files(
        table(spark, []), str(tmp_path), resolve_tokenizer_path(TOKENIZER_FILE), 0
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(
            table(spark, [(1, "a")]),
            str(tmp_path),
            resolve_tokenizer_path(TOKENIZER_FILE),
            0,
        )
