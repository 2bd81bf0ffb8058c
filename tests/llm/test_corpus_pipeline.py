import random
from hashlib import sha256

import pytest

import corpus_pipeline
from materia.llm.inputs import SCHEMAS
from materia.workspace import stash
from tests.llm.corpus import random_words, table
from tests.support.data import assert_rows_equal, settings

RNG = random.Random(0)
CLEAN, OTHER, OWN, UNLABELLED, NAMELESS, ITEM = (
    " ".join(random_words(RNG, 80)) for _ in range(6)
)


@pytest.fixture
def data_dir(spark, tmp_path):
    table(spark, [(1, ITEM)], SCHEMAS["benchmark"]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_affects_only_expected_rows(spark, data_dir):
    rows = [
        (1, CLEAN, "aa"),
        (1, CLEAN, "aa"),
        (2, OTHER, "aa"),
        (3, None, "aa"),
        (4, "12 34", "aa"),
        (5, CLEAN + " more", "aa"),
        (6, f"{OWN}\n{OTHER}", "aa"),
        (7, " ".join(CLEAN.split()[:20]), "aa"),
        (8, f"Solve this: {ITEM}", "aa"),
        (9, UNLABELLED, None),
        (None, NAMELESS, "aa"),
    ]
    input_df = docs_df = table(
        spark, [(*row, None, -1) for row in rows], SCHEMAS["documents"]
    )
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        previous_df = docs_df
        docs_df = stash(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        dropped_df = previous_df.select("doc_id").exceptAll(docs_df.select("doc_id"))
        dropped_ids.append(sorted(row.doc_id for row in dropped_df.collect()))
    assert dropped_ids == [[3, 4], [1, 5], [7], [8]]
    assert_rows_equal(
        docs_df.filter("n_chars > 0").select("doc_id", "n_chars"), [(6, len(OWN))]
    )

    expected_texts = {1: CLEAN, 2: OTHER, 6: OWN, 9: UNLABELLED, None: NAMELESS}
    assert_rows_equal(
        corpus_pipeline.encode(spark, docs_df, data_dir).select(
            "doc_id", "decoded_sha256"
        ),
        [
            (doc_id, sha256(text.encode()).hexdigest())
            for doc_id, text in expected_texts.items()
        ],
    )


def test_run_handles_empty_corpus(spark, data_dir):
    table(spark, [], SCHEMAS["documents"]).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, data_dir).collect() == []


def test_run_preserves_session_arrow_batch_size(spark, data_dir, monkeypatch):
    docs_df = table(spark, [(1, CLEAN, "aa", None, -1)], SCHEMAS["documents"])
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    with settings(spark, {corpus_pipeline.ARROW_BATCH_BYTES: "33m"}):
        assert corpus_pipeline.run(spark, data_dir).count() == 1
        assert spark.conf.get(corpus_pipeline.ARROW_BATCH_BYTES) == "33m"
