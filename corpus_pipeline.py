"""From raw documents to token ids: identify, deduplicate, decontaminate and encode.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage reads the previous stage's full output from Parquet in the shared directory. All stages
but the last preserve their input columns, including extra ones. Empty input yields empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from materia.llm import bpe, language
from materia.llm.bpe import ARROW_BATCH_BYTES
from materia.llm.decontamination import drop_contaminated
from materia.llm.inputs import read_corpus_table, resolve_tokenizer_path
from materia.llm.minhash_dedup import drop_near_duplicates
from materia.llm.queries import RANKS_FILE
from materia.llm.substring_dedup import remove_repeated_passages
from materia.session import build_session
from materia.workspace import stash


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or no language with a probability above 0.5.

    The model is trained on documents with a `lang` label and scores unlabelled ones the same way.
    If no document is labelled, the model has no languages and the result is empty.
    """
    return language.filter_by_language_score(docs, language.train(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, and deduplicate rows by id and text.

    Documents with no words or a null id are not clustered and are retained.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in a document with a lower id, and drop documents left empty.

    `n_chars` is recomputed for modified text. Other rows are unchanged, including null texts.
    """
    is_unchanged = F.col("n_removed") == 0
    n_chars = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
    updated_row = (
        F.col("row").withField("text", F.col("kept_text")).withField("n_chars", n_chars)
    )
    return (
        remove_repeated_passages(docs)
        .filter(is_unchanged | (F.col("n_removed") < F.col("n_words")))
        .select(F.when(is_unchanged, F.col("row")).otherwise(updated_row).alias("row"))
        .select("row.*")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Rows with null text are retained."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row into `doc_id`, token `ids`, `n_tokens` and a hash of the decoded text.

    Null text has no tokens. BPE merging fills the executor heaps, so this stage lowers the
    session's Arrow batch size to limit off-heap memory use; `run` restores the setting.
    """
    spark.conf.set(ARROW_BATCH_BYTES, 2 * bpe.BLOCK_BYTES)
    vocabulary = bpe.read_vocabulary(resolve_tokenizer_path(RANKS_FILE))
    return bpe.encode_documents(docs, vocabulary).withColumns(
        {
            "n_tokens": F.array_size("ids").cast("bigint"),
            "decoded_sha256": F.sha2(bpe.decode("ids", vocabulary), 256),
        }
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("minhash_near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_level_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    original_batch_bytes = spark.conf.get(ARROW_BATCH_BYTES)
    try:
        for name, stage in STAGES:
            docs = stash(stage(spark, docs, sf_dir), name)
    finally:
        spark.conf.set(ARROW_BATCH_BYTES, original_batch_bytes)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data_dir).write.parquet(args.output_dir)
