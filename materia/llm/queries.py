"""Queries that run each corpus operator on its full table, replacing large outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from materia.functions import ColumnOrName
from materia.llm import bpe, language
from materia.llm.decontamination import find_contamination
from materia.llm.embedding_dedup import find_near_duplicate_vectors
from materia.llm.html_extraction import extract_main_text
from materia.llm.inputs import read_corpus_table, resolve_tokenizer_path
from materia.llm.licences import scan_licences
from materia.llm.minhash_dedup import SimilarityConfig, find_near_duplicate_documents
from materia.llm.substring_dedup import remove_repeated_passages
from materia.llm.token_files import read_token_files, write_token_files
from materia.workspace import new_run_folder, stash

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def _sha256(column: ColumnOrName) -> Column:
    return F.sha2(column, 256)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a third of them from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = language.train(docs.filter(~is_held_out))
    prediction = language.identify_language(spark, model).alias("guess")
    return docs.select("doc_id", prediction).select(
        "doc_id", is_held_out.alias("held_out"), "guess.*"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and near-duplicate group (same label, cosine >= 0.98)."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files and read back each document's offset, token count and checksum."""
    output_dir = new_run_folder(spark, "token-files")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(
        docs, output_dir, resolve_tokenizer_path(TOKENIZER_FILE), end_id=0
    )
    stored_tokens = read_token_files(spark, output_dir)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at a Jaccard threshold of 0.85."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicate_documents(docs, SimilarityConfig(threshold=0.85))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and their most restrictive category."""
    return scan_licences(read_corpus_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's removed word count and remaining text digest."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    normalized_text = F.regexp_replace(
        F.coalesce("kept_text", F.lit("")), r"[\t-\r][ \t-\r]*| [ \t-\r]+", " "
    )
    return remove_repeated_passages(docs).select(
        "row.doc_id",
        "n_words",
        "n_removed",
        _sha256(F.trim(normalized_text)).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched item ids."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.array_size("item_ids").cast("bigint").alias("n_items"),
        _sha256(F.array_join("item_ids", ",")).alias("items_sha256"),
        "contaminated",
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from every page."""
    articles = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return articles.select("page_id", "url", "text", n_chars, "n_template_lines")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of its token ids and decoded bytes."""
    vocabulary = bpe.read_vocabulary(resolve_tokenizer_path(RANKS_FILE))
    packed_ids = [rank.to_bytes(4, "little") for rank in range(len(vocabulary.pieces))]
    docs = read_corpus_table(spark, data_dir, "documents")
    with bpe.small_batches(spark):
        digests = bpe.encode_documents(docs, vocabulary).select(
            "doc_id",
            F.array_size("ids").cast("bigint").alias("n_tokens"),
            _sha256(bpe.decode_token_ids("ids", packed_ids)).alias("ids_sha256"),
            _sha256(bpe.decode("ids", vocabulary)).alias("decoded_sha256"),
        )
        return stash(digests, "bpe-digests")
