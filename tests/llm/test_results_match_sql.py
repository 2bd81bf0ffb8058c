import pytest

from materia.llm import queries, sql
from materia.llm.chat import format_conversations
from materia.llm.chat_audit import digest_conversations
from materia.llm.inputs import read_corpus_table
from tests.llm.corpus import run_sql
from tests.support.data import assert_table_equal


def conversation_digests(spark, data_dir):
    turns_df = read_corpus_table(spark, data_dir, "conversations")
    return digest_conversations(format_conversations(turns_df))


SQL_BY_QUERY = {
    queries.embedding_duplicates: sql.EMBEDDING_DUPLICATES,
    queries.document_duplicates: sql.DOCUMENT_DUPLICATES,
    queries.repeated_passages: sql.REPEATED_PASSAGES,
    queries.benchmark_contamination: sql.BENCHMARK_CONTAMINATION,
    conversation_digests: sql.CONVERSATION_DIGESTS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sample, query):
    assert_table_equal(query(spark, sample.path), run_sql(sample, SQL_BY_QUERY[query]))
