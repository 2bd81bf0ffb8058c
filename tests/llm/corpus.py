"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from materia.llm.inputs import SCHEMAS
from materia.sources.tables import create_summary_df
from tests.support.data import DataFolder

TEXT_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = "a b row key n part block bucket kept score ids version cut matches found x.y".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12 + 30 = 42",
    "  It's  here,\tisn't it?\r\n\n  Yes  ",
    "Naïve café   ÉTÉ \u0085 straße 漢字 🙂 é \x00\x1c\x0b end ",
    "<|endoftext|> inside <|endoftext|>",
]


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = TEXT_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to test for name collisions."""
    extra_columns = [
        F.create_map(F.lit(name), F.lit(1)).alias(name) for name in CONFLICTING_COLUMNS
    ]
    return (
        create_summary_df(spark, rows, schema)
        .repartition(3)
        .select("*", *extra_columns)
    )


def random_words(rng: random.Random, count: int, vocab_size: int = 10**6) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def run_sql(data: DataFolder, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data.path}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def components(ids: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each ID to the smallest ID in its connected component."""
    component_by_node = {node: {node} for node in ids}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}
