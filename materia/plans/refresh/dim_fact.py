"""Load the approved-drug CSV tables into dimension and fact schemas, with all columns as strings."""

import logging
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from materia.operators.cells import clean_cells
from materia.sinks.files import read_csv
from materia.sinks.warehouse import Schema
from materia.sources.tables import create_summary_df
from materia.storage import is_complete
from materia.workspace import run_with_metrics, run_concurrently_by_key

log = logging.getLogger(__name__)

# Map each star schema table to its name in the target schema.
DIMENSIONS = {
    "ob_dim_application": "ob_application",
    "ob_dim_product": "ob_product",
    "ob_dim_tecode": "ob_tecode",
    "ob_dim_product_te": "ob_productte",
}
FACTS = {"ob_fact_exclusivity": "ob_exclusivity", "ob_fact_patent": "ob_patent"}

_SUMMARY_SCHEMA = (
    "schema_name string, table_name string, column_name string, row_count bigint, filled bigint, "
    "max_length int"
)


def _load_text_table(
    df: DataFrame, target: Schema, table: str, append: bool
) -> list[tuple]:
    """Load one table and return a summary row for each column."""
    columns = df.columns
    _, metrics = run_with_metrics(
        lambda observed_df: target.write(table, observed_df, append),
        clean_cells(df),
        rows=F.count("*"),
        **{f"n_{name}": F.count(name) for name in columns},
        **{f"width_{name}": F.max(F.length(name)) for name in columns},
    )
    return [
        (
            target.name,
            table,
            name,
            metrics["rows"],
            metrics[f"n_{name}"],
            metrics[f"width_{name}"],
        )
        for name in columns
    ]


def load_dimensions_and_facts(
    spark: SparkSession, csv_dir: str, dim: Schema, fact: Schema, append: bool = False
) -> DataFrame:
    """Load the tables in `csv_dir` and return each column's non-null count and maximum length.

    Missing tables are skipped. A failed load raises an exception, and facts are loaded only after
    all dimension loads finish.
    """

    def load_table(source: str) -> list[tuple]:
        if not is_complete(spark, f"{csv_dir}/{source}"):
            log.warning("%s/%s is missing and was skipped", csv_dir, source)
            return []
        target, table = (
            (fact, FACTS[source]) if source in FACTS else (dim, DIMENSIONS[source])
        )
        return _load_text_table(read_csv(spark, csv_dir, source), target, table, append)

    dim.create()
    fact.create()
    summaries = run_concurrently_by_key(
        spark, load_table, DIMENSIONS
    ) | run_concurrently_by_key(spark, load_table, FACTS)
    return create_summary_df(
        spark, chain.from_iterable(summaries.values()), _SUMMARY_SCHEMA
    )
