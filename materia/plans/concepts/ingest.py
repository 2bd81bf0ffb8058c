"""Ingest the concept tables for a list of drug names."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from materia.operators.combine import lookup_join
from materia.plans.concepts import expansion, star
from materia.sinks.files import report_rejected_rows, write_csv_tables
from materia.workspace import checkpoint, checkpoint_all, run_concurrently


@dataclass(frozen=True)
class ConceptBuild:
    """The three star schema `tables` and their shared intermediate results."""

    lists: expansion.ProductLists
    findings: DataFrame
    tables: dict[str, DataFrame]


def build_tables(names: DataFrame, responses: DataFrame) -> ConceptBuild:
    """Checkpoint the name expansion and lazily build the three tables from it."""
    lazy_lists = expansion.build_product_lists(names, responses)
    product_lists = expansion.ProductLists(
        *checkpoint_all(lazy_lists.by_spelling, lazy_lists.by_ingredient)
    )
    first_matches = checkpoint(expansion.get_first_matches(product_lists))
    tables = {
        "rxnorm_dim_ingredient": star.build_ingredient_dimension(
            product_lists.by_ingredient, responses
        ),
        "rxnorm_dim_product": star.build_product_dimension(first_matches, responses),
        "rxnorm_dim_productpack": star.build_pack_dimension(first_matches, responses),
    }
    return ConceptBuild(product_lists, first_matches, tables)


def star_tables(names: DataFrame, responses: DataFrame) -> dict[str, DataFrame]:
    return build_tables(names, responses).tables


def report_unresolved(names: DataFrame, rxcui_column: str, out_dir: str) -> None:
    """Report names with a null `rxcui_column` as rejected rows."""
    unresolved = names.filter(F.isnull(rxcui_column)).select("name_id", "drug_name")
    report_rejected_rows(unresolved, out_dir, "unresolved_names")


def ingest_concepts(names: DataFrame, responses: DataFrame, out_dir: str) -> DataFrame:
    """Write the three tables and the summary as CSV, and return found and added counts per name.

    Each ingredient, product and pack counts as added by the first name that matches it.
    """
    build = build_tables(names, responses)
    packs = checkpoint(build.tables["rxnorm_dim_productpack"])
    names_with_counts = lookup_join(
        expansion.clean_lookup_names(names),
        expansion.count_matched_products(build.lists),
        "drug_name",
    )
    summary = star.build_product_summary(build.findings, packs, responses)
    tables = {
        **build.tables,
        "rxnorm_dim_productpack": packs,
        "rxnorm_summary": summary,
    }
    run_concurrently(
        names.sparkSession,
        lambda: write_csv_tables(tables, out_dir),
        lambda: report_unresolved(names_with_counts, "ingredient_rxcui", out_dir),
    )

    added_counts = (
        build.findings.join(
            packs.groupBy("product_rxcui").count(), "product_rxcui", "left"
        )
        .groupBy("name_id")
        .agg(F.count("*").alias("products_added"), F.sum("count").alias("packs_added"))
    )
    return (
        names_with_counts.join(added_counts, "name_id", "left")
        .select(
            "name_id",
            "ingredient_rxcui",
            "products_found",
            (F.col("name_id") == F.col("first_name_id"))
            .cast("long")
            .alias("ingredients_added"),
            "products_added",
            "packs_added",
        )
        .fillna(0)
    )
