"""Entry points for the drug concept jobs, each reading from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from materia.plans.concepts import catalogue, expansion, fetch, ingest, star
from materia.sinks.files import write_csv
from materia.sources import service
from materia.sources.tables import read_table, read_tables
from materia.workspace import checkpoint, new_run_folder


def _read_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "lookup_names", "service_responses")


def _match_products(names: DataFrame, responses: DataFrame) -> DataFrame:
    return expansion.get_first_matches(expansion.build_product_lists(names, responses))


def name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each drug name to a concept id and report unresolved names."""
    resolved = checkpoint(expansion.resolve_names(*_read_inputs(spark, data_dir)))
    ingest.report_unresolved(
        resolved, "rxcui", new_run_folder(spark, "name_resolution")
    )
    return resolved


def concept_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, term type and strength of every requested concept."""
    responses = read_table(spark, data_dir, "service_responses")
    return star.with_concept_properties(
        service.parse_all_responses(responses, "rxcui", properties="properties")
    )


def related_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return concept relationships as an ordered edge list."""
    return catalogue.extract_related_edges(
        read_table(spark, data_dir, "service_responses")
    )


def prescribable_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clinical and branded drugs from each name search."""
    return catalogue.extract_search_results(
        read_table(spark, data_dir, "service_responses")
    )


def prescribable_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all prescribable products for each drug name, with the match method."""
    names, responses = _read_inputs(spark, data_dir)
    return expansion.expand_names(
        names, expansion.build_product_lists(names, responses)
    )


def pack_code_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's pack codes, flagged as current or historical."""
    return catalogue.extract_pack_codes(
        read_table(spark, data_dir, "service_responses")
    )


def pack_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pack codes that are malformed or shared by multiple products."""
    return catalogue.find_conflicting_pack_codes(pack_code_status(spark, data_dir))


def rxnorm_dim_ingredient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingredients that the drug names resolve to."""
    names, responses = _read_inputs(spark, data_dir)
    return star.build_ingredient_dimension(
        expansion.get_resolved_spellings(names, responses), responses
    )


def rxnorm_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matched prescribable products with brand, generic name, dose form and strength."""
    names, responses = _read_inputs(spark, data_dir)
    return star.build_product_dimension(_match_products(names, responses), responses)


def rxnorm_dim_productpack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pack codes of the matched prescribable products."""
    names, responses = _read_inputs(spark, data_dir)
    return star.build_pack_dimension(_match_products(names, responses), responses)


def ingredient_pack_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank ingredients by distinct pack count."""
    ingredients = rxnorm_dim_ingredient(spark, data_dir)
    return star.rank_ingredients(ingredients, rxnorm_dim_productpack(spark, data_dir))


def concept_product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the first 25 matched products with pack counts, for spot checks."""
    names, responses = _read_inputs(spark, data_dir)
    first_matches = checkpoint(_match_products(names, responses))
    packs = star.build_pack_dimension(first_matches, responses)
    summary = checkpoint(star.build_product_summary(first_matches, packs, responses))
    write_csv(
        summary, new_run_folder(spark, "concept_product_summary"), "rxnorm_summary"
    )
    return summary


def concept_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ingredient, product and pack tables and return counts per drug name."""
    return ingest.ingest_concepts(
        *_read_inputs(spark, data_dir), new_run_folder(spark, "concept_ingest")
    )


def unanswered_concept_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests with no valid response, which explain missing data in the concept tables."""
    return fetch.find_unanswered_requests(*_read_inputs(spark, data_dir))


def concept_graph_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every concept reachable from the drug names, with its hop count and nearest name."""
    names, responses = _read_inputs(spark, data_dir)
    return catalogue.find_reachable_concepts(
        expansion.get_resolved_spellings(names, responses), responses
    )


def product_concept_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each approved product's ingredients to concept ids by name."""
    products, responses = read_tables(
        spark, data_dir, "drug_products", "service_responses"
    )
    return catalogue.build_ingredient_crosswalk(products, responses)


def unresolved_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a concept for each unresolved drug name using fuzzy matching."""
    names, responses = _read_inputs(spark, data_dir)
    return catalogue.suggest_concepts(
        expansion.resolve_names(names, responses), responses
    )
