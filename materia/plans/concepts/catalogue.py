"""Concept data from all landed service responses, regardless of the originating drug name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from materia.functions.names import name_key
from materia.functions.text import strip
from materia.operators.cells import evaluate_once
from materia.operators.combine import lookup_join
from materia.operators.graph import find_nearest_origins
from materia.operators.ordering import top_n_per_key
from materia.operators.similarity import levenshtein_join
from materia.plans.approved.history import current_products
from materia.plans.approved.star import PRODUCT_KEY
from materia.plans.concepts.star import explode_pack_codes
from materia.sources import service
from materia.workspace import checkpoint, checkpoint_all

# Matches a valid pack code after dashes are removed.
PACK_CODE_PATTERN = r"^[0-9]{11}\z"

MAX_EDIT_DISTANCE = 2


def extract_related_edges(responses: DataFrame) -> DataFrame:
    """Return one row per concept and related entry, numbered in response order."""
    entries = service.parse_successful_responses(
        responses, "rxcui", entries="allrelated"
    ).select("rxcui", F.posexplode("entries").alias("index", "entry"))
    fields = [
        F.col(f"entry.{name}").alias(f"related_{name}")
        for name in ("rxcui", "name", "tty")
    ]
    return entries.select("rxcui", (F.col("index") + 1).alias("position"), *fields)


def extract_search_results(responses: DataFrame) -> DataFrame:
    """Return the distinct prescribable products for each searched name, with their positions."""
    products = service.parse_successful_responses(
        responses, "search_name", products="drugs"
    ).select("search_name", F.posexplode("products").alias("index", "product_rxcui"))
    return products.select(
        "search_name", "product_rxcui", (F.col("index") + 1).alias("position")
    )


def extract_pack_codes(responses: DataFrame) -> DataFrame:
    """Return one row per product and pack code, flagging whether the code is current."""
    return explode_pack_codes(
        service.parse_successful_responses(
            responses, "product_rxcui", current="ndcs", ever="allndcs"
        )
    )


def find_conflicting_pack_codes(codes: DataFrame) -> DataFrame:
    """Return one row per code from `extract_pack_codes` that is malformed or shared by products.

    Codes are counted first so that product ids are collected only for conflicting codes.
    """
    codes = checkpoint(codes)
    code_stats = codes.groupBy("ndc11").agg(
        (~F.col("ndc11").rlike(PACK_CODE_PATTERN)).alias("malformed"),
        F.count("*").alias("products"),
        F.sum("is_current").alias("current_products"),
    )
    conflicts = code_stats.filter(F.col("malformed") | (F.col("products") > 1))
    product_ids = F.array_join(F.sort_array(F.collect_list("product_rxcui")), "; ")
    conflicting_rows = lookup_join(codes, conflicts, "ndc11", "inner")
    return conflicting_rows.groupBy(*conflicts.columns).agg(
        product_ids.alias("product_rxcuis")
    )


def find_reachable_concepts(
    resolved_spellings: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return all concepts reachable from the resolved names through related-concept edges.

    Dose forms are not traversed because they would connect every tablet to every other.
    """
    traversable = F.filter(
        "entries", lambda entry: ~entry["tty"].eqNullSafe(service.DOSE_FORM_TYPE)
    )
    adjacency = service.parse_successful_responses(
        responses, "node", entries="allrelated"
    ).select("node", service.distinct_ids(traversable).alias("targets"))
    start_nodes = resolved_spellings.select("ingredient_rxcui", "name_id").toDF(
        "node", "origin"
    )
    return find_nearest_origins(start_nodes, adjacency).toDF("rxcui", "hops", "name_id")


def _get_named_concepts(responses: DataFrame, *term_types: str) -> DataFrame:
    """Return concepts of the given term types with their `name` and a non-null join `key`."""
    concepts = service.parse_successful_responses(
        responses, "rxcui", properties="properties"
    ).select("rxcui", "properties.tty", strip("properties.name").alias("name"))
    keyed = evaluate_once(
        concepts.filter(F.col("tty").isin(*term_types)), key=name_key("name")
    )
    return keyed.filter(F.isnotnull("key"))


def build_ingredient_crosswalk(products: DataFrame, responses: DataFrame) -> DataFrame:
    """Left join each current product's ingredients to concepts by normalized name.

    If several concepts match, prefer a base ingredient to a salt, then the smallest id.
    """
    concepts = _get_named_concepts(responses, *service.INGREDIENT_TYPES).drop("name")
    preferred_concepts = top_n_per_key(
        concepts, ["key"], [F.col("tty") != "IN", "rxcui"]
    )
    keys = F.array_distinct(
        F.array_compact(F.transform(F.split("ingredient", ";"), name_key))
    )
    ingredients = current_products(products, "ingredient").select(
        *PRODUCT_KEY, F.explode(keys).alias("key")
    )
    return lookup_join(ingredients, preferred_concepts, "key").select(
        *PRODUCT_KEY, F.col("key").alias("ingredient_key"), "rxcui", "tty"
    )


def suggest_concepts(resolved_names: DataFrame, responses: DataFrame) -> DataFrame:
    """Suggest the closest ingredient, salt or brand by edit distance for each unresolved name."""
    unresolved = resolved_names.filter(F.isnull("rxcui")).select(
        "name_id", "drug_name", name_key("drug_name").alias("left")
    )
    concepts = _get_named_concepts(
        responses, *service.INGREDIENT_TYPES, service.BRAND_TYPE
    )
    candidates = top_n_per_key(concepts, ["key"], ["rxcui"]).withColumnRenamed(
        "key", "right"
    )
    unresolved, candidates = checkpoint_all(unresolved, candidates)
    pairs = levenshtein_join(
        unresolved.select("left").dropna().distinct(),
        candidates.select("right"),
        MAX_EDIT_DISTANCE,
    )
    best_matches = top_n_per_key(
        lookup_join(pairs, candidates, "right"), ["left"], ["distance", "rxcui"]
    )
    return lookup_join(unresolved, best_matches, "left").select(
        "name_id",
        "drug_name",
        F.col("rxcui").alias("suggested_rxcui"),
        F.col("name").alias("suggested_name"),
        "distance",
    )
