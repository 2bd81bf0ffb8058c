"""Expand drug names into prescribable products using concept service responses.

Products are matched by five methods, in order: a search for the name; the concepts related to
its ingredient; searches for that ingredient's first few brands; and, only if those return
nothing, fallback searches for the lowercase and then the uppercase name.

Expansion runs once per distinct spelling and once per distinct ingredient, so duplicate names
and names that resolve to the same ingredient do not repeat the work.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from materia.functions.arrays import empty_if_null
from materia.functions.text import non_empty
from materia.operators.cells import clean_cells
from materia.operators.combine import lookup_join
from materia.sources import service

# Maximum number of brands to search per ingredient.
MAX_SEARCHED_BRANDS = 3


def clean_lookup_names(names: DataFrame) -> DataFrame:
    """Trim drug names and drop blank ones."""
    return clean_cells(names, "name_id", "drug_name").filter(F.isnotnull("drug_name"))


def _best_match() -> Column:
    return non_empty(F.get("matches", 0))


def resolve_names(names: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each input name with its best match as `rxcui` (or null) and a `candidates` count."""
    matches = service.parse_successful_responses(
        responses, "drug_name", matches="rxcui"
    )
    return lookup_join(clean_lookup_names(names), matches, "drug_name").select(
        "name_id",
        "drug_name",
        _best_match().alias("rxcui"),
        F.coalesce(F.array_size("matches"), F.lit(0)).alias("candidates"),
    )


def get_resolved_spellings(names: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the distinct resolved names with their `ingredient_rxcui` and smallest `name_id`."""
    cleaned = clean_lookup_names(names)
    matched = service.deduplicate_requests_with_responses(
        cleaned, responses, "drug_name", "name_id", matches="rxcui"
    )
    resolved = matched.select(
        "drug_name", "name_id", _best_match().alias("ingredient_rxcui")
    )
    return resolved.filter(F.isnotnull("ingredient_rxcui"))


def brand_search_terms(entries_column: str) -> Column:
    """Return the first `MAX_SEARCHED_BRANDS` brand names in an ingredient's related entries."""
    return F.slice(
        service.of_type(entries_column, service.BRAND_TYPE)["name"],
        1,
        MAX_SEARCHED_BRANDS,
    )


def _join_search_results(
    df: DataFrame, key: str, terms: Mapping[str, Column], search_results: DataFrame
) -> DataFrame:
    """Add a column of matching products for each of `terms`. `df` must be unique on `key`.

    Non-key columns can hold large arrays, so they are kept only on the first term's exploded row.
    """
    value_columns = [name for name in df.columns if name != key]
    is_first_term = F.col("term_no") == 0
    exploded = df.select(
        "*", F.posexplode(F.array(*terms.values())).alias("term_no", "term")
    )
    term_rows = exploded.filter(F.isnotnull("term") | is_first_term).withColumns(
        {name: F.when(is_first_term, F.col(name)) for name in value_columns}
    )

    def get_term_products(term_no: int) -> Column:
        products = F.when(F.col("term_no") == term_no, F.col("products"))
        return empty_if_null(F.first(products, ignorenulls=True))

    value_aggs = [F.first(name, ignorenulls=True).alias(name) for name in value_columns]
    product_aggs = [
        get_term_products(term_no).alias(name) for term_no, name in enumerate(terms)
    ]
    return (
        lookup_join(term_rows, search_results, "term")
        .groupBy(key)
        .agg(*value_aggs, *product_aggs)
    )


@dataclass(frozen=True)
class ProductLists:
    """Ordered arrays of product ids for each match method.

    `by_spelling` has `search`, `lower` and `upper` for each resolved spelling. `by_ingredient` has
    `related` and `brand` for each ingredient, and the `first_name_id` that resolves to it.
    """

    by_spelling: DataFrame
    by_ingredient: DataFrame

    def joined(self) -> DataFrame:
        return lookup_join(self.by_spelling, self.by_ingredient, "ingredient_rxcui")


def build_product_lists(names: DataFrame, responses: DataFrame) -> ProductLists:
    spellings = get_resolved_spellings(names, responses)
    search_results = service.parse_successful_responses(
        responses, "term", products="drugs"
    )
    name = F.col("drug_name")
    name_terms = {"search": name, "lower": F.lower(name), "upper": F.upper(name)}

    prescribable = service.of_type("entries", *service.PRESCRIBABLE_TYPES)
    related_concepts = service.deduplicate_requests_with_responses(
        spellings, responses, "ingredient_rxcui", "name_id", entries="allrelated"
    ).select(
        "ingredient_rxcui",
        F.col("name_id").alias("first_name_id"),
        service.distinct_ids(prescribable).alias("related"),
        brand_search_terms("entries").alias("brands"),
    )
    brand_terms = {
        f"brand_{index}": F.get("brands", index) for index in range(MAX_SEARCHED_BRANDS)
    }
    by_ingredient = _join_search_results(
        related_concepts, "ingredient_rxcui", brand_terms, search_results
    ).select(
        "ingredient_rxcui",
        "first_name_id",
        "related",
        _concat_distinct(*brand_terms).alias("brand"),
    )
    return ProductLists(
        _join_search_results(spellings, "drug_name", name_terms, search_results),
        by_ingredient,
    )


def _concat_distinct(*arrays: Column | str) -> Column:
    return F.array_distinct(F.concat(*arrays))


def has_direct_match() -> Column:
    """Check whether a `ProductLists.joined` row matches any product without the case fallbacks."""
    return F.array_size("search") + F.array_size("related") + F.array_size("brand") > 0


def _products_with_fallback(*arrays: Column | str) -> Column:
    """Return the products in `arrays`, or the case fallback results if there is no direct match."""
    return F.when(has_direct_match(), _concat_distinct(*arrays)).otherwise(
        _concat_distinct("lower", "upper")
    )


def _match_method(methods: Sequence[str], index: Column) -> Column:
    return F.coalesce(
        *[F.when(index < F.col(f"through_{method}"), method) for method in methods]
    )


def expand_names(names: DataFrame, product_lists: ProductLists) -> DataFrame:
    """Return one row per input name and product, with its `found_by` method and `position`."""
    per_spelling = product_lists.joined().select(
        "drug_name",
        "ingredient_rxcui",
        _products_with_fallback("search", "related", "brand").alias("products"),
        F.array_size("search").alias("through_search"),
        F.array_size(_concat_distinct("search", "related")).alias("through_related"),
        F.array_size(_concat_distinct("search", "related", "brand")).alias(
            "through_brand"
        ),
        F.array_size("lower").alias("through_lower"),
    )
    matches = lookup_join(
        clean_lookup_names(names), per_spelling, "drug_name", "inner"
    ).select("*", F.posexplode("products").alias("index", "product_rxcui"))
    found_by = _match_method(("search", "related", "brand", "lower"), F.col("index"))
    return matches.select(
        "name_id",
        "product_rxcui",
        "ingredient_rxcui",
        F.coalesce(found_by, F.lit("upper")).alias("found_by"),
        (F.col("index") + 1).alias("position"),
    )


def count_matched_products(product_lists: ProductLists) -> DataFrame:
    """Return each resolved spelling with its ingredient and matched product count.

    The count is the ingredient's products plus any others from the spelling's own search, so large
    arrays are exploded once per ingredient rather than once per spelling.
    """
    join_keys = ["ingredient_rxcui", "product_rxcui"]
    ingredient_products = product_lists.by_ingredient.withColumn(
        "shared", _concat_distinct("related", "brand")
    )
    search_only_counts = (
        product_lists.by_spelling.withColumn("product_rxcui", F.explode("search"))
        .join(
            ingredient_products.withColumn("product_rxcui", F.explode("shared")),
            join_keys,
            "left_anti",
        )
        .groupBy("drug_name")
        .count()
    )
    ingredient_counts = ingredient_products.select(
        "ingredient_rxcui", "first_name_id", F.array_size("shared").alias("size")
    )
    direct_count = F.col("size") + F.coalesce("count", F.lit(0))
    product_count = F.when(direct_count > 0, direct_count).otherwise(
        F.array_size(_concat_distinct("lower", "upper"))
    )
    spellings = product_lists.by_spelling.join(search_only_counts, "drug_name", "left")
    return lookup_join(spellings, ingredient_counts, "ingredient_rxcui").select(
        "drug_name",
        "ingredient_rxcui",
        "first_name_id",
        product_count.alias("products_found"),
    )


def get_first_matches(product_lists: ProductLists) -> DataFrame:
    """Return one row per product, with the smallest matching `name_id` and that name's ingredient.

    `place` orders the products within a name. Only an ingredient's first name can be the first to
    match a product through that ingredient, so its arrays are exploded for that name only.
    """
    is_first_name = F.col("name_id") == F.col("first_name_id")
    ingredient_products = F.when(is_first_name, F.concat("related", "brand")).otherwise(
        F.array()
    )
    matches = product_lists.joined().select(
        "name_id",
        "ingredient_rxcui",
        F.posexplode(_products_with_fallback("search", ingredient_products)).alias(
            "place", "product_rxcui"
        ),
    )
    first_match = F.min(F.struct("name_id", "place", "ingredient_rxcui"))
    first_matches = matches.groupBy("product_rxcui").agg(first_match.alias("first"))
    return first_matches.select("product_rxcui", "first.*")
