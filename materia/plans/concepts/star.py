"""Build the ingredient, product and pack dimensions and their summaries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from materia.functions.drugs import extract_strength
from materia.functions.text import clean, non_empty
from materia.operators.cells import null_column
from materia.operators.ordering import with_global_row_number
from materia.sources import service

SUMMARY_ROWS = 25

PRODUCT_COLUMNS = (
    "product_rxcui",
    "ingredient_rxcui",
    "rx_tty",
    "preferred_name",
    "brand_name",
    "generic_name",
    "dosage_form",
    "route",
    "strength",
)


def with_concept_properties(concepts: DataFrame) -> DataFrame:
    """Flatten the `properties` response into `concept_name`, `tty`, `rxstring` and `strength`."""
    fields = {"concept_name": "name", "tty": "tty", "rxstring": "rxstring"}
    cleaned = concepts.withColumns(
        {name: clean(f"properties.{field}") for name, field in fields.items()}
    )
    strength = extract_strength(F.coalesce("rxstring", "concept_name"))
    return cleaned.withColumn("strength", strength).drop("properties")


def _join_concept_details(
    concepts: DataFrame, responses: DataFrame, join_key: str
) -> DataFrame:
    return with_concept_properties(
        service.with_responses(
            concepts, responses, join_key, properties="properties", entries="allrelated"
        )
    )


def _related_names(*term_types: str) -> Column:
    return F.transform(service.of_type("entries", *term_types)["name"], clean)


def _first_or_own_name(names: Column) -> Column:
    return F.get(F.concat(names, F.array("concept_name")), 0)


def build_ingredient_dimension(resolved: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one row per `ingredient_rxcui`. Brands and salts use their ingredient's name."""
    ingredient_ids = resolved.select("ingredient_rxcui").distinct()
    generic_name = F.when(F.col("tty") == "IN", F.col("concept_name")).otherwise(
        _first_or_own_name(_related_names(*service.INGREDIENT_TYPES))
    )
    return _join_concept_details(ingredient_ids, responses, "ingredient_rxcui").select(
        "ingredient_rxcui",
        generic_name.alias("generic_name"),
        null_column("atc_class"),
        F.lit(0).alias("orphan_flag"),
        F.lit(0).alias("specialty_flag"),
    )


def _enrich_products(matches: DataFrame, responses: DataFrame) -> DataFrame:
    is_branded = F.col("tty") == "SBD"
    ingredients = F.sort_array(
        F.array_distinct(_related_names(*service.INGREDIENT_TYPES))
    )
    generic_name = F.when(is_branded, non_empty(F.array_join(ingredients, "; ")))
    return _join_concept_details(matches, responses, "product_rxcui").withColumns(
        {
            "rx_tty": F.col("tty"),
            "preferred_name": F.col("concept_name"),
            "brand_name": F.when(
                is_branded, _first_or_own_name(_related_names(service.BRAND_TYPE))
            ),
            "generic_name": generic_name.otherwise(F.col("concept_name")),
            "dosage_form": F.get(_related_names(service.DOSE_FORM_TYPE), 0),
            "route": null_column("route"),
        }
    )


def build_product_dimension(matches: DataFrame, responses: DataFrame) -> DataFrame:
    """Build the product dimension from the matched products.

    Branded products take their brand and ingredient names from related concepts.
    """
    return _enrich_products(matches, responses).select(*PRODUCT_COLUMNS)


def explode_pack_codes(products: DataFrame) -> DataFrame:
    """Explode the `current` and `ever` arrays into one row per `ndc11`, with `is_current`."""
    current_first = F.concat("current", F.array_except("ever", "current"))
    codes = products.select(
        *[name for name in products.columns if name not in ("current", "ever")],
        F.array_size("current").alias("current_codes"),
        F.posexplode(current_first).alias("index", "ndc11"),
    )
    is_current = (F.col("index") < F.col("current_codes")).cast("int")
    return codes.withColumn("is_current", is_current).drop("index", "current_codes")


def build_pack_dimension(matches: DataFrame, responses: DataFrame) -> DataFrame:
    """Return all current and historical pack codes for the matched products."""
    products = service.with_responses(
        matches, responses, "product_rxcui", current="ndcs", ever="allndcs"
    )
    return explode_pack_codes(products).select(
        "ingredient_rxcui",
        "product_rxcui",
        "ndc11",
        null_column("pack_size"),
        null_column("uom"),
        null_column("units_per_pack", "decimal(18,4)"),
        null_column("gtin"),
        F.lit(0).alias("refrigerated_flag"),
        "is_current",
    )


def _count_codes_per_ingredient(packs: DataFrame) -> DataFrame:
    return packs.groupBy("ingredient_rxcui").agg(
        F.count_distinct("ndc11").alias("ndc_count")
    )


def rank_ingredients(ingredients: DataFrame, packs: DataFrame) -> DataFrame:
    """Rank all ingredients by distinct pack code count, in descending order."""
    code_counts = ingredients.select("ingredient_rxcui", "generic_name").join(
        _count_codes_per_ingredient(packs), "ingredient_rxcui", "left"
    )
    return with_global_row_number(
        code_counts.fillna(0), [F.desc("ndc_count"), "ingredient_rxcui"], "position"
    )


def build_product_summary(
    matches: DataFrame,
    packs: DataFrame,
    responses: DataFrame,
    limit: int = SUMMARY_ROWS,
) -> DataFrame:
    """Return the first `limit` matched products, each with its ingredient's total pack count."""
    order_by = ["name_id", "place"]
    sample = matches.orderBy(*order_by).limit(limit)
    numbered = sample.withColumn(
        "sample_no", F.row_number().over(Window.orderBy(*order_by))
    )
    sample_responses = responses.join(
        F.broadcast(sample.select(F.col("product_rxcui").alias("request"))),
        "request",
        "left_semi",
    )
    return (
        _enrich_products(numbered, sample_responses)
        .join(_count_codes_per_ingredient(packs), "ingredient_rxcui", "left")
        .select("sample_no", *PRODUCT_COLUMNS, "ndc_count")
    )
