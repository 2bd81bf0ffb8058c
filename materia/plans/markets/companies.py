"""Entity resolution and portfolios for the companies that hold products and licences."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from materia.functions.drugs import is_marketed
from materia.functions.names import name_key
from materia.operators.cells import clean_cells, evaluate_once
from materia.operators.combine import lookup_join, union_all
from materia.operators.graph import group_by_shared_links
from materia.operators.ordering import top_n_per_key
from materia.operators.similarity import levenshtein_join
from materia.plans.approved.history import current_products, latest_first_order
from materia.workspace import checkpoint

# Shorter names produce too many false positives at an edit distance of two.
MIN_COMPARED_LENGTH = 8
MAX_EDIT_DISTANCE = 2


def build_portfolios(products: DataFrame, listings: DataFrame) -> DataFrame:
    """Count products, applications and licences per company, using its most frequent spelling."""
    drugs = current_products(products, "applicant_full_name", "marketing_type").select(
        F.col("applicant_full_name").alias("holder"),
        "appl_no",
        is_marketed("marketing_type").alias("marketed"),
    )
    cleaned_listings = clean_cells(
        listings, "bla_number", "applicant", "release_date", "row_id"
    )
    licences = top_n_per_key(
        cleaned_listings.filter(F.isnotnull("bla_number")),
        ["bla_number"],
        latest_first_order(),
    )
    holdings = evaluate_once(
        union_all([drugs, licences.select(F.col("applicant").alias("holder"))]),
        applicant_key=name_key("holder"),
    ).filter(F.isnotnull("applicant_key"))

    # Aggregate by spelling and by application in one pass, then roll both up per company.
    by_spelling = ["applicant_key", "holder"]
    by_application = ["applicant_key", "application"]
    partial_counts = (
        holdings.withColumn("application", F.col("appl_no"))
        .groupingSets(
            [by_spelling, by_application], "applicant_key", "holder", "application"
        )
        .agg(
            F.count("*").alias("holdings"),
            F.count("appl_no").alias("products"),
            F.count_if("marketed").alias("marketed"),
        )
    )
    is_spelling = F.isnotnull("holder")
    most_frequent_name = F.min(
        F.when(is_spelling, F.struct(-F.col("holdings"), "holder"))
    )["holder"]
    return partial_counts.groupBy("applicant_key").agg(
        most_frequent_name.alias("display_name"),
        F.sum(F.when(is_spelling, F.col("products"))).alias("products"),
        F.count("application").alias("applications"),
        F.sum(F.when(is_spelling, F.col("marketed"))).alias("marketed_products"),
        F.sum(F.when(is_spelling, F.col("holdings") - F.col("products"))).alias(
            "licences"
        ),
    )


def group_companies(products: DataFrame) -> DataFrame:
    """Group full names linked by shared short names, keyed by the most frequent full name."""
    spellings = products.groupBy("applicant_full_name", "applicant").count()
    normalized = evaluate_once(
        spellings,
        applicant_key=name_key("applicant_full_name"),
        short_key=name_key("applicant"),
    )
    names = checkpoint(
        normalized.filter(F.isnotnull("applicant_key")).select(
            "applicant_key", "short_key", "count"
        )
    )
    members = (
        names.groupBy("applicant_key")
        .agg(F.sum("count").alias("row_count"))
        .join(
            group_by_shared_links(names, "applicant_key", "short_key"),
            "applicant_key",
            "left",
        )
        .withColumn("group", F.coalesce("group", "applicant_key"))
    )
    most_frequent_key = F.min(F.struct(-F.col("row_count"), "applicant_key"))[
        "applicant_key"
    ]
    groups = members.groupBy("group").agg(
        most_frequent_key.alias("group_key"), F.count("*").alias("group_size")
    )
    return lookup_join(members, groups, "group").drop("group", "links")


def find_likely_misspellings(products: DataFrame, listings: DataFrame) -> DataFrame:
    """Find all pairs of company name keys, from either source, with an edit distance of 1 or 2."""
    spellings = products.select("applicant_full_name").union(
        listings.select("applicant")
    )
    normalized = evaluate_once(
        spellings.distinct(), key=name_key("applicant_full_name")
    )
    keys = checkpoint(
        normalized.filter(F.length("key") >= MIN_COMPARED_LENGTH)
        .select("key")
        .distinct()
    )
    pairs = levenshtein_join(keys, keys, MAX_EDIT_DISTANCE).toDF(
        "key_a", "key_b", "distance"
    )
    return pairs.filter(F.col("key_a") < F.col("key_b"))
