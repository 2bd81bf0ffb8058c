"""Checks for duplicate product keys and orphaned fact rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from materia.functions.text import clean, serialize_cells
from materia.operators.cells import clean_cells
from materia.operators.combine import lookup_join, union_all
from materia.operators.ordering import top_n_per_key
from materia.plans.approved.history import has_product_key, filter_keyed_rows
from materia.plans.approved.star import PRODUCT_KEY
from materia.sinks.files import save
from materia.sources.tables import RAW_PRODUCT_COLUMNS, create_summary_df

MAX_ORPHAN_EXAMPLES = 3


def find_duplicate_product_keys(products: DataFrame) -> DataFrame:
    """Find duplicate or null keys. One variant means exact duplicates; more mean conflicting rows.

    Variants and releases are deduplicated before counting, which spreads a hot key across all
    tasks. Each variant is serialized to one string, much smaller to shuffle than many short columns.
    """
    cleaned = clean_cells(products)
    non_key_cols = [
        column for column in RAW_PRODUCT_COLUMNS if column not in PRODUCT_KEY
    ]
    variants = cleaned.select(
        *PRODUCT_KEY, serialize_cells(*non_key_cols).alias("variant")
    )
    releases = cleaned.select(
        *PRODUCT_KEY, "release_date", "row_id", F.lit(1).alias("rows")
    )
    key_stats = (
        union_all([variants, releases])
        .groupBy(*PRODUCT_KEY, "variant", "release_date")
        .agg(F.sum("rows").alias("rows"), F.min("row_id").alias("row_id"))
        .groupBy(*PRODUCT_KEY)
        .agg(
            (F.sum("rows") - 1).alias("extra_rows"),
            (~has_product_key()).alias("null_key"),
            F.count("variant").alias("variants"),
            F.count("release_date").alias("releases"),
            F.min("row_id").alias("first_row_id"),
        )
    )
    return key_stats.filter((F.col("extra_rows") > 0) | F.col("null_key"))


def compute_orphan_rates(
    products: DataFrame, fact_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count distinct and orphaned product keys per fact table, listing the first orphans as examples.

    A single aggregation over all tables builds a bitmask of the tables that contain each key.
    """
    tagged_keys = union_all(
        clean_cells(table, *PRODUCT_KEY).withColumn("seen", F.lit(1 << bit))
        for bit, table in enumerate([products, *fact_tables.values()])
    )
    key_masks = tagged_keys.groupBy(*PRODUCT_KEY).agg(F.bit_or("seen").alias("seen"))
    fact_name_exprs = [
        F.when(has_product_key() & (F.getbit("seen", F.lit(bit)) == 1), name)
        for bit, name in enumerate(fact_tables, start=1)
    ]
    fact_keys = key_masks.withColumn(
        "fact_table", F.explode(F.array(*fact_name_exprs))
    ).dropna()
    is_orphan = F.getbit("seen", F.lit(0)) == 0
    counts = fact_keys.groupBy("fact_table").agg(
        F.count("*").alias("fact_keys"), F.count_if(is_orphan).alias("orphan_keys")
    )
    formatted_keys = F.transform(
        F.sort_array(F.collect_list(F.array(*PRODUCT_KEY))),
        lambda key: F.array_join(key, "/"),
    )
    examples = (
        top_n_per_key(
            fact_keys.filter(is_orphan),
            ["fact_table"],
            PRODUCT_KEY,
            MAX_ORPHAN_EXAMPLES,
        )
        .groupBy("fact_table")
        .agg(F.array_join(formatted_keys, "; ").alias("examples"))
    )
    return (
        create_summary_df(
            products.sparkSession,
            [(name,) for name in fact_tables],
            "fact_table string",
        )
        .join(counts, "fact_table", "left")
        .fillna(0)
        .withColumn(
            "orphan_percent", F.try_divide(100.0 * F.col("orphan_keys"), "fact_keys")
        )
        .join(examples, "fact_table", "left")
    )


def unknown_keys(fact_df: DataFrame, products: DataFrame) -> DataFrame:
    """Return the distinct product keys in `fact_df` that match no product, with the `reason`."""
    fact_keys, product_keys = (
        filter_keyed_rows(df.select(*PRODUCT_KEY)).distinct()
        for df in (fact_df, products)
    )
    applications = clean_cells(products, "appl_no").groupBy("appl_no").count()
    reason = F.when(F.isnull("count"), "unknown_application").otherwise(
        "unknown_product"
    )
    orphan_keys = lookup_join(
        fact_keys.join(product_keys, PRODUCT_KEY, "left_anti"), applications, "appl_no"
    )
    return orphan_keys.select(*PRODUCT_KEY, reason.alias("reason"))


def quarantine_orphans(
    fact_df: DataFrame, products: DataFrame, out_dir: str
) -> DataFrame:
    """Write every fact row, unchanged, to `out_dir/lines/outcome=accepted` or `=quarantined`.

    Returns the quarantined rows with their `reason`. The orphan keys are saved first so that Spark
    knows their size and, if they are small enough, broadcasts them instead of shuffling the facts.
    """
    orphan_keys = save(unknown_keys(fact_df, products), out_dir, "unknown_keys")
    reason_lookup = orphan_keys.toDF("_appl_no", "_product_no", "reason")
    with_join_keys = fact_df.withColumns(
        {"_appl_no": clean("appl_no"), "_product_no": clean("product_no")}
    )
    has_null_key = F.isnull("_appl_no") | F.isnull("_product_no")
    reason = F.when(has_null_key, "null_key").otherwise(F.col("reason"))
    outcome = F.when(reason.isNull(), "accepted").otherwise("quarantined")
    classified = lookup_join(
        with_join_keys, reason_lookup, ["_appl_no", "_product_no"]
    ).select(*fact_df.columns, reason.alias("reason"), outcome.alias("outcome"))
    saved = save(classified, out_dir, "lines", partition_by="outcome")
    return saved.filter(F.col("outcome") == "quarantined").drop("outcome")
