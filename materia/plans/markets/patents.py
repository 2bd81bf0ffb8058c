"""Patent-level analyses, aggregated across the products that list each patent."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from materia.functions.dates import months
from materia.functions.drugs import base_patent
from materia.functions.flags import is_yes
from materia.operators.cells import clean_cells, evaluate_once, parse_dates
from materia.operators.combine import lookup_join
from materia.operators.graph import group_by_shared_links
from materia.operators.profile import SKETCH_PRECISION

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 1000

_EXPIRY_COLUMN = "patent_expire_date_text"


def _with_base_patent(patents: DataFrame, *columns: str) -> DataFrame:
    cleaned = clean_cells(patents, "patent_no", *columns)
    return evaluate_once(cleaned, patent=base_patent("patent_no"))


def count_in_force_by_month(patents: DataFrame) -> DataFrame:
    """Count the patents in force on the first day of each month, and those starting or ending in it.

    Each patent becomes a start and an end event rather than one row per month in force. Events are
    pre-aggregated by month, so the running total's window processes at most 120,000 rows.
    """
    parsed = parse_dates(
        _with_base_patent(patents, "submission_date", _EXPIRY_COLUMN).filter(
            F.isnotnull("patent")
        ),
        "submission_date",
        _EXPIRY_COLUMN,
        approval_prefix=True,
    )
    intervals = parsed.groupBy("patent").agg(
        F.min("submission_date").alias("start"), F.max(_EXPIRY_COLUMN).alias("end")
    )
    valid_intervals = intervals.filter(F.col("start") <= F.col("end"))
    events = valid_intervals.unpivot([], ["start", "end"], "kind", "day")
    is_start = F.col("kind") == "start"
    monthly_counts = events.groupBy(F.trunc("day", "month").alias("month")).agg(
        F.count_if(is_start).alias("started"),
        F.count_if(is_start & (F.dayofmonth("day") > 1)).alias("started_later"),
        F.count_if(~is_start).alias("ended"),
    )
    month_window = Window.orderBy("month")
    gap_end = F.coalesce(F.add_months(F.lead("month").over(month_window), -1), "month")
    gap_filled = monthly_counts.withColumns(
        {
            "left_after": F.sum(F.col("started") - F.col("ended")).over(month_window),
            "quiet_until": gap_end,
        }
    ).withColumn("month_start", F.explode(months("month", "quiet_until")))
    has_events = (F.col("month_start") == F.col("month")).cast("int")
    intra_month_change = F.col("started_later") - F.col("ended")
    return gap_filled.select(
        "month_start",
        (F.col("left_after") - has_events * intra_month_change).alias("in_force"),
        (has_events * F.col("started")).alias("started"),
        (has_events * F.col("ended")).alias("ended"),
    )


def find_expiry_revisions(patents: DataFrame) -> DataFrame:
    """Find expiry date changes (`moved`) and conflicts (`products_disagree`) per patent and release.

    For `moved`, a product's latest listed expiry differs from that of its previous listing, and
    `products` counts the products with the same change. For `products_disagree`, `other_expiry` and
    `expiry` are the patent's earliest and latest in the release, and `products` counts all its
    products. Pediatric extensions are treated as separate listings so they don't count as revisions.
    """
    product_key = ["appl_no", "product_no"]
    cleaned = clean_cells(
        patents, "patent_no", *product_key, "release_date", _EXPIRY_COLUMN
    )
    listings = (
        parse_dates(cleaned, _EXPIRY_COLUMN, approval_prefix=True)
        .dropna()
        .groupBy(F.upper("patent_no").alias("patent_no"), *product_key, "release_date")
        .agg(F.max(_EXPIRY_COLUMN).alias("expiry"))
    )
    group_cols = ["patent_no", "release_date"]
    product_count = F.count("*").alias("products")
    previous_expiry = F.lag("expiry").over(
        Window.partitionBy("patent_no", *product_key).orderBy("release_date")
    )
    changes = (
        listings.withColumn("other_expiry", previous_expiry)
        .groupBy(*group_cols, F.lit("moved").alias("kind"), "expiry", "other_expiry")
        .agg(product_count)
    )
    expiry_ranges = listings.groupBy(
        *group_cols, F.lit("products_disagree").alias("kind")
    ).agg(
        F.max("expiry").alias("expiry"),
        F.min("expiry").alias("other_expiry"),
        product_count,
    )
    combined = changes.unionByName(expiry_ranges).withColumn(
        "days", F.datediff("expiry", "other_expiry")
    )
    return combined.filter(F.col("days") != 0)


def build_patent_families(patents: DataFrame) -> DataFrame:
    """Return each application's family (connected component over shared patents) and its size."""
    members = group_by_shared_links(
        _with_base_patent(patents, "appl_no"), "appl_no", "patent"
    )
    family_stats = members.groupBy("group").agg(
        F.min("appl_no").alias("family_id"),
        F.count("*").alias("family_applications"),
        F.sum("links").alias("family_patents"),
    )
    return lookup_join(members, family_stats, "group").drop("group", "links")


def store_release_sketches(patents: DataFrame, path: str) -> DataFrame:
    """Append a row count and an HLL sketch of the patents in each release to `path`.

    Returns all stored summaries. Sketches are mergeable, so new batches, including late-arriving
    rows for an existing release, don't require reprocessing earlier data.
    """
    summaries = (
        _with_base_patent(patents, "release_date")
        .groupBy("release_date")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("patent", SKETCH_PRECISION).alias("sketch"),
        )
    )
    summaries.write.parquet(path, mode="append")
    return patents.sparkSession.read.schema(summaries.schema).parquet(path)


def estimate_patent_counts(summaries: DataFrame) -> DataFrame:
    """Estimate per-release and cumulative distinct patents, windowing over one row per release."""
    releases = summaries.groupBy("release_date").agg(
        F.sum("row_count").alias("row_count"), F.hll_union_agg("sketch").alias("sketch")
    )
    cumulative_window = Window.orderBy("release_date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return releases.select(
        "release_date",
        "row_count",
        F.hll_sketch_estimate("sketch").alias("patents"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "patents_so_far"
        ),
    )


def estimate_remaining_life_quantiles(patents: DataFrame) -> DataFrame:
    """Compute approximate quantiles of days until patent expiry, by release and claim kind."""
    cleaned = clean_cells(
        patents,
        "release_date",
        _EXPIRY_COLUMN,
        "drug_substance_flag",
        "drug_product_flag",
    )
    parsed = parse_dates(cleaned, _EXPIRY_COLUMN, approval_prefix=True).filter(
        F.isnotnull(_EXPIRY_COLUMN)
    )
    claim_kind = (
        F.when(is_yes("drug_substance_flag"), "substance")
        .when(is_yes("drug_product_flag"), "product")
        .otherwise("other")
    )
    remaining_days = F.datediff(_EXPIRY_COLUMN, "release_date")
    aggregated = parsed.groupBy("release_date", claim_kind.alias("claim_kind")).agg(
        F.count("*").alias("row_count"),
        F.percentile_approx(
            remaining_days, list(QUANTILES.values()), QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    quantiles = {
        name: F.get("quantiles", index) for index, name in enumerate(QUANTILES)
    }
    return aggregated.withColumns(quantiles).drop("quantiles")
