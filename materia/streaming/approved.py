"""Streaming jobs for approved-drug data."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from materia.operators.combine import union_all
from materia.plans.approved import star
from materia.plans.approved.history import filter_keyed_rows
from materia.streaming.runner import append_stream, deduplicate_stream, upsert_stream

# How long after its first patent a product may arrive without being flagged as late.
PRODUCT_GRACE_PERIOD = timedelta(days=7)


def append_patents(lines: DataFrame, folder: str) -> DataFrame:
    """Append patent facts, deduplicated across all releases."""
    return append_stream(deduplicate_stream(star.normalize_patent_rows(lines)), folder)


def roll_up_applications(products: DataFrame, folder: str) -> DataFrame:
    """Upsert one row per application, with its product row count and latest release date."""
    applications = star.aggregate_applications(
        products,
        F.count("*").alias("product_rows"),
        F.max("release_date").alias("last_release"),
    )
    return upsert_stream(applications, ["appl_no"], folder)


def watch_orphans(
    patents: DataFrame,
    products: DataFrame,
    folder: str,
    grace: timedelta = PRODUCT_GRACE_PERIOD,
) -> DataFrame:
    """Track each patented product key as 'matched', 'late' or 'orphan' (no product received yet).

    The streams are unioned rather than joined, so state holds two timestamps per key, not full rows.
    """

    def select_arrivals(df: DataFrame, alias: str) -> DataFrame:
        return filter_keyed_rows(
            df.select(*star.PRODUCT_KEY, F.col("received_at").alias(alias))
        )

    first_arrivals = (
        union_all(
            [
                select_arrivals(patents, "patent_at"),
                select_arrivals(products, "product_at"),
            ]
        )
        .groupBy(*star.PRODUCT_KEY)
        .agg(
            F.min("patent_at").alias("first_patent_at"),
            F.min("product_at").alias("first_product_at"),
        )
    )
    delay = F.col("first_product_at") - F.col("first_patent_at")
    status = (
        F.when(delay.isNull(), "orphan")
        .when(delay > F.lit(grace), "late")
        .otherwise("matched")
    )
    patented_products = first_arrivals.filter(
        F.isnotnull("first_patent_at")
    ).withColumn("status", status)
    return upsert_stream(patented_products, star.PRODUCT_KEY, folder)
