"""Streaming ingestion of files from the biologics landing folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from materia.operators.headers import HeaderRule
from materia.plans.biologics.star import PRODUCT_COLUMNS, build_product_rows
from materia.sources.listings import listing_rows, read_listings
from materia.streaming.runner import merge_stream


def _count_files_per_product(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*PRODUCT_COLUMNS).agg(
        F.count_distinct("file_id").alias("files"),
        F.min("release_date").alias("first_release"),
        F.max("release_date").alias("last_release"),
    )


def _merge_product_counts(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy(*PRODUCT_COLUMNS).agg(
        F.sum("files").alias("files"),
        F.min("first_release").alias("first_release"),
        F.max("last_release").alias("last_release"),
    )


def track_distinct_products(
    landed: DataFrame, rules: Sequence[HeaderRule], folder: str
) -> DataFrame:
    """Maintain the distinct biologic products with their file counts and first and last release dates.

    Each file belongs to exactly one batch, so counts are additive and file IDs need not be stored.
    """
    product_rows = build_product_rows(
        listing_rows(read_listings(landed, rules)), ["file_id", "release_date"]
    )
    return merge_stream(
        product_rows,
        _count_files_per_product,
        _merge_product_counts,
        PRODUCT_COLUMNS,
        folder,
    )
