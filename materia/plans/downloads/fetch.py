"""Download the latest release of a source whose URL changes monthly."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from materia.functions.content import content_kind
from materia.functions.dates import months
from materia.plans.biologics.folder import CALENDAR_MONTHS
from materia.sinks.named_files import publish_files
from materia.sources.http import HTTP_OK, Fetcher
from materia.sources.tables import create_summary_df
from materia.storage import exists

# Smaller responses are treated as error messages, regardless of HTTP status.
MIN_DOWNLOAD_BYTES = 512

# Supported URL template placeholders and their date format patterns.
PLACEHOLDERS = {"{year}": "yyyy", "{month}": "MM", "{month_name}": "MMMM"}


def build_candidate_urls(
    spark: SparkSession,
    templates: Sequence[str],
    today: date,
    month_count: int = CALENDAR_MONTHS,
) -> DataFrame:
    """Expand the templates for recent months into distinct URLs, with `month` and `choice`."""
    month_range = months(F.add_months(F.lit(today), 1 - month_count), F.lit(today))
    urls = create_summary_df(spark, enumerate(templates), "choice int, url string")
    urls = urls.withColumn("month", F.explode(month_range))
    for placeholder, pattern in PLACEHOLDERS.items():
        replacement = F.lower(F.date_format("month", pattern))
        urls = urls.withColumn("url", F.replace("url", F.lit(placeholder), replacement))
    return urls.groupBy("url").agg(
        F.max("month").alias("month"), F.min("choice").alias("choice")
    )


def download_latest(
    candidates: DataFrame, landing_dir: str, folder: str, fetcher: Fetcher = Fetcher()
) -> str | None:
    """Download the latest valid candidate to `landing_dir/folder` and return its path, or None.

    There are few candidates, so they are tried sequentially until one is valid or its file already
    exists. The content is validated because error pages often return HTTP 200.
    """
    file_name = F.substring_index(F.parse_url("url", F.lit("PATH")), "/", -1)
    path = F.format_string(
        f"{folder}/%s_%s", F.date_format("month", "yyyy-MM"), file_name
    )
    is_valid = (
        (F.col("http_status") == HTTP_OK)
        & (F.length("content") >= MIN_DOWNLOAD_BYTES)
        & content_kind("content").isin("text", "zip")
    )
    spark = candidates.sparkSession
    fetcher = replace(fetcher, connections=1)
    for url, relative_path in (
        candidates.orderBy(F.desc("month"), "choice").select("url", path).collect()
    ):
        target_path = f"{landing_dir}/{relative_path}"
        if not exists(spark, target_path):
            request = create_summary_df(
                spark, [(url, relative_path)], "url string, relative_path string"
            )
            publish_files(fetcher.fetch(request).filter(is_valid), landing_dir)
        if exists(spark, target_path):
            return target_path
    return None
