"""Select a biologics download per month, falling back when the latest ones are error pages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from materia.functions.content import head_matches
from materia.functions.dates import months
from materia.operators.combine import lookup_join
from materia.plans.biologics.folder import CALENDAR_MONTHS
from materia.sinks.named_files import publish_files
from materia.sources.listings import CURATED_FILES, MIN_LISTING_BYTES
from materia.storage import glob_names
from materia.workspace import stash


def _is_invalid_download(content: Column, extension: Column) -> Column:
    starts_like_html = head_matches(content, 200, r"\A[\s&&[^\n]]*<!") | head_matches(
        content, 50, r"\A[^\n]*html"
    )
    return (
        (F.length(content) <= MIN_LISTING_BYTES)
        | head_matches(content, 500, "<html|<!doctype|<script")
        | ((extension == "csv") & starts_like_html)
    )


def _select_best_per_month(landed: DataFrame) -> DataFrame:
    """Return each month's first valid candidate, if any, and the number `rejected` before it."""
    name = F.lower("file_name")
    extension = F.regexp_extract(name, r"\.(csv|xlsx)\z", 1)
    is_candidate = (
        (F.col("folder") == "biologics")
        & (extension != "")
        & ~name.isin(*CURATED_FILES)
    )
    candidates = stash(
        landed.filter(is_candidate).select(
            F.trunc("release_date", "month").alias("month"),
            F.struct(extension.alias("extension"), "file_id", "file_name").alias(
                "file"
            ),
            _is_invalid_download(F.col("content"), extension).alias("is_bad"),
        )
    )
    best = (
        candidates.filter("NOT is_bad")
        .groupBy("month")
        .agg(F.min("file").alias("best"))
    )
    is_rejected = F.isnull("best") | (F.col("file") < F.col("best"))
    by_month = lookup_join(candidates, best, "month").groupBy("month", "best")
    return by_month.agg(F.count_if(is_rejected).alias("rejected"))


def select_downloads(
    landed: DataFrame, month_count: int = CALENDAR_MONTHS
) -> DataFrame:
    """Select the first valid file for each month in the release date range.

    The lookback window is `month_count` months, including the month itself. Candidates are ordered
    by latest month, then CSV before XLSX, then lowest `file_id`. `rejected` counts the invalid
    candidates skipped. The file columns are null if no candidate is valid.
    """
    month_range = landed.agg(
        months(F.min("release_date"), F.max("release_date")).alias("span")
    )
    candidates = (
        month_range.select(F.explode("span").alias("month_start"))
        .withColumn("back", F.explode(F.sequence(F.lit(0), F.lit(month_count - 1))))
        .withColumn("month", F.add_months("month_start", -F.col("back")))
        .join(_select_best_per_month(landed), "month", "left")
    )
    first_valid_offset = F.min(F.when(F.isnotnull("best"), F.col("back"))).over(
        Window.partitionBy("month_start")
    )
    return (
        candidates.withColumn("months_back", first_valid_offset)
        .filter("months_back IS NULL OR back <= months_back")
        .groupBy("month_start", "months_back")
        .agg(
            F.max("best").alias("best"),
            F.zeroifnull(F.sum("rejected")).alias("rejected"),
        )
        .select(
            "month_start", "best.file_id", "best.file_name", "months_back", "rejected"
        )
    )


def publish_selected_downloads(
    landed: DataFrame, out_dir: str, month_count: int = CALENDAR_MONTHS
) -> DataFrame:
    """Copy each month's selected download to `out_dir/<month>_<file_id>.<extension>`.

    Months that already have a published file are skipped.
    """
    selected = stash(select_downloads(landed, month_count), "choices")
    published_months = [
        name[:7] for name in glob_names(landed.sparkSession, f"{out_dir}/????-??_*")
    ]
    month = F.date_format("month_start", "yyyy-MM")
    extension = F.lower(F.substring_index("file_name", ".", -1))
    path = F.format_string("%s_%d.%s", month, "file_id", extension).alias(
        "relative_path"
    )
    unpublished = selected.filter(~month.isin(published_months)).join(
        landed.select("file_id", "content"), "file_id"
    )
    publish_files(unpublished.select(path, "content"), out_dir)
    return selected
