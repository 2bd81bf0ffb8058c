"""Streaming jobs for drug concept service responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from materia.functions.json_text import is_valid_json
from materia.operators.combine import lookup_join
from materia.sources import service
from materia.sources.http import HTTP_OK, RETRYABLE_STATUSES
from materia.streaming.runner import deduplicate_stream, merge_stream

CALL_OUTCOMES = ("ok", "broken", "retryable", "refused")

_CODE_KEY = ["product_rxcui", "ndc11"]
_HOUR_KEY = ["endpoint", "hour_start"]


def _aggregate_response_ranges(listings: DataFrame) -> DataFrame:
    return listings.groupBy(*_CODE_KEY).agg(
        F.lit(0).alias("is_current"),
        F.min("first_response_id").alias("first_response_id"),
        F.max("last_response_id").alias("last_response_id"),
    )


def _flag_current_codes(listings: DataFrame) -> DataFrame:
    """Flag a code as current if it appears in its product's latest response."""
    response_ranges = _aggregate_response_ranges(listings)
    latest_responses = response_ranges.groupBy("product_rxcui").agg(
        F.max("last_response_id").alias("latest")
    )
    is_current = (F.col("last_response_id") == F.col("latest")).cast("int")
    return lookup_join(response_ranges, latest_responses, "product_rxcui").withColumn(
        "is_current", is_current
    )


def track_pack_codes(responses: DataFrame, folder: str) -> DataFrame:
    """Maintain each product's pack code history, retiring codes missing from its latest response.

    A null sentinel code is appended to every response. Its row records the product's latest response
    even if that had no codes, so an older, out-of-order response cannot reactivate a code.
    """
    valid_responses = responses.filter(
        (F.col("endpoint") == "ndcs")
        & (F.col("http_status") == HTTP_OK)
        & is_valid_json("body")
    )
    listings = valid_responses.select(
        F.col("request").alias("product_rxcui"),
        F.explode(F.array_append(service.pack_codes("body"), None)).alias("ndc11"),
        F.col("response_id").alias("first_response_id"),
        F.col("response_id").alias("last_response_id"),
    )
    table = merge_stream(
        listings,
        _aggregate_response_ranges,
        _flag_current_codes,
        _CODE_KEY,
        folder,
        on=["product_rxcui"],
    )
    return table.filter(F.isnotnull("ndc11"))


def _count_calls(calls: DataFrame) -> DataFrame:
    outcome_counts = [
        F.count_if(F.col("outcome") == name).alias(name) for name in CALL_OUTCOMES
    ]
    return calls.groupBy(*_HOUR_KEY).agg(F.count("*").alias("calls"), *outcome_counts)


def _merge_call_counts(hours: DataFrame) -> DataFrame:
    totals = [F.sum(name).alias(name) for name in ("calls", *CALL_OUTCOMES)]
    return hours.groupBy(*_HOUR_KEY).agg(*totals)


def track_health(responses: DataFrame, folder: str) -> DataFrame:
    """Maintain hourly call counts per endpoint for each outcome in CALL_OUTCOMES."""
    status = F.col("http_status")
    outcome = (
        F.when(status.isNull() | status.isin(*RETRYABLE_STATUSES), "retryable")
        .when(status != HTTP_OK, "refused")
        .when(is_valid_json("body"), "ok")
        .otherwise("broken")
    )
    # Avoid `date_trunc`: it converts through the session time zone and shifts hours in DST gaps.
    midnight = F.col("fetched_at").cast("date").cast("timestamp_ntz")
    hour_start = F.timestamp_add("HOUR", F.hour("fetched_at"), midnight)
    calls = responses.select(
        "response_id",
        "endpoint",
        hour_start.alias("hour_start"),
        outcome.alias("outcome"),
    )
    return merge_stream(
        deduplicate_stream(calls), _count_calls, _merge_call_counts, _HOUR_KEY, folder
    )
