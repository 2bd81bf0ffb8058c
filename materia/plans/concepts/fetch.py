"""Fetch the responses required for a list of drug names and append them to the service log.

Requests depend on earlier responses, so they are sent in five stages. Each stage's distinct
requests are derived from the log using the same joins as the ingest.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from materia.functions import ColumnOrName
from materia.functions.content import decode_utf8
from materia.functions.json_text import is_valid_json
from materia.operators.cells import evaluate_once
from materia.operators.combine import union_all
from materia.plans.concepts import expansion
from materia.sources import service
from materia.sources.http import HTTP_OK, RETRYABLE_STATUSES, Fetcher
from materia.sources.tables import SCHEMAS, create_summary_df
from materia.storage import count_data_files

# URL path template for each endpoint; `search=2` makes the service tolerate minor misspellings.
ENDPOINT_PATHS = {
    "rxcui": "/rxcui.json?name=%s&search=2",
    "drugs": "/drugs.json?name=%s",
    "properties": "/rxcui/%s/properties.json",
    "allrelated": "/rxcui/%s/allrelated.json",
    "ndcs": "/rxcui/%s/ndcs.json",
    "allndcs": "/rxcui/%s/allndcs.json",
}

_REQUEST_KEY = ["endpoint", "request"]


def _build_requests(df: DataFrame, **requests: ColumnOrName) -> DataFrame:
    by_endpoint = F.map_from_arrays(F.lit(list(requests)), F.array(*requests.values()))
    return df.select(F.explode(by_endpoint).alias(*_REQUEST_KEY)).dropna()


def _build_name_requests(names: DataFrame, responses: DataFrame) -> DataFrame:
    return _build_requests(expansion.clean_lookup_names(names), rxcui="drug_name")


def _build_ingredient_requests(names: DataFrame, responses: DataFrame) -> DataFrame:
    spellings = expansion.get_resolved_spellings(names, responses)
    return _build_requests(
        spellings,
        drugs="drug_name",
        properties="ingredient_rxcui",
        allrelated="ingredient_rxcui",
    )


def _build_brand_requests(names: DataFrame, responses: DataFrame) -> DataFrame:
    ingredient_ids = (
        expansion.get_resolved_spellings(names, responses)
        .select("ingredient_rxcui")
        .distinct()
    )
    related = service.with_responses(
        ingredient_ids, responses, "ingredient_rxcui", entries="allrelated"
    )
    brands = related.select(
        F.explode(expansion.brand_search_terms("entries")).alias("brand")
    )
    return _build_requests(brands, drugs="brand")


def _build_case_fallback_requests(names: DataFrame, responses: DataFrame) -> DataFrame:
    unmatched = (
        expansion.build_product_lists(names, responses)
        .joined()
        .filter(~expansion.has_direct_match())
    )
    case_variants = F.explode(F.array(F.lower("drug_name"), F.upper("drug_name")))
    return _build_requests(
        unmatched.select(case_variants.alias("spelling")), drugs="spelling"
    )


def _build_product_requests(names: DataFrame, responses: DataFrame) -> DataFrame:
    products = expansion.get_first_matches(
        expansion.build_product_lists(names, responses)
    )
    endpoints = ("properties", "allrelated", "ndcs", "allndcs")
    return _build_requests(products, **dict.fromkeys(endpoints, "product_rxcui"))


REQUEST_STAGES = (
    _build_name_requests,
    _build_ingredient_requests,
    _build_brand_requests,
    _build_case_fallback_requests,
    _build_product_requests,
)


def _summarize_call_history(responses: DataFrame) -> DataFrame:
    return responses.groupBy(*_REQUEST_KEY).agg(
        F.count_distinct("response_id").alias("calls"),
        F.max_by("http_status", "response_id").alias("last_status"),
        F.bool_or(F.col("http_status") == HTTP_OK).alias("succeeded"),
        service.latest_body("body").alias("body"),
    )


def _filter_unanswered(requests: DataFrame, responses: DataFrame) -> DataFrame:
    status = F.col("last_status")
    reason = (
        F.when(F.isnull("calls"), "never_asked")
        .when(is_valid_json("body"), None)
        .when(~status.isin(HTTP_OK, *RETRYABLE_STATUSES), "refused")
        .when(F.col("succeeded"), "broken_answer")
        .otherwise("failed")
    )
    history = requests.distinct().join(
        _summarize_call_history(responses), _REQUEST_KEY, "left"
    )
    return (
        evaluate_once(history, reason=reason)
        .filter(F.isnotnull("reason"))
        .select(
            *_REQUEST_KEY,
            F.coalesce("calls", F.lit(0)).alias("calls"),
            status,
            "reason",
            (F.col("reason") != "refused").alias("worth_asking"),
        )
    )


def find_unanswered_requests(names: DataFrame, responses: DataFrame) -> DataFrame:
    """Return requests the ingest needs whose latest HTTP 200 body is missing or invalid JSON.

    Each row has a `calls` count, the `last_status` and a `reason`: 'never_asked', 'failed'
    (transient error), 'broken_answer' (malformed response) or 'refused' (permanent error).
    `worth_asking` is true for every reason except 'refused'.
    """
    return _filter_unanswered(
        union_all(stage(names, responses) for stage in REQUEST_STAGES), responses
    )


def request_url(base_url: str) -> Column:
    path_templates = F.create_map(
        *[F.lit(part) for entry in ENDPOINT_PATHS.items() for part in entry]
    )
    encoded_request = F.replace(F.url_encode("request"), F.lit("+"), F.lit("%20"))
    return F.concat(
        F.lit(base_url.rstrip("/")),
        F.printf(path_templates[F.col("endpoint")], encoded_request),
    )


def _read_log(spark: SparkSession, log_dir: str) -> DataFrame:
    schema = SCHEMAS["service_responses"]
    if count_data_files(spark, log_dir) == 0:
        return create_summary_df(spark, [], schema)
    return spark.read.schema(schema).parquet(log_dir)


def fetch_responses(
    names: DataFrame, base_url: str, log_dir: str, fetcher: Fetcher = Fetcher()
) -> DataFrame:
    """Fetch responses for `names`, append each call to the log in `log_dir` and return the full log.

    Requests with a valid logged response or a permanent error are skipped, so an interrupted run
    resumes at the stage where it stopped and an extended name list fetches only the new names.
    Requests with malformed responses are retried once per run.
    The log is partitioned by endpoint so that readers scan only the partitions they need.
    """
    spark = names.sparkSession
    previous_max_id = (
        _read_log(spark, log_dir).agg(F.max("response_id")).first()[0] or 0
    )
    for stage in REQUEST_STAGES:
        responses = _read_log(spark, log_dir)
        current_run_calls = responses.filter(F.col("response_id") > previous_max_id)
        next_id = F.coalesce(responses.agg(F.max("response_id")).scalar(), F.lit(0)) + 1
        pending = _filter_unanswered(stage(names, responses), responses).filter(
            "worth_asking"
        )
        pending = pending.join(
            current_run_calls.select(*_REQUEST_KEY), _REQUEST_KEY, "left_anti"
        )
        calls = fetcher.fetch(
            pending.select(*_REQUEST_KEY, request_url(base_url).alias("url"))
        )
        calls.select(
            (next_id + F.monotonically_increasing_id()).alias("response_id"),
            *_REQUEST_KEY,
            "fetched_at",
            "http_status",
            decode_utf8("content").alias("body"),
        ).write.parquet(log_dir, mode="append", partitionBy="endpoint")
    return _read_log(spark, log_dir)
