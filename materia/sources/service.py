"""Read the drug concept service's response log and parse the JSON returned by its endpoints.

Each request resolves to the body of its HTTP 200 row with the highest `response_id`. A malformed
body gives an empty result, with no fallback to an older response, since that may be stale.
Responses are deduplicated before parsing, so superseded bodies are never parsed.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from materia.functions import expression
from materia.functions.arrays import empty_if_null
from materia.functions.drugs import compact_pack_code
from materia.functions.json_text import parse_json
from materia.operators.cells import evaluate_once
from materia.operators.combine import union_all
from materia.sources.http import HTTP_OK

# Term types: ingredients and their salts; clinical and branded drugs; brand; dose form.
INGREDIENT_TYPES = ("IN", "PIN")
PRESCRIBABLE_TYPES = ("SCD", "SBD")
BRAND_TYPE = "BN"
DOSE_FORM_TYPE = "DF"

_CONCEPT_GROUPS_SCHEMA = (
    "struct<conceptGroup: array<struct<tty: string, "
    "conceptProperties: array<struct<rxcui: string, name: string, tty: string>>>>>"
)


def _flatten_concept_groups(groups: Column) -> Column:
    return empty_if_null(F.flatten(F.array_compact(groups["conceptProperties"])))


@expression
def of_type(items: Column, *term_types: str) -> Column:
    """Filter entries or groups to those whose top-level `tty` is in `term_types`."""
    return F.filter(items, lambda item: item["tty"].isin(*term_types))


def distinct_ids(entries: Column) -> Column:
    """Return the distinct non-empty IDs in `entries`, in order of first occurrence."""
    return F.array_distinct(F.filter(entries["rxcui"], lambda rxcui: rxcui != ""))


@expression
def matched_ids(body: Column) -> Column:
    """Parse an 'rxcui' response into the IDs that match a name, best match first."""
    response = parse_json(body, "idGroup struct<rxnormId: array<string>>")
    return empty_if_null(response["idGroup"]["rxnormId"])


@expression
def properties(body: Column) -> Column:
    """Parse a 'properties' response into a struct of `name`, `tty` and `rxstring`, or null."""
    schema = "properties struct<name: string, tty: string, rxstring: string>"
    return parse_json(body, schema)["properties"]


@expression
def related_entries(body: Column) -> Column:
    """Parse an 'allrelated' response into (`rxcui`, `name`, `tty`) structs, in document order."""
    response = parse_json(body, f"allRelatedGroup {_CONCEPT_GROUPS_SCHEMA}")
    return _flatten_concept_groups(response["allRelatedGroup"]["conceptGroup"])


@expression
def searched_products(body: Column) -> Column:
    """Parse a 'drugs' response into its prescribable groups' distinct IDs, in document order."""
    groups = parse_json(body, f"drugGroup {_CONCEPT_GROUPS_SCHEMA}")["drugGroup"][
        "conceptGroup"
    ]
    return distinct_ids(_flatten_concept_groups(of_type(groups, *PRESCRIBABLE_TYPES)))


@expression
def pack_codes(body: Column) -> Column:
    """Parse an 'ndcs' or 'allndcs' response into distinct pack codes, without dashes."""
    response = parse_json(body, "ndcGroup struct<ndcList: struct<ndc: array<string>>>")
    raw_codes = F.array_compact(response["ndcGroup"]["ndcList"]["ndc"])
    return empty_if_null(F.array_distinct(F.transform(raw_codes, compact_pack_code)))


PARSERS = {
    "rxcui": matched_ids,
    "properties": properties,
    "allrelated": related_entries,
    "drugs": searched_products,
    "ndcs": pack_codes,
    "allndcs": pack_codes,
}


def _calls(log_df: DataFrame, key: str, endpoints: Iterable[str]) -> DataFrame:
    calls_df = log_df.filter(
        F.col("endpoint").isin(*endpoints) & F.isnotnull("request")
    )
    return calls_df.withColumnRenamed("request", key)


@expression
def latest_body(body: Column, endpoint: str | None = None) -> Column:
    """Aggregate to the body of the latest HTTP 200 response, optionally for one `endpoint`."""
    is_eligible = F.col("http_status") == HTTP_OK
    if endpoint:
        is_eligible &= F.col("endpoint") == endpoint
    return F.max_by(body, F.when(is_eligible, F.col("response_id")))


def _latest_body_aggregates(endpoints: dict[str, str]) -> list[Column]:
    return [
        latest_body("body", endpoint).alias(name)
        for name, endpoint in endpoints.items()
    ]


def _get_latest_bodies(
    log_df: DataFrame, key: str, endpoints: dict[str, str]
) -> DataFrame:
    return (
        _calls(log_df, key, endpoints.values())
        .groupBy(key)
        .agg(*_latest_body_aggregates(endpoints))
    )


def _filter_successful_responses(log_df: DataFrame) -> DataFrame:
    return log_df.filter(F.col("http_status") == HTTP_OK)


def _parse(bodies_df: DataFrame, endpoints: dict[str, str]) -> DataFrame:
    parsed_cols = {
        name: PARSERS[endpoint](name) for name, endpoint in endpoints.items()
    }
    return evaluate_once(bodies_df, **parsed_cols)


def parse_all_responses(log_df: DataFrame, key: str, **endpoints: str) -> DataFrame:
    """Like `parse_successful_responses`, but also include requests whose attempts all failed."""
    return _parse(_get_latest_bodies(log_df, key, endpoints), endpoints)


def parse_successful_responses(
    log_df: DataFrame, key: str, **endpoints: str
) -> DataFrame:
    """Return one row per successful request (column `key`) with each endpoint's parsed response.

    For example, `parse_successful_responses(log_df, "product", current="ndcs", ever="allndcs")`.
    """
    return parse_all_responses(_filter_successful_responses(log_df), key, **endpoints)


def with_responses(
    df: DataFrame, log_df: DataFrame, key: str, **endpoints: str
) -> DataFrame:
    """Left join responses to the distinct requests in column `key`, parsing only the matches."""
    bodies_df = _get_latest_bodies(_filter_successful_responses(log_df), key, endpoints)
    return _parse(df.join(bodies_df, key, "left"), endpoints)


def deduplicate_requests_with_responses(
    df: DataFrame, log_df: DataFrame, key: str, order_col: str, **endpoints: str
) -> DataFrame:
    """Return one row per distinct `key` in `df`, with its minimum `order_col` and its responses.

    Requests and responses are unioned and aggregated in a single shuffle, avoiding a join. Only
    responses for the requested keys are parsed.
    """
    requests_df = df.select(key, order_col, F.lit(True).alias("is_asked"))
    calls_df = _calls(_filter_successful_responses(log_df), key, endpoints.values())
    request_aggs = F.min(order_col).alias(order_col), F.bool_or("is_asked").alias(
        "is_asked"
    )
    merged_df = (
        union_all([requests_df, calls_df])
        .groupBy(key)
        .agg(*request_aggs, *_latest_body_aggregates(endpoints))
    )
    return _parse(merged_df.filter("is_asked").drop("is_asked"), endpoints)
