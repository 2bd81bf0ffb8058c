"""Tests for HTTP fetching with stub transports. All URLs are dummy values."""

from datetime import date
from urllib.parse import quote

import pytest

from materia.plans.concepts import expansion, sql
from materia.plans.concepts.fetch import (
    ENDPOINT_PATHS,
    fetch_responses,
    find_unanswered_requests,
)
from materia.plans.downloads.fetch import build_candidate_urls, download_latest
from materia.sources.folders import read_landing_folder
from materia.sources.http import Fetcher, http_get
from materia.sources.tables import read_table, create_summary_df
from tests.support.data import assert_rows_equal, assert_table_equal


def test_only_transient_failures_are_retried(spark):
    statuses = {
        "recovers": [429, None, 200],
        "refuses": [404, 200],
        "stays down": [503] * 9,
    }

    def transport(url, timeout):
        return statuses[url].pop(0), b"body"

    fetcher = Fetcher(connections=2, attempts=4, backoff=0, transport=transport)
    responses_df = fetcher.fetch(create_summary_df(spark, zip(statuses), "url string"))
    expected = [
        (url, attempt + 1, statuses[url][attempt])
        for url, attempts in {"recovers": 3, "refuses": 1, "stays down": 4}.items()
        for attempt in range(attempts)
    ]
    assert_rows_equal(responses_df.select("url", "attempt", "http_status"), expected)


def test_http_get_rejects_file_urls():
    with pytest.raises(ValueError, match="not an HTTP address"):
        http_get("file:///anything", 1)


def test_fetched_and_landed_responses_produce_same_name_expansion(
    spark, awkward, tmp_path
):
    base_url = "https://concepts.invalid/api"
    bodies_by_url = {
        base_url + ENDPOINT_PATHS[row["endpoint"]] % quote(row["request"]): row["body"]
        or ""
        for row in sorted(
            awkward.rows("service_responses"), key=lambda row: row["response_id"]
        )
        if row["http_status"] == 200
    }

    def transport(url, timeout):
        return (
            (200, bodies_by_url[url].encode()) if url in bodies_by_url else (404, None)
        )

    names_df = read_table(spark, awkward.path, "lookup_names")
    log_df = fetch_responses(
        names_df, base_url, str(tmp_path / "log"), Fetcher(2, transport=transport)
    )

    expanded_df = expansion.expand_names(
        names_df, expansion.build_product_lists(names_df, log_df)
    )
    assert_table_equal(expanded_df, awkward.query(sql.NAME_EXPANSION))
    pending_df = find_unanswered_requests(names_df, log_df).filter("worth_asking")
    assert pending_df.filter("reason <> 'broken_answer'").isEmpty()
    responses = log_df.collect()
    assert len({(row.endpoint, row.request) for row in responses}) == len(responses)
    assert len({row.response_id for row in responses}) == len(responses)


def test_downloads_latest_valid_file(spark, tmp_path):
    bodies_by_url = {
        "https://files.invalid/2026/january.csv": b"<html>" * 200,
        "https://files.invalid/2026/01/data.zip": b"too small",
        "https://files.invalid/2025/12/data.zip": b"PK\x03\x04" * 200,
        "https://files.invalid/2025/november.csv": b"a,b\n" * 200,
    }

    def transport(url, timeout):
        assert "november" not in url, "asked after a good download"
        return 200 if url in bodies_by_url else 404, bodies_by_url.get(url)

    fetcher = Fetcher(2, transport=transport)
    templates = [
        f"https://files.invalid/{{year}}/{suffix}"
        for suffix in ("{month_name}.csv", "{month}/data.zip")
    ]
    candidates_df = build_candidate_urls(spark, templates, date(2026, 1, 31))
    download_latest(candidates_df, str(tmp_path), "biologics", fetcher)

    bodies_by_url["https://files.invalid/2025/12/data.zip"] = (
        b"PK\x03\x04 not fetched again" * 200
    )
    download_latest(
        candidates_df.filter("month < '2026-01-01'"),
        str(tmp_path),
        "biologics",
        fetcher,
    )

    files_df = read_landing_folder(spark, str(tmp_path)).select(
        "file_name", "release_date"
    )
    assert_rows_equal(files_df, [("data.zip", date(2025, 12, 1))])
    assert candidates_df.count() == 16
    landed = {
        path.name: path.read_bytes() for path in (tmp_path / "biologics").iterdir()
    }
    assert landed == {"2025-12_data.zip": b"PK\x03\x04" * 200}
