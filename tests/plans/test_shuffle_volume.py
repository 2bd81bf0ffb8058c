"""Tests that jobs stay within their shuffle row and byte limits. All products are synthetic."""

from collections.abc import Iterator

import pytest

from materia.plans.markets.queries import generic_competition, therapeutic_substitutes
from materia.plans.quality.queries import duplicate_key_report
from materia.sources.tables import RAW_PRODUCT_COLUMNS
from tests.support.data import settings

ROW_COUNT = 500
LONG_TEXT = "x" * 1000


def _iter_exchanges(node) -> Iterator:
    name = node.nodeName()
    if name == "Exchange":
        yield node
    elif name == "AdaptiveSparkPlan":
        yield from _iter_exchanges(node.executedPlan())
    elif name.endswith("QueryStage"):
        yield from _iter_exchanges(node.plan())
    for index in range(node.children().size()):
        yield from _iter_exchanges(node.children().apply(index))


@pytest.fixture
def shuffled(spark, sample, tmp_path, monkeypatch):
    """Return a function that measures shuffled rows and uncompressed bytes per product row.

    The metrics cover the query's final plan and all of its checkpointed DataFrames.
    """
    checkpointed_dfs = []
    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint

    def record_checkpoint(df):
        checkpointed_dfs.append(df)
        return checkpoint(df)

    def measure_shuffle(query, products: list[dict]) -> list[float]:
        result_df = query(spark, sample.derive(tmp_path, drug_products=products).path)
        result_df.collect()
        plans = [
            df._jdf.queryExecution().executedPlan()
            for df in (*checkpointed_dfs, result_df)
        ]
        metrics = [
            exchange.metrics() for plan in plans for exchange in _iter_exchanges(plan)
        ]
        return [
            sum(metric.apply(name).value() for metric in metrics) / len(products)
            for name in ("shuffleRecordsWritten", "dataSize")
        ]

    monkeypatch.setattr(df_class, "checkpoint", record_checkpoint)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield measure_shuffle


def _make_products(**overrides: str) -> list[dict]:
    """Build products that default to marketed generics, each with a unique application and market."""
    defaults = dict.fromkeys(RAW_PRODUCT_COLUMNS, "x") | dict(
        appl_type="A", marketing_type="RX"
    )
    return [
        defaults | dict(appl_no=str(n), ingredient=str(n)) | overrides
        for n in range(ROW_COUNT)
    ]


def test_duplicate_key_report_shuffles_one_variant_string_and_one_release_per_row(
    shuffled,
):
    shuffle_rows, shuffle_bytes = shuffled(duplicate_key_report, _make_products())
    assert 0 < shuffle_rows <= 4
    assert shuffle_bytes < 400


def test_single_code_products_skip_code_set_comparison(shuffled):
    shuffle_rows, _ = shuffled(therapeutic_substitutes, _make_products(te_code="AB"))
    assert 0 < shuffle_rows <= 4


@pytest.mark.parametrize("marketing_type, te_code", [("DISCN", "AB"), ("RX", "BX")])
def test_non_substitute_product_values_are_not_shuffled(
    shuffled, marketing_type, te_code
):
    products = _make_products(
        marketing_type=marketing_type, te_code=te_code, strength=LONG_TEXT
    )
    _, shuffle_bytes = shuffled(therapeutic_substitutes, products)
    assert 0 < shuffle_bytes < len(LONG_TEXT)


@pytest.mark.parametrize("marketing_type, most_rows", [("RX", 4), ("DISCN", 3)])
def test_products_are_shuffled_only_for_applicable_roles(
    shuffled, marketing_type, most_rows
):
    shuffle_rows, _ = shuffled(
        generic_competition, _make_products(marketing_type=marketing_type)
    )
    assert 0 < shuffle_rows <= most_rows


@pytest.mark.parametrize("appl_type, marketing_type", [("N", "RX"), ("A", "DISCN")])
def test_only_applicants_of_marketed_generics_are_shuffled(
    shuffled, appl_type, marketing_type
):
    products = _make_products(
        appl_type=appl_type, marketing_type=marketing_type, applicant=LONG_TEXT
    )
    _, shuffle_bytes = shuffled(generic_competition, products)
    assert 0 < shuffle_bytes < len(LONG_TEXT)
