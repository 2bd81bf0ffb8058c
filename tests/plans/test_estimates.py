"""Test that approximate aggregates are within tolerance and models beat baselines on held-out rows."""

import math
from bisect import bisect_left, bisect_right
from statistics import mean, median

import pytest

from materia.plans.markets import models, queries, sql
from materia.plans.quality.queries import approx_column_cardinality
from materia.plans.quality.sql import EXACT_COLUMN_CARDINALITY
from materia.sources.tables import read_table
from tests.support.data import assert_rows_equal, collect_tuples


def assert_estimates(estimated, exact, exact_columns: int) -> None:
    actual = sorted(collect_tuples(estimated))
    expected = sorted(collect_tuples(exact))
    assert [row[:exact_columns] for row in actual] == [
        row[:exact_columns] for row in expected
    ]
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row[exact_columns:] == pytest.approx(
            expected_row[exact_columns:], rel=0.05, abs=2
        )


def test_column_cardinality(spark, data):
    exact = data.query(EXACT_COLUMN_CARDINALITY)
    assert_estimates(
        approx_column_cardinality(spark, data.path), exact, exact_columns=3
    )


def test_patent_counts(spark, data):
    exact = data.query(sql.EXACT_PATENT_COUNTS)
    assert_estimates(
        queries.approx_patent_counts(spark, data.path), exact, exact_columns=2
    )


def test_patent_life_quantiles(spark, data):
    groups = {
        row[:2]: row[2] for row in collect_tuples(data.query(sql.SORTED_PATENT_LIVES))
    }
    actual = collect_tuples(queries.approx_patent_life_quantiles(spark, data.path))
    assert_rows_equal(
        [row[:3] for row in actual],
        [(*key, len(durations)) for key, durations in groups.items()],
    )
    for release, kind, count, *estimates in actual:
        durations, tolerance = groups[release, kind], 0.01 * count + 1
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            min_rank = bisect_left(durations, estimate) + 1
            max_rank = bisect_right(durations, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def read_quality_metrics(spark, output_dir) -> dict[str, float]:
    assert (output_dir / "model" / "metadata").is_dir()
    return dict(collect_tuples(spark.read.parquet(str(output_dir / "quality"))))


def test_discontinuation_risk(spark, sample, tmp_path):
    products_df = read_table(spark, sample.path, "drug_products")
    scored = collect_tuples(
        models.score_discontinuation_risk(products_df, str(tmp_path))
    )
    assert_rows_equal(
        [row[:3] for row in scored], collect_tuples(sample.query(sql.HELD_OUT_PRODUCTS))
    )

    negative_scores = sorted(risk for *_, label, risk in scored if not label)
    ranks = [
        bisect_left(negative_scores, risk) + bisect_right(negative_scores, risk)
        for *_, label, risk in scored
        if label
    ]
    auc = mean(ranks) / 2 / len(negative_scores)
    log_loss = mean(
        -math.log(risk if label else 1 - risk) for *_, label, risk in scored
    )
    metrics = read_quality_metrics(spark, tmp_path)
    assert auc >= 0.65 and log_loss < metrics["baseline_log_loss"]
    assert (metrics["area_under_roc"], metrics["log_loss"]) == pytest.approx(
        (auc, log_loss), abs=1e-3
    )


def test_generic_entry_forecast(spark, sample, tmp_path):
    markets_df = queries.generic_competition(spark, sample.path)
    scored = collect_tuples(models.forecast_generic_entry(markets_df, str(tmp_path)))
    assert_rows_equal(
        [row[:4] for row in scored], collect_tuples(sample.query(sql.HELD_OUT_MARKETS))
    )
    assert all(math.isfinite(row[4]) for row in scored)

    lags = [
        (row[0], row[-1])
        for row in collect_tuples(sample.query(sql.MARKETS))
        if row[-1] is not None
    ]
    baseline_lag = median(
        lag for ingredient, lag in lags if not "A" <= ingredient[0] <= "F"
    )
    test_rows = [row[3:] for row in scored if row[2] == "test"]
    mae = mean(abs(lag - predicted) for lag, predicted in test_rows)
    assert mae <= 0.8 * mean(abs(lag - baseline_lag) for lag, _ in test_rows)
    assert read_quality_metrics(spark, tmp_path)[
        "mean_absolute_error"
    ] == pytest.approx(mae)
