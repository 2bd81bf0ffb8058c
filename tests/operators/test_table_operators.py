from decimal import Decimal

from pyspark.sql import functions as F

from materia.operators import column_types
from materia.operators.cells import conform_columns, parse_dates
from materia.operators.combine import lookup_join
from materia.operators.ordering import (
    first_non_null,
    top_n_per_key,
    with_global_row_number,
)
from materia.sources.tables import create_summary_df
from tests.support.data import assert_rows_equal, evaluate, get_executed_plan, settings


def test_top_n_and_first_non_null_ignore_physical_row_order(spark):
    rows = [
        ("a", 3, "third"),
        ("a", 1, None),
        ("a", 2, "second"),
        (None, 5, "x"),
        (None, 4, "y"),
    ]
    df = create_summary_df(
        spark, rows, "key string, place int, value string"
    ).repartition(3)
    assert_rows_equal(top_n_per_key(df, ["key"], ["place"]), [rows[1], rows[4]])
    first_values_df = df.groupBy("key").agg(first_non_null("value", "place"))
    assert_rows_equal(first_values_df, [("a", "second"), (None, "y")])


def test_rows_are_numbered_across_partitions(spark):
    df = spark.range(1000).withColumn("size", F.col("id") % 3)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = with_global_row_number(df, [F.desc("size"), "id"], "position")
    assert numbered_df.rdd.getNumPartitions() > 1
    expected = enumerate(sorted(range(1000), key=lambda n: (-(n % 3), n)), start=1)
    assert_rows_equal(numbered_df.select("position", "id"), expected)


def test_lookup_join_splits_skewed_partition_when_joining_an_aggregate(spark):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, id, 0) AS key"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" in get_executed_plan(
            lookup_join(df, df.groupBy("key").count(), "key")
        )


def test_filter_on_parsed_date_does_not_repeat_parsing(spark):
    parsed_df = parse_dates(
        spark.range(3).selectExpr("string(20200101 + id) AS day"), "day"
    )
    assert get_executed_plan(parsed_df.filter("day IS NOT NULL")).count("yyyyMMdd") == 1


def test_conform_columns_adds_drops_and_reorders(spark):
    assert_rows_equal(
        conform_columns(create_summary_df(spark, [(1, 2)], "a int, b int"), ["c", "a"]),
        [(None, 1)],
    )


def test_integers_must_fit_64_bits(spark):
    raw_values = ["+007", "-12.00", str(2**63 - 1), str(2**63), "1.5", "1e3"]
    converted = evaluate(spark, column_types.Integer().convert, raw_values)
    assert converted == [7, -12, 2**63 - 1, None, None, None]


def test_decimals_round_half_away_from_zero(spark):
    raw_values = [
        "-0.00005",
        "0." + "4" * 60,
        "0" * 50 + "1",
        "99999999999999.99995",
        "1e2",
        "1,5",
    ]
    converted = evaluate(spark, column_types.Decimal(18, 4).convert, raw_values)
    assert converted == [Decimal("-0.0001"), Decimal("0.4444"), 1, None, None, None]


def test_numeric_type_converts_numbers_of_any_length(spark):
    convert = column_types.INFERRED_TYPES["NUMERIC"].convert
    raw_values = ["+007.50", "1" * 60 + ".5", "9" * 400]
    assert evaluate(spark, convert, raw_values) == list(map(float, raw_values))
