"""Test that operators that avoid a cross join match brute-force pairwise comparison."""

from random import Random

import duckdb
from pyspark.sql import functions as F

from materia.operators.overlap import count_overlapping
from materia.operators.similarity import find_candidate_pairs, levenshtein_join
from materia.sources.tables import create_summary_df
from tests.support.data import assert_rows_equal


def test_levenshtein_join_matches_cross_join_with_long_common_prefixes(spark):
    rng = Random(7)

    def generate_strings() -> list[str]:
        prefixes = [
            "",
            "international",
            "internatonal",
            "the international drug company of ",
        ]
        suffixes = [
            "".join(rng.choices("abé ", k=rng.randint(0, 7))) for _ in range(70)
        ]
        return sorted({prefix + suffix for prefix in prefixes for suffix in suffixes})

    left = generate_strings()
    right = generate_strings()
    expected = duckdb.execute(
        "SELECT l, r, levenshtein(replace(l, 'é', 'e'), replace(r, 'é', 'e')) AS distance "
        "FROM unnest(?) AS lefts(l) JOIN unnest(?) AS rights(r) ON true WHERE distance <= 2",
        [left, right],
    ).fetchall()
    input_dfs = [
        create_summary_df(spark, zip(side), "text string") for side in (left, right)
    ]
    assert_rows_equal(levenshtein_join(*input_dfs, max_distance=2), expected)


def test_overlap_counts_with_small_and_large_tag_sets(spark):
    rng = Random(9)
    sizes = [1, 1, 2, 3, 6, 7, 40]
    rows = [
        (number, rng.choice("ab"), sorted(rng.sample(range(60), rng.choice(sizes))))
        for number in range(200)
    ]
    counts_df = count_overlapping(
        create_summary_df(spark, rows, "number int, market string, tags array<int>"),
        ["market"],
        "tags",
        {"everyone": F.lit(True), "early": F.col("number") < 50},
    )

    expected = []
    for number, market, tags in rows:
        matching_ids = [
            row[0] for row in rows if row[1] == market and set(tags) & set(row[2])
        ]
        expected.append(
            (number, len(matching_ids), sum(row_id < 50 for row_id in matching_ids))
        )
    assert_rows_equal(counts_df.select("number", "everyone", "early"), expected)


def test_long_common_prefix_yields_few_candidate_pairs(spark):
    names_df = spark.range(1000).select(
        F.concat(F.lit("international" * 10), F.md5(F.hex("id")))
    )
    assert find_candidate_pairs(names_df, names_df, 2).count() < 5000


def test_overlap_count_avoids_pairwise_join_with_six_shared_tags_and_one_unique(spark):
    # A pairwise join of these tag sets would produce 15 billion rows.
    df = spark.range(50_000).selectExpr(
        "1 AS market", "array(-6, -5, -4, -3, -2, -1, id) AS tags"
    )
    counts_df = count_overlapping(df, ["market"], "tags", {"everyone": F.lit(True)})
    assert_rows_equal(counts_df.groupBy("everyone").count(), [(50_000, 50_000)])
