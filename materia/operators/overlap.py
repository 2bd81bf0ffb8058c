"""For each row, count the rows in its group that share a tag, without a row-level self-join."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from materia.operators.combine import lookup_join
from materia.workspace import checkpoint


def _sums(columns: Sequence[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]


def _tag_totals(
    df: DataFrame, group_cols: Sequence[str], tags_col: str, flag_cols: Sequence[str]
) -> DataFrame:
    """Count single-tag rows (`singles`) and multi-tag rows (`holders`) per group and `tag`.

    Each flag in `flag_cols` is counted over all rows, and over single-tag rows as `single_<name>`.
    """
    exploded = df.withColumn("is_single", F.array_size(tags_col) == 1).withColumn(
        "tag", F.explode(tags_col)
    )
    is_single = F.col("is_single")
    return exploded.groupBy(*group_cols, "tag").agg(
        F.count_if(is_single).alias("singles"),
        F.count_if(~is_single).alias("holders"),
        *[F.count_if(name).alias(name) for name in flag_cols],
        *[
            F.count_if(is_single & F.col(name)).alias(f"single_{name}")
            for name in flag_cols
        ],
    )


def _with_shared_tags(
    tag_sets: DataFrame,
    tag_totals: DataFrame,
    group_cols: Sequence[str],
    tags_col: str,
    count_cols: Sequence[str],
) -> DataFrame:
    """Add `shared`: the tags that also occur in another set in the group, most frequent first.

    Also adds `single_<name>`, summed over all tags in the set.
    """
    exploded = tag_sets.withColumn("tag", F.explode(tags_col))
    multi_tag_totals = tag_totals.filter(F.col("holders") > 0).drop(*count_cols)
    tag_frequency = F.when(
        F.col("holders") > F.col("copies"), F.struct("holders", "tag")
    )
    shared_tags = F.sort_array(F.collect_list(tag_frequency), asc=False)["tag"]
    return (
        lookup_join(exploded, multi_tag_totals, [*group_cols, "tag"])
        .groupBy(*tag_sets.columns)
        .agg(
            shared_tags.alias("shared"),
            *_sums([f"single_{name}" for name in count_cols]),
        )
    )


def _explode_tag_prefixes(tag_sets: DataFrame) -> DataFrame:
    """Return one row per set and shared `tag`, with the preceding tags in `before`."""
    exploded = tag_sets.select("*", F.posexplode("shared").alias("place", "tag"))
    return exploded.withColumn("before", F.slice("shared", 1, F.col("place"))).drop(
        "shared", "place"
    )


def _overlap_terms(
    tag_sets: DataFrame,
    group_cols: Sequence[str],
    tags_col: str,
    count_cols: Sequence[str],
) -> DataFrame:
    """For each set, return partial counts that sum to the totals of all overlapping `tag_sets`.

    Each pair of sets is counted once, at its most frequent shared tag, where the two prefixes are
    disjoint. Sets with the same prefix can therefore be pre-aggregated into one row before the
    self-join, which avoids skew on a group's most frequent tags. Tags unique to one set are not
    joined.
    """
    tag_sets = tag_sets.select(*group_cols, tags_col, *count_cols, "shared")
    sum_exprs = _sums(count_cols)
    prefix_key = [*group_cols, "tag", "before"]
    totals = _explode_tag_prefixes(tag_sets).groupBy(*prefix_key).agg(*sum_exprs)
    prefix_pairs = totals.drop(*count_cols).join(
        totals.withColumnRenamed("before", "other"), [*group_cols, "tag"]
    )
    overlap_counts = (
        prefix_pairs.filter(~F.arrays_overlap("before", "other"))
        .groupBy(*prefix_key)
        .agg(*sum_exprs)
    )
    partial_counts = lookup_join(
        _explode_tag_prefixes(tag_sets).drop(*count_cols), overlap_counts, prefix_key
    ).drop("tag", "before")
    disjoint_sets = tag_sets.filter(F.array_size("shared") == 0).drop("shared")
    return partial_counts.unionByName(disjoint_sets)


def count_overlapping(
    df: DataFrame,
    group_cols: Sequence[str],
    tags_col: str,
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Add one column per entry in `conditions`, counting the overlapping rows that satisfy it.

    A row overlaps itself. `group_cols` must be non-null, and `tags_col` must be a sorted, non-empty
    array without duplicates.

    A single-tag row cannot match another row twice, so per-tag totals give its exact overlap
    counts. Only multi-tag sets are compared with each other.
    """
    count_cols = list(conditions)
    flagged = df.select(
        *group_cols, tags_col, *[conditions[name].alias(name) for name in count_cols]
    )
    tag_totals = checkpoint(_tag_totals(flagged, group_cols, tags_col, count_cols))
    single_tag_counts = tag_totals.filter(F.col("singles") > 0).select(
        *group_cols, F.array("tag").alias(tags_col), *count_cols
    )

    tag_sets = (
        flagged.filter(F.array_size(tags_col) > 1)
        .groupBy(*group_cols, tags_col)
        .agg(
            F.count("*").alias("copies"),
            *[F.count_if(name).alias(name) for name in count_cols],
        )
    )
    tag_sets = checkpoint(
        _with_shared_tags(tag_sets, tag_totals, group_cols, tags_col, count_cols)
    )
    single_tag_overlaps = tag_sets.select(
        *group_cols,
        tags_col,
        *[F.col(f"single_{name}").alias(name) for name in count_cols],
    )
    partial_counts = _overlap_terms(
        tag_sets, group_cols, tags_col, count_cols
    ).unionByName(single_tag_overlaps)
    multi_tag_counts = partial_counts.groupBy(*group_cols, tags_col).agg(
        *_sums(count_cols)
    )
    return lookup_join(
        df, single_tag_counts.unionByName(multi_tag_counts), [*group_cols, tags_col]
    )
