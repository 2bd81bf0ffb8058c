"""Connected components and shortest distances, checkpointing each iteration to shared storage."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from materia.operators.combine import lookup_join, union_all
from materia.workspace import checkpoint, stash, materialize_with_count


def _relabel(df: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their labels, leaving unlabelled nodes unchanged."""
    joined_df = lookup_join(df, labels_df.toDF(column, "_new"), column)
    return joined_df.withColumn(column, F.coalesce("_new", column)).select(*df.columns)


def _canonicalise_edges(edges_df: DataFrame) -> DataFrame:
    ordered_df = edges_df.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered_df.filter(F.col("a") != F.col("b")).distinct()


def _elect_labels(edges_df: DataFrame, seed: int) -> DataFrame:
    """Label each node with the lowest-ranked node among itself and its neighbours.

    Seed 0 ranks by node id; any other seed gives a pseudo-random ranking by hash.
    """
    edges_by_node = edges_df.select(
        F.explode(F.array("a", "b")).alias("node"), "a", "b"
    ).groupBy("node")
    if seed == 0:
        return edges_by_node.agg(F.min("a").alias("label"))
    rank_a = F.xxhash64(F.lit(seed), "a")
    rank_b = F.xxhash64(F.lit(seed), "b")
    candidate_label = F.when(rank_a <= rank_b, F.col("a")).otherwise(F.col("b"))
    return edges_by_node.agg(
        F.min_by(candidate_label, F.least(rank_a, rank_b)).alias("label")
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each `node` with the minimum node id in its connected component as `label`.

    `edges_df` has columns `a` and `b`. Nodes with only self-loops are omitted.

    Runs randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020) until no edges remain. Each iteration merges nodes into a neighbour. A new
    random ordering shrinks the graph by a constant factor, even on a long chain, so the iteration
    count is logarithmic and the total work is linear. Each ordering is used for two iterations,
    which fully contracts any star graph.
    """
    contractions = []
    edges_df, edge_count = materialize_with_count(
        _canonicalise_edges(edges_df), "edges"
    )
    while edge_count:
        step_labels_df = stash(
            _elect_labels(edges_df, len(contractions) // 2), "labels"
        )
        contractions.append(step_labels_df)
        contracted_df = _relabel(
            _relabel(edges_df, "a", step_labels_df), "b", step_labels_df
        )
        edges_df, edge_count = materialize_with_count(
            _canonicalise_edges(contracted_df), "edges"
        )
    if not contractions:
        return edges_df.toDF("node", "label")

    labels_df = contractions[-1]
    for step_labels_df in reversed(contractions[:-1]):
        labels_df = _relabel(step_labels_df, "label", labels_df)
    min_nodes_df = labels_df.groupBy("label").agg(F.min("node"))
    return stash(_relabel(labels_df, "label", min_nodes_df), "components")


def group_by_shared_links(
    pairs_df: DataFrame, member_col: str, link_col: str
) -> DataFrame:
    """Group members that are transitively connected by shared links.

    Returns `member_col`, a `group` label and a `links` count. Each link is attributed to exactly
    one representative member, so summing `links` gives a group's distinct link count. Connecting
    members to the representative instead of each other avoids a pairwise explosion on common links.
    """
    pairs_df = (
        pairs_df.select(F.col(member_col).alias("a"), link_col).dropna().distinct()
    )
    representatives_df = pairs_df.groupBy(link_col).agg(F.min("a").alias("b"))
    edges_df = checkpoint(
        lookup_join(pairs_df, representatives_df, link_col).groupBy("a", "b").count()
    )
    link_count = F.sum(F.when(F.col("a") == F.col("b"), F.col("count")).otherwise(0))
    members_df = edges_df.groupBy(F.col("a").alias(member_col)).agg(
        link_count.alias("links")
    )
    labels_df = connected_components(edges_df).toDF(member_col, "group")
    grouped_df = members_df.join(labels_df, member_col, "left").withColumn(
        "group", F.coalesce("group", member_col)
    )
    return checkpoint(grouped_df)


def find_nearest_origins(sources_df: DataFrame, adjacency_df: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search from `sources_df` over `adjacency_df`.

    `sources_df` has columns `node` and `origin`; `adjacency_df` has `node` and `targets`. Returns
    every reachable `node`, its minimum `hops` from any source, and the smallest `origin` among the
    sources at that distance. Each iteration materialises only the newly visited nodes.
    """
    adjacency_df = stash(adjacency_df, "links")
    levels = []
    candidates_df = sources_df
    for distance in itertools.count():
        nearest_df = candidates_df.groupBy("node").agg(
            F.lit(distance).alias("hops"), F.min("origin").alias("origin")
        )
        if levels:
            nearest_df = nearest_df.join(union_all(levels), "node", "left_anti")
        frontier_df, frontier_size = materialize_with_count(nearest_df, "frontier")
        levels.append(frontier_df)
        if not frontier_size:
            return union_all(levels)
        candidates_df = adjacency_df.join(frontier_df, "node").select(
            F.explode("targets").alias("node"), "origin"
        )
