"""Exact near-duplicate detection for embeddings using dual-tree traversal of cover trees.

Identical vectors are counted and deduplicated. The distinct vectors are sorted by orthant and split
into fixed-size blocks, so a heavily skewed label just produces more blocks. One cover tree is built
per block. Spark prunes pairs of roots by their covering radii, and tasks traverse the remaining pairs.
Tasks return link counts and one edge per linked vector rather than every matching pair.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from materia.llm.arrays import min_connected_ids
from materia.llm.cover_tree import (
    ROUNDING_TOLERANCE,
    CoverTree,
    chord_distance,
    find_links,
)
from materia.operators.combine import lookup_join
from materia.operators.graph import connected_components
from materia.operators.ordering import with_global_row_number
from materia.workspace import stash, get_parallelism

_ORTHANT_BITS = 62
_TREES_SCHEMA = (
    "space string, block bigint, centre array<double>, radius double, tree binary"
)


def _is_valid_vector(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return is_finite & F.exists(vector, lambda value: value != 0)


def _orthant_code(vector: Column) -> Column:
    sign_bits = F.transform(
        F.slice(vector, 1, _ORTHANT_BITS), lambda value: (value > 0).cast("long")
    )
    return F.aggregate(sign_bits, F.lit(0).cast("long"), lambda acc, bit: 2 * acc + bit)


def _build_tree(block: pa.Table) -> pa.Table:
    block = block.sort_by("point")
    vectors = (
        block["vector"].combine_chunks().flatten().to_numpy().reshape(len(block), -1)
    )
    tree = CoverTree.build(
        block["point"].to_numpy(), block["copies"].to_numpy(), vectors
    )
    return pa.table(
        {
            "space": block["space"][:1],
            "block": block["block"][:1],
            "centre": [tree.vectors[0] / tree.norms[0]],
            "radius": tree.radius[:1],
            "tree": [tree.to_bytes()],
        }
    )


def _candidate_tree_pairs(trees: DataFrame, threshold: float) -> DataFrame:
    """Return the unordered pairs of trees in the same space whose root bounds allow a link."""
    roots = trees.drop("tree")
    last_blocks = roots.groupBy("space").agg(F.max("block").alias("last"))
    pairs = lookup_join(roots, last_blocks, "space").withColumn(
        "other", F.explode(F.sequence("block", "last"))
    )
    other_roots = roots.toDF("space", "other", "other_centre", "other_radius")
    products = F.zip_with("centre", "other_centre", lambda a, b: a * b)
    cosine = F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)
    min_dist = (
        F.sqrt(F.greatest(2 - 2 * cosine, F.lit(0.0)))
        - F.col("radius")
        - F.col("other_radius")
    )
    candidates = pairs.join(other_roots, ["space", "other"]).filter(
        min_dist <= float(chord_distance(threshold)) + ROUNDING_TOLERANCE
    )
    serialised_trees = trees.select("space", "block", "tree")
    return (
        candidates.select("space", "block", "other")
        .join(serialised_trees, ["space", "block"])
        .join(serialised_trees.toDF("space", "other", "other_tree"), ["space", "other"])
    )


def _traverse_tree_pairs(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_idx in range(len(batch)):
            (pair,) = batch.slice(row_idx, 1).to_pylist()
            left, right = map(CoverTree.from_bytes, (pair["tree"], pair["other_tree"]))
            links = find_links(left, right, threshold)
            if pair["block"] == pair["other"]:
                links = np.triu(links, 1)
            link_counts = np.concatenate(
                [
                    np.einsum("ij,j", links, right.weights),
                    np.einsum("ij,i", links, left.weights),
                ]
            )
            edges = {
                "a": np.concatenate([left.ids, right.ids]),
                "b": np.concatenate(min_connected_ids(links, left.ids, right.ids)),
                "n_links": link_counts,
            }
            yield pa.record_batch(edges).filter(link_counts > 0)


def find_near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.98, block_size: int = 4096
) -> DataFrame:
    """Link rows with the same `label` whose `embedding` cosine similarity is at least `threshold`.

    Returns one row per input row: `vec_id`, `n_links` (the number of other rows linked directly),
    `component_id` (the minimum id in the connected component) and `kept` (whether it equals `vec_id`).

    A row has no links if its id, label or vector is null, or if the vector is empty, all zeros, or
    has a null or non-finite element. Vectors of different lengths are never linked. Duplicate rows
    count as separate vectors and are linked to each other. Other columns are ignored.

    Each task holds two blocks of `block_size` vectors. The cost per label is quadratic in the worst
    case, when its vectors are spread evenly over many dimensions and no pairs can be pruned.
    """
    vector = F.col("embedding").cast("array<double>")
    space = F.to_json(F.struct("label", F.array_size(vector).alias("length")))
    is_valid = F.isnotnull("vec_id") & F.isnotnull("label") & _is_valid_vector(vector)
    keyed_vectors = embeddings.select(
        F.col("vec_id").cast("bigint"),
        F.when(is_valid, F.unhex(F.md5(F.concat(space, F.to_json(vector))))).alias(
            "key"
        ),
        space.alias("space"),
        vector.alias("vector"),
    )
    distinct_vectors = (
        keyed_vectors.filter(F.isnotnull("key"))
        .groupBy("key", "space", "vector")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    )
    points = with_global_row_number(
        distinct_vectors.withColumn("orthant", _orthant_code(F.col("vector"))),
        ["space", "orthant", "key"],
        "point",
    )
    blocks = points.selectExpr(
        "space", f"point div {block_size} AS block", "point", "copies", "vector"
    )
    blocks = blocks.repartition(
        get_parallelism(embeddings.sparkSession), "space", "block"
    )
    trees = stash(
        blocks.groupBy("space", "block").applyInArrow(_build_tree, _TREES_SCHEMA),
        "cover-trees",
    )
    links = _candidate_tree_pairs(trees, threshold).mapInArrow(
        partial(_traverse_tree_pairs, threshold=threshold),
        "a bigint, b bigint, n_links bigint",
    )
    links = stash(
        links.groupBy("a", "b").agg(F.sum("n_links").alias("n_links")), "vector-links"
    )

    degrees = links.groupBy(F.col("a").alias("point")).agg(
        F.sum("n_links").alias("n_links")
    )
    points = (
        points.select("point", "key", "first_id", "copies")
        .join(degrees, "point", "left")
        .join(connected_components(links).toDF("point", "group"), "point", "left")
        .withColumn("group", F.coalesce("group", "point"))
    )
    components = points.groupBy("group").agg(F.min("first_id").alias("component_id"))
    component_id = F.coalesce("component_id", "vec_id")
    return lookup_join(
        keyed_vectors.select("vec_id", "key"),
        lookup_join(points, components, "group"),
        "key",
    ).select(
        "vec_id",
        (F.zeroifnull("n_links") + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
