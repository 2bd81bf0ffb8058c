"""Near-duplicate document detection using one-permutation MinHash, LSH banding and star graphs.

1. Documents with identical shingle sets are collapsed to one representative.
2. Each member of an LSH bucket gets one candidate edge, to the bucket's minimum id. The edges around
   one centre form a star graph, so a bucket of n documents costs O(n) comparisons, not O(n^2).
3. Candidate edges are verified on the full shingle sets, then grouped into connected components.
4. Two members may be similar even if neither is similar to the centre. If a star still spans several
   components, the members outside its largest component are compared exactly with all its members,
   in tiles of bounded size.

Bucket sizes are not capped: any two similar documents that share a bucket end up in one component.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from materia.llm import sketches
from materia.llm.arrays import Lists, min_connected_ids, hash_integers, batch_slices
from materia.llm.words import BATCH_BYTES, binary_array, text_batches, text_key
from materia.operators.combine import lookup_join
from materia.operators.graph import connected_components
from materia.operators.ordering import top_n_per_key
from materia.workspace import stash, get_parallelism

# Target number of shingles per tile side, and the minimum weight of a document when sizing tiles.
TILE_SHINGLES = 1 << 19
_MIN_SHINGLES = 512

_SKETCHES_SCHEMA = (
    "doc_id bigint, n_shingles bigint, set_key binary, buckets array<bigint>"
)
_EDGES_SCHEMA = "a bigint, b bigint"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents whose word shingle sets reach a Jaccard `threshold`.

    `max_miss` bounds the false negative rate: the probability that a pair exactly at the threshold
    collides in none of the `bands`.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 40
    max_miss: float = 1e-5

    @property
    def bins(self) -> int:
        return self.bands * sketches.rows_per_band(
            self.threshold, self.bands, self.max_miss
        )

    def sets(self, texts: pa.Array) -> Lists:
        return sketches.shingle_sets(texts, self.shingle_words)

    def holds(self, shared: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        """Return whether each pair of sets meets the Jaccard threshold, using integer arithmetic.

        `shared` is the intersection size and `total_size` is the sum of the two set sizes.
        """
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return (shared > 0) & (
            shared * ratio.denominator >= (total_size - shared) * ratio.numerator
        )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each document's shingle count, 128-bit shingle set hash and LSH bucket keys."""
    for batch in text_batches(batches):
        shingle_sets = similarity.sets(batch["text"])
        set_hashes = np.column_stack(
            [
                shingle_sets.sums(),
                Lists(hash_integers(shingle_sets.values), shingle_sets.offsets).sums(),
            ]
        )
        buckets = sketches.band_keys(
            sketches.minhash_signatures(shingle_sets, similarity.bins), similarity.bands
        )
        row_offsets = np.arange(len(batch) + 1)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": shingle_sets.sizes,
                "set_key": binary_array(set_hashes, 16 * row_offsets).cast(pa.binary()),
                "buckets": Lists(
                    buckets.ravel(), similarity.bands * row_offsets
                ).to_arrow(),
            }
        )


def _verify_edges(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the candidate edges (`a`, `b`) whose texts meet the similarity threshold."""
    for batch in batches:
        pair_bytes = pc.add(
            pc.binary_length(batch["a_text"]), pc.binary_length(batch["b_text"])
        )
        for row_slice in batch_slices(pair_bytes.to_numpy(), BATCH_BYTES):
            a = similarity.sets(batch["a_text"][row_slice])
            b = similarity.sets(batch["b_text"][row_slice])
            is_similar = similarity.holds(
                sketches.pairwise_overlaps(a, b), a.sizes + b.sizes
            )
            yield batch.select(["a", "b"])[row_slice].filter(is_similar)


def _link_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Compare a tile's two blocks and return edges linking the components of similar documents."""
    left, right = [
        tile.filter(pc.equal(tile["block"], tile[side])) for side in ("low", "high")
    ]
    a = similarity.sets(left["text"])
    b = similarity.sets(right["text"])
    is_similar = similarity.holds(
        sketches.overlap_matrix(a, b), a.sizes[:, None] + b.sizes
    )
    labels = left["label"].to_numpy(), right["label"].to_numpy()
    endpoints = np.concatenate(labels), np.concatenate(
        min_connected_ids(is_similar, *labels)
    )
    return pa.table(list(endpoints), ["a", "b"]).filter(endpoints[0] != endpoints[1])


def _star_edges(doc_sketches: DataFrame) -> DataFrame:
    """Return edges (`centre`, `doc_id`, `n_shingles`) from each bucket's minimum id to its other members."""
    members = doc_sketches.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("centre"), F.count("*").alias("n")
    )
    shared_buckets = buckets.filter(F.col("n") > 1).drop("n")
    edges = lookup_join(members, shared_buckets, "bucket", "inner").filter(
        F.col("doc_id") != F.col("centre")
    )
    return edges.select("centre", "doc_id", "n_shingles").distinct()


def _with_label(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Set `label` to the component id of `node_col`, or to the node's own id if it has no edges."""
    joined = lookup_join(df, components.toDF(node_col, "found"), node_col)
    return joined.withColumn("label", F.coalesce("found", node_col)).drop("found")


def _assign_unresolved_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Assign the members of stars that span several components to tiles (`centre`, `low`, `high`).

    A star's core is its largest component by shingle weight. Members are hash-partitioned into
    blocks, numbered from 0 up for the core and from -1 down for the rest (`straggler_blocks`). A tile
    is a pair of blocks, at least one of which is outside the core.
    """
    weight = F.sum(F.greatest("n_shingles", F.lit(_MIN_SHINGLES))).alias("weight")
    component_weights = members.groupBy("centre", "label").agg(weight)

    def count_blocks(n_shingles: Column) -> Column:
        return F.ceil(n_shingles / tile_shingles)

    stars = component_weights.groupBy("centre").agg(
        F.max(F.struct("weight", "label"))["label"].alias("core"),
        count_blocks(F.max("weight")).alias("core_blocks"),
        count_blocks(F.sum("weight") - F.max("weight")).alias("straggler_blocks"),
    )
    members = lookup_join(
        members, stars.filter(F.col("straggler_blocks") > 0), "centre", "inner"
    )
    in_core = F.col("label") == F.col("core")
    id_hash = F.xxhash64("doc_id")
    block = F.when(in_core, F.pmod(id_hash, "core_blocks")).otherwise(
        -1 - F.pmod(id_hash, "straggler_blocks")
    )
    max_other_block = F.when(in_core, -1).otherwise(F.col("core_blocks") - 1)
    other_block = F.explode(F.sequence(-F.col("straggler_blocks"), max_other_block))
    assignments = members.select(
        "centre", "doc_id", "label", block.alias("block"), other_block.alias("other")
    )
    return assignments.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    ).drop("other")


def find_near_duplicate_documents(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Group documents into connected components by `text` similarity.

    Text is split on ASCII whitespace, with A-Z lowercased. Returns one row per input row: `doc_id`,
    `n_shingles`, `component_id` (the component's minimum id) and `kept` (whether the two ids match).

    Rows with a null id, null text or no words never match and are always kept. Rows that share an id
    are treated as one document, which matches anything similar to any of their texts. Other columns
    are ignored.
    """
    compute_sketches, verify_edges = [
        partial(func, similarity=similarity)
        for func in (_compute_sketches, _verify_edges)
    ]
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    doc_sketches = stash(
        texts.mapInArrow(compute_sketches, _SKETCHES_SCHEMA), "sketches"
    )
    valid_sketches = doc_sketches.filter(
        F.isnotnull("doc_id") & (F.col("n_shingles") > 0)
    )
    representatives = valid_sketches.groupBy("set_key").agg(
        F.min("doc_id").alias("first")
    )
    valid_sketches = lookup_join(valid_sketches, representatives, "set_key", "inner")
    is_representative = F.col("doc_id") == F.col("first")
    duplicate_edges = valid_sketches.filter(~is_representative).select(
        F.col("first").alias("a"), F.col("doc_id").alias("b")
    )
    star_edges = stash(
        _star_edges(valid_sketches.filter(is_representative)), "star-edges"
    )

    candidate_ids = star_edges.select(
        F.explode(F.array("centre", "doc_id")).alias("doc_id")
    ).distinct()
    texts = stash(
        lookup_join(texts.dropna(), candidate_ids, "doc_id", "left_semi").distinct(),
        "candidates",
    )
    edges = star_edges.select(F.col("centre").alias("a"), F.col("doc_id").alias("b"))
    edges = edges.join(texts.toDF("b", "b_text"), "b").join(
        texts.toDF("a", "a_text"), "a"
    )
    components = connected_components(
        edges.mapInArrow(verify_edges, _EDGES_SCHEMA).union(duplicate_edges)
    )

    tile_keys = ["centre", "low", "high"]
    tiles = _assign_unresolved_tiles(
        _with_label(star_edges, "doc_id", components), tile_shingles
    )
    tiles = tiles.join(texts, "doc_id").repartition(
        get_parallelism(docs.sparkSession), *tile_keys
    )
    missed_edges = tiles.groupBy(*tile_keys).applyInArrow(
        lambda tile: _link_tile(tile, similarity), _EDGES_SCHEMA
    )
    merged_components = connected_components(missed_edges)

    labelled = _with_label(
        doc_sketches.select("doc_id", "n_shingles"), "doc_id", components
    )
    return _with_label(labelled, "label", merged_components).select(
        "doc_id",
        "n_shingles",
        F.col("label").alias("component_id"),
        F.col("label").eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the rows of the document with the minimum id in each near-duplicate group, unchanged.

    Rows with the same id and text are deduplicated to one row.
    """
    duplicate_ids = (
        find_near_duplicate_documents(docs, similarity)
        .filter(~F.col("kept"))
        .select("doc_id")
    )
    keyed_docs = docs.select(
        "doc_id", text_key().alias("key"), F.struct("*").alias("row")
    )
    retained_docs = lookup_join(keyed_docs, duplicate_ids, "doc_id", "left_anti")
    return top_n_per_key(
        retained_docs, ["doc_id", "key"], [F.xxhash64(F.to_json("row"))]
    ).select("row.*")
