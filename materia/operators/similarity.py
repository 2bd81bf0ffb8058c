"""An exact edit-distance join that avoids a cross join.

k edits can change at most k non-overlapping segments of a string, so at least one of any k + 1
segments appears unchanged, near its original position, in every string within k edits (Qin et al.,
"Efficient exact edit similarity query processing with the asymmetric signature scheme", 2011).
Strings on one side are split into segments, and each joins on its segments that are least frequent
on the other side. Signatures cover the whole string, and their number grows linearly with its length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from materia.operators.cells import evaluate_once
from materia.operators.ordering import top_n_per_key
from materia.workspace import get_parallelism

# Target segment length. Strings too short to yield enough segments are split into shorter ones.
SEGMENT_LENGTH = 4


def _repartition_texts(df: DataFrame, name: str) -> DataFrame:
    # This small input will explode into many rows, so partitions must not be sized by input bytes.
    return df.toDF(name).repartition(get_parallelism(df.sparkSession), name)


def _split_segments(df: DataFrame, max_distance: int) -> DataFrame:
    """Return one row per segment (zero-based `start`, `size`) for a string of the given `length`."""
    segment_count = f"greatest(length div {SEGMENT_LENGTH}, {max_distance + 1})"
    segments = df.selectExpr(
        "*", f"explode(sequence(0L, {segment_count} - 1)) AS number"
    )
    return segments.withColumn(
        "start", F.expr(f"int(number * length div {segment_count})")
    ).withColumn(
        "size", F.expr(f"int((number + 1) * length div {segment_count}) - start")
    )


def _segment_signature(text_col: str, shift: Column | int = 0) -> Column:
    segment = F.substring(text_col, F.col("start") + shift + 1, F.col("size"))
    return F.xxhash64("length", "number", segment).alias("signature")


def _probe_signatures(df: DataFrame, max_distance: int) -> DataFrame:
    """Generate signatures at every position where a segment of a matching string could occur.

    A shift of n characters costs n edits before the segment, and the remaining length difference
    costs edits after it.
    """
    offsets = range(-max_distance, max_distance + 1)
    alignments = [
        (length_diff, shift)
        for length_diff in offsets
        for shift in offsets
        if abs(shift) + abs(length_diff - shift) <= max_distance
    ]
    aligned = df.withColumn("move", F.explode(F.lit(list(map(list, alignments)))))
    aligned = aligned.withColumn("length", F.length("right") - F.col("move")[0]).filter(
        "length >= 0"
    )
    return (
        _split_segments(aligned, max_distance)
        .select("right", _segment_signature("right", F.col("move")[1]))
        .distinct()
    )


def find_candidate_pairs(
    left: DataFrame, right: DataFrame, max_distance: int
) -> DataFrame:
    """Return a superset of the pairs within `max_distance`, possibly with duplicates."""
    right_signatures = _probe_signatures(
        _repartition_texts(right, "right"), max_distance
    )
    left_segments = _split_segments(
        _repartition_texts(left, "left").withColumn("length", F.length("left")),
        max_distance,
    )
    signature_counts = evaluate_once(
        right_signatures.groupBy("signature").count(), signature=F.col("signature")
    )
    # Spark estimates exploded data at its input size and might broadcast it by mistake. A sort-merge
    # join prevents that and also lets Spark split partitions that are still skewed by a hot signature.
    left_signatures = left_segments.select("left", _segment_signature("left")).join(
        signature_counts.hint("merge"), "signature", "left"
    )
    rarest_signatures = top_n_per_key(
        left_signatures, ["left"], ["count", "signature"], max_distance + 1
    )
    return rarest_signatures.join(right_signatures.hint("merge"), "signature").select(
        "left", "right"
    )


def levenshtein_join(left: DataFrame, right: DataFrame, max_distance: int) -> DataFrame:
    """Return all (`left`, `right`) pairs within `max_distance`, with their Levenshtein `distance`.

    Each input must be a single column of distinct, non-null strings.
    """
    distance = F.levenshtein("left", "right", max_distance)
    candidates = find_candidate_pairs(left, right, max_distance)
    return candidates.filter(distance >= 0).distinct().withColumn("distance", distance)
