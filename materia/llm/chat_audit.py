"""Parse formatted conversations so they can be audited against their source."""

from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from materia.llm.chat import parse_turns, extract_loss_text
from materia.operators.cells import evaluate_once

_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_DIGEST_SOURCES = {"turns_sha256": "lines", "loss_sha256": "loss"}
_OUTPUT_COLUMNS = (
    "conv_id",
    "n_turns",
    "turns_sha256",
    "loss_chars",
    "loss_sha256",
    "formatted_chars",
)


def _parse_parts(parts: DataFrame) -> DataFrame:
    parsed_df = evaluate_once(
        parts,
        turns=parse_turns("formatted"),
        loss=extract_loss_text("formatted", "loss_spans"),
    )
    lines = F.transform(
        "turns", lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text)
    )
    return parsed_df.select(
        "conv_id",
        "part",
        F.array_size("turns").cast("bigint").alias("n_turns"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
        F.array_join(lines, "").cast("binary").alias("lines"),
        F.col("loss").cast("binary"),
    )


def _digest_in_order(parsed_df: DataFrame, template_df: DataFrame) -> DataFrame:
    """Incrementally hash each conversation's parts in order, using `template_df`'s output schema."""
    schema = to_arrow_schema(template_df.schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part.as_py() for batch in batches for part in batch.to_struct_array())
        for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
            counts, hashers = Counter(), {name: sha256() for name in _DIGEST_SOURCES}
            for part in conv_parts:
                counts.update({name: part[name] for name in _COUNT_COLUMNS})
                for name, source in _DIGEST_SOURCES.items():
                    hashers[name].update(part[source])
            digests = {name: hasher.hexdigest() for name, hasher in hashers.items()}
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, **counts, **digests}], schema
            )

    sorted_df = parsed_df.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_df.mapInArrow(digest_partition, template_df.schema)


def digest_conversations(parts: DataFrame) -> DataFrame:
    """Compute audit counts and digests for the output of `format_conversations`.

    Returns per `conv_id`: `n_turns`, `turns_sha256` (of role, newline, text and newline per turn),
    `loss_chars` and `loss_sha256` (of the text within the loss spans), and `formatted_chars`.

    Single-part conversations are hashed without a shuffle. Parts of longer ones are parsed in parallel,
    but SHA-256 digests can't be merged, so one task hashes them in order, a batch at a time.
    """
    digests = {name: F.sha2(source, 256) for name, source in _DIGEST_SOURCES.items()}
    whole_df = (
        _parse_parts(parts.where("is_whole"))
        .withColumns(digests)
        .select(*_OUTPUT_COLUMNS)
    )
    return whole_df.union(
        _digest_in_order(_parse_parts(parts.where("NOT is_whole")), whole_df)
    )
