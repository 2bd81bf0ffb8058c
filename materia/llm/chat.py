"""Format conversations as training text with a loss mask, using only native Spark expressions.

    <|user|>
    Hello.<|same:role|>Anyone there?</s>
    <|assistant|>
    Yes.</s>

Consecutive turns with the same role are merged into one message, joined by a separator. Control
strings in the text are escaped with a backslash after their first character, even if backslashes are
already there. This prevents turn injection, leaves ordinary text unchanged, and is fully reversible.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from materia.functions import ColumnOrName
from materia.functions.arrays import bind_once
from materia.llm.words import sanitise_text
from materia.operators.combine import lookup_join
from materia.operators.ordering import with_global_row_number
from materia.workspace import stash

_ROLE_OPEN, _ROLE_CLOSE = "<|", "|>\n"
_SAME_ROLE_SEPARATOR = "<|same:role|>"
_END_OF_MESSAGE = "</s>\n"

# Control strings used by this template or commonly reserved by chat tokenizers. Maps the first
# character to a regex for the remainder.
_CONTROL_STRINGS = {"<": r"\||/?s>|</?SYS>>", "[": r"/?INST\]"}
_ESCAPE_PATTERN = "|".join(
    rf"{re.escape(first)}(?=\\*+(?:{rest}))" for first, rest in _CONTROL_STRINGS.items()
)

_MESSAGES_TYPE = "array<struct<role: string, texts: array<string>>>"
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def escape(text: ColumnOrName) -> Column:
    return F.regexp_replace(text, _ESCAPE_PATTERN, r"$0\\")


def unescape(text: ColumnOrName) -> Column:
    return F.regexp_replace(text, rf"({_ESCAPE_PATTERN})\\", "$1")


def _merge_adjacent_turns(turns: Column) -> Column:
    def append_turn(messages: Column, turn: Column) -> Column:
        def make_message(texts: Column) -> Column:
            return F.array(F.struct(turn.role.alias("role"), texts.alias("texts")))

        last = F.try_element_at(messages, F.lit(-1))
        preceding = F.slice(messages, 1, F.array_size(messages) - 1)
        merged = F.concat(
            preceding, make_message(F.concat(last.texts, F.array(turn.text)))
        )
        return F.when(last.role == turn.role, merged).otherwise(
            F.concat(messages, make_message(F.array(turn.text)))
        )

    return F.aggregate(turns, F.array().cast(_MESSAGES_TYPE), append_turn)


def _pieces(message: Column, trained_role: str) -> Column:
    """Build a struct per turn with its escaped `text`, `before` and `after` markup, and `is_trained`."""
    header = F.concat(F.lit(_ROLE_OPEN), F.url_encode(message.role), F.lit(_ROLE_CLOSE))
    return F.transform(
        message.texts,
        lambda text, i: F.struct(
            F.when(i == 0, header).otherwise(_SAME_ROLE_SEPARATOR).alias("before"),
            escape(text).alias("text"),
            F.when(i == F.array_size(message.texts) - 1, _END_OF_MESSAGE)
            .otherwise("")
            .alias("after"),
            (message.role == trained_role).alias("is_trained"),
        ),
    )


def _render(pieces: Column) -> Column:
    def make_state(length: Column, spans: Column) -> Column:
        return F.struct(length.alias("length"), spans.alias("spans"))

    def add_piece(acc: Column, piece: Column) -> Column:
        start = acc.length + F.length(piece.before)
        end = start + F.length(piece.text)
        extended_spans = F.concat(
            acc.spans, F.array(F.struct(start.alias("start"), end.alias("end")))
        )
        spans = F.when(piece.is_trained, extended_spans).otherwise(acc.spans)
        return make_state(end + F.length(piece.after), spans)

    texts = F.transform(
        pieces, lambda piece: F.concat(piece.before, piece.text, piece.after)
    )
    spans = F.aggregate(
        pieces, make_state(F.lit(0), F.array().cast(_SPANS_TYPE)), add_piece
    ).spans
    return F.struct(
        F.array_join(texts, "").alias("formatted"), spans.alias("loss_spans")
    )


def _assign_parts(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign each turn a `part` based on its row number in a distributed sort."""
    # Duplicate rows are interchangeable, so salt the sort key with the partition id to avoid skew.
    df = df.withColumn("origin", F.spark_partition_id())
    numbered_df = with_global_row_number(
        df, ["conversation", "turn", "origin"], "place"
    )
    offsets_df = numbered_df.groupBy("conversation").agg(F.min("place").alias("first"))
    part = F.expr(f"(place - first) div {turns_per_part}")
    return lookup_join(numbered_df, offsets_df, "conversation", "inner").withColumn(
        "part", part
    )


def _format_parts(df: DataFrame, trained_role: str, is_whole: bool) -> DataFrame:
    turns = F.sort_array(F.collect_list("turn")).alias("turns")
    parts = df.groupBy("conversation.conv_id", "part").agg(turns)
    messages = _merge_adjacent_turns(F.col("turns"))
    pieces = F.flatten(
        F.transform(messages, lambda message: _pieces(message, trained_role))
    )
    rendered = F.inline(F.array(bind_once(pieces, _render)))
    return parts.select("conv_id", "part", F.lit(is_whole).alias("is_whole"), rendered)


def format_conversations(
    turns: DataFrame, trained_role: str = "assistant", turns_per_part: int = 1024
) -> DataFrame:
    """Apply the chat template and compute the loss mask for `trained_role`.

    Returns `conv_id`, `part`, `is_whole`, the `formatted` text and `loss_spans`. Spans are half-open,
    zero-based code point ranges. A conversation with at most `turns_per_part` turns produces one row,
    flagged `is_whole`. Longer ones are split before aggregation into parts of that many turns,
    numbered from 0, which bounds the group size regardless of the `turn` values.

    Every row counts as a turn, including duplicates. Turns are ordered by `turn` (nulls first), then
    `role` and `text`. A null role or text is treated as empty, and rows with a null `conv_id` form
    one conversation. Other columns are ignored.
    """
    turn = F.struct(
        "turn", sanitise_text("role").alias("role"), sanitise_text().alias("text")
    )
    # Wrap the id in a struct to make the join key null-safe.
    df = turns.select(F.struct("conv_id").alias("conversation"), turn.alias("turn"))
    turn_counts = df.groupBy("conversation").count()
    oversized = stash(
        turn_counts.filter(F.col("count") > turns_per_part).drop("count"),
        "long-conversations",
    )
    whole_df = df.join(oversized, "conversation", "left_anti").withColumn(
        "part", F.lit(0).cast("bigint")
    )
    split_df = _assign_parts(
        df.join(oversized, "conversation", "left_semi"), turns_per_part
    )
    return _format_parts(whole_df, trained_role, True).union(
        _format_parts(split_df, trained_role, False)
    )


def parse_turns(formatted: ColumnOrName) -> Column:
    """Parse formatted text back into its original turns (`role`, `text`)."""

    def parse_message(message: Column) -> Column:
        def build_turns(header_and_body: Column) -> Column:
            role = F.url_decode(
                F.substr(header_and_body[0], F.lit(len(_ROLE_OPEN) + 1))
            ).alias("role")
            texts = F.split(header_and_body[1], re.escape(_SAME_ROLE_SEPARATOR))
            return F.transform(
                texts, lambda text: F.struct(role, unescape(text).alias("text"))
            )

        return bind_once(F.split(message, re.escape(_ROLE_CLOSE), 2), build_turns)

    return F.flatten(
        F.transform(
            F.array_remove(F.split(formatted, re.escape(_END_OF_MESSAGE)), ""),
            parse_message,
        )
    )


def extract_loss_text(formatted: ColumnOrName, loss_spans: ColumnOrName) -> Column:
    """Return the text within `loss_spans`, unescaped and concatenated without a separator."""

    def extract_span(span: Column) -> Column:
        return unescape(F.substring(formatted, span.start + 1, span.end - span.start))

    return F.array_join(F.transform(loss_spans, extract_span), "")
