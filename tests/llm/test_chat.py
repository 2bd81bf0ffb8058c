"""Test chat formatting. All conversations are synthetic."""

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from materia.llm import chat
from materia.llm.chat_audit import digest_conversations
from materia.llm.inputs import SCHEMAS
from tests.llm.corpus import EDGE_CASE_TEXTS, table
from tests.support.data import assert_rows_equal, evaluate, get_executed_plan, settings


def formatted(spark, rows, **options):
    return chat.format_conversations(
        table(spark, rows, SCHEMAS["conversations"]), **options
    )


def test_merges_same_role_turns_and_limits_loss_to_assistant_text(spark):
    rows = [
        (1, 2, "assistant", "🙂"),
        (1, 0, "user", "Hi"),
        (1, 1, "user", "</s>[INST]"),
    ]
    (part,) = formatted(spark, [*rows, (1, 3, "assistant", "Bye")]).collect()
    assert part.formatted == (
        "<|user|>\nHi<|same:role|><\\/s>[\\INST]</s>\n<|assistant|>\n🙂<|same:role|>Bye</s>\n"
    )
    assert [part.formatted[start:end] for start, end in part.loss_spans] == [
        "🙂",
        "Bye",
    ]


def test_adversarial_and_edge_case_turns_round_trip_across_parts(spark):
    rng = random.Random(0)
    fragments = [
        "<",
        "|",
        ">",
        "\n",
        "\\",
        "/s>",
        "</s>\n",
        "<|same:role|>",
        "[",
        "INST]",
        "<<SYS>>",
        "$1",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(500)]
    escaped = evaluate(spark, chat.escape, texts)
    assert not any(re.search(r"<\||</?s>|\[/?INST]|<<SYS>>", text) for text in escaped)

    roles = ["user", "assistant", "assistant", None, "to|>\nol </s>\n"]
    turns = [
        (rng.choice(roles), text)
        for text in [*texts, *EDGE_CASE_TEXTS, "long " * 200_000]
    ]
    parts_df = formatted(
        spark, [(1, i, *turn) for i, turn in enumerate(turns)], turns_per_part=64
    )
    parsed = parts_df.orderBy("part").select(
        chat.parse_turns("formatted").alias("turns"),
        chat.extract_loss_text("formatted", "loss_spans").alias("loss"),
    )
    parsed = parsed.collect()
    assert len(parsed) == 8
    assert [tuple(turn) for part in parsed for turn in part.turns] == [
        (role or "", text or "") for role, text in turns
    ]
    assistant_texts = [text or "" for role, text in turns if role == "assistant"]
    assert "".join(part.loss for part in parsed) == "".join(assistant_texts)


def test_turn_order_with_ties_duplicates_and_null_keys(spark):
    rows = [(None, 0, "user", "b"), (None, 0, "user", "a"), (None, 0, "user", "a")]
    parts_df = formatted(
        spark, [*rows, (None, None, "user", "z"), (None, 0, "assistant", "y")]
    )
    ((conv_id, texts),) = parts_df.select(
        "conv_id", chat.parse_turns("formatted")["text"]
    ).collect()
    assert (conv_id, texts) == (None, ["z", "y", "a", "a", "b"])


def test_large_conversation_with_null_turn_numbers_is_split_into_parts(spark):
    turns_df = spark.range(60_000).selectExpr(
        "1L AS conv_id",
        "int(NULL) AS turn",
        "'assistant' AS role",
        "lpad(id, 5, '0') AS text",
    )
    parts_df = chat.format_conversations(turns_df, turns_per_part=500)
    sizes = parts_df.select(F.array_size("loss_spans").alias("turns")).collect()
    assert [size.turns for size in sizes] == [500] * 120
    assistant_text = "".join(f"{number:05d}" for number in range(60_000))
    (digests,) = digest_conversations(parts_df).collect()
    assert digests.loss_sha256 == sha256(assistant_text.encode()).hexdigest()


def test_skewed_duplicate_rows_are_spread_across_partitions(spark):
    turns_df = spark.range(0, 9000, 1, 4).selectExpr(
        "bigint(NULL) AS conv_id", "7 AS turn", "'assistant' AS role", "'é' AS text"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        parts_df = chat.format_conversations(turns_df, turns_per_part=100)
        assignments = parts_df.select(
            "part", F.spark_partition_id().alias("task")
        ).collect()
    assert sorted(row.part for row in assignments) == list(range(90))
    assert len({row.task for row in assignments}) > 1
    (digests,) = digest_conversations(parts_df).collect()
    assert (digests.conv_id, digests.n_turns, digests.loss_chars) == (None, 9000, 9000)
    assert digests.turns_sha256 == sha256("assistant\né\n".encode() * 9000).hexdigest()


def test_gaps_in_turn_numbers_do_not_split_conversation(spark):
    (part,) = formatted(
        spark, [(1, 5, "user", "a"), (1, 10**12, "user", "b")]
    ).collect()
    assert part.is_whole and part.formatted == "<|user|>\na<|same:role|>b</s>\n"


@pytest.mark.parametrize("turns_per_part, n_parts", [(1, 3), (2, 2), (3, 1), (4, 1)])
def test_digests_are_independent_of_part_size(spark, turns_per_part, n_parts):
    turn_ids = {
        1: (0, 1, 2),
        2: (0, 1, 9),
        3: (8, 9, 10),
        4: (None, -7, 3),
        None: (4, 40, 400),
    }
    rows = [
        (conv, n, "assistant", text)
        for conv in turn_ids
        for n, text in zip(turn_ids[conv], "abc")
    ]
    parts_df = formatted(spark, rows, turns_per_part=turns_per_part)
    assert_rows_equal(
        parts_df.select("conv_id", "part", "is_whole"),
        [(conv, part, n_parts == 1) for conv in turn_ids for part in range(n_parts)],
    )
    turns_digest = sha256(b"assistant\na\nassistant\nb\nassistant\nc\n").hexdigest()
    expected = [
        (conv, 3, turns_digest, 3, sha256(b"abc").hexdigest()) for conv in turn_ids
    ]
    assert_rows_equal(digest_conversations(parts_df).drop("formatted_chars"), expected)


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark, sample):
    turns_df = spark.read.parquet(f"{sample.path}/conversations.parquet")
    plan = get_executed_plan(
        chat.format_conversations(turns_df.withColumn("turns", F.lit(1)))
    )
    assert plan.count("Exchange ") == 1 and not re.search("Python|Arrow", plan)


def test_empty_table(spark):
    assert digest_conversations(formatted(spark, [])).collect() == []
