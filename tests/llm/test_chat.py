"""Tests for chat formatting. All chat turns are synthetic."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from chartlake.llm.chat import format_conversations, extract_loss_text, parse_turns
from chartlake.llm.jobs import compute_chat_digests, read_table
from tests.llm.corpus import assert_no_python_udfs
from tests.support import get_final_plan


def make_turns_df(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    ).repartition(3)
    return df.withColumns(
        {name: F.lit("other") for name in ("part", "turns", "formatted")}
    )


def test_merges_adjacent_same_role_turns_and_limits_loss_spans_to_assistant(spark):
    rows = [
        (1, 2, "assistant", "😀</turn>"),
        (1, 0, "user", "a < b"),
        (1, 1, "user", None),
        (1, 3, "assistant", "ok"),
    ]
    formatted_df = format_conversations(make_turns_df(spark, rows))
    (row,) = formatted_df.collect()
    assert (
        row.formatted
        == "<turn>user<text>a < b<text></turn>\n<turn>assistant<text>😀<\\/turn><text>ok</turn>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "😀<\\/turn>",
        "ok",
    ]
    assert_no_python_udfs(formatted_df)


def test_text_and_role_cannot_inject_delimiters(spark):
    rng = random.Random(0)
    fragments = [
        "<",
        "\\",
        "turn>",
        "/turn>",
        "text>",
        "\n",
        "</turn>\n",
        "<text>",
        "$1",
        "é",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    rows = [
        (
            conv_id,
            turn,
            rng.choice(["assistant", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for conv_id in range(150)
        for turn in range(5)
    ]
    parsed_columns = (
        parse_turns(F.col("formatted")),
        extract_loss_text(F.col("formatted"), F.col("loss_spans")),
    )
    for conv_id, turns, loss_text in (
        format_conversations(make_turns_df(spark, rows))
        .select("conv_id", *parsed_columns)
        .collect()
    ):
        expected = [row[2:] for row in rows if row[0] == conv_id]
        assert list(map(tuple, turns)) == expected
        assert loss_text == "".join(
            text for role, text in expected if role == "assistant"
        )


def reference_format(conversation):
    def escape(text):
        return re.sub(r"<(?=\\*(?:turn|text|/turn)>)", r"<\\", text)

    def format_message(role, turns):
        return (
            f"<turn>{escape(role)}"
            + "".join(f"<text>{escape(text)}" for _, text in turns)
            + "</turn>\n"
        )

    return "".join(
        format_message(*group) for group in groupby(conversation, lambda turn: turn[0])
    )


def reference_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        transcript_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        formatted = reference_format(turn[2:] for turn in sorted(turns))
        yield conv_id, len(turns), transcript_digest, len(loss_text), loss_digest, len(
            formatted
        )


@pytest.mark.parametrize("turns_per_part", [1, 3, 1000])
def test_concatenated_parts_equal_unsplit_text(spark, turns_per_part):
    rng = random.Random(1)
    texts = ["", "\ufeffé😀", "<text>", "x" * 9000]
    conversation = [
        (rng.choice(["user", "assistant"]), rng.choice(texts)) for _ in range(40)
    ]
    turns_df = make_turns_df(
        spark, [(1, turn, *row) for turn, row in enumerate(conversation)]
    )
    parts_df = format_conversations(turns_df, part_bytes=4096 * turns_per_part).orderBy(
        "part"
    )
    rows = parts_df.withColumn(
        "loss", extract_loss_text(F.col("formatted"), F.col("loss_spans"))
    ).collect()
    assert "".join(row.formatted for row in rows) == reference_format(
        conversation
    ) and (len(rows) == 1) == (turns_per_part > 40)
    assert "".join(row.loss for row in rows) == "".join(
        text for role, text in conversation if role == "assistant"
    )


def test_text_resembling_other_chat_templates_round_trips(spark):
    rows = [
        (-7, turn, role, "\\### Assistant: </turn> ok")
        for turn, role in enumerate(["user", "assistant"])
    ]
    assert list(
        map(tuple, compute_chat_digests(make_turns_df(spark, rows)).collect())
    ) == list(reference_digests(rows))


def test_edge_case_rows_and_long_conversations_round_trip(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 1, "user", "a"),
    ]
    rows += [(None, -1, "assistant", "long " * 200_000), (None, 0, "assistant", "")]
    rows += [
        (3, turn, ("user", "assistant", "assistant")[turn % 3], f"t{turn}")
        for turn in range(3000)
    ]
    rows += [(4, None, "assistant", "again")] * 5000 + [
        (5, 10**12 * turn, "user", "sparse") for turn in range(3)
    ]
    turns_df = make_turns_df(spark, rows)
    assert set(map(tuple, compute_chat_digests(turns_df).collect())) == set(
        reference_digests(rows)
    )
    part_counts_df = format_conversations(turns_df).groupBy("conv_id").count()
    assert dict(part_counts_df.collect()) == {1: 1, None: 1, 3: 3, 4: 5, 5: 1}
    assert compute_chat_digests(make_turns_df(spark, [])).collect() == []


def test_generated_conversations_round_trip_with_one_shuffle(spark, generated):
    turns_df = read_table(spark, generated, "conversations")
    digests_df = compute_chat_digests(turns_df)
    assert set(map(tuple, digests_df.collect())) == set(
        reference_digests(turns_df.collect())
    )
    assert get_final_plan(digests_df).count("Exchange hashpartitioning") == 1
