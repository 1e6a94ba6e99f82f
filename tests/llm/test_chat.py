"""Tests for chat formatting. All conversation turns are synthetic."""

from __future__ import annotations

import hashlib
import re
from random import Random

import pytest

from tests.comparing import sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, physical_plan, generate_text
from tillbook.llm import chat, queries

TURNS_SCHEMA = "conv_id long, turn long, role string, text string, segment string"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_adjacent_turns_merge_and_loss_spans_cover_only_assistant_text(spark):
    messages = [
        ("user", "Hi"),
        ("user", "🙂?"),
        ("assistant", "a</turn>"),
        ("assistant", "b & c"),
    ]
    turns_df = create_df(
        spark,
        [(1, n, *turn, "clash") for n, turn in enumerate(messages)][::-1],
        TURNS_SCHEMA,
    )
    result_df = chat.format_conversations(turns_df)
    (row,) = result_df.collect()
    assert row.formatted == (
        "<turn>user<says>Hi<more>🙂?</turn>\n<turn>assistant<says>a&lt;/turn><more>b & c</turn>\n"
    )
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == ["a&lt;/turn>", "b & c"]
    assert not re.search("Python|Arrow", physical_plan(result_df))


@pytest.mark.parametrize("segment_turns", [256, 3])
def test_adversarial_and_edge_case_turns_round_trip(spark, segment_turns):
    rng = Random(1)
    fragments = [
        chat.OPEN,
        chat.SAYS,
        chat.MORE,
        chat.CLOSE,
        "<",
        "turn>",
        "&",
        "lt;",
        "amp;",
        "\\",
        "\n",
    ]
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 30_000)]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(400)]
    roles = ["user", "assistant", "assistant", "", None, "assistant<says>"]
    choices = ([None, *range(20)], [None, *range(-2, 12)], roles)
    rows = [(*map(rng.choice, choices), text) for text in texts]
    rows += rows[:30]

    expected = []
    for conv_id in (None, *range(20)):
        turns = sorted(
            (n is not None, n, r or "", t or "") for c, n, r, t in rows if c == conv_id
        )
        loss_text = "".join(text for _, _, role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for _, _, role, text in turns)
        expected.append(
            (conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    digests_df = queries.chat_digests(
        create_df(spark, [(*row, "") for row in rows], TURNS_SCHEMA), segment_turns
    )
    assert sorted_tuples(digests_df.drop("formatted_chars")) == expected


@pytest.mark.parametrize("conv_id", [1, None])
def test_same_role_turns_merge_across_segments(spark, conv_id):
    # These turns are synthetic test data.
    messages = [
        (None, "user", "a"),
        (255, "user", "b"),
        (256, "user", "c"),
        (257, "assistant", "d"),
    ]
    messages += [
        (1000, "assistant", "e"),
        (5000, "assistant", "f"),
        (9000, "user", "g"),
    ]
    rows = [
        *((conv_id, *turn, "") for turn in messages),
        (2, 9999, "user", "apart", ""),
    ]
    result_df = chat.format_conversations(create_df(spark, rows, TURNS_SCHEMA))
    *segments, other_conversation = result_df.orderBy("conv_id", "segment").collect()
    assert "".join(row.formatted for row in segments) == (
        "<turn>user<says>a<more>b<more>c</turn>\n"
        "<turn>assistant<says>d<more>e<more>f</turn>\n"
        "<turn>user<says>g</turn>\n"
    )
    loss_texts = [
        row.formatted[start : start + length]
        for row in segments
        for start, length in row.loss_spans
    ]
    assert loss_texts == ["d", "e", "f"]
    assert other_conversation.formatted == "<turn>user<says>apart</turn>\n"


def test_long_conversation_is_segmented_and_empty_input_returns_no_rows(spark):
    turns_df = create_df(
        spark, [(1, n, "user", "again", "") for n in range(1000)], TURNS_SCHEMA
    )
    assert sorted_tuples(chat.format_conversations(turns_df), "segment") == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]
    assert queries.chat_digests(turns_df.limit(0)).isEmpty()
