"""Tests for formatting and parsing conversations. All chat turns are synthetic."""

from hashlib import sha256
from itertools import groupby
from random import Random

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import with_conflicting_columns
from tests.plans import configured
from tillsight.llm.chat import (
    STANDARD_TEMPLATE,
    ChatTemplate,
    conversation_digests,
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from tillsight.operators.literals import literal_table

BRACKET_TEMPLATE = ChatTemplate("{a}", "{b}", "{c}", "$.", reserved=())


def round_trip(spark, rows, template=STANDARD_TEMPLATE, **options) -> list:
    turns_df = literal_table(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    formatted_df = format_conversations(
        with_conflicting_columns(turns_df), template, **options
    )
    return formatted_df.withColumns(
        {
            "turns": parse_turns(col("text"), template, col("open_role")),
            "loss": extract_loss_text(col("text"), col("loss_spans"), template),
        }
    ).collect()


def test_merges_consecutive_turns_with_same_role(spark):
    rows = [
        (1, 3, "assistant", "🛒 </s>"),
        (1, 1, "user", "a<b"),
        (1, 2, "user", "Hm?"),
    ]
    (result,) = round_trip(spark, [*rows, (1, 4, "assistant", "Bye")])
    assert result.text == (
        "<|start|>user<|message|>a<b<|next|>Hm?<|end|>"
        "<|start|>assistant<|message|>🛒 <\\/s><|next|>Bye<|end|>"
    )
    assert (result.n_messages, result.segment) == (2, None)
    assert [result.text[start:end] for start, end in result.loss_spans] == [
        "🛒 <\\/s>",
        "Bye",
    ]


@pytest.mark.parametrize(
    "template", [STANDARD_TEMPLATE, BRACKET_TEMPLATE], ids=["standard", "brackets"]
)
def test_arbitrary_text_round_trips_without_control_token_injection(spark, template):
    rng = Random(3)
    fragments = [*template.controls, "\\", "\\", "\n", "é", "$1", "assistant"]
    fragments += [part for token in template.controls for part in (token[0], token[1:])]

    def generate_random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    conversations = {
        conv_id: [
            (
                rng.choice(["user", "assistant", generate_random_text()]),
                generate_random_text(),
            )
            for _ in range(6)
        ]
        for conv_id in range(300)
    }
    rows = [
        (conv_id, turn, *pair)
        for conv_id in conversations
        for turn, pair in enumerate(conversations[conv_id])
    ]
    results = round_trip(spark, rng.sample(rows, len(rows)), template)
    assert len(results) == len(conversations)
    for result in results:
        turns = conversations[result.conv_id]
        assert result.turns == turns
        assert result.loss == "".join(
            text for role, text in turns if role == "assistant"
        )
        num_messages = len(list(groupby(role for role, _ in turns)))
        token_counts = [result.text.count(token) for token in template.controls]
        assert token_counts[:4] == [
            num_messages,
            num_messages,
            6 - num_messages,
            num_messages,
        ] and not any(token_counts[4:])


def test_orders_null_tied_and_duplicate_turns_deterministically(spark):
    long_text = "ab " * 300_000
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
    ]
    rows += [(None, 0, None, None), *[(None, 2, "assistant", long_text)] * 2]
    (result,) = round_trip(spark, rows)
    assistant_turns = [("assistant", long_text)] * 2
    assert result.turns == [
        ("", ""),
        ("user", "a"),
        ("user", "b"),
        *assistant_turns,
        ("user", "last"),
    ]
    assert result.loss == 2 * long_text
    assert round_trip(spark, []) == []


def test_splits_only_long_conversations_into_segments(spark):
    long_conversation = [
        (1, turn, "user", str(turn)) for turn in (*range(-3, 40), None)
    ]
    results = round_trip(
        spark, [*long_conversation, (2, 5, "a", ""), (2, 500, "b", "")], segment_turns=8
    )
    segments = sorted((row.segment, row.turns) for row in results if row.conv_id == 1)
    assert [turn for _, turns in segments for turn in turns] == [
        row[2:] for row in long_conversation
    ]
    assert max(len(turns) for _, turns in segments) == 8
    assert [row.segment for row in results if row.conv_id == 2] == [None]


def test_enforces_segment_limit_for_tied_unnumbered_and_duplicate_turns(spark):
    conversation = [(0, "user", "first"), *[(1, "assistant", "again")] * 1100]
    conversation += [
        (turn_no, "user", f"{n:03}") for turn_no in (1, None) for n in range(150)
    ]
    rows = [(conv_id, *turn) for conv_id in (1, None) for turn in conversation] + [
        (2, 0, "user", "short")
    ]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        results = round_trip(spark, Random(5).sample(rows, len(rows)), segment_turns=50)
    for conv_id in (1, None):
        segments = sorted(
            (row.segment, row.turns) for row in results if row.conv_id == conv_id
        )
        assert [turn for _, turns in segments for turn in turns] == [
            turn[1:] for turn in conversation
        ]
        assert [len(turns) for _, turns in segments] == [50] * 28 + [1]
    assert [row.segment for row in results if row.conv_id == 2] == [None]


@pytest.mark.parametrize("segment_turns", [1, 4])
def test_segments_concatenate_to_unsplit_text_regardless_of_turn_numbering(
    spark, segment_turns
):
    rng = Random(8)
    roles = ["user", "assistant", "assistant", None]
    texts = ["", "é<", "<|next|>", "Hi"]
    conversation = [(rng.choice(roles), rng.choice(texts)) for _ in range(40)]
    steps = {1: 1, None: 60_000}
    rows = [
        (conv_id, n * step, *turn)
        for conv_id, step in steps.items()
        for n, turn in enumerate(conversation)
    ]
    results = round_trip(spark, rows, segment_turns=segment_turns)
    for unsplit in round_trip(spark, rows):
        segments = [row for row in results if row.conv_id == unsplit.conv_id]
        segments.sort(key=lambda row: row.segment)
        assert "".join(segment.text for segment in segments) == unsplit.text
        assert sum(segment.n_messages for segment in segments) == unsplit.n_messages
        assert {len(segment.turns) for segment in segments} == {segment_turns}
        assert [turn for segment in segments for turn in segment.turns] == unsplit.turns
        assert "".join(segment.loss for segment in segments) == unsplit.loss


@pytest.mark.parametrize("segment_turns", [2, 1024])
def test_digests_are_independent_of_segment_size(spark, segment_turns):
    role_expr = "if(id = 0, 'user', 'assistant') AS role"
    turns_df = spark.range(3).selectExpr(
        "7 AS conv_id", "id AS turn", role_expr, "id || '</s>' AS text"
    )
    result = conversation_digests(
        format_conversations(turns_df, segment_turns=segment_turns)
    ).first()
    transcript = b"user\n0</s>\nassistant\n1</s>\nassistant\n2</s>\n"
    loss_text = b"1</s>2</s>"
    assert result[:5] == (
        7,
        3,
        sha256(transcript).hexdigest(),
        10,
        sha256(loss_text).hexdigest(),
    )


@pytest.mark.parametrize("reserved", ["<", "a<b", "[\\]", "<|end"])
def test_rejects_ambiguous_control_tokens(reserved):
    with pytest.raises(ValueError, match="cannot be escaped"):
        ChatTemplate(reserved=(reserved,))
