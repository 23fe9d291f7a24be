"""Tests for chat turn order, segments, loss masking and escaping. All conversations are synthetic."""

import random
import re
from dataclasses import replace
from itertools import product

import pytest
from pyspark.sql import functions as F

from keyloom.llm.chat import ESCAPE, INSTRUCTION_TEMPLATE, ChatTemplate, Role
from keyloom.llm.queries import chat_digests
from tests.llm.support import sha256
from tests.support import row_multiset, make_df, get_physical_plan, rows


def turns(spark, values):
    conflicting_columns = {
        name: F.lit("extra")
        for name in ("key", "turns", "state", "segments", "valid", "number", "position")
    }
    return make_df(
        spark, "conv_id long, turn long, role string, text string", values
    ).withColumns(conflicting_columns)


def test_segments_and_loss_flags(spark):
    turns_df = turns(
        spark,
        [
            (1, 9, "assistant", "Hello"),
            (1, 2, "system", "Be kind"),
            (1, 5, "user", None),
        ],
    )
    result = INSTRUCTION_TEMPLATE.format(turns_df)
    (row,) = result.collect()
    assert (
        row.valid
        and row.formatted == "<s><<SYS>>Be kind<</SYS>>[INST][/INST][REPLY]Hello</s>"
    )
    assert [segment.text for segment in row.segments if segment.loss] == ["Hello"]
    segments_df = (
        INSTRUCTION_TEMPLATE.segments(turns_df)
        .orderBy("turn", "position")
        .select("text", "loss")
    )
    assert segments_df.collect() == row.segments[1:]
    assert "Python" not in get_physical_plan(
        result
    ) and "MapInArrow" not in get_physical_plan(result)


def test_custom_template(spark):
    roles = {
        "human": Role("<|human|>", "<|end|>", ("model",), may_end=False),
        "model": Role(
            "<|model|>", "<|end|>", ("human", "model"), loss=True, closing_loss=True
        ),
    }
    turns_df = turns(
        spark,
        [
            (1, 0, "human", "a"),
            (1, 1, "model", "b"),
            (1, 2, "model", "c"),
            (2, 0, "human", "d"),
        ],
    )
    first, second = (
        ChatTemplate(roles, ("human",), "<|chat|>")
        .format(turns_df)
        .orderBy("conv_id")
        .collect()
    )
    assert [segment.text for segment in first.segments if segment.loss] == [
        "b",
        "<|end|>",
        "c",
        "<|end|>",
    ]
    assert (first.valid, second.valid, second.error_turn) == (True, False, 0)


@pytest.mark.parametrize("block_turns", [2, 1024])
def test_state_machine_accepts_only_valid_role_sequences(spark, block_turns):
    role_names = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}
    sequences = [
        "".join(sequence)
        for length in range(1, 6)
        for sequence in product(role_names, repeat=length)
    ]
    values = [
        (conv_id, turn, role_names[role], "")
        for conv_id, sequence in enumerate(sequences)
        for turn, role in enumerate(sequence)
    ]
    expected = []
    for conv_id, sequence in enumerate(sequences):
        valid_prefix_length = re.match("s?(ua)*u?", sequence).end()
        valid = valid_prefix_length == len(sequence) and sequence != "s"
        expected.append(
            (
                conv_id,
                valid,
                None if valid else min(valid_prefix_length, len(sequence) - 1),
            )
        )
    assert rows(
        INSTRUCTION_TEMPLATE.validate(turns(spark, values), block_turns)
    ) == row_multiset(*expected)


def test_escaping_prevents_marker_injection_and_round_trips(spark):
    rng = random.Random(0)
    markers = INSTRUCTION_TEMPLATE.markers
    fragments = [
        *markers,
        *[marker[:-1] for marker in markers],
        ESCAPE,
        "0",
        "1",
        "<",
        ">",
        "]",
        "\n",
        "$0",
        "\\",
        "😀",
    ]
    roles = ["user", "assistant", "system", "[/ROLE]tool"]
    values = [
        (n // 4, n, rng.choice(roles), "".join(rng.choices(fragments, k=n % 7)))
        for n in range(800)
    ]
    formatted_df = INSTRUCTION_TEMPLATE.format(turns(spark, values))
    for row in formatted_df.withColumn(
        "read", INSTRUCTION_TEMPLATE.read_turns(F.col("formatted"))
    ).collect():
        assert row.read == [
            value[2:] for value in values[4 * row.conv_id : 4 * row.conv_id + 4]
        ]
        assert not any(
            marker in segment.text
            for segment in row.segments[2::3]
            for marker in markers
        )


def test_edge_case_rows_are_formatted_and_validated(spark):
    long_text = "é😀" * 200_000
    values = [
        (None, 0, "user", ""),
        (None, 1, "assistant", long_text),
        (1, None, "assistant", "x"),
        (1, 0, "user", "y"),
    ]
    values += [
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 0, "user", "a"),
        (3, 0, None, None),
    ]
    columns = "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "valid"
    assert rows(chat_digests(turns(spark, values)), *columns) == row_multiset(
        (
            None,
            2,
            sha256(f"user\n\nassistant\n{long_text}\n"),
            len(long_text),
            sha256(long_text),
            True,
        ),
        (1, 2, sha256("user\ny\nassistant\nx\n"), 1, sha256("x"), False),
        (2, 3, sha256("user\na\nuser\na\nuser\nb\n"), 0, sha256(""), False),
        (3, 1, sha256("\n\n"), 0, sha256(""), False),
    )
    assert not rows(chat_digests(turns(spark, [])))


def test_blocks_are_bounded_and_concatenate_to_full_conversations(spark):
    values = [
        (1, turn, ("user", "assistant")[turn % 2], f"</s>{turn}")
        for turn in range(-6, 500)
    ]
    values += [
        (2, 40, "user", None),
        (2, 40, "user", None),
        (2, None, "assistant", "x"),
        (None, None, None, ""),
    ]
    turns_df = turns(spark, values).withColumn("block", F.lit("extra"))
    blocks = (
        INSTRUCTION_TEMPLATE.format_blocks(turns_df, 8)
        .orderBy(F.asc_nulls_last("block"))
        .collect()
    )
    assert max(len(block.segments) for block in blocks) == 3 * 8
    for conversation in INSTRUCTION_TEMPLATE.format(turns_df).collect():
        conv_blocks = [
            block for block in blocks if block.conv_id == conversation.conv_id
        ]
        assert [
            segment for block in conv_blocks for segment in block.segments
        ] == conversation.segments
        assert (
            "".join(block.formatted for block in conv_blocks) == conversation.formatted
        )
        assert {(block.valid, block.error_turn) for block in conv_blocks} == {
            (conversation.valid, conversation.error_turn)
        }
    assert not rows(INSTRUCTION_TEMPLATE.format_blocks(turns(spark, [])))


@pytest.mark.parametrize(
    "change",
    [{"begin": "[INST]"}, {"begin": "###"}, {"begin": "INST"}, {"first": ("tool",)}],
)
def test_rejects_ambiguous_templates(change):
    with pytest.raises(ValueError):
        replace(INSTRUCTION_TEMPLATE, **change)
