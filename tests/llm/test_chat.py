"""Tests for chat formatting, validation and round-tripping. All conversations are synthetic."""

import random
from dataclasses import replace
from hashlib import sha256

import pytest

from crosstide.llm.chat import (
    INSTRUCT_TEMPLATE,
    ChatTemplate,
    Role,
    audit_chats,
    drop_invalid_conversations,
    format_chats,
    explode_ordered_segments,
    validate_turns,
)
from tests.llm.corpus import TURNS_SCHEMA, table, with_conflicting_columns

pytestmark = pytest.mark.usefixtures("many_partitions")


def expected_digests(turns):
    """Return the expected audit counts and digests for ordered (role, text) pairs."""
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    loss_text = "".join(text or "" for role, text in turns if role == "assistant")
    return (
        len(turns),
        sha256(transcript.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )


def test_segments_contain_markers_escaped_text_and_loss_flags(spark):
    turns = [
        (1, 20, "assistant", "No </s>."),
        (1, 3, "user", "Hi"),
        (1, -1, "system", None),
    ]
    segments = explode_ordered_segments(
        format_chats(table(spark, turns, TURNS_SCHEMA))
    ).collect()
    assert (
        "|".join(row.text for row in segments)
        == "<s>|[SYS]||[/SYS]|[INST]|Hi|[/INST]|[ANS]|No <␛/s>.|</s>"
    )
    assert [row.text for row in segments if row.loss] == ["No <␛/s>."] and not any(
        row.error for row in segments
    )


def test_state_machine_reports_first_error(spark):
    cases = {
        "user assistant user assistant": None,
        "system user assistant": None,
        "assistant": "out of turn",
        "user user assistant": "out of turn",
        "user assistant system user assistant": "out of turn",
        "user tool assistant": "unknown role",
        "user assistant user": "unfinished",
    }
    turns = [
        (n, turn, role, "")
        for n, roles in enumerate(cases)
        for turn, role in enumerate(roles.split())
    ]
    segments_df = format_chats(table(spark, turns, TURNS_SCHEMA))
    assert [
        row.error for row in audit_chats(segments_df).orderBy("conv_id").collect()
    ] == list(cases.values())
    assert {
        row.conv_id for row in drop_invalid_conversations(segments_df).collect()
    } == {0, 1}


def test_validates_each_turn_against_previous_state(spark):
    turns = [
        (0, "user"),
        (0, "user"),
        (1, "tool"),
        (2, "assistant"),
        (3, "user"),
        (4, "assistant"),
        (None, "user"),
    ]
    turns_df = table(
        spark, [(1, *turn, "") for turn in reversed(turns)], TURNS_SCHEMA
    ).drop("text")
    errors = [row.error for row in validate_turns(turns_df).orderBy("rank").collect()]
    assert errors == [
        None,
        "out of turn",
        "unknown role",
        "out of turn",
        None,
        None,
        "unfinished",
    ]


def test_formatting_does_not_shuffle_text(spark, capsys):
    format_chats(
        table(spark, [(1, 0, "user", "Hi")], TURNS_SCHEMA).checkpoint()
    ).explain("formatted")
    shuffles = [
        node for node in capsys.readouterr().out.split("\n\n") if ") Exchange" in node
    ]
    assert shuffles and not any(
        "text#" in node or "segments#" in node for node in shuffles
    )


def test_long_conversation_with_control_strings_round_trips(spark):
    rng = random.Random(0)
    fragments = [
        *INSTRUCT_TEMPLATE.markers,
        "␛",
        "<",
        "[",
        "/s>",
        "INST]",
        "\n",
        "\\",
        "$1",
        "😀",
    ]
    turns = [
        (("user", "assistant")[n % 2], "".join(rng.choices(fragments, k=n % 7)))
        for n in range(600)
    ]
    segments_df = format_chats(
        table(spark, [(1, n, *turn) for n, turn in enumerate(turns)], TURNS_SCHEMA)
    )
    (row,) = audit_chats(segments_df).collect()
    assert row[1:5] == expected_digests(turns) and row.error is None
    loss_segments = explode_ordered_segments(segments_df).filter("loss").collect()
    assert len(loss_segments) == 300 and not any(
        marker in row.text
        for row in loss_segments
        for marker in INSTRUCT_TEMPLATE.markers
    )


def test_nulls_ties_and_duplicates_are_ordered_deterministically(spark):
    turns = [
        (0, None, "a"),
        (0, "user", "a"),
        (0, "user", "a"),
        (1, "[/ROLE]", "x" * 300_000),
    ]
    turns.append((None, "assistant", None))
    rows = [(conv_id, *turn) for conv_id in (None, 5) for turn in reversed(turns)]
    audits = audit_chats(
        format_chats(with_conflicting_columns(table(spark, rows, TURNS_SCHEMA)))
    ).collect()
    assert {row.conv_id: row[1:5] for row in audits} == dict.fromkeys(
        (None, 5), expected_digests([turn[1:] for turn in turns])
    )
    assert audit_chats(format_chats(table(spark, [], TURNS_SCHEMA))).collect() == []


def test_supports_custom_template(spark):
    narrator = Role(
        "<|go|>", "<|end|>", ("any",), "any", loss_on_text=True, loss_on_closing=True
    )
    template = ChatTemplate(
        "<|bos|>",
        {"narrator": narrator},
        initial="any",
        accepting=("any",),
        escape="\\",
    )
    segments_df = format_chats(
        table(spark, [(1, 0, "narrator", r"\<|end|>")], TURNS_SCHEMA), template
    )
    assert [
        row.text
        for row in explode_ordered_segments(segments_df).filter("loss").collect()
    ] == [r"\\<\|end|>", "<|end|>"]
    with pytest.raises(ValueError):
        replace(template, begin="<|")
