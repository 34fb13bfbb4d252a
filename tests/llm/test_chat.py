"""Tests for chat formatting and parsing. All conversations are synthetic."""

import random
import re

import pytest

from tablewright.llm.chat import ChatTemplate, format_conversations, parse_conversations
from tests.support import assert_rows_equal

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def test_turns_are_sorted_merged_escaped_and_masked(cluttered, capsys):
    rows = [
        (1, 2, "assistant", "é <|end|>"),
        (1, 0, "system", "a<b"),
        (1, 1, "user", "</s>"),
    ]
    rows.append((1, 3, "assistant", "ok"))
    formatted = format_conversations(cluttered(TURN_SCHEMA, rows))
    (row,) = formatted.collect()
    assert row.formatted == (
        r"<|turn|>system<|text|>a<b<|end|><|turn|>user<|text|><\/s><|end|>"
        r"<|turn|>assistant<|text|>é <\|end|><|more|>ok<|end|>"
    )
    masked = [
        row.formatted.encode()[start : start + length].decode()
        for start, length in row.loss_spans
    ]
    assert masked == [r"é <\|end|>", "ok"] and row.n_messages == 3
    parse_conversations(formatted).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[INST]", "[/INST]", "[+]", "</s>", ())]
)
def test_round_trip_preserves_control_strings(cluttered, template):
    rng = random.Random(0)
    parts = [
        *template.controls,
        *(c[1:] for c in template.controls),
        "<",
        "[",
        "\\",
        "\n",
        "😀",
        "$1",
        " x",
    ]

    def random_text():
        return "".join(rng.choices(parts, k=rng.randrange(7)))

    lengths = [*range(1, 12), 63, 64, 65, 128, 700]
    chats = [
        [
            (rng.choice(["user", "assistant", random_text()]), random_text())
            for _ in range(n)
        ]
        for n in lengths
    ]
    chats.append([("assistant", "é<s>" * 200_000), ("user", "\\" * 100_000)])
    rows = [
        (conv_id, position, *turn)
        for conv_id, chat in enumerate(chats)
        for position, turn in enumerate(chat)
    ]
    parsed = parse_conversations(
        format_conversations(cluttered(TURN_SCHEMA, rows), template), template
    ).collect()
    assert len(parsed) == len(chats)
    for row in parsed:
        assert list(map(tuple, row.turns)) == chats[row.conv_id]
        assert row.loss_text == "".join(
            text for role, text in chats[row.conv_id] if role == "assistant"
        )


def test_handles_nulls_ties_and_duplicate_rows(cluttered):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 0, None, "who"),
    ]
    rows += [(None, 2, "assistant", None)] * 2
    (row,) = parse_conversations(
        format_conversations(cluttered(TURN_SCHEMA, rows))
    ).collect()
    assert [turn.text for turn in row.turns] == [
        "who",
        "a",
        "b",
        "",
        "",
        "last",
    ] and row.turns[0].role == ""
    assert (row.conv_id, row.n_messages, len(row.loss_spans), row.loss_text) == (
        None,
        4,
        2,
        "",
    )


def test_splits_long_conversation_into_parts(cluttered):
    turns = cluttered(
        TURN_SCHEMA, [(7, turn, "assistant", str(turn)) for turn in range(5)]
    )
    parts = parse_conversations(format_conversations(turns, turns_per_part=2))
    assert_rows_equal(
        parts.select("part", "loss_text"), [(0, "01"), (1, "23"), (2, "4")]
    )


def test_empty_input(cluttered):
    assert parse_conversations(
        format_conversations(cluttered(TURN_SCHEMA, []))
    ).isEmpty()


@pytest.mark.parametrize(
    "change", [{"end": "#"}, {"end": r"<\e>"}, {"end": "<<end>>"}, {"end": "<|turn|>!"}]
)
def test_rejects_ambiguous_template(change):
    with pytest.raises(ValueError):
        ChatTemplate(**change)
