"""Tests for chat template formatting. All conversations are synthetic."""

import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from fareloom.llm import chat
from fareloom.llm.chat import INSTRUCT, Role, format_conversations, format_parts
from fareloom.sources.tables import create_report_table
from tests.compare import to_tuples
from tests.llm.texts import with_conflicting_columns

TURN_COLUMNS = ("conv_id", "turn", "role", "text")


def make_turns_df(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    turns = create_report_table(
        spark, [dict(zip(TURN_COLUMNS, row)) for row in rows], schema
    )
    return with_conflicting_columns(turns)


def parse_formatted_chats(formatted, template=INSTRUCT):
    turns = chat.parse_turns(col("text"), template).alias("turns")
    trainable_text = chat.extract_trainable_text(col("segments")).alias("learned")
    rows = formatted.select("conv_id", turns, trainable_text).collect()
    return {row.conv_id: (list(map(tuple, row.turns)), row.learned) for row in rows}


def test_escapes_markers_and_sets_loss_mask(spark):
    rows = [(1, 1, "assistant", "a</s>\\"), (1, 0, "user", "[INST]")]
    (result,) = format_conversations(make_turns_df(spark, rows)).collect()
    assert result.text == "<s>[INST][\\INST][/INST][ANSWER]a<\\/s>\\\\</s>"
    assert [segment.text for segment in result.segments if segment.loss] == [
        "a<\\/s>\\\\"
    ]


def test_state_machine_validates_turn_order_across_parts(spark, monkeypatch):
    monkeypatch.setattr(chat, "TURNS_PER_PART", 3)
    roles = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "-": None}
    valid = ["ua", "suaua", "ua" * 20]
    invalid = ["a", "uau", "uauua", "uasua", "uta", "ua-", "s"]
    role_orders = list(enumerate(valid + invalid))
    rows = [
        (conv_id, n, roles[role], "x")
        for conv_id, order in role_orders
        for n, role in enumerate(order)
    ]
    parts = format_parts(make_turns_df(spark, rows)).collect()
    expected = {(conv_id, order in valid) for conv_id, order in role_orders}
    assert {(part.conv_id, part.valid) for part in parts} == expected
    assert max(len(part.segments) for part in parts) == 1 + 3 * 3


def test_validity_propagates_through_nested_sections(spark, monkeypatch):
    monkeypatch.setattr(chat, "TURNS_PER_PART", 3)
    monkeypatch.setattr(chat, "PARTS_PER_SECTION", 4)
    alternating = [(n, ("user", "assistant")[n % 2], str(n)) for n in range(-20, 100)]
    conversations = {
        1: alternating,
        2: alternating[:70] + alternating[71:],
        3: alternating[:2],
    }
    conversations[None] = [*alternating[:-1], (None, "assistant", "last")]
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    results = format_conversations(make_turns_df(spark, rows)).collect()
    assert {row.conv_id: row.valid for row in results} == {
        1: True,
        2: False,
        3: True,
        None: True,
    }
    for row in results:
        assert row.text.rindex("<s>") == 0
        assert [segment.text for segment in row.segments[2::3]] == [
            text for *_, text in conversations[row.conv_id]
        ]


def test_splits_conversation_with_duplicate_turn_numbers_into_parts(spark, monkeypatch):
    monkeypatch.setattr(chat, "TURNS_PER_PART", 8)
    monkeypatch.setattr(chat, "MAX_ROWS_PER_PART", 16)
    skewed_turns = [(0, "assistant", f"{n:03}") for n in range(50)] + [
        (0, "user", "again")
    ] * 50
    skewed_turns += [(1, "assistant", "next")] + [(None, "user", "unnumbered")] * 30
    rows = [(None, *turn) for turn in skewed_turns[::-1]] + [
        (1, 0, "user", "q"),
        (1, 1, "assistant", "a"),
    ]
    parts = format_parts(make_turns_df(spark, rows)).orderBy("part").collect()
    skewed_parts = [part for part in parts if part.conv_id is None]
    assert {(part.conv_id, part.valid, part.n_parts) for part in parts} == {
        (None, False, len(skewed_parts)),
        (1, True, 1),
    }
    assert max(len(part.segments) for part in skewed_parts) <= 1 + 3 * 8
    segments = [segment.text for part in skewed_parts for segment in part.segments]
    assert segments[2::3] == [text for *_, text in skewed_turns]


def test_text_with_full_and_partial_markers_round_trips(spark):
    rng = random.Random(0)
    fragments = [
        *INSTRUCT.markers,
        "\\",
        "[",
        "<",
        "/s>",
        "INST]",
        "$1",
        "\n",
        "\r",
        "🚕",
        "",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    def make_turn():
        return (
            rng.choice(["user", "assistant", "system", make_adversarial_text()]),
            make_adversarial_text(),
        )

    conversations = {
        conv_id: [make_turn() for _ in range(rng.choice([1, 5, 600]))]
        for conv_id in range(30)
    }
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    assert parse_formatted_chats(format_conversations(make_turns_df(spark, rows))) == {
        conv_id: (turns, "".join(text for role, text in turns if role == "assistant"))
        for conv_id, turns in conversations.items()
    }


def test_handles_nulls_ties_duplicates_and_long_text(spark):
    long_text = "</s>x" * 100_000
    sorted_turns = [(-300, None, None), (0, "user", "a"), (0, "user", "b")]
    sorted_turns += [(2, "assistant", "twice")] * 2 + [(None, "user", "last")]
    rows = [(1, *turn) for turn in reversed(sorted_turns)] + [
        (None, None, "assistant", long_text)
    ]
    expected_turns = [(role or "", text or "") for _, role, text in sorted_turns]
    expected = {
        1: (expected_turns, "twicetwice"),
        None: ([("assistant", long_text)], long_text),
    }
    assert (
        parse_formatted_chats(format_conversations(make_turns_df(spark, rows)))
        == expected
    )


def test_custom_template_can_include_closing_marker_in_loss(spark):
    roles = {"bot": Role("<|bot|>", "<|end|>", loss=True, closing_loss=True)}
    template = chat.Template(roles, {"start": {"bot": "start"}}, accepting=("start",))
    formatted = format_conversations(
        make_turns_df(spark, [(1, 0, "bot", "hi")]), template
    )
    assert to_tuples(formatted.select("valid", "text")) == [
        (True, "<s><|bot|>hi<|end|>")
    ]
    assert parse_formatted_chats(formatted, template) == {
        1: ([("bot", "hi")], "hi<|end|>")
    }


@pytest.mark.parametrize("marker", ["", "#", "a\\b", "[INST]", "INST", "]x", "##"])
def test_rejects_ambiguous_markers(marker):
    with pytest.raises(ValueError):
        replace(INSTRUCT, beginning=marker)


def test_handles_empty_input(spark):
    assert format_conversations(make_turns_df(spark, [])).collect() == []
