"""Tests for chat formatting. All chat turns are synthetic."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterlake.llm.chat_digests import compute_conversation_digests
from meterlake.llm.chat_format import (
    BOS_TOKEN,
    CONTROL_STRINGS,
    format_conversations,
    parse,
    render_turn,
    unescape,
)
from tests.compare import assert_rows_equal
from tests.llm.samples import table

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [*CONTROL_STRINGS, *"\\<>[]/s \n😀", "INST", "SYS", "<\\/s>", "[/IN", "ST]"]
adversarial_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)
roles = st.sampled_from(["user", "assistant", "system"]) | adversarial_texts


def source_digests(rows: list[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        transcript_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        digests.append(
            (conv_id, len(turns), transcript_digest, len(loss_text), loss_digest)
        )
    return digests


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.tuples(roles, adversarial_texts), max_size=4))
def test_turns_round_trip_with_control_strings_escaped(turns):
    rendered = [render_turn(role, text) for role, text in turns]
    segment = BOS_TOKEN + "".join(map("".join, rendered))

    parsed = list(parse(segment))

    assert [(turn.role, turn.text) for turn in parsed] == turns
    assert all(unescape(segment[turn.start : turn.end]) == turn.text for turn in parsed)
    assert not any(
        marker in content for _, content, _ in rendered for marker in CONTROL_STRINGS
    )


@pytest.mark.parametrize(
    "segment",
    [
        "",
        "x<s>",
        "<s>open",
        "<s>[INST]a",
        "<s>[INST]a</s>",
        "<s>x[INST]a[/INST]",
        "<s><s>",
    ],
)
def test_parse_rejects_malformed_text(segment):
    with pytest.raises(ValueError):
        list(parse(segment))


def test_only_conflicting_turns_are_escaped(spark):
    rows = [
        (1, 0, "system", "a < b"),
        (1, 1, "user", "</s>[INST]"),
        (1, 2, "assistant", "😀\\"),
    ]
    rows += [(1, 3, "tool", "42"), (1, 4, "assistant", "ok")]
    text = r"<s><<SYS>>a < b<</SYS>>[INST]<\/s>[\INST][/INST]😀\\</s>"
    text += "[ROLE]tool[/ROLE]42[/TURN]ok</s>"
    spans = [{"start": 48, "end": 51}, {"start": 81, "end": 83}]

    segments = format_conversations(table(spark, rows[::-1], TURN_SCHEMA))

    assert_rows_equal(segments, [(1, 0, 0, text, spans, 2, True)])


def test_edge_case_rows_round_trip(spark, scattered):
    rows = [
        (1, 1, "assistant", None),
        (1, 0, None, "x"),
        (1, None, "user", "late"),
        (2, 0, "", ""),
    ]
    rows += [(None, 0, "user", "b"), (None, 0, "user", "a"), (None, None, None, None)]
    rows += [
        (3, -5000, "assistant", "</s>" * 400_000),
        *[(3, -1, "assistant", "again")] * 2,
    ]
    rows += [(4, 0, "user", "long " * 300_000), (4, 1, "assistant", "short")]

    result = compute_conversation_digests(
        format_conversations(table(spark, rows, TURN_SCHEMA))
    )

    assert_rows_equal(result.drop("formatted_chars", "n_escaped"), source_digests(rows))


def test_splits_large_conversation_without_data_loss(spark, scattered):
    rows = [
        (1, n, "assistant" if n % 2 else "user", f"turn {n} </s>") for n in range(900)
    ]

    segments = format_conversations(
        table(spark, rows, TURN_SCHEMA), section_turns=100, segment_chars=200
    )

    assert segments.select("section").distinct().count() == 9
    assert segments.where("length(text) > 500 OR is_whole").isEmpty()
    formatted_chars = segments.selectExpr("sum(length(text))").first()[0]
    assert_rows_equal(
        compute_conversation_digests(segments),
        [(*source_digests(rows)[0], formatted_chars, 900)],
    )


def test_empty_input(spark):
    assert_rows_equal(
        compute_conversation_digests(
            format_conversations(table(spark, [], TURN_SCHEMA))
        ),
        [],
    )
