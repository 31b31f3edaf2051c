"""Tests for encoding calls and Bronze rows as messages, verified with Python's JSON parser."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from meterlake.operators.encoding import encode_bronze_messages
from meterlake.operators.events import Events
from meterlake.operators.validation import get_accepted_events, check
from meterlake.queries import load_reference_sql
from meterlake.queries.ingestion import publish_call_events, replay_bronze_events
from meterlake.schemas import PROMPT_EVENT_SCHEMA, RESPONSE_EVENT_SCHEMA
from tests.builders import make_message, messages, encode_payload, prompt, response
from tests.compare import collect_rows, run_sql

PARAMETRIZE_ARCHIVES = pytest.mark.parametrize("archive", ["export", "odd_archive"])


def count_topic_events(topics_and_events) -> Counter:
    return Counter(
        (topic, json.dumps(event, sort_keys=True)) for topic, event in topics_and_events
    )


def drop_null_fields(fields: dict | None) -> dict:
    return {name: value for name, value in (fields or {}).items() if value is not None}


@PARAMETRIZE_ARCHIVES
def test_calls_are_published_as_prompt_and_response_events(spark, request, archive):
    folder = request.getfixturevalue(archive)
    expected = []
    for call in run_sql(folder, load_reference_sql("enriched_calls")).to_pylist():
        call.update(event_type="prompt", ts=f"{call['started_at'].isoformat()}+00:00")
        expected.append(
            ("llm.prompts", {name: call[name] for name in PROMPT_EVENT_SCHEMA})
        )
        if call["finished_at"]:
            call.update(
                event_type="response", ts=f"{call['finished_at'].isoformat()}+00:00"
            )
            call.update(flags=drop_null_fields(call["flags"]))
            expected.append(
                ("llm.responses", {name: call[name] for name in RESPONSE_EVENT_SCHEMA})
            )

    rows = publish_call_events(spark, folder).toArrow().to_pylist()

    assert count_topic_events(
        (row["topic"], json.loads(row["payload"])) for row in rows
    ) == count_topic_events(expected)
    assert any("équipe" in row["payload"] for row in rows)
    for row in rows:
        event = json.loads(row["payload"])
        assert all(
            row[name] == event.get(name) for name in row.keys() - {"topic", "payload"}
        )


@PARAMETRIZE_ARCHIVES
def test_replayed_messages_decode_to_the_archived_rows(spark, request, archive):
    folder = request.getfixturevalue(archive)
    expected = []
    for kind in ("prompts", "responses"):
        sql = f"SELECT * EXCLUDE (arrival_date, arrival_hour) FROM bronze_{kind}"
        for row in run_sql(folder, sql).to_pylist():
            event = drop_null_fields(row)
            if kind == "responses":
                event.update(
                    total_cost_usd=row["total_cost_usd"],
                    flags=drop_null_fields(row["flags"]),
                )
            expected.append((f"llm.{kind}", event))

    rows = collect_rows(replay_bronze_events(spark, folder))

    assert count_topic_events(
        (row[0], json.loads(row[-1])) for row in rows
    ) == count_topic_events(expected)
    for _, prompt_id, ts, field_count, payload in rows:
        event = json.loads(payload)
        assert (prompt_id, ts, field_count) == (
            event["prompt_id"],
            event["ts"],
            len(event),
        )


def test_replay_preserves_undeclared_fields(spark):
    input_events = [
        prompt(**{'odd "key"\\': [1, {"a": None}], "note": None}),
        response(
            flags={"toxicity": "true", "pii_leak": False, "review": {"score": 3}},
            attempt=2,
        ),
        response(flags={}),
    ]
    rows = [make_message(event, offset) for offset, event in enumerate(input_events)]

    replayed = collect_rows(
        encode_bronze_messages(
            Events.unstack(get_accepted_events(check(messages(spark, rows))))
        )
    )

    expected = (
        (row["topic"], json.loads(encode_payload(event)))
        for row, event in zip(rows, input_events)
    )
    assert count_topic_events(
        (topic, json.loads(payload)) for topic, payload in replayed
    ) == count_topic_events(expected)
