"""Builders for small test tables. All names, texts and addresses are synthetic."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from meterlake import schemas
from meterlake.operators.events import Events

ABSENT = object()

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(8, 5)": pa.decimal128(8, 5),
    schemas.FLAGS_TYPE: pa.struct({flag: pa.bool_() for flag in schemas.SAFETY_FLAGS}),
}
_CALLER = {"user_id": "u1", "team": "search", "model": "m-4.1"}
_ARRIVAL = {"arrival_date": date(2024, 1, 1), "arrival_hour": "10"}
_METRICS = {
    "latency_ms": 100,
    "tokens_in": 10,
    "tokens_out": 20,
    "total_cost_usd": 0.001,
    "http_status": 200,
    "flags": dict.fromkeys(schemas.SAFETY_FLAGS, False),
}


def prompt(prompt_id="p1", ts="2024-01-01T10:00:00+00:00", **changes) -> dict:
    text_fields = {"prompt": "hello there", "prompt_hash": "h1"}
    header = {"event_type": "prompt", "ts": ts, "prompt_id": prompt_id}
    return {**header, **_CALLER, **text_fields, **_ARRIVAL, **changes}


def response(prompt_id="p1", ts="2024-01-01T10:00:01+00:00", **changes) -> dict:
    header = {"event_type": "response", "ts": ts, "prompt_id": prompt_id}
    return {**header, **_CALLER, **_METRICS, **_ARRIVAL, **changes}


def make_call(prompt_id="c1", started_at=datetime(2024, 1, 1, 10), **changes) -> dict:
    log_fields = {
        "prompt": "hello there",
        "finished_at": started_at,
        "price_per_1k": Decimal("0.02"),
    }
    key_fields = {"prompt_id": prompt_id, "started_at": started_at}
    return {**key_fields, **_CALLER, **_METRICS, **log_fields, **changes}


def encode_payload(event: dict) -> bytes:
    """Serialize an event as a producer's JSON payload, omitting fields set to ``ABSENT``."""
    payload = {k: v for k, v in event.items() if v is not ABSENT and k not in _ARRIVAL}
    return json.dumps(payload, ensure_ascii=False).encode()


def make_message(content: dict | bytes | None, offset_no=0, **changes) -> dict:
    """Build a message, routing an event to its matching topic and raw bytes to the prompts topic."""
    topics = schemas.TopicNames()
    is_event = isinstance(content, dict)
    return {
        "topic": (
            topics.responses if is_event and "latency_ms" in content else topics.prompts
        ),
        "partition_no": 0,
        "offset_no": offset_no,
        "arrived_at": datetime(2024, 1, 5, 7, 10),
        "payload": encode_payload(content) if is_event else content,
        **changes,
    }


def make_arrow_table(rows: Sequence[dict], schema: schemas.Schema) -> pa.Table:
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in schema.items()}
    )
    return pa.Table.from_pylist(list(rows), arrow_schema)


def make_df(
    spark: SparkSession, rows: Sequence[dict | tuple], schema: schemas.Schema
) -> DataFrame:
    records = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]
    return spark.createDataFrame(
        make_arrow_table(records, schema), schemas.to_ddl(schema)
    )


def events(
    spark: SparkSession, prompts: Sequence[dict], responses: Sequence[dict] = ()
) -> Events:
    return Events(
        make_df(spark, prompts, schemas.ARCHIVED_PROMPTS_SCHEMA),
        make_df(spark, responses, schemas.ARCHIVED_RESPONSES_SCHEMA),
    )


def messages(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    return make_df(spark, rows, schemas.MESSAGE_SCHEMA)


def make_example_events(
    spark: SparkSession, extra_responses: Sequence[dict] = ()
) -> Events:
    """Build six calls: successful, failed, unanswered, spanning midnight, answered twice, and a day's only call."""

    def make_response(
        prompt_id: str, ts: str, latency_ms: int, cost: float, **changes
    ) -> dict:
        return response(
            prompt_id, ts, latency_ms=latency_ms, total_cost_usd=cost, **changes
        )

    prompts = [
        prompt("p1", "2024-01-01T10:00:00"),
        prompt("p2", "2024-01-01T11:00:00"),
        prompt("p3", "2024-01-01T12:00:00"),
        prompt("p4", "2024-01-01T23:59:59"),
        prompt("p5", "2024-01-01T09:00:00", model="m-mini"),
        prompt("p6", "2024-01-03T09:00:00", model="m-mini"),
    ]
    responses = [
        make_response("p1", "2024-01-01T10:00:01", 100, 0.001, model="another"),
        make_response("p2", "2024-01-01T11:00:01", 300, 0.002, http_status=429),
        make_response("p4", "2024-01-02T00:00:01", 2000, 0.004),
        make_response("p5", "2024-01-01T09:00:01", 500, 0.0005, http_status=500),
        make_response("p5", "2024-01-01T09:00:03", 702, 0.0015),
        make_response("p9", "2024-01-01T08:00:00", 900, 0.009),
    ]
    return events(spark, prompts, [*responses, *extra_responses])


EXPECTED_EXAMPLE_GOLD = [
    (date(2024, 1, 1), "m-4.1", 3, 300, 0.003, 2 / 3),
    (date(2024, 1, 1), "m-mini", 2, 702, 0.002, 0.5),
    (date(2024, 1, 2), "m-4.1", 1, 2000, 0.004, 0.0),
    (date(2024, 1, 3), "m-mini", 1, None, 0.0, 1.0),
]
