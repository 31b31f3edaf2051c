"""Event and table schemas, as mappings from column name to Spark SQL type.

Timestamps are ``timestamp_ntz`` and hold UTC, so no result depends on a time zone setting.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

Schema = Mapping[str, str]

PROMPTS = "prompts"
RESPONSES = "responses"
REJECTS = "rejects"

SAFETY_FLAGS = ("toxicity", "prompt_injection", "pii_leak")
FLAGS_TYPE = f"struct<{', '.join(f'{flag}: boolean' for flag in SAFETY_FLAGS)}>"
# Maps keys not declared in any schema to their JSON-encoded values.
JSON_MEMBERS_TYPE = "map<string, string>"

POSITION_FIELDS = {"topic": "string", "partition_no": "int", "offset_no": "bigint"}
ARRIVAL_FIELDS = {"arrival_date": "date", "arrival_hour": "string"}
EVENT_HOUR_FIELDS = {"day": "date", "hour": "string"}
CALLER_FIELDS = {"user_id": "string", "team": "string", "model": "string"}
METRIC_FIELDS = {
    "latency_ms": "bigint",
    "tokens_in": "bigint",
    "tokens_out": "bigint",
    "total_cost_usd": "double",
    "http_status": "bigint",
}

MESSAGE_SCHEMA = {**POSITION_FIELDS, "arrived_at": "timestamp_ntz", "payload": "binary"}

# The fields that a producer must send for each kind of event.
EVENT_HEADER_FIELDS = {
    "event_type": "string",
    "ts": "string",
    "prompt_id": "string",
    **CALLER_FIELDS,
}
PROMPT_EVENT_SCHEMA = {
    **EVENT_HEADER_FIELDS,
    "prompt": "string",
    "prompt_hash": "string",
}
RESPONSE_EVENT_SCHEMA = {**EVENT_HEADER_FIELDS, **METRIC_FIELDS, "flags": FLAGS_TYPE}
EVENT_SCHEMAS = {PROMPTS: PROMPT_EVENT_SCHEMA, RESPONSES: RESPONSE_EVENT_SCHEMA}
# The value that ``event_type`` must contain for each kind of event.
EVENT_TYPE_BY_KIND = {PROMPTS: "prompt", RESPONSES: "response"}

# Lineage metadata. The position fields and ``run_no`` are null for rows loaded from an archive.
LINEAGE_FIELDS = {**POSITION_FIELDS, "run_no": "int", **ARRIVAL_FIELDS}
BRONZE_PROMPTS_SCHEMA = {
    **PROMPT_EVENT_SCHEMA,
    "extra": JSON_MEMBERS_TYPE,
    **LINEAGE_FIELDS,
}
BRONZE_RESPONSES_SCHEMA = {
    **RESPONSE_EVENT_SCHEMA,
    "extra_flags": JSON_MEMBERS_TYPE,
    "extra": JSON_MEMBERS_TYPE,
    **LINEAGE_FIELDS,
}
BRONZE_SCHEMAS = {PROMPTS: BRONZE_PROMPTS_SCHEMA, RESPONSES: BRONZE_RESPONSES_SCHEMA}
REJECTED_MESSAGES_SCHEMA = {
    "errors": "array<struct<field: string, reason: string>>",
    "payload_sha256": "string",
    **LINEAGE_FIELDS,
}
# A message of any kind after validation. ``store`` names its destination table.
CHECKED_MESSAGES_SCHEMA = {
    "store": "string",
    **BRONZE_PROMPTS_SCHEMA,
    **BRONZE_RESPONSES_SCHEMA,
    **REJECTED_MESSAGES_SCHEMA,
}
QUARANTINE_SCHEMA = {
    "kind": "string",
    "prompt_id": "string",
    "ts": "string",
    **ARRIVAL_FIELDS,
}

SESSION_SCHEMA = {
    "prompt_id": "string",
    **CALLER_FIELDS,
    "prompt_ts": "timestamp_ntz",
    "response_ts": "timestamp_ntz",
    **METRIC_FIELDS,
    "day": "date",
}
SILVER_SCHEMA = {**SESSION_SCHEMA, "load_no": "int"}
GOLD_SCHEMA = {
    "day": "date",
    "model": "string",
    "requests": "bigint",
    "p95_latency_ms": "bigint",
    "total_cost_usd": "double",
    "error_rate": "double",
}

CALL_LOG_SCHEMA = {
    "prompt_id": "string",
    **CALLER_FIELDS,
    "prompt": "string",
    "started_at": "timestamp_ntz",
    "finished_at": "timestamp_ntz",
    "latency_ms": "bigint",
    "tokens_out": "bigint",
    "price_per_1k": "decimal(8, 5)",
    "http_status": "bigint",
    "flags": FLAGS_TYPE,
}
PRICE_LIST_SCHEMA = {
    "model": "string",
    "list_price": CALL_LOG_SCHEMA["price_per_1k"],
    "price_day": "date",
}
ARCHIVED_PROMPTS_SCHEMA = {
    **PROMPT_EVENT_SCHEMA,
    "parent_prompt_id": "string",
    "region": "string",
    **ARRIVAL_FIELDS,
}
ARCHIVED_RESPONSES_SCHEMA = {
    **RESPONSE_EVENT_SCHEMA,
    "region": "string",
    **ARRIVAL_FIELDS,
}


class TopicNames(NamedTuple):
    """Topic names for each kind of event."""

    prompts: str = "llm.prompts"
    responses: str = "llm.responses"


def to_ddl(schema: Schema) -> str:
    """Convert a schema mapping to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())
