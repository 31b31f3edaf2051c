"""Validate raw messages into accepted events and rejects. Every step is row-level."""

from __future__ import annotations

from codecs import BOM_UTF8
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    create_map,
    expr,
    get,
    lit,
    map_filter,
    sha2,
    size,
    struct,
    substr,
    substring,
    transform,
    translate,
    try_validate_utf8,
    when,
)

from meterlake.functions import json_values
from meterlake.functions.evaluation import evaluate_once
from meterlake.functions.json_values import has_member, get_member
from meterlake.functions.metering import prompt_fingerprint
from meterlake.functions.redaction import redact
from meterlake.functions.times import arrival_partition_columns
from meterlake.schemas import (
    EVENT_SCHEMAS,
    EVENT_TYPE_BY_KIND,
    FLAGS_TYPE,
    POSITION_FIELDS,
    PROMPT_EVENT_SCHEMA,
    PROMPTS,
    REJECTS,
    RESPONSE_EVENT_SCHEMA,
    RESPONSES,
    SAFETY_FLAGS,
    TopicNames,
)

_ALL_FIELDS = {**PROMPT_EVENT_SCHEMA, **RESPONSE_EVENT_SCHEMA}
_CONVERSIONS = {
    "string": json_values.as_string,
    "bigint": json_values.as_integer,
    "double": json_values.as_float,
    FLAGS_TYPE: json_values.as_members,
}


def decode(messages: DataFrame, topics: TopicNames = TopicNames()) -> DataFrame:
    """Add ``kind``, the top-level ``members`` of the payload, and the ``outcome`` of decoding it.

    The kind depends only on the topic: any message not on the prompts topic is a response. The
    outcome is ``ok``, ``no_payload``, ``bad_utf8``, ``bad_json`` or ``not_object``.
    """
    text, items = col("text"), col("items")
    members = json_values.deduplicate_keys(get(items, 0))
    outcome = (
        when(col("members").isNotNull(), "ok")
        .when(col("payload").isNull(), "no_payload")
        .when(text.isNull(), "bad_utf8")
        .when(
            json_values.is_valid_parse(
                json_values.parse_with_sentinel(text, "string"), text
            ),
            "not_object",
        )
        .otherwise("bad_json")
    )
    kind = when(col("topic") == topics.prompts, PROMPTS).otherwise(RESPONSES)
    return (
        messages.withColumn("text", try_validate_utf8(col("payload").cast("string")))
        .withColumn("text", json_values.mark_strings(text))
        .withColumn("items", json_values.parse_with_sentinel(text))
        .withColumn("members", when(json_values.is_valid_parse(items, text), members))
        .withColumns({"kind": kind, "outcome": outcome})
        .drop("text", "items")
    )


def check(messages: DataFrame, topics: TopicNames = TopicNames()) -> DataFrame:
    """Decode, validate and redact messages. ``store`` names each message's target table.

    A message is accepted as ``prompts`` or ``responses`` if all fields of its kind convert to
    their types; ranges and ``ts`` are not checked. Any other message is routed to ``rejects`` with
    all its ``errors``. The result has the columns of all three tables, but neither the payload nor
    an unredacted prompt.
    """
    return validate(decode(messages, topics))


def repair_and_validate(messages: DataFrame) -> DataFrame:
    """Repair known producer errors only, then validate as ``check`` does.

    A leading byte-order mark is stripped. ``event_type`` is lowercased (ASCII only) and determines
    the kind instead of the topic. A prompt's missing ``prompt_hash`` is computed from its text.
    """
    members = col("members")
    payload = col("payload")
    has_bom = substring(payload, 1, len(BOM_UTF8)) == lit(BOM_UTF8)
    without_bom = when(has_bom, substr(payload, lit(len(BOM_UTF8) + 1))).otherwise(
        payload
    )
    event_type = json_values.as_string(get_member(members, "event_type"))
    event_type = translate(event_type, ascii_uppercase, ascii_lowercase)
    is_prompt = event_type.contains(EVENT_TYPE_BY_KIND[PROMPTS])
    fingerprint = prompt_fingerprint(
        json_values.as_string(get_member(members, "prompt"))
    )
    fingerprint = when(is_prompt & ~has_member(members, "prompt_hash"), fingerprint)
    return validate(
        decode(messages.withColumn("payload", without_bom))
        .withColumn("kind", when(is_prompt, PROMPTS).otherwise(RESPONSES))
        .withColumn(
            "members",
            json_values.set_string_member(members, "prompt_hash", fingerprint),
        )
        .withColumn(
            "members", json_values.set_string_member(members, "event_type", event_type)
        )
    )


def validate(decoded: DataFrame) -> DataFrame:
    """Validate and redact the output of ``decode``. See ``check`` for the rules."""
    members = col("members")
    flags = col("flag_members")
    fields = {
        name: _CONVERSIONS[dtype](get_member(members, name))
        for name, dtype in _ALL_FIELDS.items()
    }
    fields["prompt"] = when(has_member(members, "prompt"), fields["prompt"]).otherwise(
        ""
    )
    is_rejected = size("errors") > 0
    return (
        decoded.withColumns(fields)
        .withColumn("flag_members", json_values.deduplicate_keys(col("flags")))
        .withColumn("errors", _validation_errors())
        .withColumns(
            {
                "errors": evaluate_once(col("errors")),
                "flags": extract_known_flags(flags),
            }
        )
        .select(
            *POSITION_FIELDS,
            "arrived_at",
            when(is_rejected, REJECTS).otherwise(col("kind")).alias("store"),
            *(name for name in _ALL_FIELDS if name != "prompt"),
            redact(col("prompt")).alias("prompt"),
            extract_extra_flags(flags, col("flags")).alias("extra_flags"),
            _extract_extra_fields(members).alias("extra"),
            "errors",
            when(is_rejected, sha2("payload", 256)).alias("payload_sha256"),
        )
        .withColumns(arrival_partition_columns(col("arrived_at")))
    )


def get_accepted_events(validated: DataFrame) -> DataFrame:
    """Return the accepted prompts and responses in one DataFrame with a ``kind`` column."""
    return validated.where(col("store") != REJECTS).withColumnRenamed("store", "kind")


def _validation_errors() -> Column:
    """Return one error for an undecodable payload, otherwise one per invalid field.

    Expects each field's converted value, or null, in a column of the same name.
    """

    def find_invalid_fields(kind: str) -> Column:
        checks = {name: f"{name} IS NOT NULL" for name in EVENT_SCHEMAS[kind]}
        checks["event_type"] = f"contains(event_type, '{EVENT_TYPE_BY_KIND[kind]}')"
        names = ", ".join(
            f"if({condition}, NULL, '{name}')" for name, condition in checks.items()
        )
        all_valid = " AND ".join(checks.values())
        return expr(f"if({all_valid}, array(), array_compact(array({names})))")

    def build_field_error(name: Column) -> Column:
        members = col("members")
        reason = (
            when(~has_member(members, name), "missing")
            .when(get_member(members, name).isNull(), "null_value")
            .when((name == "event_type") & col("event_type").isNotNull(), "pattern")
            .otherwise("wrong_type")
        )
        return struct(name.alias("field"), reason.alias("reason"))

    decode_errors = expr("array(struct('$' AS field, outcome AS reason))")
    field_errors = transform(_by_kind(find_invalid_fields), build_field_error)
    return when(col("outcome") == "ok", field_errors).otherwise(decode_errors)


def extract_known_flags(flags: Column) -> Column:
    """Extract an event's known safety flags into the struct that Bronze stores."""
    fields = (
        json_values.as_boolean(get_member(flags, name)).alias(name)
        for name in SAFETY_FLAGS
    )
    return struct(*fields)


def extract_extra_flags(flags: Column, known_flags: Column) -> Column:
    """Return the flags not captured in ``known_flags``: unknown names or non-boolean values."""

    def is_extra(key: Column, value: Column) -> Column:
        return (
            ~json_values.is_key_in(key, SAFETY_FLAGS)
            | json_values.as_boolean(value).isNull()
        )

    known_count = sum(
        known_flags[name].isNotNull().cast("int") for name in SAFETY_FLAGS
    )
    extra_flags = when(
        size(flags) > known_count,
        json_values.unmark_members(map_filter(flags, is_extra)),
    )
    return extra_flags.otherwise(create_map())


def _extract_extra_fields(members: Column) -> Column:
    def drop_schema_fields(kind: str) -> Column:
        return map_filter(
            members, lambda key, _: ~json_values.is_key_in(key, EVENT_SCHEMAS[kind])
        )

    return json_values.unmark_members(_by_kind(drop_schema_fields))


def _by_kind(build_expr: Callable[[str], Column]) -> Column:
    return when(col("kind") == PROMPTS, build_expr(PROMPTS)).otherwise(
        build_expr(RESPONSES)
    )
