"""Serialize calls and stored events as JSON messages with a ``topic`` and a UTF-8 ``payload``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    inline,
    lit,
    map_concat,
    struct,
    to_json,
    when,
)

from meterlake.functions.json_values import json_text, quote, append_members
from meterlake.functions.times import format_event_time
from meterlake.operators.calls import enrich
from meterlake.operators.events import Events
from meterlake.schemas import (
    BRONZE_SCHEMAS,
    EVENT_SCHEMAS,
    EVENT_TYPE_BY_KIND,
    PROMPTS,
    RESPONSES,
    SAFETY_FLAGS,
    TopicNames,
)


def encode_call_messages(
    calls: DataFrame, topics: TopicNames = TopicNames()
) -> DataFrame:
    """Encode each logged call as a prompt message, plus a response message if it finished."""

    def encode_event(kind: str, timestamp_col: str) -> Column:
        fields = {name: col(name) for name in EVENT_SCHEMAS[kind]}
        fields.update(
            event_type=lit(EVENT_TYPE_BY_KIND[kind]),
            ts=format_event_time(col(timestamp_col)),
        )
        return when(col(timestamp_col).isNotNull(), _to_json(fields))

    flags = non_null_map({name: col("flags")[name] for name in SAFETY_FLAGS})
    encoded = (
        enrich(calls)
        .withColumn("flags", flags)
        .select(
            encode_event(PROMPTS, "started_at").alias("prompt"),
            encode_event(RESPONSES, "finished_at").alias("response"),
        )
    )
    messages = array(
        struct(*_message_columns(topics.prompts, col("prompt"))),
        struct(*_message_columns(topics.responses, col("response"))),
    )
    return encoded.select(inline(messages)).where("payload IS NOT NULL")


def encode_bronze_messages(
    bronze: Events, topics: TopicNames = TopicNames()
) -> DataFrame:
    """Encode each stored Bronze row as a message, including undeclared keys and flags."""
    prompt = _to_json({name: col(name) for name in EVENT_SCHEMAS[PROMPTS]})
    prompt = append_members(prompt, col("extra"))

    flags = to_json("flags", {"ignoreNullFields": "true"})
    flags = create_map(lit("flags"), append_members(flags, col("extra_flags")))
    response = _to_json(
        {name: col(name) for name in EVENT_SCHEMAS[RESPONSES] if name != "flags"}
    )
    response = append_members(
        response, map_concat(flags, coalesce("extra", create_map()))
    )

    return bronze.prompts.select(*_message_columns(topics.prompts, prompt)).union(
        bronze.responses.select(*_message_columns(topics.responses, response))
    )


def as_bronze(archived: Events) -> Events:
    """Conform archived events to the Bronze schemas, moving undeclared columns into ``extra``."""
    return Events(
        _conform_to_bronze_schema(archived.prompts, PROMPTS),
        _conform_to_bronze_schema(archived.responses, RESPONSES),
    )


def _conform_to_bronze_schema(df: DataFrame, kind: str) -> DataFrame:
    schema = BRONZE_SCHEMAS[kind]
    extra_columns = {
        name: (quote if sql_type == "string" else json_text)(df[f"`{name}`"])
        for name, sql_type in df.dtypes
        if name not in schema
    }
    columns = {"extra": non_null_map(extra_columns), "extra_flags": create_map()}
    columns.update({name: col(name) for name in df.columns if name in schema})
    return df.select(
        *(
            columns.get(name, lit(None)).cast(sql_type).alias(name)
            for name, sql_type in schema.items()
        )
    )


def non_null_map(columns: Mapping[str, Column]) -> Column:
    """Build a map from the given columns, omitting null values."""
    empty_map = create_map()
    entries = (
        when(value.isNotNull(), create_map(lit(name), value)).otherwise(empty_map)
        for name, value in columns.items()
    )
    return map_concat(*entries)


def _to_json(fields: Mapping[str, Column]) -> Column:
    event = struct(*(value.alias(name) for name, value in fields.items()))
    return to_json(event, {"ignoreNullFields": "false"})


def _message_columns(topic: str, payload: Column) -> list[Column]:
    return [lit(topic).alias("topic"), payload.cast("binary").alias("payload")]
