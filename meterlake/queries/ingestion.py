"""Queries for publishing messages and ingesting them into Bronze."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    explode,
    from_json,
    inline,
    json_object_keys,
    lit,
    map_keys,
    sequence,
    size,
    sort_array,
    when,
)

from meterlake.functions.json_values import as_string, get_member
from meterlake.functions.times import utc_literal
from meterlake.operators.calls import enrich, with_redactions
from meterlake.operators.encoding import (
    as_bronze,
    encode_bronze_messages,
    encode_call_messages,
)
from meterlake.operators.matching import bloom_semi_join
from meterlake.operators.validation import get_accepted_events, check, decode
from meterlake.plans.redrive import redrive
from meterlake.queries.inputs import create_temp_lake, create_temp_topics
from meterlake.schemas import (
    ARRIVAL_FIELDS,
    EVENT_HEADER_FIELDS,
    LINEAGE_FIELDS,
    METRIC_FIELDS,
    POSITION_FIELDS,
    PROMPT_EVENT_SCHEMA,
    PROMPTS,
    REJECTS,
    RESPONSES,
    TopicNames,
)
from meterlake.sources.archive import Archive
from meterlake.sources.lake import Lake
from meterlake.sources.topics import TriggerConfig
from meterlake.sources.workspace import stage
from meterlake.streaming.ingest import ingest, run_ingest, running_ingest


def decode_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return each message's kind and decode outcome, plus its field count, event type and team if decoded."""
    members = col("members")
    return decode(Archive(spark, folder, spread=True).messages()).select(
        *POSITION_FIELDS,
        "kind",
        "outcome",
        when(members.isNotNull(), size(members)).alias("field_count"),
        *(
            as_string(get_member(members, name)).alias(name)
            for name in ("event_type", "team")
        ),
    )


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all messages as a stream and return row counts per table and arrival hour."""
    lake = create_temp_lake(spark)
    run_ingest(Archive(spark, folder).topics(), lake)
    return (
        _read_lineage(lake)
        .groupBy("kind", *ARRIVAL_FIELDS)
        .agg(count("*").alias("row_count"))
    )


def ingest_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the prompts topic and return the stored, redacted prompts."""
    lake = _ingest_into_new_lake(spark, folder, col("topic") == TopicNames().prompts)
    output_cols = [
        "partition_no",
        "offset_no",
        *PROMPT_EVENT_SCHEMA,
        _extra_keys(),
        *ARRIVAL_FIELDS,
    ]
    return lake.prompts.read_or_empty().select(*output_cols)


def ingest_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all topics except prompts and return the stored responses with their converted values."""
    lake = _ingest_into_new_lake(spark, folder, col("topic") != TopicNames().prompts)
    output_cols = [
        *POSITION_FIELDS,
        *EVENT_HEADER_FIELDS,
        *METRIC_FIELDS,
        "flags.*",
        _extra_keys(),
        *ARRIVAL_FIELDS,
    ]
    return lake.responses.read_or_empty().select(*output_cols)


def rejected_events(spark: SparkSession, folder: str) -> DataFrame:
    """Write invalid messages to the rejects table, without payloads, and return one row per error."""
    rejects_table = create_temp_lake(spark).rejects
    validated_df = check(Archive(spark, folder, spread=True).messages())
    rejected_df = validated_df.where(col("store") == REJECTS)
    rejects_table.append(rejected_df.withColumn("run_no", lit(None).cast("int")))
    return rejects_table.read().select(
        *POSITION_FIELDS, inline("errors"), "payload_sha256"
    )


def stream_resume(
    spark: SparkSession, folder: str, stopped_at: datetime = datetime(2025, 4, 10)
) -> DataFrame:
    """Simulate an ingestion outage and return the offset ranges written by each run.

    The first run sees messages that arrived before ``stopped_at``, the second sees all messages,
    and the third sees no new data. All three share the same tables and checkpoint.
    """
    lake = create_temp_lake(spark)
    topics = create_temp_topics(spark)
    messages_df = Archive(spark, folder).messages()
    before_outage = col("arrived_at") < utc_literal(stopped_at)
    for run_no, arrival_filter in enumerate(
        [before_outage, ~before_outage, None], start=1
    ):
        if arrival_filter is not None:
            topics.deliver(messages_df.where(arrival_filter))
        run_ingest(topics, lake, run_no=run_no)
    return (
        _read_lineage(lake)
        .groupBy("run_no", "kind", "topic", "partition_no")
        .agg(
            count("*").alias("row_count"),
            F.min("offset_no").alias("first_offset"),
            F.max("offset_no").alias("last_offset"),
        )
    )


def stream_size_trigger(
    spark: SparkSession,
    folder: str,
    batch_size: int = 50,
    splits: Sequence[datetime] = (datetime(2025, 4, 9), datetime(2025, 4, 11)),
) -> DataFrame:
    """Show that ingestion keeps up on the size trigger alone, with a flush interval that never elapses.

    Messages are split into deliveries by arrival time. For each delivery and kind, return the cumulative
    count of accepted events and the Bronze row counts once the query is idle and after it stops.
    """
    lake = create_temp_lake(spark)
    topics = create_temp_topics(spark)
    split_flags = (
        (col("arrived_at") >= utc_literal(split)).cast("int") for split in splits
    )
    delivery_no_col = sum(split_flags, lit(1))
    delivery_numbers = range(1, len(splits) + 2)
    messages_df = Archive(spark, folder, spread=True).messages()
    kinds = (PROMPTS, RESPONSES)

    def count_stored_rows(kind: str) -> int:
        return lake.stores()[kind].read_or_empty().count()

    topics.deliver(messages_df.limit(0))
    progress, trigger = [], TriggerConfig(
        batch_size, flush_seconds=int(timedelta(weeks=1).total_seconds())
    )
    with running_ingest(topics, lake, trigger) as query:
        for delivery_no in delivery_numbers:
            topics.deliver(messages_df.where(delivery_no_col == delivery_no))
            query.processAllAvailable()
            progress += [(delivery_no, kind, count_stored_rows(kind)) for kind in kinds]
    final_counts = {kind: count_stored_rows(kind) for kind in kinds}
    observed_df = spark.createDataFrame(
        [
            (delivery_no, kind, row_count, final_counts[kind])
            for delivery_no, kind, row_count in progress
        ],
        "delivery_no int, kind string, stored_rows bigint, final_rows bigint",
    )

    exploded_deliveries = explode(
        sequence(delivery_no_col, lit(delivery_numbers[-1]))
    ).alias("delivery_no")
    accepted_groups = (
        get_accepted_events(check(messages_df))
        .select(exploded_deliveries, "kind")
        .groupBy("delivery_no", "kind")
    )
    return observed_df.join(
        accepted_groups.count(), ["delivery_no", "kind"], "left"
    ).selectExpr(
        "delivery_no",
        "kind",
        "coalesce(count, 0) AS accepted_rows",
        "stored_rows",
        "final_rows",
    )


def redrive_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest messages, redrive the rejects, and return each reject's recovery status and recovered fields."""
    lake = create_temp_lake(spark)
    archive = Archive(spark, folder)
    run_ingest(archive.topics(), lake)
    rejected_df = stage(lake.rejects.read_or_empty().select(*POSITION_FIELDS))
    redrive(lake, archive.messages())
    output_cols = [
        "kind",
        "event_type",
        "prompt_id",
        "prompt",
        "prompt_hash",
        "total_cost_usd",
    ]
    recovered_df = bloom_semi_join(
        lake.bronze().stacked(), rejected_df, list(POSITION_FIELDS)
    )
    outcomes_df = rejected_df.join(recovered_df, list(POSITION_FIELDS), "left")
    return outcomes_df.selectExpr(
        *POSITION_FIELDS, "kind IS NOT NULL AS recovered", *output_cols
    )


def redact_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each logged prompt with email addresses and long numbers redacted, plus redaction counts."""
    redacted_df = with_redactions(Archive(spark, folder).calls())
    return redacted_df.select("prompt_id", "redacted", "emails", "numbers")


def enrich_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Return the prompt hash, estimated input tokens and cost for each logged call."""
    enriched_df = enrich(Archive(spark, folder).calls())
    return enriched_df.select("prompt_id", "prompt_hash", "tokens_in", "total_cost_usd")


def publish_call_events(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the call log as prompt and response messages, and read them back from the topics."""
    event_schema = "prompt_id STRING, ts STRING, prompt_hash STRING, tokens_in LONG, total_cost_usd DOUBLE"
    published_df = _parse_published_messages(
        encode_call_messages(Archive(spark, folder, spread=True).calls()), event_schema
    )
    return published_df.select("topic", "event.*", "payload")


def replay_bronze_events(spark: SparkSession, folder: str) -> DataFrame:
    """Republish all Bronze events as messages, and read them back from the topics."""
    messages_df = encode_bronze_messages(
        as_bronze(Archive(spark, folder, spread=True).events())
    )
    field_count = size(json_object_keys("payload")).alias("field_count")
    published_df = _parse_published_messages(messages_df, "prompt_id STRING, ts STRING")
    return published_df.select("topic", "event.*", field_count, "payload")


def _parse_published_messages(messages_df: DataFrame, event_schema: str) -> DataFrame:
    """Publish the messages, read them back, and parse each payload into ``event`` using ``event_schema``."""
    spark = messages_df.sparkSession
    topics = create_temp_topics(spark)
    topics.publish(messages_df)
    published_df = topics.read(spark).withColumn(
        "payload", col("payload").cast("string")
    )
    return published_df.withColumn("event", from_json("payload", event_schema))


def _ingest_into_new_lake(
    spark: SparkSession, folder: str, subscription: Column
) -> Lake:
    lake = create_temp_lake(spark)
    ingest(
        Archive(spark, folder).stream("broker_messages").where(subscription), lake
    ).drain()
    return lake


def _extra_keys() -> Column:
    return array_join(sort_array(map_keys("extra")), ",").alias("extra_keys")


def _read_lineage(lake: Lake) -> DataFrame:
    """Return the lineage columns of every stored message, with its table name as ``kind``."""
    lineage_dfs = (
        table.read_or_empty().select(lit(name).alias("kind"), *LINEAGE_FIELDS)
        for name, table in lake.stores().items()
    )
    return reduce(DataFrame.union, lineage_dfs)
