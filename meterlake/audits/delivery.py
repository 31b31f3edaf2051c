"""Audit event delivery for late arrivals, offset gaps and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, create_map, explode, expr, lag, lit

from meterlake.functions.json_values import (
    as_members,
    as_string,
    json_type,
    deduplicate_keys,
    get_member,
)
from meterlake.functions.times import time_bucket_index
from meterlake.operators.events import Events, filter_valid_timestamps

OFFSETS_PER_BLOCK = 2**16


def compute_arrival_delays(events: Events) -> DataFrame:
    """Count events by kind and arrival delay in clock hours, with the cumulative share arrived."""
    arrival_hour = expr(
        "bigint(unix_date(arrival_date)) * 24 + try_cast(arrival_hour AS INT)"
    )
    hours_late = arrival_hour - time_bucket_index(col("event_ts"), 60)
    window = Window.partitionBy("kind")
    share = F.sum("row_count").over(window.orderBy("hours_late")) / F.sum(
        "row_count"
    ).over(window)
    return (
        filter_valid_timestamps(events.stacked())
        .where(col("arrival_hour").isin([f"{hour:02}" for hour in range(24)]))
        .groupBy("kind", hours_late.alias("hours_late"))
        .agg(count("*").alias("row_count"))
        .withColumn("share_arrived", share)
    )


def find_missing_offsets(messages: DataFrame) -> DataFrame:
    """Return the missing offset ranges between the messages of each topic partition.

    A partition can hold billions of messages, so gaps are found first within blocks of offsets,
    and then between blocks using each block's first and last message.
    """
    partition_cols = ["topic", "partition_no"]
    message_struct = "struct(offset_no, arrived_at)"
    offsets = messages.selectExpr(
        *partition_cols,
        f"offset_no div {OFFSETS_PER_BLOCK} AS block",
        f"{message_struct} AS lowest",
        f"{message_struct} AS highest",
    )
    blocks = offsets.groupBy(*partition_cols, "block").agg(
        F.min("lowest").alias("lowest"), F.max("highest").alias("highest")
    )

    def find_gaps(ranges: DataFrame, keys: list[str]) -> DataFrame:
        previous_end = lag("highest").over(
            Window.partitionBy(*keys).orderBy("lowest.offset_no")
        )
        return ranges.withColumn("below", previous_end).selectExpr(
            *partition_cols,
            "below.offset_no + 1 AS first_missing",
            "lowest.offset_no - 1 AS last_missing",
            "lowest.offset_no - below.offset_no - 1 AS missing_count",
            "below.arrived_at AS arrived_before",
            "lowest.arrived_at AS arrived_after",
        )

    gaps = find_gaps(offsets, [*partition_cols, "block"]).union(
        find_gaps(blocks, partition_cols)
    )
    return gaps.where("missing_count > 0")


def audit_schema_drift(decoded: DataFrame) -> DataFrame:
    """Profile the keys and JSON types of decoded messages, at the top level and in ``flags``."""
    members = col("members")
    objects = create_map(
        lit("top"), members, lit("flags"), deduplicate_keys(col("flags"))
    )
    field = as_string(col("key")).alias("field")
    return (
        decoded.withColumn("flags", as_members(get_member(members, "flags")))
        .select("kind", "arrived_at", explode(objects).alias("location", "object"))
        .select("kind", "arrived_at", "location", explode("object"))
        .groupBy("kind", "location", field, json_type(col("value")).alias("json_type"))
        .agg(
            count("*").alias("messages"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )
