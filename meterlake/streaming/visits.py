"""Sessionize each user's prompts into visits, split by more than 30 minutes of inactivity."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
    lit,
    when,
)

from meterlake.functions.times import (
    hourly_partition_columns,
    hour_start,
    hours_between,
    interval,
    time_bucket_index,
)
from meterlake.operators.events import filter_valid_timestamps
from meterlake.operators.matching import bloom_semi_join, null_safe_anti_join
from meterlake.schemas import EVENT_HOUR_FIELDS
from meterlake.session import cached
from meterlake.sources.lake import Lake
from meterlake.sources.tables import PartitionKey, PartitionedTable
from meterlake.streaming.job import MicroBatch, StreamJob

GAP_MINUTES = 30
# Visits are partitioned by the hour of their last prompt. The few that span more than two hours go
# to one partition per day, and those that span more than two days share a single partition. Apart
# from these, a prompt can only affect visits in partitions close to its own hour.
LONG_VISIT_HOUR_PARTITION = "long"
MULTI_DAY_VISIT_PARTITION = "9999-12-31"

VISIT_SCHEMA = {
    "user_id": "string",
    "first_ts": "timestamp_ntz",
    "last_ts": "timestamp_ntz",
    "prompts": "bigint",
    "models": "array<string>",
    "batch_no": "bigint",
    **EVENT_HOUR_FIELDS,
}


def visits_table(lake: Lake) -> PartitionedTable:
    """Return the table of open and closed visits, partitioned by the hour of their latest prompt."""
    return lake.table("live/visits", VISIT_SCHEMA, *EVENT_HOUR_FIELDS)


def read_visits(lake: Lake) -> DataFrame:
    """Read all visits with their prompt counts and distinct model counts."""
    output_columns = [
        "user_id",
        "first_ts",
        "last_ts",
        "prompts",
        "bigint(size(models)) AS model_count",
    ]
    return visits_table(lake).read_or_empty().selectExpr(*output_columns)


def track_visits(
    prompts: DataFrame, lake: Lake, gap_minutes: int = GAP_MINUTES
) -> StreamJob:
    """Build the streaming job that upserts each micro-batch into the visits table.

    A late prompt can extend an existing visit or merge two. ``session_window`` would have to either
    drop it or re-emit all visits with every batch. A batch of on-time prompts reads and rewrites
    only the visits from the last hour or two.
    """
    table = visits_table(lake)

    def upsert_batch(batch: MicroBatch) -> None:
        table.finish_rewrites()
        existing_visits = table.read_folders(
            _find_candidate_partitions(table, batch.rows, gap_minutes)
        )
        if batch.is_merged_into(existing_visits):
            return
        segments = _preaggregate_by_slot(batch, gap_minutes).unionByName(
            bloom_semi_join(existing_visits, batch.rows, ["user_id"]),
            allowMissingColumns=True,
        )
        with cached(
            _get_changed_visit_segments(segments, batch.number, gap_minutes)
        ) as changed:
            merged = _merge_visit_segments(changed)
            superseded = changed.where("day IS NOT NULL")
            partitions = table.folders_of(merged) | table.folders_of(superseded)
            unchanged = null_safe_anti_join(
                table.read_folders(partitions), superseded, ["user_id", "first_ts"]
            )
            table.rewrite_folders(unchanged.unionByName(merged), partitions)

    valid_prompts = filter_valid_timestamps(prompts).select(
        "user_id", "model", "event_ts"
    )
    return StreamJob(valid_prompts, upsert_batch, lake.checkpoint("visits"))


def _gap_interval(minutes: int) -> Column:
    return interval(timedelta(minutes=minutes))


def _visit_partition_columns() -> dict[str, Column]:
    first_ts = col("first_ts")
    last_ts = col("last_ts")
    day, hour = hourly_partition_columns(last_ts).values()
    multi_day_partition = lit(MULTI_DAY_VISIT_PARTITION).cast("date")
    is_long_visit = time_bucket_index(last_ts, 60) > time_bucket_index(first_ts, 60) + 1
    return {
        "day": when(day > first_ts.cast("date") + 1, multi_day_partition).otherwise(
            day
        ),
        "hour": when(is_long_visit, LONG_VISIT_HOUR_PARTITION).otherwise(hour),
    }


def _find_candidate_partitions(
    table: PartitionedTable, prompts: DataFrame, gap_minutes: int
) -> set[PartitionKey]:
    """Return the partitions that may hold a visit within the inactivity gap of any prompt."""
    event_ts = col("event_ts")
    gap = _gap_interval(gap_minutes)
    time_ranges = prompts.select(
        hour_start(event_ts - gap), hour_start(event_ts + gap + _gap_interval(60))
    )
    time_ranges = time_ranges.toDF("start", "end").distinct()
    hours = time_ranges.select(
        explode(hours_between(col("start"), col("end"))).alias("start")
    )
    days = time_ranges.selectExpr(
        "explode(sequence(date(start), date(`end`) + 1)) AS day"
    )
    partitions = hours.withColumns(hourly_partition_columns(col("start"))).select(
        *EVENT_HOUR_FIELDS
    )
    partitions = partitions.union(
        days.withColumn("hour", lit(LONG_VISIT_HOUR_PARTITION))
    )
    return table.folders_of(partitions) | {
        (MULTI_DAY_VISIT_PARTITION, LONG_VISIT_HOUR_PARTITION)
    }


def _preaggregate_by_slot(batch: MicroBatch, gap_minutes: int) -> DataFrame:
    """Aggregate prompts by user and ``gap_minutes`` time slot; each group falls within one visit.

    This limits even a very active user to a few dozen rows per day in the per-user window.
    """
    slot = time_bucket_index(col("event_ts"), gap_minutes).alias("slot")
    segments = batch.rows.groupBy("user_id", slot).agg(
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
        count("*").alias("prompts"),
        collect_set("model").alias("models"),
    )
    return batch.numbered(segments.drop("slot"))


def _get_changed_visit_segments(
    segments: DataFrame, batch_no: int, gap_minutes: int
) -> DataFrame:
    """Number each user's visits and return the segments of those this batch creates or updates."""
    user_window = Window.partitionBy("user_id").orderBy("first_ts", "batch_no")
    previous_max_ts = F.max("last_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    visit_window = Window.partitionBy("user_id", "visit_no")
    return (
        segments.withColumn(
            "after_gap", col("first_ts") > previous_max_ts + _gap_interval(gap_minutes)
        )
        .withColumn("visit_no", count_if("after_gap").over(user_window))
        .withColumn("batch_no", F.max("batch_no").over(visit_window))
        .where(col("batch_no") == batch_no)
    )


def _merge_visit_segments(segments: DataFrame) -> DataFrame:
    return (
        segments.groupBy("user_id", "visit_no", "batch_no")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("prompts").alias("prompts"),
            array_distinct(flatten(collect_list("models"))).alias("models"),
        )
        .withColumns(_visit_partition_columns())
        .select(*VISIT_SCHEMA)
    )
