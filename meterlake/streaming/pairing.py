"""Join streaming prompts and responses into sessions within a bounded time interval.

The bounds apply to event time, regardless of how late a row arrives. This rules out Spark's
stream-stream outer join, which requires a watermark and drops rows that arrive behind it.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
)

from meterlake.functions.times import (
    hourly_partition_columns,
    hour_start,
    hours_between,
    interval,
    to_epoch_micros,
)
from meterlake.operators.events import (
    TIMED_EVENT_SCHEMA,
    Events,
    filter_valid_timestamps,
)
from meterlake.operators.matching import bloom_semi_join, null_safe_anti_join
from meterlake.operators.sessions import session_day
from meterlake.operators.skew import (
    COPIES,
    collapse_copies,
    expand_stored_copies,
    grid_join,
)
from meterlake.schemas import (
    CALLER_FIELDS,
    EVENT_HOUR_FIELDS,
    METRIC_FIELDS,
    SESSION_SCHEMA,
)
from meterlake.sources.lake import Lake
from meterlake.sources.tables import (
    PartitionKey,
    PartitionedTable,
    collect_distinct_days,
    write_concurrently,
)
from meterlake.sources.workspace import Stage, scratch
from meterlake.streaming.job import MicroBatch, StreamJob

_LOGGED_EVENT_SCHEMA = {
    **TIMED_EVENT_SCHEMA,
    **EVENT_HOUR_FIELDS,
    COPIES: "bigint",
    "batch_no": "bigint",
}
_COUNTED_SESSION_SCHEMA = {
    **SESSION_SCHEMA,
    COPIES: "bigint",
    "prompt_batch": "bigint",
    "response_batch": "bigint",
}


@dataclass(frozen=True)
class JoinTimeBounds:
    """Inclusive bounds on how long before or after its prompt a response may occur."""

    before: timedelta = timedelta(minutes=5)
    after: timedelta = timedelta(hours=1)

    def __post_init__(self) -> None:
        if not all(
            timedelta(0) <= bound <= timedelta(days=1)
            for bound in (self.before, self.after)
        ):
            raise ValueError("Each side of a timeout must be between zero and one day.")


def read_live_sessions(lake: Lake) -> DataFrame:
    """Read all sessions so far, one row per session, with the Silver schema."""
    answered, unanswered = (table.read_or_empty() for table in _session_tables(lake))
    return expand_stored_copies(
        answered.union(unanswered).select(*SESSION_SCHEMA, COPIES)
    )


def join_streams(
    events: Events, lake: Lake, bounds: JoinTimeBounds = JoinTimeBounds()
) -> StreamJob:
    """Build a job that joins each batch with logged events from the surrounding hours.

    Matches are immutable and therefore append-only. Unmatched prompts go to the ``waiting``
    partition, so only that small part of the table is rewritten when a response arrives later.
    """
    event_log = lake.table(
        "live/session_events", _LOGGED_EVENT_SCHEMA, *EVENT_HOUR_FIELDS
    )
    answered_table, waiting_table = _session_tables(lake)

    def write_batch(batch: MicroBatch) -> None:
        history = batch.logged_before(
            event_log, _find_candidate_partitions(event_log, batch.rows, bounds)
        )
        with scratch(lake.spark) as stage:
            new_events = batch.numbered(collapse_copies(batch.rows))
            candidates = stage(
                bloom_semi_join(history, batch.rows, ["prompt_id"]).unionByName(
                    new_events
                )
            )
            new_events = candidates.where(col("batch_no") == batch.number)
            sessions = _interval_join(Events.unstack(candidates), bounds, stage)
            new_sessions = stage(
                sessions.where(
                    f"greatest(prompt_batch, response_batch) = {batch.number}"
                )
            )
            answered = new_sessions.where("response_ts IS NOT NULL")
            write_concurrently(
                lake.spark,
                lambda: batch.append(
                    answered_table, answered, list(_COUNTED_SESSION_SCHEMA)
                ),
                lambda: _update_unmatched_prompts(waiting_table, batch, new_sessions),
                lambda: batch.append(event_log, new_events, list(_LOGGED_EVENT_SCHEMA)),
            )

    valid_events = filter_valid_timestamps(events.for_pairing()).select(
        *TIMED_EVENT_SCHEMA
    )
    stream = valid_events.withColumns(hourly_partition_columns(col("event_ts")))
    return StreamJob(stream, write_batch, lake.checkpoint("sessions"))


def _find_candidate_partitions(
    event_log: PartitionedTable, events: DataFrame, bounds: JoinTimeBounds
) -> set[PartitionKey]:
    """Return the log partitions that could contain a match for any of the events."""
    event_ts = col("event_ts")
    max_gap = interval(max(bounds.before, bounds.after))
    hour_ranges = events.select(
        hour_start(event_ts - max_gap), hour_start(event_ts + max_gap)
    )
    hour_ranges = hour_ranges.toDF("start", "end").distinct()
    hours = hour_ranges.select(
        explode(hours_between(col("start"), col("end"))).alias("start")
    )
    return event_log.folders_of(
        hours.withColumns(hourly_partition_columns(col("start")))
    )


def _session_tables(lake: Lake) -> list[PartitionedTable]:
    """Return both ``live/sessions`` tables. Identical sessions share a row with a ``copies`` count."""
    states = ("answered", "waiting")
    return [
        lake.table(f"live/sessions/state={state}", _COUNTED_SESSION_SCHEMA, "day")
        for state in states
    ]


def _update_unmatched_prompts(
    table: PartitionedTable, batch: MicroBatch, new_sessions: DataFrame
) -> None:
    """Remove earlier prompts that now have a response, and append new unmatched prompts."""
    table.finish_rewrites()
    if table.exists():
        matched = new_sessions.where(col("prompt_batch") < batch.number)
        matched = matched.select("prompt_id", "prompt_ts").distinct()
        days = collect_distinct_days(matched, col("prompt_ts").cast("date"))
        unmatched = null_safe_anti_join(
            table.read_days(days), matched, ["prompt_id", "prompt_ts"]
        )
        table.rewrite_days(unmatched, days)
    batch.append(
        table, new_sessions.where("response_ts IS NULL"), list(_COUNTED_SESSION_SCHEMA)
    )


def _interval_join(events: Events, bounds: JoinTimeBounds, stage: Stage) -> DataFrame:
    """Left join prompts to responses on ``prompt_id`` within the time bounds.

    The join key includes a time bucket as wide as the whole join interval, so events with a heavily
    reused ID are only compared with those nearby in time, and a burst within a bucket is spread
    across all tasks. Unanswered prompts are found without materializing the pairs: a prompt's
    interval is at least one bucket wide, so if it contains any response, it contains the first or
    last response of some bucket.
    """
    bucket_micros = max((bounds.before + bounds.after) // timedelta(microseconds=1), 1)
    min_prompt_ts = col("response_ts") - interval(bounds.after)
    max_prompt_ts = col("response_ts") + interval(bounds.before)
    within_bounds = col("prompt_ts").between(min_prompt_ts, max_prompt_ts)

    def floor_to_bucket(ts: Column) -> Column:
        return to_epoch_micros(ts) - pmod(to_epoch_micros(ts), bucket_micros)

    prompt_buckets = explode(
        sequence(
            floor_to_bucket(min_prompt_ts),
            floor_to_bucket(max_prompt_ts),
            lit(bucket_micros),
        )
    )
    prompts = events.prompts.selectExpr(
        "prompt_id",
        *CALLER_FIELDS,
        "event_ts AS prompt_ts",
        f"{COPIES} AS prompt_copies",
        "batch_no AS prompt_batch",
    ).withColumn("slot", floor_to_bucket(col("prompt_ts")))
    responses = events.responses.selectExpr(
        "prompt_id",
        *METRIC_FIELDS,
        "event_ts AS response_ts",
        f"{COPIES} AS response_copies",
        "batch_no AS response_batch",
    )
    bucketed_responses = responses.withColumn("slot", prompt_buckets)
    pairs = grid_join(prompts, bucketed_responses, ["prompt_id", "slot"], stage).where(
        within_bounds
    )

    boundary_timestamps = array_distinct(
        array(F.min("response_ts"), F.max("response_ts"))
    )
    boundary_responses = (
        responses.groupBy(
            col("prompt_id").alias("answered_id"), floor_to_bucket(col("response_ts"))
        )
        .agg(boundary_timestamps.alias("ends"))
        .select("answered_id", explode("ends").alias("response_ts"))
        .withColumn("answered_slot", prompt_buckets)
    )
    keys_match = expr("prompt_id = answered_id AND slot = answered_slot")
    unanswered = prompts.join(
        stage(boundary_responses), keys_match & within_bounds, "left_anti"
    )

    copies = expr("prompt_copies * coalesce(response_copies, 1)")
    sessions = pairs.unionByName(unanswered, allowMissingColumns=True)
    return sessions.withColumns({"day": session_day(), COPIES: copies}).select(
        *_COUNTED_SESSION_SCHEMA
    )
