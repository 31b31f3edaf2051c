"""Incremental loads of Silver and Gold that rewrite only the days affected by new events.

The affected days are derived from Bronze alone, never from the target tables. This makes loads
idempotent: retrying an interrupted load, or applying one twice, produces the same state.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_and, bool_or, col, lit, when

from meterlake.operators.events import (
    TIMED_EVENT_SCHEMA,
    Events,
    filter_valid_timestamps,
    find_invalid_timestamps,
)
from meterlake.operators.gold import aggregate_model_daily
from meterlake.operators.matching import bloom_semi_join
from meterlake.operators.sessions import pair_sessions
from meterlake.plans.transform import filter_unexpired
from meterlake.schemas import PROMPTS
from meterlake.sources.lake import Lake
from meterlake.sources.tables import collect_distinct_days, write_concurrently
from meterlake.sources.workspace import scratch


def upsert_silver(lake: Lake, bronze: Events, since: date, load_no: int) -> set[str]:
    """Upsert the sessions of each call that received an event on or after ``since``.

    ``bronze`` is the full history, and Silver must already hold the sessions of events that
    arrived before ``since``. The history is scanned for the affected ids but not shuffled. Returns
    the rewritten days.
    """
    is_new = col("arrival_date") >= since.isoformat()
    events = bronze.for_pairing().withColumn("is_new", is_new)
    days, _ = write_concurrently(
        lake.spark,
        lambda: _upsert_affected_calls(lake, events, load_no),
        lambda: lake.quarantine.overwrite_folders(
            find_invalid_timestamps(bronze.where(is_new))
        ),
    )
    return days


def refresh_gold_days(lake: Lake, days: Collection[str]) -> None:
    """Recompute the given Gold days from Silver. An exact p95 cannot be updated from Gold alone."""
    lake.gold.finish_rewrites()
    lake.gold.rewrite_days(aggregate_model_daily(lake.silver.read_days(days)), days)


def refresh(lake: Lake, bronze: Events, since: date, load_no: int) -> set[str]:
    """Load arrivals on or after ``since`` into Silver and Gold, and return the rewritten days."""
    days = upsert_silver(lake, bronze, since, load_no)
    refresh_gold_days(lake, days)
    return days


def _upsert_affected_calls(lake: Lake, events: DataFrame, load_no: int) -> set[str]:
    silver = lake.silver
    first_day = (lake.cut_off() or date.min).isoformat()
    silver.finish_rewrites()
    with scratch(silver.spark) as stage:
        affected_ids = stage(
            filter_valid_timestamps(events.where("is_new"))
            .select("prompt_id")
            .distinct()
        )
        candidates = filter_valid_timestamps(
            bloom_semi_join(events, affected_ids, ["prompt_id"])
        )
        history = stage(
            candidates.select(*TIMED_EVENT_SCHEMA, "is_new").join(
                affected_ids, "prompt_id", "left_semi"
            )
        )
        days = {day for day in _find_affected_days(history) if day >= first_day}
        rebuilt = pair_sessions(Events.unstack(history)).withColumn(
            "load_no", lit(load_no)
        )
        unaffected = silver.read_days(days).join(affected_ids, "prompt_id", "left_anti")
        silver.rewrite_days(
            unaffected.unionByName(filter_unexpired(lake, rebuilt)), days
        )
    return days


def _find_affected_days(history: DataFrame) -> set[str]:
    """Return the days on which the given calls have a session, before or after this load.

    A response's day is included if the call has a prompt. A prompt's day is included if the call
    has no response, or if the prompt was already present and unanswered before this load.
    """
    call_window = Window.partitionBy("prompt_id")
    is_prompt = col("kind") == PROMPTS
    is_old = ~col("is_new")
    is_unanswered = bool_and(is_prompt).over(call_window)
    was_unanswered = is_old & ~bool_or(is_old & ~is_prompt).over(call_window)
    has_prompt = bool_or(is_prompt).over(call_window)
    flagged_days = (
        history.selectExpr("prompt_id", "kind", "is_new", "date(event_ts) AS day")
        .distinct()
        .withColumn(
            "counts",
            when(is_prompt, is_unanswered | was_unanswered).otherwise(has_prompt),
        )
    )
    return collect_distinct_days(flagged_days.where("counts"), col("day"))
