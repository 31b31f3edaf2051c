"""Build sessions by left joining prompts to responses on ``prompt_id``.

The join has no deduplication or time limit, so m prompts and n responses with one id produce
m * n sessions. Caller fields come from the prompt, and metrics from the response. Responses
without a prompt and events with an invalid timestamp are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, coalesce, desc, lit

from meterlake.operators.events import Events, filter_valid_timestamps
from meterlake.operators.skew import (
    COPIES,
    expand_copies,
    find_skewed_keys,
    salted_left_join,
    split_by_skew,
)
from meterlake.schemas import CALLER_FIELDS, METRIC_FIELDS, SESSION_SCHEMA


def session_time() -> Column:
    """Return the session timestamp: the response time, or the prompt time if unanswered."""
    return coalesce("response_ts", "prompt_ts")


def session_day() -> Column:
    """Return the UTC date of the session timestamp."""
    return session_time().cast("date")


def select_session_columns(
    events: Events, caller_cols: Sequence[str] = tuple(CALLER_FIELDS)
) -> Events:
    """Select the session columns from prompts and responses that have a valid timestamp."""
    return Events(
        filter_valid_timestamps(events.prompts).selectExpr(
            "prompt_id", *caller_cols, "event_ts AS prompt_ts"
        ),
        filter_valid_timestamps(events.responses).selectExpr(
            "prompt_id", "event_ts AS response_ts", *METRIC_FIELDS
        ),
    )


def pair_sessions(events: Events) -> DataFrame:
    """Build the Silver rows, one per session."""
    sessions, skewed_sessions = _join_prompts_to_responses(
        events, tuple(CALLER_FIELDS), keep_prompt_time=True
    )
    if skewed_sessions is not None:
        sessions = sessions.unionByName(expand_copies(skewed_sessions))
    return sessions.withColumn("day", session_day()).select(*SESSION_SCHEMA)


def build_counted_sessions(
    events: Events, caller_cols: Sequence[str] = ("model",)
) -> DataFrame:
    """Build sessions for reporting, with each row weighted by ``copies``.

    Prompts with a skewed id are pre-aggregated by ``caller_cols``, the prompt columns the report
    needs, before the join, so their m * n sessions are never materialized. ``prompt_ts`` is only
    guaranteed to be set for unanswered prompts.
    """
    regular_sessions, skewed_sessions = _join_prompts_to_responses(
        events, caller_cols, keep_prompt_time=False
    )
    sessions = with_copies(regular_sessions)
    if skewed_sessions is not None:
        sessions = sessions.unionByName(skewed_sessions)
    return sessions.withColumn("day", session_day())


def with_copies(sessions: DataFrame) -> DataFrame:
    """Default ``copies`` to 1 so reports accept both Silver and ``build_counted_sessions`` rows."""
    if COPIES in sessions.columns:
        return sessions
    return sessions.withColumn(COPIES, lit(1).cast("bigint"))


def _join_prompts_to_responses(
    events: Events, caller_cols: Sequence[str], keep_prompt_time: bool
) -> tuple[DataFrame, DataFrame | None]:
    """Return sessions for non-skewed ids, and weighted sessions for skewed ids if there are any.

    Adaptive query execution can split only the left side of a skewed left join, and cannot predict
    row explosion in a small partition. Skewed ids therefore use a separate salted join.
    """
    prompts, responses = select_session_columns(events, caller_cols)
    skewed_keys = find_skewed_keys("prompt_id", *events)
    if not skewed_keys:
        return prompts.join(responses, "prompt_id", "left"), None

    prompts, skewed_prompts = split_by_skew(prompts, "prompt_id", skewed_keys)
    responses, skewed_responses = split_by_skew(responses, "prompt_id", skewed_keys)
    unmatched_only_cols = () if keep_prompt_time else ("prompt_ts",)
    skewed_sessions = salted_left_join(
        skewed_prompts,
        skewed_responses,
        "prompt_id",
        unless_matched=unmatched_only_cols,
    )
    return prompts.join(responses, "prompt_id", "left"), skewed_sessions


def build_deduplicated_sessions(events: Events) -> DataFrame:
    """Join each id's earliest prompt to its latest response, breaking ties by smallest values."""
    prompts, responses = select_session_columns(events)
    earliest_prompts = _first_per_id(
        prompts, [asc(name) for name in ("prompt_ts", *CALLER_FIELDS)]
    )
    tiebreakers = (
        "http_status",
        "latency_ms",
        "tokens_in",
        "tokens_out",
        "total_cost_usd",
    )
    latest_responses = _first_per_id(
        responses, [desc("response_ts"), *map(asc_nulls_last, tiebreakers)]
    )
    return (
        earliest_prompts.join(latest_responses, "prompt_id", "left")
        .withColumn("day", session_day())
        .select(*SESSION_SCHEMA)
    )


def _first_per_id(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row per id. Spark also limits each task to one row per id before shuffling."""
    row_number = F.row_number().over(Window.partitionBy("prompt_id").orderBy(*order_by))
    return df.withColumn("place", row_number).where("place = 1").drop("place")
