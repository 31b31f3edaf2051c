"""Reliability reports: hourly health, incidents, error budget burn and retry outcomes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_distinct,
    explode,
    expr,
    lead,
    struct,
    when,
)

from meterlake.functions.metering import SUCCESS_STATUS, is_error, text_digest
from meterlake.functions.times import (
    hour_start,
    interval,
    milliseconds_between,
    time_bucket_index,
)
from meterlake.operators.calls import deduplicate_calls
from meterlake.operators.gold import session_count, aggregate_sessions
from meterlake.operators.quantiles import aggregate_with_percentiles
from meterlake.operators.sessions import session_time, with_copies
from meterlake.operators.skew import COPIES
from meterlake.reports.latency import PERCENTILES
from meterlake.sources.workspace import stage

# An alarm requires at least three errors in a period and an error rate of at least 1/3.
ALARM_MIN_ERRORS = 3
ALARM_MAX_CALLS_PER_ERROR = 3

_OUTCOMES = {
    "succeeded": f"http_status = {SUCCESS_STATUS}",
    "throttled": "http_status = 429",
    "server_errors": "http_status BETWEEN 500 AND 599",
    "unanswered": "http_status IS NULL",
}


def meets_alarm_threshold(error_count: Column, call_count: Column) -> Column:
    """Return whether both the error count and the error rate meet their alarm thresholds."""
    return (error_count >= ALARM_MIN_ERRORS) & (
        error_count * ALARM_MAX_CALLS_PER_ERROR >= call_count
    )


def compute_hourly_health(sessions: DataFrame) -> DataFrame:
    """Compute request counts by outcome and exact latency percentiles per hour and model."""
    group_cols = ["hour_start", "model"]
    outcome_counts = (
        session_count(expr(condition)).alias(name)
        for name, condition in _OUTCOMES.items()
    )
    histogram = (
        with_copies(sessions)
        .withColumn("hour_start", hour_start(session_time()))
        .groupBy(*group_cols, "latency_ms")
        .agg(F.sum(COPIES).alias("requests"), *outcome_counts)
    )
    agg_exprs = [F.sum(name).alias(name) for name in ("requests", *_OUTCOMES)]
    hourly_metrics = aggregate_with_percentiles(
        histogram, group_cols, "latency_ms", "requests", PERCENTILES, agg_exprs
    )
    other_errors = f"requests - ({' + '.join(_OUTCOMES)}) AS other_errors"
    return hourly_metrics.selectExpr(
        *group_cols, "requests", *_OUTCOMES, other_errors, *PERCENTILES
    )


def detect_incidents(sessions: DataFrame) -> DataFrame:
    """Group each model's consecutive hours in alarm into incidents and count users with errors."""
    failed_user = when(is_error(col("http_status")), col("user_id")).alias(
        "failed_user"
    )
    hour = hour_start(session_time()).alias("hour")
    user_totals = stage(
        aggregate_sessions(sessions, "model", hour, failed_user).drop("total_cost_usd")
    )
    agg_exprs = [F.sum(name).alias(name) for name in ("requests", "errors")]

    # Gaps and islands: the hour index minus the row number is constant across consecutive hours.
    row_number = F.row_number().over(Window.partitionBy("model").orderBy("hour"))
    incident_hours = (
        user_totals.groupBy("model", "hour")
        .agg(*agg_exprs)
        .where(meets_alarm_threshold(col("errors"), col("requests")))
        .select(
            "model",
            "hour",
            (time_bucket_index(col("hour"), 60) - row_number).alias("run"),
        )
    )
    return (
        user_totals.join(incident_hours, ["model", "hour"])
        .groupBy("model", "run")
        .agg(
            F.min("hour").alias("started_at"),
            (F.max("hour") + interval(timedelta(hours=1))).alias("ended_at"),
            *agg_exprs,
            count_distinct("failed_user").alias("affected_users"),
        )
        .drop("run")
    )


def compute_error_budget_burn(
    sessions: DataFrame, allowed_error_rate: float = 0.05
) -> DataFrame:
    """Compute SLO error budget burn rates per hour and model.

    A burn rate of 1 equals the allowed error rate. A high one-hour rate indicates an outage. A rate
    above 1 over three days or month to date indicates that the model is on track to miss its SLO.
    """
    hourly_totals = aggregate_sessions(
        sessions, hour_start(session_time()).alias("hour_start"), "model"
    )
    model_window = Window.partitionBy("model").orderBy("hour_no")
    burn_windows = {
        "burn_1h": model_window.rangeBetween(0, 0),
        "burn_6h": model_window.rangeBetween(-5, 0),
        "burn_3d": model_window.rangeBetween(-71, 0),
        "burn_month": Window.partitionBy("model", "month").orderBy("hour_no"),
    }
    burn_rates = (
        (
            F.sum("errors").over(window)
            / F.sum("requests").over(window)
            / allowed_error_rate
        )
        for window in burn_windows.values()
    )
    return (
        hourly_totals.withColumn("hour_no", time_bucket_index(col("hour_start"), 60))
        .withColumn("month", expr("trunc(date(hour_start), 'month')"))
        .withColumns(dict(zip(burn_windows, burn_rates)))
        .select("hour_start", "model", "requests", "errors", *burn_windows)
    )


def find_retries(calls: DataFrame, within_minutes: int = 5) -> DataFrame:
    """Match each failed call to its retry, if any.

    A retry is the same user's next call with the same prompt, at most ``within_minutes`` later.
    The calls are read twice, so they are staged first with a digest in place of the prompt text.
    """
    prompt_digest = text_digest(col("prompt")).alias("text")
    calls = stage(
        calls.select(
            "prompt_id", "user_id", prompt_digest, "started_at", "model", "http_status"
        )
    )
    failed_calls = deduplicate_calls(
        calls.where(is_error(col("http_status"))), *calls.columns[1:]
    )
    next_attempts = _find_next_attempts(
        calls.dropna(subset=["user_id", "text"]), within_minutes
    )
    return failed_calls.join(
        next_attempts, ["user_id", "text", "started_at"], "left"
    ).select(
        "prompt_id",
        "model",
        "http_status",
        col("retry.prompt_id").alias("retry_id"),
        col("retry.model").alias("retry_model"),
        milliseconds_between(col("started_at"), col("retry.started_at")).alias(
            "wait_ms"
        ),
        (~is_error(col("retry.http_status"))).alias("recovered"),
    )


def _find_next_attempts(calls: DataFrame, within_minutes: int) -> DataFrame:
    """Return the ``retry`` of each retried failure, keyed by user, prompt digest and start time.

    The window is partitioned by time slot, with each attempt replicated to the previous slot. This
    avoids sorting a hot key, such as a prompt that a script sends all day, in a single partition.
    """
    start_slot = time_bucket_index(col("started_at"), within_minutes)
    attempts = calls.groupBy("user_id", "text", "started_at").agg(
        F.min(struct("prompt_id", "model", "http_status", "started_at")).alias(
            "attempt"
        ),
        bool_or(is_error(col("http_status"))).alias("any_failed"),
    )
    slot_window = Window.partitionBy("user_id", "text", "slot").orderBy("started_at")
    is_within_limit = col("retry.started_at") <= col("started_at") + interval(
        timedelta(minutes=within_minutes)
    )
    return (
        attempts.withColumn("slot", explode(array(start_slot, start_slot - 1)))
        .withColumn("retry", lead("attempt").over(slot_window))
        .where(col("any_failed") & (col("slot") == start_slot) & is_within_limit)
        .select("user_id", "text", "started_at", "retry")
    )
