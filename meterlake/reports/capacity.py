"""Peak load reports for sizing deployments and rate limits.

Both reports use a sweep line: each interval emits a positive delta at its start and a negative
delta at its end. The load at any instant is the running sum of deltas, which avoids a self-join.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from meterlake.functions.metering import tokens_used
from meterlake.functions.times import interval
from meterlake.operators.calls import deduplicate_calls
from meterlake.operators.events import filter_valid_timestamps
from meterlake.operators.running import running_sums


def compute_peak_concurrency(calls: DataFrame) -> DataFrame:
    """Return each model's daily peak concurrency and its timestamp, measured at call starts."""
    valid_calls = calls.where("finished_at > started_at")
    call_intervals = deduplicate_calls(
        valid_calls, "model", "started_at", "finished_at"
    )
    load = _compute_load_at_starts(
        call_intervals, "model", col("started_at"), col("finished_at"), {}
    )
    return load.groupBy("day", "model").agg(
        F.sum("starts").alias("calls"),
        F.max("open_so_far").alias("peak_calls"),
        _first_peak_timestamp("open_so_far").alias("peak_at"),
    )


def compute_peak_token_rates(
    responses: DataFrame, window: timedelta = timedelta(minutes=1)
) -> DataFrame:
    """Return peak response and token counts over any trailing ``window``, per team and day."""
    start = col("event_ts")
    weights = {"tokens": tokens_used(col("tokens_in"), col("tokens_out"))}
    load = _compute_load_at_starts(
        filter_valid_timestamps(responses),
        "team",
        start,
        start + interval(window),
        weights,
    )
    return load.groupBy("day", "team").agg(
        F.max("open_so_far").alias("peak_responses"),
        F.max("tokens_so_far").alias("peak_tokens"),
        _first_peak_timestamp("tokens_so_far").alias("peak_tokens_at"),
    )


def _compute_load_at_starts(
    df: DataFrame,
    group_col: str,
    start: Column,
    end: Column,
    weights: Mapping[str, Column],
) -> DataFrame:
    """Count active intervals (``open_so_far``) and sum their weights at each interval start."""
    weights = {"open": lit(1), **weights}

    def build_delta(timestamp: Column, sign: int) -> Column:
        signed_weights = (
            (weight * sign).alias(name) for name, weight in weights.items()
        )
        return struct(
            timestamp.alias("instant"),
            lit(max(sign, 0)).alias("starts"),
            *signed_weights,
        )

    deltas = df.select(
        group_col, inline(array(build_delta(start, 1), build_delta(end, -1)))
    )
    load = running_sums(deltas, [group_col], "instant", ["starts", *weights])
    return load.where("starts > 0").withColumn("day", col("instant").cast("date"))


def _first_peak_timestamp(load_col: str) -> Column:
    return F.min(struct((-col(load_col)).alias("order"), "instant"))["instant"]
