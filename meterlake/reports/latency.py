"""Model latency reports: exact tail latencies and approximate percentiles in bounded memory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from meterlake.functions.metering import SUCCESS_STATUS
from meterlake.functions.times import week_start
from meterlake.operators.gold import DAY_AND_MODEL, build_latency_histogram
from meterlake.operators.quantiles import (
    aggregate_with_percentiles,
    compress_histogram,
    reaches_percentile,
    with_ranks,
)
from meterlake.operators.sessions import with_copies
from meterlake.operators.sketches import (
    QUANTILE_SKETCH_TYPE,
    merge_quantile_sketches,
    build_quantile_sketches,
)
from meterlake.operators.skew import COPIES, expand_stored_copies
from meterlake.sources.workspace import stage

LATENCY_SUMMARY_SCHEMA = {
    "day": "date",
    "model": "string",
    "sketch": QUANTILE_SKETCH_TYPE,
}
PERCENTILES = {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99}


def rank_tail_latency_sessions(sessions: DataFrame) -> DataFrame:
    """Rank sessions at or above the p95 latency for their day and model, slowest first.

    Ranks are computed on the latency histogram and joined back to avoid sorting the sessions.
    """
    sessions_with_latency = with_copies(sessions).where("latency_ms IS NOT NULL")
    p95 = F.min("latency_ms").over(Window.partitionBy(*DAY_AND_MODEL))
    tail_ranks = (
        with_ranks(
            build_latency_histogram(sessions_with_latency),
            DAY_AND_MODEL,
            "latency_ms",
            "requests",
        )
        .where(reaches_percentile(95))
        .select(
            *DAY_AND_MODEL,
            "latency_ms",
            p95.alias("p95_latency_ms"),
            expr("value_count - last_rank + 1 AS slow_rank"),
        )
    )
    detail_cols = ["prompt_id", "user_id", "team", "latency_ms", "http_status"]
    tail_sessions = sessions_with_latency.join(
        tail_ranks, [*DAY_AND_MODEL, "latency_ms"]
    )
    tail_sessions = stage(
        tail_sessions.select(
            *DAY_AND_MODEL, *detail_cols, "p95_latency_ms", "slow_rank", COPIES
        )
    )
    return expand_stored_copies(tail_sessions)


def compute_latency_by_output_size(responses: DataFrame) -> DataFrame:
    """Compute latency and token throughput per model and power-of-two output length bucket.

    Only successful responses are included.
    """
    group_cols = ["model", "bucket_from"]
    histogram = (
        responses.where(
            f"http_status = {SUCCESS_STATUS} AND tokens_out >= 1 AND latency_ms >= 1"
        )
        .withColumn("bucket_from", _floor_power_of_two("tokens_out"))
        .groupBy(*group_cols, "latency_ms")
        .agg(expr("count(*) AS responses"), expr("sum(double(tokens_out)) AS tokens"))
    )
    agg_exprs = [
        expr("sum(responses) AS responses"),
        expr(
            "1000 * sum(tokens) / sum(double(latency_ms) * responses) AS tokens_per_second"
        ),
    ]
    percentiles = {"p50_ms": 50, "p95_ms": 95}
    metrics = aggregate_with_percentiles(
        histogram, group_cols, "latency_ms", "responses", percentiles, agg_exprs
    )
    return metrics.select(*group_cols, "responses", *percentiles, "tokens_per_second")


def _floor_power_of_two(col_name: str) -> Column:
    """Round down to a power of two, using bit length to avoid logarithm rounding errors."""
    return expr(f"shiftleft(1L, length(bin({col_name})) - 1)")


def estimate_daily_p95(sessions: DataFrame, accuracy: int = 200) -> DataFrame:
    """Estimate the p95 per day and model with a relative rank error of at most 1 / ``accuracy``.

    Session counts are used as weights, so join pairs for heavily duplicated IDs are never expanded.
    """
    histogram = compress_histogram(
        build_latency_histogram(sessions),
        DAY_AND_MODEL,
        "latency_ms",
        "requests",
        accuracy,
    )
    latency_count = expr("sum(if(latency_ms IS NULL, 0, requests)) AS latency_count")
    return aggregate_with_percentiles(
        histogram,
        DAY_AND_MODEL,
        "latency_ms",
        "requests",
        {"p95_estimate_ms": 95},
        [latency_count],
    )


def build_daily_latency_sketches(sessions: DataFrame) -> DataFrame:
    """Build a compact, mergeable quantile sketch of latency per day and model."""
    return build_quantile_sketches(
        with_copies(sessions), DAY_AND_MODEL, "latency_ms", COPIES
    )


def estimate_weekly_and_overall_percentiles(daily_sketches: DataFrame) -> DataFrame:
    """Estimate weekly and overall percentiles per model by merging the daily sketches."""
    scoped_sketches = daily_sketches.selectExpr(
        "*", "explode(array('week', 'all')) AS scope"
    ).withColumn("week_start", when(col("scope") == "week", week_start(col("day"))))
    merged = merge_quantile_sketches(
        scoped_sketches, ["scope", "week_start", "model"], PERCENTILES
    )
    return merged.withColumnRenamed("count", "latency_count")
