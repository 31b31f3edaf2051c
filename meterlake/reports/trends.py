"""Per-model trends: daily time series, rolling metrics and latency distribution shifts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_add,
    explode,
    expr,
    lag,
    lit,
    map_from_entries,
    struct,
    try_divide,
)

from meterlake.operators.gold import (
    DAY_AND_MODEL,
    build_latency_histogram,
    summarize,
    rollup_expressions,
)
from meterlake.schemas import GOLD_SCHEMA

TRAILING_DAYS = 7
# The critical value of the two-sample Kolmogorov-Smirnov test at a significance level of 0.001.
SHIFT_CRITICAL_VALUE = 1.949


def fill_missing_days(gold: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return one Gold row per day for each model present in the inclusive date range.

    Days without calls have zero requests and cost, and a null p95 and error rate.
    """
    if start_date > end_date:
        raise ValueError(
            f"The range begins on {start_date}, after its end on {end_date}."
        )
    metric_cols = [name for name in GOLD_SCHEMA if name not in DAY_AND_MODEL]
    metrics_by_day = map_from_entries(collect_list(struct("day", struct(*metric_cols))))
    return (
        gold.where(col("day").between(start_date.isoformat(), end_date.isoformat()))
        .groupBy("model")
        .agg(metrics_by_day.alias("by_day"))
        .selectExpr(
            "*", f"explode(sequence(DATE'{start_date}', DATE'{end_date}')) AS day"
        )
        .selectExpr(
            *DAY_AND_MODEL, *(f"by_day[day].{name} AS {name}" for name in metric_cols)
        )
        .withColumns(
            {name: coalesce(name, lit(0)) for name in ("requests", "total_cost_usd")}
        )
    )


def build_daily_series(gold: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Apply ``fill_missing_days``, then add the day-over-day request change and cumulative cost."""
    model_window = Window.partitionBy("model").orderBy("day")
    return fill_missing_days(gold, start_date, end_date).withColumns(
        {
            "requests_change": col("requests") - lag("requests").over(model_window),
            "running_cost_usd": F.sum("total_cost_usd").over(model_window),
        }
    )


def explode_trailing_weeks(daily_df: DataFrame) -> DataFrame:
    """Replicate each row into the seven trailing windows that contain it.

    ``day`` becomes the window's end date, which is ``days_back`` days after the original date.
    """
    return daily_df.withColumn(
        "days_back", explode(lit(list(range(TRAILING_DAYS))))
    ).withColumn("day", date_add("day", "days_back"))


def compute_trailing_week_metrics(sessions: DataFrame) -> DataFrame:
    """Compute rolling seven-day requests, cost, error rate and exact p95 per active day and model.

    Replicates the daily latency histograms seven times rather than the sessions. A bitmask tracks
    the active days in each window, with the lowest bit representing the current day.
    """
    rolling_histogram = (
        explode_trailing_weeks(build_latency_histogram(sessions))
        .groupBy(*DAY_AND_MODEL, "latency_ms")
        .agg(*rollup_expressions(), expr("bit_or(shiftleft(1, days_back)) AS days"))
    )
    return (
        summarize(rolling_histogram, also=[expr("bit_or(days) AS days")])
        .where("days & 1 = 1")
        .selectExpr(
            *DAY_AND_MODEL,
            "bit_count(days) AS active_days",
            "requests AS requests_7d",
            "total_cost_usd AS cost_7d",
            "error_rate AS error_rate_7d",
            "p95_latency_ms AS p95_7d_ms",
        )
    )


def latency_shifts(sessions: DataFrame) -> DataFrame:
    """Compare each model's daily latency distribution with that of the previous six days.

    ``distance`` is the Kolmogorov-Smirnov statistic, the largest gap between the two empirical
    CDFs. It detects slowdowns in the body of the distribution that leave the p95 unchanged.
    ``shifted`` indicates whether the difference is statistically significant.
    """
    histogram = (
        explode_trailing_weeks(
            build_latency_histogram(sessions.where("latency_ms IS NOT NULL"))
        )
        .groupBy(*DAY_AND_MODEL, "latency_ms")
        .agg(
            expr("sum(if(days_back = 0, requests, 0)) AS calls"),
            expr("sum(if(days_back = 0, 0, requests)) AS earlier_calls"),
        )
    )
    window = Window.partitionBy(*DAY_AND_MODEL)
    current_cdf, baseline_cdf = (
        try_divide(
            F.sum(count_col).over(window.orderBy("latency_ms")),
            F.sum(count_col).over(window),
        )
        for count_col in ("calls", "earlier_calls")
    )
    ks_threshold = expr(f"{SHIFT_CRITICAL_VALUE} * sqrt(1 / calls + 1 / earlier_calls)")
    return (
        histogram.withColumn("gap", F.abs(current_cdf - baseline_cdf))
        .groupBy(*DAY_AND_MODEL)
        .agg(
            F.sum("calls").alias("calls"),
            F.sum("earlier_calls").alias("earlier_calls"),
            F.max("gap").alias("distance"),
        )
        .where("distance IS NOT NULL")
        .withColumn("shifted", col("distance") > ks_threshold)
    )
