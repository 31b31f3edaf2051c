"""Gold aggregations: daily requests, p95 latency, cost and error rate per model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from meterlake.functions.metering import is_error
from meterlake.operators.quantiles import aggregate_with_percentiles
from meterlake.operators.sessions import with_copies
from meterlake.operators.skew import COPIES
from meterlake.schemas import GOLD_SCHEMA

DAY_AND_MODEL = ("day", "model")
# Metrics produced by ``aggregate_sessions``. They are additive over any grouping.
TOTAL_COLUMNS = ("requests", "errors", "total_cost_usd")


def session_sum(value: str) -> Column:
    """Sum a metric weighted by ``copies``, treating null as 0 and keeping the metric's name."""
    return expr(f"sum(coalesce({value}, 0) * {COPIES}) AS {value}")


def session_count(condition: Column) -> Column:
    """Count the sessions that match a condition, weighted by ``copies``."""
    return F.sum(when(condition, col(COPIES)).otherwise(0))


def aggregate_sessions(sessions: DataFrame, *group_cols: str | Column) -> DataFrame:
    """Sum requests, errors and cost per group. An unanswered prompt is a request and an error."""
    grouped = with_copies(sessions).groupBy(*group_cols)
    return grouped.agg(
        F.sum(COPIES).alias("requests"),
        session_count(is_error(col("http_status"))).alias("errors"),
        session_sum("total_cost_usd"),
    )


def rollup_expressions() -> list[Column]:
    """Return the sum expressions that roll up the output of ``aggregate_sessions``."""
    return [F.sum(name).alias(name) for name in TOTAL_COLUMNS]


def roll_up_totals(totals: DataFrame, *group_cols: str | Column) -> DataFrame:
    """Roll up the output of ``aggregate_sessions`` to a coarser grain."""
    return totals.groupBy(*group_cols).agg(*rollup_expressions())


def build_latency_histogram(sessions: DataFrame) -> DataFrame:
    """Aggregate by day, model and latency. Unlike Gold rows, these can be added and subtracted."""
    return aggregate_sessions(sessions, *DAY_AND_MODEL, "latency_ms")


def summarize(
    histogram: DataFrame,
    group_cols: Sequence[str] = DAY_AND_MODEL,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute totals, exact ``p95_latency_ms``, ``error_rate`` and extra aggregates per group."""
    aggregates = [*rollup_expressions(), *also]
    metrics = aggregate_with_percentiles(
        histogram,
        group_cols,
        "latency_ms",
        "requests",
        {"p95_latency_ms": 95},
        aggregates,
    )
    return metrics.withColumn("error_rate", expr("errors / requests"))


def aggregate_model_daily(sessions: DataFrame) -> DataFrame:
    """Aggregate sessions into one Gold row per day and model."""
    return summarize(build_latency_histogram(sessions)).select(*GOLD_SCHEMA)
