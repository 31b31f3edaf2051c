"""Queries that supply the dashboard's data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from meterlake.operators.events import filter_valid_timestamps
from meterlake.queries.inputs import (
    compute_archive_gold,
    load_sessions,
    materialize_gold,
)
from meterlake.reports import dashboard, trends
from meterlake.sources.archive import Archive
from meterlake.sources.snapshot import load_report_data, read_snapshot
from meterlake.sources.workspace import new_temp_path

WATCHED_MODELS = ("velmo-2.5", "velmo-mini", "isko-0.9")
MAIN_MODELS = (
    "drenna-large",
    "drenna-lite",
    "isko-0.9",
    "isko-1.0",
    "oxqua-code",
    "tarsk1.8-40b",
    "velmo-2.5",
    "velmo-mini",
)

Models = Sequence[str] | None


def dashboard_report(
    spark: SparkSession, folder: str, models: Models = WATCHED_MODELS
) -> DataFrame:
    """Return KPIs from materialized Gold for model selections ``all``, ``chosen`` and ``none``."""
    gold = materialize_gold(spark, folder).read()
    reports = (
        dashboard.headline_figures(
            dashboard.select_models(gold, selected_models)
        ).select(lit(name).alias("selection"), "*")
        for name, selected_models in {"all": None, "chosen": models, "none": []}.items()
    )
    return reduce(DataFrame.union, reports)


def gold_snapshot_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the data the dashboard loads per model, with and without a snapshot."""
    gold = materialize_gold(spark, folder)
    with_snapshot = load_report_data(gold, _snapshot_path(spark, folder))
    without_snapshot = load_report_data(gold, new_temp_path(spark, "no-snapshot"))
    return (
        with_snapshot.union(without_snapshot)
        .groupBy("source", "model")
        .agg(
            count("*").alias("gold_rows"),
            count_distinct("day").alias("day_count"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.sum("requests").alias("requests"),
            F.sum("total_cost_usd").alias("total_cost_usd"),
        )
    )


def gold_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most recent rows of materialized Gold as a preview."""
    return dashboard.latest(materialize_gold(spark, folder).read())


def cost_check_sql(
    spark: SparkSession, folder: str, sql: str = dashboard.COST_BY_DAY_AND_MODEL
) -> DataFrame:
    """Run a SQL query against materialized Gold, defaulting to cost by day and model."""
    return dashboard.query_gold(materialize_gold(spark, folder).read(), sql)


def distinct_models(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct models in Gold.

    Every prompt with a valid timestamp produces a session, so no join is needed.
    """
    return dashboard.model_list(
        filter_valid_timestamps(Archive(spark, folder).prompts())
    )


def gold_details(
    spark: SparkSession, folder: str, models: Models = WATCHED_MODELS
) -> DataFrame:
    """Return the detail table for the selected models."""
    return dashboard.details(
        dashboard.select_models(compute_archive_gold(spark, folder), models)
    )


def latency_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean p95 latency per day and model from the snapshot."""
    return dashboard.latency_series(read_snapshot(spark, _snapshot_path(spark, folder)))


def cost_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return cost per day and model from the snapshot."""
    return dashboard.cost_series(read_snapshot(spark, _snapshot_path(spark, folder)))


def latency_pivot(
    spark: SparkSession, folder: str, models: Models = MAIN_MODELS
) -> DataFrame:
    """Pivot p95 latency to one row per day and one column per selected model."""
    return dashboard.latency_matrix(compute_archive_gold(spark, folder), models)


def cost_pivot(
    spark: SparkSession, folder: str, models: Models = MAIN_MODELS
) -> DataFrame:
    """Pivot cost to one row per day and one column per selected model."""
    return dashboard.cost_matrix(compute_archive_gold(spark, folder), models)


def weighted_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the exact p95 and request-weighted error rate with the dashboard's means."""
    return dashboard.compare_exact_and_mean_metrics(
        load_sessions(spark, folder, "model")
    )


def date_range_series(
    spark: SparkSession,
    folder: str,
    first: date = date(2025, 3, 17),
    last: date = date(2025, 4, 6),
) -> DataFrame:
    """Return a gap-filled daily series per model, with request deltas and cumulative cost."""
    return trends.build_daily_series(compute_archive_gold(spark, folder), first, last)


def rolling_model_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Return rolling seven-day requests, cost, error rate and exact p95 per model."""
    return trends.compute_trailing_week_metrics(load_sessions(spark, folder, "model"))


def latency_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect days on which a model's overall latency distribution shifted."""
    return trends.latency_shifts(load_sessions(spark, folder, "model"))


def _snapshot_path(spark: SparkSession, folder: str) -> str:
    return Archive(spark, folder).path("gold_snapshot")
