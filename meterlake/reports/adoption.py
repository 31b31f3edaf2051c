"""Adoption reports: active users, retention, model switches and frequent prompts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_diff,
    date_sub,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lag,
    when,
    xxhash64,
)

from meterlake.functions.times import week_start
from meterlake.operators.events import filter_valid_timestamps
from meterlake.operators.sketches import find_frequent_values
from meterlake.reports.trends import explode_trailing_weeks

# HyperLogLog with 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
USER_SKETCH_BITS = 14
USER_SUMMARY_SCHEMA = {
    "day": "date",
    "model": "string",
    "prompts": "bigint",
    "users": "binary",
}


def compute_cohort_retention(prompts: DataFrame) -> DataFrame:
    """Compute weekly user retention, with cohorts defined by first active week."""
    week = week_start(col("event_ts").cast("date")).alias("week")
    weeks_later = (
        (date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    )
    return (
        filter_valid_timestamps(prompts)
        .select("user_id", week)
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", weeks_later)
        .agg(count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", expr("active_users / cohort_users"))
    )


def count_model_switches(prompts: DataFrame) -> DataFrame:
    """Count users who switched or kept their primary model between consecutive weeks.

    A user's primary model is the one they prompted most that week. Ties are broken by model name
    in ascending order.
    """
    week = week_start(col("event_ts").cast("date")).alias("week_start")
    primary_models = (
        filter_valid_timestamps(prompts)
        .groupBy("user_id", week, "model")
        .count()
        .groupBy("user_id", "week_start")
        .agg(expr("min(struct(-count, model)).model AS to_model"))
    )
    user_window = Window.partitionBy("user_id").orderBy("week_start")
    previous_model = lag("to_model").over(user_window)
    active_last_week = lag("week_start").over(user_window) == date_sub("week_start", 7)
    return (
        primary_models.withColumn("from_model", when(active_last_week, previous_model))
        .where("from_model IS NOT NULL")
        .groupBy("week_start", "from_model", "to_model")
        .agg(count("*").alias("users"))
    )


def build_daily_user_sketches(prompts: DataFrame) -> DataFrame:
    """Return the prompt count and a mergeable HyperLogLog sketch of users per day and model.

    User IDs are hashed first because the sketch ignores empty strings.
    """
    user_sketch = hll_sketch_agg(xxhash64("user_id"), USER_SKETCH_BITS)
    return (
        filter_valid_timestamps(prompts)
        .groupBy(col("event_ts").cast("date").alias("day"), "model")
        .agg(count("*").alias("prompts"), user_sketch.alias("users"))
    )


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day active users per model."""
    current_day_filter = "FILTER (WHERE days_back = 0)"
    daily = sketches.withColumn("daily_users", hll_sketch_estimate("users"))
    return (
        explode_trailing_weeks(daily)
        .groupBy("day", "model")
        .agg(
            expr(f"max(prompts) {current_day_filter} AS prompts"),
            expr(f"max(daily_users) {current_day_filter} AS daily_users"),
            expr("hll_sketch_estimate(hll_union_agg(users)) AS weekly_users"),
        )
        .where("prompts IS NOT NULL")
    )


def find_frequent_prompts(prompts: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the prompt hashes that account for at least ``min_share`` of all prompts."""
    frequent_hashes = find_frequent_values(prompts, "prompt_hash", min_share)
    return frequent_hashes.withColumnRenamed("count", "estimated_rows")
