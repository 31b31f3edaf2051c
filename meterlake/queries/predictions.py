"""Machine learning queries. Predictive models use a time-based train/test split."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from meterlake.learning import failure_risk, forecast, injection, latency_fit, segments
from meterlake.queries.inputs import LAST_WEEK, compute_archive_gold
from meterlake.sources.archive import Archive


def latency_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Fit each model's baseline latency and milliseconds per input and output token."""
    return latency_fit.fit_latency(Archive(spark, folder).responses())


def failure_risk_model(
    spark: SparkSession, folder: str, split: date = LAST_WEEK
) -> DataFrame:
    """Return the predicted failure risk and actual outcome of each call on or after ``split``."""
    train_df, test_df = _calls_around(spark, folder, split)
    return failure_risk.score_failure_risk(
        failure_risk.train_failure_model(train_df), test_df
    )


def injection_classifier(
    spark: SparkSession, folder: str, split: date = LAST_WEEK
) -> DataFrame:
    """Score the text of each call on or after ``split`` for prompt injection."""
    train_df, test_df = _calls_around(spark, folder, split)
    return injection.score_injection(injection.train_injection_model(train_df), test_df)


def user_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each user and assign them to one of four usage segments."""
    return segments.segment_users(Archive(spark, folder).responses())


def cost_forecast(
    spark: SparkSession, folder: str, first_day: date = LAST_WEEK
) -> DataFrame:
    """Return forecast and actual cost per model for the week starting on ``first_day``."""
    return forecast.forecast_week(compute_archive_gold(spark, folder), first_day)


def _calls_around(
    spark: SparkSession, folder: str, split: date
) -> tuple[DataFrame, DataFrame]:
    calls = Archive(spark, folder).calls()
    is_before_split = col("started_at") < lit(split.isoformat()).cast("timestamp_ntz")
    return calls.where(is_before_split), calls.where(~is_before_split)
