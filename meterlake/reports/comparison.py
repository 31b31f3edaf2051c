"""Paired model comparisons on shared users, controlling for differences in user populations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr, struct, when

from meterlake.functions.metering import is_error
from meterlake.operators.skew import grid_join
from meterlake.sources.workspace import stage

# Sample size and z-score thresholds for statistical significance.
MIN_USERS = 30
MIN_Z = 1.96
# A standard error below this is floating-point noise and is treated as zero.
MIN_STANDARD_ERROR = 1e-9


def compare_model_pairs(
    calls: DataFrame, min_users: int = MIN_USERS, min_z: float = MIN_Z
) -> DataFrame:
    """Run a paired z-test per model pair on ``error_rate``, ``latency_ms`` and ``cost_usd``.

    ``calls`` must have one session per call. Metrics are averaged per user and model, so users are
    weighted equally. Latency and cost include only successful calls. Pairs need at least two shared
    users. ``better_model`` is the model with the lower mean if the difference is significant.
    """
    is_failed = is_error(col("http_status"))
    user_means = calls.groupBy("user_id", "model").agg(
        avg(is_failed.cast("int")).alias("error_rate"),
        avg(when(~is_failed, col("latency_ms"))).alias("latency_ms"),
        avg(when(~is_failed, col("total_cost_usd"))).alias("cost_usd"),
    )
    user_means, metrics = stage(user_means), user_means.columns[2:]
    left_df, right_df = (
        user_means.select("user_id", struct("model", *metrics).alias(side))
        for side in "ab"
    )
    metric_pairs = (
        f"('{name}' AS metric, a.{name} AS of_a, b.{name} AS of_b)" for name in metrics
    )
    std_error = expr("stddev_samp(of_a - of_b) / sqrt(count(*))")
    is_significant = expr(
        f"user_count >= {min_users} AND abs(mean_a - mean_b) > {min_z} * std_error"
    )
    lower_mean_model = expr("if(mean_a < mean_b, model_a, model_b)")
    return (
        grid_join(left_df, right_df, ["user_id"], stage)
        .where("a.model < b.model")
        .selectExpr(
            "a.model AS model_a",
            "b.model AS model_b",
            f"inline(array({', '.join(metric_pairs)}))",
        )
        .where("of_a IS NOT NULL AND of_b IS NOT NULL")
        .groupBy("model_a", "model_b", "metric")
        .agg(
            count("*").alias("user_count"),
            avg("of_a").alias("mean_a"),
            avg("of_b").alias("mean_b"),
            when(std_error < MIN_STANDARD_ERROR, 0.0)
            .otherwise(std_error)
            .alias("std_error"),
        )
        .where("user_count >= 2")
        .withColumn("better_model", when(is_significant, lower_mean_model))
    )
