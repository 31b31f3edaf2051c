"""Spending reports: chargeback, top spenders, cost changes, spikes and potential cache savings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_count,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    expr,
    get,
    grouping_id,
    lag,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
)

from meterlake.functions.metering import SUCCESS_STATUS, round_usd, tokens_used
from meterlake.functions.times import interval, time_bucket_index, week_start
from meterlake.operators.calls import deduplicate_calls, enrich
from meterlake.operators.gold import session_count, session_sum, aggregate_sessions
from meterlake.operators.sessions import with_copies
from meterlake.operators.skew import COPIES, salt_from_column
from meterlake.sources.workspace import stage


def compute_chargeback(sessions: DataFrame) -> DataFrame:
    """Roll up requests, users, tokens and cost by month, team and model.

    Includes subtotals and a grand total. Sessions are pre-aggregated per user, so the rollup and
    its distinct count expand those aggregates rather than every session.
    """
    measure_cols = ["tokens_in", "tokens_out", "total_cost_usd"]
    rollup_cols = ["month_start", "team", "model"]
    user_totals = (
        with_copies(sessions)
        .withColumn("month_start", trunc("day", "month"))
        .groupBy(*rollup_cols, "user_id")
        .agg(F.sum(COPIES).alias("requests"), *map(session_sum, measure_cols))
    )
    grain = get(lit(["model", "team", "month", "total"]), bit_count(grouping_id()))
    return (
        user_totals.rollup(*rollup_cols)
        .agg(
            grain.alias("grain"),
            count_distinct("user_id").alias("user_count"),
            *(F.sum(name).alias(name) for name in ["requests", *measure_cols]),
        )
        .select("grain", *rollup_cols, "requests", "user_count", *measure_cols)
    )


def rank_top_spenders(sessions: DataFrame, per_team: int = 10) -> DataFrame:
    """Return each team's top users by cost, with their share of the team total.

    Users are first ranked within salt buckets to limit skew. Only the top users of each bucket,
    annotated with the bucket total, are shuffled for the final ranking.
    """
    rank_order = [desc("cost_usd"), asc("user_id")]
    salted_window = Window.partitionBy("team", "slice")
    team_window = Window.partitionBy("team")
    team_usd = round_usd(
        F.sum(expr("if(slice_rank = 1, slice_usd, 0)")).over(team_window)
    )
    return (
        aggregate_sessions(sessions, "team", "user_id")
        .withColumn("cost_usd", round_usd(col("total_cost_usd")))
        .withColumn("slice", salt_from_column("user_id"))
        .withColumn("slice_rank", row_number().over(salted_window.orderBy(*rank_order)))
        .withColumn("slice_usd", F.sum("total_cost_usd").over(salted_window))
        .where(col("slice_rank") <= per_team)
        .withColumn("cost_rank", row_number().over(team_window.orderBy(*rank_order)))
        .withColumn("team_share", try_divide("cost_usd", team_usd))
        .where(col("cost_rank") <= per_team)
        .select("team", "user_id", "cost_rank", "requests", "cost_usd", "team_share")
    )


def decompose_weekly_cost_changes(sessions: DataFrame) -> DataFrame:
    """Decompose each model's week-over-week cost change into volume, length and price effects.

    The effects use the previous week's rates as the baseline and sum to the change. A week with no
    responses costs 0, and a model launch or retirement is attributed entirely to volume. For every
    week through the last one with sessions, the changes therefore sum to the change in total cost.
    """
    weekly_totals = (
        with_copies(sessions)
        .withColumn("tokens", tokens_used(col("tokens_in"), col("tokens_out")))
        .groupBy("model", week_start(col("day")).alias("week_start"))
        .agg(
            session_count(col("response_ts").isNotNull()).alias("calls"),
            session_sum("tokens"),
            session_sum("total_cost_usd"),
        )
    )
    weekly_totals = stage(weekly_totals.withColumnRenamed("total_cost_usd", "cost_usd"))
    measure_cols = ("calls", "tokens", "cost_usd")
    week_over_week = (
        weekly_totals.where("calls > 0")
        .selectExpr("*", "explode(array(0, 7)) AS later")
        .groupBy("model", expr("week_start + later AS week_start"))
        .agg(
            *(
                expr(f"sum(if(later = 0, {name}, 0)) AS {name}")
                for name in measure_cols
            ),
            *(
                expr(f"sum(if(later = 7, {name}, 0)) AS last_{name}")
                for name in measure_cols
            ),
        )
        .where(col("week_start") <= weekly_totals.agg(F.max("week_start")).scalar())
    )
    volume_adjusted_cost = (
        "coalesce(try_divide(last_cost_usd * calls, last_calls), cost_usd)"
    )
    cost_at_previous_price = "try_divide(last_cost_usd * tokens, last_tokens)"
    cost_at_previous_price = (
        f"coalesce({cost_at_previous_price}, {volume_adjusted_cost})"
    )
    return week_over_week.selectExpr(
        *weekly_totals.columns,
        "cost_usd - last_cost_usd AS change_usd",
        f"{volume_adjusted_cost} - last_cost_usd AS volume_effect_usd",
        f"{cost_at_previous_price} - {volume_adjusted_cost} AS length_effect_usd",
        f"cost_usd - {cost_at_previous_price} AS price_effect_usd",
    )


def detect_cost_spikes(
    sessions: DataFrame,
    factor: int = 3,
    baseline_days: int = 7,
    min_baseline_days: int = 4,
) -> DataFrame:
    """Return the days on which a team's cost exceeded ``factor`` times its baseline.

    The baseline is the lower median cost of its active days in the preceding ``baseline_days``.
    """
    top_model = F.min(
        struct((-round_usd(col("total_cost_usd"))).alias("order"), "model")
    )
    daily_costs = (
        aggregate_sessions(sessions, "team", "day", "model")
        .groupBy("team", "day")
        .agg(
            round_usd(F.sum("total_cost_usd")).alias("cost_usd"),
            top_model["model"].alias("top_model"),
        )
    )
    baseline_window = (
        Window.partitionBy("team")
        .orderBy(unix_date("day"))
        .rangeBetween(-baseline_days, -1)
    )
    return (
        daily_costs.withColumn(
            "earlier", sort_array(collect_list("cost_usd").over(baseline_window))
        )
        .where(size("earlier") >= min_baseline_days)
        .withColumn("baseline_usd", expr("get(earlier, int((size(earlier) - 1) / 2))"))
        .where(
            (col("baseline_usd") > 0)
            & (_to_decimal("cost_usd") > _to_decimal("baseline_usd") * factor)
        )
        .withColumn("ratio", expr("cost_usd / baseline_usd"))
        .select("team", "day", "cost_usd", "baseline_usd", "ratio", "top_model")
    )


def _to_decimal(col_name: str) -> Column:
    return col(col_name).try_cast("decimal(26, 6)")


def compute_cache_savings(calls: DataFrame, ttl_minutes: int = 24 * 60) -> DataFrame:
    """Compute the hits and cost savings per model from caching successful calls by prompt.

    A call is a hit if its model received the same prompt within the TTL. In a TTL-sized time slot,
    every call after the first is a hit, so only the first needs a lookback. This reduces a hot
    prompt to one row per slot and avoids sorting all of its calls.
    """
    successful_calls = calls.where(
        f"http_status = {SUCCESS_STATUS} AND prompt IS NOT NULL"
    )
    cost = expr("coalesce(total_cost_usd, 0) AS cost")
    slot = time_bucket_index(col("started_at"), ttl_minutes).alias("slot")
    slot_stats = (
        deduplicate_calls(
            enrich(successful_calls), "model", "prompt_hash", "started_at", cost
        )
        .groupBy("model", "prompt_hash", slot)
        .agg(
            count("*").alias("calls"),
            F.sum("cost").alias("cost"),
            F.min(struct("started_at", "prompt_id", "cost")).alias("opener"),
            F.max("started_at").alias("last_start"),
        )
    )
    previous_start = lag("last_start").over(
        Window.partitionBy("model", "prompt_hash").orderBy("slot")
    )
    expires_at = col("previous") + interval(timedelta(minutes=ttl_minutes))
    return (
        slot_stats.withColumn("previous", previous_start)
        .withColumn(
            "misses", when(col("opener.started_at") <= expires_at, 0).otherwise(1)
        )
        .groupBy("model")
        .agg(
            expr("sum(calls) AS calls"),
            expr("count_if(previous IS NULL) AS distinct_prompts"),
            expr("sum(calls - misses) AS hits"),
            expr("sum(cost) AS cost_usd"),
            expr("sum(cost - misses * opener.cost) AS saved_usd"),
        )
    )
