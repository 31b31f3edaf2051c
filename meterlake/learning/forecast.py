"""Seven-day forecast of daily cost per model."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    expr,
    greatest,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from meterlake.sources.workspace import stage

# Half-lives, in days, for exponentially weighting the full history. The level must adapt quickly
# to a model launch or retirement, while weekly seasonality changes slowly.
LEVEL_HALF_LIFE = 5.0
SEASONAL_HALF_LIFE = 28.0
# Cost spikes are poor predictors of next week, so cap daily cost at this multiple of the median.
SPIKE_FACTOR = 2.5


def forecast_week(
    gold: DataFrame,
    start_date: date,
    level_half_life: float = LEVEL_HALF_LIFE,
    seasonal_half_life: float = SEASONAL_HALF_LIFE,
) -> DataFrame:
    """Forecast seven days from ``start_date`` for each previously seen model, using its full history.

    The forecast is a level multiplied by a weekday seasonal factor. Each model's factors are shrunk
    toward the pooled factors of all models, according to how much of the difference is noise. The
    level is the ratio of weighted historical cost to the weighted factors for the same days. The
    output also includes the Gold cost for each day and for the same day one week earlier.
    """
    model_window = Window.partitionBy("model")
    weekday_stats = stage(
        _aggregate_by_weekday(gold, start_date, level_half_life, seasonal_half_life)
    )
    # Safe to broadcast: seven rows regardless of the size of the Gold table.
    pooled_factors = weekday_stats.groupBy("day").agg(
        expr("try_divide(sum(mean), sum(overall)) AS shared")
    )
    factor_cols = {
        "shared": expr("coalesce(shared, 1)"),
        "gap": expr("coalesce(try_divide(mean, overall) - shared, 0)"),
        "noise": expr("try_divide(variance_of_mean, overall * overall)"),
    }
    model_weight = 1 - try_divide(
        avg("noise").over(model_window), avg(expr("gap * gap")).over(model_window)
    )
    level = try_divide(
        F.sum("recent_usd").over(model_window),
        F.sum(expr("recent_weight * factor")).over(model_window),
    )
    return (
        weekday_stats.join(broadcast(pooled_factors), "day")
        .withColumns(factor_cols)
        .withColumn(
            "factor", col("shared") + greatest(model_weight, lit(0)) * col("gap")
        )
        .withColumn("forecast_usd", greatest(level * col("factor"), lit(0.0)))
        .select("model", "day", "actual_usd", "last_week_usd", "forecast_usd")
    )


def _aggregate_by_weekday(
    gold: DataFrame, start_date: date, level_half_life: float, seasonal_half_life: float
) -> DataFrame:
    """Compute exponentially weighted same-weekday statistics per model and forecast ``day``.

    Missing days have zero cost and contribute only to the weights. The weight sums since a model's
    first day are geometric series, so no date spine is needed.
    """
    level_decay = 0.5 ** (1 / level_half_life)
    seasonal_decay = 0.5 ** (1 / seasonal_half_life)

    def weight_sum_sql(decay: float) -> str:
        weeks = "(span + ahead) DIV 7"
        return f"pow({decay}, 7 - ahead) * (1 - pow({decay}, 7 * ({weeks}))) / (1 - {decay**7})"

    by_weekday = _suppress_cost_spikes(gold, start_date).groupBy("model", "ahead")
    by_weekday = by_weekday.agg(
        expr("max(age) AS span"),
        expr(f"sum(seen * pow({level_decay}, age)) AS recent_usd"),
        expr(f"sum(seen * pow({seasonal_decay}, age)) AS total"),
        expr(f"sum(seen * seen * pow({seasonal_decay}, age)) AS squares"),
        expr("sum(if(age = -ahead, total_cost_usd, 0)) AS actual_usd"),
        expr("sum(if(age = 7 - ahead, total_cost_usd, 0)) AS last_week_usd"),
    )
    sums_sql = "struct(recent_usd, total, squares, actual_usd, last_week_usd)"
    by_model = by_weekday.groupBy("model").agg(
        expr("max(span) AS span"),
        expr(f"map_from_entries(collect_list((ahead, {sums_sql}))) AS by_weekday"),
    )
    variance_sql = (
        "(squares / weight - mean * mean) / (weight * weight / squared_weight - 1)"
    )
    overall_mean = when(col("span") >= 7, avg("mean").over(Window.partitionBy("model")))
    return (
        by_model.where("span > 0")
        .selectExpr("*", "explode(sequence(0, 6)) AS ahead")
        .selectExpr("model", "span", "ahead", "inline(array(by_weekday[ahead]))")
        .fillna(0.0)
        .selectExpr(
            "*",
            f"DATE'{start_date}' + ahead AS day",
            f"{weight_sum_sql(level_decay)} AS recent_weight",
            f"{weight_sum_sql(seasonal_decay)} AS weight",
            f"{weight_sum_sql(seasonal_decay**2)} AS squared_weight",
        )
        .selectExpr("*", "if(span >= 7, total / weight, NULL) AS mean")
        .selectExpr(
            "*", f"if(span + ahead >= 14, {variance_sql}, NULL) AS variance_of_mean"
        )
        .withColumn("overall", overall_mean)
    )


def _suppress_cost_spikes(gold: DataFrame, start_date: date) -> DataFrame:
    """Add ``age`` in days, ``ahead`` (weekday offset from ``start_date``) and ``seen`` (capped cost).

    The cap uses the larger of the model's overall and same-weekday medians, so recurring weekly
    peaks are not treated as outliers. ``seen`` is null on and after ``start_date``.
    """
    history = gold.selectExpr("*", f"date_diff(DATE'{start_date}', day) AS age")
    cost = expr("if(age > 0, greatest(total_cost_usd, 0), NULL)")
    median = percentile_approx(when(cost > 0, cost), 0.5)
    windows = (Window.partitionBy("model"), Window.partitionBy("model", "ahead"))
    cap = SPIKE_FACTOR * greatest(*map(median.over, windows))
    history = history.withColumn("ahead", expr("pmod(-age, 7)"))
    return history.withColumn("seen", when(cost > cap, cap).otherwise(cost))
