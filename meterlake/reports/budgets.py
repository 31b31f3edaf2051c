"""Track each team's spending against its monthly budget."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, trunc, unix_date, when

from meterlake.functions.metering import round_usd
from meterlake.operators.gold import aggregate_sessions

BUDGET_SCHEMA = {
    "team": "string",
    "month_start": "date",
    "budget_usd": "decimal(24, 8)",
}
# Number of trailing days in the mean daily cost used to project the rest of the month.
PACE_DAYS = 7


def compute_daily_team_costs(sessions: DataFrame) -> DataFrame:
    """Return ``cost_usd`` per ``team`` and ``day``, as a decimal so that sums compare exactly."""
    cost = round_usd(col("total_cost_usd")).cast("decimal(20, 6)")
    return aggregate_sessions(sessions, "team", "day").select(
        "team", "day", cost.alias("cost_usd")
    )


def compute_budget_alerts(daily_costs: DataFrame, budgets: DataFrame) -> DataFrame:
    """Return month-to-date spend, projected month-end spend and budget status per team and day.

    ``daily_costs`` is the output of ``compute_daily_team_costs``. ``budgets`` follows
    ``BUDGET_SCHEMA``, with one row per team and month. ``status`` is ``no_budget``, ``spent``,
    ``at_risk`` (the projection reaches the budget) or ``ok``. ``notify`` flags the first
    ``at_risk`` day and the first ``spent`` day of each month.
    """
    month_window = Window.partitionBy("team", "month_start").orderBy("day")
    trailing_window = (
        Window.partitionBy("team")
        .orderBy(unix_date("day"))
        .rangeBetween(1 - PACE_DAYS, 0)
    )
    sums = {
        "spent": F.sum("cost_usd").over(month_window),
        "recent": F.sum("cost_usd").over(trailing_window),
    }
    # Scale the projection by PACE_DAYS so the budget comparison needs no division.
    scaled_projection = expr(
        f"spent * {PACE_DAYS} + recent * tinyint(date_diff(last_day(day), day))"
    )
    budget = col("budget_usd").cast(BUDGET_SCHEMA["budget_usd"])
    status = (
        when(budget.isNull(), "no_budget")
        .when(col("spent") >= budget, "spent")
        .when(scaled_projection >= budget * PACE_DAYS, "at_risk")
        .otherwise("ok")
    )
    first_day = F.min("day").over(Window.partitionBy("team", "month_start", "status"))
    notify = col("status").isin("at_risk", "spent") & (col("day") == first_day)
    return (
        daily_costs.withColumn("month_start", trunc("day", "month"))
        .withColumns(sums)
        .join(budgets.select(*BUDGET_SCHEMA), ["team", "month_start"], "left")
        .withColumn("status", status)
        .select(
            "team",
            "day",
            budget.cast("double").alias("budget_usd"),
            col("spent").cast("double").alias("spent_usd"),
            (scaled_projection.cast("double") / PACE_DAYS).alias("projected_usd"),
            "status",
            notify.alias("notify"),
        )
    )
