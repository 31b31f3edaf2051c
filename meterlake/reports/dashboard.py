"""Dashboard metrics, time series and tables computed from the Gold layer."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, expr, row_number, when

from meterlake.functions.metering import round_usd
from meterlake.operators.gold import (
    DAY_AND_MODEL,
    roll_up_totals,
    build_latency_histogram,
    summarize,
)
from meterlake.schemas import GOLD_SCHEMA

PREVIEW_ROWS = 20

COST_BY_DAY_AND_MODEL = """
SELECT day, model, sum(total_cost_usd) AS cost
FROM gold
GROUP BY day, model
ORDER BY day, model
"""


def select_models(gold: DataFrame, models: Sequence[str] | None = None) -> DataFrame:
    """Filter by exact model name. ``None`` keeps all rows; an empty list keeps none."""
    return gold if models is None else gold.where(col("model").isin(list(models)))


def model_list(rows: DataFrame) -> DataFrame:
    """Return the model filter options, numbered in code point order."""
    position = row_number().over(Window.orderBy("model")).alias("list_position")
    return rows.select("model").distinct().select("model", position).orderBy("model")


def headline_figures(gold: DataFrame) -> DataFrame:
    """Compute the four dashboard KPIs, plus cost and error percentage rounded for display.

    Both means are unweighted averages of Gold rows, so they ignore request volume and
    ``mean_p95_ms`` is not a true percentile. See ``compare_exact_and_mean_metrics`` for the impact.
    """
    kpis = gold.agg(
        expr("coalesce(sum(requests), 0) AS total_requests"),
        expr("coalesce(sum(total_cost_usd), 0) AS total_cost_usd"),
        *_gold_mean_aggregates(),
    )
    return kpis.withColumns(
        {
            "cost_shown": F.round(round_usd(col("total_cost_usd")), 4),
            "error_pct_shown": F.round("mean_error_pct", 2),
        }
    )


def _gold_mean_aggregates(only: str = "true") -> list[Column]:
    return [
        expr(f"bigint(avg(p95_latency_ms) FILTER (WHERE {only})) AS mean_p95_ms"),
        expr(f"100 * avg(error_rate) FILTER (WHERE {only}) AS mean_error_pct"),
    ]


def compare_exact_and_mean_metrics(sessions: DataFrame) -> DataFrame:
    """Compare the exact p95 and error rate with the dashboard means, per model and overall.

    A single latency histogram is rolled up to three levels: day and model, model, and overall.
    """
    level_expr = "explode(array('day', 'model', 'all')) AS level"
    histogram = (
        build_latency_histogram(sessions)
        .selectExpr("*", level_expr)
        .withColumns(
            {
                "day": expr("if(level = 'day', day, NULL)"),
                "model": _model_for_rollup_level("level"),
            }
        )
    )
    group_cols = ["level", *DAY_AND_MODEL]
    metrics = summarize(
        roll_up_totals(histogram, *group_cols, "latency_ms"), group_cols
    )
    scope_expr = (
        "explode(if(level = 'day', array('model', 'all'), array(level))) AS scope"
    )
    overall_placeholder = sessions.sparkSession.sql("SELECT 'all' AS scope")
    return (
        metrics.selectExpr("*", scope_expr)
        .unionByName(overall_placeholder, allowMissingColumns=True)
        .groupBy("scope", _model_for_rollup_level("scope").alias("model"))
        .agg(
            expr("coalesce(max(requests) FILTER (WHERE level = scope), 0) AS requests"),
            expr("max(p95_latency_ms) FILTER (WHERE level = scope) AS true_p95_ms"),
            expr(
                "100 * max(error_rate) FILTER (WHERE level = scope) AS weighted_error_pct"
            ),
            *_gold_mean_aggregates(only="level = 'day'"),
        )
    )


def _model_for_rollup_level(level_col: str) -> Column:
    return when(col(level_col) != "all", col("model"))


def details(gold: DataFrame) -> DataFrame:
    """Return the Gold columns for the detail table, sorted by day and model."""
    return gold.select(*GOLD_SCHEMA).orderBy(*DAY_AND_MODEL)


def latest(gold: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the latest rows. The limit counts rows, so the oldest day may be incomplete."""
    return gold.select(*GOLD_SCHEMA).orderBy(desc("day"), "model").limit(rows)


def latency_series(gold: DataFrame) -> DataFrame:
    """Average the p95 per day and model. Matches Gold unless the snapshot has duplicate keys."""
    mean_p95 = avg("p95_latency_ms").alias("p95_latency_ms")
    return gold.groupBy(*DAY_AND_MODEL).agg(mean_p95).orderBy(*DAY_AND_MODEL)


def cost_series(gold: DataFrame) -> DataFrame:
    """Sum the cost per day and model."""
    total_cost = F.sum("total_cost_usd").alias("total_cost_usd")
    return gold.groupBy(*DAY_AND_MODEL).agg(total_cost).orderBy(*DAY_AND_MODEL)


def latency_matrix(gold: DataFrame, models: Sequence[str] | None = None) -> DataFrame:
    """Pivot p95 latency to one row per day and one column per model (all models by default)."""
    return _pivot_by_model(gold, avg("p95_latency_ms"), models)


def cost_matrix(gold: DataFrame, models: Sequence[str] | None = None) -> DataFrame:
    """Pivot daily cost by model. A cell is null, not 0, where the model had no calls."""
    return _pivot_by_model(gold, F.sum("total_cost_usd"), models)


def _pivot_by_model(
    gold: DataFrame, agg_expr: Column, models: Sequence[str] | None
) -> DataFrame:
    """Pivot by model. If ``models`` is None, Spark infers them and fails above its pivot limit."""
    models = None if models is None else sorted(set(models))
    by_day = select_models(gold, models).groupBy("day")
    pivoted = by_day.pivot("model", models).agg(agg_expr)
    return pivoted.toDF(*sanitize_column_names(pivoted.columns)).orderBy("day")


def sanitize_column_names(labels: Sequence[str]) -> list[str]:
    """Return names that need no quoting, adding a numeric suffix on case-insensitive collisions."""
    names: dict[str, str] = {}
    for label in labels:
        name = base_name = re.sub(r"\W", "_", label) or "_"
        suffix = 1
        while name.lower() in names:
            suffix += 1
            name = f"{base_name}_{suffix}"
        names[name.lower()] = name
    return list(names.values())


def query_gold(gold: DataFrame, sql: str = COST_BY_DAY_AND_MODEL) -> DataFrame:
    """Run a SQL query with the given DataFrame available as ``gold``."""
    spark = gold.sparkSession
    escaped_sql = sql.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    return spark.sql(
        f"WITH gold AS (SELECT * FROM {{rows}}) (\n{escaped_sql}\n)", rows=gold
    )
