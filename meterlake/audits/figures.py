"""Audit Gold metrics: range checks, reconciliation, duplicate impact and restatements."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from meterlake.functions.metering import round_usd
from meterlake.operators.events import Events, with_event_time
from meterlake.operators.gold import (
    DAY_AND_MODEL,
    build_latency_histogram,
    aggregate_sessions,
    summarize,
)
from meterlake.operators.sessions import (
    build_counted_sessions,
    build_deduplicated_sessions,
)
from meterlake.schemas import PROMPTS
from meterlake.sources.lake import Lake

# Out-of-range values pass ingest, which validates types but not ranges.
METRIC_RANGE_CHECKS = {
    "negative_latency": "latency_ms < 0",
    "long_latency": "latency_ms > 600000",
    "negative_tokens": "tokens_in < 0 OR tokens_out < 0",
    "negative_cost": "total_cost_usd < 0",
    "missing_cost": "total_cost_usd IS NULL",
    "bad_status": "http_status NOT BETWEEN 100 AND 599",
}


def count_out_of_range_metrics(responses: DataFrame) -> DataFrame:
    """Count the responses failing each of ``METRIC_RANGE_CHECKS``, per arrival date and model."""
    counts = (
        F.expr(f"count_if({check}) AS {name}")
        for name, check in METRIC_RANGE_CHECKS.items()
    )
    return responses.groupBy("arrival_date", "model").agg(
        count("*").alias("responses"), *counts
    )


def reconcile(events: Events, gold: DataFrame) -> DataFrame:
    """Return one row reconciling event counts and costs between Bronze and the given Gold table.

    If Gold is up to date, ``gold_requests = pairs + unanswered`` and
    ``gold_cost = bronze_cost - dropped_cost + repeated_cost``.
    """
    flagged_events = with_event_time(events.stacked()).selectExpr(
        "prompt_id",
        f"kind = '{PROMPTS}' AS is_prompt",
        "event_ts IS NOT NULL AS usable",
        "coalesce(total_cost_usd, 0) AS cost",
    )
    per_id = flagged_events.groupBy("prompt_id").agg(
        F.expr("count_if(is_prompt AND usable) AS prompts"),
        F.expr("count_if(is_prompt AND NOT usable) AS lost_prompts"),
        F.expr("count_if(NOT is_prompt AND usable) AS responses"),
        F.expr("count_if(NOT is_prompt AND NOT usable) AS lost_responses"),
        F.expr("sum(if(usable, cost, 0)) AS cost"),
        F.expr("sum(if(usable, 0, cost)) AS lost_cost"),
    )
    sums = {
        "prompt_rows": "prompts + lost_prompts",
        "response_rows": "responses + lost_responses",
        "unreadable_prompts": "lost_prompts",
        "unreadable_responses": "lost_responses",
        "unanswered": "if(responses = 0, prompts, 0)",
        "orphans": "if(prompts = 0, responses, 0)",
        "pairs": "prompts * responses",
        "gold_requests": "requests",
        "bronze_cost": "cost + lost_cost",
        "dropped_cost": "lost_cost + if(prompts = 0, cost, 0)",
        "repeated_cost": "if(prompts > 1, cost * (prompts - 1), 0)",
        "gold_cost": "total_cost_usd",
    }
    combined = per_id.unionByName(
        gold.select("requests", "total_cost_usd"), allowMissingColumns=True
    )
    return combined.selectExpr(
        *(f"coalesce(sum({expr}), 0) AS {name}" for name, expr in sums.items())
    )


def measure_duplicate_impact(events: Events) -> DataFrame:
    """Compare requests, errors and cost per day and model before and after deduplication."""
    metric_cols = ["requests", "errors", "cost_usd"]
    unique_metric_cols = [f"unique_{name}" for name in metric_cols]
    raw_totals = aggregate_sessions(build_counted_sessions(events), *DAY_AND_MODEL)
    unique_totals = aggregate_sessions(
        build_deduplicated_sessions(events), *DAY_AND_MODEL
    )
    return (
        raw_totals.toDF(*DAY_AND_MODEL, *metric_cols)
        .join(
            unique_totals.toDF(*DAY_AND_MODEL, *unique_metric_cols),
            list(DAY_AND_MODEL),
            "left",
        )
        .withColumns({name: coalesce(name, lit(0)) for name in unique_metric_cols})
    )


def find_restatements(events: Events, published_on: date) -> DataFrame:
    """Return the days and models whose metrics have changed since they were published.

    For days before ``published_on``, compares metrics as of the start of that date with current ones.
    """
    metrics = struct(
        "requests",
        "errors",
        col("p95_latency_ms").alias("p95_ms"),
        round_usd(col("total_cost_usd")).alias("cost_usd"),
    )

    def build_snapshot(source_events: Events, version: str) -> DataFrame:
        sessions = build_counted_sessions(source_events).where(
            col("day") < published_on.isoformat()
        )
        return summarize(build_latency_histogram(sessions)).select(
            *DAY_AND_MODEL, metrics.alias(version)
        )

    old = build_snapshot(events.arrived_before(published_on), "old")
    new = build_snapshot(events, "new")
    kind = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
    comparison_exprs = (
        f"{version}.{name} AS {version}_{name}"
        for name in new.schema["new"].dataType.names
        for version in ("old", "new")
    )
    changed = old.join(new, list(DAY_AND_MODEL), "full").where("NOT old <=> new")
    return changed.selectExpr(
        *DAY_AND_MODEL, f"{kind} AS change_kind", *comparison_exprs
    )


def stored_days(lake: Lake) -> DataFrame:
    """Return daily row counts and cost per layer, plus Gold requests. Bronze uses arrival date."""
    bronze = (
        lake.bronze()
        .stacked()
        .withColumnsRenamed({"kind": "layer", "arrival_date": "day"})
    )
    layers = (
        bronze.selectExpr("layer", "day", "total_cost_usd", "NULL AS requests"),
        lake.silver.read().selectExpr("'silver'", "day", "total_cost_usd", "NULL"),
        lake.gold.read().selectExpr("'gold'", "day", "total_cost_usd", "requests"),
    )
    return (
        reduce(DataFrame.union, layers)
        .groupBy("layer", "day")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("sum(requests) AS requests"),
            F.expr("coalesce(sum(total_cost_usd), 0) AS cost_usd"),
        )
    )
