"""Reports on spending, latency, reliability, capacity, safety and adoption."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators.sessions import build_deduplicated_sessions
from meterlake.queries.inputs import create_temp_lake, load_sessions
from meterlake.reports import (
    adoption,
    agent_runs,
    capacity,
    comparison,
    latency,
    rate_limits,
    reliability,
    safety,
    spending,
)
from meterlake.sources.archive import Archive
from meterlake.sources.workspace import stage


def team_cost_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly chargeback by team and model, with subtotals."""
    return spending.compute_chargeback(
        load_sessions(spark, folder, "user_id", "team", "model")
    )


def top_users_by_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's top ten users by cost and their share of team spend."""
    return spending.rank_top_spenders(load_sessions(spark, folder, "user_id", "team"))


def cost_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect days when a team's cost exceeded three times its median over the preceding week."""
    return spending.detect_cost_spikes(load_sessions(spark, folder, "team", "model"))


def weekly_cost_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each model's week-over-week cost change into volume, length and price effects."""
    return spending.decompose_weekly_cost_changes(load_sessions(spark, folder, "model"))


def prompt_cache_savings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the calls and cost per model that a prompt cache with a one-day TTL would save."""
    return spending.compute_cache_savings(Archive(spark, folder).calls())


def call_tree_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each call to the root of its agent run and add the run's call count and cost."""
    return agent_runs.compute_run_costs(Archive(spark, folder).events())


def slowest_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tail-latency calls that determine each p95 in Gold.

    The sessions are staged first because they are read twice.
    """
    sessions = load_sessions(spark, folder, "user_id", "team", "model")
    unused_columns = ("prompt_ts", "response_ts", "tokens_in", "tokens_out")
    return latency.rank_tail_latency_sessions(stage(sessions.drop(*unused_columns)))


def latency_by_output_size(spark: SparkSession, folder: str) -> DataFrame:
    """Compare latency and token throughput across models by output length."""
    return latency.compute_latency_by_output_size(Archive(spark, folder).responses())


def approx_daily_p95(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate Gold's daily p95 latency in bounded memory."""
    return latency.estimate_daily_p95(load_sessions(spark, folder, "model"))


def merged_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Store daily latency sketches, and merge them into weekly and overall percentiles."""
    sketch_table = create_temp_lake(spark).table(
        "gold/latency_summaries", latency.LATENCY_SUMMARY_SCHEMA, "day"
    )
    sketch_table.overwrite(
        latency.build_daily_latency_sketches(load_sessions(spark, folder, "model"))
    )
    return latency.estimate_weekly_and_overall_percentiles(sketch_table.read())


def hourly_model_health(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model's hourly traffic by outcome, with median and tail latency."""
    return reliability.compute_hourly_health(load_sessions(spark, folder, "model"))


def error_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Group consecutive hours with elevated errors into incidents per model."""
    return reliability.detect_incidents(
        load_sessions(spark, folder, "user_id", "model")
    )


def error_budget_burn(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model's burn rate against a 5% error budget over short and long windows."""
    return reliability.compute_error_budget_burn(load_sessions(spark, folder, "model"))


def retry_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each failed call was retried within five minutes, and the retry's outcome."""
    return reliability.find_retries(Archive(spark, folder).calls())


def peak_concurrency(spark: SparkSession, folder: str) -> DataFrame:
    """Return the peak number of concurrent calls per model and day."""
    return capacity.compute_peak_concurrency(Archive(spark, folder).calls())


def peak_token_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's daily peak responses and tokens per minute."""
    return capacity.compute_peak_token_rates(Archive(spark, folder).responses())


def safety_flag_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily toxicity, prompt injection and PII leak rates per model."""
    return safety.compute_flag_rates(Archive(spark, folder).responses())


def pii_exposure_by_team(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize PII in prompts by team, including how often redaction misses a flagged leak."""
    return safety.summarize_pii_by_team(Archive(spark, folder).calls())


def injection_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Group users who share injection prompts into campaigns."""
    return safety.detect_injection_campaigns(Archive(spark, folder).events())


def user_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly user retention, with cohorts defined by first active week."""
    return adoption.compute_cohort_retention(Archive(spark, folder).prompts())


def model_switches(spark: SparkSession, folder: str) -> DataFrame:
    """Count week-over-week transitions between users' primary models."""
    return adoption.count_model_switches(Archive(spark, folder).prompts())


def approx_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Store daily user sketches, and estimate each model's daily and weekly active users."""
    sketch_table = create_temp_lake(spark).table(
        "gold/user_summaries", adoption.USER_SUMMARY_SCHEMA, "day"
    )
    sketch_table.overwrite(
        adoption.build_daily_user_sketches(Archive(spark, folder).prompts())
    )
    return adoption.estimate_active_users(sketch_table.read())


def frequent_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the prompt hashes that account for at least 0.5% of all traffic."""
    return adoption.find_frequent_prompts(Archive(spark, folder).prompts())


def model_head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    """Compare models pairwise on shared users and flag statistically significant differences."""
    return comparison.compare_model_pairs(
        build_deduplicated_sessions(Archive(spark, folder).events())
    )


def rate_limit_replay(
    spark: SparkSession,
    folder: str,
    allowance: int = rate_limits.BUCKET_CAPACITY,
    refill: timedelta = rate_limits.REFILL_INTERVAL,
) -> DataFrame:
    """Simulate a per-user rate limit on the call log and report throttled calls and wait times."""
    return rate_limits.replay_rate_limit(
        Archive(spark, folder).calls(), allowance, refill
    )
