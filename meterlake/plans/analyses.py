"""Registry of the reports and audits that can be run by name against an existing lake."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from meterlake.audits import delivery, figures, pairing, privacy
from meterlake.learning import latency_fit, segments
from meterlake.operators.sessions import build_deduplicated_sessions
from meterlake.reports import (
    adoption,
    agent_runs,
    capacity,
    comparison,
    dashboard,
    latency,
    reliability,
    safety,
    spending,
    trends,
)
from meterlake.sources.lake import Lake

ANALYSES: dict[str, Callable[[Lake], DataFrame]] = {
    "chargeback": lambda lake: spending.compute_chargeback(lake.silver.read()),
    "top-spenders": lambda lake: spending.rank_top_spenders(lake.silver.read()),
    "cost-spikes": lambda lake: spending.detect_cost_spikes(lake.silver.read()),
    "cost-changes": lambda lake: spending.decompose_weekly_cost_changes(
        lake.silver.read()
    ),
    "agent-runs": lambda lake: agent_runs.compute_run_costs(lake.bronze()),
    "true-figures": lambda lake: dashboard.compare_exact_and_mean_metrics(
        lake.silver.read()
    ),
    "trailing-week": lambda lake: trends.compute_trailing_week_metrics(
        lake.silver.read()
    ),
    "latency-shifts": lambda lake: trends.latency_shifts(lake.silver.read()),
    "slow-tail": lambda lake: latency.rank_tail_latency_sessions(lake.silver.read()),
    "latency-by-size": lambda lake: latency.compute_latency_by_output_size(
        lake.responses.read()
    ),
    "latency-fit": lambda lake: latency_fit.fit_latency(lake.responses.read()),
    "head-to-head": lambda lake: comparison.compare_model_pairs(
        build_deduplicated_sessions(lake.bronze())
    ),
    "hourly-health": lambda lake: reliability.compute_hourly_health(lake.silver.read()),
    "incidents": lambda lake: reliability.detect_incidents(lake.silver.read()),
    "error-budget": lambda lake: reliability.compute_error_budget_burn(
        lake.silver.read()
    ),
    "token-peaks": lambda lake: capacity.compute_peak_token_rates(
        lake.responses.read()
    ),
    "flag-rates": lambda lake: safety.compute_flag_rates(lake.responses.read()),
    "campaigns": lambda lake: safety.detect_injection_campaigns(lake.bronze()),
    "retention": lambda lake: adoption.compute_cohort_retention(lake.prompts.read()),
    "model-switches": lambda lake: adoption.count_model_switches(lake.prompts.read()),
    "popular-prompts": lambda lake: adoption.find_frequent_prompts(lake.prompts.read()),
    "segments": lambda lake: segments.segment_users(lake.responses.read()),
    "orphans": lambda lake: pairing.find_orphan_responses(lake.bronze()),
    "unanswered": lambda lake: pairing.unanswered(lake.bronze()),
    "repeated-ids": lambda lake: pairing.find_duplicate_ids(lake.bronze()),
    "mismatches": lambda lake: pairing.find_mismatched_pairs(lake.bronze()),
    "duplicate-impact": lambda lake: figures.measure_duplicate_impact(lake.bronze()),
    "implausible-metrics": lambda lake: figures.count_out_of_range_metrics(
        lake.responses.read()
    ),
    "reconcile": lambda lake: figures.reconcile(lake.bronze(), lake.gold.read()),
    "stored-texts": lambda lake: privacy.audit_prompt_redaction(lake.prompts.read()),
    "lateness": lambda lake: delivery.compute_arrival_delays(lake.bronze()),
}
