"""End-to-end tests for the CLI commands, in the order an operator would run them."""

from __future__ import annotations

import json
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from meterlake.cli import LIVE_JOBS, VIEWS, main
from meterlake.plans.analyses import ANALYSES
from meterlake.queries import catalog, load_reference_sql
from meterlake.sources.lake import Lake
from meterlake.sources.topics import FolderTopics
from meterlake.streaming.dedup import unique_responses_table
from tests.builders import make_message, messages, encode_payload, prompt, response
from tests.compare import (
    assert_rows_equal,
    assert_tables_equal,
    list_data_files,
    run_sql,
)

REFERENCE_SQL_BY_ANALYSIS = {
    "chargeback": "team_cost_rollup",
    "top-spenders": "top_users_by_cost",
    "cost-spikes": "cost_spikes",
    "agent-runs": "call_tree_costs",
    "true-figures": "weighted_kpis",
    "trailing-week": "rolling_model_trends",
    "slow-tail": "slowest_calls",
    "latency-by-size": "latency_by_output_size",
    "latency-fit": "latency_regression",
    "hourly-health": "hourly_model_health",
    "incidents": "error_incidents",
    "token-peaks": "peak_token_rate",
    "flag-rates": "safety_flag_rates",
    "campaigns": "injection_campaigns",
    "retention": "user_retention_cohorts",
    "popular-prompts": "frequent_prompts",
    "orphans": "orphan_responses",
    "unanswered": "unanswered_prompts",
    "repeated-ids": "duplicate_id_fanout",
    "mismatches": "pair_mismatches",
    "duplicate-impact": "gold_duplicate_impact",
    "implausible-metrics": "metric_range_audit",
    "reconcile": "layer_reconciliation",
    "cost-changes": "weekly_cost_changes",
    "latency-shifts": "latency_shifts",
    "error-budget": "error_budget_burn",
    "model-switches": "model_switches",
    "stored-texts": "stored_text_audit",
    "lateness": "arrival_lateness",
    "head-to-head": "model_head_to_head",
}


@pytest.fixture(scope="module")
def root(spark, odd_archive, tmp_path_factory) -> str:
    """Build a lake from the edge-case archive and return its root path."""
    path = str(tmp_path_factory.mktemp("lake"))
    main(["backfill", "--root", path, "--archive", odd_archive], spark)
    main(["compact", "--root", path], spark)
    main(["transform", "--root", path], spark)
    main(["refresh", "--root", path, "--since", "2025-03-31"], spark)
    return path


@pytest.fixture
def result_of(spark, tmp_path):
    def run_command(*args: str):
        main([*args, "--output", str(tmp_path / "output")], spark)
        return spark.read.parquet(str(tmp_path / "output"))

    return run_command


@pytest.mark.parametrize("name", ANALYSES)
def test_analyses_run_on_persisted_lake(root, odd_archive, result_of, name):
    result = result_of("analyze", name, "--root", root)

    if name in REFERENCE_SQL_BY_ANALYSIS:
        assert_tables_equal(
            result,
            run_sql(odd_archive, load_reference_sql(REFERENCE_SQL_BY_ANALYSIS[name])),
        )
    else:
        assert not result.isEmpty()


@pytest.mark.parametrize("view", VIEWS)
def test_dashboard_views_apply_model_and_date_filters(spark, root, capsys, view):
    main(
        [
            "report",
            view,
            "--root",
            root,
            "--models",
            "velmo-2.5",
            "--first",
            "2025-03-26",
        ],
        spark,
    )

    stdout = capsys.readouterr().out
    assert (
        stdout.count("\n") > 4 and "mini" not in stdout and "2025-03-25" not in stdout
    )


def test_sql_defaults_to_cost_by_day_and_model(root, odd_archive, result_of):
    expected = run_sql(odd_archive, load_reference_sql("cost_check_sql"))
    assert_tables_equal(result_of("sql", "--root", root), expected)


def test_charges_are_audited_against_stored_price_list(root, odd_archive, result_of):
    result = result_of(
        "charges", "--root", root, "--calls", f"{odd_archive}/call_log.parquet"
    )

    assert_tables_equal(
        result, run_sql(odd_archive, load_reference_sql("charge_audit"))
    )


def test_budgets_are_read_from_table(spark, root, tmp_path, result_of):
    team_months = (
        Lake(spark, root)
        .silver.read()
        .selectExpr("team", "trunc(day, 'mm') AS month_start")
    )
    team_months.distinct().selectExpr("*", "-1000 AS budget_usd").write.parquet(
        str(tmp_path / "table")
    )

    result = result_of("budgets", "--root", root, "--budgets", str(tmp_path / "table"))

    assert_rows_equal(result.select("status").distinct(), [("spent",)])


def test_rate_limit_is_simulated_on_call_log(odd_archive, result_of):
    limit_args = ["--allowance", "1", "--refill-seconds", "1e9"]

    result = result_of(
        "rate-limit", "--calls", f"{odd_archive}/call_log.parquet", *limit_args
    )

    assert (
        result.where("admitted").count() == result.select("user_id").distinct().count()
    )


def test_rejected_message_is_redriven_then_erased(spark, lake, tmp_path, capsys):
    topics = FolderTopics(str(tmp_path / "topics"))
    topics.deliver(messages(spark, [make_message(prompt(event_type="PROMPT"))]))
    location_args = ["--root", lake.root, "--topics-folder", topics.folder]
    pq.write_table(pa.table({"user_id": ["u1"]}), tmp_path / "requests.parquet")

    main(["ingest", *location_args, "--drain"], spark)
    main(["redrive", *location_args], spark)
    main(["expire", *location_args[:2], "--cut-off", "2024-01-01"], spark)
    main(
        ["erase", *location_args[:2], "--requests", str(tmp_path / "requests.parquet")],
        spark,
    )

    assert capsys.readouterr().out == "Messages recovered: 1\nEvents erased: 1\n"
    assert lake.cut_off() == date(2024, 1, 1) and not list_data_files(lake.root)


def test_replay_rebuilds_lake_at_new_root(spark, odd_archive, tmp_path, result_of):
    def build_location_args(name: str) -> list[str]:
        topic_args = [
            "--topics-folder",
            str(tmp_path / f"{name}-topics"),
            "--prompts-topic",
            "asks",
        ]
        return ["--root", str(tmp_path / name), *topic_args]

    source_args = build_location_args("first")
    target_args = build_location_args("second")
    main(
        ["publish", "--calls", f"{odd_archive}/call_log.parquet", *source_args[2:]],
        spark,
    )
    main(["ingest", *source_args, "--drain", "--batch-size", "1"], spark)
    main(["scrub", *source_args[:2]], spark)
    main(["replay", *source_args[:2], *target_args[2:]], spark)

    expected = run_sql(odd_archive, load_reference_sql("calls_to_dashboard"))
    assert_tables_equal(result_of("run", *target_args), expected)
    assert Lake(spark, target_args[1]).rejects.read().isEmpty()


def test_backfill_handles_bronze_schema_drift(spark, lake, tmp_path):
    drifted_events = [
        ("prompts", prompt("p1")),
        ("prompts", prompt("p2", region="north")),
        ("responses", response("p1", latency_ms="120", total_cost_usd=1)),
        ("responses", response("p2", http_status=500.0)),
    ]
    for i, (table_name, event) in enumerate(drifted_events):
        partition_dir = tmp_path / "old" / table_name / "date=2024-01-05" / "hour=07"
        partition_dir.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist([json.loads(encode_payload(event))])
        pq.write_table(table, partition_dir / f"{i}.parquet")

    main(["backfill", "--root", lake.root, "--drifted", str(tmp_path / "old")], spark)
    main(["transform", "--root", lake.root], spark)

    assert lake.responses.folders_of(lake.responses.read()) == {("2024-01-05", "07")}
    assert_rows_equal(
        lake.gold.read(), [(date(2024, 1, 1), "m-4.1", 2, 120, 1.001, 0.5)]
    )


@pytest.mark.parametrize("job", LIVE_JOBS)
def test_live_jobs_consume_topics(spark, lake, tmp_path, job):
    topics = FolderTopics(str(tmp_path / "topics"))
    topics.deliver(
        messages(
            spark,
            [make_message(prompt()), make_message(response()), make_message(None, 1)],
        )
    )

    main(
        ["live", job, "--root", lake.root, "--topics-folder", topics.folder, "--drain"],
        spark,
    )

    assert list_data_files(lake.root)


def test_live_job_table_can_be_compacted_between_runs(spark, lake, tmp_path):
    topics = FolderTopics(str(tmp_path / "topics"))
    table = unique_responses_table(lake)

    def publish_and_deduplicate(prompt_id: str) -> None:
        topics.deliver(messages(spark, [make_message(response(prompt_id))]))
        location_args = ["--root", lake.root, "--topics-folder", topics.folder]
        main(["live", "dedup", *location_args, "--drain"], spark)

    publish_and_deduplicate("a")
    publish_and_deduplicate("b")
    main(["compact", "live/unique_responses", "--root", lake.root], spark)
    publish_and_deduplicate("a")

    assert len(list_data_files(table.path)) == 1
    assert_rows_equal(table.read().select("prompt_id"), [("a",), ("b",)])


def test_query_runs_on_archive(odd_archive, result_of):
    expected = run_sql(odd_archive, load_reference_sql("enrich_calls"))
    assert_tables_equal(
        result_of("query", "enrich_calls", "--archive", odd_archive), expected
    )


def test_every_query_and_analysis_is_documented():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in (*catalog(), *ANALYSES) if f"`{name}`" not in docs] == []
