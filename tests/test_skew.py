"""Tests for skewed keys: results stay exact and work is distributed across tasks."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import (
    col,
    explode,
    format_string,
    lit,
    sequence,
    spark_partition_id,
)

from meterlake.audits import pairing
from meterlake.operators import skew
from meterlake.operators.events import Events
from meterlake.operators.gold import aggregate_model_daily
from meterlake.operators.sessions import build_counted_sessions, pair_sessions
from meterlake.queries import audits, dashboard, layers, load_reference_sql, usage
from tests.builders import events, prompt, response
from tests.compare import assert_rows_equal, assert_tables_equal, collect_rows, run_sql


def make_hot_key_events(
    spark, num_prompts: int, num_responses: int, identical: bool
) -> Events:
    """Build events for one prompt ID, as exact duplicates or spaced one microsecond apart."""

    def replicate(df, count: int):
        replicated_df = df.withColumn("n", explode(sequence(lit(1), lit(count))))
        unique_ts = format_string("2024-01-01T10:00:00.%06d", "n")
        return replicated_df.withColumn(
            "ts", col("ts") if identical else unique_ts
        ).drop("n")

    base_events = events(spark, [prompt()], [response()])
    return Events(
        replicate(base_events.prompts, num_prompts),
        replicate(base_events.responses, num_responses),
    )


def test_detects_only_skewed_keys(spark):
    keys_df = spark.range(90_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key"
    )

    assert skew.find_skewed_keys("key", keys_df) == [-1]
    assert skew.find_skewed_keys("key", keys_df.where("key >= 0")) == []


def test_keys_with_few_rows_on_both_join_sides_are_not_skewed(spark):
    keys_df = spark.range(2_000_000).selectExpr("id div 4 AS key")

    assert skew.find_skewed_keys("key", keys_df, keys_df) == []


@pytest.mark.parametrize(
    "query",
    [
        layers.silver_sessions,
        dashboard.weighted_kpis,
        usage.hourly_model_health,
        usage.team_cost_rollup,
        usage.error_incidents,
        usage.slowest_calls,
        audits.orphan_responses,
        audits.unanswered_prompts,
    ],
)
def test_skew_handling_preserves_query_results(spark, odd_archive, monkeypatch, query):
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 0.5)
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 2)

    assert_tables_equal(
        query(spark, odd_archive),
        run_sql(odd_archive, load_reference_sql(query.__name__)),
    )


@pytest.mark.parametrize(
    ("prompts", "responses", "alike"),
    [(1, 200_000, False), (200_000, 1, False), (50, 4000, True)],
)
def test_hot_key_sessions_are_distributed_across_partitions(
    spark, prompts, responses, alike
):
    sessions_df = pair_sessions(make_hot_key_events(spark, prompts, responses, alike))

    partition_sizes = [
        count
        for _, count in collect_rows(sessions_df.groupBy(spark_partition_id()).count())
    ]

    assert sum(partition_sizes) == 200_000
    assert max(partition_sizes) <= 2 * 200_000 / spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("alike", [True, False])
def test_aggregates_ten_billion_sessions_without_materializing_them(spark, alike):
    hot_key_events = make_hot_key_events(spark, 100_000, 100_000, alike)

    gold_df = aggregate_model_daily(build_counted_sessions(hot_key_events))

    assert_rows_equal(gold_df, [(date(2024, 1, 1), "m-4.1", 10**10, 100, 1e7, 0.0)])
    out_of_order = [] if alike else [("p1", 10**10, 0, 0, 0, 99_999 * 100_000 // 2)]
    assert_rows_equal(pairing.find_mismatched_pairs(hot_key_events), out_of_order)


def test_group_sums_are_added_to_every_row(spark):
    df = spark.range(3000).selectExpr("id", "nullif(least(id, 2), 0) AS name")

    result_df = skew.with_group_sums(df, "name", "id", {"size": lit(1)})

    assert_rows_equal(
        result_df, [(0, None, None), (1, 1, 1), *((n, 2, 2998) for n in range(2, 3000))]
    )
