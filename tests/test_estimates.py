"""Tests comparing approximate aggregations with exact results."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import explode, expr, length, lit, sequence

from meterlake.operators.events import Events
from meterlake.operators.quantiles import compress_histogram
from meterlake.operators.sessions import build_counted_sessions
from meterlake.operators.skew import MAX_SALT_BUCKETS
from meterlake.queries import load_reference_sql, usage
from meterlake.reports import adoption
from meterlake.reports.latency import estimate_daily_p95
from meterlake.sources.workspace import stage
from tests.builders import events, prompt, response
from tests.compare import collect_rows, run_sql


@pytest.fixture(params=["sf0.1", "odd"])
def folder(request, data_root, odd_archive) -> str:
    return odd_archive if request.param == "odd" else str(data_root / request.param)


def select(folder: str, columns: str, query_name: str) -> list[tuple]:
    return collect_rows(
        run_sql(folder, f"SELECT {columns} FROM ({load_reference_sql(query_name)})")
    )


def percentile_bounds(
    values: list[int], percentile: int, tolerance: int
) -> tuple[int, int]:
    """Return the values ranked ``tolerance`` percentage points below and above a percentile."""
    sorted_values, n = sorted(values), len(values)
    low_rank = n * (percentile - tolerance) // 100
    high_rank = -(-n * (percentile + tolerance) // 100)
    return sorted_values[max(1, low_rank) - 1], sorted_values[min(n, high_rank) - 1]


def test_approx_p95_rank_error_is_within_one_percent(spark, folder):
    latencies = defaultdict(list)
    for day, model, latency in select(
        folder, "day, model, latency_ms", "silver_sessions"
    ):
        latencies[day, model] += [] if latency is None else [latency]

    rows = collect_rows(usage.approx_daily_p95(spark, folder))

    assert sorted(row[:3] for row in rows) == sorted(
        (*k, len(v)) for k, v in latencies.items()
    )
    for day, model, count, estimate in rows:
        low, high = (
            percentile_bounds(latencies[day, model], 95, 1) if count else (None, None)
        )
        assert low <= estimate <= high if count else estimate is None


def test_merged_percentiles_are_within_half_a_percent_of_exact_values(spark, folder):
    latencies = defaultdict(list)
    for day, model, latency in select(
        folder, "day, model, latency_ms", "silver_sessions"
    ):
        if latency is not None:
            latencies["week", day - timedelta(day.weekday()), model].append(latency)
            latencies["all", None, model].append(latency)

    rows = collect_rows(usage.merged_latency_quantiles(spark, folder))

    assert len(rows) == len(latencies)
    for *key, count, p50, p95, p99 in rows:
        assert count == len(latencies[tuple(key)])
        for percentile, estimate in {50: p50, 95: p95, 99: p99}.items():
            exact = percentile_bounds(latencies[tuple(key)], percentile, 0)[1]
            assert estimate == pytest.approx(exact, rel=0.005)


def test_approx_active_users_are_within_five_percent(spark, folder):
    users = defaultdict(list)
    for day, model, user in select(
        folder, "event_ts::DATE, model, user_id", "readable_prompts"
    ):
        users[day, model].append(user)

    rows = collect_rows(usage.approx_active_users(spark, folder))

    assert sorted(row[:3] for row in rows) == sorted(
        (*k, len(v)) for k, v in users.items()
    )
    for day, model, _, daily, weekly in rows:
        weekly_users = {
            user
            for lag in range(7)
            for user in users.get((day - timedelta(lag), model), [])
        }
        assert daily >= 1 and daily == pytest.approx(
            len(set(users[day, model])), rel=0.05, abs=2
        )
        assert weekly == pytest.approx(len(weekly_users), rel=0.05, abs=2)


def test_user_sketch_size_is_bounded_at_high_cardinality(spark):
    prompts_df = spark.range(300_000).selectExpr(
        "string(id) AS user_id", "'m' AS model", "'2024-01-01T00:00:00' AS ts"
    )

    sketches_df = adoption.build_daily_user_sketches(prompts_df)

    assert sketches_df.select(length("users")).first()[0] < 17_000
    assert adoption.estimate_active_users(sketches_df).first()[
        "daily_users"
    ] == pytest.approx(3e5, rel=0.03)


def test_approx_p95_handles_ten_billion_pairs_without_materializing_them(spark):
    row_count = 100_000
    single_pair = events(spark, [prompt()], [response()])
    replicated = single_pair.each(
        lambda df: df.withColumn("n", explode(sequence(lit(1), lit(row_count))))
    )
    skewed_events = Events(
        replicated.prompts,
        replicated.responses.withColumn("latency_ms", expr("bigint(n) * n")),
    )

    ((*_, count, estimate),) = collect_rows(
        estimate_daily_p95(build_counted_sessions(skewed_events.each(stage)))
    )

    assert count == row_count**2 and 94_000**2 <= estimate <= 96_000**2


def test_compressed_histogram_has_bounded_size_and_rank_error(spark):
    histogram_df = spark.range(400_000).selectExpr(
        "0 AS g", "id AS value", "1 + id % 3 AS weight"
    )

    compressed = compress_histogram(
        histogram_df, ["g"], "value", "weight", accuracy=10
    ).toPandas()

    assert (
        len(compressed) <= 11 * MAX_SALT_BUCKETS and compressed.weight.sum() == 799_999
    )
    for value in (1000, 200_000, 380_000):
        assert (
            2 * value
            <= compressed.weight[compressed.value <= value].sum()
            <= 2 * value + 80_000
        )
