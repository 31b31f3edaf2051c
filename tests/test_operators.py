"""Tests for the generic operators, compared with brute-force Python implementations."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql.functions import expr

from meterlake.operators import matching
from meterlake.operators.graphs import connected_components, trace_roots
from meterlake.operators.matching import bloom_semi_join, null_safe_anti_join
from meterlake.operators.quantiles import aggregate_with_percentiles
from meterlake.operators.running import running_sums
from meterlake.operators.sketches import (
    find_frequent_values,
    merge_quantile_sketches,
    build_quantile_sketches,
)
from meterlake.sources.workspace import scratch
from tests.builders import make_df
from tests.compare import assert_rows_equal, collect_rows

HISTOGRAM_SCHEMA = {"name": "bigint", "value": "bigint", "weight": "bigint"}


def test_percentiles_use_nearest_rank(spark):
    rng = Random(1)
    groups = {size: list(range(1, size + 1)) for size in range(1, 125)}
    groups[-1] = [rng.choice([-(2**63), -1, 0, 7, 2**63 - 1]) for _ in range(50)]
    groups[-2] = [rng.randrange(-(2**40), 2**40) for _ in range(500)]
    counts = [
        (n, *pair) for n, values in groups.items() for pair in Counter(values).items()
    ]
    histogram_df = make_df(
        spark, [*counts, (20, None, 9), (0, None, 1)], HISTOGRAM_SCHEMA
    )

    result_df = aggregate_with_percentiles(
        histogram_df, ["name"], "value", "weight", {"a": 50, "b": 95}
    )

    def percentile(values: list[int], percent: int) -> int:
        return sorted(values)[-(-len(values) * percent // 100) - 1]

    assert_rows_equal(
        result_df,
        [
            (0, None, None),
            *((n, percentile(v, 50), percentile(v, 95)) for n, v in groups.items()),
        ],
    )


def test_running_sums_accumulate_across_blocks(spark):
    rng, start = Random(2), datetime(1969, 12, 31, 23)
    rows = [
        (
            rng.choice(["a", "b", None]),
            start + timedelta(seconds=30 * rng.randrange(300)),
            n,
        )
        for n in range(-200, 400)
    ]
    schema = {"name": "string", "at": "timestamp_ntz", "amount": "bigint"}

    def sum_where(name: str | None, predicate) -> int:
        return sum(
            amount
            for row_name, ts, amount in rows
            if row_name == name and predicate(ts)
        )

    expected = {
        (n, ts, sum_where(n, ts.__eq__), sum_where(n, ts.__ge__)) for n, ts, _ in rows
    }
    assert_rows_equal(
        running_sums(make_df(spark, rows, schema), ["name"], "at", ["amount"]),
        [*expected],
    )


def test_trace_roots_handles_any_depth_and_excludes_cycles(spark):
    chain = [(node, node - 1) for node in range(1, 300)]
    star = [(node, 1000) for node in range(1001, 1050)]
    cycles = [(-1, -1), (-2, -3), (-3, -4), (-4, -2), (-5, -2), (-6, -5)]

    with scratch(spark) as stage:
        edges_df = stage(
            make_df(
                spark, chain + star + cycles, {"node": "bigint", "parent": "bigint"}
            )
        )
        expected = [(node, 0, node) for node, _ in chain] + [
            (node, 1000, 1) for node, _ in star
        ]
        assert_rows_equal(trace_roots(edges_df, stage), expected)


def test_connected_components_match_brute_force(spark):
    rng = Random(4)
    path = rng.sample(range(1000, 1100), 100)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(120)]
    edges += [
        *zip(path, path[1:]),
        *((2999, leaf) for leaf in range(2000, 2030)),
        (5, 5),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        components.update(
            dict.fromkeys(components[a] | components[b], components[a] | components[b])
        )

    with scratch(spark) as stage:
        result_df = connected_components(
            make_df(spark, edges, {"a": "bigint", "b": "bigint"}), stage
        )
        assert_rows_equal(
            result_df,
            [(n, min(nodes)) for n, nodes in components.items() if n != min(nodes)],
        )


def test_bloom_semi_join_has_no_false_negatives_and_few_false_positives(spark):
    history_df = spark.range(200_000).selectExpr("nullif(id, 0) AS key")
    batch_df = history_df.where("key IS NULL OR key % 10 = 0")

    result_df = bloom_semi_join(history_df, batch_df, ["key"])

    assert null_safe_anti_join(batch_df, result_df, ["key"]).isEmpty()
    assert result_df.count() < 20_020


@pytest.mark.parametrize(
    "heap, bits",
    [
        ("512m", 21),
        ("1g", 21),
        ("3000M", 22),
        (f"{2**32}", 23),
        ("16gb", 25),
        ("1t", 26),
    ],
)
def test_bloom_filter_size_scales_with_heap_within_bounds(heap, bits):
    assert matching.word_index_bits(heap) == bits


@pytest.mark.parametrize("bits, least, most", [(8, 0.9, 1), (13, 0.005, 0.02)])
def test_saturated_bloom_filter_adds_false_positives_without_affecting_exact_join(
    spark, monkeypatch, bits, least, most
):
    monkeypatch.setattr(matching, "word_index_bits", lambda heap: bits)
    batch_df = spark.range(40_000)
    unmatched_df = spark.range(40_000, 140_000)

    assert (
        least
        <= bloom_semi_join(unmatched_df, batch_df, ["id"]).count() / 100_000
        <= most
    )
    result_df = matching.exact_semi_join(batch_df.union(unmatched_df), batch_df, ["id"])
    assert_rows_equal(result_df.selectExpr("count(*)", "max(id)"), [(40_000, 39_999)])


def test_quantile_sketch_relative_error_is_bounded_across_bigint_range(spark):
    values = [-(2**63), -1000, -1, 0, 1, 2, 99, 100, 101, 12345, 2**32, 2**63 - 1]
    df = make_df(
        spark,
        [(value, value, 3) for value in values] + [(0, None, 1)],
        HISTOGRAM_SCHEMA,
    )

    sketches_df = build_quantile_sketches(df, ["name"], "value", "weight")
    merged = collect_rows(
        merge_quantile_sketches(
            sketches_df.union(sketches_df), ["name"], {"median": 50}
        )
    )

    assert sorted(row[:2] for row in merged) == [(value, 6) for value in values]
    assert all(abs(median - value) <= 0.005 * abs(value) for value, _, median in merged)


def test_finds_frequent_values_regardless_of_partition_distribution(spark):
    value_expr = """CASE WHEN id % 100 = 0 THEN -1 WHEN id < 1011 THEN -2
        WHEN id > 99000 THEN -3 ELSE id END"""
    df = spark.range(100_000, numPartitions=7).select(expr(value_expr).alias("value"))

    assert_rows_equal(
        find_frequent_values(df, "value", 0.01),
        [(-1, 1000, 100_000), (-2, 1000, 100_000)],
    )
