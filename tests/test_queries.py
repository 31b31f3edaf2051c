"""Test catalog queries against their reference SQL."""

from __future__ import annotations

import pytest

from meterlake.queries import catalog, has_reference_sql, load_reference_sql
from tests.compare import assert_tables_equal, get_physical_plan, run_sql

QUERIES_WITH_REFERENCE_SQL = {
    name: query for name, query in catalog().items() if has_reference_sql(name)
}
ORDERED_QUERIES = {
    "calls_to_dashboard",
    "cost_check_sql",
    "cost_pivot",
    "cost_series",
    "distinct_models",
    "gold_details",
    "gold_latest",
    "gold_model_daily",
    "latency_pivot",
    "latency_series",
}
MAIN_QUERIES = (
    "redact_prompts",
    "enrich_calls",
    "rejected_events",
    "topics_to_gold",
    "cost_pivot",
)
SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def assert_matches_reference_sql(spark, name: str, folder: str) -> None:
    result_df = QUERIES_WITH_REFERENCE_SQL[name](spark, folder)

    assert_tables_equal(
        result_df,
        run_sql(folder, load_reference_sql(name)),
        ordered=name in ORDERED_QUERIES,
    )
    plan = get_physical_plan(result_df)
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_on_edge_cases(spark, odd_archive, name):
    assert_matches_reference_sql(spark, name, odd_archive)


def pytest_generate_tests(metafunc):
    if metafunc.function is test_query_on_an_export:
        scale = metafunc.config.getoption("--all-queries-on", default=None)
        cases = [
            (name, scale or "sf0.01")
            for name in (QUERIES_WITH_REFERENCE_SQL if scale else MAIN_QUERIES)
        ]
        metafunc.parametrize(("name", "scale"), cases)


def test_query_on_an_export(spark, data_root, name, scale):
    assert_matches_reference_sql(spark, name, str(data_root / scale))
