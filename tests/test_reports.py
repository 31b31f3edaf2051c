"""Tests for reports and audits against hand-computed results, including boundary cases."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import trunc

from meterlake.audits import charges, delivery, figures, pairing, privacy
from meterlake.operators.gold import aggregate_model_daily
from meterlake.operators.sessions import pair_sessions
from meterlake.operators.validation import decode
from meterlake.queries import usage
from meterlake.queries.inputs import compute_archive_gold
from meterlake.reports import (
    adoption,
    agent_runs,
    budgets,
    capacity,
    comparison,
    dashboard,
    latency,
    reliability,
    safety,
    spending,
    trends,
)
from meterlake.schemas import CALL_LOG_SCHEMA, PRICE_LIST_SCHEMA, SESSION_SCHEMA
from meterlake.sources.archive import Archive
from tests.builders import (
    make_call,
    events,
    make_df,
    make_message,
    messages,
    prompt,
    response,
    make_example_events,
)
from tests.compare import assert_rows_equal, assert_tables_equal

MONDAY = datetime(2024, 1, 1)
ONE_MICROSECOND = timedelta(microseconds=1)


def timestamp_at(days: float = 0, **timedelta_kwargs: float) -> datetime:
    return MONDAY + timedelta(days, **timedelta_kwargs)


def date_at(days: int) -> date:
    return timestamp_at(days).date()


def make_session(ts: datetime = MONDAY, **overrides) -> dict:
    return {
        **response(),
        "prompt_ts": ts,
        "response_ts": ts,
        "day": ts.date(),
        **overrides,
    }


@pytest.fixture
def sessions(spark):
    return lambda rows: make_df(spark, rows, SESSION_SCHEMA)


@pytest.fixture
def calls(spark):
    return lambda rows: make_df(spark, rows, CALL_LOG_SCHEMA)


def test_weekly_cost_decomposition_covers_new_and_retired_models(sessions):
    rows = [make_session(timestamp_at(0), total_cost_usd=3.0)] * 2
    rows += [make_session(timestamp_at(13), tokens_out=50, total_cost_usd=9.0)] * 3
    rows += [make_session(timestamp_at(14), model="new", total_cost_usd=5.0)]

    assert_rows_equal(
        spending.decompose_weekly_cost_changes(sessions(rows)),
        [
            ("m-4.1", date_at(0), 2, 60, 6.0, 6.0, 6.0, 0.0, 0.0),
            ("m-4.1", date_at(7), 3, 180, 27.0, 21.0, 3.0, 9.0, 9.0),
            ("m-4.1", date_at(14), 0, 0, 0.0, -27.0, -27.0, 0.0, 0.0),
            ("new", date_at(14), 1, 30, 5.0, 5.0, 5.0, 0.0, 0.0),
        ],
    )


def test_weekly_cost_changes_reconcile_with_gold(spark, export):
    weekly_df = (
        compute_archive_gold(spark, export)
        .groupBy(trunc("day", "week"))
        .sum("total_cost_usd")
    )
    cost_by_week = dict(weekly_df.collect())

    changes_pdf = usage.weekly_cost_changes(spark, export).toPandas()

    effects = changes_pdf.filter(like="effect").sum(axis=1)
    assert list(effects) == pytest.approx(list(changes_pdf.change_usd))
    change_by_week = changes_pdf.groupby("week_start").change_usd.sum()
    for week in {*cost_by_week, *change_by_week.index}:
        expected_change = cost_by_week.get(week, 0) - cost_by_week.get(
            week - timedelta(7), 0
        )
        assert change_by_week.get(week, 0) == pytest.approx(expected_change)


def test_error_budget_burn_uses_trailing_windows_including_current_hour(sessions):
    rows = [make_session(timestamp_at(hours=-1), http_status=500)]
    rows += [make_session(timestamp_at(hours=hours)) for hours in (4, 5, 70, 71)]

    assert_rows_equal(
        reliability.compute_error_budget_burn(sessions(rows)).drop(
            "model", "requests", "errors"
        ),
        [
            (timestamp_at(hours=-1), 20.0, 20.0, 20.0, 20.0),
            (timestamp_at(hours=4), 0.0, 10.0, 10.0, 0.0),
            (timestamp_at(hours=5), 0.0, 0.0, 20 / 3, 0.0),
            (timestamp_at(hours=70), 0.0, 0.0, 5.0, 0.0),
            (timestamp_at(hours=71), 0.0, 0.0, 0.0, 0.0),
        ],
    )


def test_latency_shift_is_max_cdf_distance_from_previous_six_days(sessions):
    counts = {0: (40, 40), 6: (0, 80), 7: (8, 72), 14: (1, 0)}
    rows = [
        make_session(timestamp_at(days), latency_ms=latency_ms)
        for days, (fast_count, slow_count) in counts.items()
        for latency_ms in [100] * fast_count + [200] * slow_count
    ]

    shifts_df = trends.latency_shifts(sessions(rows)).drop("model")

    assert_rows_equal(
        shifts_df, [(date_at(6), 80, 80, 0.5, True), (date_at(7), 80, 80, 0.1, False)]
    )


def test_model_switch_requires_consecutive_weeks(spark):
    activity = [
        ("u1", 0, "b"),
        ("u1", 6, "a"),
        ("u1", 7, "a"),
        ("u1", 8, "c"),
        ("u1", 9, "c"),
    ]
    activity += [
        ("u2", 0, "a"),
        ("u2", 7, "c"),
        ("u2", 14, "c"),
        ("u3", 0, "a"),
        ("u3", 14, "b"),
    ]
    prompts = [
        prompt(ts=timestamp_at(n).isoformat(), user_id=user, model=model)
        for user, n, model in activity
    ]

    result_df = adoption.count_model_switches(events(spark, prompts).prompts)

    assert_rows_equal(
        result_df, [(date_at(7), "a", "c", 2), (date_at(14), "c", "c", 1)]
    )


def test_cohort_retention_is_measured_from_first_active_week(spark):
    activity = [("u1", 0), ("u1", 6), ("u2", 6), ("u1", 14), ("u3", 7)]
    prompts = [
        prompt(ts=timestamp_at(days).isoformat(), user_id=user)
        for user, days in activity
    ]

    result_df = adoption.compute_cohort_retention(events(spark, prompts).prompts)

    assert_rows_equal(
        result_df,
        [
            (date_at(0), 0, 2, 2, 1.0),
            (date_at(0), 2, 1, 2, 0.5),
            (date_at(7), 0, 1, 1, 1.0),
        ],
    )


def test_redaction_audit_detects_unredacted_pii_and_hash_mismatches(spark):
    # The email address and numbers are synthetic test data.
    raw_texts = ["pin 1234", "pin 12345", "to a@b.example"]
    prompts = [
        prompt(prompt=t, prompt_hash=sha256(t.encode()).hexdigest()[:16])
        for t in raw_texts
    ]
    prompts += [prompt(prompt=text) for text in ("to [REDACTED_EMAIL]", "", "changed")]

    assert_rows_equal(
        privacy.audit_prompt_redaction(events(spark, prompts).prompts),
        [(date_at(0), 6, 1, 2, 1)],
    )


def test_cost_spike_must_exceed_three_times_lower_median(sessions):
    costs = {
        "exactly": [0.1, 0.1, 0.4, 0.4, 0.3],
        "above": [0.1, 0.1, 0.4, 0.4, 0.300001],
        "too new": [0.1, 0.1, 0.1, 9.0],
    }
    rows = [
        make_session(timestamp_at(days), team=team, total_cost_usd=cost)
        for team, daily_costs in costs.items()
        for days, cost in enumerate(daily_costs)
    ]

    spikes_df = spending.detect_cost_spikes(sessions(rows))

    assert_rows_equal(
        spikes_df, [("above", date_at(4), 0.300001, 0.1, 3.00001, "m-4.1")]
    )


def test_incident_spans_hours_meeting_error_rate_and_count_thresholds(sessions):
    hourly_counts = [(3, 6), (3, 0), (3, 7), (4, 0), (2, 0)]
    rows = [
        make_session(timestamp_at(hours=hour), http_status=status, user_id=f"u{n}")
        for hour, (failed, succeeded) in enumerate(hourly_counts)
        for n, status in enumerate([500] * failed + [200] * succeeded)
    ]

    assert_rows_equal(
        reliability.detect_incidents(sessions(rows)).drop("model"),
        [
            (timestamp_at(hours=0), timestamp_at(hours=2), 12, 6, 3),
            (timestamp_at(hours=3), timestamp_at(hours=4), 4, 4, 4),
        ],
    )


def test_retry_must_be_strictly_later_and_within_five_minutes(calls):
    delays = {
        "in time": timedelta(minutes=5),
        "late": timedelta(minutes=5) + ONE_MICROSECOND,
    }
    delays["at once"] = timedelta(0)
    rows = [
        make_call(name, timestamp_at(minutes=4), user_id=name, http_status=429)
        for name in delays
    ]
    rows += [
        make_call(f"{name} 2", timestamp_at(minutes=4) + delay, user_id=name)
        for name, delay in delays.items()
    ]

    assert_rows_equal(
        reliability.find_retries(calls(rows)).select(
            "prompt_id", "retry_id", "wait_ms", "recovered"
        ),
        [
            ("in time", "in time 2", 300_000, True),
            ("late", None, None, False),
            ("at once", None, None, False),
        ],
    )


def test_cache_ttl_is_exactly_one_day(calls):
    rows = [
        make_call("a", timestamp_at(0.5)),
        *[make_call("b", timestamp_at(1.5))] * 2,
        make_call("c", timestamp_at(2.5) + ONE_MICROSECOND),
    ]
    rows += [
        make_call("failed", timestamp_at(2.4), http_status=500),
        make_call("other", timestamp_at(1.5), prompt="bye now"),
    ]

    assert_rows_equal(
        spending.compute_cache_savings(calls(rows)),
        [("m-4.1", 4, 2, 1, 4 * 0.00044, 0.00044)],
    )


def test_peak_concurrency_treats_calls_as_half_open_intervals(calls):
    intervals = [(-60, 3), (0, 2), (2, 4), (2, 2), (3, 5), (3, 5), (3, 4)]
    rows = [
        make_call(
            f"c{n}", timestamp_at(minutes=start), finished_at=timestamp_at(minutes=end)
        )
        for n, (start, end) in enumerate(intervals)
    ]

    assert_rows_equal(
        capacity.compute_peak_concurrency(calls(rows + rows[-1:])).drop("model"),
        [
            (date_at(-1), 1, 1, timestamp_at(minutes=-60)),
            (date_at(0), 5, 4, timestamp_at(minutes=3)),
        ],
    )


def test_token_rate_window_excludes_responses_sixty_seconds_old(spark):
    second_response_ts = {
        "apart": timestamp_at(seconds=90),
        "together": timestamp_at(seconds=90) - ONE_MICROSECOND,
    }
    rows = [
        response(ts=timestamp_at(seconds=30).isoformat(), team=team)
        for team in second_response_ts
    ]
    rows += [
        response(ts=ts.isoformat(), team=team, tokens_in=-5)
        for team, ts in second_response_ts.items()
    ]

    assert_rows_equal(
        capacity.compute_peak_token_rates(events(spark, [], rows).responses).drop(
            "day"
        ),
        [
            ("apart", 1, 30, timestamp_at(seconds=30)),
            ("together", 2, 50, second_response_ts["together"]),
        ],
    )


def test_restatements_show_added_removed_and_changed_rows(spark):
    late_arrival = {"arrival_date": date_at(5)}
    prompts = [prompt(name, model=name) for name in ("moved", "answered", "same")]
    responses = [
        response("moved", timestamp_at(1).isoformat(), **late_arrival),
        response("answered", **late_arrival),
    ]

    assert_rows_equal(
        figures.find_restatements(
            events(spark, prompts, responses), published_on=date_at(5)
        ),
        [
            (date_at(0), "moved", "removed", 1, None, 1, None, None, None, 0.0, None),
            (date_at(1), "moved", "added", None, 1, None, 0, None, 100, None, 0.001),
            (date_at(0), "answered", "changed", 1, 1, 1, 0, None, 100, 0.0, 0.001),
        ],
    )


def test_finds_offset_gaps_within_and_between_blocks(spark):
    block_size = delivery.OFFSETS_PER_BLOCK
    rows = [
        make_message(None, offset)
        for offset in (5, 6, 8, block_size - 1, block_size, 3 * block_size)
    ]
    rows += [make_message(None, 7, partition_no=1)]

    gaps_df = delivery.find_missing_offsets(messages(spark, rows))

    assert_rows_equal(
        gaps_df.select("first_missing", "last_missing", "missing_count"),
        [
            (7, 7, 1),
            (9, block_size - 2, block_size - 10),
            (block_size + 1, 3 * block_size - 1, 2 * block_size - 1),
        ],
    )


def test_reconciliation_balances_row_counts_and_costs(spark, odd_archive):
    def reconcile_with_gold(bronze):
        return figures.reconcile(bronze, aggregate_model_daily(pair_sessions(bronze)))

    example_df = reconcile_with_gold(
        make_example_events(spark, [response("p1", "unset", total_cost_usd=1.0)])
    )
    totals = reconcile_with_gold(Archive(spark, odd_archive).events()).first()

    assert_rows_equal(example_df, [(6, 7, 0, 1, 2, 1, 5, 7, 1.018, 1.009, 0.0, 0.009)])
    assert (
        totals.gold_requests == totals.pairs + totals.unanswered
        and totals.repeated_cost != 0
    )
    assert totals.gold_cost == pytest.approx(
        totals.bronze_cost - totals.dropped_cost + totals.repeated_cost
    )


def test_chargeback_reconciles_with_gold_at_each_grain(spark, odd_archive):
    aggregations = F.sum("requests"), F.sum("total_cost_usd")
    gold_totals = tuple(
        compute_archive_gold(spark, odd_archive).agg(*aggregations).first()
    )

    grain_totals_df = (
        usage.team_cost_rollup(spark, odd_archive).groupBy("grain").agg(*aggregations)
    )

    assert_rows_equal(
        grain_totals_df,
        [(grain, *gold_totals) for grain in ("model", "team", "month", "total")],
    )


def test_chargeback_counts_distinct_users_at_each_grain(sessions):
    rows = [
        make_session(model="a"),
        make_session(model="b"),
        make_session(timestamp_at(31), team="", user_id="u2"),
    ]

    user_counts_df = spending.compute_chargeback(sessions(rows)).select(
        "grain", "requests", "user_count"
    )

    subtotals = [("model", 1, 1)] * 3 + [
        (grain, n, 1) for grain in ("team", "month") for n in (1, 2)
    ]
    assert_rows_equal(user_counts_df, [*subtotals, ("total", 3, 2)])


def test_top_spender_share_is_relative_to_total_team_cost(sessions):
    costs = [("b", 2.0), ("a", 1.0), ("a", 1.0), ("c", 5.0), ("d", 1.0)]
    rows = [make_session(user_id=user, total_cost_usd=cost) for user, cost in costs]

    top_spenders_df = spending.rank_top_spenders(sessions(rows), per_team=2).drop(
        "team"
    )

    assert_rows_equal(top_spenders_df, [("c", 1, 1, 5.0, 0.5), ("a", 2, 2, 2.0, 0.2)])


def test_tail_latency_includes_p95_and_ranks_ties_equally(sessions):
    rows = [make_session(latency_ms=ms) for ms in [*range(1, 38), 50, 50, 90, None]]

    tail_df = latency.rank_tail_latency_sessions(sessions(rows)).select(
        "latency_ms", "p95_latency_ms", "slow_rank"
    )

    assert_rows_equal(tail_df, [(90, 50, 1), (50, 50, 2), (50, 50, 2)])


def test_trailing_week_window_spans_seven_days(sessions):
    rows = [
        make_session(timestamp_at(0), latency_ms=900, http_status=500),
        make_session(timestamp_at(6)),
        make_session(timestamp_at(7)),
    ]

    assert_rows_equal(
        trends.compute_trailing_week_metrics(sessions(rows)).drop("model"),
        [
            (date_at(0), 1, 1, 0.001, 1.0, 900),
            (date_at(6), 2, 2, 0.002, 0.5, 900),
            (date_at(7), 2, 2, 0.002, 0.0, 100),
        ],
    )


def test_pairing_audits_on_example_events(spark):
    bronze = make_example_events(
        spark, [response("p3", "unset"), response("p2", timestamp_at(0).isoformat())]
    )

    assert_rows_equal(
        pairing.find_orphan_responses(bronze).select("prompt_id", "reason"),
        [("p9", "no_prompt")],
    )
    unanswered_df = pairing.unanswered(bronze).select("prompt_id", "reason")
    assert_rows_equal(
        unanswered_df, [("p3", "unreadable_response"), ("p6", "no_response")]
    )
    assert_rows_equal(
        pairing.find_duplicate_ids(bronze),
        [("p2", 1, 2, 1, 2, 2), ("p5", 1, 2, 1, 2, 2)],
    )
    model_mismatches = [("p1", 1, 0, 0, 1, 0), ("p5", 2, 0, 0, 2, 0)]
    assert_rows_equal(
        pairing.find_mismatched_pairs(bronze),
        [*model_mismatches, ("p2", 2, 0, 0, 0, 1)],
    )


def test_flag_rate_excludes_null_flags_from_denominator(spark):
    rows = [
        response(flags={"toxicity": flagged}) for flagged in (True, True, False, None)
    ]

    rates_df = safety.compute_flag_rates(events(spark, [], rows).responses).drop(
        "day", "model"
    )

    unreported = [(flag, 0, 0, None, 0) for flag in ("prompt_injection", "pii_leak")]
    assert_rows_equal(rates_df, [("toxicity", 3, 2, 2 / 3, 1), *unreported])


def test_list_price_is_mode_with_ties_broken_by_highest_price(spark, calls):
    logged_prices = [("a", 0, "0.02"), ("b", 0, "0.02"), *[("c", 0, "0.09")] * 3]
    logged_prices += [("d", 1, "0.01"), ("e", 1, "0.03")]
    rows = [
        make_call(prompt_id, timestamp_at(n), price_per_1k=Decimal(price))
        for prompt_id, n, price in logged_prices
    ]

    prices_df = charges.build_price_list(
        calls([*rows, make_call("f", timestamp_at(2), price_per_1k=None)])
    )

    expected = [
        ("m-4.1", Decimal("0.02"), date_at(0)),
        ("m-4.1", Decimal("0.03"), date_at(1)),
    ]
    assert_tables_equal(prices_df, make_df(spark, expected, PRICE_LIST_SCHEMA))


def test_charge_audit_tolerates_one_rounding_unit(spark):
    list_prices = [
        ("m-4.1", Decimal("0.0215"), date_at(0)),
        ("m-4.1", Decimal("1"), date_at(50)),
    ]
    verdicts = {0.00064: "ok", 0.000664: "ok", 0.000665: "over", 0.00063: "under"}
    verdicts |= {None: "no_charge", float("inf"): "over"}
    rows = [
        response(ts=timestamp_at(49).isoformat(), total_cost_usd=cost)
        for cost in verdicts
    ]
    rows += [
        response(ts=ts)
        for ts in (timestamp_at(50).isoformat(), timestamp_at(-1).isoformat(), "unset")
    ]
    rows += [response(model="unlisted")]
    prices_df = make_df(spark, list_prices, PRICE_LIST_SCHEMA)

    audit_df = charges.audit_charges(events(spark, [], rows).responses, prices_df)

    assert_rows_equal(
        audit_df.select("total_cost_usd", "price_day", "expected_usd", "verdict"),
        [
            *(
                (cost, date_at(0), 0.00065, verdict)
                for cost, verdict in verdicts.items()
            ),
            (0.001, date_at(50), 0.03, "under"),
            *[(0.001, None, None, "no_price")] * 3,
        ],
    )


def test_budget_alert_fires_once_at_exact_threshold(spark, sessions):
    cost_by_day = {22: 0.6, 23: 0.1, 24: 0.1, 29: 0.6, 30: 0.0, 31: 0.1}
    rows = [
        make_session(timestamp_at(days), total_cost_usd=cost)
        for days, cost in cost_by_day.items()
    ]
    budgets_df = make_df(
        spark,
        [("search", date_at(0), 1.4)],
        {**budgets.BUDGET_SCHEMA, "budget_usd": "double"},
    )

    alerts_df = budgets.compute_budget_alerts(
        budgets.compute_daily_team_costs(sessions(rows)), budgets_df
    )

    assert_rows_equal(
        alerts_df.drop("team"),
        [
            (date_at(22), 1.4, 0.6, 0.6 + 0.6 * 8 / 7, "ok", False),
            (date_at(23), 1.4, 0.7, 1.4, "at_risk", True),
            (date_at(24), 1.4, 0.8, 0.8 + 0.8 * 6 / 7, "at_risk", False),
            (date_at(29), 1.4, 1.4, 1.4 + 0.8 / 7, "spent", True),
            (date_at(30), 1.4, 1.4, 1.4, "spent", False),
            (date_at(31), None, 0.1, 0.1 + 0.7 * 28 / 7, "no_budget", False),
        ],
    )


def test_model_comparison_requires_thirty_shared_users_to_pick_winner(sessions):
    rows = [
        make_session(user_id=f"u{n}", model="a", latency_ms=100 + n % 2 * 2)
        for n in range(30)
    ]
    rows += [make_session(user_id=f"u{n}", model="b", latency_ms=90) for n in range(31)]
    rows += [
        make_session(user_id=f"u{n}", model="c", http_status=None) for n in range(29)
    ]
    rows += [
        make_session(user_id="u0", model="b", latency_ms=90),
        make_session(user_id="u0", model="rare"),
    ]

    assert_rows_equal(
        comparison.compare_model_pairs(sessions(rows)),
        [
            ("a", "b", "error_rate", 30, 0.0, 0.0, 0.0, None),
            ("a", "b", "latency_ms", 30, 101.0, 90.0, (1 / 29) ** 0.5, "b"),
            ("a", "b", "cost_usd", 30, 0.001, 0.001, 0.0, None),
            ("a", "c", "error_rate", 29, 0.0, 1.0, 0.0, None),
            ("b", "c", "error_rate", 29, 0.0, 1.0, 0.0, None),
        ],
    )


def test_agent_runs_follow_min_parent_id_and_cycles_have_no_root(spark):
    edges = [
        ("a", "gone"),
        ("b", "a"),
        ("c", "x"),
        ("c", "b"),
        ("x", "x"),
        ("y", "x"),
        ("z", None),
    ]
    prompts = [
        prompt(prompt_id, parent_prompt_id=parent_id) for prompt_id, parent_id in edges
    ]
    costs = [
        ("a", 1.0),
        ("c", 2.0),
        ("c", 2.0),
        ("b", None),
        ("y", 8.0),
        ("gone", 16.0),
    ]
    responses = [response(prompt_id, total_cost_usd=cost) for prompt_id, cost in costs]

    assert_rows_equal(
        agent_runs.compute_run_costs(events(spark, prompts, responses)),
        [
            ("a", "a", 0, 1.0, 3, 5.0),
            ("b", "a", 1, 0.0, 3, 5.0),
            ("c", "a", 2, 4.0, 3, 5.0),
            ("x", None, None, 0.0, None, None),
            ("y", None, None, 8.0, None, None),
            ("z", "z", 0, 0.0, 1, 0.0),
        ],
    )


def test_exact_metrics_weight_by_request_and_mean_metrics_by_day(spark):
    assert_rows_equal(
        dashboard.compare_exact_and_mean_metrics(
            pair_sessions(make_example_events(spark))
        ),
        [
            ("model", "m-4.1", 4, 2000, 50.0, 1150, 100 / 3),
            ("model", "m-mini", 3, 702, 200 / 3, 702, 75.0),
            ("all", None, 7, 2000, 400 / 7, 1000, 100 * 13 / 24),
        ],
    )


def test_duplicate_response_inflates_requests_errors_and_cost(spark):
    assert_rows_equal(
        figures.measure_duplicate_impact(
            make_example_events(spark, [response("p4", "2024-01-04T00:00:00")])
        ),
        [
            (date_at(0), "m-4.1", 3, 2, 0.003, 3, 2, 0.003),
            (date_at(0), "m-mini", 2, 1, 0.002, 1, 0, 0.0015),
            (date_at(1), "m-4.1", 1, 0, 0.004, 0, 0, 0.0),
            (date_at(2), "m-mini", 1, 1, 0.0, 1, 1, 0.0),
            (date_at(3), "m-4.1", 1, 0, 0.001, 1, 0, 0.001),
        ],
    )


def test_output_size_buckets_start_at_powers_of_two(spark):
    samples = [
        (0, 5),
        (1, 500),
        (4, 0),
        (4, 100),
        (7, 300),
        (8, 1000),
        (2**53 - 1, 1000),
    ]
    responses = [response(tokens_out=tokens, latency_ms=ms) for tokens, ms in samples]
    responses.append(response(tokens_out=4, http_status=201))

    assert_rows_equal(
        latency.compute_latency_by_output_size(
            events(spark, [], responses).responses
        ).drop("model"),
        [
            (1, 1, 500, 500, 2.0),
            (4, 2, 100, 300, 27.5),
            (8, 1, 1000, 1000, 8.0),
            (2**52, 1, 1000, 1000, 2.0**53 - 1),
        ],
    )


def test_hourly_health_maps_each_status_to_one_outcome_by_response_hour(sessions):
    statuses = [200, 201, 429, 499, 500, 599, 600]
    rows = [
        make_session(
            timestamp_at(hours=1) - ONE_MICROSECOND, http_status=code, latency_ms=code
        )
        for code in statuses
    ]
    rows.append(
        make_session(
            timestamp_at(hours=1), response_ts=None, http_status=None, latency_ms=None
        )
    )

    assert_rows_equal(
        reliability.compute_hourly_health(sessions(rows)).drop("model"),
        [
            (MONDAY, 7, 1, 1, 2, 0, 3, 499, 600, 600),
            (timestamp_at(hours=1), 1, 0, 0, 0, 1, 0, None, None, None),
        ],
    )


def test_metric_range_bounds_are_inclusive(spark):
    responses = [
        response(
            latency_ms=0, tokens_in=0, tokens_out=0, total_cost_usd=0.0, http_status=100
        ),
        response(latency_ms=600_000, http_status=599),
        response(
            latency_ms=-1,
            tokens_in=-1,
            tokens_out=-1,
            total_cost_usd=-0.1,
            http_status=99,
        ),
        response(latency_ms=600_001, total_cost_usd=None, http_status=600),
    ]

    audit_df = figures.count_out_of_range_metrics(
        events(spark, [], responses).responses
    )

    assert_rows_equal(audit_df, [(date_at(0), "m-4.1", 4, 1, 1, 1, 1, 1, 2)])


def test_pii_leak_counts_as_unredacted_only_if_nothing_was_replaced(calls):
    # The email address and numbers are synthetic test data.
    pii_call = make_call(
        "c1", prompt="ask a@example.test about 12345", flags={"pii_leak": True}
    )
    rows = [
        pii_call,
        pii_call,
        make_call("c2", prompt="only 1234", flags={"pii_leak": True}),
    ]
    rows.append(make_call("c3", team=None, prompt=None, flags=None))

    assert_rows_equal(
        safety.summarize_pii_by_team(calls(rows)),
        [("search", 2, 1, 1, 0.5, 2, 1), (None, 1, 0, 0, 0.0, 0, 0)],
    )


def test_schema_drift_uses_last_duplicate_key_and_skips_malformed_json(spark):
    # Synthetic payloads; the last one is deliberately truncated.
    payloads = [
        b'{"a": "x", "a": 1, "A": null}',
        b'{"a": 2.5, "flags": {"a": []}}',
        b'{"a": true',
    ]
    rows = [
        make_message(payload, n, arrived_at=timestamp_at(n))
        for n, payload in enumerate(payloads)
    ]

    assert_rows_equal(
        delivery.audit_schema_drift(decode(messages(spark, rows))).drop("kind"),
        [
            ("top", "a", "number", 2, timestamp_at(0), timestamp_at(1)),
            ("top", "A", "null_value", 1, timestamp_at(0), timestamp_at(0)),
            ("top", "flags", "object", 1, timestamp_at(1), timestamp_at(1)),
            ("flags", "a", "array", 1, timestamp_at(1), timestamp_at(1)),
        ],
    )
