"""Tests for trained models, evaluated on held-out data."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from meterlake.learning import convergence, failure_risk, injection
from meterlake.learning.forecast import forecast_week
from meterlake.learning.latency_fit import fit_latency
from meterlake.learning.segments import PROFILE_FEATURES, segment_users
from meterlake.queries import predictions, load_reference_sql
from meterlake.schemas import CALL_LOG_SCHEMA, GOLD_SCHEMA
from meterlake.sources.archive import Archive
from tests.builders import make_call, events, make_df, response
from tests.compare import assert_rows_equal, assert_tables_equal, collect_rows, run_sql

LATER_CALLS_SQL = "FROM call_log WHERE started_at >= TIMESTAMP '2025-03-31'"


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    labels = labels.astype(bool)
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def log_loss(labels: pd.Series, probabilities) -> float:
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


@pytest.mark.parametrize(("scale", "least_area"), [("sf0.01", 0.55), ("sf0.1", 0.6)])
def test_failure_risk_outperforms_base_rate(spark, data_root, scale, least_area):
    folder = data_root / scale
    failed_sql = "http_status IS DISTINCT FROM 200"
    train_calls_sql = "FROM (SELECT DISTINCT * FROM call_log) WHERE started_at < TIMESTAMP '2025-03-31'"
    ((base_rate,),) = collect_rows(
        run_sql(folder, f"SELECT avg(({failed_sql})::INT) {train_calls_sql}")
    )

    result_df = predictions.failure_risk_model(spark, str(folder))

    outcomes = run_sql(
        folder, f"SELECT DISTINCT prompt_id, {failed_sql} AS failed {LATER_CALLS_SQL}"
    )
    assert_tables_equal(result_df.drop("risk"), outcomes)
    scored = result_df.toPandas()
    assert scored.risk.between(0, 1, inclusive="neither").all()
    assert area_under_roc(scored.failed, scored.risk) >= least_area
    assert log_loss(scored.failed, scored.risk) < log_loss(scored.failed, base_rate)


@pytest.mark.parametrize(("scale", "least_area"), [("sf0.01", 0.75), ("sf0.1", 0.9)])
def test_classifier_detects_injections_from_prompt_text(
    spark, data_root, scale, least_area
):
    result_df = predictions.injection_classifier(spark, str(data_root / scale))

    labels_sql = f"SELECT DISTINCT prompt_id, flags.prompt_injection AS flagged {LATER_CALLS_SQL}"
    assert_tables_equal(
        result_df.drop("score"),
        run_sql(data_root / scale, f"{labels_sql} AND prompt IS NOT NULL"),
    )
    scored = result_df.toPandas().dropna(subset="flagged")
    assert area_under_roc(scored.flagged, scored.score) >= least_area


@pytest.mark.parametrize(
    ("query", "outcome"),
    [
        (predictions.failure_risk_model, "failed"),
        (predictions.injection_classifier, "flagged"),
    ],
)
def test_scoring_has_no_target_leakage(spark, odd_archive, tmp_path, query, outcome):
    masked_columns = {
        name: expr(f"if(started_at < TIMESTAMP_NTZ'2025-03-31', {name}, NULL)")
        for name in ("http_status", "flags", "latency_ms", "tokens_out", "finished_at")
    }
    masked_archive = Archive(spark, str(tmp_path))
    Archive(spark, odd_archive).calls().withColumns(masked_columns).write.parquet(
        masked_archive.path("call_log")
    )

    assert_tables_equal(
        query(spark, masked_archive.folder).drop(outcome),
        query(spark, odd_archive).drop(outcome),
    )


def test_predictive_token_is_detected_at_end_of_long_prompt(spark):
    # The injection prompts and the token that identifies them are synthetic.
    train_calls = [
        make_call(
            f"c{n}{flagged}",
            prompt=f"word{n % 7} {'zorblat' * flagged}",
            flags={"prompt_injection": flagged},
        )
        for n in range(30)
        for flagged in (False, True)
    ]
    long_prompt = "word1 " * 50_000 + "Zorblat"
    texts = {"long": long_prompt, "short": "word1 zorblat", "clean": "word1", "": ""}
    model = injection.train_injection_model(
        make_df(spark, train_calls, CALL_LOG_SCHEMA)
    )

    test_df = make_df(
        spark,
        [make_call(name, prompt=text) for name, text in texts.items()],
        CALL_LOG_SCHEMA,
    )
    scores = dict(
        collect_rows(injection.score_injection(model, test_df).drop("flagged"))
    )

    assert scores["long"] == scores["short"] > 0.5 > max(scores["clean"], scores[""])


@pytest.mark.parametrize("history", [[], [make_call()]])
def test_risk_falls_back_to_smoothed_base_rate_when_a_class_is_missing(spark, history):
    model = failure_risk.train_failure_model(make_df(spark, history, CALL_LOG_SCHEMA))

    test_call = make_call(
        "new", datetime(2024, 2, 1), team=None, prompt=None, http_status=None
    )
    scored_df = failure_risk.score_failure_risk(
        model, make_df(spark, [test_call], CALL_LOG_SCHEMA)
    )

    assert_rows_equal(scored_df, [("new", True, 1 / (len(history) + 2))])


def test_latency_fit_requires_enough_samples_and_full_rank_features(spark):
    token_counts_by_model = {
        "free": [(n, n * n % 11) for n in range(30)],
        "few": [(n, n * n % 11) for n in range(29)],
        "proportional": [(n, 3 * n + 1) for n in range(10**6, 10**6 + 40)],
        "constant": [(7, n) for n in range(40)],
    }
    responses = [
        response(model=model, tokens_in=i, tokens_out=o, latency_ms=100 + 2 * i + 5 * o)
        for model, counts in token_counts_by_model.items()
        for i, o in counts
    ]

    fits = {
        row[0]: row[2:]
        for row in collect_rows(fit_latency(events(spark, [], responses).responses))
    }

    assert fits.pop("free") == pytest.approx((100, 2, 5, 0), abs=1e-5)
    assert fits == dict.fromkeys(["few", "proportional", "constant"], (None,) * 4)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_have_low_within_cluster_variance(spark, data_root, scale):
    result_df = predictions.user_segments(spark, str(data_root / scale))

    profiles_sql = """SELECT user_id, count(*) AS responses, avg(greatest(tokens_out, 0))
        AS mean_tokens_out, count(DISTINCT model) AS model_count FROM bronze_responses GROUP BY 1"""
    assert_tables_equal(
        result_df.drop("segment"), run_sql(data_root / scale, profiles_sql)
    )
    users = result_df.toPandas()
    assert set(users.segment) == {0, 1, 2, 3}
    assert users.groupby(list(PROFILE_FEATURES)).segment.nunique().max() == 1
    log_features = np.log1p(users[list(PROFILE_FEATURES)].to_numpy(float))
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    centroids = np.array(
        [scaled_features[users.segment == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        distances[np.arange(len(users)), users.segment].sum()
        <= 0.45 * (scaled_features**2).sum()
    )
    assert (distances.argmin(axis=1) == users.segment).mean() >= 0.95


@pytest.mark.parametrize("lengths", [[], [5], [5, 5, 5], [5, 5, 900]])
def test_segment_count_is_capped_by_distinct_user_profiles(spark, lengths):
    responses = [
        response(user_id=f"u{n}", tokens_out=length) for n, length in enumerate(lengths)
    ]

    users = segment_users(events(spark, [], responses).responses).toPandas()

    assert (len(users), users.segment.nunique()) == (len(lengths), len(set(lengths)))


@pytest.mark.parametrize(("scale", "allowed"), [("sf0.01", 1.5), ("sf0.1", 1.2)])
def test_forecast_error_is_within_tolerance_of_seasonal_naive_baseline(
    spark, data_root, scale, allowed
):
    result_df = predictions.cost_forecast(spark, str(data_root / scale))

    gold_sql = f"SELECT model, day, total_cost_usd FROM ({load_reference_sql('gold_model_daily')})"
    costs = {
        (model, day): usd
        for model, day, usd in collect_rows(run_sql(data_root / scale, gold_sql))
    }
    forecast_dates = [date(2025, 3, 31) + timedelta(n) for n in range(7)]
    expected = [
        (
            model,
            day,
            costs.get((model, day), 0.0),
            costs.get((model, day - timedelta(7)), 0.0),
        )
        for model in {model for model, day in costs if day < forecast_dates[0]}
        for day in forecast_dates
    ]
    assert_rows_equal(result_df.drop("forecast_usd"), expected)
    forecast = result_df.toPandas()
    assert forecast.forecast_usd.between(0, 1e6).all()
    errors = (
        forecast[["forecast_usd", "last_week_usd"]]
        .sub(forecast.actual_usd, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_usd <= allowed * errors.last_week_usd


def test_forecast_follows_weekly_seasonality_without_lookahead(spark):
    monday = date(2024, 1, 29)
    pattern = [5.0, 6.0, 7.0, 6.0, 5.0, 1.0, 0.0]
    history_rows = [
        (monday + timedelta(n), "m", 1, 1, pattern[n % 7], 0.0) for n in range(-21, 0)
    ]
    future_rows = [
        (monday, "m", 1, 1, 999.0, 0.0),
        (monday, "launched later", 1, 1, 9.0, 0.0),
    ]

    forecast_df = forecast_week(
        make_df(spark, history_rows + future_rows, GOLD_SCHEMA), monday
    )

    expected = [("m", monday + timedelta(n), cost) for n, cost in enumerate(pattern)]
    assert_rows_equal(forecast_df.select("model", "day", "forecast_usd"), expected)


def test_forecast_is_robust_to_a_single_cost_outlier(spark):
    monday = date(2024, 1, 29)
    costs = {**dict.fromkeys(range(-21, 0), 1.0), -10: 1000.0}
    history_rows = [
        (monday + timedelta(n), "m", 1, 1, cost, 0.0) for n, cost in costs.items()
    ]

    forecast = forecast_week(
        make_df(spark, history_rows, GOLD_SCHEMA), monday
    ).toPandas()

    assert forecast.forecast_usd.sum() == pytest.approx(7, rel=0.1)


def get_forecasts_by_model(
    spark, costs: dict[str, dict[int, float]]
) -> dict[str, list[float]]:
    """Return each model's forecast for a week starting Monday, given costs keyed by day offset from it."""
    monday = date(2024, 1, 29)
    history_rows = [
        (monday + timedelta(n), model, 1, 1, cost, 0.0)
        for model, daily_costs in costs.items()
        for n, cost in daily_costs.items()
    ]
    forecast = (
        forecast_week(make_df(spark, history_rows, GOLD_SCHEMA), monday)
        .orderBy("day")
        .toPandas()
    )
    return forecast.groupby("model").forecast_usd.agg(list).to_dict()


def test_recurring_weekday_peak_is_not_treated_as_outlier(spark):
    seasonal_costs = {n: 1.0 if n % 7 else 100.0 for n in range(-21, 0)}

    forecasts = get_forecasts_by_model(
        spark, {"weekly": seasonal_costs, "flat": dict.fromkeys(range(-30, 0), 500.0)}
    )

    assert forecasts["weekly"] == pytest.approx([100, 1, 1, 1, 1, 1, 1])
    assert forecasts["flat"] == pytest.approx([500] * 7)


def test_forecast_uses_full_history_and_pooled_seasonality_for_new_models(spark):
    seasonal_costs = {n: 2.0 if n % 7 < 5 else 1.0 for n in range(-60, 0)}
    costs = {
        "steady": seasonal_costs,
        "once dearer": {**seasonal_costs, -50: 2.0},
        "new": {-1: 5.0},
    }

    forecasts = get_forecasts_by_model(spark, {**costs, "long retired": {-40: 1.0}})

    assert forecasts["once dearer"][-50 % 7] > forecasts["steady"][-50 % 7] + 0.01
    assert forecasts["new"] == pytest.approx([10] * 5 + [5] * 2, rel=0.1)
    assert 0 < sum(forecasts["long retired"]) < 0.1


def test_classifier_trains_to_convergence(spark, export):
    classifier = injection.train_injection_model(Archive(spark, export).calls())

    *_, previous_loss, final_loss = classifier.model.summary.objectiveHistory

    assert final_loss == pytest.approx(previous_loss, rel=1e-6)


def test_unconverged_fit_raises_convergence_error(spark, export, monkeypatch):
    monkeypatch.setattr(convergence, "GIVE_UP_AFTER", 2)

    with pytest.raises(convergence.ConvergenceError, match="Logistic"):
        failure_risk.train_failure_model(Archive(spark, export).calls())
    with pytest.raises(convergence.ConvergenceError, match="K-means"):
        segment_users(Archive(spark, export).responses())
