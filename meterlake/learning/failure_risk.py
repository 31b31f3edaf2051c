"""Predict a call's failure probability from features available at request time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat_ws, expr, lit

from meterlake.functions.metering import is_error
from meterlake.learning.logistic import TokenClassifier
from meterlake.operators.calls import deduplicate_calls

# Categorical features and their SQL expressions. Each feature value gets its own coefficient.
FEATURES = {
    "model": "model",
    "team": "team",
    "hour": "hour(started_at)",
    "size_class": "floor(log2(length(prompt) + 1))",
}


def train_failure_model(calls: DataFrame) -> TokenClassifier:
    """Train on counts aggregated by feature combination, so the call log is scanned only once."""
    counts = _extract_features(calls).groupBy(*FEATURES, "failed").count()
    examples = counts.select(
        _feature_tokens(), expr("failed AS label"), expr("count AS weight")
    )
    return TokenClassifier.fit(examples, hash_bits=14, penalty=4.0)


def score_failure_risk(model: TokenClassifier, calls: DataFrame) -> DataFrame:
    """Return one row per call with its actual ``failed`` label and predicted ``risk``."""
    return model.score(
        _extract_features(calls).select("prompt_id", "failed", _feature_tokens()),
        "risk",
    )


def _extract_features(calls: DataFrame) -> DataFrame:
    feature_cols = (
        expr(expression).alias(name) for name, expression in FEATURES.items()
    )
    return deduplicate_calls(
        calls, is_error(col("http_status")).alias("failed"), *feature_cols
    )


def _feature_tokens() -> Column:
    tokens = (concat_ws("=", lit(name), col(name).cast("string")) for name in FEATURES)
    return array(*tokens).alias("tokens")
