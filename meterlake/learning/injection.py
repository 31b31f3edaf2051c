"""Prompt injection text classifier, trained with the serving layer's flag as the label."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, expr, lit, lower, regexp_extract_all

from meterlake.learning.logistic import TokenClassifier
from meterlake.operators.calls import deduplicate_calls

_WORD = r"[\p{L}\p{M}\p{N}]++"


def train_injection_model(calls: DataFrame) -> TokenClassifier:
    """Train on calls with a non-null prompt and injection flag."""
    labelled = calls.where("prompt IS NOT NULL AND flags.prompt_injection IS NOT NULL")
    examples = deduplicate_calls(
        labelled, _distinct_words(), expr("flags.prompt_injection AS label")
    )
    return TokenClassifier.fit(
        examples.withColumn("weight", lit(1)), hash_bits=16, penalty=1.0
    )


def score_injection(model: TokenClassifier, calls: DataFrame) -> DataFrame:
    """Return the ``flagged`` label and predicted ``score`` for each distinct call with a prompt."""
    prompts = calls.where("prompt IS NOT NULL").select(
        "prompt_id", expr("flags.prompt_injection AS flagged"), _distinct_words()
    )
    return model.score(prompts, "score").dropDuplicates(["prompt_id"])


def _distinct_words() -> Column:
    """Tokenize the full prompt into distinct words so padding cannot dilute a predictive token."""
    words = regexp_extract_all(lower("prompt"), lit(_WORD), 0)
    return array_distinct(words).alias("tokens")
