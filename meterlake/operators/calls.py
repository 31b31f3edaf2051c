"""Transformations for the gateway call log, which has one row per call and may have duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from meterlake.functions.metering import (
    estimate_tokens,
    prompt_fingerprint,
    request_cost,
)
from meterlake.functions.redaction import count_emails, count_numbers, redact


def enrich(calls: DataFrame) -> DataFrame:
    """Add ``prompt_hash``, the estimated ``tokens_in`` and ``total_cost_usd``."""
    prompt = col("prompt")
    cost = request_cost(col("tokens_in"), col("tokens_out"), col("price_per_1k"))
    enriched = calls.withColumns(
        {
            "prompt_hash": prompt_fingerprint(prompt),
            "tokens_in": estimate_tokens(prompt),
        }
    )
    return enriched.withColumn("total_cost_usd", cost)


def with_redactions(calls: DataFrame) -> DataFrame:
    """Add the ``redacted`` prompt and the counts of redacted ``emails`` and ``numbers``."""
    prompt = col("prompt")
    return calls.withColumns(
        {
            "redacted": redact(prompt),
            "emails": count_emails(prompt),
            "numbers": count_numbers(prompt),
        }
    )


def deduplicate_calls(calls: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``prompt_id`` and the given columns, and drop duplicate rows.

    Rows with the same id are identical, so it is safe to project before deduplicating, which keeps
    the text columns out of the shuffle.
    """
    return calls.select("prompt_id", *columns).distinct()
