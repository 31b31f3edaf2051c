"""Audit PII redaction of the prompt texts in Bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from meterlake.functions.metering import prompt_fingerprint
from meterlake.functions.redaction import EMAIL_PLACEHOLDER, NUMBER_PLACEHOLDER, redact


def audit_prompt_redaction(prompts: DataFrame) -> DataFrame:
    """Count ``redacted``, ``exposed`` and ``altered`` prompts per arrival date.

    An exposed prompt still contains text that redaction would replace, as when an archive load
    bypasses ingest. An altered prompt has no redaction placeholder but does not match its
    fingerprint. Empty texts skip the fingerprint check, since scrubbing leaves prompts empty.
    """
    text = col("prompt")
    is_redacted = text.contains(EMAIL_PLACEHOLDER) | text.contains(NUMBER_PLACEHOLDER)
    is_altered = (
        (text != "") & (prompt_fingerprint(text) != col("prompt_hash")) & ~is_redacted
    )
    return prompts.groupBy("arrival_date").agg(
        count("*").alias("prompts"),
        count_if(is_redacted).alias("redacted"),
        count_if(redact(text) != text).alias("exposed"),
        count_if(is_altered).alias("altered"),
    )
