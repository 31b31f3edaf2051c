"""PII redaction for prompt text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count, regexp_replace, when

# PII patterns and their replacement placeholders.
EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
LONG_NUMBER = r"\p{Nd}{5,}"
EMAIL_PLACEHOLDER = "[REDACTED_EMAIL]"
NUMBER_PLACEHOLDER = "[REDACTED_NUMBER]"

# Anchor each match to the start of a word or the end of the previous match. This keeps the search
# linear; otherwise the regex engine retries at every character of a long word.
_EMAIL_SEARCH = r"(?:\G|(?<![A-Za-z0-9._%+-]))" + EMAIL
# Use a possessive quantifier: a greedy one recurses on mixed-width digits and can overflow the stack.
_NUMBER_SEARCH = LONG_NUMBER + "+"


def redact_emails(text: Column) -> Column:
    """Replace each email address with a placeholder."""
    redacted = regexp_replace(text, _EMAIL_SEARCH, EMAIL_PLACEHOLDER)
    return when(text.contains("@"), redacted).otherwise(text)


def redact_numbers(text: Column) -> Column:
    """Replace each run of five or more Unicode decimal digits with a placeholder."""
    return regexp_replace(text, _NUMBER_SEARCH, NUMBER_PLACEHOLDER)


def redact(text: Column) -> Column:
    """Redact email addresses, then long numbers. This operation is idempotent."""
    return redact_numbers(redact_emails(text))


def count_emails(text: Column) -> Column:
    """Count the email addresses that ``redact`` replaces; 0 for null."""
    match_count = regexp_count(text, lit(_EMAIL_SEARCH))
    return when(text.contains("@"), match_count).otherwise(0).cast("bigint")


def count_numbers(text: Column) -> Column:
    """Count the numbers that ``redact`` replaces, excluding those in emails; 0 for null."""
    match_count = regexp_count(redact_emails(text), lit(_NUMBER_SEARCH))
    return coalesce(match_count, lit(0)).cast("bigint")
