"""Column expressions for per-call fingerprints, token usage, cost and error status."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    floor,
    greatest,
    lit,
    regexp_count,
    sha2,
    substring,
    unhex,
)

# Metering rules shared by event producers and the data lake.
FINGERPRINT_DIGITS = 16
TOKENS_PER_WORD = Decimal("1.3")
COST_DECIMAL_PLACES = 5
SUCCESS_STATUS = 200

# Words are delimited by Unicode whitespace and the four ASCII information separators.
_WORD = r"[^\p{IsWhite_Space}\x1c-\x1f]++"


def prompt_fingerprint(text: Column) -> Column:
    """Return the leading hex digits of the text's SHA-256. Apply this before redaction."""
    return substring(sha2(text, 256), 1, FINGERPRINT_DIGITS)


def text_digest(text: Column) -> Column:
    """Return a 32-byte SHA-256 digest for use in keys, to avoid shuffling the full text."""
    return unhex(sha2(text, 256))


def estimate_tokens(text: Column) -> Column:
    """Estimate the input token count from the word count, rounding down."""
    return floor(regexp_count(text, lit(_WORD)) * lit(TOKENS_PER_WORD)).cast("bigint")


def request_cost(tokens_in: Column, tokens_out: Column, price_per_1k: Column) -> Column:
    """Return ``exact_request_cost`` cast to double to match the event schema."""
    return exact_request_cost(tokens_in, tokens_out, price_per_1k).cast("double")


def exact_request_cost(
    tokens_in: Column, tokens_out: Column, price_per_1k: Column
) -> Column:
    """Compute the cost in USD, rounding half away from zero. Exact if the price is a decimal."""
    tokens = tokens_in.cast("decimal(19, 0)") + tokens_out.cast("decimal(19, 0)")
    return F.round(tokens * price_per_1k * lit(Decimal("0.001")), COST_DECIMAL_PLACES)


def tokens_used(tokens_in: Column, tokens_out: Column) -> Column:
    """Return the total tokens counted against a limit, treating negative counts as 0."""
    return greatest(tokens_in, lit(0)) + greatest(tokens_out, lit(0))


def is_error(http_status: Column) -> Column:
    """Return true if the status is anything other than 200, including null (no response)."""
    return ~http_status.eqNullSafe(SUCCESS_STATUS)


def round_usd(amount: Column) -> Column:
    """Round a total cost to six decimal places so summation order cannot affect comparisons."""
    return F.round(amount, COST_DECIMAL_PLACES + 1)
