"""Tests for column functions. All email addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import re
import time
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from pyspark.sql.functions import col, lit, struct

from meterlake.functions import metering, redaction, times
from tests.builders import make_df
from tests.compare import collect_rows


def apply_column_function(spark, function, values, sql_type="string") -> list:
    df = make_df(spark, [(value,) for value in values], {"value": sql_type})
    return [row[0] for row in collect_rows(df.select(function(col("value"))))]


def assert_expected_outputs(spark, function, cases: dict, sql_type="string") -> None:
    assert (
        dict(zip(cases, apply_column_function(spark, function, cases, sql_type)))
        == cases
    )


def test_valid_timestamps_parse_to_utc(spark):
    cases = {
        "2024-01-01T23:30:00.123456+00:00": datetime(2024, 1, 1, 23, 30, 0, 123456),
        "2024-01-01T23:30:00-05:00": datetime(2024, 1, 2, 4, 30),
        "2024-01-01T00:00:00-00:30": datetime(2024, 1, 1, 0, 30),
        "2024-01-01T00:00:00+18:00": datetime(2023, 12, 31, 6),
        "2024-02-29 01:02:03.999999999Z": datetime(2024, 2, 29, 1, 2, 3, 999999),
        "2025-03-30T02:30:00.5": datetime(2025, 3, 30, 2, 30, 0, 500000),
        "0001-01-01T00:00:00Z": datetime(1, 1, 1),
    }
    assert_expected_outputs(spark, times.parse_event_time, cases)


def test_invalid_timestamps_parse_to_null(spark):
    valid_ts = "2024-01-01T10:00:00"
    invalid_suffixes = [
        " ",
        "\n",
        "z",
        ".",
        ".1234567890",
        "+18:01",
        "-19:00",
        "+01:60",
        "+0100",
        " UTC",
    ]
    invalid_timestamps = [
        *(
            None,
            "",
            "12:30",
            "2024-01-01",
            "1744200000",
            f" {valid_ts}",
            valid_ts.lower(),
            "٢" + valid_ts[1:],
        ),
        *("2023-02-29T00:00:00", "2024-13-01T00:00:00", "0000-01-01T00:00:00"),
        *("2024-01-01T24:00:00", "2024-01-01T10:60:00", "2024-01-01T23:59:60"),
        *(valid_ts + suffix for suffix in invalid_suffixes),
    ]
    assert_expected_outputs(
        spark, times.parse_event_time, dict.fromkeys(invalid_timestamps)
    )


def test_datetime_functions_match_python(spark):
    berlin_dst_gap_ts = datetime(2025, 3, 30, 2, 30, 0, 250000)
    timestamps = [
        berlin_dst_gap_ts,
        datetime(2024, 1, 1),
        datetime(1969, 12, 31, 23, 59, 59, 1),
    ]
    epoch = datetime(1970, 1, 1)
    reference_functions = {
        times.format_event_time: lambda t: f"{t.isoformat()}+00:00",
        times.hour_start: lambda t: t.replace(minute=0, second=0, microsecond=0),
        lambda t: times.time_bucket_index(t, 30): lambda t: (t - epoch)
        // timedelta(minutes=30),
        lambda t: times.arrival_partition_columns(t)[
            "arrival_hour"
        ]: lambda t: f"{t:%H}",
        lambda t: times.week_start(t.cast("date")): lambda t: date.fromisocalendar(
            *t.isocalendar()[:2], 1
        ),
    }
    for function, reference in reference_functions.items():
        assert_expected_outputs(
            spark, function, {t: reference(t) for t in timestamps}, "timestamp_ntz"
        )


def test_redacts_emails_and_long_numbers(spark):
    cases = {
        "mail a.b+c@ex.co.example now": "mail [REDACTED_EMAIL] now",
        "1234 and 12345": "1234 and [REDACTED_NUMBER]",
        "user123456@ex.example": "[REDACTED_EMAIL]",
        "id1234567x": "id[REDACTED_NUMBER]x",
        "3.14159": "3.[REDACTED_NUMBER]",
        "١٢٣4𝟓": "[REDACTED_NUMBER]",
        "a@b.example+c@d.example": "[REDACTED_EMAIL][REDACTED_EMAIL]",
        **{
            text: text for text in ("000-123-4567", "root@localhost", "²²²²²", "", None)
        },
    }
    assert_expected_outputs(spark, redaction.redact, cases)


def test_optimized_redaction_matches_reference_regexes(spark):
    rng = Random(3)
    fragments = ["a", "Zb", "1", "234", "@", ".", "-", "+", "_", " ", "é", ".co", "٣"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(5000)]

    def redact_in_python(text: str) -> dict:
        text, email_count = re.subn(redaction.EMAIL, redaction.EMAIL_PLACEHOLDER, text)
        text, number_count = re.subn(r"\d{5,}", redaction.NUMBER_PLACEHOLDER, text)
        return {"col1": text, "col2": text, "col3": email_count, "col4": number_count}

    def redact_in_spark(text):
        redacted = redaction.redact(text)
        counts = redaction.count_emails(text), redaction.count_numbers(text)
        return struct(redacted, redaction.redact(redacted), *counts)

    assert apply_column_function(spark, redact_in_spark, texts) == list(
        map(redact_in_python, texts)
    )


def test_long_inputs_are_fully_redacted_in_linear_time(spark):
    word = "a" * 400_000
    cases = {
        f"{word} @ x@y.example": f"{word} @ [REDACTED_EMAIL]",
        f"{word}@{word}": f"{word}@{word}",
        "1𝟓" * 100_000: "[REDACTED_NUMBER]",
    }
    start_time = time.monotonic()
    assert_expected_outputs(spark, redaction.redact, cases)
    assert time.monotonic() - start_time < 30


def test_fingerprint_hashes_text_without_normalization(spark):
    texts = ["abc", "", " é ", "e\u0301"]
    cases = {text: hashlib.sha256(text.encode()).hexdigest()[:16] for text in texts}
    assert_expected_outputs(spark, metering.prompt_fingerprint, {**cases, None: None})


def test_tokens_are_estimated_from_word_count(spark):
    separators = [chr(code) for code in range(0x3100) if chr(code).isspace()]
    cases = {
        **{f"{sep}a{sep}{sep}b": 2 for sep in separators},
        **{
            "w " * words: tokens
            for words, tokens in {0: 0, 6: 7, 10: 13, 18: 23}.items()
        },
        "a\u200bb\ufeffc\u180ed": 1,
        None: None,
    }
    assert_expected_outputs(spark, metering.estimate_tokens, cases)


def test_cost_is_exact_and_rounds_half_away_from_zero(spark):
    price = lit(Decimal("0.00250"))
    cases = {87: 0.00025, -11: 0.00001, -15: -0.00001, -12: 0.0, None: None}
    assert_expected_outputs(
        spark,
        lambda tokens_out: metering.request_cost(lit(13), tokens_out, price),
        cases,
        "bigint",
    )
