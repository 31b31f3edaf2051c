"""Event time parsing, formatting and date arithmetic on UTC ``timestamp_ntz`` values.

``date_trunc``, ``date_format`` and ``timestampdiff`` are deliberately avoided: they convert through
the session time zone, which shifts values that fall in its daylight saving gap.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_sub,
    expr,
    floor,
    hour,
    left,
    lit,
    lpad,
    make_dt_interval,
    minute,
    octet_length,
    replace,
    rpad,
    sequence,
    substring,
    timestamp_add,
    transform,
    unix_date,
    unix_micros,
    weekday,
    when,
)

# ISO-8601 timestamp with optional fractional seconds and an optional UTC offset.
TIMESTAMP_PATTERN = (
    r"\A\d\d\d\d-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,9}+)?+(?:[+-]\d\d:[0-5]\d|Z)?+\z"
)
MAX_UTC_OFFSET = "18:00"


def parse_event_time(text: Column) -> Column:
    """Parse an ISO-8601 string to a UTC timestamp truncated to microseconds, or null if invalid.

    The format is validated first because Spark's cast is lenient: it parses ``12:30`` as a time on
    the current date. The cast then rejects nonexistent dates and times.
    """
    offset = substring(text, -6, 6)
    valid_offset = when(substring(offset, 2, 5) <= MAX_UTC_OFFSET, offset)
    local_time = left(text, octet_length(text) - 6).try_cast("timestamp_ntz")
    instant = (
        when(text.endswith("+00:00"), local_time)
        .when(
            offset.rlike("^[+-]"),
            local_time - valid_offset.try_cast("interval hour to minute"),
        )
        .otherwise(replace(text, lit("Z")).try_cast("timestamp_ntz"))
    )
    return when(text.rlike(TIMESTAMP_PATTERN) & ~text.startswith("0000"), instant)


def format_event_time(instant: Column) -> Column:
    """Format as ISO-8601 with ``+00:00``. Fractional seconds use six digits, omitted if zero."""
    text = replace(instant.cast("string"), lit(" "), lit("T"))
    padded = when(
        text.contains("."), rpad(text, len("2000-01-01T00:00:00.000000"), "0")
    )
    return concat(padded.otherwise(text), lit("+00:00"))


def arrival_partition_columns(arrived_at: Column) -> dict[str, Column]:
    """Return the Bronze partition columns: arrival date and two-digit arrival hour."""
    return dict(
        zip(
            ("arrival_date", "arrival_hour"),
            hourly_partition_columns(arrived_at).values(),
        )
    )


def hourly_partition_columns(instant: Column) -> dict[str, Column]:
    """Return the ``day`` and two-digit ``hour`` partition columns for a timestamp."""
    return {
        "day": instant.cast("date"),
        "hour": lpad(hour(instant).cast("string"), 2, "0"),
    }


def hours_between(start: Column, end: Column) -> Column:
    """Return the start of each hour that overlaps the inclusive range ``start`` to ``end``."""
    offsets = sequence(
        lit(0), (time_bucket_index(end, 60) - time_bucket_index(start, 60)).cast("int")
    )
    return transform(
        offsets, lambda hours: hour_start(start) + make_dt_interval(hours=hours)
    )


def utc_literal(dt: datetime) -> Column:
    """Create a UTC ``timestamp_ntz`` literal. A naive ``dt`` is assumed to be UTC."""
    if dt.tzinfo is not None:
        dt = dt.astimezone(timezone.utc).replace(tzinfo=None)
    return lit(dt.isoformat()).cast("timestamp_ntz")


def to_utc(timestamp_ltz: Column) -> Column:
    """Convert a time-zone-aware Spark ``timestamp`` to a UTC ``timestamp_ntz``."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp_ltz), utc_literal(datetime(1970, 1, 1))
    )


def interval(duration: timedelta) -> Column:
    """Create an interval literal for timestamp arithmetic."""
    return expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def hour_start(instant: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp_add(
        "HOUR", hour(instant), instant.cast("date").cast("timestamp_ntz")
    )


def week_start(day: Column) -> Column:
    """Return the Monday of the week containing ``day``."""
    return date_sub(day, weekday(day))


def time_bucket_index(instant: Column, minutes: int) -> Column:
    """Return the timestamp's bucket index, using buckets of ``minutes`` since the Unix epoch."""
    epoch_days = unix_date(instant.cast("date")).cast("bigint")
    return floor(((epoch_days * 24 + hour(instant)) * 60 + minute(instant)) / minutes)


def to_epoch_micros(instant: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    seconds = (instant - utc_literal(datetime(1970, 1, 1))).cast("decimal(18, 6)")
    return (seconds * 1_000_000).cast("bigint")


def milliseconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed milliseconds from ``start`` to ``end``, rounded down."""
    return floor((end - start).cast("decimal(20, 6)") * 1000).cast("bigint")
