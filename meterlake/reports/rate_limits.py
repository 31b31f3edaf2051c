"""Simulate a per-user token bucket rate limiter on logged traffic.

A bucket's state is the timestamp at which it will be full again. Admission depends on all earlier
calls, but a time slot of one refill interval adds at most one token. A slot's effect on the bucket
therefore follows from its first timestamp, last timestamp and call count. Only these aggregates are
scanned sequentially per user, and their number is bounded by the time range. Individual calls are
then evaluated per slot, in parallel.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, least, row_number

from meterlake.functions.metering import is_error
from meterlake.functions.times import to_epoch_micros
from meterlake.operators.calls import deduplicate_calls
from meterlake.sources.workspace import stage

BUCKET_CAPACITY = 5
REFILL_INTERVAL = timedelta(seconds=10)


def replay_rate_limit(
    calls: DataFrame,
    capacity: int = BUCKET_CAPACITY,
    refill_interval: timedelta = REFILL_INTERVAL,
) -> DataFrame:
    """Return ``admitted``, ``wait_ms`` and ``lost_success`` for each deduplicated call.

    Each user starts with ``capacity`` tokens, refilled continuously at one per ``refill_interval``
    up to that capacity. Calls with a null user share one bucket. Calls are processed by start time,
    then ID, and rejected calls consume no tokens.
    """
    refill_micros = refill_interval // timedelta(microseconds=1)
    if capacity < 1 or refill_micros < 1:
        raise ValueError(
            "The allowance and the time to refill one call must be positive."
        )
    # A bucket with capacity 1 can fill up mid-slot, so it needs one slot per microsecond.
    slot_micros = refill_micros if capacity > 1 else 1
    succeeded = (~is_error(col("http_status"))).alias("succeeded")
    start_micros = to_epoch_micros(col("started_at")).alias("at")
    slot = expr(f"struct(user_id, at - pmod(at, {slot_micros}) AS start)")
    slotted_calls = stage(
        deduplicate_calls(calls, "user_id", start_micros, succeeded).withColumn(
            "slot", slot
        )
    )

    slot_window = Window.partitionBy("slot").orderBy("at", "prompt_id")
    accrued_tokens = expr(
        f"(at - full_at + {capacity * refill_micros}) DIV {refill_micros}"
    )
    next_token_at = f"full_at + (taken + 1 - {capacity}) * {refill_micros}"
    return (
        slotted_calls.join(
            _compute_initial_slot_states(slotted_calls, capacity, refill_micros), "slot"
        )
        .withColumn("taken", least(row_number().over(slot_window), accrued_tokens))
        .withColumn("admitted", col("taken") > lag("taken", 1, 0).over(slot_window))
        .selectExpr(
            "prompt_id",
            "user_id",
            "admitted",
            f"if(admitted, 0, ({next_token_at} - at + 999) DIV 1000) AS wait_ms",
            "succeeded AND NOT admitted AS lost_success",
        )
    )


def _compute_initial_slot_states(
    slotted_calls: DataFrame, capacity: int, refill_micros: int
) -> DataFrame:
    """Compute ``full_at`` per ``slot``: when the bucket would be full if the slot had no calls."""

    def scan_bucket_states(batches):
        import pyarrow as pa

        previous_user_id, full_at = object(), 0
        for batch in batches:
            initial_states = []
            for user_id, first_at, last_at, call_count in zip(
                *(c.to_pylist() for c in batch.columns[1:])
            ):
                full_at = (
                    max(full_at, first_at) if user_id == previous_user_id else first_at
                )
                previous_user_id = user_id
                initial_states.append(full_at)
                full_at += refill_micros * min(
                    call_count, capacity + (last_at - full_at) // refill_micros
                )
            yield batch.select(["slot"]).append_column(
                "full_at", pa.array(initial_states, pa.int64())
            )

    slot_stats = slotted_calls.groupBy("slot", "user_id").agg(
        F.min("at"), F.max("at"), count("*")
    )
    sorted_slots = slot_stats.repartition("user_id").sortWithinPartitions("slot")
    return sorted_slots.mapInArrow(
        scan_bucket_states, f"slot {dict(slotted_calls.dtypes)['slot']}, full_at bigint"
    )
