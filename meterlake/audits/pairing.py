"""Audit the prompt-response join for unmatched events, duplicate ids and mismatched pairs.

These checks use counts per id and never materialize the individual pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_diff, greatest, lit

from meterlake.functions.metering import text_digest
from meterlake.operators.events import Events, filter_valid_timestamps, with_event_time
from meterlake.operators.matching import bloom_semi_join
from meterlake.operators.running import running_sums
from meterlake.operators.skew import COPIES, collapse_copies, skew_aware_lookup
from meterlake.schemas import CALLER_FIELDS, LINEAGE_FIELDS, PROMPTS, RESPONSES
from meterlake.sources.workspace import stage

_IS_PROMPT = f"kind = '{PROMPTS}'"
_IS_RESPONSE = f"kind = '{RESPONSES}'"
_MISMATCH_COLUMNS = {
    "user_id": "other_user",
    "team": "other_team",
    "model": "other_model",
}


def find_orphan_responses(events: Events) -> DataFrame:
    """Return responses excluded from Silver because no prompt with a valid timestamp matches."""
    unmatched = _find_unmatched_events(events.responses, events.prompts, "prompt")
    return unmatched.selectExpr(
        "prompt_id",
        *CALLER_FIELDS,
        "event_ts AS response_ts",
        "http_status",
        "total_cost_usd",
        "reason",
    )


def unanswered(events: Events) -> DataFrame:
    """Return prompts counted as errors for lack of a response, with the days since arrival."""
    max_date = events.stacked().select(F.max("arrival_date")).scalar()
    unmatched = _find_unmatched_events(events.prompts, events.responses, "response")
    return unmatched.withColumn(
        "waited_days", date_diff(max_date, "arrival_date")
    ).selectExpr(
        "prompt_id", *CALLER_FIELDS, "event_ts AS prompt_ts", "waited_days", "reason"
    )


def _find_unmatched_events(
    left: DataFrame, right: DataFrame, right_kind: str
) -> DataFrame:
    """Anti-join events with valid timestamps. ``reason`` says if a match is missing or invalid."""
    right_ids = (
        with_event_time(right)
        .groupBy("prompt_id")
        .agg(F.expr("bool_or(event_ts IS NOT NULL) AS usable"))
    )
    return filter_valid_timestamps(
        skew_aware_lookup(left, right_ids, "prompt_id").where("usable IS NOT TRUE")
    ).withColumn(
        "reason",
        F.expr(f"if(usable IS NULL, 'no_{right_kind}', 'unreadable_{right_kind}')"),
    )


def find_duplicate_ids(events: Events) -> DataFrame:
    """Return ids with multiple prompts or responses, and the number of sessions each produces.

    Multiple rows for one distinct event indicate redelivery; multiple distinct events, a reused id.
    """
    hashed_prompts = events.prompts.withColumn("prompt", text_digest(col("prompt")))
    payloads = Events(hashed_prompts, events.responses).each(
        lambda df: filter_valid_timestamps(df).drop(*LINEAGE_FIELDS)
    )
    return (
        payloads.each(collapse_copies)
        .stacked()
        .groupBy("prompt_id")
        .agg(
            F.expr(f"sum(if({_IS_PROMPT}, {COPIES}, 0)) AS prompt_rows"),
            F.expr(f"sum(if({_IS_RESPONSE}, {COPIES}, 0)) AS response_rows"),
            F.expr(f"count_if({_IS_PROMPT}) AS distinct_prompts"),
            F.expr(f"count_if({_IS_RESPONSE}) AS distinct_responses"),
        )
        .where("prompt_rows > 1 OR response_rows > 1")
        .withColumn("session_rows", F.expr("prompt_rows * greatest(response_rows, 1)"))
    )


def find_mismatched_pairs(events: Events) -> DataFrame:
    """Return ids with pairs that differ in user, team or model, or whose response comes first.

    A column's mismatch count is total pairs minus matching pairs, where matching pairs is the sum
    of ``prompts * responses`` per value. Out-of-order pairs come from a running count over time.
    """
    all_events = events.stacked()
    candidates = bloom_semi_join(
        all_events,
        _find_mismatched_ids(filter_valid_timestamps(all_events)),
        ["prompt_id"],
    )
    event_counts = stage(
        filter_valid_timestamps(candidates)
        .groupBy("prompt_id", *CALLER_FIELDS, "event_ts")
        .agg(
            F.expr(f"count_if({_IS_PROMPT}) AS prompts"),
            F.expr(f"count_if({_IS_RESPONSE}) AS responses"),
        )
    )
    count_cols = ["prompts", "responses"]
    by_value = (
        event_counts.unpivot(
            ["prompt_id", *count_cols], list(CALLER_FIELDS), "field", "value"
        )
        .groupBy("prompt_id", "field", "value")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    by_time = running_sums(event_counts, ["prompt_id"], "event_ts", count_cols)
    by_time = by_time.withColumn("field", lit("ts"))

    def sum_for_field(expr: str, field: str) -> Column:
        return F.expr(f"sum({expr}) FILTER (WHERE field = '{field}')")

    pair_count = sum_for_field("prompts", "ts") * sum_for_field("responses", "ts")
    mismatches = {
        name: pair_count - sum_for_field("prompts * responses", f)
        for f, name in _MISMATCH_COLUMNS.items()
    }
    mismatches["response_first"] = sum_for_field(
        "prompts * (responses_so_far - responses)", "ts"
    )
    return (
        by_value.unionByName(by_time, allowMissingColumns=True)
        .groupBy("prompt_id")
        .agg(
            pair_count.alias("pairs"),
            *(count.alias(name) for name, count in mismatches.items()),
        )
        .where(greatest(*mismatches) > 0)
    )


def _find_mismatched_ids(valid_events: DataFrame) -> DataFrame:
    """Find candidate mismatched ids with a single aggregation that rules out most ids."""
    caller_struct = f"struct({', '.join(CALLER_FIELDS)})"
    return (
        valid_events.groupBy("prompt_id")
        .agg(
            F.expr(f"min({caller_struct}) != max({caller_struct}) AS callers_differ"),
            F.expr(f"max(event_ts) FILTER (WHERE {_IS_PROMPT}) AS last_prompt"),
            F.expr(f"min(event_ts) FILTER (WHERE {_IS_RESPONSE}) AS first_response"),
        )
        .where("callers_differ OR first_response < last_prompt")
    )
