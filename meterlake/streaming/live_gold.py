"""Maintain Gold incrementally from the topics, restating it when late events arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, count_if, explode, expr, lit, when

from meterlake.operators.events import (
    TIMED_EVENT_SCHEMA,
    Events,
    filter_valid_timestamps,
)
from meterlake.operators.gold import roll_up_totals, build_latency_histogram, summarize
from meterlake.operators.matching import bloom_semi_join
from meterlake.operators.sessions import build_counted_sessions
from meterlake.operators.skew import COPIES
from meterlake.operators.validation import get_accepted_events, check
from meterlake.schemas import (
    GOLD_SCHEMA,
    POSITION_FIELDS,
    PROMPTS,
    RESPONSES,
    TopicNames,
)
from meterlake.sources.lake import Lake
from meterlake.sources.tables import PartitionedTable, write_concurrently
from meterlake.sources.workspace import scratch
from meterlake.streaming.indexed_log import IndexedLog, collect_log_partitions
from meterlake.streaming.job import MicroBatch, StreamJob

_HISTOGRAM_KEY_FIELDS = {"day": "date", "model": "string", "latency_ms": "bigint"}
_HISTOGRAM_SCHEMA = {
    **_HISTOGRAM_KEY_FIELDS,
    "requests": "bigint",
    "errors": "bigint",
    "total_cost_usd": "double",
    "batch_no": "bigint",
}
_EVENT_SCHEMA = {
    name: dtype
    for name, dtype in TIMED_EVENT_SCHEMA.items()
    if name not in ("user_id", "team")
}

# The three terms of a batch's delta: new prompts joined to all responses, earlier prompts joined to
# new responses, and retractions of earlier prompts that are no longer unanswered.
_ASKED, _ANSWERED, _TAKEN_BACK = "p", "r", "-"


def live_gold_table(lake: Lake) -> PartitionedTable:
    """Return the Gold table as of the latest batch. The transform writes its own separate table."""
    return lake.table("live/model_daily", GOLD_SCHEMA, "day")


def maintain_live_gold(
    messages: DataFrame, lake: Lake, topics: TopicNames = TopicNames()
) -> StreamJob:
    """Build a job that keeps live Gold equal to a full recompute over all accepted events so far.

    An exact p95 cannot be updated incrementally, but a latency histogram can. Each batch adds its
    new sessions and retracts the unanswered prompts it resolves. It reads only the logged events
    that match its own, and rewrites only the affected day partitions of the histogram and Gold.
    """
    event_log = IndexedLog.open(
        lake, "live/gold_events", {**_EVENT_SCHEMA, **POSITION_FIELDS}, ["prompt_id"]
    )
    histogram = lake.table("live/latency_histogram", _HISTOGRAM_SCHEMA, "day")
    gold = live_gold_table(lake)

    def update_metrics(batch: MicroBatch, call_states: DataFrame) -> None:
        with scratch(lake.spark) as stage:
            lookup_keys = stage(_get_counterpart_keys(batch.rows, call_states))
            history = event_log.earlier(batch, lookup_keys, "folders")
            counterparts = bloom_semi_join(history, lookup_keys, ["prompt_id"])
            counterparts = counterparts.join(
                lookup_keys.drop("folders"), ["prompt_id", "kind"]
            )
            delta = stage(
                _compute_histogram_delta(
                    stage(_tag_delta_terms(batch.rows, counterparts))
                )
            )
            days = histogram.days_of(delta)
            _merge_histogram_delta(histogram, batch, delta, days)
        empty_partitions = [(day,) for day in days.difference(histogram.stored_days())]
        gold.overwrite_folders(summarize(histogram.read_days(days)), empty_partitions)

    def write_batch(batch: MicroBatch, call_states: DataFrame) -> None:
        write_concurrently(
            lake.spark,
            lambda: update_metrics(batch, call_states),
            lambda: batch.append(event_log.table, batch.rows, list(POSITION_FIELDS)),
        )

    events = filter_valid_timestamps(
        get_accepted_events(check(messages, topics))
    ).select(*_EVENT_SCHEMA, *POSITION_FIELDS)
    state_aggs = []
    for kind in (PROMPTS, RESPONSES):
        is_kind = col("kind") == kind
        state_aggs += [
            count_if(is_kind).alias(kind),
            collect_log_partitions(is_kind).alias(f"{kind}_folders"),
        ]
    return event_log.job(
        events, state_aggs, write_batch, lake.checkpoint("live_gold"), apart=["kind"]
    )


def _get_counterpart_keys(new_events: DataFrame, call_states: DataFrame) -> DataFrame:
    """Return the ``prompt_id`` and ``kind`` keys of earlier events that match the new events."""
    new_counts = new_events.groupBy("prompt_id").agg(
        *(
            expr(f"count_if(kind = '{kind}') AS new_{kind}")
            for kind in (PROMPTS, RESPONSES)
        )
    )
    kind_structs = (
        f"struct('{kind}' AS kind, {kind}_folders AS folders,"
        f" {kind} > new_{kind} AND new_{other_kind} > 0 AS is_wanted)"
        for kind, other_kind in ((PROMPTS, RESPONSES), (RESPONSES, PROMPTS))
    )
    candidate_keys = call_states.join(new_counts, "prompt_id").selectExpr(
        "prompt_id",
        f"{RESPONSES} = new_{RESPONSES} AS was_unanswered",
        f"inline(array({', '.join(kind_structs)}))",
    )
    return candidate_keys.where("is_wanted").drop("is_wanted")


def _tag_delta_terms(new_events: DataFrame, counterparts: DataFrame) -> DataFrame:
    """Emit each event once per applicable delta term, prefixing ``prompt_id`` with the term's tag."""
    is_prompt = col("kind") == PROMPTS
    new_event_tags = when(is_prompt, lit([_ASKED])).otherwise(lit([_ASKED, _ANSWERED]))
    counterpart_tags = (
        when(~is_prompt, lit([_ASKED]))
        .when(col("was_unanswered"), lit([_ANSWERED, _TAKEN_BACK]))
        .otherwise(lit([_ANSWERED]))
    )
    events = new_events.select(
        *_EVENT_SCHEMA, explode(new_event_tags).alias("part")
    ).union(counterparts.select(*_EVENT_SCHEMA, explode(counterpart_tags)))
    return events.withColumn("prompt_id", concat("part", "prompt_id")).drop("part")


def _compute_histogram_delta(tagged_events: DataFrame) -> DataFrame:
    sessions = build_counted_sessions(Events.unstack(tagged_events))
    weight = expr(f"if(startswith(prompt_id, '{_TAKEN_BACK}'), -{COPIES}, {COPIES})")
    return build_latency_histogram(sessions.withColumn(COPIES, weight)).where(
        "requests != 0"
    )


def _merge_histogram_delta(
    histogram: PartitionedTable, batch: MicroBatch, delta: DataFrame, days: set[str]
) -> None:
    histogram.finish_rewrites()
    existing = histogram.read_days(days)
    if not batch.is_merged_into(existing):
        merged = roll_up_totals(
            existing.drop("batch_no").unionByName(delta), *_HISTOGRAM_KEY_FIELDS
        )
        histogram.rewrite_days(batch.numbered(merged.where("requests != 0")), days)
