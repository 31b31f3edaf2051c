"""Publish daily Gold aggregates once, without restatement, for billing and other final reporting.

A day closes when the latest observed arrival time passes the end of that day by the allowed
lateness. An event-time watermark is not used because one producer with a skewed clock could advance
it by weeks. Only events from open days and the most recently closed day are retained.

Every accepted event is always in exactly one state: published, diverted with a reason, or pending
in an open day.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    greatest,
    inline,
    lit,
    size,
    struct,
    when,
)

from meterlake.functions.times import interval
from meterlake.operators.events import TIMED_EVENT_SCHEMA, with_event_time
from meterlake.operators.gold import DAY_AND_MODEL, aggregate_model_daily
from meterlake.operators.skew import COPIES, skew_aware_lookup
from meterlake.operators.validation import get_accepted_events, check
from meterlake.schemas import (
    GOLD_SCHEMA,
    METRIC_FIELDS,
    POSITION_FIELDS,
    PROMPTS,
    RESPONSES,
    TopicNames,
)
from meterlake.sources import files
from meterlake.sources.lake import Lake
from meterlake.sources.tables import write_concurrently
from meterlake.sources.workspace import scratch
from meterlake.streaming.job import MicroBatch, StreamJob

ALLOWED_LATENESS = timedelta(hours=6)
DIVERSION_REASONS = ("late", "early", "unreadable", "prompt_closed", "no_prompt")

_EVENT_SCHEMA = {
    **TIMED_EVENT_SCHEMA,
    **POSITION_FIELDS,
    "arrived_at": "timestamp_ntz",
    "arrival_date": "date",
    # The earliest day that was still open when the event arrived.
    "first_open_day": "date",
    "day": "date",
}
_DIVERTED_EVENT_SCHEMA = {**_EVENT_SCHEMA, "reason": "string"}
_EVENT_COUNT_SCHEMA = {"day": "date", "model": "string", "published_events": "bigint"}
_ONE_DAY = timedelta(days=1)


class DailyClose:
    """The daily close job and its tables: ``published`` Gold, ``diverted`` and ``pending`` events.

    On arrival, an event is diverted as ``late`` if its day has closed, as ``early`` if its timestamp
    is more than the allowed lateness in the future, or as ``unreadable`` if its timestamp is invalid.
    A prompt and a response match if they are at most a day apart and both arrived before the earlier
    day closed. When its own day closes, an unmatched prompt is published as unanswered. An unmatched
    response is diverted as ``prompt_closed`` if its prompt closed with the previous day, and as
    ``no_prompt`` otherwise.
    """

    def __init__(self, lake: Lake, lateness: timedelta = ALLOWED_LATENESS):
        self.published = lake.table("closed/model_daily", GOLD_SCHEMA, "day")
        self.diverted = lake.table(
            "closed/diverted", _DIVERTED_EVENT_SCHEMA, "arrival_date"
        )
        self.pending = lake.table("closed/pending", _EVENT_SCHEMA, "day")
        self._event_counts = lake.table(
            "closed/event_counts", _EVENT_COUNT_SCHEMA, "day"
        )
        self._lake = lake
        self._lateness = lateness
        # Each close writes an empty marker file here, named after the earliest day still open.
        self._progress = f"{lake.root}/closed/first_open_day"

    def job(self, messages: DataFrame, topics: TopicNames = TopicNames()) -> StreamJob:
        """Build the daily close job for a stream of messages."""
        metric_columns = {
            name: when(col("kind") == RESPONSES, col(name)) for name in METRIC_FIELDS
        }
        day_columns = {
            "day": col("event_ts").cast("date"),
            "first_open_day": (col("arrived_at") - interval(self._lateness)).cast(
                "date"
            ),
        }
        events = with_event_time(
            get_accepted_events(check(messages, topics))
        ).withColumns(metric_columns | day_columns)
        return StreamJob(
            events.select(*_EVENT_SCHEMA),
            self._store,
            self._lake.checkpoint("daily_close"),
        )

    def report(self) -> DataFrame:
        """Return the published Gold metrics with an event reconciliation per day and model.

        Includes ``published_events``, ``pending_events``, a count for each diversion reason, and
        the cost of pending and diverted responses. Gold metrics are null where nothing was
        published, and ``day`` is null for invalid timestamps.
        """
        first_open_day = self._first_open_day().isoformat()
        pending = self.pending.read_or_empty().where(col("day") >= first_open_day)
        pending = pending.withColumn("reason", lit("pending"))
        agg_exprs = {
            **{
                f"{reason}_events": f"count_if(reason = '{reason}')"
                for reason in ("pending", *DIVERSION_REASONS)
            },
            "pending_usd": "sum(if(reason = 'pending', total_cost_usd, 0))",
            "diverted_usd": "sum(if(reason != 'pending', total_cost_usd, 0))",
        }
        unpublished = (
            self.diverted.read_or_empty().unionByName(pending).groupBy(*DAY_AND_MODEL)
        )
        unpublished = unpublished.agg(
            *(F.expr(expr).alias(name) for name, expr in agg_exprs.items())
        )
        dfs = (
            self.published.read_or_empty(),
            self._event_counts.read_or_empty(),
            unpublished,
        )
        combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
        metric_columns = (
            F.max(name).alias(name)
            for name in combined.columns
            if name not in DAY_AND_MODEL
        )
        merged = combined.groupBy(*DAY_AND_MODEL).agg(*metric_columns)
        return merged.fillna(0, ["published_events", *agg_exprs])

    def _store(self, batch: MicroBatch) -> None:
        previous_open_day = self._first_open_day(before_batch=batch.number)
        first_open_day = greatest(
            "first_open_day", lit(previous_open_day.isoformat()).cast("date")
        )
        reason = (
            when(col("day").isNull(), "unreadable")
            .when(col("day") < first_open_day, "late")
            .when(
                col("event_ts") > col("arrived_at") + interval(self._lateness), "early"
            )
        )
        events = batch.rows.withColumns(
            {"first_open_day": first_open_day, "reason": reason}
        )
        write_concurrently(
            events.sparkSession,
            lambda: batch.append(
                self.diverted, events.where("reason IS NOT NULL"), list(POSITION_FIELDS)
            ),
            lambda: batch.append(
                self.pending, events.where("reason IS NULL"), list(POSITION_FIELDS)
            ),
        )

        new_open_day = events.agg(F.max("first_open_day")).first()[0]
        if new_open_day == previous_open_day:
            return
        if self._first_open_day() < new_open_day:
            self._publish(previous_open_day, new_open_day)
            files.write_text(
                self._lake.spark, f"{self._progress}/{new_open_day}_{batch.number}"
            )
        retention_cutoff = (new_open_day - _ONE_DAY).isoformat()
        self.pending.empty_folders(
            [(day,) for day in self.pending.stored_days() if day < retention_cutoff]
        )

    def _first_open_day(self, before_batch: float = float("inf")) -> date:
        markers = (
            name.split("_")
            for name in files.list_directory(self._lake.spark, self._progress)
        )
        days = (
            date.fromisoformat(day)
            for day, batch_id in markers
            if int(batch_id) < before_batch
        )
        return max(days, default=date.min)

    def _publish(self, start: date, end: date) -> None:
        """Publish the days in ``[start, end)``, each using the events known when it closed."""
        if not any(str(start) <= day < str(end) for day in self.pending.stored_days()):
            return
        with scratch(self._lake.spark) as stage:
            closing_events = stage(
                _match_closing_events(self.pending.read(), start, end)
            )
            publishable = closing_events.where("reason IS NULL")
            gold = stage(
                aggregate_model_daily(
                    publishable.select("day", *METRIC_FIELDS, inline("sessions"))
                )
            )
            counts = publishable.groupBy(*DAY_AND_MODEL).agg(
                count("*").alias("published_events")
            )
            unmatched = closing_events.where("reason IS NOT NULL")
            write_concurrently(
                self._lake.spark,
                lambda: self.published.append_missing(gold, DAY_AND_MODEL),
                lambda: self._event_counts.append_missing(counts, DAY_AND_MODEL),
                lambda: self.diverted.append_missing(unmatched, list(POSITION_FIELDS)),
            )


def _match_closing_events(pending: DataFrame, start: date, end: date) -> DataFrame:
    """Return the events of the closing days with their ``sessions`` or diversion ``reason``.

    Sessions are represented as counts per prompt model. Each call's candidate matches are
    aggregated before the join, so a heavily repeated ID does not cause a row explosion.
    """

    def closing_predicate(column: str) -> str:
        return f"{column} >= DATE'{start}' AND {column} < DATE'{end}'"

    candidates = (
        pending.selectExpr("*", "explode(sequence(day - 1, day + 1)) AS closing")
        .where(f"{closing_predicate('closing')} AND closing >= first_open_day")
        .groupBy(
            F.expr(f"concat(closing, kind != '{PROMPTS}', prompt_id) AS call"),
            F.expr(f"if(kind = '{PROMPTS}', model, NULL) AS model"),
            F.expr("day < closing AS is_closed"),
        )
        .agg(count("*").alias(COPIES))
        .groupBy("call")
        .agg(collect_list(struct("model", COPIES, "is_closed")).alias("partners"))
    )
    events = pending.where(closing_predicate("day"))
    events = events.selectExpr(
        "*", f"concat(day, kind = '{PROMPTS}', prompt_id) AS call"
    )
    matches_expr = (
        "filter(nvl(partners, array()), p -> NOT p.is_closed OR first_open_day < day)"
    )
    is_prompt = col("kind") == PROMPTS
    is_matched = size("pairs") > 0
    unanswered = F.expr(f"array(struct(model, 1L AS {COPIES}, false AS is_closed))")
    reason = when(col("partners").isNull(), "no_prompt").otherwise("prompt_closed")
    return (
        skew_aware_lookup(events, candidates, "call")
        .withColumn("pairs", F.expr(matches_expr))
        .select(
            *_EVENT_SCHEMA,
            when(~is_prompt, col("pairs"))
            .when(~is_matched, unanswered)
            .alias("sessions"),
            when(~is_prompt & ~is_matched, reason).alias("reason"),
        )
    )
