"""A container and shared transformations for prompt and response events."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from meterlake.functions.evaluation import evaluate_once
from meterlake.functions.times import parse_event_time
from meterlake.schemas import (
    CALLER_FIELDS,
    METRIC_FIELDS,
    PROMPTS,
    RESPONSES,
    QUARANTINE_SCHEMA,
)

# Columns of the unioned events needed for pairing. Excludes the text columns, the bulk of Bronze.
TIMED_EVENT_SCHEMA = {
    "kind": "string",
    "prompt_id": "string",
    **CALLER_FIELDS,
    "event_ts": "timestamp_ntz",
    **METRIC_FIELDS,
}


class Events(NamedTuple):
    """A pair of batch or streaming DataFrames, one per event kind."""

    prompts: DataFrame
    responses: DataFrame

    @classmethod
    def unstack(cls, stacked: DataFrame) -> Events:
        """Split a combined DataFrame into prompts and responses by its ``kind`` column."""
        return cls(
            *(stacked.where(col("kind") == kind) for kind in (PROMPTS, RESPONSES))
        )

    def stacked(self) -> DataFrame:
        """Union prompts and responses, adding a ``kind`` column. Missing columns are null."""
        prompts = self.prompts.withColumn("kind", lit(PROMPTS))
        responses = self.responses.withColumn("kind", lit(RESPONSES))
        return prompts.unionByName(responses, allowMissingColumns=True)

    def for_pairing(self) -> DataFrame:
        """Union like ``stacked``, dropping the response caller fields that sessions do not use."""
        return Events(self.prompts, self.responses.drop(*CALLER_FIELDS)).stacked()

    def each(self, transform: Callable[[DataFrame], DataFrame]) -> Events:
        """Apply the same transformation to prompts and responses."""
        return Events(transform(self.prompts), transform(self.responses))

    def where(self, condition: Column) -> Events:
        """Filter both prompts and responses."""
        return self.each(lambda rows: rows.where(condition))

    def arrived_before(self, day: date) -> Events:
        """Return the Bronze events that arrived before ``day``."""
        return self.where(col("arrival_date") < day.isoformat())


def with_event_time(rows: DataFrame) -> DataFrame:
    """Add ``event_ts`` if it is missing. It is null where ``ts`` cannot be parsed."""
    if "event_ts" in rows.columns:
        return rows
    return rows.withColumn("event_ts", evaluate_once(parse_event_time(col("ts"))))


def filter_valid_timestamps(rows: DataFrame) -> DataFrame:
    """Return the events with a valid timestamp, parsed into ``event_ts``."""
    return with_event_time(rows).where("event_ts IS NOT NULL")


def find_invalid_timestamps(events: Events) -> DataFrame:
    """Return quarantine rows that locate the Bronze events with an unparseable timestamp."""
    return (
        with_event_time(events.stacked())
        .where("event_ts IS NULL")
        .select(*QUARANTINE_SCHEMA)
    )


def get_flagged_ids(responses: DataFrame, flag: str) -> DataFrame:
    """Return the distinct ``prompt_id`` values of responses with the given safety flag set."""
    return responses.where(col("flags")[flag]).select("prompt_id").distinct()
