"""Run streaming queries that write micro-batches to the lake."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from threading import Event
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from meterlake.session import cached, session_settings
from meterlake.sources.tables import PartitionKey, PartitionedTable
from meterlake.sources.topics import TriggerConfig

log = logging.getLogger(__name__)

# Stateful streaming disables adaptive query execution, but per-batch processing needs it.
_BATCH_SETTINGS = {"spark.sql.adaptive.enabled": "true"}


class MicroBatch(NamedTuple):
    """A micro-batch's cached rows, row count and batch ID.

    After a restart, Spark replays the last uncommitted batch with the same ID. Only the first batch
    of a run can be a replay, as flagged by ``may_be_replay``, so later ones skip idempotency checks.
    """

    rows: DataFrame
    size: int
    number: int
    may_be_replay: bool

    def numbered(self, df: DataFrame) -> DataFrame:
        """Add this batch's ID as the ``batch_no`` column."""
        return df.withColumn("batch_no", lit(self.number).cast("bigint"))

    def append(
        self, table: PartitionedTable, df: DataFrame, key: Sequence[str]
    ) -> None:
        """Append rows exactly once. ``key`` must distinguish them from all other rows in the table."""
        if self.may_be_replay:
            table.append_missing(self.numbered(df), key)
        else:
            table.append(self.numbered(df))

    def logged_before(
        self, table: PartitionedTable, partitions: Collection[PartitionKey]
    ) -> DataFrame:
        """Read earlier batches' rows from ``partitions``, excluding any attempt at this batch."""
        return table.read_folders(partitions).where(col("batch_no") < self.number)

    def is_merged_into(self, existing: DataFrame) -> bool:
        """Return whether a previous attempt at this batch was already merged, based on ``batch_no``."""
        return (
            self.may_be_replay
            and not existing.where(col("batch_no") == self.number).isEmpty()
        )


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its micro-batch handler and checkpoint location.

    ``prepare`` is applied to a batch before it is cached.
    """

    stream: DataFrame
    handle: Callable[[MicroBatch], None]
    checkpoint: str
    output_mode: str = "append"
    settings: Mapping[str, str] = field(default_factory=dict)
    prepare: Callable[[DataFrame], DataFrame] | None = None

    def drain(self) -> None:
        """Process all currently available data, then return."""
        self._start(availableNow=True).awaitTermination()

    def start(self, poll_seconds: int = 15) -> StreamingQuery:
        """Start the query in the background with a trigger interval of ``poll_seconds``."""
        return self._start(processingTime=f"{poll_seconds} seconds")

    def run(
        self, trigger_config: TriggerConfig, stop_event: Event | None = None
    ) -> None:
        """Drain the stream, or run at the configured interval until ``stop_event`` is set."""
        if trigger_config.drain:
            self.drain()
        else:
            self.run_until((stop_event or Event()).wait, trigger_config.poll_seconds)

    def run_until(
        self, wait_for_stop: Callable[[float], bool], poll_seconds: int = 15
    ) -> None:
        """Run until ``wait_for_stop(seconds)`` returns true, then drain the remaining data."""
        query = self.start(poll_seconds)
        try:
            await_stop_or_termination(query, wait_for_stop)
        finally:
            query.stop()
        self.drain()

    def _start(self, **trigger) -> StreamingQuery:
        is_first_batch = True

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal is_first_batch
            batch_df = self.prepare(batch_df) if self.prepare else batch_df
            with session_settings(batch_df.sparkSession, _BATCH_SETTINGS), cached(
                batch_df
            ):
                row_count = batch_df.count()
                if row_count:
                    self.handle(
                        MicroBatch(
                            batch_df, row_count, batch_id, may_be_replay=is_first_batch
                        )
                    )
            is_first_batch = False
            log.info(
                "%s: stored batch %d of %d rows.", self.checkpoint, batch_id, row_count
            )

        writer = self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            handle_batch
        )
        with session_settings(self.stream.sparkSession, self.settings):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )


def await_stop_or_termination(
    query: StreamingQuery, wait_for_stop: Callable[[float], bool]
) -> None:
    """Block until ``wait_for_stop(seconds)`` returns true or the query ends, raising if it failed."""
    while query.isActive:
        if wait_for_stop(0.5):
            return
    query.awaitTermination()
