"""Exactly-once ingestion of messages from the topics into Bronze."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import replace
from functools import partial, reduce
from threading import Event, RLock

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from meterlake.operators.validation import check
from meterlake.schemas import POSITION_FIELDS, TopicNames
from meterlake.session import get_parallelism
from meterlake.sources.lake import Lake
from meterlake.sources.tables import (
    PartitionedTable,
    create_empty_df,
    write_concurrently,
)
from meterlake.sources.topics import TriggerConfig, Topics
from meterlake.streaming.job import MicroBatch, StreamJob, await_stop_or_termination


def run_ingest(
    topics: Topics,
    lake: Lake,
    pacing: TriggerConfig = TriggerConfig(),
    run_no: int | None = None,
    stop_event: Event | None = None,
) -> None:
    """Ingest both topics from the checkpoint, or from the earliest offset if there is none.

    ``pacing`` sets the batch size, the flush interval and whether to return once the topics are
    drained. Otherwise the service runs until ``stop_event`` is set, then flushes pending messages.
    """
    if pacing.drain:
        BronzeWriter(lake).flush()
        ingest(topics.stream(lake.spark, pacing), lake, topics.names, run_no).drain()
    else:
        with running_ingest(topics, lake, pacing, run_no) as query:
            await_stop_or_termination(query, (stop_event or Event()).wait)


@contextmanager
def running_ingest(
    topics: Topics, lake: Lake, pacing: TriggerConfig, run_no: int | None = None
) -> Iterator[StreamingQuery]:
    """Run ingestion in the background within the context, and flush pending messages on exit.

    Full batches are written immediately, and partial batches when the flush interval elapses.
    """
    pacing = replace(pacing, drain=False)
    writer = BronzeWriter(
        lake, run_no, None if topics.fills_batches else pacing.batch_size
    )
    writer.flush()
    query = writer.job(topics.stream(lake.spark, pacing), topics.names).start(
        pacing.poll_seconds
    )
    stop_event = Event()

    def flush_periodically() -> None:
        try:
            while not stop_event.wait(pacing.flush_seconds):
                writer.flush()
        finally:
            query.stop()

    with ThreadPoolExecutor(1) as pool:
        flush_future = pool.submit(flush_periodically)
        try:
            yield query
        finally:
            stop_event.set()
    flush_future.result()
    run_ingest(topics, lake, replace(pacing, drain=True), run_no)


def ingest(
    messages: DataFrame,
    lake: Lake,
    topics: TopicNames = TopicNames(),
    run_no: int | None = None,
) -> StreamJob:
    """Build a job that writes each batch without buffering and tags its rows with ``run_no``."""
    return BronzeWriter(lake, run_no).job(messages, topics)


class BronzeWriter:
    """Validate messages and route them to the Bronze prompts, Bronze responses or rejects table.

    Messages are buffered in a lake table, which survives crashes, until ``batch_size`` is reached.
    After a restart, the first write skips offsets that are already stored. Bronze therefore needs
    no commit log and stays plain Parquet, which backfills and compaction can share.
    """

    def __init__(
        self, lake: Lake, run_no: int | None = None, batch_size: int | None = None
    ):
        self._lake = lake
        self._run_no = run_no
        self._batch_size = batch_size or 1
        self._waiting = 0
        self._may_repeat = True
        self._lock = RLock()

    def job(self, messages: DataFrame, topics: TopicNames) -> StreamJob:
        """Build the ingest job for a stream of messages.

        Payloads are validated in their source partitions. A batch is repartitioned only if it has
        fewer partitions than cores, since shuffling a message costs far less than decoding it.
        """

        def validate_batch(batch_df: DataFrame) -> DataFrame:
            cores = get_parallelism(batch_df.sparkSession)
            if batch_df.rdd.getNumPartitions() < cores:
                batch_df = batch_df.repartition(cores, *POSITION_FIELDS)
            return check(batch_df, topics).withColumn(
                "run_no", lit(self._run_no).cast("int")
            )

        return StreamJob(
            messages,
            self._take,
            self._lake.checkpoint("ingest"),
            prepare=validate_batch,
        )

    def flush(self, *validated_dfs: DataFrame) -> None:
        """Write all buffered messages, including those from earlier runs, and ``validated_dfs``."""
        buffer_table = self._lake.waiting
        with self._lock:
            buffered_dfs = [buffer_table.read()] if buffer_table.stored_days() else []
            if dfs := [
                df.select(*buffer_table.schema)
                for df in (*buffered_dfs, *validated_dfs)
            ]:
                df = reduce(DataFrame.union, dfs)
                targets = self._lake.stores().items()
                writes = (partial(self._append, df, *target) for target in targets)
                write_concurrently(df.sparkSession, *writes)
                self._may_repeat = False
            if buffered_dfs:
                buffer_table.overwrite(
                    create_empty_df(buffer_table.spark, buffer_table.schema)
                )
            self._waiting = 0

    def _take(self, batch: MicroBatch) -> None:
        with self._lock:
            self._may_repeat |= batch.may_be_replay
            self._waiting += batch.size
            if self._waiting >= self._batch_size:
                self.flush(batch.rows)
            else:
                self._lake.waiting.append(self._only_stored_columns(batch.rows))

    def _append(
        self, validated_df: DataFrame, store_name: str, table: PartitionedTable
    ) -> None:
        df = validated_df.where(col("store") == store_name)
        if self._may_repeat:
            table.append_missing(df, list(POSITION_FIELDS))
        else:
            table.append(df)

    def _only_stored_columns(self, validated_df: DataFrame) -> DataFrame:
        """Project rows to their target schemas so rejected payload fields are never even buffered."""
        dfs = (
            validated_df.where(col("store") == store_name).select(
                "store", *table.schema
            )
            for store_name, table in self._lake.stores().items()
        )
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
