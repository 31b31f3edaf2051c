"""A log of all past stream events, indexed by key so each batch reads only relevant partitions.

Each batch appends its events to new partitions. A streaming aggregation without a watermark tracks
which partitions contain each key. That state is stored on disk and looked up by key, so a batch
lists and reads only the partitions for its own keys, regardless of log size. The events themselves
are kept out of the state store, where a hot key would accumulate them in a single value.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    collect_set,
    concat_ws,
    current_timestamp,
    inline,
    lit,
    pmod,
    struct,
    unix_millis,
    when,
    xxhash64,
)

from meterlake.functions.times import to_utc
from meterlake.schemas import Schema
from meterlake.session import get_parallelism
from meterlake.sources.lake import Lake
from meterlake.sources.tables import PartitionedTable
from meterlake.streaming.job import MicroBatch, StreamJob

LOG_PARTITION_FIELDS = {"logged_on": "date", "log_part": "string"}

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class IndexedLog:
    """An event log table and the key columns used to index it."""

    table: PartitionedTable
    key: Sequence[str]

    @classmethod
    def open(
        cls, lake: Lake, name: str, schema: Schema, key: Sequence[str]
    ) -> IndexedLog:
        """Open the named log in the lake."""
        return cls(
            lake.table(name, {**schema, **LOG_PARTITION_FIELDS}, *LOG_PARTITION_FIELDS),
            key,
        )

    def job(
        self,
        events: DataFrame,
        state_aggs: Sequence[Column],
        handler: Callable[[MicroBatch, DataFrame], None],
        checkpoint: str,
        apart: Sequence[str] = (),
    ) -> StreamJob:
        """Build a job that passes each batch and the ``state_aggs`` for its keys to ``handler``.

        A batch gets one partition per core and value of the ``apart`` columns. Partition names
        include the batch timestamp, which Spark preserves when it replays the batch.
        """
        cores = get_parallelism(events.sparkSession)
        batch_time = current_timestamp()
        bucket = pmod(xxhash64(*self.key), cores)
        partition_name = concat_ws(
            "-", unix_millis(batch_time), *apart, bucket, lit(f"of-{cores}")
        )
        log_rows = events.withColumns(
            {"logged_on": to_utc(batch_time).cast("date"), "log_part": partition_name}
        )
        states = log_rows.groupBy(*self.key).agg(*state_aggs)
        tagged_states = states.withColumn("is_state", lit(True))

        def handle_batch(batch: MicroBatch) -> None:
            new_events = batch.rows.where("is_state IS NULL").select(*log_rows.columns)
            updated_states = batch.rows.where("is_state").select(*states.columns)
            handler(batch._replace(rows=new_events), updated_states)

        combined = log_rows.unionByName(tagged_states, allowMissingColumns=True)
        settings = {
            **_ROCKSDB_STATE_SETTINGS,
            "spark.sql.shuffle.partitions": str(cores),
        }
        return StreamJob(combined, handle_batch, checkpoint, "update", settings)

    def earlier(
        self, batch: MicroBatch, states: DataFrame, partitions: Column | str
    ) -> DataFrame:
        """Read events logged by previous batches from the ``partitions`` listed in ``states``."""
        indexed_partitions = self.table.folders_of(states.select(inline(partitions)))
        batch_partitions = self.table.folders_of(batch.rows)
        return self.table.read_folders(indexed_partitions - batch_partitions)


def collect_log_partitions(condition: Column | None = None) -> Column:
    """Collect the set of log partitions for a key's events, optionally filtered by ``condition``."""
    partition = struct(*LOG_PARTITION_FIELDS)
    return collect_set(partition if condition is None else when(condition, partition))
