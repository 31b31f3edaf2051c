"""The message topic interface, and a file-based implementation for use without a broker."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    timestamp_millis,
)

from meterlake.functions.times import utc_literal
from meterlake.schemas import MESSAGE_SCHEMA, TopicNames, to_ddl
from meterlake.session import get_parallelism
from meterlake.sources import files

# Cap the file size, because a stream cannot split a file across micro-batches.
MESSAGES_PER_FILE = 500_000


@dataclass(frozen=True)
class TriggerConfig:
    """Controls when a streaming job flushes incoming messages.

    Messages are flushed as soon as ``batch_size`` are pending, or after at most ``flush_seconds``.
    A backlog is processed in micro-batches whose size is capped by the source. With ``drain``, the
    job stops after processing the data available at startup; otherwise it runs until stopped.
    """

    batch_size: int | None = None
    flush_seconds: int = 15
    drain: bool = True

    @property
    def poll_seconds(self) -> int:
        """The interval at which a running job polls for messages."""
        return 1 if self.batch_size else self.flush_seconds


class Topics(Protocol):
    """Interface for the topics that producers publish to and ingestion consumes from."""

    names: TopicNames
    # Whether the source itself delays a micro-batch until it is full or the flush interval elapses.
    fills_batches: bool

    def stream(self, spark: SparkSession, trigger: TriggerConfig) -> DataFrame:
        """Stream both topics from the earliest offset, with the columns of ``MESSAGE_SCHEMA``."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages the topics still retain as a batch DataFrame."""

    def publish(self, messages: DataFrame) -> None:
        """Publish rows of ``topic`` and ``payload`` as messages without a key."""


@dataclass(frozen=True)
class FolderTopics:
    """Topics stored as Parquet in a shared directory, partitioned by topic. One producer at a time.

    Each micro-batch reads whole files, up to ``bytes_per_core`` per session core.
    """

    folder: str
    names: TopicNames = TopicNames()
    bytes_per_core: int = 32 * 2**20
    fills_batches = False

    def stream(
        self, spark: SparkSession, trigger: TriggerConfig = TriggerConfig()
    ) -> DataFrame:
        """Read the messages as a streaming DataFrame, oldest file first."""
        reader = spark.readStream.schema(_STORED_MESSAGE_DDL)
        reader = reader.option(
            "maxBytesPerTrigger", self.bytes_per_core * get_parallelism(spark)
        )
        return reader.parquet(self.folder).select(*MESSAGE_SCHEMA)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the messages as a batch DataFrame."""
        return (
            spark.read.schema(_STORED_MESSAGE_DDL)
            .parquet(self.folder)
            .select(*MESSAGE_SCHEMA)
        )

    def publish(self, messages: DataFrame) -> None:
        """Publish new messages. Each write task acts as a partition and assigns its own offsets."""
        # The lower 33 bits of monotonically_increasing_id are the row index within a task.
        row_in_task = monotonically_increasing_id() % 2**33
        metadata_columns = {
            "partition_no": spark_partition_id(),
            "offset_no": row_in_task + self._next_offset(messages.sparkSession),
            "arrived_at": utc_literal(datetime.now(timezone.utc)),
        }
        self.deliver(messages.withColumns(metadata_columns))

    def deliver(self, messages: DataFrame) -> None:
        """Append recorded messages, preserving their partitions, offsets and arrival times."""
        writer = messages.select(*MESSAGE_SCHEMA).write.option(
            "maxRecordsPerFile", MESSAGES_PER_FILE
        )
        writer.mode("append").partitionBy("topic").parquet(self.folder)

    def _next_offset(self, spark: SparkSession) -> int:
        """Return an offset greater than all stored offsets.

        The result is cached in a small file, so the next call only scans files written since.
        """
        offset_path = f"{self.folder}/_next_offset"
        offset = 0
        since_millis = 0
        if files.exists(spark, offset_path) and (
            cached_offset := files.read_text(spark, offset_path)
        ):
            offset = int(cached_offset)
            since_millis = files.get_mtime_millis(spark, offset_path)
        if files.exists(spark, self.folder):
            is_newer = col("_metadata.file_modification_time") >= timestamp_millis(
                lit(since_millis)
            )
            new_messages = (
                spark.read.schema(_STORED_MESSAGE_DDL)
                .parquet(self.folder)
                .where(is_newer)
            )
            offset = new_messages.agg(
                greatest(F.max("offset_no") + 1, lit(offset))
            ).first()[0]
        files.write_text(spark, offset_path, str(offset))
        return offset


# The partition column must be last, or a stream started on an empty directory misaligns columns.
_STORED_MESSAGE_DDL = to_ddl(
    dict(sorted(MESSAGE_SCHEMA.items(), key=lambda column: column[0] == "topic"))
)
