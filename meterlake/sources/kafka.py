"""Kafka-backed topics. Requires Spark's ``spark-sql-kafka-0-10`` package on the classpath."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterlake.functions.times import to_utc
from meterlake.schemas import TopicNames
from meterlake.session import get_parallelism
from meterlake.sources.topics import TriggerConfig

CONNECTOR = "kafka"
# Wait for acks from all in-sync replicas, batch for 10 ms, and retry up to five times.
PRODUCER_OPTIONS = {"kafka.acks": "all", "kafka.linger.ms": "10", "kafka.retries": "5"}


@dataclass(frozen=True)
class KafkaTopics:
    """Kafka source and sink for both topics. ``options`` are passed through to the connector.

    Each micro-batch is capped at ``messages_per_core`` per session core, and is read by all cores
    even if the topics have fewer partitions.
    """

    brokers: str
    names: TopicNames = TopicNames()
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    messages_per_core: int = 500_000
    fills_batches = True

    def reader_options(self, trigger: TriggerConfig, cores: int) -> dict[str, str]:
        """Build the Kafka source options. ``startingOffsets`` only applies without a checkpoint."""
        max_offsets = max(self.messages_per_core * cores, trigger.batch_size or 0)
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": ",".join(self.names),
            "startingOffsets": "earliest",
            "minPartitions": str(cores),
            "maxOffsetsPerTrigger": str(max_offsets),
        }
        if trigger.batch_size and not trigger.drain:
            options["minOffsetsPerTrigger"] = str(trigger.batch_size)
            options["maxTriggerDelay"] = f"{trigger.flush_seconds}s"
        return {**options, **self.options}

    def writer_options(self) -> dict[str, str]:
        """Build the Kafka producer options."""
        return {
            "kafka.bootstrap.servers": self.brokers,
            **PRODUCER_OPTIONS,
            **self.options,
        }

    def stream(
        self, spark: SparkSession, trigger: TriggerConfig = TriggerConfig()
    ) -> DataFrame:
        """Read the messages as a streaming DataFrame.

        The record timestamp is used as the arrival time because, unlike processing time, it is
        stable across replays. Topics should therefore use ``message.timestamp.type=LogAppendTime``.
        """
        options = self.reader_options(trigger, get_parallelism(spark))
        return _as_messages(
            spark.readStream.format(CONNECTOR).options(**options).load()
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages the brokers still retain as a batch DataFrame."""
        options = self.reader_options(TriggerConfig(), get_parallelism(spark))
        del options["maxOffsetsPerTrigger"]
        return _as_messages(spark.read.format(CONNECTOR).options(**options).load())

    def publish(self, messages: DataFrame) -> None:
        """Publish messages with at-least-once delivery: a retried task resends its partition."""
        records = messages.select("topic", col("payload").alias("value"))
        records.write.format(CONNECTOR).options(**self.writer_options()).mode(
            "append"
        ).save()


def _as_messages(records: DataFrame) -> DataFrame:
    return records.select(
        "topic",
        col("partition").alias("partition_no"),
        col("offset").alias("offset_no"),
        to_utc(col("timestamp")).alias("arrived_at"),
        col("value").alias("payload"),
    )
