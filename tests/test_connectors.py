"""Tests for the Kafka and S3 connectors using in-process fakes. No real broker or bucket is used."""

from __future__ import annotations

import json
from datetime import date

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from meterlake.operators.encoding import encode_call_messages
from meterlake.plans.maintenance import backfill
from meterlake.plans.transform import transform
from meterlake.schemas import (
    ARRIVAL_FIELDS,
    CALL_LOG_SCHEMA,
    POSITION_FIELDS,
    TopicNames,
)
from meterlake.session import get_parallelism
from meterlake.sources.files import build_s3_options
from meterlake.sources.kafka import KafkaTopics
from meterlake.sources.object_store import ObjectStore
from meterlake.sources.topics import FolderTopics, TriggerConfig
from meterlake.streaming.ingest import ingest
from tests.builders import (
    EXPECTED_EXAMPLE_GOLD,
    make_call,
    make_df,
    make_message,
    messages,
    make_example_events,
)
from tests.compare import assert_rows_equal, list_data_files, out_of_reach


def make_fake_kafka_source(folder):
    """Return a fake data source that uses the Kafka connector's columns and stores records in a folder."""

    class FakeKafkaWriter(DataSourceWriter):
        def write(self, rows):
            for row in rows:
                assert list(row.asDict()) == ["topic", "value"]
                (folder / f"{row.topic}.record").write_bytes(row.value)
            return WriterCommitMessage()

    class FakeKafkaReader(SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            return self.readBetweenOffsets(start, None), {"next": 1}

        def readBetweenOffsets(self, start, end):
            from datetime import datetime, timezone

            append_time = datetime(2025, 3, 29, 23, 30, tzinfo=timezone.utc)
            record_paths = [] if start["next"] else folder.glob("*.record")
            return iter(
                [
                    (path.read_bytes(), path.stem, 3, 2**33, append_time)
                    for path in record_paths
                ]
            )

    class FakeKafkaSource(DataSource):
        @classmethod
        def name(cls):
            return "kafka_stand_in"

        def schema(self):
            return "value binary, topic string, partition int, offset long, timestamp timestamp"

        def writer(self, schema, overwrite):
            (folder / "writer.json").write_text(json.dumps(dict(self.options)))
            return FakeKafkaWriter()

        def simpleStreamReader(self, schema):
            (folder / "reader.json").write_text(json.dumps(dict(self.options)))
            return FakeKafkaReader()

    return FakeKafkaSource


def test_kafka_connector_ingests_calls_into_bronze(spark, lake, tmp_path, monkeypatch):
    spark.dataSource.register(make_fake_kafka_source(tmp_path))
    monkeypatch.setattr("meterlake.sources.kafka.CONNECTOR", "kafka_stand_in")
    topics = KafkaTopics("broker.invalid:9092", TopicNames("asks", "answers"))

    topics.publish(
        encode_call_messages(
            make_df(spark, [make_call()], CALL_LOG_SCHEMA), topics.names
        )
    )
    ingest(topics.stream(spark), lake, topics.names).drain()

    bronze_df = (
        lake.bronze().stacked().select("kind", *POSITION_FIELDS, *ARRIVAL_FIELDS)
    )
    metadata = (3, 2**33, date(2025, 3, 29), "23")
    assert_rows_equal(
        bronze_df, [("prompts", "asks", *metadata), ("responses", "answers", *metadata)]
    )
    broker_options = {"kafka.bootstrap.servers": "broker.invalid:9092"}
    producer_options = {
        "kafka.acks": "all",
        "kafka.linger.ms": "10",
        "kafka.retries": "5",
    }
    consumer_options = {"subscribe": "asks,answers", "startingoffsets": "earliest"}
    assert (
        json.loads((tmp_path / "writer.json").read_text())
        == broker_options | producer_options
    )
    cores = get_parallelism(spark)
    batch_options = {
        "minpartitions": str(cores),
        "maxoffsetspertrigger": str(cores * 500_000),
    }
    assert (
        json.loads((tmp_path / "reader.json").read_text())
        == broker_options | consumer_options | batch_options
    )


def test_kafka_reader_waits_for_min_offsets_or_max_delay_unless_draining():
    topics = KafkaTopics("broker.invalid:9092")

    streaming_options = topics.reader_options(
        TriggerConfig(batch_size=50, drain=False), cores=2
    )
    drain_options = topics.reader_options(TriggerConfig(batch_size=50), cores=2)

    assert streaming_options["minOffsetsPerTrigger"] == "50"
    assert (
        streaming_options["maxOffsetsPerTrigger"]
        == drain_options["maxOffsetsPerTrigger"]
        == "1000000"
    )
    assert streaming_options["maxTriggerDelay"] == "15s"
    assert "minOffsetsPerTrigger" not in drain_options


def test_folder_topics_assign_unique_message_positions(spark, tmp_path):
    topics = FolderTopics(str(tmp_path / "topics"))

    for _ in range(2):
        topics.publish(
            encode_call_messages(make_df(spark, [make_call()] * 30, CALL_LOG_SCHEMA))
        )

    assert topics.read(spark).select(*POSITION_FIELDS).distinct().count() == 120


def test_publish_finds_next_offset_without_reading_existing_messages(spark, tmp_path):
    topics = FolderTopics(str(tmp_path / "topics"))
    message_df = encode_call_messages(
        make_df(spark, [make_call(finished_at=None)], CALL_LOG_SCHEMA)
    )
    topics.deliver(messages(spark, [make_message(None, 70)]))
    existing_files = list_data_files(topics.folder)
    topics.publish(message_df)

    with out_of_reach(topics.folder, existing_files):
        topics.publish(message_df.limit(0))
        topics.publish(message_df)

    assert_rows_equal(topics.read(spark).select("offset_no"), [(70,), (71,), (72,)])


def test_s3_options_are_built_from_session_settings():
    settings = {
        "fs.s3a.endpoint": "store.invalid:9000",
        "fs.s3a.connection.ssl.enabled": "false",
    }

    assert build_s3_options(settings.get) == {
        "endpoint_override": "store.invalid:9000",
        "scheme": "http",
    }
    assert build_s3_options({}.get) == {"scheme": "https"}


def test_object_store_settings_are_scoped_to_the_bucket():
    # These are dummy credentials.
    store = ObjectStore(
        "usage", "http://store.invalid:9000", "made-up-id", "made-up-secret"
    )

    assert store.hadoop_settings() == {
        "fs.s3a.bucket.usage.endpoint": "store.invalid:9000",
        "fs.s3a.bucket.usage.endpoint.region": "us-east-1",
        "fs.s3a.bucket.usage.path.style.access": "true",
        "fs.s3a.bucket.usage.connection.ssl.enabled": "false",
        "fs.s3a.bucket.usage.access.key": "made-up-id",
        "fs.s3a.bucket.usage.secret.key": "made-up-secret",
    }
    assert "made-up" not in repr(store)
    default_settings = ObjectStore("usage", "store.invalid").hadoop_settings()
    assert (
        default_settings["fs.s3a.bucket.usage.connection.ssl.enabled"] == "true"
        and len(default_settings) == 4
    )
    with pytest.raises(ValueError, match="both"):
        ObjectStore("usage", "store.invalid", access_key="made-up-id")


def test_lake_supports_s3a_paths(spark, tmp_path):
    """Use Hadoop ViewFS to map the ``s3a`` scheme to a local folder."""
    session = spark.newSession()
    session.conf.set(
        "fs.s3a.impl", "org.apache.hadoop.fs.viewfs.ViewFileSystemOverloadScheme"
    )
    session.conf.set("fs.viewfs.mounttable.usage.link./lake", tmp_path.as_uri())
    lake = ObjectStore("usage", "store.invalid").lake(session, "lake")

    backfill(lake, make_example_events(session))
    transform(lake)

    assert lake.gold.path == "s3a://usage/lake/gold/model_daily"
    assert_rows_equal(lake.gold.read(), EXPECTED_EXAMPLE_GOLD)
    assert len(list_data_files(tmp_path / "gold")) == 3
