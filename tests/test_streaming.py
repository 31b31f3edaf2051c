"""Streaming jobs match batch results regardless of event order, batching and restarts."""

from __future__ import annotations

import time
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import spark_partition_id

from meterlake.operators.events import Events
from meterlake.operators.validation import get_accepted_events, check
from meterlake.queries import ingestion, load_reference_sql
from meterlake.schemas import EVENT_HOUR_FIELDS, POSITION_FIELDS, to_ddl
from meterlake.session import get_parallelism
from meterlake.sources.archive import TABLES, Archive
from meterlake.sources.tables import PartitionedTable
from meterlake.sources.topics import FolderTopics, TriggerConfig
from meterlake.sources.workspace import stage
from meterlake.streaming import (
    daily_close,
    dedup,
    error_windows,
    live_gold,
    pairing,
    quota,
    visits,
)
from meterlake.streaming.ingest import BronzeWriter, ingest, run_ingest, running_ingest
from meterlake.streaming.job import StreamJob
from tests.builders import events, make_message, messages, prompt, response
from tests.compare import (
    assert_rows_equal,
    assert_tables_equal,
    list_data_files,
    out_of_reach,
    collect_rows,
    run_sql,
)


@pytest.fixture
def shuffled(spark, odd_archive, tmp_path):
    """Return a function that streams an edge-case archive table in three randomized batches."""

    def stream_table(name: str):
        table = pq.read_table(Path(odd_archive, f"{name}.parquet"))
        indices = Random(11).sample(range(table.num_rows), table.num_rows)
        (tmp_path / name).mkdir()
        for batch in range(3):
            pq.write_table(
                table.take(indices[batch::3]), tmp_path / name / f"{batch}.parquet"
            )
        reader = spark.readStream.schema(to_ddl(TABLES[name])).option(
            "maxFilesPerTrigger", 1
        )
        return reader.parquet(str(tmp_path / name))

    return stream_table


@pytest.fixture
def expect(odd_archive):
    return lambda df, query_name: assert_tables_equal(
        df, run_sql(odd_archive, load_reference_sql(query_name))
    )


@pytest.fixture
def topics(tmp_path) -> FolderTopics:
    (tmp_path / "topics").mkdir()
    return FolderTopics(str(tmp_path / "topics"))


def run_with_batch_replay(job: StreamJob) -> None:
    """Fail the job between writing and committing its second batch, then restart it."""

    def write_then_fail(batch):
        job.handle(batch)
        if batch.number == 1:
            raise RuntimeError("stopped for the test")

    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        replace(job, handle=write_then_fail).drain()
    job.drain()


@pytest.fixture
def send(spark, topics):
    """Return a function that publishes events with sequential offsets."""
    offsets = iter(range(9999))

    def publish(*payloads, **overrides) -> None:
        rows = [
            make_message(payload, next(offsets), **overrides) for payload in payloads
        ]
        topics.deliver(messages(spark, rows).coalesce(1))

    return publish


def test_ingest_writes_each_message_exactly_once(lake, shuffled, odd_archive):
    run_with_batch_replay(ingest(shuffled("broker_messages"), lake))

    offsets_sql = f"SELECT topic, partition_no, offset_no FROM ({load_reference_sql('stored_messages')})"
    for kind, table in lake.stores().items():
        expected = run_sql(odd_archive, f"{offsets_sql} WHERE kind = '{kind}'")
        assert_tables_equal(table.read().select(*POSITION_FIELDS), expected)


def test_ingest_recovers_from_partially_written_batch(spark, lake, topics, monkeypatch):
    topics.deliver(
        messages(
            spark,
            [make_message(prompt()), make_message(response()), make_message(b"{", 1)],
        )
    )
    append_missing = PartitionedTable.append_missing

    def fail_for_responses(table, rows, key):
        if table.path == lake.responses.path:
            raise RuntimeError("stopped for the test")
        append_missing(table, rows, key)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(PartitionedTable, "append_missing", fail_for_responses)
        ingest(topics.stream(spark), lake, run_no=1).drain()
    ingest(topics.stream(spark), lake, run_no=2).drain()

    for table, run_no in zip(lake.stores().values(), (1, 2, 1)):
        assert_rows_equal(table.read().select("run_no"), [(run_no,)])
        (file_path,) = list_data_files(table.path)
        assert file_path.startswith("arrival_date=2024-01-05/arrival_hour=07/")


def test_running_ingest_flushes_on_interval_and_on_shutdown(spark, lake, topics):
    sent, deadline = [], time.monotonic() + 120

    def send_and_check_stop(seconds: float) -> bool:
        assert time.monotonic() < deadline, "the first message was never flushed"
        time.sleep(seconds)
        if not sent or lake.prompts.stored_days():
            sent.append(make_message(prompt(f"p{len(sent)}"), len(sent)))
            topics.deliver(messages(spark, sent[-1:]))
        return len(sent) == 2

    job = ingest(topics.stream(spark, TriggerConfig(batch_size=1, drain=False)), lake)
    job.run_until(send_and_check_stop, poll_seconds=1)

    assert_rows_equal(lake.prompts.read().select("prompt_id"), [("p0",), ("p1",)])
    assert not spark.streams.active


def test_live_gold_matches_reference(lake, shuffled, expect):
    run_with_batch_replay(
        live_gold.maintain_live_gold(shuffled("broker_messages"), lake)
    )

    expect(live_gold.live_gold_table(lake).read(), "stream_gold_upsert")


def test_live_gold_moves_request_to_late_response_date(spark, lake, topics):
    job = live_gold.maintain_live_gold(topics.stream(spark), lake)
    gold_table = live_gold.live_gold_table(lake)
    topics.deliver(messages(spark, [make_message(prompt())]))
    job.drain()
    assert_rows_equal(
        gold_table.read(), [(date(2024, 1, 1), "m-4.1", 1, None, 0.0, 1.0)]
    )

    topics.deliver(messages(spark, [make_message(response(ts="2024-01-03T00:00:00Z"))]))
    job.drain()

    assert_rows_equal(
        gold_table.read(), [(date(2024, 1, 3), "m-4.1", 1, 100, 0.001, 0.0)]
    )
    assert gold_table.stored_days() == ["2024-01-03"]


def test_stream_join_matches_reference(lake, shuffled, expect):
    streams = Events(shuffled("bronze_prompts"), shuffled("bronze_responses"))
    run_with_batch_replay(pairing.join_streams(streams, lake))

    expect(pairing.read_live_sessions(lake), "stream_sessions_with_timeout")


def test_deduplicated_responses_match_reference(lake, shuffled, expect):
    run_with_batch_replay(
        dedup.deduplicate_responses(shuffled("bronze_responses"), lake)
    )

    expect(
        dedup.unique_responses_table(lake).read().drop(*EVENT_HOUR_FIELDS),
        "stream_dedup_responses",
    )


def test_error_windows_match_reference(lake, shuffled, expect):
    run_with_batch_replay(
        error_windows.monitor_errors(shuffled("bronze_responses"), lake)
    )

    expect(
        error_windows.error_windows_table(lake).read().drop("day"),
        "stream_error_windows",
    )


def test_quota_alerts_match_reference(lake, shuffled, expect):
    run_with_batch_replay(quota.monitor_quotas(shuffled("bronze_responses"), lake))

    expect(quota.quota_alerts_table(lake).read(), "stream_quota_alerts")


def test_visits_match_reference(lake, shuffled, expect):
    run_with_batch_replay(visits.track_visits(shuffled("bronze_prompts"), lake))

    expect(visits.read_visits(lake), "stream_user_visits")


def test_late_prompt_merges_into_visit_ending_days_later(spark, lake, topics):
    start = datetime(2024, 1, 1)
    step = timedelta(minutes=30)
    job = visits.track_visits(get_accepted_events(check(topics.stream(spark))), lake)

    for steps in ([n for n in range(240) if n != 10], [10], [60]):
        rows = [make_message(prompt(ts=(start + n * step).isoformat())) for n in steps]
        topics.deliver(messages(spark, rows))
        job.drain()

    assert_rows_equal(
        visits.read_visits(lake), [("u1", start, start + 239 * step, 241, 1)]
    )


def test_daily_close_is_independent_of_batch_boundaries(
    spark, lake, odd_archive, expect
):
    close = daily_close.DailyClose(lake)
    run_with_batch_replay(close.job(Archive(spark, odd_archive).replay_messages(4)))

    expect(close.report(), "stream_late_drops")
    event_count = close.report().toPandas().filter(like="_events").to_numpy().sum()
    assert (
        event_count
        == get_accepted_events(check(Archive(spark, odd_archive).messages())).count()
    )


def test_closed_day_is_immutable_and_its_pending_events_are_evicted(
    spark, lake, topics
):
    close = daily_close.DailyClose(lake, lateness=timedelta(hours=1))
    job = close.job(topics.stream(spark))
    offsets = iter(range(99))

    def send_and_drain(*arrivals: tuple[dict, datetime]) -> None:
        rows = [
            make_message(event, next(offsets), arrived_at=ts) for event, ts in arrivals
        ]
        topics.deliver(messages(spark, rows))
        job.drain()

    before_cutoff = datetime(2024, 1, 2, 0, 59)
    cutoff = datetime(2024, 1, 2, 1)
    send_and_drain(
        (prompt(), before_cutoff),
        (prompt("ahead", "2024-02-01T00:00:00"), before_cutoff),
    )
    assert not close.published.exists()
    send_and_drain((prompt("unset", "unset"), cutoff))
    published_files = list_data_files(close.published.path)
    next_week = datetime(2024, 1, 9, 12)
    send_and_drain(
        (response(), before_cutoff), (prompt("new", next_week.isoformat()), next_week)
    )

    assert_rows_equal(
        close.published.read(), [(date(2024, 1, 1), "m-4.1", 1, None, 0.0, 1.0)]
    )
    assert list_data_files(close.published.path) == published_files
    diverted_df = close.diverted.read().select("prompt_id", "reason")
    assert_rows_equal(
        diverted_df, [("ahead", "early"), ("unset", "unreadable"), ("p1", "late")]
    )
    assert close.pending.stored_days() == ["2024-01-09"]


def test_unmatchable_response_is_diverted_with_its_cost(spark, lake, topics, send):
    def send_on_time(
        make_event, event_ts: datetime, prompt_id: str, **overrides
    ) -> None:
        send(
            make_event(prompt_id, event_ts.isoformat(), **overrides),
            arrived_at=event_ts,
        )

    for prompt_id in ("two days", "after the close", "before the close"):
        send_on_time(prompt, datetime(2024, 1, 1, 10), prompt_id)
    send_on_time(
        response, datetime(2024, 1, 2, 5, 59), "before the close", total_cost_usd=1.0
    )
    send_on_time(
        response, datetime(2024, 1, 2, 7), "after the close", total_cost_usd=2.0
    )
    send_on_time(response, datetime(2024, 1, 3, 12), "two days", total_cost_usd=5.0)
    send_on_time(response, datetime(2024, 1, 4, 6), "still open", total_cost_usd=7.0)
    close = daily_close.DailyClose(lake)

    close.job(topics.stream(spark)).drain()

    assert_rows_equal(
        close.report().drop(
            "model", "late_events", "early_events", "unreadable_events"
        ),
        [
            (date(2024, 1, 1), 2, None, 0.0, 1.0, 3, 0, 0, 0, 0.0, 0.0),
            (date(2024, 1, 2), 1, 100, 1.0, 0.0, 1, 0, 1, 0, 0.0, 2.0),
            (date(2024, 1, 3), None, None, None, None, 0, 0, 0, 1, 0.0, 5.0),
            (date(2024, 1, 4), None, None, None, None, 0, 1, 0, 0, 7.0, 0.0),
        ],
    )


def test_running_ingest_flushes_when_batch_size_is_reached(lake, topics, send):
    row_counts = []
    with running_ingest(
        topics, lake, TriggerConfig(batch_size=4, flush_seconds=3600)
    ) as query:
        for message_count in (3, 1, 17, 2):
            send(*[prompt()] * message_count)
            query.processAllAvailable()
            row_counts.append(lake.prompts.read_or_empty().count())

    assert row_counts == [0, 4, 21, 21]
    assert lake.prompts.read().select("offset_no").distinct().count() == 23
    assert lake.prompts.read().count() == 23 and not list_data_files(lake.waiting.path)


def test_partial_batch_is_written_after_flush_interval(lake, topics, send):
    deadline = time.monotonic() + 120
    with running_ingest(topics, lake, TriggerConfig(batch_size=1000, flush_seconds=1)):
        send(prompt())
        while not lake.prompts.stored_days():
            assert time.monotonic() < deadline, "the message was never flushed"
            time.sleep(0.2)

    assert lake.prompts.read().count() == 1


def test_buffer_survives_crash_and_omits_rejected_payloads(spark, lake, topics, send):
    send(prompt("a"), prompt("refused", team=None))
    job = BronzeWriter(lake, batch_size=9).job(topics.stream(spark), topics.names)
    job.drain()
    send(prompt("b"))

    def write_then_fail(batch):
        job.handle(batch)
        raise RuntimeError("stopped for the test")

    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        replace(job, handle=write_then_fail).drain()
    assert_rows_equal(
        lake.waiting.read().select("prompt_id"), [("a",), ("b",), (None,)]
    )
    run_ingest(topics, lake)

    assert_rows_equal(lake.prompts.read().select("prompt_id"), [("a",), ("b",)])
    assert lake.rejects.read().count() == 1


def test_backlog_is_drained_in_bounded_batches(spark, lake, topics, send):
    for _ in range(3):
        send(prompt(), prompt())
    job = ingest(replace(topics, bytes_per_core=1).stream(spark), lake)
    batch_sizes = []

    replace(job, handle=lambda batch: batch_sizes.append(batch.size)).drain()

    assert batch_sizes == [2, 2, 2]


def test_size_trigger_bounds_lag_during_archive_replay(spark, export):
    counts_sql = f"SELECT kind, count(*) FROM ({load_reference_sql('accepted_messages')}) GROUP BY kind"
    totals = dict(collect_rows(run_sql(export, counts_sql)))

    rows = ingestion.stream_size_trigger(spark, export).collect()

    assert len({(row.delivery_no, row.kind) for row in rows}) == len(rows) == 6
    for row in rows:
        assert (
            0 <= row.accepted_rows - row.stored_rows < 50
            and row.final_rows == totals[row.kind]
        )
        assert (row.accepted_rows == row.final_rows) == (row.delivery_no == 3)


def test_live_gold_reads_only_events_that_join_to_the_batch(spark, lake, topics, send):
    job = live_gold.maintain_live_gold(topics.stream(spark), lake)
    send(*(prompt(f"old{n}") for n in range(20)), response("hot"))
    job.drain()
    historical_files = list_data_files(lake.root)
    send(prompt("new", "2024-01-02T10:00:00"))
    job.drain()

    with out_of_reach(lake.root, historical_files):
        send(response("new", "2024-01-02T10:00:01"), response("hot"))
        job.drain()

    gold_df = live_gold.live_gold_table(lake).read().select("requests", "error_rate")
    assert_rows_equal(gold_df, [(20, 1.0), (1, 0.0)])


def test_usage_log_is_read_only_for_new_alert_or_earlier_event(
    spark, lake, topics, send
):
    job = quota.monitor_quotas(
        get_accepted_events(check(topics.stream(spark))), lake, quota=60
    )
    usage_log_path = f"{lake.root}/live/token_usage"
    alerts = quota.quota_alerts_table(lake)

    def send_usage(user_id: str, *hours: int) -> None:
        send(
            *(
                response(ts=f"2024-01-01T{hour:02}:00:00", user_id=user_id)
                for hour in hours
            )
        )

    send_usage("above", 5, 6, 7)
    send_usage("exactly", 5)
    job.drain()
    with out_of_reach(usage_log_path, list_data_files(usage_log_path)):
        send_usage("above", 8)
        send_usage("exactly", 4)
        job.drain()
    assert_rows_equal(
        alerts.read().drop("day"), [("above", 120, 4, datetime(2024, 1, 1, 7))]
    )

    send_usage("above", 1)
    job.drain()
    assert_rows_equal(
        alerts.read().drop("day"), [("above", 150, 5, datetime(2024, 1, 1, 6))]
    )


@pytest.mark.parametrize(
    ("start", "event", "table", "rows"),
    [
        (visits.track_visits, prompt, visits.visits_table, 2),
        (dedup.deduplicate_responses, response, dedup.unique_responses_table, 3),
    ],
)
def test_batch_skips_unaffected_hour_partitions(
    spark, lake, topics, send, start, event, table, rows
):
    job = start(get_accepted_events(check(topics.stream(spark))), lake)
    send(event(ts="2024-01-01T08:00:00"), event(ts="2024-01-01T11:50:00"))
    job.drain()

    with out_of_reach(
        lake.root, {path for path in list_data_files(lake.root) if "hour=08" in path}
    ):
        send(event(ts="2024-01-01T11:50:00"), event(ts="2024-01-01T12:20:00"))
        job.drain()

    assert len(table(lake).read().collect()) == rows


def test_interval_join_bounds_partition_skew_for_hot_key(spark):
    event_ts_expr = "TIMESTAMP_NTZ'2024-01-01 10:00:00' + make_dt_interval(0, 0, 0, n / 100) AS event_ts"
    skewed_events = events(spark, [prompt()], [response()]).each(
        lambda df: df.selectExpr("*", "explode(sequence(1, 3000)) AS n").selectExpr(
            "*", event_ts_expr, "1L AS copies", "0L AS batch_no"
        )
    )

    sessions_df = pairing._interval_join(skewed_events, pairing.JoinTimeBounds(), stage)

    partition_sizes = [
        count
        for _, count in sessions_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3000**2 and max(partition_sizes) <= 2 * sum(
        partition_sizes
    ) / get_parallelism(spark)


def test_join_time_bounds_are_inclusive(spark, lake, topics, send):
    prompt_ts = datetime(2024, 1, 1, 10)
    epsilon = timedelta(microseconds=1)
    delays = [timedelta(minutes=-5), timedelta(hours=1)]
    delays += [delays[0] - epsilon, delays[1] + epsilon]
    job = pairing.join_streams(
        Events.unstack(get_accepted_events(check(topics.stream(spark)))), lake
    )
    send(*(prompt(f"p{n}", prompt_ts.isoformat()) for n in range(3)))
    job.drain()

    send(
        *(
            response(f"p{min(n, 2)}", (prompt_ts + delay).isoformat())
            for n, delay in enumerate(delays)
        )
    )
    job.drain()

    sessions_df = pairing.read_live_sessions(lake).select("prompt_id", "http_status")
    assert_rows_equal(sessions_df, [("p0", 200), ("p1", 200), ("p2", None)])
