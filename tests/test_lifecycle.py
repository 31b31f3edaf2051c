"""Tests for erasure, retention, redrive of rejects and migration. All users and texts are synthetic."""

from __future__ import annotations

import json
from datetime import date
from functools import partial
from hashlib import sha256
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from meterlake.operators import matching
from meterlake.operators.events import Events, find_invalid_timestamps
from meterlake.operators.gold import aggregate_model_daily
from meterlake.operators.sessions import pair_sessions
from meterlake.operators.validation import get_accepted_events, check
from meterlake.plans.erasure import erase_users
from meterlake.plans.incremental import refresh
from meterlake.plans.maintenance import backfill, migrate
from meterlake.plans.redrive import redrive
from meterlake.plans.retention import apply_retention
from meterlake.plans.transform import transform
from meterlake.queries import ingestion, load_reference_sql
from meterlake.schemas import POSITION_FIELDS, SESSION_SCHEMA, TopicNames
from meterlake.session import session_settings
from meterlake.sources.lake import Lake
from meterlake.sources.tables import PartitionedTable
from meterlake.sources.topics import FolderTopics
from meterlake.streaming.ingest import run_ingest
from tests.builders import (
    ABSENT,
    events,
    make_message,
    messages,
    encode_payload,
    prompt,
    response,
)
from tests.compare import (
    assert_rows_equal,
    assert_tables_equal,
    list_data_files,
    run_sql,
)
from tests.test_validation import get_python_parse_status


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def crash_during_table_swap(monkeypatch, target_table: PartitionedTable, job) -> None:
    """Run a job, crashing it after the target table's old partitions are deleted but before they are replaced."""
    overwrite_folders = PartitionedTable.overwrite_folders

    def delete_partitions_and_crash(table, rows, emptied=()):
        if table.path != target_table.path:
            return overwrite_folders(table, rows, emptied)
        table.empty_folders(table.folders_of(rows))
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(
            PartitionedTable, "overwrite_folders", delete_partitions_and_crash
        )
        job()


def count_shuffle_write_rows(spark, job) -> int:
    """Run a job and return the total shuffle records written by its stages."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = filter(
        tracker.getStageInfo, {stage for info in jobs for stage in info.stageIds}
    )
    return sum(store.lastStageAttempt(stage).shuffleWriteRecords() for stage in stages)


def make_time_fields(event_day: int, arrival_day: int | None = None) -> dict:
    return {
        "ts": f"2024-01-{event_day:02}T10:00:00",
        "arrival_date": date(2024, 1, arrival_day or event_day),
    }


def build_lake(lake: Lake, bronze: Events) -> set[str]:
    backfill(lake, bronze)
    transform(lake)
    return list_data_files(lake.root)


def dump_lake_as_text(lake: Lake) -> str:
    tables = (
        pq.ParquetFile(Path(lake.root, name)).read()
        for name in list_data_files(lake.root)
    )
    return repr([table.to_pylist() for table in tables])


@pytest.mark.parametrize("stopped_in", [(), ("gold", "silver", "responses", "prompts")])
def test_erasure_deletes_all_user_data_and_preserves_other_records(
    spark, lake, monkeypatch, stopped_in
):
    erased_user = {"user_id": "leaver"}
    retained = (
        [
            prompt("shared"),
            prompt("misnamed"),
            prompt("apart", **make_time_fields(5)),
            prompt("odd", "unset"),
        ],
        [
            response("shared"),
            response("orphan"),
            response("apart", **make_time_fields(5)),
        ],
    )
    erased = (
        [
            prompt("shared", **erased_user),
            prompt("theirs", **erased_user),
            prompt("apart", "unset", **erased_user),
        ],
        [
            response("theirs", **make_time_fields(2)),
            response("theirs", "unset"),
            response("misnamed", **erased_user),
        ],
    )
    files_before = build_lake(
        lake, events(spark, retained[0] + erased[0] * 2, retained[1] + erased[1])
    )
    requests_df = spark.createDataFrame(
        [("leaver",), ("leaver",), ("U1",), (None,)], "user_id string"
    )

    for table in stopped_in:
        crash_during_table_swap(
            monkeypatch, getattr(lake, table), lambda: erase_users(lake, requests_df)
        )
    assert erase_users(lake, requests_df) == (0 if stopped_in else 9)

    remaining = events(spark, *retained)
    columns = ["kind", "prompt_id", "ts", "user_id"]
    assert_tables_equal(
        lake.bronze().stacked().select(columns), remaining.stacked().select(columns)
    )
    assert_tables_equal(
        lake.silver.read().select(*SESSION_SCHEMA), pair_sessions(remaining)
    )
    assert_tables_equal(lake.quarantine.read(), find_invalid_timestamps(remaining))
    assert_tables_equal(
        lake.gold.read(), aggregate_model_daily(pair_sessions(remaining))
    )
    assert "leaver" not in dump_lake_as_text(
        lake
    ) and "theirs" not in dump_lake_as_text(lake)
    assert not list(Path(lake.root).rglob("*=2024-01-02"))
    files_after = list_data_files(lake.root)
    assert len(files_before & files_after) == 4 and all(
        "2024-01-05" in name for name in files_before & files_after
    )
    assert (
        erase_users(lake, requests_df) == 0
        and list_data_files(lake.root) == files_after
    )


@pytest.mark.parametrize("leaving, crowded_filter", [(2, False), (100, True)])
def test_erasure_preserves_other_calls_without_shuffling_them(
    spark, lake, monkeypatch, leaving, crowded_filter
):
    retained_ids = [f"other {n}" for n in range(2_000)]
    erased_ids = [f"theirs {n}" for n in range(leaving)]
    retained = [prompt("odd", "unset"), *map(prompt, retained_ids)], [
        *map(response, retained_ids)
    ]
    prompts = [prompt(prompt_id, user_id="leaver") for prompt_id in erased_ids]
    responses = [response(erased_ids[0], "unset"), *map(response, erased_ids)]
    files_before = build_lake(
        lake, events(spark, retained[0] + prompts, retained[1] + responses)
    )
    requests_df = spark.createDataFrame([("leaver",)], "user_id string")
    if crowded_filter:
        monkeypatch.setattr(matching, "word_index_bits", lambda heap: 1)

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffled_rows = count_shuffle_write_rows(
            spark, lambda: erase_users(lake, requests_df)
        )

    # A saturated Bloom filter returns false positives for most other calls, which must still be retained.
    assert (
        (shuffled_rows > len(retained_ids))
        if crowded_filter
        else (0 < shuffled_rows < len(retained_ids) / 4)
    )
    remaining = events(spark, *retained)
    columns = ["kind", "prompt_id", "ts", "user_id"]
    assert_tables_equal(
        lake.bronze().stacked().select(columns), remaining.stacked().select(columns)
    )
    assert_tables_equal(
        lake.silver.read().select(*SESSION_SCHEMA), pair_sessions(remaining)
    )
    assert_tables_equal(lake.quarantine.read(), find_invalid_timestamps(remaining))
    assert_tables_equal(
        lake.gold.read(), aggregate_model_daily(pair_sessions(remaining))
    )
    assert len(list_data_files(lake.root)) <= 2 * len(files_before)


def test_retention_deletes_whole_calls_and_preserves_gold_history(
    spark, lake, monkeypatch
):
    hour = {"arrival_hour": "11"}
    prompts = [
        prompt("old", **make_time_fields(1)),
        prompt("old", "unset"),
        prompt("ahead", **make_time_fields(3, 2)),
    ]
    prompts += [
        prompt("answered late", **make_time_fields(2), **hour),
        prompt("waiting", **make_time_fields(2), **hour),
    ]
    prompts += [prompt("alone", **make_time_fields(2), arrival_hour="12")]
    responses = [
        response("old", **make_time_fields(1)),
        response("answered late", **make_time_fields(2, 3)),
    ]
    files_before = build_lake(lake, events(spark, prompts, responses))
    old_gold_files = {
        name for name in files_before if "gold" in name and "2024-01-03" not in name
    }
    retained_files = {
        name
        for name in files_before
        if "prompts/arrival_date=2024-01-02/arrival_hour=10" in name
    }

    crash_during_table_swap(
        monkeypatch, lake.prompts, lambda: apply_retention(lake, date(2024, 1, 3))
    )
    apply_retention(lake, date(2024, 1, 3))

    bronze_df = lake.bronze().stacked().select("prompt_id")
    assert_rows_equal(bronze_df, [("ahead",), ("answered late",), ("answered late",)])
    assert "'old'" not in dump_lake_as_text(lake) and lake.prompts.stored_days() == [
        "2024-01-02"
    ]
    assert not list(Path(lake.root).rglob("arrival_hour=12"))

    backfill(
        lake,
        events(
            spark,
            [prompt("very late", **make_time_fields(1, 4))],
            [response("ahead", **make_time_fields(4))],
        ),
    )
    for update in (partial(refresh, since=date(2024, 1, 4), load_no=1), transform):
        update(lake, lake.bronze())
        assert lake.silver.stored_days() == ["2024-01-04"]
        assert lake.gold.stored_days() == ["2024-01-01", "2024-01-02", "2024-01-04"]
        assert len(
            old_gold_files | retained_files
        ) == 3 and old_gold_files | retained_files <= list_data_files(lake.root)


def test_redrive_repairs_known_errors_idempotently(spark, lake, tmp_path, monkeypatch):
    text = "write to someone@example.org"
    payloads = [
        b"\xef\xbb\xbf" + encode_payload(prompt("marked", region="north")),
        encode_payload(
            prompt("shouted", event_type="É PROMPT", prompt=text, prompt_hash=ABSENT)
        ),
        encode_payload(response("misrouted")),
        b"\xef\xbb\xbf" * 2 + encode_payload(prompt()),
        encode_payload(prompt(prompt_hash=None)),
        encode_payload(prompt(prompt=ABSENT, prompt_hash=ABSENT)),
        None,
        encode_payload(prompt("fine")),
    ]
    topics = FolderTopics(str(tmp_path / "topics"))
    topics.deliver(
        messages(
            spark,
            [make_message(payload, offset) for offset, payload in enumerate(payloads)],
        )
    )
    run_ingest(topics, lake)

    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(PartitionedTable, "rewrite_folders")
        redrive(lake, topics.read(spark))
    assert [redrive(lake, topics.read(spark)) for _ in range(2)] == [3, 0]

    fingerprint = sha256(text.encode()).hexdigest()[:16]
    bronze_df = lake.bronze().stacked()
    assert_rows_equal(
        bronze_df.selectExpr("offset_no", "event_type", "prompt_hash", "extra.region"),
        [
            (0, "prompt", "h1", '"north"'),
            (1, "É prompt", fingerprint, None),
            (2, "response", None, None),
            (7, "prompt", "h1", None),
        ],
    )
    assert lake.responses.folders_of(lake.responses.read()) == {("2024-01-05", "07")}
    assert_rows_equal(lake.rejects.read().select("offset_no"), [(3,), (4,), (5,), (6,)])
    assert "someone@" not in dump_lake_as_text(
        lake
    ) and "write to [REDACTED_EMAIL]" in dump_lake_as_text(lake)


def test_migration_preserves_undeclared_fields_and_counts_cast_failures(lake, tmp_path):
    flags = {
        "toxicity": True,
        "pii_leak": "maybe",
        "jailbreak": True,
        "review": {"score": 0.5},
    }
    legacy_responses = [
        response(
            "a",
            flags=flags,
            client={"hops": [1], "name": "x"},
            Model="b",
            cache_hit=None,
        ),
        response(
            "b", tokens_out="unknown", http_status=200.5, flags="none", **{"a.`b`": 1}
        ),
    ]
    for index, event in enumerate([prompt(), *legacy_responses]):
        kind = "responses" if index else "prompts"
        folder = tmp_path / "old [1]" / kind / "date=2024-01-05" / "hour=07"
        folder.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist([event]).drop_columns(
            ["arrival_date", "arrival_hour"]
        )
        pq.write_table(table, folder / f"{index}.parquet")

    assert migrate(lake, str(tmp_path / "old [1]")) == 3

    first, second = lake.responses.read().orderBy("prompt_id").collect()
    assert tuple(first.flags) == (True, None, None) and first.model == "m-4.1"
    assert first.extra == {"client": '{"hops":[1],"name":"x"}', "Model": '"b"'}
    expected_extra_flags = {
        "pii_leak": '"maybe"',
        "jailbreak": "true",
        "review": '{"score":0.5}',
    }
    assert first.extra_flags == expected_extra_flags
    assert (second.tokens_out, second.http_status, second.arrival_hour) == (
        None,
        None,
        "07",
    )
    expected_extra = {
        "tokens_out": '"unknown"',
        "http_status": "200.5",
        "flags": '"none"',
        "a.`b`": "1",
    }
    assert second.extra == expected_extra


def test_redrive_recovers_only_rejects_that_pass_validation_after_repair(spark, export):
    def repair_message(row: dict) -> dict:
        payload = row["payload"] and row["payload"].removeprefix(b"\xef\xbb\xbf")
        event = json.loads(payload) if get_python_parse_status(payload) == "ok" else {}
        if not isinstance(event.get("event_type"), str):
            return row
        event["event_type"] = event["event_type"].encode().lower().decode()
        is_prompt = "prompt" in event["event_type"]
        if is_prompt and isinstance(event.get("prompt"), str):
            event.setdefault(
                "prompt_hash", sha256(event["prompt"].encode()).hexdigest()[:16]
            )
        return {
            **row,
            "topic": TopicNames()[not is_prompt],
            "payload": encode_payload(event),
        }

    result_df = ingestion.redrive_rejects(spark, export)

    rejects_join_sql = f"SEMI JOIN ({load_reference_sql('rejected_events')}) USING ({', '.join(POSITION_FIELDS)})"
    rejects = run_sql(export, f"FROM broker_messages {rejects_join_sql}")
    assert_tables_equal(
        result_df.select(*POSITION_FIELDS), rejects.select(list(POSITION_FIELDS))
    )
    accepted_df = get_accepted_events(
        check(messages(spark, list(map(repair_message, rejects.to_pylist()))))
    )
    columns = [
        "offset_no",
        "kind",
        "event_type",
        "prompt_id",
        "prompt_hash",
        "total_cost_usd",
    ]
    assert_tables_equal(
        result_df.where("recovered").select(columns), accepted_df.select(columns)
    )
