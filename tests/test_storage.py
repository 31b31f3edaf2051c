"""Tests for table storage and maintenance, including recovery from interrupted jobs."""

from __future__ import annotations

import shutil
import time
from contextlib import ExitStack
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, raise_error

from meterlake.plans.maintenance import (
    backfill,
    compact,
    get_partition_sizes,
    scrub_leaked_pii,
)
from meterlake.schemas import ARRIVAL_FIELDS, FLAGS_TYPE
from meterlake.session import session_settings
from meterlake.sources import workspace
from meterlake.sources.drifted import read_with_schema_drift
from meterlake.sources.tables import PartitionedTable
from tests.builders import events, prompt, response
from tests.compare import (
    assert_rows_equal,
    list_data_files,
    get_physical_plan,
    collect_rows,
)

DAY = date(2024, 1, 1)


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def crash_during_swap(monkeypatch, job) -> None:
    """Run a job and crash it after old partitions are deleted but before new ones are written."""

    def delete_partitions_and_crash(table, df, emptied=()):
        table.empty_folders(table.folders_of(df))
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(
            PartitionedTable, "overwrite_folders", delete_partitions_and_crash
        )
        job()


def read_prompt_ids(table: PartitionedTable) -> list[str]:
    return sorted(row[0] for row in collect_rows(table.read().select("prompt_id")))


@pytest.fixture
def fragmented(spark, lake) -> PartitionedTable:
    """Return a table with three files in hour 07 (two holding the same row) and one in hour 08."""
    for prompt_id, hour in [("a", "07"), ("a", "07"), ("b", "07"), ("c", "08")]:
        backfill(
            lake, events(spark, [prompt(prompt_id, arrival_hour=hour, region="north")])
        )
    return lake.prompts


def test_empty_batch_writes_no_data(spark, lake):
    backfill(lake, events(spark, []))

    assert not list_data_files(lake.root)
    assert lake.prompts.read().isEmpty()
    assert compact(lake.prompts) == compact(lake.rejects) == 0


def test_uncommitted_files_are_excluded_from_table(spark, lake):
    backfill(lake, events(spark, [prompt("a")]))
    table_path = Path(lake.prompts.path)
    task_output_dir = table_path / "_temporary/0/task_202401010000000000_0001_m_000000"
    (data_file,) = list_data_files(table_path)
    (task_output_dir / data_file).parent.mkdir(parents=True)
    shutil.copy(
        table_path / data_file,
        (task_output_dir / data_file).with_name("part-uncommitted.parquet"),
    )

    backfill(lake, events(spark, [prompt("b")]))

    assert read_prompt_ids(lake.prompts) == ["a", "b"]


def test_compaction_rewrites_only_fragmented_partitions(fragmented):
    original_rows = collect_rows(fragmented.read())
    untouched_files = {
        name for name in list_data_files(fragmented.path) if "=08" in name
    }

    assert compact(fragmented, before=DAY) == 0
    assert compact(fragmented) == 1

    assert_rows_equal(fragmented.read(), original_rows)
    assert_rows_equal(
        get_partition_sizes(fragmented).drop("bytes"), [(DAY, "07", 1), (DAY, "08", 1)]
    )
    assert untouched_files < list_data_files(fragmented.path)
    assert compact(fragmented) == 0 and not fragmented.leftovers()


def test_large_partition_is_compacted_into_multiple_files(spark, lake):
    table = lake.table("numbers", {"id": "bigint", "day": "date"}, "day")
    df = spark.range(50_000, numPartitions=20).withColumn("day", lit(DAY))
    df.write.partitionBy("day").parquet(table.path)

    compact(table, target_bytes=get_partition_sizes(table).first()["bytes"] // 6 + 1)

    assert 1 < len(list_data_files(table.path)) <= 6
    assert collect_rows(table.read().agg(count("id"), count_distinct("id"))) == [
        (50_000, 50_000)
    ]


def test_interrupted_compaction_recovers_on_next_run(fragmented, monkeypatch):
    crash_during_swap(monkeypatch, lambda: compact(fragmented))
    assert read_prompt_ids(fragmented) == ["c"]

    compact(fragmented)

    assert read_prompt_ids(fragmented) == ["a", "a", "b", "c"]
    assert len(list_data_files(fragmented.path)) == 2


def test_failed_rewrite_preserves_table_and_cleans_up_staging(fragmented):
    failing_df = fragmented.read().withColumn(
        "prompt", raise_error("stopped").cast("string")
    )

    with pytest.raises(Exception, match="stopped"):
        fragmented.rewrite_folders(failing_df, fragmented.folders_of(failing_df))

    assert (
        read_prompt_ids(fragmented) == ["a", "a", "b", "c"]
        and not fragmented.leftovers()
    )


def test_rows_appended_after_interrupted_compaction_are_preserved(
    spark, lake, fragmented, monkeypatch
):
    crash_during_swap(monkeypatch, lambda: compact(fragmented))

    backfill(lake, events(spark, [prompt("other day", arrival_date=date(2024, 1, 2))]))
    assert read_prompt_ids(fragmented) == ["c", "other day"]
    backfill(lake, events(spark, [prompt("same hour", arrival_hour="07")]))
    compact(fragmented)

    assert read_prompt_ids(fragmented) == ["a", "a", "b", "c", "other day", "same hour"]


def test_scrub_removes_leaked_pii_from_all_files(spark, lake):
    # The leaked text is synthetic test data.
    prompts = [
        *[prompt("leak", prompt="home address", arrival_hour="07")] * 2,
        prompt("neighbour", arrival_hour="07"),
        prompt("elsewhere", arrival_hour="08"),
    ]
    leak_flags = {"leak": True, "neighbour": None, "elsewhere": False}
    responses = [
        response(prompt_id, "", flags={"pii_leak": leak})
        for prompt_id, leak in leak_flags.items()
    ]
    backfill(lake, events(spark, prompts, responses * 2))
    untouched_files = {
        name for name in list_data_files(lake.prompts.path) if "=08" in name
    }

    assert scrub_leaked_pii(lake.prompts, lake.responses.read()) == 1

    unchanged_rows = [("neighbour", "hello there"), ("elsewhere", "hello there")]
    assert_rows_equal(
        lake.prompts.read().select("prompt_id", "prompt"),
        [("leak", "")] * 2 + unchanged_rows,
    )
    arrow_tables = (
        pq.ParquetFile(Path(lake.root, name)).read()
        for name in list_data_files(lake.root)
    )
    assert not any("home address" in repr(table.to_pylist()) for table in arrow_tables)
    assert untouched_files < list_data_files(lake.prompts.path)
    assert scrub_leaked_pii(lake.prompts, lake.responses.read()) == 0


def test_files_with_schema_drift_are_cast_to_target_schema(spark, tmp_path):
    batches = [
        {
            "status": [200],
            "cost": [1],
            "region": ["north"],
            "flags": [{"pii_leak": True}],
        },
        {"status": ["429", "120.0", "slow", None], "cost": ["0.5", "free", None, None]},
        {"status": [500.0, 0.5, 1e15], "cost": [0.1, 1e-7, 2.0], "region": [None] * 3},
        {
            "status": [True],
            "cost": [False],
            "flags": [{"toxicity": "true", "new": 1}],
            "x": [[1]],
        },
    ]
    partition_dir = tmp_path / "arrival_date=2024-01-01" / "arrival_hour=07"
    partition_dir.mkdir(parents=True)
    for index, columns in enumerate(batches):
        pq.write_table(pa.table(columns), partition_dir / f"{index}.parquet")
    schema = {
        "status": "bigint",
        "cost": "double",
        "region": "string",
        "flags": FLAGS_TYPE,
    }

    df = read_with_schema_drift(spark, str(tmp_path), {**schema, **ARRIVAL_FIELDS})

    status_cost_pairs = [
        (429, 0.5),
        (120, None),
        (None, None),
        (None, None),
        (500, 0.1),
        (None, 1e-7),
    ]
    assert_rows_equal(
        df.select("status", "cost", "region", "flags.toxicity", "flags.pii_leak"),
        [
            (200, 1.0, "north", None, True),
            (1, 0.0, None, True, None),
            *(
                (*pair, None, None, None)
                for pair in [*status_cost_pairs, (10**15, 2.0)]
            ),
        ],
    )
    assert_rows_equal(df.select(*ARRIVAL_FIELDS).distinct(), [(DAY, "07")])
    assert df.agg(F.sum("unconverted")).first()[0] == 3
    assert "Scan parquet" in get_physical_plan(df) and "Arrow" not in get_physical_plan(
        df
    )


def test_null_filling_missing_column_is_fast_with_long_path(spark, tmp_path):
    nested_dir = tmp_path.joinpath(*["x" * 200] * 10)
    nested_dir.mkdir(parents=True)
    pq.write_table(pa.table({"status": [200] * 2_000}), nested_dir / "0.parquet")
    df = read_with_schema_drift(
        spark, str(tmp_path), {"status": "bigint", "region": "string"}
    )

    start_time = time.monotonic()
    rows = collect_rows(df)

    assert time.monotonic() - start_time < 20
    assert rows == [(200, None, 0)] * 2_000


def test_scratch_uses_shared_dir_and_cleans_up_on_exit(spark):
    with workspace.scratch(spark) as stage:
        file_uri, *_ = stage(spark.range(5)).inputFiles()
        local_path = Path(file_uri.removeprefix("file://"))
        assert (
            workspace.get_shared_dir(spark).removeprefix("file:") in file_uri
            and local_path.exists()
        )

    assert not local_path.exists()


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_session_settings_are_restored_after_failure(spark):
    overrides = {"spark.sql.shuffle.partitions": "3", "meterlake.unset": "x"}

    with pytest.raises(SimulatedCrash), session_settings(spark, overrides):
        raise SimulatedCrash

    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]


@pytest.mark.parametrize("values", ["xx", "12"])
def test_session_settings_persist_until_last_overlapping_context_exits(spark, values):
    first, second = (
        session_settings(spark, {"meterlake.unset": value}) for value in values
    )

    with ExitStack() as stack:
        with first:
            stack.enter_context(second)
        assert spark.conf.get("meterlake.unset") == values[1]

    assert spark.conf.get("meterlake.unset", None) is None
