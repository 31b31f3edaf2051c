"""Tests for full rebuilds and incremental refreshes of the Silver and Gold tables."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.errors import AnalysisException

from meterlake.operators.encoding import as_bronze
from meterlake.operators.gold import aggregate_model_daily
from meterlake.operators.sessions import build_counted_sessions, pair_sessions
from meterlake.plans import incremental
from meterlake.plans.end_to_end import ingest_and_transform
from meterlake.plans.maintenance import backfill
from meterlake.plans.transform import transform
from meterlake.queries import load_reference_sql
from meterlake.session import session_settings
from meterlake.sources.archive import Archive
from tests.builders import (
    EXPECTED_EXAMPLE_GOLD,
    events,
    prompt,
    response,
    make_example_events,
)
from tests.compare import (
    assert_rows_equal,
    assert_tables_equal,
    list_data_files,
    get_physical_plan,
    collect_rows,
    run_sql,
)

LATE_ARRIVAL_DATE = date(2024, 1, 9)
LATE_RESPONSE = response("p6", "2024-01-04T00:00:00", arrival_date=LATE_ARRIVAL_DATE)
GOLD_AFTER_LATE_RESPONSE = [
    *EXPECTED_EXAMPLE_GOLD[:3],
    (date(2024, 1, 4), "m-mini", 1, 100, 0.001, 0.0),
]
DAYS_AFTER_LATE_RESPONSE = ["2024-01-01", "2024-01-02", "2024-01-04"]


def test_transform_matches_example_and_is_idempotent(spark, lake):
    backfill(lake, make_example_events(spark))

    for _ in range(2):
        transform(lake)

        assert lake.silver.read().count() == 7
        assert_rows_equal(lake.gold.read(), EXPECTED_EXAMPLE_GOLD)


def test_late_response_leaves_no_stale_partition(spark, lake):
    transform(lake, make_example_events(spark))

    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        transform(lake, make_example_events(spark, [LATE_RESPONSE]))

    assert_rows_equal(lake.gold.read(), GOLD_AFTER_LATE_RESPONSE)
    assert (
        lake.silver.stored_days() == lake.gold.stored_days() == DAYS_AFTER_LATE_RESPONSE
    )


def test_all_prompts_count_as_errors_when_no_responses_exist(spark, lake):
    lake.prompts.append(as_bronze(make_example_events(spark)).prompts)

    transform(lake)

    assert collect_rows(lake.gold.read().select("error_rate").distinct()) == [(1.0,)]


def test_transform_accepts_archive_without_responses(spark, lake, tmp_path):
    archive = Archive(spark, str(tmp_path))
    make_example_events(spark).prompts.write.parquet(archive.path("bronze_prompts"))

    transform(lake, archive.events())

    assert_rows_equal(lake.silver.read().select("response_ts"), [(None,)] * 6)


def test_missing_prompts_table_raises_and_preserves_gold(spark, lake):
    transform(lake, make_example_events(spark))

    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        transform(lake)

    assert_rows_equal(lake.gold.read(), EXPECTED_EXAMPLE_GOLD)


def test_unparseable_timestamps_are_quarantined(spark, lake):
    prompts = [prompt("p1"), prompt("p2", "12:30")]
    bronze = events(
        spark, prompts, [response("p1", "unset", arrival_date=LATE_ARRIVAL_DATE)]
    )

    transform(lake, bronze.arrived_before(LATE_ARRIVAL_DATE))
    incremental.refresh(lake, bronze, LATE_ARRIVAL_DATE, load_no=1)

    quarantined_df = lake.quarantine.read().select("kind", "prompt_id", "ts")
    assert_rows_equal(
        quarantined_df, [("prompts", "p2", "12:30"), ("responses", "p1", "unset")]
    )
    assert_rows_equal(
        lake.silver.read().select("prompt_id", "response_ts"), [("p1", None)]
    )


def test_refresh_rewrites_only_affected_partitions_and_is_idempotent(spark, lake):
    transform(lake, make_example_events(spark))
    unaffected_files = {
        path for path in list_data_files(lake.root) if "day=2024-01-03" not in path
    }

    for _ in range(2):
        affected_days = incremental.refresh(
            lake,
            make_example_events(spark, [LATE_RESPONSE]),
            LATE_ARRIVAL_DATE,
            load_no=1,
        )

        assert affected_days == {"2024-01-03", "2024-01-04"}
        assert_rows_equal(lake.gold.read(), GOLD_AFTER_LATE_RESPONSE)
        assert (
            lake.silver.stored_days()
            == lake.gold.stored_days()
            == DAYS_AFTER_LATE_RESPONSE
        )
        assert unaffected_files < list_data_files(lake.root)


def test_refresh_recovers_from_interruption_after_silver_upsert(spark, lake):
    transform(lake, make_example_events(spark))
    bronze = make_example_events(spark, [LATE_RESPONSE])
    incremental.upsert_silver(lake, bronze, LATE_ARRIVAL_DATE, load_no=1)

    incremental.refresh(lake, bronze, LATE_ARRIVAL_DATE, load_no=1)

    assert_rows_equal(lake.gold.read(), GOLD_AFTER_LATE_RESPONSE)


def test_refresh_bootstraps_empty_lake(spark, lake):
    incremental.refresh(lake, make_example_events(spark), date.min, load_no=1)

    assert_rows_equal(lake.gold.read(), EXPECTED_EXAMPLE_GOLD)


def test_ingest_appends_to_backfilled_history(spark, lake, odd_archive):
    archive = Archive(spark, odd_archive)
    backfill(lake, archive.events())
    backfilled_files = list_data_files(lake.root)

    ingest_and_transform(lake, archive.topics())

    assert backfilled_files < list_data_files(lake.root)
    assert_tables_equal(
        lake.gold.read(), run_sql(odd_archive, load_reference_sql("topics_to_gold"))
    )


def test_session_join_prunes_text_columns_and_shuffles_each_side_once(spark, export):
    archived_events = Archive(spark, export).events()
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        silver_plan = get_physical_plan(pair_sessions(archived_events))
        gold_plan = get_physical_plan(
            aggregate_model_daily(build_counted_sessions(archived_events))
        )

    assert "prompt:string" not in silver_plan and silver_plan.count(") Exchange") == 2
    assert "ReadSchema: struct<ts:string,prompt_id:string,model:string>" in gold_plan
    assert "partial_sum" in gold_plan
