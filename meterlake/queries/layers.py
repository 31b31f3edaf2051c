"""Full and incremental builds of the Bronze, Silver and Gold layers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, expr, lit

from meterlake.audits.figures import stored_days
from meterlake.operators.encoding import as_bronze
from meterlake.operators.events import get_flagged_ids, with_event_time
from meterlake.operators.sessions import build_deduplicated_sessions
from meterlake.plans.end_to_end import ingest_and_transform, run_all
from meterlake.plans.incremental import refresh, upsert_silver
from meterlake.plans.maintenance import backfill, scrub_leaked_pii
from meterlake.plans.retention import apply_retention
from meterlake.plans.transform import build_silver, transform
from meterlake.queries.inputs import LAST_WEEK, create_temp_lake, create_temp_topics
from meterlake.reports.dashboard import details
from meterlake.schemas import ARRIVAL_FIELDS, SESSION_SCHEMA
from meterlake.sources.archive import Archive
from meterlake.sources.workspace import stage


def parse_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return each event's raw timestamp with its parsed UTC timestamp and date, if valid."""
    parsed = with_event_time(Archive(spark, folder).events().stacked())
    return parsed.selectExpr(
        "kind", "prompt_id", "ts", "event_ts", "date(event_ts) AS event_day"
    )


def silver_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Join prompts to responses, write the sessions partitioned by day, and read them back."""
    lake = create_temp_lake(spark)
    build_silver(lake, Archive(spark, folder).events())
    return lake.silver.read().select(*SESSION_SCHEMA)


def silver_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate to one session per call, keeping its first prompt and final response."""
    return build_deduplicated_sessions(Archive(spark, folder).events())


def gold_model_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Run the transform and return each model's daily requests, p95, cost and error rate."""
    lake = create_temp_lake(spark)
    transform(lake, Archive(spark, folder).events())
    return details(lake.gold.read())


def late_data_refresh(
    spark: SparkSession, folder: str, first_run: date = LAST_WEEK
) -> DataFrame:
    """Run the transform as of ``first_run``, rerun it on all events, and summarize by day."""
    lake = create_temp_lake(spark)
    events = Archive(spark, folder).events()
    transform(lake, events.arrived_before(first_run))
    transform(lake, events)
    silver_daily = (
        lake.silver.read()
        .groupBy("day")
        .agg(
            expr("count(*) AS silver_rows"),
            expr("count_if(response_ts IS NULL) AS unanswered"),
        )
    )
    gold_daily = (
        lake.gold.read()
        .groupBy("day")
        .agg(
            expr("count(*) AS gold_rows"),
            expr("sum(requests) AS requests"),
            expr("sum(total_cost_usd) AS total_cost_usd"),
        )
    )
    return silver_daily.join(gold_daily, "day", "full")


def silver_upsert(
    spark: SparkSession,
    folder: str,
    load_dates: Sequence[date] = (LAST_WEEK - timedelta(weeks=1), LAST_WEEK),
) -> DataFrame:
    """Upsert Silver in loads split at ``load_dates``; ``load_no`` is each call's latest load."""
    lake = create_temp_lake(spark)
    events = Archive(spark, folder).events()
    snapshots = [*map(events.arrived_before, load_dates), events]
    build_silver(lake, snapshots[0], load_no=1)
    for load_no, (since, snapshot) in enumerate(
        zip(load_dates, snapshots[1:]), start=2
    ):
        upsert_silver(lake, snapshot, since, load_no)
    return lake.silver.read()


def gold_incremental_refresh(
    spark: SparkSession, folder: str, since: date = LAST_WEEK
) -> DataFrame:
    """Build Gold as of ``since``, refresh it incrementally, and flag ``rewritten`` partitions."""
    lake = create_temp_lake(spark)
    events = Archive(spark, folder).events()
    transform(lake, events.arrived_before(since))
    rewritten_days = refresh(lake, events, since, load_no=1)
    return lake.gold.read().withColumn(
        "rewritten", col("day").cast("string").isin(*rewritten_days)
    )


def topics_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Run the standard pipeline: append pending messages to Bronze and rebuild Silver and Gold."""
    lake = create_temp_lake(spark)
    archive = Archive(spark, folder)
    ingest_and_transform(lake, archive.topics(), archived=archive.events())
    return lake.gold.read()


def calls_to_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Run end to end, from the call log through the topics and lake to the detail table."""
    calls = Archive(spark, folder, spread=True).calls()
    return run_all(create_temp_lake(spark), create_temp_topics(spark), calls)


def bronze_backfill(
    spark: SparkSession, folder: str, first_team: str = "helpdesk"
) -> DataFrame:
    """Backfill one team, then the rest, then an empty batch, and count rows per arrival hour."""
    lake = create_temp_lake(spark)
    events = Archive(spark, folder).events()
    is_first_team = col("team").eqNullSafe(first_team)
    for batch_filter in (is_first_team, ~is_first_team, lit(False)):
        backfill(lake, events.where(batch_filter))
    return (
        lake.bronze()
        .stacked()
        .groupBy("kind", *ARRIVAL_FIELDS)
        .agg(
            count("*").alias("row_count"), count_distinct("prompt_id").alias("id_count")
        )
    )


def scrub_leaked_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the prompts, scrub text flagged as a PII leak, and return the stored rows."""
    prompts_table = create_temp_lake(spark).prompts
    events = as_bronze(Archive(spark, folder).events())
    prompts_table.append(events.prompts)
    scrub_leaked_pii(prompts_table, events.responses)
    leaked_ids = stage(get_flagged_ids(events.responses, "pii_leak")).withColumn(
        "leaked", lit(True)
    )
    stored = prompts_table.read().select(
        "prompt_id", "ts", "prompt", "prompt_hash", *ARRIVAL_FIELDS
    )
    return stored.join(leaked_ids, "prompt_id", "left").fillna({"leaked": False})


def expire_old_data(
    spark: SparkSession,
    folder: str,
    cut_off: date = LAST_WEEK - timedelta(weeks=2),
    expired_on: date = LAST_WEEK,
) -> DataFrame:
    """Apply retention as of ``expired_on``, load the remaining events, and summarize each layer."""
    lake = create_temp_lake(spark)
    events = Archive(spark, folder).events()
    backfill(lake, events.arrived_before(expired_on))
    transform(lake, events.arrived_before(expired_on))
    apply_retention(lake, cut_off)
    backfill(lake, events.where(col("arrival_date") >= expired_on.isoformat()))
    transform(lake)
    return stored_days(lake)
