"""Queries that run a streaming job over an archive until all input is processed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators.events import Events
from meterlake.queries.inputs import create_temp_lake
from meterlake.sources.archive import Archive
from meterlake.streaming import (
    daily_close,
    dedup,
    error_windows,
    live_gold,
    pairing,
    quota,
    visits,
)


def stream_sessions_with_timeout(spark: SparkSession, folder: str) -> DataFrame:
    """Build sessions using a stream-stream join with a one-hour response timeout."""
    lake = create_temp_lake(spark)
    archive = Archive(spark, folder)
    streams = Events(
        archive.stream("bronze_prompts"), archive.stream("bronze_responses")
    )
    pairing.join_streams(streams, lake).drain()
    return pairing.read_live_sessions(lake)


def stream_gold_upsert(spark: SparkSession, folder: str, batches: int = 3) -> DataFrame:
    """Upsert Gold as messages arrive in micro-batches."""
    lake = create_temp_lake(spark)
    live_gold.maintain_live_gold(
        Archive(spark, folder).replay_messages(batches), lake
    ).drain()
    return live_gold.live_gold_table(lake).read_or_empty()


def stream_late_drops(
    spark: SparkSession,
    folder: str,
    lateness: timedelta = daily_close.ALLOWED_LATENESS,
    batches: int = 3,
) -> DataFrame:
    """Report the Gold published at each daily close and the outcome of every accepted event."""
    close = daily_close.DailyClose(create_temp_lake(spark), lateness)
    close.job(Archive(spark, folder).replay_messages(batches)).drain()
    return close.report()


def stream_dedup_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicates caused by retries from the response stream."""
    lake = create_temp_lake(spark)
    dedup.deduplicate_responses(
        Archive(spark, folder).stream("bronze_responses"), lake
    ).drain()
    return (
        dedup.unique_responses_table(lake)
        .read_or_empty()
        .select(*dedup.RESPONSE_DEDUP_FIELDS)
    )


def stream_error_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return error rate and max latency per model over one-hour windows sliding by 15 minutes."""
    lake = create_temp_lake(spark)
    error_windows.monitor_errors(
        Archive(spark, folder).stream("bronze_responses"), lake
    ).drain()
    return error_windows.error_windows_table(lake).read_or_empty().drop("day")


def stream_quota_alerts(
    spark: SparkSession, folder: str, daily_quota: int = quota.DAILY_QUOTA
) -> DataFrame:
    """Return each user and day that exceeded the token quota, with the time of the breach."""
    lake = create_temp_lake(spark)
    quota.monitor_quotas(
        Archive(spark, folder).stream("bronze_responses"), lake, daily_quota
    ).drain()
    return quota.quota_alerts_table(lake).read_or_empty()


def stream_user_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each user's prompts into visits using a 30-minute inactivity gap."""
    lake = create_temp_lake(spark)
    visits.track_visits(Archive(spark, folder).stream("bronze_prompts"), lake).drain()
    return visits.read_visits(lake)
