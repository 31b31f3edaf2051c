"""Alerts for users who exceed their daily token quota."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from meterlake.functions.metering import tokens_used
from meterlake.operators.events import filter_valid_timestamps
from meterlake.operators.matching import exact_semi_join
from meterlake.operators.running import running_sums
from meterlake.sources.lake import Lake
from meterlake.sources.tables import PartitionedTable, write_concurrently
from meterlake.sources.workspace import scratch
from meterlake.streaming.indexed_log import (
    LOG_PARTITION_FIELDS,
    IndexedLog,
    collect_log_partitions,
)
from meterlake.streaming.job import MicroBatch, StreamJob

DAILY_QUOTA = 2000

USAGE_SCHEMA = {
    "user_id": "string",
    "day": "date",
    "event_ts": "timestamp_ntz",
    "tokens": "bigint",
}
QUOTA_ALERT_SCHEMA = {
    "user_id": "string",
    "day": "date",
    "tokens": "bigint",
    "responses": "bigint",
    "exceeded_at": "timestamp_ntz",
}
_USER_DAY_KEY = ["user_id", "day"]


def quota_alerts_table(lake: Lake) -> PartitionedTable:
    """Return the alerts table, which has one row per user and day over quota."""
    return lake.table("live/quota_alerts", QUOTA_ALERT_SCHEMA, "day")


def find_first_quota_breaches(usage: DataFrame, quota: int) -> DataFrame:
    """Return each user-day over quota with the timestamp at which it first exceeded the quota."""
    running_totals = running_sums(usage, _USER_DAY_KEY, "event_ts", ["tokens"])
    over_quota = running_totals.where(col("tokens_so_far") > quota)
    return over_quota.groupBy(*_USER_DAY_KEY).agg(
        F.min("event_ts").alias("exceeded_at")
    )


def monitor_quotas(
    responses: DataFrame, lake: Lake, quota: int = DAILY_QUOTA
) -> StreamJob:
    """Build a job that upserts quota alerts for the user-days in each batch.

    Totals are kept in streaming state. A late response can move the breach time earlier, so usage
    is also logged per timestamp. The log is read only for a new alert or a response that predates
    the recorded breach, and only from the partitions containing that user-day.
    """
    usage_log = IndexedLog.open(lake, "live/token_usage", USAGE_SCHEMA, _USER_DAY_KEY)
    alerts_table = quota_alerts_table(lake)

    def update_alerts(batch: MicroBatch, over_quota: DataFrame) -> None:
        days = alerts_table.days_of(over_quota)
        if not days:
            return
        alerts_table.finish_rewrites()
        existing_alerts = alerts_table.read_days(days).selectExpr(
            *_USER_DAY_KEY, "exceeded_at AS known_at"
        )
        earliest_times = batch.rows.groupBy(*_USER_DAY_KEY).agg(
            F.min("event_ts").alias("earliest")
        )
        with scratch(lake.spark) as stage:
            over_quota = stage(
                over_quota.join(earliest_times, _USER_DAY_KEY).join(
                    existing_alerts, _USER_DAY_KEY, "left"
                )
            )
            to_recompute = over_quota.where("known_at IS NULL OR earliest < known_at")
            history = usage_log.earlier(batch, to_recompute, "folders").select(
                *USAGE_SCHEMA
            )
            usage = exact_semi_join(
                history.union(batch.rows.select(*USAGE_SCHEMA)),
                to_recompute,
                _USER_DAY_KEY,
            )
            alerts = over_quota.join(
                find_first_quota_breaches(stage(usage), quota), _USER_DAY_KEY, "left"
            )
            alerts = alerts.withColumn(
                "exceeded_at", coalesce("exceeded_at", "known_at")
            )
            alerts_table.upsert(
                stage(alerts.select(*QUOTA_ALERT_SCHEMA)), _USER_DAY_KEY
            )

    def write_batch(batch: MicroBatch, totals: DataFrame) -> None:
        usage_key = [*_USER_DAY_KEY, "event_ts"]
        usage = batch.rows.groupBy(*usage_key, *LOG_PARTITION_FIELDS).agg(
            F.sum("tokens").alias("tokens")
        )
        write_concurrently(
            lake.spark,
            lambda: update_alerts(batch, totals.where(col("tokens") > quota)),
            lambda: batch.append(usage_log.table, usage, usage_key),
        )

    usage_events = filter_valid_timestamps(responses).select(
        "user_id",
        "event_ts",
        col("event_ts").cast("date").alias("day"),
        tokens_used(col("tokens_in"), col("tokens_out")).alias("tokens"),
    )
    state_aggs = [
        F.sum("tokens").alias("tokens"),
        count("*").alias("responses"),
        collect_log_partitions().alias("folders"),
    ]
    return usage_log.job(
        usage_events, state_aggs, write_batch, lake.checkpoint("quota_alerts")
    )
