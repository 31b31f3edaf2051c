"""Error rate and maximum latency per model over sliding windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from meterlake.functions.metering import is_error
from meterlake.operators.events import filter_valid_timestamps
from meterlake.reports.reliability import meets_alarm_threshold
from meterlake.sources.lake import Lake
from meterlake.sources.tables import PartitionedTable
from meterlake.streaming.job import MicroBatch, StreamJob

# Responses are partially aggregated before the shuffle, so state stays small at any cluster size,
# while each state partition adds a file per batch.
STATE_PARTITIONS = 8

WINDOW_METRICS_SCHEMA = {
    "window_start": "timestamp_ntz",
    "model": "string",
    "responses": "bigint",
    "errors": "bigint",
    "error_rate": "double",
    "max_latency_ms": "bigint",
    "alert": "boolean",
}


def error_windows_table(lake: Lake) -> PartitionedTable:
    """Return the table of latest metrics per window, partitioned by window start date."""
    return lake.table(
        "live/error_windows", {**WINDOW_METRICS_SCHEMA, "day": "date"}, "day"
    )


def compute_window_metrics(
    responses: DataFrame,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
) -> DataFrame:
    """Aggregate streaming or batch responses into one row per non-empty window and model."""
    window = F.window("event_ts", window_duration, slide_duration)
    return (
        filter_valid_timestamps(responses)
        .groupBy(window, "model")
        .agg(
            count("*").alias("responses"),
            count_if(is_error(col("http_status"))).alias("errors"),
            F.max("latency_ms").alias("max_latency_ms"),
        )
        .withColumns(
            {
                "window_start": col("window.start"),
                "error_rate": expr("errors / responses"),
                "alert": meets_alarm_threshold(col("errors"), col("responses")),
            }
        )
        .select(*WINDOW_METRICS_SCHEMA)
    )


def monitor_errors(
    responses: DataFrame, lake: Lake, state_partitions: int = STATE_PARTITIONS
) -> StreamJob:
    """Build a job that upserts the windows updated by each batch.

    There is no watermark, so late responses still count. The state is three numbers per window and
    model; it grows with time, not with traffic. ``state_partitions`` is fixed by the first run.
    """
    table = error_windows_table(lake)

    def write_batch(batch: MicroBatch) -> None:
        table.upsert(batch.rows, ["window_start", "model"])

    metrics = compute_window_metrics(responses).withColumn(
        "day", col("window_start").cast("date")
    )
    settings = {"spark.sql.shuffle.partitions": str(state_partitions)}
    return StreamJob(
        metrics, write_batch, lake.checkpoint("error_windows"), "update", settings
    )
