"""Remove duplicate responses introduced into the stream by producer retries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from meterlake.functions.times import hourly_partition_columns, utc_literal
from meterlake.operators.events import with_event_time
from meterlake.schemas import CALLER_FIELDS, EVENT_HOUR_FIELDS, METRIC_FIELDS
from meterlake.sources.lake import Lake
from meterlake.sources.tables import PartitionedTable
from meterlake.streaming.job import MicroBatch, StreamJob

# Rows that match on all of these fields are duplicates. A genuine second response differs.
RESPONSE_DEDUP_FIELDS = {
    "prompt_id": "string",
    "ts": "string",
    **CALLER_FIELDS,
    **METRIC_FIELDS,
}
# Determines the hourly partition for responses with an invalid timestamp.
FALLBACK_EVENT_TIME = datetime(1970, 1, 1)


def unique_responses_table(lake: Lake) -> PartitionedTable:
    """Return the deduplicated responses table. Duplicates map to the same event-hour partition."""
    return lake.table(
        "live/unique_responses",
        {**RESPONSE_DEDUP_FIELDS, **EVENT_HOUR_FIELDS},
        *EVENT_HOUR_FIELDS,
    )


def deduplicate_responses(responses: DataFrame, lake: Lake) -> StreamJob:
    """Build a job that writes only the first occurrence of each response.

    Duplicates can arrive arbitrarily late, so no watermark could safely evict streaming state.
    Each batch is instead deduplicated against the output table's matching hourly partitions.
    """
    table = unique_responses_table(lake)

    def write_batch(batch: MicroBatch) -> None:
        table.append_missing(batch.rows.distinct(), list(RESPONSE_DEDUP_FIELDS))

    partition_columns = hourly_partition_columns(
        coalesce("event_ts", utc_literal(FALLBACK_EVENT_TIME))
    )
    stream = (
        with_event_time(responses).withColumns(partition_columns).select(*table.schema)
    )
    return StreamJob(stream, write_batch, lake.checkpoint("unique_responses"))
