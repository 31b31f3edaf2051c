"""Retention: delete expired calls from Bronze and Silver while keeping their history in Gold."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql.functions import col, expr

from meterlake.operators.events import with_event_time
from meterlake.operators.matching import exact_semi_join
from meterlake.plans.erasure import warn_about_leftover_copies
from meterlake.sources.lake import Lake
from meterlake.sources.tables import PartitionedTable, write_concurrently
from meterlake.sources.workspace import scratch


def apply_retention(lake: Lake, cut_off: date) -> None:
    """Freeze Gold before ``cut_off``, drop those days from Silver, and delete expired calls.

    A call is deleted from Bronze only as a whole, when all its events arrived before the cut-off
    and none has an event time on or after it. Sessions from the cut-off onward can therefore always
    be rebuilt. The cut-off is recorded first, and an interrupted run is safe to retry.
    """
    tables = (lake.quarantine, lake.responses, lake.prompts)
    for table in (lake.gold, lake.silver, *tables):
        table.finish_rewrites()
    events = lake.bronze().stacked()
    lake.record_cut_off(cut_off)

    def list_expired_days(table: PartitionedTable) -> list[str]:
        return [day for day in table.stored_days() if day < cut_off.isoformat()]

    lake.silver.empty_folders([(day,) for day in list_expired_days(lake.silver)])
    is_old = col("arrival_date") < cut_off.isoformat()
    with scratch(lake.spark) as stage:
        is_current = expr(f"bool_or(date(event_ts) >= DATE'{cut_off}') AS is_current")
        old_events = with_event_time(events.where(is_old))
        old_calls = stage(old_events.groupBy("prompt_id").agg(is_current))
        active_ids = exact_semi_join(
            events.where(~is_old).select("prompt_id"), old_calls, ["prompt_id"]
        )
        retained_ids = stage(
            old_calls.where("is_current")
            .select("prompt_id")
            .union(active_ids)
            .distinct()
        )

        def drop_expired(table: PartitionedTable) -> None:
            expired = table.read_days(list_expired_days(table)).join(
                retained_ids, "prompt_id", "left_anti"
            )
            partitions = table.folders_of(expired)
            retained = exact_semi_join(
                table.read_folders(partitions), retained_ids, ["prompt_id"]
            )
            table.rewrite_folders(retained, partitions)

        write_concurrently(
            lake.spark, *(partial(drop_expired, table) for table in tables)
        )
    warn_about_leftover_copies(lake.silver, *tables)
