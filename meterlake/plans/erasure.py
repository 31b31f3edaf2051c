"""Erasure requests: delete users' events from Bronze and Silver, and restate Gold.

Layers are rewritten from Gold down to Bronze, with prompts last. The rows to delete are derived
from the prompts, so a run interrupted at any point finds the same work when it is retried.

Even a few users have events in most partitions. Rows of unaffected calls, the bulk of those
partitions, are therefore copied by the tasks that read them. Only candidate rows are shuffled.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from meterlake.functions.metering import round_usd
from meterlake.operators.events import (
    TIMED_EVENT_SCHEMA,
    Events,
    find_invalid_timestamps,
    with_event_time,
)
from meterlake.operators.gold import aggregate_model_daily
from meterlake.operators.matching import (
    bloom_anti_join,
    exact_semi_join,
    bloom_semi_join,
)
from meterlake.operators.sessions import pair_sessions
from meterlake.plans.transform import filter_unexpired
from meterlake.schemas import ARRIVAL_FIELDS, PROMPTS, RESPONSES, SESSION_SCHEMA
from meterlake.sources.lake import Lake
from meterlake.sources.tables import PartitionedTable, collect_distinct_days
from meterlake.sources.workspace import Stage, scratch
from meterlake.streaming.ingest import BronzeWriter

log = logging.getLogger(__name__)


def erase_users(lake: Lake, requests: DataFrame, load_no: int = 0) -> int:
    """Delete the events of each ``user_id`` in ``requests`` and return the number deleted.

    ``requests`` can be of any size. A prompt is deleted if its user is listed. A response is
    deleted if its own user is listed, or if its call had prompts and all of them are deleted. Only
    partitions whose rows change are rewritten, and Gold days frozen by retention are left
    unchanged. No other job may write to the lake concurrently.
    """
    tables = (lake.gold, lake.silver, lake.quarantine, lake.responses, lake.prompts)
    for table in tables:
        table.finish_rewrites()
    BronzeWriter(lake).flush()

    with scratch(lake.spark) as stage:
        user_ids = stage(requests.select(col("user_id").cast("string")).distinct())
        events = lake.bronze().stacked()
        call_ids = stage(
            exact_semi_join(events, user_ids, ["user_id"])
            .select("prompt_id")
            .distinct()
        )
        history = with_event_time(exact_semi_join(events, call_ids, ["prompt_id"]))
        history = stage(history.select(*TIMED_EVENT_SCHEMA, *ARRIVAL_FIELDS))
        prompts = history.where(col("kind") == PROMPTS)
        retained_prompts = prompts.join(user_ids, "user_id", "left_anti")
        orphaned_ids = stage(
            prompts.select("prompt_id").subtract(retained_prompts.select("prompt_id"))
        )

        def drop_erased(rows: DataFrame) -> DataFrame:
            retained = rows.join(user_ids, "user_id", "left_anti")
            return retained.join(orphaned_ids, "prompt_id", "left_anti").select(
                *rows.columns
            )

        retained_events = stage(drop_erased(history))
        erased_events = stage(history.exceptAll(retained_events))
        _rebuild_call_sessions(
            lake, call_ids, Events.unstack(retained_events), load_no, stage
        )

        days = lake.quarantine.days_of(erased_events.where("event_ts IS NULL"))
        day_events = Events(
            lake.prompts.read_days(days), lake.responses.read_days(days)
        )
        invalid_ts_events = day_events.each(with_event_time).where(
            col("event_ts").isNull()
        )
        lake.quarantine.rewrite_days(
            find_invalid_timestamps(invalid_ts_events.each(drop_erased)), days
        )
        for kind, table in ((RESPONSES, lake.responses), (PROMPTS, lake.prompts)):
            partitions = table.folders_of(erased_events.where(col("kind") == kind))
            candidates, unaffected = _split_by_calls(
                table.read_folders(partitions), call_ids
            )
            retained = unaffected.unionByName(table.gathered(drop_erased(candidates)))
            table.rewrite_gathered(retained, partitions)
        warn_about_leftover_copies(*tables)
        return erased_events.count()


def warn_about_leftover_copies(*tables: PartitionedTable) -> None:
    """Log a warning for each copy left by an interrupted run, as it may contain deleted rows."""
    for table in tables:
        for path in table.leftovers():
            log.warning(
                "A stopped run left a copy in %s. It may hold removed rows.", path
            )


def _rebuild_call_sessions(
    lake: Lake, call_ids: DataFrame, retained_events: Events, load_no: int, stage: Stage
) -> None:
    """Rebuild the sessions of the given calls from their retained events.

    Gold is rewritten first, because the affected days are derived from the old Silver data.
    """
    rebuilt = stage(filter_unexpired(lake, pair_sessions(retained_events)))
    stored = exact_semi_join(lake.silver.read_or_empty(), call_ids, ["prompt_id"])
    days = _find_changed_days(stored.select(*SESSION_SCHEMA), rebuilt)
    candidates, unaffected = _split_by_calls(lake.silver.read_days(days), call_ids)
    false_positives = candidates.join(call_ids, "prompt_id", "left_anti")
    rebuilt = rebuilt.where(col("day").cast("string").isin(*days))
    updated = false_positives.unionByName(rebuilt.withColumn("load_no", lit(load_no)))
    sessions = unaffected.unionByName(lake.silver.gathered(updated))

    gold = stage(aggregate_model_daily(sessions))
    cost = round_usd(col("total_cost_usd"))
    versions = (lake.gold.read_days(days), gold)
    restated_days = _find_changed_days(
        *(rows.withColumn("total_cost_usd", cost) for rows in versions)
    )
    lake.gold.rewrite_days(
        gold.where(col("day").cast("string").isin(*restated_days)), restated_days
    )
    lake.silver.rewrite_gathered(sessions, [(day,) for day in days])


def _split_by_calls(
    rows: DataFrame, call_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows with a Bloom filter into possible matches for ``call_ids`` and all other rows."""
    return bloom_semi_join(rows, call_ids, ["prompt_id"]), bloom_anti_join(
        rows, call_ids, ["prompt_id"]
    )


def _find_changed_days(old: DataFrame, new: DataFrame) -> set[str]:
    signed = old.withColumn("sign", lit(-1)).unionByName(new.withColumn("sign", lit(1)))
    net_counts = signed.groupBy(*old.columns).agg(F.sum("sign").alias("balance"))
    return collect_distinct_days(net_counts.where("balance != 0"), col("day"))
