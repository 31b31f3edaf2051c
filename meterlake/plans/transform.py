"""Full refresh of Silver and Gold from Bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from meterlake.operators.events import Events, find_invalid_timestamps
from meterlake.operators.gold import aggregate_model_daily
from meterlake.operators.sessions import build_counted_sessions, pair_sessions
from meterlake.session import cached
from meterlake.sources.lake import Lake
from meterlake.sources.tables import write_concurrently


def build_silver(lake: Lake, bronze: Events, load_no: int = 0) -> None:
    """Overwrite Silver. Events with invalid timestamps go to the quarantine table instead."""

    def build_sessions() -> DataFrame:
        return filter_unexpired(lake, pair_sessions(bronze)).withColumn(
            "load_no", lit(load_no)
        )

    write_concurrently(
        lake.spark,
        lambda: lake.silver.overwrite(build_sessions()),
        lambda: lake.quarantine.overwrite(find_invalid_timestamps(bronze)),
    )


def build_gold(lake: Lake) -> None:
    """Rebuild Gold from the stored Silver table, to avoid recomputing the join."""
    _replace_gold(lake, aggregate_model_daily(lake.silver.read()))


def build_gold_only(lake: Lake, bronze: Events) -> None:
    """Rebuild Gold directly from Bronze, for a lake that serves a dashboard and needs no Silver."""
    _replace_gold(lake, aggregate_model_daily(build_counted_sessions(bronze)))


def transform(lake: Lake, bronze: Events | None = None) -> None:
    """Rebuild Silver and Gold from ``bronze``, which defaults to the lake's Bronze layer.

    The rebuild is idempotent and includes all late-arriving events. Days that no longer have any
    sessions are removed. Days before the lake's cut-off are neither updated nor added.
    """
    build_silver(lake, lake.bronze() if bronze is None else bronze)
    build_gold(lake)


def filter_unexpired(lake: Lake, rows: DataFrame) -> DataFrame:
    """Return the sessions or Gold rows on or after the lake's retention cut-off, if it has one."""
    cut_off = lake.cut_off()
    return rows.where(col("day") >= cut_off.isoformat()) if cut_off else rows


def _replace_gold(lake: Lake, gold: DataFrame) -> None:
    if not (cut_off := lake.cut_off()):
        lake.gold.overwrite(gold)
        return
    lake.gold.finish_rewrites()
    with cached(filter_unexpired(lake, gold)) as unexpired:
        stored_days = {
            day for day in lake.gold.stored_days() if day >= cut_off.isoformat()
        }
        stale_partitions = [
            (day,) for day in stored_days - lake.gold.days_of(unexpired)
        ]
        lake.gold.overwrite_folders(unexpired, stale_partitions)
