"""Reprocess rejected messages that have known, repairable errors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from meterlake.operators.matching import exact_semi_join, null_safe_anti_join
from meterlake.operators.validation import get_accepted_events, repair_and_validate
from meterlake.schemas import POSITION_FIELDS, PROMPTS, RESPONSES
from meterlake.sources.lake import Lake
from meterlake.sources.workspace import scratch


def redrive(lake: Lake, messages: DataFrame, run_no: int | None = None) -> int:
    """Move the rejects that pass ``repair_and_validate`` into Bronze and return their count.

    Rejects do not store payloads, so these are fetched by position from ``messages``, a batch read
    of the source. Only redacted, accepted events are written, under their original arrival hour.
    They are appended before being deleted from the rejects, so an interrupted run is safe to retry.
    """
    lake.rejects.finish_rewrites()
    join_keys = list(POSITION_FIELDS)
    rejected = exact_semi_join(
        messages, lake.rejects.read_or_empty().select(*join_keys), join_keys
    )
    repaired = get_accepted_events(repair_and_validate(rejected)).withColumn(
        "run_no", lit(run_no).cast("int")
    )
    with scratch(lake.spark) as stage:
        recovered = stage(repaired)
        for kind in (PROMPTS, RESPONSES):
            lake.stores()[kind].append_missing(
                recovered.where(col("kind") == kind), join_keys
            )
        partitions = lake.rejects.folders_of(recovered)
        still_rejected = null_safe_anti_join(
            lake.rejects.read_folders(partitions), recovered, join_keys
        )
        lake.rejects.rewrite_folders(still_rejected, partitions)
        return recovered.count()
