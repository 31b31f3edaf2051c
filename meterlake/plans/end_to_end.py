"""End-to-end pipelines from topics or a call log to Gold. A failed stage aborts the run."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterlake.operators.encoding import as_bronze, encode_call_messages
from meterlake.operators.events import Events
from meterlake.plans.transform import transform
from meterlake.reports.dashboard import details
from meterlake.sources.lake import Lake
from meterlake.sources.topics import Topics
from meterlake.streaming.ingest import run_ingest


def ingest_and_transform(
    lake: Lake, topics: Topics, archived: Events | None = None
) -> None:
    """Append pending messages to Bronze, then rebuild Silver and Gold from existing and new rows.

    ``archived`` is Bronze history stored outside the lake. It is read in place.
    """
    run_ingest(topics, lake)
    if archived is not None:
        stored = (lake.prompts.read_or_empty(), lake.responses.read_or_empty())
        transform(
            lake, Events(*map(DataFrame.unionByName, as_bronze(archived), stored))
        )
    elif lake.prompts.exists():
        transform(lake)


def run_all(lake: Lake, topics: Topics, calls: DataFrame | None = None) -> DataFrame:
    """Publish any logged calls, run the full pipeline, and return the dashboard detail table."""
    if calls is not None:
        topics.publish(encode_call_messages(calls, topics.names))
    ingest_and_transform(lake, topics)
    return details(lake.gold.read_or_empty())
