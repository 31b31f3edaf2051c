"""Input helpers shared across queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators.gold import aggregate_model_daily
from meterlake.operators.sessions import build_counted_sessions
from meterlake.plans.transform import build_gold_only
from meterlake.sources.archive import Archive
from meterlake.sources.lake import Lake
from meterlake.sources.tables import PartitionedTable
from meterlake.sources.topics import FolderTopics
from meterlake.sources.workspace import new_temp_path

# The Monday that starts the export's last week. Used as the cutoff for before/after queries.
LAST_WEEK = date(2025, 3, 31)


def create_temp_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in the shared workspace."""
    return Lake(spark, new_temp_path(spark, "lake"))


def create_temp_topics(spark: SparkSession) -> FolderTopics:
    """Create empty topics in the shared workspace."""
    return FolderTopics(new_temp_path(spark, "topics"))


def load_sessions(spark: SparkSession, folder: str, *prompt_columns: str) -> DataFrame:
    """Build sessions from the archive, including the given prompt columns."""
    return build_counted_sessions(Archive(spark, folder).events(), prompt_columns)


def compute_archive_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Gold from the archive without materializing it."""
    return aggregate_model_daily(load_sessions(spark, folder, "model"))


def materialize_gold(spark: SparkSession, folder: str) -> PartitionedTable:
    """Build Gold from the archive and write it to a new lake, partitioned by day."""
    lake = create_temp_lake(spark)
    build_gold_only(lake, Archive(spark, folder).events())
    return lake.gold
