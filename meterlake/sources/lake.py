"""The layout of the data lake under its storage root."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from meterlake import schemas
from meterlake.operators.events import Events
from meterlake.sources import files
from meterlake.sources.tables import PartitionedTable


class Lake:
    """Bronze, Silver and Gold tables under one root: a local path or a URI like ``s3a://bucket``.

    Bronze is partitioned by arrival time, Silver and Gold by session date. Events can arrive
    arbitrarily late, so a range of session dates never maps to a range of Bronze partitions.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prompts = self.table(
            "bronze/prompts", schemas.BRONZE_PROMPTS_SCHEMA, *schemas.ARRIVAL_FIELDS
        )
        self.responses = self.table(
            "bronze/responses", schemas.BRONZE_RESPONSES_SCHEMA, *schemas.ARRIVAL_FIELDS
        )
        self.rejects = self.table(
            "bronze/rejects", schemas.REJECTED_MESSAGES_SCHEMA, *schemas.ARRIVAL_FIELDS
        )
        self.waiting = self.table(
            "bronze/waiting", schemas.CHECKED_MESSAGES_SCHEMA, "arrival_date"
        )
        self.quarantine = self.table(
            "silver/quarantine", schemas.QUARANTINE_SCHEMA, "arrival_date"
        )
        self.silver = self.table("silver/sessions", schemas.SILVER_SCHEMA, "day")
        self.gold = self.table("gold/model_daily", schemas.GOLD_SCHEMA, "day")
        self.prices = self.table(
            "gold/price_list", schemas.PRICE_LIST_SCHEMA, "price_day"
        )

    def table(
        self, name: str, schema: schemas.Schema, *partition_columns: str
    ) -> PartitionedTable:
        """Return a handle to a table under the lake root."""
        return PartitionedTable(
            self.spark, f"{self.root}/{name}", schema, partition_columns
        )

    def stored_table(self, name: str) -> PartitionedTable:
        """Look up any table under the root, inferring the schema for streaming job outputs."""
        path = f"{self.root}/{name.strip('/')}"
        for table in (*self.stores().values(), self.quarantine, self.silver, self.gold):
            if table.path == path:
                return table
        df = self.spark.read.parquet(path)
        data_columns = self.spark.read.parquet(df.inputFiles()[0]).columns
        partition_columns = tuple(
            column for column in df.columns if column not in data_columns
        )
        return PartitionedTable(self.spark, path, dict(df.dtypes), partition_columns)

    def stores(self) -> dict[str, PartitionedTable]:
        """Return the three tables that ingestion writes messages to."""
        return {
            schemas.PROMPTS: self.prompts,
            schemas.RESPONSES: self.responses,
            schemas.REJECTS: self.rejects,
        }

    def bronze(self) -> Events:
        """Read all Bronze events.

        The responses table may not exist yet. A missing prompts table is an error, so that a wrong
        path cannot overwrite Silver and Gold with empty results.
        """
        return Events(self.prompts.read(), self.responses.read_or_empty())

    def cut_off(self) -> date | None:
        """Return the retention cutoff, if any, before which Silver is expired and Gold is frozen."""
        markers = files.list_directory(self.spark, f"{self.root}/cut_off")
        return max(map(date.fromisoformat, markers), default=None)

    def record_cut_off(self, day: date) -> None:
        """Record a cutoff that freezes Gold before ``day``. The latest date ever recorded applies."""
        files.write_text(self.spark, f"{self.root}/cut_off/{day}")

    def checkpoint(self, job: str) -> str:
        """Return the checkpoint location for a streaming job."""
        return f"{self.root}/checkpoints/{job}"
