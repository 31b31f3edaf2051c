"""Reader for a directory of exported tables, each a Parquet file or directory ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake import schemas
from meterlake.operators.events import Events
from meterlake.session import get_parallelism
from meterlake.sources import files
from meterlake.sources.tables import create_empty_df
from meterlake.sources.topics import FolderTopics
from meterlake.sources.workspace import new_temp_path

TABLES = {
    "bronze_prompts": schemas.ARCHIVED_PROMPTS_SCHEMA,
    "bronze_responses": schemas.ARCHIVED_RESPONSES_SCHEMA,
    "broker_messages": schemas.MESSAGE_SCHEMA,
    "call_log": schemas.CALL_LOG_SCHEMA,
}


class Archive:
    """Reads the exported tables with their declared schemas, in batch or streaming mode.

    With ``spread``, a table with fewer files than cores is repartitioned across all cores; larger
    tables are unaffected. Enable it when per-row processing costs more than the shuffle.
    """

    def __init__(self, spark: SparkSession, directory: str, spread: bool = False):
        self.spark = spark
        self.spread = spread
        self.folder = str(directory).rstrip("/")

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        df = self.spark.read.schema(schemas.to_ddl(TABLES[table])).parquet(
            self.path(table)
        )
        if self.spread and len(df.inputFiles()) < get_parallelism(self.spark):
            return df.repartition(get_parallelism(self.spark))
        return df

    def stream(self, table: str) -> DataFrame:
        """Read a table as a streaming DataFrame."""
        return self.spark.readStream.schema(schemas.to_ddl(TABLES[table])).parquet(
            self._glob(table)
        )

    def topics(self) -> FolderTopics:
        """Expose the raw messages as readable topics."""
        return FolderTopics(self._glob("broker_messages"))

    def prompts(self) -> DataFrame:
        """Read the validated prompt events."""
        return self.read("bronze_prompts")

    def responses(self) -> DataFrame:
        """Read the validated response events, or an empty DataFrame if the table is missing."""
        if not files.exists(self.spark, self.path("bronze_responses")):
            return create_empty_df(self.spark, TABLES["bronze_responses"])
        return self.read("bronze_responses")

    def events(self) -> Events:
        """Read the validated prompt and response events."""
        return Events(self.prompts(), self.responses())

    def calls(self) -> DataFrame:
        """Read the gateway's call log."""
        return self.read("call_log")

    def messages(self) -> DataFrame:
        """Read the raw broker messages."""
        return self.read("broker_messages")

    def replay_messages(self, num_batches: int) -> DataFrame:
        """Stream the messages in arrival order, in micro-batches of roughly equal size.

        Messages are copied to files range-partitioned by arrival time. Spark's file source orders
        files by modification time, so mtimes are set to match where the file system supports it.
        """
        files_per_batch = get_parallelism(self.spark)
        replay_dir = new_temp_path(self.spark, "replay")
        messages = self.messages()
        ranged_df = messages.repartitionByRange(
            num_batches * files_per_batch, "arrived_at", *schemas.POSITION_FIELDS
        )
        ranged_df.write.parquet(replay_dir)
        files.set_mtimes_in_name_order(self.spark, replay_dir)
        reader = self.spark.readStream.schema(messages.schema)
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(replay_dir)

    def _glob(self, table: str) -> str:
        """Return a glob matching only this table, as streaming sources reject a plain file path."""
        return self.path(f"{{{table}}}")
