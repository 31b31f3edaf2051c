"""Load dashboard data from an offline Gold snapshot if one exists, otherwise from live Gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract

from meterlake.schemas import GOLD_SCHEMA
from meterlake.sources import files
from meterlake.sources.tables import PartitionedTable


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read a Gold export and cast it to the Gold schema.

    Its ``day`` or ``day_text`` column may be a date, a timestamp or a string that starts with a
    date. Rows without a valid date are dropped.
    """
    df = spark.read.parquet(path)
    day_text = col("day" if "day" in df.columns else "day_text").cast("string")
    day = regexp_extract(day_text, r"\A(?!0000)\d{4}-\d\d-\d\d", 0).try_cast("date")
    columns = (col(name).cast(dtype) for name, dtype in GOLD_SCHEMA.items())
    return df.withColumn("day", day).where("day IS NOT NULL").select(*columns)


def load_report_data(
    gold: PartitionedTable, snapshot_path: str | None = None
) -> DataFrame:
    """Load Gold rows from exactly one ``source``: ``snapshot`` if that file exists, else ``live``.

    An existing but unreadable snapshot raises an error rather than falling back to live data.
    """
    if snapshot_path and files.exists(gold.spark, snapshot_path):
        return read_snapshot(gold.spark, snapshot_path).withColumn(
            "source", lit("snapshot")
        )
    return gold.read().withColumn("source", lit("live"))
