"""Read corpus tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table: ``documents``, ``embeddings``, ``pages``, ``labels`` or ``conversations``."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{table}.parquet")
