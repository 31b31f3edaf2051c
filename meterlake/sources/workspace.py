"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from meterlake.sources import files

Stage = Callable[[DataFrame], DataFrame]


def get_shared_dir(spark: SparkSession) -> str:
    """Return a directory that all executors can access. It may be left unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="meterlake-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/meterlake-{label}-{uuid4().hex}"


def stage(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize a DataFrame to Parquet and read it back.

    This truncates the lineage, survives executor loss and gives the optimizer an accurate size.
    """
    spark = rows.sparkSession
    path = path or new_temp_path(spark, "stage")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Stage]:
    """Yield a ``stage`` function whose output is deleted when the context exits."""
    scratch_dir = new_temp_path(spark, "scratch")
    file_system, hadoop_path = files.resolve_hadoop_path(spark, scratch_dir)
    file_system.mkdirs(hadoop_path)
    try:
        yield lambda rows: stage(rows, f"{scratch_dir}/{uuid4().hex}")
    finally:
        file_system.delete(hadoop_path, True)
