"""Partitioned Parquet tables with append, upsert and overwrite operations.

Output is only ever replaced through Spark's own overwrite modes. Each partition supports one writer
at a time, and a concurrent reader may briefly find it missing during an overwrite.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Callable, Collection, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat_ws, explode

from meterlake.operators.matching import bloom_semi_join, null_safe_anti_join
from meterlake.schemas import Schema, to_ddl
from meterlake.session import session_settings, get_parallelism
from meterlake.sources import files

log = logging.getLogger(__name__)

# The values of a table's partition columns, as strings.
PartitionKey = tuple[str, ...]

# Optional column that lets a writer assign each row to an output file within its partition.
FILE_NO = "file_no"

_PLAIN_NAME = re.compile(r"[\w.-]+", re.ASCII)

# Creating a file costs as much for one row as for thousands, so even a small write to many
# partitions is worth parallelizing across all cores.
_WRITE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}

# Each task sorts its input by the partition columns before writing. With Spark's default split of
# 128 MB of compressed data, that sort can spill. An explicit session setting takes precedence.
_REWRITE_SPLIT = "32m"


@dataclass(frozen=True)
class PartitionedTable:
    """A fixed-schema table partitioned by one or two columns, the first of which is a date.

    If ``gathers`` is false, rows are written without first being shuffled by partition.
    """

    spark: SparkSession
    path: str
    schema: Schema
    folder_columns: tuple[str, ...]
    gathers: bool = True

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return files.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the whole table. Fails if it does not exist."""
        return self._read([self.path])

    def read_or_empty(self) -> DataFrame:
        """Read the whole table, or return an empty DataFrame if it does not exist yet."""
        return self._read([self.path] if self.exists() else [])

    def read_days(self, days: Iterable[str]) -> DataFrame:
        """Read the given date partitions without listing the files of any others."""
        partition_dirs = [
            f"{self.folder_columns[0]}={day}" for day in sorted(set(days))
        ]
        return self._read(
            files.find_existing_paths(self.spark, self.path, partition_dirs)
        )

    def read_folders(self, partitions: Collection[PartitionKey]) -> DataFrame:
        """Read the given partitions. Others are listed only if a partition value needs escaping."""
        if all(
            _PLAIN_NAME.fullmatch(value or "")
            for partition in partitions
            for value in partition
        ):
            partition_dirs = sorted(map(self._name, partitions))
            return self._read(
                files.find_existing_paths(self.spark, self.path, partition_dirs)
            )
        partition_key = concat_ws("/", *self.folder_columns)
        predicate = partition_key.isin(
            ["/".join(filter(None, partition)) for partition in partitions]
        )
        return self.read_days(partition[0] for partition in partitions).where(predicate)

    def stored_days(self) -> list[str]:
        """Return the sorted dates that have a partition directory."""
        prefix = f"{self.folder_columns[0]}="
        names = files.list_directory(self.spark, self.path)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def days_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition dates in ``df``."""
        return collect_distinct_days(df, col(self.folder_columns[0]))

    def folders_of(self, df: DataFrame) -> set[PartitionKey]:
        """Return the distinct partition keys in ``df``."""
        keys_df = df.selectExpr(
            *(f"CAST({name} AS STRING)" for name in self.folder_columns)
        )
        return {tuple(row) for row in keys_df.distinct().collect()}

    def gathered(self, df: DataFrame) -> DataFrame:
        """Cluster rows by partition, so that each is written as a few well-sized files.

        The rebalance hint lets adaptive query execution split a skewed partition across tasks.
        """
        if FILE_NO in df.columns:
            return df.repartition(
                get_parallelism(self.spark), *self.folder_columns, FILE_NO
            )
        return df.hint("rebalance", *self.folder_columns)

    def append(self, df: DataFrame) -> None:
        """Append rows. An empty DataFrame writes no data files."""
        self.finish_rewrites(in_the_way_of=df)
        self._write(df, "append")

    def append_missing(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Append the rows whose key does not yet exist in their partition. Idempotent."""
        self.finish_rewrites(in_the_way_of=df)
        if self.exists():
            existing_df = bloom_semi_join(
                self.read_folders(self.folders_of(df)), df, key_columns
            )
            df = null_safe_anti_join(df, existing_df, key_columns)
        self._write(df, "append")

    def upsert(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Insert rows, replacing any with the same key. The key must determine the partition."""
        self.finish_rewrites()
        if not self.exists():
            self._write(df, "append")
            return
        partitions = self.folders_of(df)
        unchanged_df = null_safe_anti_join(
            self.read_folders(partitions), df, key_columns
        )
        self.rewrite_folders(
            unchanged_df.unionByName(df.select(*self.schema)), partitions
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table. ``df`` must not read from this table."""
        self.finish_rewrites()
        self._write(df, "overwrite", partitionOverwriteMode="static")

    def overwrite_folders(
        self, df: DataFrame, emptied: Collection[PartitionKey] = ()
    ) -> None:
        """Overwrite ``df``'s partitions and truncate ``emptied``. ``df`` must not read this table."""
        self._write(df, "overwrite", partitionOverwriteMode="dynamic")
        self.empty_folders(emptied)

    def empty_folders(self, partitions: Collection[PartitionKey]) -> None:
        """Truncate partitions with an empty overwrite, which makes Spark remove their directories.

        A whole date is dropped if its key is the date alone, or if all its subpartitions are given.
        """
        if not partitions:
            return
        days_to_drop = []
        for day in {partition[0] for partition in partitions}.intersection(
            self.stored_days()
        ):
            names = files.list_directory(
                self.spark, f"{self.path}/{self._name((day,))}"
            )
            prefix = f"{self.folder_columns[-1]}="
            existing = {
                name.removeprefix(prefix) for name in names if name.startswith(prefix)
            }
            requested = {
                partition[-1] for partition in partitions if partition[0] == day
            }
            if day in requested or existing <= requested:
                days_to_drop.append(day)
            elif existing & requested:
                self._overwrite_with_nothing((day,), existing & requested)
        if days_to_drop:
            self._overwrite_with_nothing((), days_to_drop)

    def rewrite_days(self, df: DataFrame, days: Collection[str]) -> None:
        """Run ``rewrite_folders`` on a table partitioned only by date."""
        self.rewrite_folders(df, [(day,) for day in days])

    def rewrite_gathered(
        self, df: DataFrame, partitions: Collection[PartitionKey]
    ) -> None:
        """Run ``rewrite_folders`` without a shuffle, for rows already clustered by partition.

        This holds for rows read directly from this table and for the output of ``gathered``.
        """
        split_size_key = "spark.sql.files.maxPartitionBytes"
        with session_settings(
            self.spark,
            {split_size_key: self.spark.conf.get(split_size_key, _REWRITE_SPLIT)},
        ):
            replace(self, gathers=False).rewrite_folders(df, partitions)

    def rewrite_folders(
        self, df: DataFrame, partitions: Collection[PartitionKey]
    ) -> None:
        """Replace the contents of ``partitions`` with ``df``, dropping any that end up empty.

        ``df`` may read from this table, after ``finish_rewrites``. Spark does not swap partitions
        atomically, so the new data is first staged next to the table. If the job stops during the
        swap, the next writer completes it from the staged copy, so no rows are lost or duplicated.
        """
        if not partitions:
            return
        staging_dir = f"{self._rewrites}/{uuid4().hex}"
        file_system, hadoop_path = files.resolve_hadoop_path(self.spark, staging_dir)
        try:
            df.write.parquet(f"{staging_dir}/rows", compression="zstd")
        except Exception:
            file_system.delete(hadoop_path, True)
            raise
        df = self.spark.read.schema(df.schema).parquet(f"{staging_dir}/rows")
        files.write_text(
            self.spark, f"{staging_dir}/folders.json", json.dumps(list(partitions))
        )
        files.write_text(self.spark, f"{staging_dir}/ready")

        self.overwrite_folders(df, emptied=set(partitions) - self.folders_of(df))

        # Delete the marker first, so that a partially deleted staging copy is never swapped in.
        file_system.delete(hadoop_path.suffix("/ready"), False)
        file_system.delete(hadoop_path, True)

    def finish_rewrites(self, in_the_way_of: DataFrame | None = None) -> None:
        """Complete any ``rewrite_folders`` calls that an earlier run left unfinished.

        If ``in_the_way_of`` gives rows to append, only rewrites that overlap their dates are
        completed, because the others may still be running.
        """
        for rewrite_id in files.list_directory(self.spark, self._rewrites):
            staging_dir = f"{self._rewrites}/{rewrite_id}"
            markers = files.list_directory(self.spark, staging_dir)
            if "ready" not in markers or "finished" in markers:
                continue
            manifest = json.loads(
                files.read_text(self.spark, f"{staging_dir}/folders.json")
            )
            partitions = set(map(tuple, manifest))
            days = {partition[0] for partition in manifest}
            if in_the_way_of is None or days & self.days_of(in_the_way_of):
                staged_df = self.spark.read.parquet(f"{staging_dir}/rows")
                self.overwrite_folders(
                    staged_df, emptied=partitions - self.folders_of(staged_df)
                )
                files.write_text(self.spark, f"{staging_dir}/finished")
                log.warning(
                    "Completed a stopped rewrite. Its copy in %s can be removed.",
                    staging_dir,
                )

    def leftovers(self) -> list[str]:
        """Return the staging directories left behind by interrupted runs."""
        return [
            f"{self._rewrites}/{name}"
            for name in files.list_directory(self.spark, self._rewrites)
        ]

    @property
    def _rewrites(self) -> str:
        parent, _, name = self.path.rpartition("/")
        return f"{parent}/_rewrites/{name}"

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.schema)
        df = read_paths(
            self.spark, paths, schema=to_ddl(self.schema), basePath=self.path
        )
        return df.selectExpr(*self.schema)

    def _name(self, partition: PartitionKey) -> str:
        return "/".join(
            f"{name}={value}" for name, value in zip(self.folder_columns, partition)
        )

    def _overwrite_with_nothing(
        self, parent: PartitionKey, values: Collection[str]
    ) -> None:
        """Truncate the given partitions directly under ``parent``, or under the root for ``()``."""
        parent_columns = self.folder_columns[: len(parent)]
        column, *child_columns = self.folder_columns[len(parent) :]
        partition_spec = ", ".join([f"{column} = {{value}}", *child_columns])
        schema = {
            name: dtype
            for name, dtype in self.schema.items()
            if name not in parent_columns
        }
        view = f"meterlake_{uuid4().hex}"
        nulls = ", ".join(["NULL"] * (len(schema) - 1))
        statement = f"INSERT OVERWRITE {view} PARTITION ({partition_spec}) SELECT {nulls} LIMIT 0"
        reader = self.spark.read.schema(to_ddl(schema)).option(
            "partitionOverwriteMode", "static"
        )
        reader.parquet(f"{self.path}/{self._name(parent)}").createTempView(view)
        try:
            for value in values:
                self.spark.sql(statement, value=value)
        finally:
            self.spark.catalog.dropTempView(view)

    def _write(self, df: DataFrame, mode: str, **options: str) -> None:
        df = self.gathered(df) if self.gathers else df
        writer = df.selectExpr(*self.schema).write.partitionBy(*self.folder_columns)
        # Hadoop commits every finished task it finds under the application attempt ID. The default
        # of 0 would include tasks from an earlier failed write and duplicate their rows.
        writer = writer.option(
            "mapreduce.job.application.attempt.id", uuid4().int % 2**31
        )
        with session_settings(df.sparkSession, _WRITE_SETTINGS):
            writer.mode(mode).options(**options).parquet(self.path)


def read_paths(spark: SparkSession, paths: Sequence[str], **options: str) -> DataFrame:
    """Read Parquet files or directories, listing them with one task per core, not per path."""
    listing_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_parallelism(spark)
        )
    }
    with session_settings(spark, listing_settings):
        return spark.read.load(list(paths), "parquet", **options)


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    nulls = (f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in schema.items())
    return spark.range(0).limit(0).selectExpr(*nulls)


def write_concurrently(spark: SparkSession, *writes: Callable[[], object]) -> list:
    """Run writes to different tables concurrently, so that cores do not idle while one commits.

    Returns their results. Waits for all writes to finish before raising the first failure.
    """
    with ThreadPoolExecutor(len(writes)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]
    return [future.result() for future in futures]


def collect_distinct_days(df: DataFrame, *date_columns: Column) -> set[str]:
    """Collect the distinct dates in the columns as strings. Low cardinality keeps this safe."""
    dates_df = df.select(explode(array(*date_columns)).alias("day")).dropna().distinct()
    return {row[0] for row in dates_df.selectExpr("CAST(day AS STRING)").collect()}
