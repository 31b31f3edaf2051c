"""Row offsets within ordered groups of any size, without moving a group into one partition."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    input_file_block_start,
    input_file_name,
    length,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import LongType, StructField, StructType

from meterlake.sources.workspace import stage


def with_row_id(df: DataFrame) -> DataFrame:
    """Add ``serial``, a row id that is unique even for duplicates and stable once materialized."""
    return df.withColumn("serial", monotonically_increasing_id())


def write_order_key() -> Column:
    """Return a sort key, evaluated at read time, that restores a table's write order.

    File names sort by length first, because ``part-100000`` follows ``part-99999``.
    """
    return struct(
        length(input_file_name()).alias("name_length"),
        input_file_name().alias("file"),
        input_file_block_start().alias("block"),
        monotonically_increasing_id().alias("row"),
    )


def with_offsets(
    df: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    amount_col: str | None = None,
) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``amount_col`` within each group.

    Without ``amount_col``, the offset is the zero-based row number within the group.

    Range partitioning splits large groups across tasks. Each task computes a local prefix sum, and
    only one total per group and partition is combined across tasks. ``df`` is read twice and should
    be materialized; ``group_col`` must not be null and ``order_cols`` must have no ties.
    """

    def add_partition_offsets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_total = 0
        for batch in batches:
            amounts = batch["step"].to_numpy()
            yield batch.append_column(
                "offset", pa.array(running_total + np.cumsum(amounts) - amounts)
            )
            running_total += amounts.sum()

    partitioned = df.repartitionByRange(group_col, *order_cols).sortWithinPartitions(
        group_col, *order_cols
    )
    step = col(amount_col) if amount_col else lit(1)
    partitioned = partitioned.withColumns(
        {"range": spark_partition_id(), "step": step.cast("long")}
    )
    schema = StructType([*partitioned.schema, StructField("offset", LongType())])
    local_offsets = stage(partitioned.mapInArrow(add_partition_offsets, schema))

    totals = local_offsets.groupBy(group_col, "range").agg(
        F.min("offset").alias("first"), F.sum("step").alias("total")
    )
    cumulative_total = F.sum("total").over(
        Window.partitionBy(group_col).orderBy("range")
    )
    shift = cumulative_total - col("total") - col("first")
    joined = local_offsets.join(
        totals.select(group_col, "range", shift.alias("shift")), [group_col, "range"]
    )
    return joined.select(*df.columns, (col("offset") + col("shift")).alias("offset"))
