"""Running sums over groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col

from meterlake.functions.times import time_bucket_index

# About half a million blocks per year. Even in a burst, a block has one row per distinct timestamp.
BLOCK_MINUTES = 1


def running_sums(
    deltas: DataFrame,
    group_cols: Sequence[str],
    timestamp_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Sum each value column per group and timestamp, and add its running sum as ``<name>_so_far``.

    Rows are partitioned into short time blocks that are summed independently. Only a group's block
    totals are processed in a single task. The total of all preceding blocks is added to each block
    as an offset row, which has a null timestamp and therefore sorts first.
    """
    sum_exprs = [F.sum(name).alias(name) for name in value_cols]
    timestamp_totals = (
        deltas.where(col(timestamp_col).isNotNull())
        .groupBy(*group_cols, timestamp_col)
        .agg(*sum_exprs)
    )
    timestamp_totals = timestamp_totals.withColumn(
        "block", time_bucket_index(col(timestamp_col), BLOCK_MINUTES)
    )

    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        timestamp_totals.groupBy(*group_cols, "block")
        .agg(*sum_exprs)
        .withColumns({name: F.sum(name).over(preceding_window) for name in value_cols})
        .dropna(how="all", subset=list(value_cols))
    )
    running_window = (
        Window.partitionBy(*group_cols, "block")
        .orderBy(asc_nulls_first(timestamp_col))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timestamp_totals.unionByName(block_offsets, allowMissingColumns=True)
        .withColumns(
            {f"{name}_so_far": F.sum(name).over(running_window) for name in value_cols}
        )
        .where(col(timestamp_col).isNotNull())
        .drop("block")
    )
