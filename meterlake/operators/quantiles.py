"""Exact discrete quantiles computed from histograms.

Callers first count rows per group and value, which Spark partially aggregates before the shuffle
and distributes across all tasks. The window then processes one row per distinct value, such as a
whole millisecond, regardless of group size. Unlike the ``percentile_disc`` buffer, it can spill.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from meterlake.operators.skew import salt_from_column


def with_ranks(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Add ``last_rank``, the rank of the value's last occurrence, and ``value_count``.

    Both count the non-null values of the group, in ascending order.
    """
    window = Window.partitionBy(*group_cols).orderBy(value_col)
    non_null_count = F.sum(when(col(value_col).isNotNull(), col(weight_col)))
    frame_start = Window.unboundedPreceding
    return histogram.select(
        "*",
        non_null_count.over(window.rowsBetween(frame_start, Window.currentRow)).alias(
            "last_rank"
        ),
        non_null_count.over(
            window.rowsBetween(frame_start, Window.unboundedFollowing)
        ).alias("value_count"),
    )


def compress_histogram(
    histogram: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight_col: str,
    accuracy: int,
) -> DataFrame:
    """Compress each group's histogram to a bounded size, with rank error at most 1 / ``accuracy``.

    Each group is salted so that separate tasks rank its values. Within a salt, values whose last
    ranks fall in the same one of ``accuracy`` equal buckets are merged into the smallest value.
    """
    salted = histogram.withColumn("slice", salt_from_column(value_col))
    rank_bucket = expr(
        f"if({value_col} IS NULL, NULL, last_rank * {accuracy:d} DIV value_count)"
    )
    return (
        with_ranks(salted, [*group_cols, "slice"], value_col, weight_col)
        .groupBy(*group_cols, "slice", rank_bucket)
        .agg(F.min(value_col).alias(value_col), F.sum(weight_col).alias(weight_col))
        .select(*group_cols, value_col, weight_col)
    )


def reaches_percentile(percent: int) -> Column:
    """Check whether a ``with_ranks`` row is at or above rank ceil(percent / 100 * n)."""
    return expr(f"last_rank * 100 >= value_count * {percent:d}")


def aggregate_with_percentiles(
    histogram: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight_col: str,
    percentiles: Mapping[str, int],
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per group with the given aggregates followed by the named percentiles.

    Percentiles are discrete: each is one of the group's values, or null if the group has none.
    """
    percentile_exprs = (
        F.min(when(reaches_percentile(percent), col(value_col))).alias(name)
        for name, percent in percentiles.items()
    )
    return (
        with_ranks(histogram, group_cols, value_col, weight_col)
        .groupBy(*group_cols)
        .agg(*aggregates, *percentile_exprs)
    )
