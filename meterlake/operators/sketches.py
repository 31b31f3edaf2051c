"""Bounded-size sketches for mergeable quantiles and frequent values."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    lit,
    log,
    map_from_entries,
    signum,
    struct,
    when,
)

from meterlake.operators.quantiles import aggregate_with_percentiles

# Bucket widths grow by this factor, so a bucket's midpoint is within 0.5% of its values.
# All 64-bit integers of one sign fit in 4,400 buckets (Masson, Rim and Lee: DDSketch, 2019).
BUCKET_GROWTH = 1.01
QUANTILE_SKETCH_TYPE = "map<int, bigint>"


def build_quantile_sketches(
    df: DataFrame, group_cols: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Build a ``sketch`` of bucket counts per group from the non-null integers in ``value_col``."""
    value = col(value_col).cast("double")
    magnitude = floor(log(greatest(F.abs(value), lit(1))) / math.log(BUCKET_GROWTH)) + 1
    bucket = (signum(value) * magnitude).cast("int")
    return (
        df.where(value.isNotNull())
        .groupBy(*group_cols, bucket.alias("bucket"))
        .agg(F.sum(weight_col).alias("weight"))
        .groupBy(*group_cols)
        .agg(map_from_entries(collect_list(struct("bucket", "weight"))).alias("sketch"))
    )


def merge_quantile_sketches(
    sketches: DataFrame, group_cols: Sequence[str], percentiles: Mapping[str, int]
) -> DataFrame:
    """Merge each group's sketches and return its exact ``count`` and approximate percentiles."""
    bucket = col("bucket")
    midpoint = signum(bucket) * F.pow(lit(BUCKET_GROWTH), F.abs(bucket) - 0.5)
    histogram = (
        sketches.select(*group_cols, explode("sketch").alias("bucket", "weight"))
        .groupBy(*group_cols, "bucket")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("middle", midpoint)
    )
    aggregates = [F.sum("weight").alias("count")]
    return aggregate_with_percentiles(
        histogram, group_cols, "middle", "weight", percentiles, aggregates
    )


def find_frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return values found in at least ``min_share`` of all rows, with ``count`` and ``total_rows``.

    The first pass keeps about 1 / min_share counters per task and has no false negatives. The
    second computes exact counts for those candidates. Neither shuffles a row per distinct value.
    """
    support = min_share / 2
    candidates = df.freqItems([column], support).first()[0]
    value = col(column)
    counts = df.groupBy(when(value.isin(candidates), value).alias(column)).count()
    return (
        counts.agg(
            collect_list(struct(column, "count")).alias("counts"), F.sum("count")
        )
        .toDF("counts", "total_rows")
        .select(inline("counts"), "total_rows")
        .where(value.isNotNull() & (col("count") / col("total_rows") >= min_share))
    )
