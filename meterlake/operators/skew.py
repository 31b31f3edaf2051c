"""Skew-aware joins for data in which one key holds a large share of the rows.

Hot keys are detected by sampling. Only their rows take the more expensive skew-handling path, so a
join without hot keys is planned as a plain join. Sampling affects only the join strategy: results
are exact regardless of which keys it detects.

Salts are derived from a hash of the row, never generated at random, so that a task retried after an
executor failure sends each row to the same partition.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, lit, pmod, when, xxhash64

from meterlake.session import get_parallelism
from meterlake.sources.workspace import Stage

log = logging.getLogger(__name__)

# The column holding the number of identical rows that a row represents.
COPIES = "copies"

SAMPLE_FRACTION = 0.01
ROWS_PER_SLICE = 2_000
MAX_SALT_BUCKETS = 1_024
# Limits the collect and broadcast size. Any key beyond the limit holds under 0.1% of the rows.
MAX_HOT_KEYS = 1_000
# Target rows per side in a ``grid_join`` cell, until a key reaches ``MAX_SALT_BUCKETS`` buckets.
ROWS_PER_CELL_SIDE = 200


def find_skewed_keys(key: str, *dfs: DataFrame) -> list:
    """Return the ``key`` values estimated to fill a salt bucket, across all join inputs combined.

    The threshold is low because such a key may have hundreds of matches that the sample misses.
    """
    top_keys = (
        reduce(DataFrame.union, (df.select(key) for df in dfs))
        .sample(SAMPLE_FRACTION, seed=0)
        .groupBy(key)
        .count()
        .where(f"{key} IS NOT NULL AND count >= {ROWS_PER_SLICE * SAMPLE_FRACTION}")
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    hot_keys = [row[key] for row in top_keys.collect()]
    if len(hot_keys) == MAX_HOT_KEYS:
        log.warning(
            "Only the %d heaviest values of %s are split in a join.", len(hot_keys), key
        )
    return hot_keys


def split_by_skew(
    rows: DataFrame, key: str, hot_keys: Sequence
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those with regular or null keys and those with hot keys."""
    is_hot = col(key).isin(*hot_keys)
    return rows.where(~is_hot | col(key).isNull()), rows.where(is_hot)


def skew_aware_lookup(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join ``rows`` to a lookup table of any size that has at most one row per key.

    Rows with hot keys are not shuffled. The matching lookup rows, at most ``MAX_HOT_KEYS``, are
    broadcast instead.
    """
    hot_keys = find_skewed_keys(key, rows)
    if not hot_keys:
        return rows.join(lookup, key, "left")
    regular_rows, hot_rows = split_by_skew(rows, key, hot_keys)
    regular_lookup, hot_lookup = split_by_skew(lookup, key, hot_keys)
    regular_joined = regular_rows.join(regular_lookup, key, "left")
    return regular_joined.unionByName(hot_rows.join(broadcast(hot_lookup), key, "left"))


def collapse_copies(rows: DataFrame) -> DataFrame:
    """Deduplicate rows, recording the number of occurrences in ``copies``."""
    return rows.groupBy(*rows.columns).agg(F.count("*").alias(COPIES))


def expand_copies(rows: DataFrame) -> DataFrame:
    """Undo ``collapse_copies``. A row with a high count is expanded across multiple tasks."""
    columns = [name for name in rows.columns if name != COPIES]
    chunk_size = f"greatest({ROWS_PER_SLICE}, ceil(sqrt({COPIES})))"
    return (
        rows.selectExpr(
            "*", f"explode(sequence(0, {COPIES} - 1, {chunk_size})) AS first_copy"
        )
        .repartition(get_parallelism(rows.sparkSession), *columns, "first_copy")
        .selectExpr(
            *columns,
            f"explode(sequence(1, least({chunk_size}, {COPIES} - first_copy)))",
        )
        .select(*columns)
    )


def expand_stored_copies(stored: DataFrame) -> DataFrame:
    """Apply ``expand_copies`` to a stored table, skipping the shuffle for rows that occur once."""
    unique_rows = stored.where(col(COPIES) == 1).drop(COPIES)
    return unique_rows.union(expand_copies(stored.where(col(COPIES) > 1)))


def grid_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], stage: Stage
) -> DataFrame:
    """Inner join with both sides salted, so that high-fan-out keys are spread across all tasks.

    Rows are counted exactly per key, which also catches bursts too short to show in a sample. Each
    side of a hot key is split into salt buckets, and each pair of buckets is joined in its own grid
    cell. Both sides are read twice.
    """
    sides = {"left": left, "right": right}
    tagged = (
        rows.select(*key, lit(side).alias("side")) for side, rows in sides.items()
    )
    buckets = {
        side: f"least(count_if(side = '{side}') DIV {ROWS_PER_CELL_SIDE} + 1, {MAX_SALT_BUCKETS})"
        for side in sides
    }
    grids = reduce(DataFrame.union, tagged).groupBy(*key)
    grids = grids.agg(
        *(expr(f"{count} AS {side}_slices") for side, count in buckets.items())
    )
    grids = stage(grids.where("left_slices * right_slices > 1"))
    salted_key = [*key, "left_slice", "right_slice"]

    def add_salt(side: str, other_side: str) -> DataFrame:
        rows = sides[side]
        salt = pmod(xxhash64(*rows.columns), expr(f"coalesce({side}_slices, 1)"))
        other_salts = expr(
            f"explode(sequence(0, coalesce({other_side}_slices, 1) - 1))"
        )
        salted = rows.join(grids, list(key), "left").select(
            *rows.columns,
            salt.alias(f"{side}_slice"),
            other_salts.alias(f"{other_side}_slice"),
        )
        return salted.repartition(get_parallelism(rows.sparkSession), *salted_key)

    return (
        add_salt("left", "right")
        .join(add_salt("right", "left"), salted_key)
        .drop(*salted_key[-2:])
    )


def salted_left_join(
    left: DataFrame, right: DataFrame, key: str, unless_matched: Sequence[str] = ()
) -> DataFrame:
    """Left join rows with hot keys, returning each distinct result once with its ``copies``.

    Each side of a key is split into salt buckets, and each pair of buckets is a separate join key.
    The left columns in ``unless_matched`` are set to null for keys that have a match, so that more
    rows collapse as duplicates.
    """
    right, right_buckets = _count_salt_buckets(right, key, "right")
    left = left.join(right_buckets, key, "left")
    is_unmatched = col("right_slices").isNull()
    left = left.withColumns(
        {name: when(is_unmatched, col(name)) for name in unless_matched}
    )
    left, left_buckets = _count_salt_buckets(left, key, "left")
    salted_key = [key, "left_slice", "right_slice"]

    def add_salt(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        salt = pmod(xxhash64(*rows.columns), f"{side}_slices")
        other_salts = expr(
            f"explode(sequence(0, coalesce({other_side}_slices, 1) - 1))"
        )
        salted = rows.withColumns(
            {f"{side}_slice": salt, f"{other_side}_slice": other_salts}
        )
        return salted.repartition(get_parallelism(rows.sparkSession), *salted_key).drop(
            f"{side}_slices"
        )

    salted_left = add_salt(left.join(left_buckets, key), "left", "right")
    salted_right = add_salt(
        right.join(right_buckets, key).join(left_buckets, key), "right", "left"
    )
    return (
        salted_left.join(salted_right, salted_key, "left")
        .where(is_unmatched | col("right_copies").isNotNull())
        .withColumn(COPIES, expr("left_copies * coalesce(right_copies, 1)"))
        .drop(
            *(
                f"{side}_{n}"
                for side in ("left", "right")
                for n in ("slice", "slices", "copies")
            )
        )
    )


def _count_salt_buckets(
    rows: DataFrame, key: str, side: str
) -> tuple[DataFrame, DataFrame]:
    """Return distinct rows with ``<side>_copies``, and each key's bucket count, ``<side>_slices``.

    The count references the copies column only so that Spark reuses one shuffle for both results.
    """
    distinct = collapse_copies(rows).withColumnRenamed(COPIES, f"{side}_copies")
    buckets = f"least(ceil(count_if({side}_copies > 0) / {ROWS_PER_SLICE}), {MAX_SALT_BUCKETS})"
    return distinct, broadcast(
        distinct.groupBy(key).agg(expr(f"{buckets} AS {side}_slices"))
    )


def salt_from_column(column: str) -> Column:
    """Hash a column that varies within a group into one of ``MAX_SALT_BUCKETS`` salt values."""
    return pmod(xxhash64(column), lit(MAX_SALT_BUCKETS))


def with_group_sums(
    rows: DataFrame, group_by: str, salt_by: str, sums: Mapping[str, Column]
) -> DataFrame:
    """Add per-group sums to each row, like a window, without moving a whole group to one partition.

    ``salt_by`` names a column that varies within a group. Rows with a null group key get null sums.
    """
    salted = rows.withColumn("group_slice", salt_from_column(salt_by))
    group_window = Window.partitionBy(group_by)
    totals = (
        salted.groupBy(group_by, "group_slice")
        .agg(*(F.sum(value).alias(name) for name, value in sums.items()))
        .withColumns({name: F.sum(name).over(group_window) for name in sums})
    )
    return salted.join(totals, [group_by, "group_slice"], "left").select(
        *rows.columns, *sums
    )
