"""Pack sequences into training batches, using length buckets that minimize padding.

Every sequence is padded to the upper boundary of its bucket. Spark computes a histogram of sequence
lengths, which has at most ``max_length`` rows regardless of corpus size. Dynamic programming over
it finds the optimal boundaries, and each bucket is split into batches that fill a token budget.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import deque
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    sequence,
    xxhash64,
)

from meterlake.llm.batches import limit_batch_bytes
from meterlake.llm.columns import token_count
from meterlake.llm.ordering import with_offsets, with_row_id
from meterlake.sources.workspace import scratch


def pack_sequences(
    documents: DataFrame,
    max_length: int = 4096,
    buckets: int = 16,
    batch_tokens: int = 65_536,
    tokens: Column | None = None,
    order: Column | None = None,
) -> DataFrame:
    """Split documents into training sequences, one per row, and assign each a bucket and batch.

    A sequence is the ``n_tokens`` tokens of ``doc_id`` starting at ``token_start``. It is padded to
    ``padded_length``, the boundary of its ``bucket``, and is row ``batch_row`` of ``batch_id``. All
    indices are zero-based. No batch exceeds ``batch_tokens`` including padding, and only the last
    batch of a bucket can have room for another sequence.

    ``tokens`` is the document length and defaults to the word count of ``text``. Batches are filled
    in ``order``, which defaults to a hash of the id; ties are broken by id, start and length.

    Documents longer than ``max_length`` tokens are split into several sequences, not truncated. A
    null or empty text produces a row with no tokens, bucket or batch. Duplicate rows and rows with
    a null id are each packed. Other columns are ignored, and empty input returns an empty result.
    """
    if not 1 <= max_length <= batch_tokens or buckets < 1:
        raise ValueError("Packing needs a bucket, and 1 <= max_length <= batch_tokens.")
    with scratch(documents.sparkSession) as stage_temp:
        sequences = stage_temp(
            with_row_id(_split_into_sequences(documents, max_length, tokens, order))
        )
        histogram = dict(
            sequences.where("n_tokens > 0").groupBy("n_tokens").count().collect()
        )
        boundaries = find_optimal_boundaries(histogram, buckets)
        lower_bounds = F.filter(
            _long_array_literal([0, *boundaries]),
            lambda boundary: boundary < col("n_tokens"),
        )
        ranked = with_offsets(
            sequences.withColumn("bucket", F.size(lower_bounds) - 1),
            "bucket",
            ["place", "doc_id", "token_start", "n_tokens", "serial"],
        )

    bucket_sizes = [0] * len(boundaries)
    for length, count in histogram.items():
        bucket_sizes[bisect_left(boundaries, length)] += count
    capacities = [batch_tokens // boundary for boundary in boundaries]
    batch_counts = (
        -(-size // capacity) for size, capacity in zip(bucket_sizes, capacities)
    )
    bucket_lookups = {
        "padded_length": boundaries,
        "capacity": capacities,
        "first_batch": list(accumulate(batch_counts, initial=0)),
    }
    bucket_cols = {
        name: get(_long_array_literal(values), "bucket")
        for name, values in bucket_lookups.items()
    }
    return ranked.withColumns(bucket_cols).selectExpr(
        "doc_id",
        "token_start",
        "n_tokens",
        "nullif(bucket, -1) AS bucket",
        "padded_length",
        "first_batch + offset DIV capacity AS batch_id",
        "offset % capacity AS batch_row",
    )


def find_optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return up to ``buckets`` ascending boundaries that minimize padding for the histogram."""
    lengths = [0, *sorted(histogram)]
    cum_counts = list(accumulate(histogram.get(length, 0) for length in lengths))
    costs = [length * count for length, count in zip(lengths, cum_counts)]
    backpointers = [[0] * len(lengths)]
    for _ in range(1, min(buckets, len(histogram))):
        costs, splits = _add_bucket(costs, lengths, cum_counts)
        backpointers.append(splits)
    boundaries, end = [], len(lengths) - 1
    while end:
        boundaries.append(lengths[end])
        end = backpointers.pop()[end]
    return boundaries[::-1]


def _add_bucket(
    costs: list[int], lengths: list[int], cum_counts: list[int]
) -> tuple[list[int], list[int]]:
    """Return the minimum padded size up to each length with one more bucket, and its split point.

    For a fixed split point the size is linear in the last length, so only splits on the lower
    convex hull of (count, cost) can be optimal. This convex hull trick makes the step linear
    instead of quadratic.
    """

    def padded_size(split: int, end: int) -> int:
        return costs[split] + lengths[end] * (cum_counts[end] - cum_counts[split])

    def is_off_hull(a: int, b: int, c: int) -> bool:
        rise_to_b = costs[b] - costs[a]
        rise_to_c = costs[c] - costs[a]
        return rise_to_b * (cum_counts[c] - cum_counts[a]) >= rise_to_c * (
            cum_counts[b] - cum_counts[a]
        )

    hull, splits = deque([0]), [0]
    for end in range(1, len(lengths)):
        while len(hull) > 1 and padded_size(hull[1], end) < padded_size(hull[0], end):
            hull.popleft()
        splits.append(hull[0])
        while len(hull) > 1 and is_off_hull(hull[-2], hull[-1], end):
            hull.pop()
        hull.append(end)
    return [padded_size(split, end) for end, split in enumerate(splits)], splits


def _split_into_sequences(
    documents: DataFrame, max_length: int, tokens: Column | None, order: Column | None
) -> DataFrame:
    limit_batch_bytes(documents.sparkSession)
    sort_key = xxhash64("doc_id") if order is None else order
    doc_lengths = documents.select(
        "doc_id", sort_key.alias("place"), token_count(tokens).alias("length")
    )
    zero = lit(0).cast("long")
    starts = sequence(zero, greatest(col("length") - 1, zero), lit(max_length))
    n_tokens = least(col("length") - col("token_start"), lit(max_length))
    sequences = doc_lengths.withColumn("token_start", explode(starts))
    return sequences.select(
        "doc_id", "place", "token_start", n_tokens.alias("n_tokens")
    )


def _long_array_literal(values: list[int]) -> Column:
    return lit(values).cast("array<long>")
