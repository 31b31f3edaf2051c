from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from meterlake.llm.packing import find_optimal_boundaries, pack_sequences
from tests.compare import assert_rows_equal
from tests.llm.samples import TEXT_SCHEMA, table


def padded_size(histogram: dict[int, int], boundaries) -> int:
    return sum(
        n * min(b for b in boundaries if b >= length) for length, n in histogram.items()
    )


def least_padded_size(histogram: dict[int, int], buckets: int) -> int:
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(shorter_lengths, min(buckets - 1, len(shorter_lengths)))
    return min(
        padded_size(histogram, [*boundaries, max_length]) for boundaries in candidates
    )


def assert_full_batches(rows: list, batch_tokens: int) -> None:
    batches = defaultdict(list)
    for row in rows:
        batches[row.batch_id].append(row)
    assert sorted(batches) == list(range(len(batches)))
    for batch_id, batch in batches.items():
        ((bucket, length),) = {(row.bucket, row.padded_length) for row in batch}
        is_last = (
            batch_id + 1 not in batches or batches[batch_id + 1][0].bucket != bucket
        )
        assert sorted(row.batch_row for row in batch) == list(range(len(batch)))
        assert max(row.n_tokens for row in batch) <= length
        assert len(batch) == batch_tokens // length or (
            is_last and len(batch) < batch_tokens // length
        )


@given(
    st.dictionaries(
        st.integers(1, 60), st.integers(1, 10**13), min_size=1, max_size=11
    ),
    st.integers(1, 6),
)
def test_bucket_boundaries_minimize_padding(histogram, buckets):
    boundaries = find_optimal_boundaries(histogram, buckets)

    assert len(boundaries) <= buckets and boundaries == sorted(set(boundaries))
    assert padded_size(histogram, boundaries) == least_padded_size(histogram, buckets)


def test_packs_full_batches_with_minimal_padding(spark, scattered):
    rng = random.Random(0)
    lengths = [5 if n % 2 else rng.randint(1, 70) for n in range(400)]
    documents = table(
        spark, [(n, "w " * length) for n, length in enumerate(lengths)], TEXT_SCHEMA
    )

    rows = pack_sequences(
        documents, max_length=20, buckets=3, batch_tokens=64
    ).collect()

    assert sorted((row.doc_id, row.token_start, row.n_tokens) for row in rows) == [
        (n, start, min(20, length - start))
        for n, length in enumerate(lengths)
        for start in range(0, length, 20)
    ]
    histogram = Counter(row.n_tokens for row in rows)
    assert sum(row.padded_length for row in rows) == least_padded_size(histogram, 3)
    assert_full_batches(rows, 64)


def test_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, " "),
        (3, "a b"),
        (3, "a b"),
        (None, "a"),
        (4, "w " * 100_002),
    ]

    result = pack_sequences(
        table(spark, rows, TEXT_SCHEMA), 50_000, 2, 50_000, order=lit(0)
    )

    assert_rows_equal(
        result,
        [
            (1, 0, 0, None, None, None, None),
            (2, 0, 0, None, None, None, None),
            (None, 0, 1, 0, 2, 0, 0),
            (3, 0, 2, 0, 2, 0, 1),
            (3, 0, 2, 0, 2, 0, 2),
            (4, 100_000, 2, 0, 2, 0, 3),
            (4, 0, 50_000, 1, 50_000, 1, 0),
            (4, 50_000, 50_000, 1, 50_000, 2, 0),
        ],
    )


def test_accepts_custom_token_counts_and_order(spark):
    documents = spark.createDataFrame(
        [(1, 4), (2, 4), (3, 4), (4, None), (5, -1)], "doc_id int, n int"
    )

    result = pack_sequences(documents, 4, 1, 8, tokens=col("n"), order=-col("doc_id"))

    assert_rows_equal(
        result.select("doc_id", "batch_id"),
        [(3, 0), (2, 0), (1, 1), (4, None), (5, None)],
    )


def test_empty_input(spark):
    assert_rows_equal(pack_sequences(table(spark, [], TEXT_SCHEMA)), [])


def test_rejects_max_length_above_batch_tokens(spark):
    with pytest.raises(ValueError, match="batch_tokens"):
        pack_sequences(table(spark, [], TEXT_SCHEMA), max_length=10, batch_tokens=9)
