from __future__ import annotations

import math
from operator import mul

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterlake.llm import bit_slices
from meterlake.llm.top_k import build_index, quantise, search
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.samples import table

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(rows: list[tuple], query_stride: int, k: int) -> list[tuple]:
    quantised = [
        (vec_id, tuple(math.floor(256 * x) for x in vector))
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    hits = []
    for query_id, query in {row for row in quantised if row[0] % query_stride == 0}:
        candidates = [
            (vec_id, vector)
            for vec_id, vector in quantised
            if vec_id != query_id and len(vector) == len(query)
        ]
        ranked = sorted(
            (-sum(map(mul, query, vector)), vec_id) for vec_id, vector in candidates
        )
        hits += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return hits


@settings(deadline=None)
@given(st.integers(1, 150), st.integers(1, 19), st.integers(0, 28), st.integers(1, 9))
def test_bit_sliced_top_k_matches_exact_scores(num_rows, dimensions, bits, k):
    rng = np.random.default_rng([num_rows, dimensions, bits])
    vectors, queries = (
        rng.integers(-(2**bits), 2**bits, (n, dimensions)) for n in (num_rows, 3)
    )
    vectors[0] = queries[0] = -(2**bits)
    candidate_mask = rng.random((3, num_rows)) < 0.9

    scores = bit_slices.inner_products(bit_slices.to_bit_slices(vectors), queries)
    hits = bit_slices.select_top_k(scores, bit_slices.pack_bitmaps(candidate_mask), k)

    exact_scores = queries @ vectors.T
    assert set(zip(*hits)) == {
        (query, row, exact_scores[query, row])
        for query in range(3)
        for row in sorted(
            np.flatnonzero(candidate_mask[query]),
            key=lambda row: -exact_scores[query, row],
        )[:k]
    }


@pytest.mark.parametrize("spread", [0.004, 3.0])
def test_multi_block_search_with_ties_matches_brute_force(spark, scattered, spread):
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(200, 11)) * spread).tolist()
    rows = list(zip((rng.permutation(300) - 50).tolist(), vectors + vectors[:1] * 100))
    quantised = quantise(table(spark, rows, VECTOR_SCHEMA))

    result = search(
        build_index(quantised, block_rows=5),
        quantised.where("vec_id % 10 = 0"),
        5,
        20,
        8,
    )

    assert_rows_equal(result, brute_force_top_k(rows, 10, 5))
    assert "Join" not in get_physical_plan(
        result
    ) and "Broadcast" not in get_physical_plan(result)


def test_edge_case_rows(spark):
    rows = [(0, [1.0, -0.001]), (3, [1e9, 5.0])] * 2 + [(1, [0.0, 0.0])]
    rows += [(2, None), (4, [None, 1.0]), (6, [math.nan, 1.0]), (5, [math.inf, 1.0])]
    rows += [
        (None, [9.0, 9.0]),
        (8, []),
        (9, []),
        (10, [1.0, 2.0, 3.0]),
        (12, [0.0, 0.0]),
    ]
    quantised = quantise(table(spark, rows, VECTOR_SCHEMA))

    result = search(build_index(quantised), quantised.where("vec_id % 2 = 0"), 9)

    assert_rows_equal(result, brute_force_top_k(rows, 2, 9))


def test_scores_are_clamped_to_int64_range(spark):
    quantised = quantise(
        table(
            spark, [(0, [1e30]), (1, [-1e30]), (2, [1e30]), (3, [0.0])], VECTOR_SCHEMA
        )
    )

    result = search(build_index(quantised), quantised.where("vec_id = 0"), 5)

    assert_rows_equal(result, [(0, 1, 2, 2**63 - 1), (0, 2, 3, 0), (0, 3, 1, -(2**63))])


def test_empty_input(spark):
    empty_df, single_row_df = (
        quantise(table(spark, rows, VECTOR_SCHEMA)) for rows in ([], [(1, [1.0])])
    )

    assert_rows_equal(search(build_index(empty_df), single_row_df, 5), [])
    assert_rows_equal(search(build_index(single_row_df), empty_df, 5), [])
