from __future__ import annotations

import math

import numpy as np
import pytest

from meterlake.llm import embedding_dedup
from meterlake.llm.embedding_dedup import (
    find_near_duplicate_vectors,
    compute_principal_axes,
)
from meterlake.sources.workspace import stage
from tests.compare import assert_rows_equal
from tests.llm.samples import brute_force_components, smallest_id, table

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_dedup(rows: list[tuple], threshold: float) -> list[tuple]:
    def is_valid(vector, label) -> bool:
        is_finite = vector and all(x is not None and math.isfinite(x) for x in vector)
        return label is not None and bool(is_finite) and any(vector)

    vectors = [
        np.array(vector) if is_valid(vector, label) else None
        for _, vector, label in rows
    ]

    def is_linked(i: int, j: int) -> bool:
        a, b = vectors[i], vectors[j]
        if (
            i == j
            or a is None
            or b is None
            or rows[i][2] != rows[j][2]
            or len(a) != len(b)
        ):
            return False
        return bool(a @ b / math.sqrt((a @ a) * (b @ b)) >= threshold)

    component_ids = [
        smallest_id(rows, members)
        for members in brute_force_components(len(rows), is_linked)
    ]
    return [
        (
            row[0],
            sum(is_linked(i, j) for j in range(len(rows))),
            component_id,
            row[0] == component_id is not None,
        )
        for i, (row, component_id) in enumerate(zip(rows, component_ids))
    ]


def test_clusters_chains_and_duplicates_across_tiles_match_brute_force(
    spark, scattered
):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(12, 40)) * np.linspace(3, 0.3, 40)
    vectors = [centroids[n % 12] + rng.normal(size=40) * 0.27 for n in range(240)]
    vectors += [vectors[0]] * 60
    vectors += [
        np.pad([math.cos(n * 0.15), math.sin(n * 0.15)], (38, 0)) for n in range(20)
    ]
    ids = rng.permutation(len(vectors)).tolist()
    rows = [
        (ids[n], vector.tolist(), int(n % 7 == 1)) for n, vector in enumerate(vectors)
    ]

    result = find_near_duplicate_vectors(
        table(spark, rows, VECTOR_SCHEMA), tile_rows=16
    )

    expected = brute_force_dedup(rows, 0.98)
    assert 20 < len({row[2] for row in expected}) < 200
    assert_rows_equal(result, expected)


@pytest.mark.parametrize("tile_rows", [None, 700])
def test_pruning_distant_candidates_preserves_all_links(spark, tile_rows):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(2000, 40)) * 0.6 ** np.arange(40)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    link_counts = (unit_vectors @ unit_vectors.T >= 0.98).sum(axis=1) - 1
    rows = [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]

    result = find_near_duplicate_vectors(
        table(spark, rows, VECTOR_SCHEMA), tile_rows=tile_rows
    )

    assert link_counts.min() == 0 and link_counts.sum() > len(rows)
    assert_rows_equal(
        result.select("vec_id", "n_links"), list(enumerate(link_counts.tolist()))
    )


def test_tile_size_shrinks_with_vector_dimension(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "MAX_TILE_COMPONENTS", 12)
    rows = [(n, [1.0] * dimension, 0) for n, dimension in enumerate([2, 4, 50] * 12)]
    vectors = spark.createDataFrame(
        rows, "node long, embedding array<double>, label int"
    )

    tiles = embedding_dedup._assign_tiles(vectors, np.eye(0), 4, stage)

    tile_sizes = tiles.groupBy("group.length", "tile").count().drop("tile").distinct()
    assert_rows_equal(tile_sizes, [(2, 4), (4, 3), (50, 1)])


def test_edge_case_rows(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [inf, 1.0],
        [-inf, 1.0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2, 100)]
    rows += [(1, [1.0, 0.0], None), (2, [1.0, 0.0], None), (3, [1.0, 0.0, 0.0], 1)]
    rows += [
        (4, [1.0, 0.0], 1),
        (4, [1.0, 0.0], 1),
        (5, [1e300, -0.0], 1),
        (6, [1e-300, 0.0], 1),
    ]
    rows += [
        (None, [0.0, 1.0], 1),
        (5, [0.0, 2.0], 1),
        (None, [-1.0, 0.0], 1),
        (7, [1.0, 0.0], 2),
    ]
    scaled_rows = [
        (n, [1.0, 0.0] if n in (5, 6) and vector[0] else vector, label)
        for n, vector, label in rows
    ]

    assert_rows_equal(
        find_near_duplicate_vectors(table(spark, rows, VECTOR_SCHEMA)),
        brute_force_dedup(scaled_rows, 0.98),
    )


@pytest.mark.parametrize("threshold, links", [(0.96, 1), (math.nextafter(0.96, 1), 0)])
def test_similarity_threshold_is_inclusive(spark, threshold, links):
    vectors = table(spark, [(1, [3.0, 4.0], 0), (2, [4.0, 3.0], 0)], VECTOR_SCHEMA)

    assert_rows_equal(
        find_near_duplicate_vectors(vectors, threshold).select("n_links"),
        [(links,)] * 2,
    )


def test_empty_input(spark):
    assert_rows_equal(find_near_duplicate_vectors(table(spark, [], VECTOR_SCHEMA)), [])


def test_pairs_only_tiles_close_on_first_principal_axis(spark):
    angles = np.linspace(-1, 1, 400).tolist()
    rows = [
        (n, [math.cos(angle), 0.0, math.sin(angle)], 0, 1)
        for n, angle in enumerate(angles)
    ]
    schema = "node long, embedding array<double>, label int, copies int"
    vectors = spark.createDataFrame(rows, schema)

    axes = compute_principal_axes(vectors)
    tiles = embedding_dedup._assign_tiles(vectors, axes, 20, stage)
    pairs = (
        embedding_dedup._build_tile_pairs(vectors, tiles, 0.999)
        .groupBy("low", "high")
        .count()
    )

    assert np.allclose(np.abs(axes[:, 0]), [0, 0, 1])
    assert {row["count"] for row in pairs.collect()} == {20, 40}
    assert pairs.count() == 20 + 19
