from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, shiftleft

from meterlake.llm import simhash
from meterlake.llm.simhash import (
    drop_near_duplicates,
    build_key_masks,
    find_near_duplicate_groups,
)
from meterlake.sources.workspace import stage
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.samples import (
    CONFLICTING_COLUMN_NAMES,
    TEXT_SCHEMA,
    brute_force_components,
    generate_text,
    smallest_id,
    table,
)


def reference_simhash(text: str | None, width: int = 3) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingle_starts = range(max(len(words) - width + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[n : n + width]).encode(), 42)
        for n in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_clusters(
    rows: list[tuple], width: int = 3, distance: int = 3
) -> list[tuple]:
    fingerprints = [reference_simhash(text, width) for _, text in rows]
    components = brute_force_components(
        len(rows),
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= distance,
    )
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    return [
        (row[0], signed_fingerprints[n], smallest_id(rows, components[n]))
        for n, row in enumerate(rows)
    ]


@pytest.mark.parametrize("width, distance", [(3, 3), (5, 6)])
def test_near_duplicate_groups_across_tiles_match_brute_force(
    spark, scattered, width, distance
):
    rows = [
        (n * 37 % 211, f"{generate_text(150, n % 3)} {generate_text(n % 5, n)}")
        for n in range(180)
    ]
    rows += [(300 + n, generate_text(40, 100 + n)) for n in range(30)]

    result = find_near_duplicate_groups(
        table(spark, rows, TEXT_SCHEMA), width, distance, tile_rows=8
    )

    expected = brute_force_clusters(rows, width, distance)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected}) - 40
    assert_rows_equal(result, expected)


def test_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "One"),
        (5, "oNE\x0b"),
        (6, "one two"),
        (7, "É a"),
    ]
    rows += [
        (8, "é a"),
        (9, "a b c d"),
        (9, "a b c d"),
        (9, "other"),
        (None, "one"),
        (None, "x"),
    ]
    rows += [
        (10, "a\u00a0b c d"),
        (11, generate_text(70_000, 1)),
        (12, "same " * 70_000),
    ]

    assert_rows_equal(
        find_near_duplicate_groups(table(spark, rows, TEXT_SCHEMA)),
        brute_force_clusters(rows),
    )


def test_keeps_one_row_per_group_and_shuffles_text_once(spark, scattered):
    text = generate_text(3000, 1)
    rows = [(5, text, "b"), (5, text, "a"), (5, text, "a"), (6, f"{text} more", "a")]
    rows += [
        (None, text, "a"),
        (5, "other", None),
        (None, "alone", "a"),
        (None, "alone", "a"),
    ]
    rows += [(8, "", "a"), (7, None, "a")]
    expected = [
        (5, text, "a"),
        (5, "other", None),
        (None, "alone", "a"),
        (7, None, "a"),
    ]

    result = drop_near_duplicates(table(spark, rows, f"{TEXT_SCHEMA}, source string"))

    assert get_physical_plan(result).count("hashpartitioning") == 2
    assert_rows_equal(result, [(*row, *CONFLICTING_COLUMN_NAMES) for row in expected])


def test_empty_input(spark):
    assert_rows_equal(find_near_duplicate_groups(table(spark, [], TEXT_SCHEMA)), [])


@pytest.mark.parametrize(
    "fingerprints, keys", [(1, 4), (10**6, 10), (10**8, 20), (10**12, 56)]
)
def test_any_three_bit_flips_leave_at_least_one_key_unchanged(fingerprints, keys):
    masks = np.array(build_key_masks(3, fingerprints)).view(np.uint64)
    bit_flips = [sum(1 << bit for bit in bits) for bits in combinations(range(64), 3)]

    assert len(masks) == keys
    assert (np.array(bit_flips, np.uint64)[:, None] & masks == 0).any(axis=1).all()


def test_hot_key_is_split_across_cells(spark):
    same_low_bits = spark.range(2000).select(shiftleft("id", 32).alias("node"))

    cell_sizes = (
        simhash._generate_candidates(same_low_bits, [2**32 - 1], 3, 100, stage)
        .groupBy("cell")
        .count()
    )

    assert cell_sizes.agg(F.max("count")).first()[0] < 300


def make_nearby_fingerprints(size: int, varying_bits: int) -> np.ndarray:
    """Return distinct fingerprints that differ only in their high bits, including the sign bit."""
    high_bits = np.random.default_rng(size).choice(2**varying_bits, size, replace=False)
    return (high_bits.astype(np.uint64) << np.uint64(64 - varying_bits)).view(np.int64)


def collect_cell_members(
    spark, nodes: np.ndarray, distance: int, tile_rows: int
) -> list[list[int]]:
    nodes_df = spark.createDataFrame([(node,) for node in nodes.tolist()], "node long")
    cells = simhash._generate_candidates(
        nodes_df, [0xFFFF], distance, tile_rows, stage
    ).groupBy("cell")
    return [sorted(members) for _, members in cells.agg(collect_list("node")).collect()]


@pytest.mark.parametrize(
    "size, varying_bits, distance", [(1500, 18, 3), (900, 14, 1), (64, 6, 3)]
)
def test_hot_key_pairs_within_distance_share_a_cell(
    spark, size, varying_bits, distance
):
    def find_close_pairs(nodes: list[int]) -> set[tuple[int, int]]:
        pairs = combinations(nodes, 2)
        return {(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance}

    nodes = make_nearby_fingerprints(size, varying_bits)

    cells = collect_cell_members(spark, nodes, distance, tile_rows=8)

    expected = find_close_pairs(sorted(nodes.tolist()))
    assert (
        len(expected) > 100 and set().union(*map(find_close_pairs, cells)) == expected
    )


def test_hot_key_avoids_all_pairs_comparison(spark):
    size = 20_000

    cells = collect_cell_members(
        spark, make_nearby_fingerprints(size, 32), distance=3, tile_rows=100
    )

    assert sum(map(len, cells)) < 5 * size
    assert sum(len(cell) ** 2 for cell in cells) < size**2 / 50
