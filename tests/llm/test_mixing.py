from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import islice

import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from meterlake.llm.mixing import (
    MixConfig,
    earliest_deadline_first,
    mix_documents,
    build_schedule,
    to_integer_weights,
)
from meterlake.session import get_parallelism
from tests.compare import assert_rows_equal
from tests.llm.samples import CONFLICTING_COLUMN_NAMES, TEXT_SCHEMA, table

SOURCED_TEXT_SCHEMA = f"{TEXT_SCHEMA}, source string"


def assert_balanced_mix(rows: list, block_tokens: int) -> int:
    """Assert that slots are full, stay in their scheduling windows and track the weights. Return the slot count."""
    slots = defaultdict(list)
    weights = {row.source: row.weight for row in rows}
    for row in rows:
        slots[row.slot].append(row)
    slots.pop(None, None)
    blocks_by_source = Counter()
    for slot in range(len(slots)):
        (source,) = {row.source for row in slots[slot]}
        slot_tokens = 0
        for row in sorted(slots[slot], key=lambda row: row.slot_offset):
            assert row.slot_offset == slot_tokens and row.release <= slot < row.deadline
            slot_tokens += row.n_tokens
        assert slot_tokens == block_tokens
        blocks_by_source[source] += 1
        assert all(
            abs(blocks_by_source[name] - w * (slot + 1)) < 1
            for name, w in weights.items()
        )
    return len(slots)


@given(st.lists(st.integers(1, 40), min_size=1, max_size=8))
def test_each_source_stays_within_one_block_of_target(weights):
    period = sum(weights)
    block_counts = [0] * len(weights)
    for num_slots, (source, block) in enumerate(
        islice(earliest_deadline_first(weights), 2 * period), 1
    ):
        assert block == block_counts[source]
        block_counts[source] += 1
        assert all(
            abs(n * period - weight * num_slots) < period
            for n, weight in zip(block_counts, weights)
        )


def test_integer_weights_preserve_exact_ratios_when_possible():
    assert to_integer_weights([0.5, 0.3, 0.2]) == [5, 3, 2]
    assert to_integer_weights([1 / 3, 1 / 3, 1 / 3]) == [1, 1, 1]
    assert to_integer_weights([2**0.5, 1, 1e-9]) == [58_579, 41_421, 1]


def test_downsamples_large_source_and_upsamples_small_source_across_periods(
    spark, scattered
):
    rng = random.Random(0)
    lengths = [rng.randint(1, 40) for _ in range(300)]
    sources = ["hot"] * 240 + ["mid"] * 45 + ["rare"] * 10 + ["unwanted"] * 5
    documents = [(n, "w " * length, sources[n]) for n, length in enumerate(lengths)]
    weights = {"hot": 0.5, "mid": 0.3, "rare": 0.2, "absent": 9}
    config = MixConfig(weights, block_tokens=16, total_tokens=4100)

    rows = build_schedule(
        table(spark, documents, SOURCED_TEXT_SCHEMA), config
    ).collect()

    assert assert_balanced_mix(rows, 16) == 257
    assert {row.doc_id for row in rows} == set(range(300))
    assert {row.source: row.weight for row in rows} == dict(
        hot=0.5, mid=0.3, rare=0.2, unwanted=0
    )
    sampled_tokens = Counter()
    for row in sorted((row for row in rows if row.n_tokens), key=lambda row: row.slot):
        assert row.token_start == sampled_tokens[row.doc_id, row.epoch]
        sampled_tokens[row.doc_id, row.epoch] += row.n_tokens
    assert (
        sum(tokens != lengths[doc_id] for (doc_id, _), tokens in sampled_tokens.items())
        <= 3
    )
    epoch_counts = Counter(doc_id for doc_id, _ in sampled_tokens)
    assert {epoch_counts[n] for n in range(240)} == {0, 1}
    assert (
        2
        < min(rare_epochs := [epoch_counts[n] for n in range(285, 295)])
        >= max(rare_epochs) - 1
    )


def test_edge_case_rows_and_tied_deadlines(spark):
    rows = [
        (1, None, "a"),
        (2, "", "blank"),
        (3, "x y", "a"),
        (3, "x y", "a"),
        (None, "z", None),
    ]
    rows += [(4, "w " * 100_000, "b")]
    config = MixConfig(exponent=0, block_tokens=2, total_tokens=10)

    result = build_schedule(table(spark, rows, SOURCED_TEXT_SCHEMA), config)

    assert_rows_equal(
        result.select("slot", "source", "doc_id", "epoch", "token_start", "n_tokens"),
        [
            (None, "a", 1, None, None, 0),
            (None, "blank", 2, None, None, 0),
            (0, "a", 3, 0, 0, 2),
            (1, "b", 4, 0, 0, 2),
            (2, None, None, 0, 0, 1),
            (2, None, None, 1, 0, 1),
            (3, "a", 3, 1, 0, 2),
            (4, "b", 4, 0, 2, 2),
        ],
    )


def test_returns_whole_documents_in_schedule_order(spark, scattered):
    a, b = (1, "x y", "a"), (2, "u v w z", "b")
    config = MixConfig({"a": 1, "b": 2}, block_tokens=2, total_tokens=12)

    result = mix_documents(
        table(spark, [a, b, b, (3, None, "a")], SOURCED_TEXT_SCHEMA), config
    )

    assert_rows_equal(
        result,
        [(*row, *CONFLICTING_COLUMN_NAMES) for row in (b, a, b, a)],
        ordered=True,
    )


def test_output_files_follow_schedule_with_balanced_token_counts(spark, tmp_path):
    rows = [(n, "w " * (1 + n % 9), "hot" if n % 4 else "rare") for n in range(2000)]
    documents = table(spark, rows, SOURCED_TEXT_SCHEMA)

    mix_documents(documents).write.parquet(str(tmp_path / "mix"))

    parts = [
        pq.read_table(part).to_pydict()
        for part in sorted(tmp_path.glob("mix/*.parquet"))
    ]
    scheduled_docs = (
        build_schedule(documents)
        .where("token_start = 0")
        .orderBy("slot", "slot_offset")
        .collect()
    )
    assert [doc_id for part in parts for doc_id in part["doc_id"]] == [
        row.doc_id for row in scheduled_docs
    ]
    token_counts = ["".join(part["text"]).count("w") for part in parts]
    assert max(token_counts) - min(token_counts) < 3 * 9


def test_small_corpus_is_mixed_in_small_blocks(spark):
    rows = [(n, "a few words", f"source {n % 3}") for n in range(12)]

    assert_rows_equal(
        mix_documents(table(spark, rows, SOURCED_TEXT_SCHEMA)).select("doc_id"),
        [(n,) for n in range(12)],
    )


def test_empty_input(spark):
    assert_rows_equal(build_schedule(table(spark, [], SOURCED_TEXT_SCHEMA)), [])


def test_small_source_epochs_are_distributed_across_partitions(spark):
    documents = table(spark, [(1, "one two", "tiny")], SOURCED_TEXT_SCHEMA)

    spans = build_schedule(
        documents, MixConfig(total_tokens=2_000_000, block_tokens=1000)
    )

    partition_counts = spans.groupBy(spark_partition_id()).count()
    assert partition_counts.agg(F.max("count")).first()[
        0
    ] <= 2 * 1_000_000 / get_parallelism(spark)
    totals = spans.selectExpr(
        "count(DISTINCT epoch)", "max(epoch)", "sum(n_tokens)", "max(slot)"
    )
    assert_rows_equal(totals, [(1_000_000, 999_999, 2_000_000, 1999)])


def test_heavily_upsampled_document_preserves_schedule_order(spark, scattered):
    rows = [(1, "a", "tiny"), *((n, "b", "large") for n in range(2, 3002))]
    documents = table(spark, rows, SOURCED_TEXT_SCHEMA)

    mixed = mix_documents(
        documents, MixConfig({"large": 1, "tiny": 1}, total_tokens=6000, block_tokens=1)
    )

    mixed_rows = mixed.select("source", "doc_id").collect()
    assert [source for source, _ in mixed_rows] == ["large", "tiny"] * 3000
    assert {doc_id for _, doc_id in mixed_rows} == set(range(1, 3002))
