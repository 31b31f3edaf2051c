"""Semi and anti joins for matching a small batch to a large history table without shuffling it."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

# The false positive rate is about 1% at five keys per 64-bit word, so these sizes support ten
# million to roughly 300 million keys. Beyond that the rate rises gradually.
MIN_WORD_INDEX_BITS = 21
MAX_WORD_INDEX_BITS = 26
# A broadcast word takes about 64 bytes, so a full filter is about an eighth of the heap.
HEAP_BYTES_PER_WORD = 512

_HEAP_SETTINGS = ("spark.driver.memory", "spark.executor.memory")


def word_index_bits(heap: str) -> int:
    """Return the word index width, in bits, of a Bloom filter sized for a heap such as ``16g``."""
    size, unit = re.match(r"\s*(\d+)([kmgtp]?)", heap.lower()).groups()
    max_words = int(size) * 1024 ** " kmgtp".index(unit) // HEAP_BYTES_PER_WORD
    return min(
        max(max_words.bit_length() - 1, MIN_WORD_INDEX_BITS), MAX_WORD_INDEX_BITS
    )


def bloom_semi_join(
    history: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return all ``history`` rows whose key is in ``batch`` or is a Bloom filter false positive.

    This is a semi join against a blocked Bloom filter of the batch's keys. Only non-zero words are
    sent, so the filter grows with the key count, but it is capped by the cluster's smallest heap
    and can always be broadcast. The join key columns must have the same types on both sides.
    """
    return _join_bloom_filter(history, batch, key, "left_semi")


def bloom_anti_join(
    history: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return exactly the rows that ``bloom_semi_join`` excludes, without shuffling them."""
    return _join_bloom_filter(history, batch, key, "left_anti")


def _join_bloom_filter(
    history: DataFrame, batch: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    heap_sizes = (history.sparkSession.conf.get(name, "1g") for name in _HEAP_SETTINGS)
    key_hash = f"xxhash64({', '.join(key)})"
    word_index = (
        f"shiftrightunsigned({key_hash}, {64 - min(map(word_index_bits, heap_sizes))})"
    )
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_filter = batch.groupBy(expr(f"{word_index} AS filter_word")).agg(
        expr(f"bit_or({bit_mask}) AS filter_bits")
    )
    might_contain = expr(
        f"{word_index} = filter_word AND ({bit_mask}) & ~filter_bits = 0"
    )
    return history.join(broadcast(bloom_filter), might_contain, how)


def exact_semi_join(
    history: DataFrame, keys: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Semi join ``history`` to ``keys``, prefiltering with a Bloom filter to reduce the shuffle."""
    return bloom_semi_join(history, keys, key).join(keys, list(key), "left_semi")


def null_safe_anti_join(
    rows: DataFrame, other: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``other``, treating nulls as equal."""
    other = other.selectExpr(*(f"{name} AS other_{name}" for name in key))
    join_condition = " AND ".join(f"{name} <=> other_{name}" for name in key)
    return rows.join(other, expr(join_condition), "left_anti")
