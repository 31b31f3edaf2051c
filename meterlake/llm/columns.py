"""Shared column expressions for document and vector operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    forall,
    greatest,
    lit,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from meterlake.llm.batches import iter_utf8_bytes


def document_key(*labels: str) -> Column:
    """Build a composite document key from ``doc_id``, a hash of the text and any label columns.

    Struct fields are compared null-safely, so joining on the key keeps rows with a null ID. The
    type must match the stored key exactly, or the join would reshuffle both sides.
    """
    fields = ", ".join(
        ["doc_id: long", "hash: long", *(f"{label}: string" for label in labels)]
    )
    return struct("doc_id", xxhash64("text"), *labels).cast(f"struct<{fields}>")


def deduplicate_by_key(key: Column, documents: DataFrame) -> DataFrame:
    """Keep one document per ``key``, with all of its columns in the ``row`` struct.

    Selection is deterministic, based only on row values. Each task deduplicates before the shuffle.
    """
    keyed_df = documents.select(key.alias("key"), struct("*").alias("row"))
    key_window = Window.partitionBy("key").orderBy(
        to_json(col("row").dropFields("text"))
    )
    return (
        keyed_df.withColumn("copy", row_number().over(key_window))
        .where("copy = 1")
        .drop("copy")
    )


def word_count(text: Column | str = "text") -> Column:
    """Count words delimited by ASCII whitespace; 0 for null."""
    whitespace_table = np.isin(np.arange(256), list(b" \t\n\v\f\r")).tobytes()

    def count_word_starts(text: bytes) -> int:
        is_whitespace = np.frombuffer((b" " + text).translate(whitespace_table), bool)
        return np.count_nonzero(is_whitespace[:-1] > is_whitespace[1:])

    @arrow_udf("long")
    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array(map(count_word_starts, iter_utf8_bytes(texts)), pa.int64())

    return count_words(text)


def token_count(tokens: Column | None) -> Column:
    """Return ``tokens`` with null and negative values as 0, or the word count if it is ``None``."""
    return word_count() if tokens is None else greatest(tokens.cast("long"), lit(0))


def is_finite(vector: Column | str) -> Column:
    """Return true if the vector is non-null and has no null, infinite or NaN elements."""
    return coalesce(forall(vector, lambda x: F.abs(x) < float("inf")), lit(False))
