"""Line-level deduplication of boilerplate such as menus, footers and licence notices.

Duplicate detection shuffles no text. Each line is reduced to a 128-bit hash, its document and its
position. Rows are range-partitioned and sorted by all three, which spreads very frequent lines
across tasks to avoid skew. A scan in that order sees each line's first occurrence before its
duplicates, and the results are aggregated into one run-length encoded keep bitmap per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_prepend,
    array_remove,
    array_repeat,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    desc_nulls_last,
    flatten,
    lit,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from meterlake.llm.batches import limit_batch_bytes, find_group_starts
from meterlake.llm.columns import document_key
from meterlake.sources.workspace import scratch, stage

_LINE_SCHEMA = "line binary, doc_id long, hash long, position int"
_LINES_IN_MEMORY = 20_000


def build_keep_bitmaps(
    documents: DataFrame, min_chars: int = 20, min_documents: int = 3
) -> DataFrame:
    """Return ``key`` and ``keep_runs`` for each document that has lines to drop.

    Expects ``doc_id`` and ``text``. Lines are split on line feeds and compared after trimming ASCII
    whitespace and lowercasing A to Z. A line of at least ``min_chars`` code points that appears in
    at least ``min_documents`` documents is kept only in the one with the largest id, which retains
    all of its occurrences.

    ``keep_runs`` alternates between counts of kept and dropped lines: ``[2, 1]`` drops the third
    line and keeps the rest. Documents missing from the result keep every line.
    """
    sort_keys = ["line", desc_nulls_last("doc_id"), "hash", "position"]
    with scratch(documents.sparkSession) as stage_temp:
        lines = _hash_lines(documents, min_chars).withColumn(
            "origin", spark_partition_id()
        )
        partitioned = (
            stage_temp(lines).repartitionByRange(*sort_keys, "origin").drop("origin")
        )
        candidates = stage_temp(
            _scan_for_duplicates(
                partitioned.sortWithinPartitions(*sort_keys), min_documents
            )
        )
        dropped = candidates.where("settled").unionByName(
            _resolve_boundary_lines(candidates.where("NOT settled"), min_documents)
        )
        by_document = dropped.groupBy(struct("doc_id", "hash").alias("key"))
        return stage(
            by_document.agg(
                _run_length_encode(collect_set("position")).alias("keep_runs")
            )
        )


def deduplicate_lines(
    documents: DataFrame, min_chars: int = 20, min_documents: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_dropped`` and the deduplicated ``text`` for each row.

    See ``build_keep_bitmaps`` for the rule. Null or empty text counts as one empty line and is
    returned as an empty string, as is text whose lines are all dropped. Long texts are never
    truncated. Rows that share an id count as one document, but each gets its own result; a null id
    sorts below all others. Other columns are ignored, and empty input produces empty output.
    """
    texts = documents.select("doc_id", "text")
    return apply_bitmaps(
        texts, build_keep_bitmaps(texts, min_chars, min_documents)
    ).selectExpr("row.doc_id", "n_lines", "n_dropped", "kept AS text")


def drop_duplicate_lines(
    documents: DataFrame, min_chars: int = 20, min_documents: int = 3
) -> DataFrame:
    """Clean ``text`` as in ``deduplicate_lines``, preserving all rows, columns and null texts."""
    deduped = apply_bitmaps(
        documents, build_keep_bitmaps(documents, min_chars, min_documents)
    )
    text = when(col("n_dropped") > 0, col("kept")).otherwise(col("row.text"))
    return deduped.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def apply_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return each document's ``row`` struct, ``n_lines``, ``n_dropped`` and ``kept`` text."""
    keyed = documents.select(document_key().alias("key"), struct("*").alias("row"))
    with_lines = keyed.join(bitmaps, "key", "left").select(
        "row",
        split(coalesce("row.text", lit("")), "\n").alias("lines"),
        coalesce("keep_runs", array()).alias("runs"),
    )
    drop_mask = flatten(
        transform("runs", lambda length, i: array_repeat(i % 2 == 1, length))
    )
    kept_lines = zip_with(
        "lines", drop_mask, lambda line, drop: when(drop, None).otherwise(line)
    )
    return with_lines.select(
        "row",
        size("lines").cast("long").alias("n_lines"),
        size(array_remove(drop_mask, False)).cast("long").alias("n_dropped"),
        array_join(kept_lines, "\n").alias("kept"),
    )


def _hash_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    """Return one hashed row for each normalized line of at least ``min_chars`` code points."""

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            line_lists = pc.split_pattern(batch["text"], "\n")
            lines = line_lists.values
            starts = line_lists.offsets.to_numpy()
            for offset in range(0, len(lines), _LINES_IN_MEMORY):
                keys = pc.ascii_trim(
                    lines.slice(offset, _LINES_IN_MEMORY), " \t\n\v\f\r"
                )
                eligible_idx = np.flatnonzero(
                    pc.utf8_length(keys).to_numpy() >= min_chars
                )
                keys = (
                    pc.ascii_lower(keys.take(eligible_idx))
                    .cast(pa.large_binary())
                    .to_pylist()
                )
                rows = np.searchsorted(starts, offset + eligible_idx, side="right") - 1
                yield pa.record_batch(
                    {
                        "line": pa.array(
                            map(xxhash.xxh3_128_digest, keys), pa.binary()
                        ),
                        "doc_id": batch["doc_id"].take(rows),
                        "hash": batch["hash"].take(rows),
                        "position": pa.array(
                            offset + eligible_idx - starts[rows], pa.int32()
                        ),
                    }
                )

    limit_batch_bytes(documents.sparkSession)
    keyed = documents.select(document_key().alias("key"), "text")
    return keyed.select("key.*", "text").mapInArrow(hash_lines, _LINE_SCHEMA)


def _scan_for_duplicates(sorted_lines: DataFrame, min_documents: int) -> DataFrame:
    """Return confirmed duplicates (``settled``) and unresolved occurrences at batch boundaries.

    The scan is stateless. A batch's first and last line hashes may continue in another batch or
    task, so occurrences in their first ``min_documents`` documents are left unresolved. Any later
    occurrences are dropped regardless.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            is_new_line = find_group_starts(batch["line"])
            line_idx = np.cumsum(is_new_line) - 1
            starts = np.flatnonzero(is_new_line)
            line_doc_idx = np.cumsum(is_new_line | find_group_starts(batch["doc_id"]))
            rank = line_doc_idx - line_doc_idx[starts][line_idx]
            is_frequent = (np.maximum.reduceat(rank, starts) + 1 >= min_documents)[
                line_idx
            ]
            is_unresolved = ((line_idx == 0) | (line_idx == line_idx[-1])) & (
                rank < max(min_documents, 1)
            )
            flagged = batch.append_column("settled", pa.array(~is_unresolved))
            yield flagged.filter(is_unresolved | (is_frequent & (rank > 0)))

    return sorted_lines.mapInArrow(scan, f"{_LINE_SCHEMA}, settled boolean")


def _resolve_boundary_lines(unresolved: DataFrame, min_documents: int) -> DataFrame:
    """Return the unresolved occurrences that should be dropped.

    The unresolved rows are enough to decide, as they always include a line's first documents.
    """
    line_stats = unresolved.groupBy("line").agg(
        F.max("doc_id").alias("owner"),
        count_distinct(struct("doc_id")).alias("holders"),
    )
    frequent = unresolved.join(
        line_stats.where(col("holders") >= min_documents), "line"
    )
    return frequent.where("NOT doc_id <=> owner").select(*unresolved.columns)


def _run_length_encode(dropped: Column) -> Column:
    """Encode a set of dropped line positions as alternating kept and dropped run lengths."""
    shifted = transform(dropped, lambda position: position + 1)
    boundaries = concat(array_except(dropped, shifted), array_except(shifted, dropped))
    boundaries = sort_array(boundaries)
    return array_compact(
        zip_with(
            boundaries, array_prepend(boundaries, 0), lambda end, start: end - start
        )
    )
