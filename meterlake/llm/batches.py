"""Arrow batch size configuration and helpers for processing batches on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

Values = pa.Array | pa.ChunkedArray

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES`` unless the session already configures a limit.

    Text data fills Spark's default 64 MB batches, and each task holds several copies off-heap. The
    setting is not restored because DataFrames are evaluated lazily. It does not affect results.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Yield each string as UTF-8 bytes, treating null as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def iter_rows(
    batches: Iterable[pa.RecordBatch], chunk_size: int = 256
) -> Iterator[tuple]:
    """Yield rows as tuples, converting only ``chunk_size`` rows to Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, chunk_size).columns
                )
            )


def to_record_batches(
    rows: Iterable[tuple],
    schema: pa.Schema,
    max_rows: int = 4096,
    max_size: int = 8 << 20,
) -> Iterator[pa.RecordBatch]:
    """Buffer rows into batches, flushing at ``max_rows`` or ``max_size`` characters and bytes."""
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += sum(len(value) for value in row if isinstance(value, (str, bytes)))
        if len(buffer) == max_rows or size >= max_size:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, size = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)


def to_matrix(vectors: Values) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    flat = pc.list_flatten(vectors).to_numpy()
    return flat.reshape(len(vectors), len(flat) // len(vectors))


def group_by_length(vectors: Values) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by length, yielding the row indices and matrix for each group."""
    lengths = pc.list_value_length(vectors).to_numpy()
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        yield indices, to_matrix(vectors.take(indices))


def find_group_starts(*columns: Values) -> np.ndarray:
    """Return a mask of rows that differ from the previous row in any column (null-safe)."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        previous, current = column[:-1], column[1:]
        null_mismatch = pc.xor(previous.is_null(), current.is_null())
        starts[1:] |= np.asarray(
            pc.coalesce(pc.not_equal(previous, current), null_mismatch), bool
        )
    return starts


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], target_rows: int
) -> Iterator[pa.Table]:
    """Rebatch into tables of about ``target_rows`` rows without splitting any group.

    The input must be sorted by ``keys``, and the caller must ensure that group sizes are bounded.
    """
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= target_rows:
            table = pa.Table.from_batches(buffer)
            last_group_start = np.flatnonzero(
                find_group_starts(*table.select(keys).columns)
            )[-1]
            buffer = table.slice(last_group_start).to_batches()
            if last_group_start:
                yield table.slice(0, last_group_start)
    if sum(map(len, buffer)):
        yield pa.Table.from_batches(buffer)
