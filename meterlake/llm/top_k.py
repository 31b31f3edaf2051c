"""Exact top-k search by integer inner product over a bit-sliced index.

The index is a table with one row per block of vectors, and is built without a shuffle. A block
holds one bitmap per dimension and binary digit, so it is as small as its values allow. A search
brings each shard of blocks together with each batch of queries, both of bounded size. The task adds
the bitmaps into sliced scores and picks its k best rows per query; only those are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from meterlake.llm import bit_slices
from meterlake.llm.batches import by_length
from meterlake.llm.columns import is_finite
from meterlake.session import task_count
from meterlake.sources.workspace import stage

QUERIES_IN_CACHE = 128

_INDEX = pa.schema(
    {"length": pa.int32(), "ids": pa.list_(pa.int64()), "slices": pa.binary()}
)
_HITS = pa.schema({"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()})


def quantise(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``codes``, which is floor(scale * x) for each component x of ``embedding``.

    Rows without an id or a vector, or with a null or non-finite component, are left out.
    """
    codes = transform("embedding", lambda x: floor(x.cast("double") * scale))
    usable = vectors.where(col("vec_id").isNotNull() & is_finite("embedding"))
    return usable.select(col("vec_id").cast("long"), codes.alias("codes"))


def build_index(codes: DataFrame, block_rows: int = 4096) -> DataFrame:
    """A stored index of all quantised rows: ``block``, ``length``, ``ids`` and ``slices``."""

    def slice_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("vec_id")
            for rows, vectors in by_length(batch["codes"]):
                for part in np.array_split(
                    np.arange(len(rows)), -(-len(rows) // block_rows)
                ):
                    ids = batch["vec_id"].to_numpy()[rows[part]]
                    slices = bit_slices.slices_of(vectors[part]).tobytes()
                    yield pa.record_batch(
                        [[vectors.shape[1]], [ids], [slices]], schema=_INDEX
                    )

    blocks = codes.mapInArrow(
        slice_blocks, "length int, ids array<long>, slices binary"
    )
    return stage(blocks.withColumn("block", monotonically_increasing_id()))


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    blocks_per_task: int = 64,
    queries_per_task: int = 8192,
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each quantised query's ``k`` best rows.

    The candidates are all indexed vectors of the query's length with another id than its own. Ties
    go to the smaller id, and a query with fewer candidates gets them all. A repeated query counts
    once, queries that share an id share a ranking, and a repeated candidate counts each time. An
    empty index or no queries give no rows.
    """
    queries = stage(queries.distinct())
    shards = max(-(-index.count() // blocks_per_task), 1)
    to_fill_cores = max(task_count(index.sparkSession) // shards, 1)
    batches = max(-(-queries.count() // queries_per_task), to_fill_cores)

    def search_cell(blocks: pa.Table, batch: pa.Table) -> pa.Table:
        best = _HITS.empty_table()
        for rows, codes in by_length(batch["codes"]):
            query_ids = batch["vec_id"].to_numpy()[rows]
            for block in np.flatnonzero(blocks["length"].to_numpy() == codes.shape[1]):
                ids = blocks["ids"][block].values.to_numpy()
                slices = blocks["slices"][block]
                hits = _search_block(ids, slices.as_py(), query_ids, codes, k)
                best = _first_per_query(pa.concat_tables([best, *hits]), k)
        return best

    cells = ("shard", "batch")
    left = index.withColumn("shard", _one_of(shards, "block")).withColumn(
        "batch", _each(batches)
    )
    right = queries.withColumn("shard", _each(shards))
    right = right.withColumn("batch", _one_of(batches, "vec_id", "codes"))
    hits = left.groupBy(*cells).cogroup(right.groupBy(*cells))
    hits = hits.applyInArrow(search_cell, "query_id long, vec_id long, score long")
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _one_of(parts: int, *columns: str) -> Column:
    return pmod(xxhash64(*columns), parts).cast("int")


def _each(parts: int) -> Column:
    return explode(sequence(lit(0), lit(parts - 1)))


def _search_block(
    ids: np.ndarray, stored: bytes, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> Iterator[pa.Table]:
    words = -(-len(ids) // 64)
    dimensions = queries.shape[1]
    slices = np.frombuffer(stored, np.uint64).reshape(
        -1 if dimensions else 1, dimensions, words
    )
    for part in np.array_split(
        np.arange(len(queries)), -(-len(queries) // QUERIES_IN_CACHE)
    ):
        scores = bit_slices.inner_products(slices, queries[part])
        others = bit_slices.bitmaps(query_ids[part, None] != ids)
        query, row, score = bit_slices.largest(scores, others, k)
        yield pa.table([query_ids[part][query], ids[row], score], schema=_HITS)


def _first_per_query(hits: pa.Table, k: int) -> pa.Table:
    order = {"query_id": "ascending", "score": "descending", "vec_id": "ascending"}
    hits = hits.sort_by(list(order.items()))
    query_ids = hits["query_id"].to_numpy()
    return hits.filter(np.arange(len(hits)) - np.searchsorted(query_ids, query_ids) < k)
