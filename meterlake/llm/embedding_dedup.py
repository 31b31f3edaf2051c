"""Near-duplicate vector detection using an exact, tiled similarity join with PCA-based pruning.

Unit vectors are rotated so that the highest-variance dimensions come first. For any pair, the dot
product of the leading dimensions plus the product of the suffix norms is an upper bound on cosine
similarity. Dimensions are added in increasing steps, and a vector is pruned as soon as none of its
bounds reaches the threshold. The rotation affects only performance, never the result.

Identical vectors are deduplicated first. Each label's vectors are then split into bounded-size
tiles along the first component, and two tiles are compared only if they are close enough on that
axis to contain a match. A task processes one tile pair at a time, splits the tiles into blocks
that fit the CPU cache and prunes distant blocks in the same way. It emits neighbour counts and a
spanning forest, never the matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count_if,
    exists,
    explode,
    greatest,
    least,
    lit,
    max_by,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from meterlake.llm.batches import group_by_length, to_matrix
from meterlake.llm.columns import is_finite
from meterlake.llm.components import UnionFind, with_component_min
from meterlake.llm.ordering import with_offsets, with_row_id
from meterlake.session import get_parallelism
from meterlake.sources.workspace import Stage, scratch, stage

MAX_ROTATED_DIMENSIONS = 4096
LEADING_DIMENSIONS = 16
ROWS_IN_CACHE = 256
MIN_TILE_ROWS = 2048
MAX_TILE_COMPONENTS = 1 << 22

# Well above the rounding error of a cosine after rotation. Pairs within this tolerance of the
# threshold are recomputed from the original vectors.
_EPSILON = 1e-9


def find_near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.98, tile_rows: int | None = None
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Expects ``vec_id``, ``embedding`` and ``label``. Two rows match if their labels are equal and
    their double-precision cosine similarity is at least ``threshold``. ``component_id`` is the
    smallest id in the row's connected component, and ``kept`` is true if that is the row's own id.

    A row has no matches if its label is null, or if its vector is null, empty, zero or has a null
    or non-finite element. Vectors of different lengths never match. Duplicate rows match each
    other and get the same result. Rows with a null id can match but are never kept. Other columns
    are ignored, and empty input produces empty output.

    ``tile_rows`` does not affect the result. A vector is shuffled once per tile pair it belongs
    to, so the default is the largest size that still gives one tile per core. To bound task
    memory, a tile with multiple vectors holds at most ``MAX_TILE_COMPONENTS`` elements.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine, between -1 and 1.")
    is_valid = col("label").isNotNull() & is_finite("embedding")
    is_valid &= exists("embedding", lambda x: x != 0)
    digests = (xxhash64(lit(half), "embedding").alias(half) for half in ("high", "low"))
    join_key = struct("label", *digests).alias("identity")
    deduped = vectors.where(is_valid).groupBy("label", "embedding")
    deduped = deduped.agg(F.count("*").alias("copies"), F.min("vec_id").alias("first"))
    with scratch(vectors.sparkSession) as stage_temp:
        deduped = stage_temp(with_row_id(deduped).withColumnRenamed("serial", "node"))
        axes = compute_principal_axes(deduped)
        rows_per_core = deduped.count() // get_parallelism(vectors.sparkSession)
        tiles = _assign_tiles(
            deduped, axes, tile_rows or max(rows_per_core, MIN_TILE_ROWS), stage_temp
        )
        pairs = _build_tile_pairs(deduped, tiles, threshold)
        matches = stage_temp(_compare_tile_pairs(pairs, axes, threshold))
        edges = matches.where("node != root").select("node", "root")
        degrees = matches.groupBy("node").agg(F.sum("neighbours").alias("neighbours"))
        deduped = deduped.select(join_key, "node", "copies", "first").join(
            degrees, "node", "left"
        )
        components = stage(with_component_min(deduped, edges, "first", stage_temp))
    valid_rows = (
        vectors.where(is_valid).select("vec_id", join_key).join(components, "identity")
    )
    invalid_rows = vectors.where(~is_valid).select("vec_id")
    return valid_rows.unionByName(invalid_rows, allowMissingColumns=True).selectExpr(
        "vec_id",
        "nvl(copies - 1, 0) + nvl(neighbours, 0) AS n_links",
        "nvl(smallest, vec_id) AS component_id",
        "nvl(vec_id = nvl(smallest, vec_id), false) AS kept",
    )


def compute_principal_axes(vectors: DataFrame) -> np.ndarray:
    """Return the principal axes of the normalized vectors as columns, by decreasing variance.

    Only vectors of the most common length are used. Moments are aggregated on the executors, and
    only the summed matrix is collected. Vectors of any other length, or longer than
    ``MAX_ROTATED_DIMENSIONS``, are compared without rotation.
    """
    lengths = vectors.groupBy(size("embedding").alias("length")).count()
    lengths = lengths.where(col("length") <= MAX_ROTATED_DIMENSIONS)
    length = lengths.agg(max_by("length", "count")).first()[0]
    if length is None:
        return np.eye(0)

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((length + 1, length + 1))
        for batch in filter(len, batches):
            points = np.column_stack(
                [_l2_normalize(to_matrix(batch["embedding"])), np.ones(len(batch))]
            )
            moments += points.T @ points
        cells = np.flatnonzero(np.triu(moments))
        yield pa.record_batch({"cell": cells, "value": moments.flat[cells]})

    embeddings = vectors.where(size("embedding") == length).select("embedding")
    cells = embeddings.mapInArrow(sum_moments, "cell long, value double").groupBy(
        "cell"
    )
    cells = cells.agg(F.sum("value").alias("value")).toArrow()
    moments = np.zeros((length + 1, length + 1))
    moments.flat[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    sums, count = moments[:-1, -1], moments[-1, -1]
    return np.linalg.eigh(moments[:-1, :-1] - np.outer(sums, sums) / count, "U")[1][
        :, ::-1
    ]


@dataclass(frozen=True)
class _VectorBlock:
    """A block's row indices, original and rotated vectors, and suffix norms per pruning step."""

    rows: np.ndarray
    given: np.ndarray
    rotated: np.ndarray
    suffix_norms: dict[int, np.ndarray]

    @classmethod
    def of(
        cls, vectors: np.ndarray, rows: np.ndarray, axes: np.ndarray
    ) -> _VectorBlock:
        original = vectors[rows[0] : rows[-1] + 1]
        rotated = _project_onto_axes(original, axes)
        suffix_norms = {}
        prefix_dims = 0
        while prefix_dims < original.shape[1]:
            prefix_dims = max(2 * prefix_dims, LEADING_DIMENSIONS)
            suffix_norms[prefix_dims] = np.linalg.norm(rotated[:, prefix_dims:], axis=1)
        return cls(rows, original, rotated, suffix_norms)

    def links(
        self, other: _VectorBlock, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row pairs (i in this block, j in ``other``, i < j) that meet the threshold."""
        left = np.arange(len(self.rows))
        right = np.arange(len(other.rows))
        products = np.where(self.rows[:, None] < other.rows, 0.0, -np.inf)
        start = 0
        for end in self.suffix_norms:
            products += (
                self.rotated[left, start:end] @ other.rotated[right, start:end].T
            )
            bounds = np.outer(
                self.suffix_norms[end][left], other.suffix_norms[end][right]
            )
            bounds += products
            is_candidate = bounds >= threshold - _EPSILON
            rows = is_candidate.any(axis=1)
            columns = is_candidate.any(axis=0)
            left = left[rows]
            right = right[columns]
            products = products[np.ix_(rows, columns)]
            if not products.size:
                break
            start = end
        for row, column in np.argwhere(np.abs(products - threshold) < _EPSILON):
            a, b = _rescale(
                np.stack([self.given[left[row]], other.given[right[column]]])
            )
            products[row, column] = a @ b / np.sqrt((a @ a) * (b @ b))
        rows, columns = np.nonzero(products >= threshold)
        return self.rows[left[rows]], other.rows[right[columns]]


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by a power of two, keeping squares in range and cosines intact."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors.astype(np.float64), -exponents)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _project_onto_axes(
    vectors: np.ndarray, axes: np.ndarray, dimensions: int | None = None
) -> np.ndarray:
    """Normalize, project onto ``axes`` if the lengths match, and return the leading dimensions."""
    unit = _l2_normalize(vectors)
    return (
        unit @ axes[:, :dimensions]
        if unit.shape[1] == len(axes)
        else unit[:, :dimensions]
    )


def _max_link_distance(threshold: float) -> float:
    """Return the maximum distance between matching unit vectors, overall or along any axis."""
    return float(np.sqrt(2 - 2 * (threshold - _EPSILON)))


def _assign_tiles(
    deduped: DataFrame, axes: np.ndarray, tile_rows: int, stage: Stage
) -> DataFrame:
    """Assign each node a ``group``, ``leading`` component and ``tile``, shuffling no vectors."""
    first_axis = axes[:, :1].copy()

    @arrow_udf("double")
    def first_component(embeddings: pa.Array) -> pa.Array:
        components = np.zeros(len(embeddings))
        for rows, vectors in group_by_length(embeddings):
            components[rows] = _project_onto_axes(vectors, first_axis, 1).ravel()
        return pa.array(components)

    group = struct("label", size("embedding").alias("length")).alias("group")
    projected = stage(
        deduped.select(group, "node", first_component("embedding").alias("leading"))
    )
    tile_size = (
        f"greatest(least({tile_rows:d}, {MAX_TILE_COMPONENTS} DIV group.length), 1)"
    )
    ranked = with_offsets(projected, "group", ["leading", "node"])
    return ranked.selectExpr(
        "group", "node", "leading", f"offset DIV {tile_size} AS tile"
    )


def _build_tile_pairs(
    deduped: DataFrame, tiles: DataFrame, threshold: float
) -> DataFrame:
    """Replicate each vector to every tile pair (``low``, ``high``) in which it must be compared.

    Each tile covers an interval on the first axis, with its end extended by the maximum match
    distance. A sweep line finds the overlaps: a tile is paired with every tile from the first
    still open at its start to the last opened by its end.
    """
    interval = array(F.min("leading"), F.max("leading") + _max_link_distance(threshold))
    events = tiles.groupBy("group", "tile").agg(interval.alias("ends"))
    events = events.select("group", "tile", posexplode("ends").alias("is_end", "at"))
    window = Window.partitionBy("group").orderBy("at", "is_end")
    is_end = col("is_end") == 1
    num_started = count_if(~is_end).over(window)
    num_ended = count_if(is_end).over(window)
    events = events.withColumn(
        "partner", when(is_end, num_started - 1).otherwise(num_ended)
    )
    overlap_ranges = events.groupBy("group", "tile").agg(
        F.min("partner").alias("earliest"), F.max("partner").alias("latest")
    )
    return (
        deduped.select("node", "copies", "embedding")
        .join(tiles.join(overlap_ranges, ["group", "tile"]), "node")
        .withColumn("partner", explode(sequence("earliest", "latest")))
        .withColumns(
            {"low": least("tile", "partner"), "high": greatest("tile", "partner")}
        )
        .drop("earliest", "latest", "partner")
    )


def _compare_tile_pairs(
    pairs: DataFrame, axes: np.ndarray, threshold: float
) -> DataFrame:
    """Return the ``neighbours`` count and ``root`` of each matched ``node``, per tile pair."""
    radius = _max_link_distance(threshold)

    def compare_tiles(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        *_, low, high = (part.as_py() for part in key)
        table = table.sort_by([("tile", "ascending"), ("leading", "ascending")])
        tiles, leading, copies = (
            table[name].to_numpy() for name in ("tile", "leading", "copies")
        )
        nodes, node_idx = np.unique(table["node"].to_numpy(), return_inverse=True)
        vectors = to_matrix(table["embedding"])
        blocks = {
            tile: _split_into_blocks(vectors, tiles == tile, axes)
            for tile in {low, high}
        }
        union_find = UnionFind(len(nodes))
        neighbours = np.zeros(len(nodes), np.int64)
        for left in blocks[low]:
            for right in blocks[high]:
                if leading[right.rows[0]] > leading[left.rows[-1]] + radius:
                    break
                if left.rows[0] < right.rows[-1]:
                    a, b = left.links(right, threshold)
                    np.add.at(neighbours, node_idx[a], copies[b])
                    np.add.at(neighbours, node_idx[b], copies[a])
                    union_find.join(node_idx[a], node_idx[b])
        result = pa.table(
            {"node": nodes, "root": nodes[union_find.roots], "neighbours": neighbours}
        )
        return result.filter(neighbours > 0)

    by_pair = pairs.groupBy("group", "low", "high")
    return by_pair.applyInArrow(compare_tiles, "node long, root long, neighbours long")


def _split_into_blocks(
    vectors: np.ndarray, chosen: np.ndarray, axes: np.ndarray
) -> list[_VectorBlock]:
    rows = np.flatnonzero(chosen)
    chunks = np.split(rows, range(ROWS_IN_CACHE, len(rows), ROWS_IN_CACHE))
    return [_VectorBlock.of(vectors, chunk, axes) for chunk in chunks]
