"""Connected components for near-duplicate graphs with large, dense clusters.

Each task emits a spanning forest instead of every edge it finds, so a cluster of n duplicates
produces about n rows rather than n^2 / 2.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count

from meterlake.llm.batches import rebatch_by_group
from meterlake.sources.workspace import Stage

LINK_SCHEMA = "node long, root long"
LINKS_IN_MEMORY = 1_000_000


class UnionFind:
    """Union-find over ``range(size)``. Each index points to the smallest index in its set."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing ``left[i]`` and ``right[i]`` for every i."""
        while (disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[disjoint]]
            right = self.roots[right[disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                self.roots, grandparents := self.roots[self.roots]
            ):
                self.roots = grandparents

    def links(self, nodes: np.ndarray) -> pa.RecordBatch:
        """Return an edge from each non-root node to its root. ``nodes`` maps indices to ids."""
        roots = nodes[self.roots]
        return pa.record_batch(
            {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
        )


def with_component_min(
    nodes: DataFrame, edges: DataFrame, column: str, stage: Stage
) -> DataFrame:
    """Add ``smallest``, the minimum of ``column`` over each node's connected component.

    ``nodes`` must be unique by ``node``. ``edges`` holds forests in which each ``node`` points to
    a smaller ``root``, as returned by ``UnionFind.links``.
    """
    with_roots = nodes.join(_contract_to_stars(edges, stage), "node", "left")
    with_roots = stage(with_roots.withColumn("root", coalesce("root", "node")))
    minima = with_roots.groupBy("root").agg(
        F.min(column).alias("smallest"), count("*").alias("size")
    )
    cluster_minima = stage(minima.where("size > 1").drop("size"))
    smallest = coalesce("smallest", column).alias("smallest")
    return with_roots.join(cluster_minima, "root", "left").select(
        *nodes.columns, smallest
    )


def _contract_to_stars(edges: DataFrame, stage: Stage) -> DataFrame:
    """Contract the graph until each non-root node has one edge, to its component's smallest node.

    Each iteration merges a node's roots (at most one per forest), then applies one step of pointer
    jumping. A high-degree root causes skew only in that join, whose inputs are materialized so
    that adaptive query execution can split the skewed partitions.
    """
    while True:
        by_node = edges.repartition("node").sortWithinPartitions("node")
        edges = stage(by_node.mapInArrow(_contract, LINK_SCHEMA))
        as_member = edges.selectExpr("node", "root AS above", "false AS is_root")
        as_root = edges.selectExpr("root AS node", "NULL AS above", "true AS is_root")
        roles = as_member.union(as_root).groupBy(col("node").alias("root"))
        is_unresolved = count("above") + bool_or("is_root").cast("int") > 1
        parents = roles.agg(
            F.min("above").alias("above"), is_unresolved.alias("unsettled")
        )
        parents = stage(parents.where("unsettled"))
        if parents.isEmpty():
            return edges
        edges = edges.join(parents, "root", "left").selectExpr(
            "node", "nvl(above, root) AS root"
        )


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in rebatch_by_group(batches, ["node"], LINKS_IN_MEMORY):
        endpoints = np.concatenate([edges["node"].to_numpy(), edges["root"].to_numpy()])
        nodes, node_idx = np.unique(endpoints, return_inverse=True)
        union_find = UnionFind(len(nodes))
        union_find.join(*np.split(node_idx, 2))
        yield union_find.links(nodes)
