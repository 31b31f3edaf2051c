"""Find tree roots and connected components in a logarithmic number of iterations.

Each iteration is materialized to scratch storage. This truncates the lineage and gives every join
plain inputs, which adaptive query execution can split when the edges are skewed toward one node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from meterlake.sources.workspace import Stage

JUMPS_PER_PASS = 3


def trace_roots(parent_links: DataFrame, stage: Stage) -> DataFrame:
    """Resolve ``node`` and ``parent`` rows, one per node, to ``node``, ``root`` and ``depth``.

    A root is a parent that never appears as a node. Nodes in or below a cycle have no root and are
    dropped. Each iteration uses pointer jumping over the previous paths to multiply the distance
    covered. At least one node is resolved per iteration while any can still reach a root, so the
    loop stops when none is. ``parent_links`` is scanned several times and should be materialized.
    """
    paths = parent_links.selectExpr(
        "node", "parent AS ancestor", "1L AS depth", "false AS arrived"
    )
    resolved = paths.limit(0)
    while True:
        all_paths = paths.union(resolved)
        next_hops = all_paths.toDF(
            "ancestor", "next_ancestor", "next_depth", "next_arrived"
        )
        for _ in range(JUMPS_PER_PASS):
            paths = paths.join(next_hops, "ancestor", "left").selectExpr(
                "node",
                "coalesce(next_ancestor, ancestor) AS ancestor",
                "depth + coalesce(next_depth, 0) AS depth",
                "coalesce(next_arrived, true) AS arrived",
            )
        staged = stage(paths)
        paths = staged.where("NOT arrived")
        resolved = resolved.union(staged.where("arrived"))
        if not staged.selectExpr("bool_or(arrived) AND NOT bool_and(arrived)").first()[
            0
        ]:
            return resolved.selectExpr("node", "ancestor AS root", "depth")


def connected_components(edges: DataFrame, stage: Stage) -> DataFrame:
    """Label each node with the smallest node in its component, given edges from ``a`` to ``b``.

    Returns ``node`` and ``component`` for every node except the smallest of each component. Each
    iteration links every node to its smallest neighbour, if that is smaller, and contracts the
    resulting trees to their roots. Two iterations at least halve the number of nodes with an edge.
    """
    labels = edges.selectExpr("a AS node", "b AS component").limit(0)
    while True:
        normalized = edges.where("a != b").selectExpr(
            "greatest(a, b) AS a", "least(a, b) AS b"
        )
        edges = stage(normalized.distinct())
        if edges.isEmpty():
            return labels
        parent_links = edges.groupBy(col("a").alias("node")).agg(
            F.min("b").alias("parent")
        )
        roots = trace_roots(stage(parent_links), stage).select("node", "root")
        labels = stage(_replace_with_roots(labels, "component", roots).union(roots))
        edges = _replace_with_roots(_replace_with_roots(edges, "a", roots), "b", roots)


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.toDF(column, "root"), column, "left")
    return joined.withColumn(column, coalesce("root", column)).select(*df.columns)
