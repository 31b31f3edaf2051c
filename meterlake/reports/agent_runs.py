"""Reports on agent runs: call trees in which each call references its parent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lit, try_parse_json

from meterlake.operators.events import Events
from meterlake.operators.graphs import trace_roots
from meterlake.operators.skew import with_group_sums
from meterlake.schemas import PROMPTS
from meterlake.sources import workspace

PARENT_KEY = "parent_prompt_id"


def compute_run_costs(events: Events) -> DataFrame:
    """Return each call's root, depth and cost, along with the totals for its run.

    A call with an unknown parent is a root. Calls in or descended from a cycle belong to no run.
    Most calls are standalone and skip both the traversal and the aggregation.
    """
    with workspace.scratch(events.prompts.sparkSession) as stage:
        calls = stage(_build_call_nodes(events))
        known_ids = calls.selectExpr("node AS parent")
        edges = stage(
            calls.select("node", "parent").join(known_ids, "parent", "left_semi")
        )
        traced = trace_roots(edges, stage)
        roots = traced.selectExpr("root AS node", "root", "0L AS depth").distinct()
        hierarchy = edges.select("node").join(traced, "node", "left").union(roots)
        call_tree = workspace.stage(
            calls.join(
                hierarchy.withColumn("linked", lit(True)), "node", "left"
            ).selectExpr(
                "node AS prompt_id",
                "if(linked, root, node) AS root_id",
                "if(linked, int(depth), 0) AS depth",
                "own_cost_usd",
                "linked",
            )
        )
    totals = {"tree_calls": lit(1).cast("bigint"), "tree_cost_usd": col("own_cost_usd")}
    linked_calls = with_group_sums(
        call_tree.where("linked"), "root_id", "prompt_id", totals
    )
    return linked_calls.union(
        call_tree.where("linked IS NULL").withColumns(totals)
    ).drop("linked")


def _build_call_nodes(events: Events) -> DataFrame:
    """Return one ``node`` per ID with a prompt, with its minimum ``parent`` ID and its own cost."""
    prompts = events.prompts.select(
        "prompt_id", _parent_prompt_id(events.prompts).alias("parent")
    )
    return (
        Events(prompts, events.responses.select("prompt_id", "total_cost_usd"))
        .stacked()
        .groupBy(col("prompt_id").alias("node"))
        .agg(
            bool_or(col("kind") == PROMPTS).alias("prompted"),
            F.min("parent").alias("parent"),
            expr("coalesce(sum(total_cost_usd), 0) AS own_cost_usd"),
        )
        .where("prompted")
        .drop("prompted")
    )


def _parent_prompt_id(prompts: DataFrame) -> Column:
    """Return the parent ID from its own column (archives) or the ``extra`` map (stored Bronze)."""
    if PARENT_KEY in prompts.columns:
        return col(PARENT_KEY)
    return try_parse_json(col("extra")[PARENT_KEY]).cast("string")
