"""URL filtering with explicit allow/block rules and a tree of path templates learned per host.

Paths become templates in three steps, all in DataFrame operations and for paths of any depth:

1. Numbers and hexadecimal ids within a segment are replaced with ``{n}`` and ``{id}``.
2. Segments that are rare for their host and depth are replaced with the wildcard ``*``.
3. Sibling branches whose share of bad labelled pages is close to that of all siblings combined are
   merged into ``{similar}``. Outliers and unlabelled branches are not merged.

A template is rejected if its smoothed share of bad pages is high. Pages are pre-aggregated by
normalized path (``shape``) and the tree is grouped by node, so a large host is spread across tasks.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    lit,
    nvl,
    posexplode,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    sqrt,
    struct,
    translate,
    try_divide,
    when,
    xxhash64,
)

from meterlake.sources.workspace import Stage, scratch, stage

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_HEXADECIMAL_ID = (
    r"\b\p{XDigit}{8}(?:-?\p{XDigit}{4}){3}-?\p{XDigit}{12,}\b|\b\p{XDigit}{16,}\b"
)
_COUNT_COLUMNS = ("pages", "labelled", "bad")


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching on the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TreeSettings:
    """Settings for learning and scoring path templates.

    A segment on fewer than ``min_pages`` pages becomes a wildcard. A branch is an outlier if its
    share of bad pages is over ``max_z`` standard errors from its siblings'. A template's share is
    smoothed towards its host's, and the host's towards the corpus's, with a pseudocount of
    ``prior_labels``. A template is rejected if its smoothed share is at least ``reject_at``.
    """

    min_pages: int = 3
    max_z: float = 1.96
    prior_labels: float = 10.0
    reject_at: float = 0.8


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Allow or block each row of ``page_id``, ``url`` and ``is_bad`` (null if unlabelled).

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``bad_share``.
    The longest matching rule applies, and block takes precedence on ties. If no rule matches, the
    page is blocked when its template is rejected.

    A URL that is null or has no ``://`` has an empty host and path. URLs are never truncated. If
    there are no labels, no template is rejected. Duplicate rows and rows with a null id are each
    counted and classified. Other columns are ignored, and empty input returns an empty result.
    """
    parsed = pages.select("page_id", "is_bad", *extract_host_and_path("url"))
    parsed = parsed.withColumn("shape", _normalize_path("path"))
    scored = parsed.join(learn_templates(pages, settings), ["host", "shape"])
    template_verdict = when(col("bad_share") >= settings.reject_at, "block").otherwise(
        "allow"
    )
    return scored.withColumn("fitting", _match_longest_rule(rules)).select(
        "page_id",
        "host",
        "path",
        "fitting.rule",
        coalesce("fitting.verdict", template_verdict).alias("verdict"),
        "template",
        "bad_share",
    )


def learn_templates(
    pages: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Learn the ``template`` and its smoothed ``bad_share`` per ``host`` and path ``shape``."""
    parsed = pages.select("is_bad", *extract_host_and_path("url"))
    shapes = parsed.groupBy("host", _normalize_path("path").alias("shape")).agg(
        count("*").alias("pages"),
        count("is_bad").alias("labelled"),
        count_if("is_bad").alias("bad"),
    )
    with scratch(pages.sparkSession) as stage_temp:
        shapes = stage_temp(shapes)
        tree = stage_temp(_build_path_tree(shapes, settings.min_pages, stage_temp))
        templates = stage_temp(
            _merge_similar_branches(tree, settings.max_z, stage_temp)
        )
        return stage(_with_bad_share(templates, settings.prior_labels, stage_temp))


def extract_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Return the columns ``host`` (ASCII-lowercased) and ``path`` (without query or fragment)."""
    host, path = (
        regexp_extract(nvl(url, lit("")), _HOST_AND_PATH, group) for group in (1, 2)
    )
    lowercase_host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return lowercase_host.alias("host"), path.alias("path")


def _normalize_path(path: str) -> Column:
    return regexp_replace(regexp_replace(path, _HEXADECIMAL_ID, "{id}"), r"\d+", "{n}")


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return a struct of the longest matching ``rule`` and its ``verdict``, or null if no match."""
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("A rule's verdict is allow or block.")
    dotted_host = concat(lit("."), "host")
    sorted_rules = sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    )
    matches = [
        when(
            dotted_host.endswith(f".{host.lower()}") & col("path").startswith(path),
            struct(lit(host + path).alias("rule"), lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted_rules
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def _sum_counts(df: DataFrame, keys: Sequence[str], prefix: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(prefix + name) for name in _COUNT_COLUMNS)
    )


def _build_path_tree(shapes: DataFrame, min_pages: int, stage_temp: Stage) -> DataFrame:
    """Explode shapes into one row per segment. ``parent`` hashes the host and preceding segments.

    The host is the literal at depth 0. Other rows carry only precomputed hashes of the host and
    shape, which keeps the work linear in the length of a URL.
    """
    hashed = shapes.withColumns(
        {"site": xxhash64("host"), "leaf": xxhash64("host", "shape")}
    )
    literals = posexplode(split(concat("host", "shape"), "/")).alias("depth", "literal")
    segments = hashed.select("site", "leaf", *_COUNT_COLUMNS, literals)
    join_keys = ["site", "depth", "literal"]
    frequent = _sum_counts(segments, join_keys, "all_").where(
        col("all_pages") >= min_pages
    )
    segments = segments.join(
        stage_temp(frequent.select(*join_keys, "all_pages")), join_keys, "left"
    )
    is_fixed = col("all_pages").isNotNull() | (col("literal") == "")
    segment = when(col("depth") == 0, "").when(is_fixed, col("literal"))
    segments = segments.withColumn("segment", segment.otherwise("*")).drop("all_pages")
    prefix_window = Window.partitionBy("site", "leaf").orderBy("depth")
    prefix_window = prefix_window.rowsBetween(Window.unboundedPreceding, -1)
    parent = xxhash64("site", bit_xor(xxhash64("depth", "segment")).over(prefix_window))
    return segments.withColumn("parent", parent)


def _merge_similar_branches(
    tree: DataFrame, max_z: float, stage_temp: Stage
) -> DataFrame:
    """Merge similar siblings and return one row per shape, with its counts and ``template``."""
    branches = stage_temp(
        _sum_counts(tree.where("labelled > 0"), ["parent", "segment"], "")
    )
    branches = branches.join(
        stage_temp(_sum_counts(branches, ["parent"], "all_")), "parent"
    )
    pooled_rate = col("all_bad") / col("all_labelled")
    residual = col("bad") - pooled_rate * col("labelled")
    sibling_share = 1 - col("labelled") / col("all_labelled")
    std_error = sqrt(pooled_rate * (1 - pooled_rate) * col("labelled") * sibling_share)
    similar = branches.where(
        (sibling_share > 0) & (F.abs(residual) <= max_z * std_error)
    )
    similar = stage_temp(
        similar.select("parent", "segment", lit("{similar}").alias("merged"))
    )

    segment_struct = struct(
        "depth", "literal", coalesce("merged", "segment").alias("segment")
    )
    paths = tree.join(similar, ["parent", "segment"], "left").groupBy(
        "site", "leaf", *_COUNT_COLUMNS
    )
    return paths.agg(sort_array(collect_list(segment_struct)).alias("steps")).select(
        expr("steps[0].literal AS host"),
        expr(
            "substr(array_join(steps.literal, '/'), length(steps[0].literal) + 1) AS shape"
        ),
        array_join("steps.segment", "/").alias("template"),
        *_COUNT_COLUMNS,
    )


def _with_bad_share(
    shapes: DataFrame, prior_labels: float, stage_temp: Stage
) -> DataFrame:
    def smooth_share(prefix: str, prior: Column | float) -> Column:
        n_bad = col(f"{prefix}bad")
        n_labelled = col(f"{prefix}labelled")
        return try_divide(n_bad + prior * prior_labels, n_labelled + prior_labels)

    global_prior = shapes.selectExpr(
        "nvl((sum(bad) + 1) / (sum(labelled) + 2), 0)"
    ).first()[0]
    host_counts = stage_temp(_sum_counts(shapes, ["host"], "host_"))
    template_counts = _sum_counts(shapes, ["host", "template"], "own_").join(
        host_counts, "host"
    )
    bad_share = smooth_share("own_", smooth_share("host_", global_prior)).alias(
        "bad_share"
    )
    shares = stage_temp(template_counts.select("host", "template", bad_share))
    return shapes.drop(*_COUNT_COLUMNS).join(shares, ["host", "template"])
