"""Safety reports: flag rates, PII redaction and prompt injection campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    create_map,
    explode,
    expr,
    lit,
)

from meterlake.operators.calls import deduplicate_calls, with_redactions
from meterlake.operators.events import Events, get_flagged_ids, filter_valid_timestamps
from meterlake.operators.graphs import connected_components
from meterlake.operators.matching import bloom_semi_join
from meterlake.operators.skew import with_group_sums
from meterlake.schemas import SAFETY_FLAGS
from meterlake.sources import workspace


def compute_flag_rates(responses: DataFrame) -> DataFrame:
    """Compute reported and raised counts, raised rate and flagged users per day, model and flag."""
    flag_map = create_map(
        *(c for flag in SAFETY_FLAGS for c in (lit(flag), col("flags")[flag]))
    )
    return (
        filter_valid_timestamps(responses)
        .select("*", explode(flag_map).alias("flag", "verdict"))
        .groupBy(col("event_ts").cast("date").alias("day"), "model", "flag")
        .agg(
            expr("count(verdict) AS reported"),
            expr("count_if(verdict) AS raised"),
            expr("try_divide(count_if(verdict), count(verdict)) AS raised_rate"),
            expr("count(DISTINCT if(verdict, user_id, NULL)) AS raised_users"),
        )
    )


def summarize_pii_by_team(calls: DataFrame) -> DataFrame:
    """Count prompts containing PII and flagged leaks missed by redaction, per team."""
    pii_findings = deduplicate_calls(
        with_redactions(calls),
        "team",
        expr("emails > 0 AS email"),
        expr("numbers > 0 AS number"),
        expr("flags.pii_leak AS leak"),
    )
    return pii_findings.groupBy("team").agg(
        expr("count(*) AS calls"),
        expr("count_if(email) AS with_email"),
        expr("count_if(number) AS with_number"),
        expr("count_if(email OR number) / count(*) AS redacted_share"),
        expr("count_if(leak) AS flagged"),
        expr("count_if(leak AND NOT (email OR number)) AS flagged_unredacted"),
    )


def detect_injection_campaigns(events: Events) -> DataFrame:
    """Find connected components of users who share prompts flagged as prompt injection.

    To avoid all-pairs edges, each sender of a prompt is linked only to its owner, the sender with
    the lowest user ID. A campaign's ID is its lowest user ID. Each prompt is counted once, under
    its owner.
    """
    with workspace.scratch(events.prompts.sparkSession) as stage:
        flagged_ids = stage(get_flagged_ids(events.responses, "prompt_injection"))
        candidates = bloom_semi_join(events.prompts, flagged_ids, ["prompt_id"])
        distinct_candidates = candidates.select(
            "prompt_id", "user_id", "prompt_hash"
        ).distinct()
        flagged_prompts = stage(
            distinct_candidates.join(flagged_ids, "prompt_id", "left_semi")
        )
        owners = stage(
            flagged_prompts.groupBy("prompt_hash").agg(F.min("user_id").alias("owner"))
        )
        edges = flagged_prompts.join(owners, "prompt_hash").selectExpr(
            "user_id AS a", "owner AS b"
        )
        components = connected_components(edges, stage).toDF("user_id", "component")

        users = (
            flagged_prompts.select("user_id", "prompt_id")
            .unionByName(owners.toDF("owned_text", "user_id"), allowMissingColumns=True)
            .groupBy("user_id")
            .agg(
                count_distinct("prompt_id").alias("flagged_calls"),
                count("owned_text").alias("owned_texts"),
            )
            .join(components, "user_id", "left")
            .withColumn("campaign_id", coalesce("component", "user_id"))
        )
        users = workspace.stage(users)
    size_exprs = {"campaign_users": lit(1), "campaign_texts": col("owned_texts")}
    users_with_sizes = with_group_sums(users, "campaign_id", "user_id", size_exprs)
    return users_with_sizes.select(
        "user_id", "campaign_id", *size_exprs, "flagged_calls"
    )
