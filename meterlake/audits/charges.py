"""Audit the serving side's charges against the gateway's prices."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from meterlake.functions.metering import COST_DECIMAL_PLACES, exact_request_cost
from meterlake.operators.calls import deduplicate_calls
from meterlake.operators.events import with_event_time
from meterlake.schemas import PRICE_LIST_SCHEMA
from meterlake.sources.workspace import stage

# Rounding modes can differ by one unit in the last decimal place of a charge.
TOLERANCE_USD = Decimal("0.00001")


def build_price_list(calls: DataFrame) -> DataFrame:
    """Return the most frequent price per 1,000 tokens by model and day. Ties go to the highest."""
    priced_calls = deduplicate_calls(
        calls.where("price_per_1k IS NOT NULL"),
        "model",
        "price_per_1k",
        expr("date(started_at) AS price_day"),
    )
    counts = priced_calls.groupBy("model", "price_day", "price_per_1k").count()
    mode_price = expr("max(struct(count, price_per_1k)).price_per_1k AS list_price")
    return (
        counts.groupBy("model", "price_day").agg(mode_price).select(*PRICE_LIST_SCHEMA)
    )


def audit_charges(responses: DataFrame, prices: DataFrame) -> DataFrame:
    """Compare each response's charge with the expected cost at its model's price as of that day.

    The ``verdict`` is ``no_price``, ``no_charge``, ``ok``, ``over`` or ``under``. The effective
    price is resolved once per model and day, so each response joins to at most one price.
    """
    with_day = with_event_time(responses).withColumn(
        "day", col("event_ts").cast("date")
    )
    as_of_prices = stage(
        _get_effective_prices(with_day.select("model", "day").distinct(), prices)
    )
    usd_type = f"decimal(36, {COST_DECIMAL_PLACES})"
    charged = col("total_cost_usd")
    expected = exact_request_cost(
        col("tokens_in"), col("tokens_out"), col("list_price")
    )
    verdict = (
        when(col("list_price").isNull(), "no_price")
        .when(charged.isNull(), "no_charge")
        .when(
            F.abs(charged.try_cast(usd_type) - expected.cast(usd_type))
            <= TOLERANCE_USD,
            "ok",
        )
        .when(charged > expected, "over")
        .otherwise("under")
    )
    return with_day.join(as_of_prices, ["model", "day"], "left").select(
        "prompt_id",
        "model",
        "day",
        "total_cost_usd",
        "price_day",
        col("list_price").cast("double"),
        expected.cast("double").alias("expected_usd"),
        verdict.alias("verdict"),
    )


def _get_effective_prices(model_days: DataFrame, prices: DataFrame) -> DataFrame:
    """Return each model's price as of each day. The number of days bounds each window partition."""
    entries = prices.selectExpr(
        "model", "price_day AS day", "(price_day, list_price) AS entry"
    )
    timeline = model_days.unionByName(entries, allowMissingColumns=True)
    latest_entry = F.max("entry").over(Window.partitionBy("model").orderBy("day"))
    as_of_prices = timeline.withColumn("latest", latest_entry).where("entry IS NULL")
    return as_of_prices.select("model", "day", "latest.*")
