"""Data quality checks on the source data and the metrics derived from it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterlake.audits import charges, delivery, figures, pairing, privacy
from meterlake.operators.validation import decode
from meterlake.queries.inputs import LAST_WEEK, create_temp_lake, materialize_gold
from meterlake.sources.archive import Archive


def orphan_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Report responses with no matching prompt, and their cost."""
    return pairing.find_orphan_responses(Archive(spark, folder).events())


def unanswered_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """Report prompts with no response, and their age in days."""
    return pairing.unanswered(Archive(spark, folder).events())


def duplicate_id_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Find ids that cause join fan-out, distinguishing resent events from reused ids."""
    return pairing.find_duplicate_ids(Archive(spark, folder).events())


def pair_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find calls whose response precedes the prompt or has a different caller."""
    return pairing.find_mismatched_pairs(Archive(spark, folder).events())


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile row counts and costs between Bronze and the stored Gold table."""
    return figures.reconcile(
        Archive(spark, folder).events(), materialize_gold(spark, folder).read()
    )


def gold_duplicate_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much duplicate events and reused ids inflate the daily metrics."""
    return figures.measure_duplicate_impact(Archive(spark, folder).events())


def gold_restatements(
    spark: SparkSession, folder: str, published_on: date = LAST_WEEK
) -> DataFrame:
    """Report how late-arriving events have changed the daily metrics since ``published_on``."""
    return figures.find_restatements(Archive(spark, folder).events(), published_on)


def metric_range_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count out-of-range metrics per arrival date and model."""
    return figures.count_out_of_range_metrics(Archive(spark, folder).responses())


def arrival_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Report Bronze arrival delays in hours, to help choose how long a day accepts late data."""
    return delivery.compute_arrival_delays(Archive(spark, folder).events())


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the offsets missing from each topic partition, a sign of lost messages."""
    return delivery.find_missing_offsets(Archive(spark, folder).messages())


def event_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report the keys and JSON types that producers actually send, and when each was first seen."""
    return delivery.audit_schema_drift(
        decode(Archive(spark, folder, spread=True).messages())
    )


def stored_text_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count stored prompts that still contain PII or do not match their fingerprint."""
    return privacy.audit_prompt_redaction(Archive(spark, folder).prompts())


def charge_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Store a price list from the gateway's log, and check each response's charge against it."""
    archive = Archive(spark, folder)
    prices = create_temp_lake(spark).prices
    prices.overwrite(charges.build_price_list(archive.calls()))
    return charges.audit_charges(archive.responses(), prices.read())
