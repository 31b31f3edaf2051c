"""Helpers to prevent Spark from re-evaluating expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression for ``withColumn`` so it is evaluated once, however often it is used.

    Catalyst inlines a projected expression into each filter that references it, which repeats
    expensive parsing. It does not inline the output of a generator.
    """
    return explode(array(expr))
