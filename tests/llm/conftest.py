from __future__ import annotations

import pytest

from meterlake.session import session_settings


@pytest.fixture
def scattered(spark):
    """Force multiple tasks and tiny Arrow batches so small inputs cross partition and batch boundaries."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        "spark.sql.shuffle.partitions": "5",
    }
    with session_settings(spark, settings):
        yield
