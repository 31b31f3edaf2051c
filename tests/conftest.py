from __future__ import annotations

import os
from pathlib import Path

import pytest

from meterlake.session import build_session
from meterlake.sources.lake import Lake
from tests.odd_archive import write_edge_case_archive


def pytest_addoption(parser):
    parser.addoption(
        "--all-queries-on", help="an export on which to check every query, not a few"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with DST. Results must not depend on the time zone."""
    session = build_session(
        "meterlake-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/Berlin",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 exports."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def export(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_archive(tmp_path_factory) -> str:
    return write_edge_case_archive(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))
