"""Ready-to-run queries over an archive, each a function of a session and the archive's folder.

A query that stores something builds a lake of its own in the shared working space, and returns rows
read from it. Further parameters have defaults that suit the spring 2025 export. Where SQL can state
a result, ``sql/<query>.sql`` does, for DuckDB; the tests hold the queries to it.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from meterlake.queries import (
    audits,
    dashboard,
    ingestion,
    layers,
    predictions,
    streams,
    usage,
)

_SQL = files(__name__) / "sql"


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """All queries by name."""
    return {
        name: member
        for module in (
            ingestion,
            layers,
            dashboard,
            audits,
            usage,
            streams,
            predictions,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def load_reference_sql(name: str) -> str:
    """The SQL of ``sql/<name>.sql``, expanded."""
    return expand_sql((_SQL / f"{name}.sql").read_text(encoding="utf-8"))


def expand_sql(text: str) -> str:
    """SQL in which each ``{{other}}`` is replaced by ``sql/<other>.sql`` as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda other: f"(\n{load_reference_sql(other[1])})", text
    )


def has_reference_sql(name: str) -> bool:
    """Whether SQL states the result of a query. Estimates and fitted scores have none."""
    return (_SQL / f"{name}.sql").is_file()
