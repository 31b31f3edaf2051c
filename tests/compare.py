"""Helpers for comparing Spark results with DuckDB results and with each other."""

from __future__ import annotations

import math
import os
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(folder: Path | str, sql: str) -> pa.Table:
    """Run a DuckDB query against an archive's Parquet tables."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(pattern)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def list_data_files(folder: Path | str) -> set[str]:
    """Return the relative paths of all Parquet files under ``folder``."""
    return {str(path.relative_to(folder)) for path in Path(folder).rglob("*.parquet")}


@contextmanager
def out_of_reach(folder: str, names: set[str]):
    """Temporarily corrupt files so that reads fail, and assert that they are not overwritten."""
    original_contents = {
        Path(folder, name): Path(folder, name).read_bytes() for name in names
    }
    assert original_contents
    for path in original_contents:
        file_stat = path.stat()
        path.write_bytes(b"damaged for the test")
        os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    yield
    for path, content in original_contents.items():
        assert path.read_bytes() == b"damaged for the test"
        path.write_bytes(content)


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as plain tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, ordered=False
) -> None:
    """Assert that column names, types and rows match, allowing for floating-point rounding."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert list(map(str, actual.schema.types)) == list(map(str, expected.schema.types))
    assert_rows_equal(actual, collect_rows(expected), ordered)


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: list[tuple], ordered=False
) -> None:
    """Assert that the rows match ``expected``, ignoring order unless ``ordered`` is set."""
    actual_rows = collect_rows(actual)
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for row, wanted in zip(actual_rows, expected):
        assert len(row) == len(wanted) and all(
            map(_is_close, row, wanted)
        ), f"{row} is not {wanted}"
    assert len(actual_rows) == len(
        expected
    ), f"{len(actual_rows)} rows instead of {len(expected)}"


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(None if isinstance(value, float) else value) for value in row]
    return non_float_key, [
        f"{value + 0.0:.7e}" if isinstance(value, float) else "" for value in row
    ]


def _is_close(value, wanted) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return value == wanted
