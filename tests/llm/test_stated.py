"""Check query results against their reference SQL."""

from __future__ import annotations

import duckdb
import pyarrow.parquet as pq
import pytest

from meterlake.llm import queries, stated
from tests.compare import assert_tables_equal


@pytest.mark.parametrize(
    ("query", "table", "sql"),
    [
        (queries.embedding_groups, "embeddings", stated.EMBEDDING_GROUPS_SQL),
        (queries.deduplicated_lines, "documents", stated.DEDUPLICATED_LINES_SQL),
        (queries.nearest_vectors, "embeddings", stated.NEAREST_VECTORS_SQL),
    ],
    ids=["groups", "lines", "nearest"],
)
def test_query_matches_reference_sql(spark, data_root, query, table, sql):
    data_dir = data_root / "sf0.1"
    with duckdb.connect() as connection:
        connection.register(table, pq.read_table(data_dir / f"{table}.parquet"))
        expected = connection.sql(sql).to_arrow_table()

    assert_tables_equal(query(spark, str(data_dir)), expected)
