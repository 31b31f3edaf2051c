"""Check the built-in queries on an exported corpus against brute-force results or invariants."""

from __future__ import annotations

import zlib
from hashlib import sha256
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest

from meterlake.llm import queries
from meterlake.llm.tables import read_table
from tests.compare import assert_rows_equal, collect_rows
from tests.llm import (
    test_chat_format,
    test_embedding_dedup,
    test_line_dedup,
    test_mixing,
    test_packing,
    test_simhash,
    test_top_k,
    test_warc,
)


@pytest.fixture
def given(export):
    return lambda name, *columns: collect_rows(
        pq.read_table(f"{export}/{name}.parquet").select(columns)
    )


def test_embedding_groups(spark, export, given):
    rows = given("embeddings", "vec_id", "embedding", "label")
    expected = test_embedding_dedup.brute_force_dedup(rows, 0.98)

    assert_rows_equal(queries.embedding_groups(spark, export), expected)


def test_deduplicated_lines(spark, export, given):
    deduplicated = test_line_dedup.brute_force(given("documents", "doc_id", "text"))
    expected = [
        (*counts, sha256(text.encode()).hexdigest()) for *counts, text in deduplicated
    ]

    assert_rows_equal(queries.deduplicated_lines(spark, export), expected)


def test_pack_batches(spark, export, given):
    word_count = sum(
        len((text or "").encode().split()) for (text,) in given("documents", "text")
    )

    rows = queries.pack_batches(spark, export).where("n_tokens > 0").collect()

    assert sum(row.n_tokens for row in rows) == word_count
    test_packing.assert_full_batches(rows, 65_536)


def test_predict_languages(spark, export, given):
    labels = dict(given("documents", "doc_id", "lang"))

    rows = queries.predict_languages(spark, export).collect()

    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_find_simhash_groups(spark, export, given):
    groups = test_simhash.brute_force_clusters(given("documents", "doc_id", "text"))
    expected = [
        (doc_id, f"{fingerprint % 2**64:016x}", group_id)
        for doc_id, fingerprint, group_id in groups
    ]

    assert_rows_equal(queries.find_simhash_groups(spark, export), expected)


def test_compute_chat_digests(spark, export, given):
    turns = given("conversations", "conv_id", "turn", "role", "text")

    result = queries.compute_chat_digests(read_table(spark, export, "conversations"))

    assert_rows_equal(
        result.drop("formatted_chars", "n_escaped"),
        test_chat_format.source_digests(turns),
    )


def test_build_source_mix(spark, export, given):
    rows = queries.build_source_mix(spark, export).collect()

    assert {(row.doc_id,) for row in rows} == set(given("documents", "doc_id"))
    word_count = sum(
        len((text or "").encode().split()) for (text,) in given("documents", "text")
    )
    assert test_mixing.assert_balanced_mix(rows, word_count // 1000) == -(
        -word_count // (word_count // 1000)
    )


def test_classify_page_urls(spark, export, given):
    url_parts = [
        (page_id, *urlsplit(url)[1:3])
        for page_id, url in given("pages", "page_id", "url")
    ]

    result = queries.classify_page_urls(spark, export)

    assert_rows_equal(result.select("page_id", "host", "path"), url_parts)
    matched_rules = (
        result.where("rule IS NOT NULL").select("rule", "verdict").distinct()
    )
    assert_rows_equal(
        matched_rules,
        [(rule.host + rule.path, rule.verdict) for rule in queries.URL_RULES],
    )


def test_round_trip_warc_pages(spark, export, given):
    expected = test_warc.expected_records(given("pages", "page_id", "url", "html"))

    assert_rows_equal(
        queries.round_trip_warc_pages(spark, export).drop("url", "n_chunks", "intact"),
        expected,
    )


def test_nearest_vectors(spark, export, given):
    expected = test_top_k.brute_force_top_k(
        given("embeddings", "vec_id", "embedding"), 50, 5
    )

    assert_rows_equal(queries.nearest_vectors(spark, export), expected)
