"""Tests for WARC I/O. All pages and archives, including the corrupt ones, are synthetic."""

from __future__ import annotations

import gzip
import zlib
from base64 import b32encode
from hashlib import sha1

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, expr, lit

from meterlake.llm.warc import (
    extract_page_records,
    read_chunks,
    resolve_revisit_chunks,
    write_chunks,
    write_pages,
)
from meterlake.sources.workspace import stage
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.samples import generate_text, table

PAGE_SCHEMA = "page_id long, url string, html string"


def digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def read_gzip_members(archive_dir) -> list[bytes]:
    """Return the decompressed gzip members of all files in the directory, sorted by content."""
    data = b"".join(path.read_bytes() for path in archive_dir.iterdir())
    records = []
    while data:
        decompressor = zlib.decompressobj(31)
        records.append(decompressor.decompress(data))
        data = decompressor.unused_data
    return sorted(records)


def expected_records(rows: list[tuple], min_revisit_bytes: int = 0) -> list[tuple]:
    canonical_ids = {
        html or "": n
        for n, _, html in sorted(rows, key=lambda r: (r[0] is not None, r[0]))
    }
    records = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = canonical_ids[html or ""]
        is_revisit = len(payload) >= min_revisit_bytes and page_id != canonical_id
        type_and_reference = (
            ("revisit", canonical_id) if is_revisit else ("response", None)
        )
        records.append((page_id, len(payload), digest(payload), *type_and_reference))
    return records


@pytest.mark.parametrize("min_revisit_bytes", [0, 4])
def test_edge_case_rows_round_trip(spark, scattered, tmp_path, min_revisit_bytes):
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "http://a/\r\nPage-ID: 9", "abc"),
        (4, "é", "abc"),
    ]
    rows += [(None, "u", "same"), (5, "u", "same"), (6, "u", "same"), (6, "u", "same")]
    rows += [
        (None, "u", "alone"),
        (7, "u", "\r\n\r\nWARC/1.1\r\n\0"),
        (8, "u", "😀" * 300_000),
    ]
    rows += [(n, "u", "hot page") for n in range(100, 200)]
    archive_dir = str(tmp_path / "an archive%20é")

    assert write_pages(
        table(spark, rows, PAGE_SCHEMA), archive_dir, min_revisit_bytes
    ) == len(rows)

    chunks = read_chunks(spark, archive_dir)
    records = extract_page_records(chunks)
    expected = expected_records(rows, min_revisit_bytes)
    assert_rows_equal(records.drop("url", "n_chunks", "intact"), expected)
    assert records.where(
        "NOT intact"
    ).isEmpty() and "Exchange" not in get_physical_plan(records)
    assert chunks.select("record_id").distinct().count() == len(rows)


@pytest.mark.parametrize("size", [999, 1000, 1001])
def test_chunks_have_bounded_size_and_running_digest(spark, tmp_path, size):
    html = generate_text(400, 1)[:size]
    write_pages(
        table(spark, [(1, "http://a/", html)], PAGE_SCHEMA),
        str(tmp_path),
        chunk_bytes=100,
    )

    chunks = read_chunks(spark, str(tmp_path), chunk_bytes=250)

    payload = html.encode()
    end_offsets = [*range(250, size, 250), size]
    assert_rows_equal(
        chunks.select("chunk_no", "is_last", "data", "bytes_so_far", "digest_so_far"),
        [
            (n, end == size, payload[250 * n : end], end, digest(payload[:end]))
            for n, end in enumerate(end_offsets)
        ],
    )


def test_writes_one_gzip_member_per_record_and_omits_revisit_payload(spark, tmp_path):
    rows = [(1, "http://a/", "<p>"), (2, "http://b/", "<p>")]
    write_pages(table(spark, rows, PAGE_SCHEMA), str(tmp_path))

    response, revisit = records = read_gzip_members(tmp_path)
    assert response.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert response.endswith(b"Content-Length: 3\r\n\r\n<p>\r\n\r\n")
    assert (
        b"WARC-Refers-To-Target-URI: http://b/\r\n" in revisit and b"<p>" not in revisit
    )
    for header, _, block in (record.partition(b"\r\n\r\n") for record in records):
        assert b"Content-Length: %d" % (len(block) - 4) in header.split(b"\r\n")


def test_reads_third_party_archives(spark, tmp_path):
    warcinfo = b"WARC/1.0\r\nwarc-type: warcinfo\r\nNote: a\r\n b\r\n"
    warcinfo += b"CONTENT-LENGTH: 2\r\n\r\nhi\r\n\r\n"
    (tmp_path / "plain.warc").write_bytes(warcinfo)
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(warcinfo * 2))

    chunks = read_chunks(spark, str(tmp_path))

    assert_rows_equal(
        chunks.selectExpr("data", "warc_fields['note']"), [(b"hi", "a b")] * 3
    )
    assert extract_page_records(chunks).isEmpty()


@pytest.mark.parametrize(
    "content, complaint",
    [
        (b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort", "ends within"),
        (b"<html>", "malformed"),
    ],
)
def test_corrupt_file_raises(spark, tmp_path, content, complaint):
    (tmp_path / "damaged.warc").write_bytes(content)

    with pytest.raises(PythonException, match=complaint):
        read_chunks(spark, str(tmp_path)).collect()


def test_shuffled_and_duplicated_chunks_round_trip_byte_for_byte(
    spark, scattered, tmp_path
):
    rows = [
        (1, None, None),
        (2, "é", "same"),
        (3, "u", "same"),
        (None, "u", generate_text(3000, 1)),
    ]
    source_dir = tmp_path / "source"
    target_dir = tmp_path / "copy"
    write_pages(table(spark, rows, PAGE_SCHEMA), str(source_dir))
    header = b"WARC/1.0\r\nNote: a\r\n b\r\nContent-Length: 1\r\n\r\n"
    records_without_id = [header + b"1\r\n\r\n", header + b"2\r\n\r\n"]
    (source_dir / "unnamed.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records_without_id))
    )
    chunks = read_chunks(spark, str(source_dir), chunk_bytes=500).withColumn(
        "records", lit("extra")
    )

    assert (
        write_chunks(
            chunks.union(chunks).repartition(4, "digest_so_far"), str(target_dir)
        )
        == 6
    )

    assert read_gzip_members(target_dir) == read_gzip_members(source_dir)


@pytest.mark.parametrize(
    "kept, data, complaint",
    [
        ("chunk_no != 0", "data", "damaged at chunk 1"),
        ("chunk_no != 1", "data", "damaged at chunk 2"),
        ("chunk_no != 2", "data", "lacks its last chunk"),
        ("true", "if(chunk_no = 1, X'00', data)", "damaged at chunk 1"),
        ("true", "if(chunk_no = 2, NULL, data)", "damaged at chunk 2"),
    ],
)
def test_missing_or_corrupt_chunks_raise_without_writing_archive(
    spark, tmp_path, kept, data, complaint
):
    (tmp_path / "one.warc").write_bytes(
        b"WARC/1.1\r\nContent-Length: 5\r\n\r\nabcde\r\n\r\n"
    )
    chunks = read_chunks(spark, str(tmp_path), chunk_bytes=2)

    with pytest.raises(PythonException, match=complaint):
        write_chunks(
            chunks.where(kept).withColumn("data", expr(data)), str(tmp_path / "copy")
        )

    assert not list(tmp_path.glob("copy/*.warc.gz"))


def test_revisits_resolve_to_referenced_payload(spark, scattered, tmp_path):
    rows = [(n, "u", "hot pagé") for n in range(450)]
    rows += [(500, "u", None), (501, "u", ""), (600, "u", "lost"), (601, "u", "lost")]
    write_pages(table(spark, [*rows, (700, "u", "alone")], PAGE_SCHEMA), str(tmp_path))
    chunks = stage(
        read_chunks(spark, str(tmp_path), chunk_bytes=5).withColumn("owner", lit(0))
    )
    pages = chunks.where("is_last").selectExpr(
        "record_id", "int(warc_fields['page-id']) AS page"
    )

    resolved = resolve_revisit_chunks(chunks.where(col("data") != b"lost")).join(
        pages, "record_id"
    )

    expected_chunks = [(0, False, b"hot p"), (1, True, "agé".encode())]
    assert_rows_equal(
        resolved.select("page", "chunk_no", "is_last", "data"),
        [(n, *chunk) for n in range(449) for chunk in expected_chunks]
        + [(500, 0, True, b""), (600, None, None, None)],
    )


def test_existing_files_are_never_overwritten(spark, tmp_path):
    (tmp_path / "earlier.warc").touch()

    with pytest.raises(FileExistsError):
        write_pages(table(spark, [], PAGE_SCHEMA), str(tmp_path))


def test_empty_input(spark, tmp_path):
    assert write_pages(table(spark, [], PAGE_SCHEMA), str(tmp_path / "new")) == 0
    chunks = read_chunks(spark, str(tmp_path / "new"))
    assert_rows_equal(extract_page_records(chunks), [])
    assert_rows_equal(resolve_revisit_chunks(chunks), [])
    assert write_chunks(chunks, str(tmp_path / "copy")) == 0
