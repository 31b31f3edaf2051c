"""Read and write WARC 1.1 archives as DataFrames of payload chunks.

On both read and write, payloads pass through Python only as numbered chunks of bounded size, so
memory use does not depend on record size. Each chunk that is read carries the cumulative SHA-1 of
the payload, so the last chunk holds the digest of the full payload.

Each record is a separate gzip member, as other WARC tools expect. Tasks access the files through
PyArrow file systems, because Spark's built-in file sources cannot stream a binary file.
"""

from __future__ import annotations

import io
import zlib
from base64 import b32encode
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from functools import partial
from hashlib import sha1
from itertools import chain, count, groupby
from operator import itemgetter
from string import punctuation
from typing import BinaryIO, NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    struct,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from meterlake.llm.batches import to_record_batches, limit_batch_bytes, iter_rows
from meterlake.operators.skew import grid_join
from meterlake.sources import files
from meterlake.sources.workspace import scratch, stage

CHUNK_BYTES = 1 << 16
MAX_HEAD_BYTES = 1 << 24
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_DOUBLE_CRLF = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_HEADER_FIELDS_TYPE = pa.map_(pa.string(), pa.string())
_CHUNK_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_no": pa.int64(),
        "is_last": pa.bool_(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
        "head": pa.binary(),
        "file": pa.string(),
        "warc_fields": _HEADER_FIELDS_TYPE,
        "http_fields": _HEADER_FIELDS_TYPE,
    }
)


class _OutputChunk(NamedTuple):
    """A chunk to be written. A record's first chunk carries the record header in ``head``."""

    head: bytes | None
    data: bytes
    is_last: bool


class _PageMetadata(NamedTuple):
    """Metadata for a record header. ``original`` is the page that a revisit refers to."""

    page_id: int | None
    url: str | None
    size: int
    digest: bytes
    original: dict | None


def write_pages(
    pages: DataFrame,
    directory: str,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
    compression: int = 3,
) -> int:
    """Archive ``page_id``, ``url`` and ``html`` rows in a new directory; return the record count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is written as a response, and the others as revisit records with no payload. Each task writes
    one hidden temporary file and renames it on completion, so a retry overwrites the output of a
    failed attempt.

    Null html becomes an empty payload, and long html is not truncated. Every row produces a record;
    rows tied for the largest id are all responses, and null ids sort first. Control characters in a
    URL are percent-encoded, and a missing URL becomes ``about:blank``. Other columns are ignored,
    and empty input leaves the directory empty.
    """
    spark = pages.sparkSession
    output_uri = _create_empty_folder(spark, directory)
    to_output_chunks = partial(
        _iter_page_chunks,
        date=datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
    )
    payloads = pages.selectExpr(
        "page_id", "url", "CAST(nvl(html, '') AS binary) AS payload"
    )
    payloads = payloads.selectExpr(
        "*", "length(payload) AS size", "unhex(sha1(payload)) AS digest"
    )
    digest_groups = payloads.where(col("size") >= min_revisit_bytes).groupBy("digest")
    digest_groups = digest_groups.agg(
        expr("max(struct(page_id, url)) AS last"), F.count("*").alias("n")
    )
    with scratch(spark) as stage_temp:
        records = payloads.join(
            stage_temp(digest_groups.where("n > 1")), "digest", "left"
        )
        return _write_files(
            _to_chunks(records, chunk_bytes), output_uri, to_output_chunks, compression
        )


def write_chunks(chunks: DataFrame, directory: str, compression: int = 3) -> int:
    """Write ``read_chunks`` output to a new directory, byte for byte; return the record count.

    Use this to filter or merge archives without loading a full record into memory. Chunks may be in
    any order. Each is validated against its cumulative digest, so a missing, null or modified chunk
    raises an error, as do conflicting payloads for one ``record_id``. Duplicate chunks are written
    once, and the smallest header is used if a record has several. Other columns are ignored, and
    empty input leaves the directory empty.
    """
    output_uri = _create_empty_folder(chunks.sparkSession, directory)
    selected_chunks = chunks.select(
        "record_id", "chunk_no", "digest_so_far", *_OutputChunk._fields
    )
    sorted_chunks = selected_chunks.repartition("record_id").sortWithinPartitions(
        "record_id", "chunk_no", "head"
    )
    return _write_files(sorted_chunks, output_uri, _iter_verified_chunks, compression)


def read_chunks(
    spark: SparkSession, directory: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files in a directory, one row per payload chunk.

    Each row has ``record_id``, ``chunk_no``, ``is_last``, ``data``, ``bytes_so_far`` and the base32
    SHA-1 ``digest_so_far``. The payload starts after the HTTP header, if there is one, and the
    first chunk holds all preceding bytes in ``head``. The last chunk holds the record's ``file``,
    plus ``warc_fields`` and ``http_fields`` keyed by lowercase name. An empty payload yields one
    empty chunk. A record without an id gets one from its file and index. A malformed or truncated
    file raises an error.
    """
    resolve_path = files.make_arrow_path_resolver(spark, directory)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (uri,) in iter_rows(batches):
            file_system, path = resolve_path(uri)
            with io.BufferedReader(
                file_system.open_input_stream(path), 1 << 16
            ) as source:
                yield from to_record_batches(
                    _read(source, uri, chunk_bytes), _CHUNK_SCHEMA
                )

    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    return (
        reader.load(directory)
        .select("path")
        .mapInArrow(read_files, from_arrow_schema(_CHUNK_SCHEMA))
    )


def extract_page_records(chunks: DataFrame) -> DataFrame:
    """Return one row per response or revisit, using only its last chunk to avoid a shuffle.

    For a response, ``payload_bytes`` and ``payload_digest`` are computed from the bytes read. For a
    revisit, they are the values it declares for the original payload. ``intact`` indicates whether
    the digest matches the declared one.
    """
    return _extract_capture_metadata(chunks).selectExpr(
        "try_cast(warc_fields['page-id'] AS long) AS page_id",
        "if(repeats, declared_bytes, bytes_so_far) AS payload_bytes",
        "if(repeats, declared, digest_so_far) AS payload_digest",
        "record_type",
        "try_cast(warc_fields['refers-to-page-id'] AS long) AS refers_to",
        "warc_fields['warc-target-uri'] AS url",
        "chunk_no + 1 AS n_chunks",
        "repeats OR declared = digest_so_far AS intact",
    )


def resolve_revisit_chunks(chunks: DataFrame) -> DataFrame:
    """Return ``record_id``, ``chunk_no``, ``is_last`` and ``data`` for each revisit's payload.

    The payload comes from a response whose computed digest matches the declared one. An unmatched
    revisit yields a single row that is null except for its id. Copying a payload with many revisits
    is distributed across all tasks. ``chunks`` is scanned several times and should be materialized,
    with no duplicate records. Other columns are ignored, and empty input gives empty output.
    """
    captures = _extract_capture_metadata(chunks)
    responses_by_digest = captures.where("NOT repeats").groupBy(
        col("digest_so_far").alias("declared")
    )
    originals = stage(responses_by_digest.agg(F.min("record_id").alias("owner")))
    revisits = captures.where("repeats").join(originals, "declared", "left")
    revisits = stage(revisits.select("record_id", "owner"))
    source_chunks = chunks.selectExpr(
        "record_id AS owner", "chunk_no", "is_last", "data"
    )
    resolved = grid_join(
        revisits.where("owner IS NOT NULL"), source_chunks, ["owner"], stage
    )
    unresolved = revisits.where("owner IS NULL")
    return resolved.unionByName(unresolved, allowMissingColumns=True).drop("owner")


def _extract_capture_metadata(chunks: DataFrame) -> DataFrame:
    """Extract header and payload metadata from the last chunk of each response and revisit."""
    records = chunks.where("is_last").selectExpr(
        *("record_id", "chunk_no", "bytes_so_far", "digest_so_far", "warc_fields"),
        "warc_fields['warc-type'] AS record_type",
        "substring_index(warc_fields['warc-payload-digest'], ':', -1) AS declared",
        "try_cast(http_fields['content-length'] AS long) AS declared_bytes",
        "warc_fields['warc-type'] = 'revisit' AS repeats",
    )
    return records.where("record_type IN ('response', 'revisit')")


def _to_chunks(records: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split each record into consecutive chunks, with the ``page`` metadata on the first."""
    original = when(~col("page_id").eqNullSafe(col("last.page_id")), col("last"))
    stored_bytes = when(original.isNull(), col("size")).otherwise(0)
    offsets = sequence(lit(0), greatest(stored_bytes - 1, lit(0)), lit(chunk_bytes))
    offset = col("start")
    page = struct("page_id", "url", "size", "digest", original.alias("original"))
    return records.withColumn("start", explode(offsets)).select(
        when(offset == 0, page).alias("page"),
        substring("payload", offset + 1, least(stored_bytes, lit(chunk_bytes))).alias(
            "data"
        ),
        (stored_bytes - offset <= chunk_bytes).alias("is_last"),
    )


def _create_empty_folder(spark: SparkSession, directory: str) -> str:
    """Create the directory and return its fully qualified URI. Raise if it is not empty."""
    if files.list_directory(spark, directory):
        raise FileExistsError(f"{directory} is not empty.")
    file_system, path = files.resolve_hadoop_path(spark, directory)
    file_system.mkdirs(path)
    return file_system.makeQualified(path).toString()


def _write_files(
    chunks: DataFrame,
    output_uri: str,
    to_output_chunks: Callable[[Iterator[tuple], str], Iterator[_OutputChunk]],
    compression: int,
) -> int:
    """Write one file per non-empty partition from ``to_output_chunks(rows, file_uri)``."""
    resolve_path = files.make_arrow_path_resolver(chunks.sparkSession, output_uri)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = iter_rows(batches)
        if first_row := next(rows, None):
            file_name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
            file_system, path = resolve_path(output_uri)
            temp_path = f"{path}/.{uuid4().hex}.open"
            with file_system.open_output_stream(temp_path, buffer_size=1 << 20) as sink:
                output_chunks = to_output_chunks(
                    chain([first_row], rows), f"{output_uri}/{file_name}"
                )
                record_count = _write(output_chunks, sink, compression)
            file_system.move(temp_path, f"{path}/{file_name}")
            yield pa.record_batch({"records": [record_count]})

    limit_batch_bytes(chunks.sparkSession)
    return (
        chunks.mapInArrow(write_partition, "records long")
        .agg(F.sum("records"))
        .first()[0]
        or 0
    )


def _write(chunks: Iterator[_OutputChunk], sink: BinaryIO, compression: int) -> int:
    record_count = 0
    for header, data, is_last in chunks:
        if header:
            record_count += 1
            compressor = zlib.compressobj(compression, wbits=_GZIP_WBITS)
            sink.write(compressor.compress(header))
        sink.write(compressor.compress(data))
        if is_last:
            sink.write(compressor.compress(_DOUBLE_CRLF) + compressor.flush())
    return record_count


def _iter_page_chunks(
    chunks: Iterator[tuple], uri: str, date: str
) -> Iterator[_OutputChunk]:
    record_ids = (
        uuid5(NAMESPACE_URL, f"{uri}#{record_no}").urn for record_no in count(1)
    )
    for page, data, is_last in chunks:
        yield _OutputChunk(
            page
            and _build_record_header(_PageMetadata(**page), next(record_ids), date),
            data,
            is_last,
        )


def _iter_verified_chunks(chunks: Iterator[tuple], uri: str) -> Iterator[_OutputChunk]:
    """Deduplicate and yield sorted chunks, raising if a record is corrupt or incomplete."""
    for record_id, rows in groupby(chunks, itemgetter(0)):
        digest, next_chunk_no = sha1(), 0
        for _, chunk_no, expected_digest, header, data, is_last in rows:
            if (
                chunk_no == next_chunk_no
                and data is not None
                and bool(header) == (next_chunk_no == 0)
            ):
                digest.update(data)
                next_chunk_no += 1
                yield _OutputChunk(header, data, is_last)
            if (chunk_no, expected_digest) != (
                next_chunk_no - 1,
                b32encode(digest.digest()).decode(),
            ):
                raise ValueError(
                    f"Record {record_id} for {uri} is damaged at chunk {chunk_no}."
                )
        if not is_last:
            raise ValueError(f"Record {record_id} for {uri} lacks its last chunk.")


def _build_record_header(page: _PageMetadata, record_id: str, date: str) -> bytes:
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page.size,
    }
    http_header = _serialize_header("HTTP/1.1 200 OK", http_fields)
    warc_fields = {
        "WARC-Type": "revisit" if page.original else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page.url),
        "WARC-Payload-Digest": f"sha1:{b32encode(page.digest).decode()}",
        "Page-ID": page.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header) + (0 if page.original else page.size),
    }
    if page.original:
        warc_fields["WARC-Profile"] = REVISIT_PROFILE
        warc_fields["WARC-Refers-To-Target-URI"] = _encode_target_uri(
            page.original["url"]
        )
        warc_fields["WARC-Refers-To-Date"] = date
        warc_fields["Refers-To-Page-ID"] = page.original["page_id"]
    return _serialize_header("WARC/1.1", warc_fields) + http_header


def _encode_target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=punctuation)


def _serialize_header(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _DOUBLE_CRLF


def _read(source: BinaryIO, uri: str, chunk_bytes: int) -> Iterator[tuple]:
    version_lines = (
        line for line in iter(partial(source.readline, 64), b"") if not line.isspace()
    )
    for record_no, version in enumerate(version_lines):
        warc_fields, warc_header = _read_header_fields(source, MAX_HEAD_BYTES)
        if (
            not version.startswith(b"WARC/")
            or not warc_fields.get("content-length", "").isdecimal()
        ):
            raise ValueError(f"{uri} has a malformed record.")
        size = int(warc_fields["content-length"])
        http_fields = {}
        http_header = b""
        if warc_fields.get("content-type", "").startswith("application/http"):
            status_line = source.readline(min(size, MAX_HEAD_BYTES))
            http_fields, raw_fields = _read_header_fields(
                source, min(size - len(status_line), MAX_HEAD_BYTES)
            )
            http_header = status_line + raw_fields
        size -= len(http_header)

        record_id = warc_fields.get("warc-record-id") or f"{uri}#{record_no}"
        header = version + warc_header + http_header
        digest = sha1()
        bytes_read = 0
        for chunk_no in count():
            data = source.read(min(chunk_bytes, size - bytes_read))
            if bytes_read < size and not data:
                raise ValueError(f"{uri} ends within a record.")
            digest.update(data)
            bytes_read += len(data)
            chunk_values = (
                bytes_read == size,
                data,
                bytes_read,
                b32encode(digest.digest()).decode(),
            )
            metadata = (
                (uri, warc_fields, http_fields)
                if bytes_read == size
                else (None, None, None)
            )
            yield record_id, chunk_no, *chunk_values, (
                None if chunk_no else header
            ), *metadata
            if bytes_read == size:
                break


def _read_header_fields(
    source: BinaryIO, max_bytes: int
) -> tuple[dict[str, str], bytes]:
    """Parse header fields up to the next blank line and return them with the raw bytes read."""
    fields, name, raw_bytes = {}, "", bytearray()
    while line := source.readline(max_bytes - len(raw_bytes)):
        raw_bytes += line
        text = line.decode(errors="replace")
        if not text.strip():
            break
        if text[0] in " \t" and name:
            fields[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            fields[name] = (
                f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
            )
    return fields, bytes(raw_bytes)
