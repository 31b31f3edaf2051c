"""Digests of formatted conversations for validating an export against its source."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby, starmap
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.pandas.types import from_arrow_schema

from meterlake.llm.batches import to_record_batches, iter_rows
from meterlake.llm.chat_format import SEGMENT_SCHEMA, parse, unescape
from meterlake.sources.workspace import stage

_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_escaped": pa.int64(),
    }
)
_SEGMENT_OR_DIGEST_SCHEMA = pa.schema(
    {"segment": pa.struct(SEGMENT_SCHEMA), "digest": pa.struct(_DIGEST_SCHEMA)}
)


def compute_conversation_digests(segments: DataFrame) -> DataFrame:
    """Compute one digest row per conversation, hashing only its segments' text and loss spans.

    ``turns_sha256`` hashes every parsed role and text, each followed by a newline. ``loss_sha256``
    and ``loss_chars`` cover the unescaped text in the loss spans. Single-segment conversations are
    hashed without a shuffle. Multi-segment conversations are shuffled because hashing requires
    ordered input: each streams through a single task, one segment at a time.
    """

    def digest_single_segment(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            (
                (None, _digest_conversation(row["conv_id"], [row]))
                if row["is_whole"]
                else (row, None)
            )
            for (row,) in iter_rows(batches)
        )
        return to_record_batches(rows, _SEGMENT_OR_DIGEST_SCHEMA, max_rows=64)

    def digest_multi_segment(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        conversations = groupby(
            map(itemgetter(0), iter_rows(batches)), itemgetter("conv_id")
        )
        return to_record_batches(
            starmap(_digest_conversation, conversations), _DIGEST_SCHEMA
        )

    segment_structs = segments.select(struct(*SEGMENT_SCHEMA.names).alias("segment"))
    staged = stage(
        segment_structs.mapInArrow(
            digest_single_segment, from_arrow_schema(_SEGMENT_OR_DIGEST_SCHEMA)
        )
    )
    pending = staged.select("segment").dropna().repartition("segment.conv_id")
    pending = pending.sortWithinPartitions(
        "segment.conv_id", "segment.section", "segment.part"
    )
    digests = staged.select("digest").dropna().select("digest.*")
    return digests.union(
        pending.mapInArrow(digest_multi_segment, from_arrow_schema(_DIGEST_SCHEMA))
    )


def _digest_conversation(conv_id: int | None, segments: Iterable[dict]) -> tuple:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = n_escaped = 0
    for segment in segments:
        text = segment["text"]
        for turn in parse(text):
            turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
            n_turns += 1
        for span in segment["loss_spans"]:
            loss_text = unescape(text[span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
        formatted_chars += len(text)
        n_escaped += segment["n_escaped"]
    digests = (turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest())
    return conv_id, n_turns, *digests, formatted_chars, n_escaped
