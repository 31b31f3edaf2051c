"""Weighted mixing of data sources using proportionate-fair (Pfair) scheduling.

Each source's documents are shuffled and concatenated into a token stream, which is split into
fixed-size blocks. Block j (zero-based) of a source with weight w is released at slot floor(j / w)
and is due before slot ceil((j + 1) / w). Each slot is assigned the released block with the earliest
deadline, so after t slots every source deviates from w * t by less than one block (Baruah et al.,
1996).

Weights are integer shares of a period, after which the schedule repeats. Only one period needs to
be computed, regardless of corpus size; each block's slot is then derived by a join and arithmetic.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode_outer,
    expr,
    greatest,
    lit,
    struct,
    xxhash64,
)

from meterlake.llm.batches import limit_batch_bytes
from meterlake.llm.columns import document_key, deduplicate_by_key, token_count
from meterlake.llm.ordering import with_offsets
from meterlake.session import get_parallelism
from meterlake.sources.workspace import scratch

MAX_SOURCES = 100_000
WEIGHT_RESOLUTION = 100_000
BLOCK_TOKENS = 2048
MIN_BLOCKS = 1000
MIN_TASK_TOKENS = 1 << 20
# Above this many epochs over a source, replicating a document is split across multiple tasks.
MAX_EPOCHS_PER_TASK = 1000


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sizing for a data mix.

    ``weights`` maps sources to relative token shares; unlisted sources are excluded. By default,
    each source is weighted by its token count raised to ``exponent``: 1 keeps the original
    proportions and 0 makes them uniform. The mix has ``total_tokens`` tokens (by default the corpus
    size), rounded up to whole blocks. Sources are truncated or repeated to match their share.
    ``block_tokens`` defaults to ``BLOCK_TOKENS``, reduced if a small mix would otherwise have fewer
    than ``MIN_BLOCKS`` blocks, too few to approximate the weights.
    """

    weights: Mapping[str | None, float] | None = None
    exponent: float = 0.5
    block_tokens: int | None = None
    total_tokens: int | None = None
    seed: int = 0

    def __post_init__(self):
        if (
            min(
                self.block_tokens or 0,
                self.total_tokens or 0,
                *(self.weights or {}).values(),
            )
            < 0
        ):
            raise ValueError("Sizes and weights must not be negative.")

    def blocks(self, corpus_tokens: int) -> tuple[int, int]:
        """Return the number of blocks in the mix and the block size in tokens."""
        total = corpus_tokens if self.total_tokens is None else self.total_tokens
        block_size = self.block_tokens or min(max(total // MIN_BLOCKS, 1), BLOCK_TOKENS)
        return -(-total // block_size), block_size

    def weight(self, source: str | None, num_tokens: int) -> float:
        """Return the relative weight of a source with the given token count."""
        if not num_tokens:
            return 0
        return (
            num_tokens**self.exponent
            if self.weights is None
            else self.weights.get(source, 0)
        )


class _Spans(NamedTuple):
    """The ``build_schedule`` rows, plus each document's ``key`` and ``run`` (a chunk of epochs)."""

    rows: DataFrame
    corpus_tokens: int
    has_several_runs: bool


def build_schedule(
    documents: DataFrame, config: MixConfig = MixConfig(), tokens: Column | None = None
) -> DataFrame:
    """Return the document spans assigned to each slot of the mix.

    Each row covers ``n_tokens`` tokens of ``doc_id``, starting at ``token_start``, in one ``epoch``
    of its ``source``. The span sits at ``slot_offset`` within the block in ``slot``, which is at or
    after the block's ``release`` and before its ``deadline``. ``weight`` is the source's target
    share. An unsampled document gets one row with zero tokens and a null slot.

    ``tokens`` is the document length, by default the word count of ``text``. Null and empty texts
    are never sampled, and long texts span multiple blocks. Null sources and ids are treated like
    any other value. Rows are deduplicated by id, text and source. The weight of a source without
    tokens is redistributed to the others, and deadline ties are broken by source name. Other
    columns are ignored, and empty input produces empty output.
    """
    return _build_spans(documents, config, tokens).rows.drop("key", "run")


def mix_documents(
    documents: DataFrame, config: MixConfig = MixConfig(), tokens: Column | None = None
) -> DataFrame:
    """Return the full documents sampled by ``build_schedule``, with all columns, in mix order.

    A document appears once per epoch in which it is sampled, at the position of its first span.
    Slots have a fixed size, so equal slot ranges give balanced partitions. A global sort would
    repeat the join on all texts just to sample the range boundaries.
    """
    spans, corpus_tokens, has_several_runs = _build_spans(documents, config, tokens)
    num_slots, block_size = config.blocks(corpus_tokens)
    num_partitions = _choose_num_partitions(
        documents.sparkSession, num_slots * block_size
    )
    partition_id = expr(f"int(slot * {num_partitions} DIV {max(num_slots, 1)})")
    first_spans = spans.where("token_start = 0")
    texts = deduplicate_by_key(document_key("source"), documents)
    join_keys = ["key"]
    if has_several_runs:
        join_keys.append("run")
        texts = texts.join(
            first_spans.select(*join_keys).distinct(), "key"
        ).repartition(num_partitions, *join_keys)
    partitioned = texts.join(first_spans, join_keys).repartitionById(
        num_partitions, partition_id
    )
    return partitioned.sortWithinPartitions("slot", "slot_offset").select("row.*")


def to_integer_weights(weights: Sequence[float]) -> list[int]:
    """Convert positive weights to integer shares, exact or rounded to ``WEIGHT_RESOLUTION``."""
    exact_weights = [Fraction(str(weight)) for weight in weights]
    total = sum(exact_weights)
    period = 1
    for weight in exact_weights:
        period = min(math.lcm(period, (weight / total).denominator), WEIGHT_RESOLUTION)
    return [max(round(weight / total * period), 1) for weight in exact_weights]


def earliest_deadline_first(shares: Sequence[int]) -> Iterator[tuple[int, int]]:
    """Yield the source index and block index for each successive slot."""
    period = sum(shares)
    ready_queue: list[tuple[int, int, int]] = []
    pending = defaultdict(list, {0: [(source, 0) for source in range(len(shares))]})
    for slot in count():
        for source, block in pending.pop(slot, ()):
            deadline = -(-(block + 1) * period // shares[source])
            heapq.heappush(ready_queue, (deadline, source, block))
        _, source, block = heapq.heappop(ready_queue)
        yield source, block
        release = (block + 1) * period // shares[source]
        pending[max(release, slot + 1)].append((source, block + 1))


def _choose_num_partitions(spark: SparkSession, num_tokens: int) -> int:
    """Return the shuffle partition count, reduced for small mixes but at least one per core."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        min(shuffle_partitions, num_tokens // MIN_TASK_TOKENS), get_parallelism(spark)
    )


def _build_spans(
    documents: DataFrame, config: MixConfig, tokens: Column | None
) -> _Spans:
    """Assign token offsets within each source and split its stream into blocks.

    Sources repeated for many epochs are divided into runs that are distributed across tasks.
    """
    spark = documents.sparkSession
    limit_batch_bytes(spark)
    doc_lengths = documents.select(document_key("source"), token_count(tokens)).toDF(
        "key", "length"
    )
    doc_lengths = doc_lengths.groupBy("key").agg(F.max("length").alias("length"))
    ordering_columns = {
        "stream": struct("key.source"),
        "draw": xxhash64("key", lit(config.seed)),
    }
    with scratch(spark) as stage_temp:
        doc_lengths = stage_temp(doc_lengths.withColumns(ordering_columns))
        source_tokens = (
            doc_lengths.groupBy("key.source")
            .sum("length")
            .limit(MAX_SOURCES + 1)
            .collect()
        )
        if len(source_tokens) > MAX_SOURCES:
            raise ValueError(f"There are over {MAX_SOURCES} sources; group them first.")
        doc_offsets = with_offsets(doc_lengths, "stream", ["draw", "key"], "length")
    sources, slots, max_epochs = _plan_sources(spark, dict(source_tokens), config)
    corpus_tokens = sum(num_tokens for _, num_tokens in source_tokens)
    _, block_size = config.blocks(corpus_tokens)

    stride = f"supply * greatest({MAX_EPOCHS_PER_TASK}, ceil(sqrt(demand / supply)))"
    run_starts = f"if(length > 0 AND offset < demand, sequence(offset, demand - 1, {stride}), NULL)"
    runs = doc_offsets.join(broadcast(sources), "stream", "left")
    runs = runs.withColumn("run", explode_outer(expr(run_starts)))
    if has_several_runs := max_epochs > MAX_EPOCHS_PER_TASK:
        runs = runs.repartition(get_parallelism(spark), "key", "run")
    doc_starts = f"sequence(run, least(run + {stride}, demand) - 1, supply)"
    blocks = f"sequence(start DIV {block_size}, (least(start + length, demand) - 1) DIV {block_size})"
    spans = (
        runs.withColumn("start", explode_outer(expr(doc_starts)))
        .withColumn("block", explode_outer(expr(blocks)))
        .withColumn("begin", greatest("start", col("block") * block_size))
        .withColumn("end", expr(f"least(start + length, (block + 1) * {block_size})"))
    )
    scheduled = spans.join(broadcast(slots), "number", "left").selectExpr(
        "key",
        "run",
        "key.doc_id",
        "key.source",
        "coalesce(share / period, 0D) AS weight",
        "start DIV supply AS epoch",
        "begin - start AS token_start",
        "coalesce(`end` - begin, 0) AS n_tokens",
        "block DIV share * period + slots[int(block % share)] AS slot",
        f"begin % {block_size} AS slot_offset",
        "block * period DIV share AS release",
        "((block + 1) * period + share - 1) DIV share AS deadline",
    )
    return _Spans(scheduled, corpus_tokens, has_several_runs)


def _plan_sources(
    spark: SparkSession, source_tokens: dict[str | None, int], config: MixConfig
) -> tuple[DataFrame, DataFrame, float]:
    """Plan the token budget and slot assignments for each source.

    Returns the available and required tokens per source, each source's slots within one period,
    and the maximum number of epochs over any source.
    """
    names = [
        name
        for name, num_tokens in source_tokens.items()
        if config.weight(name, num_tokens)
    ]
    names.sort(key=lambda name: (name is None, name))
    shares = to_integer_weights(
        [config.weight(name, source_tokens[name]) for name in names]
    )
    period = sum(shares)
    num_slots, block_size = config.blocks(sum(source_tokens.values()))
    slots: list[list[int]] = [[] for _ in names]
    for slot, (source_idx, _) in zip(
        range(min(period, num_slots)), earliest_deadline_first(shares)
    ):
        slots[source_idx].append(slot)
    periods, remainder = divmod(num_slots, max(period, 1))
    block_counts = [
        periods * share + bisect_left(source_slots, remainder)
        for share, source_slots in zip(shares, slots)
    ]

    def build_int64_table(**columns: Sequence[int]) -> pa.Table:
        return pa.table(
            {name: pa.array(values, pa.int64()) for name, values in columns.items()}
        )

    sources = build_int64_table(
        number=range(len(names)),
        share=shares,
        period=[period] * len(names),
        supply=[source_tokens[name] for name in names],
        demand=[num_blocks * block_size for num_blocks in block_counts],
    ).append_column("source", pa.array(names, pa.string()))
    slot_table = sources.select(["number"]).append_column(
        "slots", pa.array(slots, pa.list_(pa.int32()))
    )
    by_stream = spark.createDataFrame(sources).withColumn("stream", struct("source"))
    epochs = (
        num_blocks * block_size / source_tokens[name]
        for name, num_blocks in zip(names, block_counts)
    )
    return (
        by_stream.drop("source"),
        spark.createDataFrame(slot_table),
        max(epochs, default=0),
    )
