"""Language identification using prediction by partial matching (PPM).

Each language has a tree of the byte contexts seen in its training texts. A byte is encoded in its
longest context. If it never occurred there, the model emits an escape and backs off to the next
shorter context, excluding the bytes already ruled out. Escapes follow method C (Moffat, 1990).
Statistics are frozen after training, and a text is assigned the language that encodes it in the
fewest bits.

Training counts are computed and aggregated on the executors. Prediction is one shuffle-free scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    greatest,
    lit,
    octet_length,
    regexp_like,
    row_number,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from meterlake.llm.batches import limit_batch_bytes, iter_utf8_bytes

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
BYTES_IN_MEMORY = 1 << 20

# Code lengths are summed in fixed point with this unit, so totals do not depend on batching.
_BIT_UNIT = 2.0**-24


class ContextTree:
    """Frozen PPM statistics for one language, with one level per context length.

    An n-gram is a context plus the next byte, packed into a big-endian integer. Dropping its first
    byte gives its parent in the tree. Every byte seen in a context was also seen in its parent, so
    the exclusions after an escape are fixed and can be precomputed into the escape cost.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self.levels: list[tuple[pd.Series, pd.Series]] = []
        prev_counts = pd.Series(1, range(256))
        prev_totals = pd.Series({0: 256})
        for length in range(order + 1):
            ngram_counts = (
                pd.Series(counts).groupby(_ngram_suffixes(ngrams, length + 1)).sum()
            )
            contexts = ngram_counts.index.to_numpy() >> 8
            escapes = ngram_counts.groupby(contexts).size()
            totals = ngram_counts.groupby(contexts).sum() + escapes
            parent_counts = prev_counts.loc[
                _ngram_suffixes(ngram_counts.index.to_numpy(), max(length, 1))
            ]
            parent_totals = prev_totals.loc[
                _ngram_suffixes(totals.index.to_numpy(), max(length - 1, 0))
            ]
            remaining_mass = (
                1 - parent_counts.groupby(contexts).sum() / parent_totals.to_numpy()
            )
            byte_bits = np.log2(totals.loc[contexts].to_numpy() / ngram_counts)
            self.levels.append((byte_bits, np.log2(totals / escapes * remaining_mass)))
            prev_counts, prev_totals = ngram_counts, totals

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        bits = np.zeros(len(ngrams))
        pending_rows = np.arange(len(ngrams))
        for length, (byte_bits, escape_bits) in reversed(list(enumerate(self.levels))):
            suffixes = _ngram_suffixes(ngrams[pending_rows], length + 1)
            idx = byte_bits.index.get_indexer(suffixes)
            bits[pending_rows[idx >= 0]] += byte_bits.to_numpy()[idx[idx >= 0]]
            pending_rows = pending_rows[idx < 0]
            idx = escape_bits.index.get_indexer(suffixes[idx < 0] >> 8)
            bits[pending_rows[idx >= 0]] += escape_bits.to_numpy()[idx[idx >= 0]]
        bits[pending_rows] += 8
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: sorted language labels and their broadcast n-gram counts."""

    languages: tuple[str, ...]
    order: int
    counts: Broadcast

    def predict(self, text: Column | str = "text") -> Column:
        """Return a struct of ``lang_pred``, ``score`` and ``bits_per_byte`` for the full text.

        ``score`` is the language's posterior probability under a uniform prior; ties are broken by
        language name. Text that is null or has no letters gets ``und``, a score of 0 and null
        ``bits_per_byte``, as does all text if the model is empty.
        """
        languages = self.languages
        order = self.order
        counts = self.counts

        @arrow_udf("lang_pred string, score double, bits_per_byte double")
        def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            trees = [ContextTree(*language, order) for language in counts.value]
            for texts in batches:
                yield _build_predictions(
                    *compute_code_lengths(iter_utf8_bytes(texts), trees, order),
                    languages,
                )

        text = col(text) if isinstance(text, str) else text
        # Nondeterministic, so the optimizer cannot copy the UDF into a filter and run it twice.
        return predict_language.asNondeterministic()(when(contains_letter(text), text))


def contains_letter(text: Column | str) -> Column:
    """Return whether the text contains a letter in any script."""
    return regexp_like(text, lit(r"\p{L}"))


def train(
    documents: DataFrame,
    order: int = 4,
    documents_each: int = 1000,
    total_bytes: int = 4_000_000,
) -> LanguageModel:
    """Train on ``doc_id``, ``text`` and ``lang``, using contexts of up to ``order`` bytes.

    To bound the model size, whole texts are sampled by a hash of the id: at most
    ``documents_each`` per language, within an equal share of ``total_bytes``. If none of a
    language's texts fits its budget, one is used anyway. Rows without a language or text are
    ignored, duplicate rows count each time, and a null id is treated like any other id.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must be between 0 and 6.")

    def count_ngrams(sample: pa.Table) -> pa.Table:
        chunk_counts = [
            np.unique(ngrams, return_counts=True)
            for text in iter_utf8_bytes(sample["text"])
            for _, ngrams in _iter_ngram_chunks(
                _build_text_buffer([text], order)[0], order
            )
        ]
        ngrams, counts = map(np.concatenate, zip(*chunk_counts))
        lang = pa.repeat(sample["lang"][0], len(ngrams))
        return pa.table({"lang": lang, "gram": ngrams, "n": counts})

    sample = _sample_training_texts(documents, documents_each, total_bytes)
    partial_counts = sample.groupBy("lang").applyInArrow(
        count_ngrams, "lang string, gram long, n long"
    )
    totals = (
        partial_counts.groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
        .to_pandas()
    )
    by_language = dict(iter(totals.groupby("lang")))
    counts = [
        (rows["gram"].to_numpy(), rows["n"].to_numpy()) for rows in by_language.values()
    ]
    broadcast_counts = documents.sparkSession.sparkContext.broadcast(counts)
    return LanguageModel(tuple(by_language), order, broadcast_counts)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and the ``LanguageModel.predict`` fields for each row, duplicates included.

    Predictions depend only on ``text``, which is never truncated. Empty input produces empty
    output.
    """
    limit_batch_bytes(documents.sparkSession)
    return documents.select("doc_id", model.predict().alias("found")).select(
        "doc_id", "found.*"
    )


def filter_identified_documents(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    max_bits: float = 8.0,
) -> DataFrame:
    """Keep rows whose text is in one of the model's languages, preserving all columns.

    A row is dropped if it is ``und``, scores below ``min_score``, or needs more than ``max_bits``
    per byte even in the best language. The default of 8 is the cost of uncompressed bytes.
    """
    limit_batch_bytes(documents.sparkSession)
    scored = documents.select(struct("*").alias("row"), model.predict().alias("found"))
    is_confident = (col("found.score") >= min_score) & (
        col("found.bits_per_byte") <= max_bits
    )
    return scored.where(is_confident).select("row.*")


def compute_code_lengths(
    texts: Iterable[bytes], trees: Sequence[ContextTree], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a texts-by-trees matrix of code lengths in bits, and each text's size in bytes."""
    data, starts, ends = _build_text_buffer(texts, order)
    total_costs = np.zeros((len(starts), len(trees)), np.int64)
    for offset, ngrams in _iter_ngram_chunks(data, order):
        inverse, unique_ngrams = pd.factorize(ngrams, size_hint=1 << 16)
        begin = np.clip(starts - offset, 0, len(ngrams))
        end = np.clip(ends - offset, 0, len(ngrams))
        prefix_sums = np.zeros(len(ngrams) + 1, np.int64)
        for column, tree in enumerate(trees):
            costs = np.rint(tree.bits(unique_ngrams) / _BIT_UNIT).astype(np.int64)
            np.cumsum(costs[inverse], out=prefix_sums[1:])
            total_costs[:, column] += prefix_sums[end] - prefix_sums[begin]
    return total_costs * _BIT_UNIT, ends - starts


def _sample_training_texts(
    documents: DataFrame, documents_each: int, total_bytes: int
) -> DataFrame:
    """Return a deterministic sample of training texts, stratified by language.

    Sampling fractions come from per-language row counts, which do not read the text column. Only
    sampled rows are ranked, so a dominant language shuffles no more rows than a rare one.
    """
    sample_key = shiftrightunsigned(xxhash64("doc_id"), 11) / 2**53
    labelled = documents.where(col("lang").isNotNull()).select(
        "lang", "text", sample_key.alias("draw")
    )
    cutoff = greatest(F.min("draw"), documents_each / count("*")).alias("last_draw")
    cutoffs = labelled.groupBy("lang").agg(cutoff).limit(MAX_LANGUAGES + 1).toArrow()
    if len(cutoffs) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has over {MAX_LANGUAGES} different values.")
    byte_budget = total_bytes // max(len(cutoffs), 1)

    size = octet_length("text")
    by_language = Window.partitionBy("lang")
    texts = labelled.join(
        broadcast(documents.sparkSession.createDataFrame(cutoffs)), "lang"
    )
    texts = texts.where((col("draw") <= col("last_draw")) & (size > 0))
    rank = row_number().over(by_language.orderBy(size > byte_budget, "draw", "text"))
    texts = texts.withColumn("place", rank).where(col("place") <= documents_each)
    texts = texts.withColumn("used", F.sum(size).over(by_language.orderBy("place")))
    return texts.where((col("used") <= byte_budget) | (col("place") == 1)).select(
        "lang", "text"
    )


def _ngram_suffixes(ngrams: np.ndarray, length: int) -> np.ndarray:
    """Return the last ``length`` bytes of each n-gram."""
    return ngrams & ((1 << 8 * length) - 1)


def _build_text_buffer(
    texts: Iterable[bytes], order: int
) -> tuple[bytearray, np.ndarray, np.ndarray]:
    """Concatenate texts into one buffer and return it with each text's n-gram offset range.

    Each text is left-padded with line feeds, which serve as its initial context.
    """
    data, ranges = bytearray(), []
    for text in texts:
        ranges.append((len(data), len(data) + len(text)))
        data += b"\n" * order + text
    data += bytes(7 - order)
    return data, *np.array(ranges, np.int64).reshape(-1, 2).T


def _iter_ngram_chunks(data: bytearray, order: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(offset, ngrams)`` in bounded-size chunks, with one n-gram per byte position."""
    words = np.ndarray(max(len(data) - 7, 0), ">u8", data, strides=1)
    for offset in range(0, len(words), BYTES_IN_MEMORY):
        yield offset, (
            words[offset : offset + BYTES_IN_MEMORY] >> 8 * (7 - order)
        ).view(np.int64)


def _build_predictions(
    bits: np.ndarray, sizes: np.ndarray, languages: Sequence[str]
) -> pa.StructArray:
    is_undetermined = (sizes == 0) | (not languages)
    bits = np.column_stack([bits, np.where(is_undetermined, -1, np.inf)])
    min_bits = bits.min(axis=1)
    score = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
    return pa.StructArray.from_arrays(
        [
            pa.array([*languages, UNDETERMINED]).take(bits.argmin(axis=1)),
            pa.array(np.where(is_undetermined, 0.0, score)),
            pa.array(min_bits / np.maximum(sizes, 1), mask=is_undetermined),
        ],
        ["lang_pred", "score", "bits_per_byte"],
    )
