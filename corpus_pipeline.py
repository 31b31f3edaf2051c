"""Prepare training batches: language filtering, line and near deduplication, mixing and packing.

Every stage takes the session, the previous stage's output, and the table directory. All but the
last preserve their input columns, including extra columns with any name. Texts are never
truncated, and an empty input produces an empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from meterlake.llm import language_id, line_dedup, mixing, packing, simhash
from meterlake.llm.ordering import write_order_key
from meterlake.llm.tables import read_table
from meterlake.sources.workspace import scratch, stage


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and drop texts it cannot identify.

    Null, empty and letterless texts are dropped. The filter depends only on the text, so duplicate
    rows get the same result and nulls in other columns have no effect. If no row has a language
    label, every text containing a letter is kept.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs.where(language_id.contains_letter("text"))
    return language_id.filter_identified_documents(docs, model)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by three or more documents, keeping the largest id's copy.

    Every row is kept, even if all its lines are removed, and ``n_chars`` is recomputed. Null texts
    stay null. Rows with the same id count as one document, and a null id sorts first.
    """
    cleaned = line_dedup.drop_duplicate_lines(docs, min_chars=20, min_documents=3)
    return cleaned.withColumn("n_chars", length("text").cast("long"))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates whose SimHash fingerprints are within a Hamming distance of three.

    Each cluster keeps the row with the smallest id, nulls last. Duplicate rows share a cluster, as
    do all null and blank texts.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the same total word count, weighting each source by the square root of its size.

    Large sources are downsampled and small ones upsampled. Rows are returned in mix order.
    Null and blank texts are dropped, duplicate rows count once, and null is a separate source.
    """
    return mixing.mix_documents(docs, mixing.MixConfig(exponent=0.5))


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each sequence a length bucket and a batch, filling batches in mix order.

    Mix order is the order in which the rows were written. Every row is packed, including duplicates
    and rows without an id; a null or blank text is returned without a batch.
    """
    with_order_key = docs.select("doc_id", "text", write_order_key().alias("stored_at"))
    return packing.pack_sequences(with_order_key, order=col("stored_at"))


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as the next input."""
    docs = read_table(spark, sf_dir, "documents")
    *preprocessing_stages, (_, final_stage_fn) = STAGES
    with scratch(spark) as materialize:
        for _, stage_fn in preprocessing_stages:
            docs = materialize(stage_fn(spark, docs, sf_dir))
        return stage(final_stage_fn(spark, docs, sf_dir))
