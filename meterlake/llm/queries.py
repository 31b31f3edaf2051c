"""Queries that run each operator with production settings on a full table of a corpus folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, format_string, regexp_extract

from meterlake.llm import (
    chat_digests,
    chat_format,
    embedding_dedup,
    language_id,
    line_dedup,
    mixing,
    packing,
    simhash,
    top_k,
    url_filter,
    warc,
)
from meterlake.llm.tables import read_table
from meterlake.llm.url_filter import Rule
from meterlake.sources.workspace import new_temp_path, stage

URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's link count and group, at cosine similarity >= 0.98 within its label."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, folder, "embeddings"), 0.98
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of dropped duplicate lines and a hash of the remaining text."""
    documents = read_table(spark, folder, "documents")
    cleaned = line_dedup.deduplicate_lines(documents, min_chars=20, min_documents=3)
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def pack_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a bucket and batch to each sequence of up to 4,096 words."""
    return packing.pack_sequences(read_table(spark, folder, "documents"))


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with a model trained on all but a 20% holdout set."""
    documents = read_table(spark, folder, "documents")
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 5
    model = language_id.train(documents.where(fold != 0))
    return language_id.identify_languages(documents, model).select(
        "doc_id",
        fold.eqNullSafe(0).alias("held_out"),
        "lang_pred",
        "score",
        "bits_per_byte",
    )


def find_simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint and near-duplicate group, at Hamming distance <= 3."""
    documents = read_table(spark, folder, "documents")
    groups = simhash.find_near_duplicate_groups(
        documents, shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format the conversations, then hash the turns and loss text read back from the result."""
    return chat_digests.compute_conversation_digests(
        chat_format.format_conversations(turns)
    )


def build_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Build a corpus-sized mix, weighting each source by the square root of its word count."""
    return mixing.build_schedule(
        read_table(spark, folder, "documents"), mixing.MixConfig(exponent=0.5)
    )


def classify_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page by ``URL_RULES``, falling back to its host's learned templates.

    The last number in a page's path is its document id. The page is bad if any label marks that
    document as toxic or low quality, and unlabelled if the document has no label.
    """
    _, path = url_filter.extract_host_and_path("url")
    doc_id = regexp_extract(path, r"(?<!\d)(\d++)\D*+$", 1).try_cast("long")
    pages = read_table(spark, folder, "pages").select(
        "page_id", "url", doc_id.alias("doc_id")
    )
    is_bad = expr("bool_or(quality = 0 OR toxic = 1) AS is_bad")
    labels = stage(read_table(spark, folder, "labels").groupBy("doc_id").agg(is_bad))
    return url_filter.classify_urls(pages.join(labels, "doc_id", "left"), URL_RULES)


def round_trip_warc_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC files with deduplicated payloads, then read the page records back."""
    warc_path = new_temp_path(spark, "warc")
    warc.write_pages(read_table(spark, folder, "pages"), warc_path, min_revisit_bytes=0)
    return warc.extract_page_records(warc.read_chunks(spark, warc_path))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 5 neighbours by inner product for each vector whose id is divisible by 50."""
    codes = top_k.quantise(read_table(spark, folder, "embeddings"), scale=256)
    return top_k.search(top_k.build_index(codes), codes.where("vec_id % 50 = 0"), k=5)
