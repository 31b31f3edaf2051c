from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from meterlake.sources.workspace import stage
from tests.compare import assert_rows_equal, assert_tables_equal
from tests.llm.samples import DOCUMENT_SCHEMA, generate_text, table
from tests.llm.test_packing import assert_full_batches

FOOTER = generate_text(8, 500)


def make_documents_with_defects() -> list[tuple]:
    """Build 40 clean documents, mostly from one source, followed by examples of each data quality issue."""
    langs = ["en", "de"] * 20
    rows = [
        (n, generate_text(900, n, langs[n]), langs[n], "big" if n > 3 else "small")
        for n in range(40)
    ]
    rows += [
        (40 + n, f"{generate_text(100, 40 + n)}\n{FOOTER}", "en", "big")
        for n in range(3)
    ]
    rows += [
        (50, generate_text(9000, 50), "en", "long"),
        (51, f"{generate_text(9000, 50)} the", "en", "long"),
    ]
    rows += [
        (52, rows[7][1], "de", "big"),
        rows[8],
        (None, generate_text(100, 60), None, None),
    ]
    rows += [(70, None, "en", "big"), (71, "", None, "big"), (72, "1 2 3", "en", "big")]
    return [(*row, None) for row in rows]


def test_each_stage_produces_expected_rows_and_preserves_schema(spark, tmp_path):
    documents = table(spark, make_documents_with_defects(), DOCUMENT_SCHEMA)
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    results = [documents]
    for _, step in corpus_pipeline.STAGES:
        results.append(stage(step(spark, results[-1], str(tmp_path))))
    _, identified, line_deduped, doc_deduped, mixed, packed = results

    def count_ids(df) -> Counter:
        return Counter(row.doc_id for row in df.select("doc_id").collect())

    assert all(result.dtypes == documents.dtypes for result in results[:-1])
    assert count_ids(documents) - count_ids(identified) == Counter([70, 71, 72])
    assert (
        count_ids(line_deduped)
        == count_ids(identified)
        == count_ids(line_deduped.where("n_chars = length(text)"))
    )
    assert count_ids(line_deduped.where(line_deduped.text.contains(FOOTER))) == Counter(
        [42]
    )
    assert count_ids(line_deduped) - count_ids(doc_deduped) == Counter([8, 51, 52])
    assert (
        count_ids(mixed).keys() <= count_ids(doc_deduped).keys()
        and min(count_ids(mixed)[n] for n in range(4)) > 1
    )
    assert count_ids(packed.where("token_start = 0")) == count_ids(mixed)
    assert_full_batches(packed.collect(), 65_536)
    assert_tables_equal(corpus_pipeline.run(spark, str(tmp_path)), packed)


def test_packing_preserves_stored_order(spark, scattered):
    rows = [(n * 37 % 101, "w" * (n + 1), None, None, n) for n in range(101)]
    staged = stage(table(spark, rows, DOCUMENT_SCHEMA).orderBy("n_chars"))

    packed = corpus_pipeline.pack_batches(spark, staged, "")

    assert len(staged.inputFiles()) > 1
    assert_rows_equal(
        packed.select("doc_id", "batch_row"), [(row[0], row[4]) for row in rows]
    )


def test_packing_preserves_order_beyond_five_digit_part_numbers(spark, tmp_path):
    part_numbers = [20_000, 99_999, 100_000]
    for part_number in part_numbers:
        part = pa.table({"doc_id": [part_number], "text": ["word"]})
        pq.write_table(part, tmp_path / f"part-{part_number}.parquet")

    packed = corpus_pipeline.pack_batches(spark, spark.read.parquet(str(tmp_path)), "")

    assert_rows_equal(
        packed.select("batch_row", "doc_id"), list(enumerate(part_numbers))
    )


def test_language_filter_on_unlabelled_corpus_drops_only_texts_without_letters(spark):
    documents = table(
        spark,
        [(1, "text", None, None, None), (2, "123", None, None, None)],
        DOCUMENT_SCHEMA,
    )

    assert_rows_equal(
        corpus_pipeline.filter_languages(spark, documents, "").select("doc_id"), [(1,)]
    )


@pytest.mark.parametrize(
    "step, rows_left", list(zip(dict(corpus_pipeline.STAGES).values(), [0, 2, 1, 0, 2]))
)
def test_stages_handle_empty_input_and_all_null_rows(spark, step, rows_left):
    assert step(spark, table(spark, [], DOCUMENT_SCHEMA), "").count() == 0
    assert (
        step(spark, table(spark, [(None,) * 5] * 2, DOCUMENT_SCHEMA), "").count()
        == rows_left
    )
