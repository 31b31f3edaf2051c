from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from meterlake.llm import language_id
from meterlake.llm.language_id import (
    ContextTree,
    compute_code_lengths,
    identify_languages,
    filter_identified_documents,
    train,
)
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.samples import (
    CONFLICTING_COLUMN_NAMES,
    SYLLABLES,
    TEXT_SCHEMA,
    generate_text,
    table,
)

LABELLED_TEXT_SCHEMA = f"{TEXT_SCHEMA}, lang string"


def reference_code_length(
    training_texts: list[bytes], text: bytes, order: int
) -> float:
    """Compute the code length in bits using unvectorized PPM with escape method C and exclusion."""
    context_counts = defaultdict(Counter)
    for padded in (b"\n" * order + training_text for training_text in training_texts):
        for pos in range(order, len(padded)):
            for length in range(order + 1):
                context_counts[padded[pos - length : pos]][padded[pos]] += 1
    bits, padded = 0.0, b"\n" * order + text
    for pos in range(order, len(padded)):
        excluded = set()
        for byte_counts in filter(
            None, (context_counts[padded[pos - n : pos]] for n in range(order, -1, -1))
        ):
            total = sum(
                n for byte, n in byte_counts.items() if byte not in excluded
            ) + len(byte_counts)
            bits -= math.log2(byte_counts.get(padded[pos], len(byte_counts)) / total)
            if padded[pos] in byte_counts:
                break
            excluded |= byte_counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(80, n, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 10)
    ]
    rows += [
        (None, generate_text(80, 99), "en"),
        rows[0],
        (40, None, "fr"),
        (41, "", "fr"),
    ]
    rows += [(42, "x", None)]
    return train(table(spark, rows, LABELLED_TEXT_SCHEMA))


@pytest.mark.parametrize("order", [0, 1, 4, 6])
def test_code_lengths_match_reference_ppm(spark, monkeypatch, order):
    training_texts = [
        generate_text(60, 1, "de"),
        "abracadabra",
        generate_text(30, 2, "ru"),
    ]
    documents = table(
        spark,
        [(n, text, "xx") for n, text in enumerate(training_texts)],
        LABELLED_TEXT_SCHEMA,
    )
    tree = ContextTree(*train(documents, order).counts.value[0], order)
    texts = [
        generate_text(40, 3, "de").encode(),
        b"",
        b"cadabra\x00\xff\xfe",
        "ыж😀".encode(),
        b"a",
    ]
    monkeypatch.setattr(language_id, "BYTES_IN_MEMORY", 50)

    bits, sizes = compute_code_lengths(texts, [tree], order)

    training_bytes = [text.encode() for text in training_texts]
    assert np.allclose(
        bits[:, 0],
        [reference_code_length(training_bytes, text, order) for text in texts],
    )
    assert sizes.tolist() == [len(text) for text in texts]


def test_identifies_language_of_unseen_texts(spark, scattered, model):
    rows = [
        (n, generate_text(4, 1000 + n, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 30)
    ]

    predictions = identify_languages(
        table(spark, [(n, text, "en") for n, text, _ in rows], LABELLED_TEXT_SCHEMA),
        model,
    )

    assert model.languages == ("de", "en", "ru")
    assert_rows_equal(
        predictions.select("doc_id", "lang_pred"), [(n, lang) for n, _, lang in rows]
    )
    assert predictions.where("score < 0.9 OR score > 1").isEmpty()
    assert "Exchange" not in get_physical_plan(predictions)


def test_edge_case_rows(spark, model):
    mostly_german = f"{generate_text(50_000, 1)} {generate_text(400_000, 2, 'de')}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 😀"),
        (None, "жы"),
        (4, mostly_german),
        (5, "the"),
    ]
    rows += [(5, "the")]

    predictions = identify_languages(table(spark, rows, TEXT_SCHEMA), model)

    predictions = predictions.selectExpr("doc_id", "lang_pred", "score > 0")
    undetermined = [(n, "und", False) for n in (1, 2, 3)]
    assert_rows_equal(
        predictions,
        [*undetermined, (None, "ru", True), (4, "de", True), *[(5, "en", True)] * 2],
    )


def test_tie_predicts_first_language_and_is_filtered_out(spark):
    documents = table(
        spark, [(1, "same text", "b"), (2, "same text", "a")], LABELLED_TEXT_SCHEMA
    )
    model = train(documents)

    assert_rows_equal(
        identify_languages(documents, model).select("lang_pred", "score"),
        [("a", 0.5)] * 2,
    )
    assert filter_identified_documents(documents, model).isEmpty()


def test_filter_drops_unknown_scripts_and_evaluates_udf_once(spark, model):
    rows = [
        (1, generate_text(30, 7, "ru")),
        (2, "これは日本語の文です"),
        (3, "123"),
        (4, None),
    ]

    filtered = filter_identified_documents(table(spark, rows, TEXT_SCHEMA), model)

    assert get_physical_plan(filtered).count("predict_language(") == 1
    assert_rows_equal(filtered, [(*rows[0], *CONFLICTING_COLUMN_NAMES)])


def test_training_sample_is_bounded_and_covers_every_language(spark):
    rows = [(n % 50, "0123456789", "many") for n in range(500)] + [
        (7, "x" * 900, "long")
    ]

    row_limited_model = train(
        table(spark, rows, LABELLED_TEXT_SCHEMA), documents_each=12
    )
    byte_limited_model = train(
        table(spark, rows, LABELLED_TEXT_SCHEMA), total_bytes=110
    )

    assert [counts.sum() for _, counts in row_limited_model.counts.value] == [900, 120]
    assert [counts.sum() for _, counts in byte_limited_model.counts.value] == [900, 50]


def test_empty_input(spark, model):
    empty_df = table(spark, [], LABELLED_TEXT_SCHEMA)

    assert_rows_equal(identify_languages(empty_df, model), [])
    assert_rows_equal(
        identify_languages(table(spark, [(1, "a")], TEXT_SCHEMA), train(empty_df)),
        [(1, "und", 0.0, None)],
    )
