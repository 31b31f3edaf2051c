from __future__ import annotations

import random
from collections import defaultdict

import pytest

from meterlake.llm.line_dedup import (
    deduplicate_lines,
    drop_duplicate_lines,
    build_keep_bitmaps,
)
from tests.compare import assert_rows_equal
from tests.llm.samples import (
    CONFLICTING_COLUMN_NAMES,
    TEXT_SCHEMA,
    generate_text,
    table,
)

FOOTER = "All rights are reserved"


def brute_force(rows: list[tuple], min_documents: int = 3) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    docs_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            docs_by_line[normalize(line)].add((doc_id is not None, doc_id))

    def should_keep(line: str, doc_id: int | None) -> bool:
        matching_docs = docs_by_line[normalize(line)]
        return (
            len(normalize(line)) < 20
            or len(matching_docs) < min_documents
            or max(matching_docs)[1] == doc_id
        )

    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if should_keep(line, doc_id)]
        results.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    return results


@pytest.mark.parametrize("min_documents", [2, 3, 9])
def test_dedup_across_batches_and_tasks_matches_brute_force(
    spark, scattered, min_documents
):
    rng = random.Random(0)
    line_pool = [generate_text(rng.randint(1, 8), n) for n in range(150)] + [
        FOOTER
    ] * 70
    rows = [
        (n, "\n".join(rng.choices(line_pool, k=rng.randint(1, 12))))
        for n in range(-20, 90)
    ]

    result = deduplicate_lines(
        table(spark, rows, TEXT_SCHEMA), min_documents=min_documents
    )

    assert_rows_equal(result, brute_force(rows, min_documents))


def test_line_normalization_and_duplicate_thresholds(spark):
    min_length_line = "é" * 19 + "x"
    short_line = "😀" * 19
    rows = [
        (
            1,
            f"\t {min_length_line[:-1]}X\x0b\x0c\r\n{short_line}\n{min_length_line.upper()}\n\u00a0{min_length_line}",
        ),
        (2, f"{min_length_line}\n{short_line} \n"),
        (3, f"{min_length_line}\n{short_line}\n{min_length_line}"),
        (4, f"{FOOTER}\n{FOOTER}\n{FOOTER}"),
        (5, FOOTER),
    ]

    assert_rows_equal(
        deduplicate_lines(table(spark, rows, TEXT_SCHEMA)),
        [
            (
                1,
                4,
                1,
                f"{short_line}\n{min_length_line.upper()}\n\u00a0{min_length_line}",
            ),
            (2, 3, 1, f"{short_line} \n"),
            (3, 3, 0, rows[2][1]),
            (4, 3, 0, rows[3][1]),
            (5, 1, 0, FOOTER),
        ],
    )


def test_edge_case_rows(spark):
    long_text = "\n".join(
        FOOTER if n % 3 else f"line {n} of a very long text" for n in range(60_000)
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "\n\n"),
        (None, FOOTER),
        (None, f"x\n{FOOTER}"),
        (None, None),
    ]
    rows += [
        (4, FOOTER),
        (4, FOOTER),
        (4, f"a\nb\n{FOOTER}"),
        (5, long_text),
        (9, FOOTER),
        (9, FOOTER),
    ]

    assert_rows_equal(
        deduplicate_lines(table(spark, rows, TEXT_SCHEMA)), brute_force(rows)
    )


def test_bitmaps_are_run_length_encoded_and_omit_unchanged_documents(spark):
    rows = [
        (1, f"a\nb\n{FOOTER}\n{FOOTER}\nc\n{FOOTER}\nd"),
        (2, FOOTER),
        (3, FOOTER),
        (4, "e"),
    ]

    bitmaps = build_keep_bitmaps(table(spark, rows, TEXT_SCHEMA))

    assert_rows_equal(
        bitmaps.select("key.doc_id", "keep_runs"), [(1, [2, 2, 1, 1]), (2, [0, 1])]
    )


def test_other_columns_and_null_texts_pass_through(spark):
    rows = [(1, f"a\n{FOOTER}"), (2, FOOTER), (3, FOOTER), (4, None)]
    expected = [(1, "a"), (2, ""), (3, FOOTER), (4, None)]

    result = drop_duplicate_lines(table(spark, rows, TEXT_SCHEMA))

    assert_rows_equal(result, [(*row, *CONFLICTING_COLUMN_NAMES) for row in expected])


def test_empty_input(spark):
    assert_rows_equal(deduplicate_lines(table(spark, [], TEXT_SCHEMA)), [])
