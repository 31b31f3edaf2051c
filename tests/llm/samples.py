"""Small test inputs. All texts and vectors are synthetic."""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TEXT_SCHEMA = "doc_id long, text string"
SYLLABLES = {
    "en": ["the", "ing", "ou", "wh", "ly", "and", "sh"],
    "de": ["sch", "ung", "ß", "keit", "ü", "pf", "ein"],
    "ru": ["ск", "ий", "ов", "на", "ж", "ст", "ы"],
}

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "key",
        "row",
        "hash",
        "line",
        "lines",
        "position",
        "kept",
        "n_lines",
        "keep_runs",
        "copy",
    ),
    *(
        "node",
        "root",
        "first",
        "fingerprint",
        "component_id",
        "count",
        "tile",
        "group",
        "usable",
    ),
    *(
        "offset",
        "range",
        "serial",
        "length",
        "place",
        "bucket",
        "n_tokens",
        "slot",
        "draw",
    ),
    *(
        "found",
        "score",
        "lang_pred",
        "host",
        "path",
        "shape",
        "rule",
        "payload",
        "size",
        "digest",
    ),
    *("section", "codes", "block", "rank", "stored_at", "a.b"),
)


def generate_text(num_words: int, seed: int, lang: str = "en") -> str:
    """Generate synthetic words from random syllables of the given language."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(words)


def table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with an extra column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    extra_columns = {name: lit(name) for name in CONFLICTING_COLUMN_NAMES}
    return spark.createDataFrame(rows, schema).coalesce(3).withColumns(extra_columns)


def brute_force_components(
    num_rows: int, is_linked: Callable[[int, int], bool]
) -> list[set[int]]:
    """Return each row's connected component, computed by checking every pair."""
    components = [{row} for row in range(num_rows)]
    for a, b in combinations(range(num_rows), 2):
        if components[a] is not components[b] and is_linked(a, b):
            components[a] |= components[b]
            for row in components[b]:
                components[row] = components[a]
    return components


def smallest_id(rows: Sequence[tuple], members: set[int]) -> int | None:
    """Return the minimum non-null ID (first field) of the rows indexed by ``members``."""
    return min(
        (rows[row][0] for row in members if rows[row][0] is not None), default=None
    )
