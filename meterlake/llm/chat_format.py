r"""Format conversations as training text, with round-trip validation of the chat template.

    segment := "<s>" turn*
    turn    := "[INST]" content "[/INST]"                      user
             | "<<SYS>>" content "<</SYS>>"                    system
             | content "</s>"                                  assistant (included in the loss)
             | "[ROLE]" content "[/ROLE]" content "[/TURN]"    custom role
    content := text without control strings, in which a backslash escapes the next character

Each turn is first rendered verbatim, then parsed and compared with its source. On a mismatch, the
conflicting content is escaped until the turn round-trips. Ordinary text is left unchanged, while
a literal ``</s>`` becomes ``<\/s>``, which tokenizers will not treat as a control token either.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from meterlake.llm.batches import to_record_batches, limit_batch_bytes, iter_rows

BOS_TOKEN = "<s>"
ROLE_DELIMITERS = {
    "user": ("[INST]", "[/INST]"),
    "system": ("<<SYS>>", "<</SYS>>"),
    "assistant": ("", "</s>"),
}
CUSTOM_ROLE_DELIMITERS = ("[ROLE]", "[/ROLE]", "[/TURN]")
CONTROL_STRINGS = (
    BOS_TOKEN,
    *filter(None, chain(*ROLE_DELIMITERS.values())),
    *CUSTOM_ROLE_DELIMITERS,
)

_CONTROL = "|".join(map(re.escape, CONTROL_STRINGS))
_TOKEN = re.compile(rf"\\.|{_CONTROL}", re.DOTALL)
_NEEDS_ESCAPE = re.compile(rf"\\|{_CONTROL}")
_ESCAPE_SEQUENCE = re.compile(r"\\(.)", re.DOTALL)
_ROLE_BY_OPENING_DELIMITER = {
    opening: role for role, (opening, _) in ROLE_DELIMITERS.items() if opening
}

SEGMENT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "part": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "n_escaped": pa.int64(),
        "is_whole": pa.bool_(),
    }
)


class Turn(NamedTuple):
    """A parsed turn, with the code point offsets of its escaped text within the segment."""

    role: str
    text: str
    start: int
    end: int


def format_conversations(
    turns: DataFrame, section_turns: int = 1024, segment_chars: int = 1 << 20
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training text segments.

    Each segment has ``conv_id``, ``section``, ``part``, ``text``, ``loss_spans`` (code point offsets
    of assistant text), ``n_escaped`` (number of escaped turns) and ``is_whole`` (true for a complete
    conversation, the usual case). Very long conversations are partitioned across tasks into sections
    of ``section_turns`` turn numbers. Sections are split into parts at the first turn boundary
    after reaching ``segment_chars``.

    A null text or role is treated as empty, and text is never truncated. Turns are sorted by
    ``turn`` (nulls last), then role and text. Duplicate rows are kept as separate turns. Rows with
    a null ``conv_id`` form one conversation. Other columns are ignored, and empty input produces
    empty output.
    """

    def format_sections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = (
            (
                conv_id,
                section,
                part,
                *_render_segment(part_turns),
                is_only_section and is_last and part == 0,
            )
            for (conv_id, section, is_only_section), rows in groupby(
                iter_rows(batches), itemgetter(0, 1, 2)
            )
            for part, (part_turns, is_last) in enumerate(
                _split_into_parts(rows, segment_chars)
            )
        )
        return to_record_batches(segments, SEGMENT_SCHEMA)

    limit_batch_bytes(turns.sparkSession)
    section_number_sql = f"nvl(turn DIV {section_turns}, {2**63 - 1})"
    keyed_turns = turns.selectExpr(
        f"(CAST(conv_id AS long) AS conv_id, {section_number_sql} AS number) AS section",
        "nvl(role, '') AS role",
        "nvl(text, '') AS text",
        "turn",
    )
    first_section = (
        col("section").withField("number", lit(0).cast("long")).alias("section")
    )
    multi_section = keyed_turns.where("section.number != 0").select(
        first_section, lit(True).alias("divided")
    )
    sorted_turns = (
        keyed_turns.repartition("section")
        .join(multi_section.distinct(), "section", "left")
        .sortWithinPartitions("section", asc_nulls_last("turn"), "role", "text")
        .selectExpr(
            "section.*",
            "section.number = 0 AND divided IS NULL AS alone",
            "role",
            "text",
        )
    )
    return sorted_turns.mapInArrow(format_sections, from_arrow_schema(SEGMENT_SCHEMA))


def render_turn(role: str, text: str) -> tuple[str, str, str]:
    """Render a turn as ``(prefix, content, suffix)``, escaping only when needed."""
    for candidate_role, candidate_text in _iter_escape_candidates(role, text):
        role_start, role_end, turn_end = CUSTOM_ROLE_DELIMITERS
        prefix, suffix = ROLE_DELIMITERS.get(
            role, (role_start + candidate_role + role_end, turn_end)
        )
        if _try_parse_turns(BOS_TOKEN + prefix + candidate_text + suffix) == [
            (role, text)
        ]:
            return prefix, candidate_text, suffix
    raise ValueError("The template cannot express this turn.")


def parse(segment: str) -> Iterator[Turn]:
    """Parse a segment into turns in a single pass. Raise ``ValueError`` if it is malformed."""
    tokens = _split_on_control_strings(segment)

    def consume(expected: str) -> tuple[str, int, int]:
        actual, content = next(tokens, ("the end", None))
        if actual != expected:
            raise ValueError(f"Expected {expected}, but found {actual}.")
        return content

    if consume(BOS_TOKEN)[0]:
        raise ValueError(f"Text stands before {BOS_TOKEN}.")
    for delimiter, content in tokens:
        if delimiter == ROLE_DELIMITERS["assistant"][1]:
            yield Turn("assistant", *content)
        elif delimiter in _ROLE_BY_OPENING_DELIMITER and not content[0]:
            yield Turn(
                _ROLE_BY_OPENING_DELIMITER[delimiter],
                *consume(ROLE_DELIMITERS[_ROLE_BY_OPENING_DELIMITER[delimiter]][1]),
            )
        elif delimiter == CUSTOM_ROLE_DELIMITERS[0] and not content[0]:
            yield Turn(
                consume(CUSTOM_ROLE_DELIMITERS[1])[0],
                *consume(CUSTOM_ROLE_DELIMITERS[2]),
            )
        else:
            raise ValueError(f"Unexpected {delimiter} at {content[2]}.")


def escape(text: str) -> str:
    """Double each backslash and insert one after the first character of each control string."""
    return _NEEDS_ESCAPE.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", text)


def unescape(content: str) -> str:
    """Reverse ``escape``."""
    return _ESCAPE_SEQUENCE.sub(r"\1", content)


def _split_on_control_strings(
    segment: str,
) -> Iterator[tuple[str, tuple[str, int, int]]]:
    """Yield each control string with the preceding content (unescaped) and that content's offsets."""
    start = 0
    for token in _TOKEN.finditer(segment):
        if token[0] in CONTROL_STRINGS:
            yield token[0], (
                unescape(segment[start : token.start()]),
                start,
                token.start(),
            )
            start = token.end()
    if start < len(segment):
        raise ValueError("The last turn does not end.")


def _iter_escape_candidates(role: str, text: str) -> Iterator[tuple[str, str]]:
    yield role, text
    yield role, escape(text)
    yield escape(role), escape(text)


def _try_parse_turns(segment: str) -> list[tuple[str, str]] | None:
    try:
        return [(turn.role, turn.text) for turn in parse(segment)]
    except ValueError:
        return None


def _split_into_parts(
    rows: Iterable[tuple], segment_chars: int
) -> Iterator[tuple[list, bool]]:
    """Yield ``(turns, is_last)`` per part, starting a new part once ``segment_chars`` is reached."""
    buffer, size = [], 0
    for *_, role, text in rows:
        if size >= segment_chars:
            yield buffer, False
            buffer, size = [], 0
        buffer.append((role, text))
        size += len(role) + len(text) + 1
    yield buffer, True


def _render_segment(
    turns: list[tuple[str, str]],
) -> tuple[str, list[tuple[int, int]], int]:
    """Return a segment's text, loss spans and escaped turn count, verifying that it round-trips."""
    chunks = [BOS_TOKEN]
    loss_spans = []
    offset = len(BOS_TOKEN)
    n_escaped = 0
    for role, text in turns:
        prefix, content, suffix = render_turn(role, text)
        if role == "assistant":
            loss_spans.append(
                (offset + len(prefix), offset + len(prefix) + len(content))
            )
        chunks += [prefix, content, suffix]
        offset += len(prefix) + len(content) + len(suffix)
        n_escaped += content != text or escape(role) != role
    segment = "".join(chunks)
    if _try_parse_turns(segment) != turns:
        raise ValueError("A segment does not parse back into its turns.")
    return segment, loss_spans, n_escaped
