"""Strict JSON object parsing, and the type coercions allowed for event fields.

Spark parses an object fastest as a map of strings, but then ``5`` and ``"5"`` are
indistinguishable. Every string is therefore prefixed with a space first. In this *marked* JSON, a
member's text starts with a space if it is a string, and is the value's JSON otherwise; JSON null
becomes SQL null. Variants also preserve types, but are slower to convert and reject duplicate keys.
The parser would round numbers to doubles, so all but short integers are quoted, without the
marker, to preserve their text.

These functions return null on invalid input instead of raising. Most reference their argument
several times, so expensive expressions should be computed in a separate column first.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    array_sort,
    coalesce,
    concat,
    concat_ws,
    create_map,
    from_json,
    get,
    length,
    lit,
    map_concat,
    map_contains_key,
    map_entries,
    map_filter,
    map_from_entries,
    map_keys,
    regexp_extract,
    regexp_replace,
    replace,
    rpad,
    rtrim,
    size,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

OBJECT_TYPE = "map<string, string>"

_STRING_MARKER = " "
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_INTEGER_STRING = r"\A [+-]?\d+\z"
_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
_NUMBER_STRING = rf"\A {_NUMBER}\z"
# From the end of the last match, skip strings, punctuation and short integers to the next number.
_SKIPPABLE_TOKEN = r'"[^"]*"|[^"\d-]+|-?+\d{1,18}+(?![\d.eE])'
_NEXT_NUMBER = rf"\G((?:{_SKIPPABLE_TOKEN})*+)({_NUMBER})(?=\s*+[,\]}}])"


def mark_strings(text: Column) -> Column:
    """Convert to marked JSON. The space also added after closing quotes is harmless whitespace."""
    marked_json = replace(
        _escape_inner_quotes(text), lit('"'), lit(f'"{_STRING_MARKER}')
    )
    return regexp_replace(marked_json, _NEXT_NUMBER, '$1"$2"')


def _unmark_strings(nested_json: Column) -> Column:
    """Reverse ``mark_strings`` for parser output, which has no whitespace between tokens."""
    unquoted_numbers = regexp_replace(
        _escape_inner_quotes(nested_json), f'"({_NUMBER})"', "$1"
    )
    return replace(unquoted_numbers, lit(f'"{_STRING_MARKER}'), lit('"'))


def _escape_inner_quotes(text: Column) -> Column:
    """Rewrite quotes inside strings as Unicode escapes, so every remaining quote is a delimiter."""
    escaped = replace(text, lit(r"\\"), lit(r"\u005c"))
    escaped = replace(escaped, lit(r"\""), lit(r"\u0022"))
    return when(text.rlike(r"\\"), escaped).otherwise(text)


def parse_with_sentinel(marked_json: Column, item_type: str = OBJECT_TYPE) -> Column:
    """Parse marked JSON into an array of its value and a sentinel for ``is_valid_parse`` to check.

    Spark stops after the first value and ignores the rest. So the text is parsed as the first of
    two array elements, with its own hash in the second: any trailing content either makes the
    array malformed or displaces the hash.
    """
    wrapped = concat(
        lit("["),
        marked_json,
        lit(',{"seal":"'),
        _make_sentinel(marked_json),
        lit('"}]'),
    )
    return from_json(wrapped, f"array<{item_type}>", _STRICT_JSON_OPTIONS)


def is_valid_parse(parsed: Column, marked_json: Column) -> Column:
    """Check that ``parse_with_sentinel`` found exactly one valid JSON value of the expected type."""
    return get(parsed, 1).cast("string").contains(_make_sentinel(marked_json))


def _make_sentinel(marked_json: Column) -> Column:
    return xxhash64(marked_json).cast("string")


def deduplicate_keys(members: Column) -> Column:
    """Keep the last value per key. Spark's parser retains duplicates and lookups find the first."""
    indexed = transform(
        map_entries(members), lambda e, i: struct(e["key"], i, e["value"])
    )
    sorted_entries = array_sort(
        indexed.cast("array<struct<key: string, at: int, value: string>>")
    )

    def keep_if_last(entry: Column, next_entry: Column) -> Column:
        is_last = ~entry["key"].eqNullSafe(next_entry["key"])
        return when(is_last, struct(entry["key"], entry["value"]))

    next_entries = F.slice(sorted_entries, 2, size(members))
    last_entries = array_compact(zip_with(sorted_entries, next_entries, keep_if_last))
    has_duplicates = size(array_distinct(map_keys(members))) < size(members)
    return when(has_duplicates, map_from_entries(last_entries)).otherwise(members)


def get_member(members: Column, name: str | Column) -> Column:
    """Return a key's value, or null for both a JSON null and a missing key (see ``has_member``)."""
    return try_element_at(members, _mark_key(name))


def has_member(members: Column, name: str | Column) -> Column:
    """Check whether an object contains a key."""
    return map_contains_key(members, _mark_key(name))


def set_string_member(members: Column, name: str, text: Column) -> Column:
    """Set ``name`` to the string ``text``; return the members unchanged if ``text`` is null."""
    others = map_filter(members, lambda key, _: key != _mark_key(name))
    updated = map_concat(
        others, create_map(_mark_key(name), concat(lit(_STRING_MARKER), text))
    )
    return when(text.isNotNull(), updated).otherwise(members)


def _mark_key(name: str | Column) -> Column:
    return (
        lit(_STRING_MARKER + name)
        if isinstance(name, str)
        else concat(lit(_STRING_MARKER), name)
    )


def is_key_in(key: Column, names: Iterable[str]) -> Column:
    """Check whether a marked key matches one of ``names``."""
    return key.isin([_STRING_MARKER + name for name in names])


def json_type(value: Column) -> Column:
    """Classify as ``string``, ``boolean``, ``null_value``, ``object``, ``array`` or ``number``."""
    return (
        when(value.isNull(), "null_value")
        .when(value.startswith(_STRING_MARKER), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def as_string(value: Column) -> Column:
    """Return the text of a JSON string or key, or null for any other type."""
    return when(value.startswith(_STRING_MARKER), substr(value, lit(2)))


def as_boolean(value: Column) -> Column:
    """Return the value of a JSON boolean, or null for any other type."""
    return when(value.isin("true", "false"), value == "true")


def as_integer(value: Column) -> Column:
    """Convert a whole number, a string of digits or a boolean to a 64-bit integer."""
    cast_value = value.try_cast("bigint")
    parsed_value = get(transform(array(value), _parse_whole_number), 0)
    unquoted = coalesce(cast_value, as_boolean(value).cast("bigint"), parsed_value)
    quoted = when(value.rlike(_INTEGER_STRING), cast_value)
    return when(value.startswith(_STRING_MARKER), quoted).otherwise(unquoted)


def _parse_whole_number(number: Column) -> Column:
    """Parse decimal or scientific notation as a bigint; null if the fractional part is nonzero."""
    mantissa = regexp_extract(number, r"\A[-\d.]*", 0)
    exponent = coalesce(
        regexp_extract(number, "[eE](.*)", 1).try_cast("double"), lit(0)
    )
    decimal_pos = length(substring_index(mantissa, ".", 1)) + exponent
    digits = rtrim(replace(mantissa, lit(".")), lit("0"))
    padded_digits = rpad(digits, decimal_pos.cast("int"), "0")
    integer_text = when((decimal_pos - length(digits)).between(0, 19), padded_digits)
    return (
        when(mantissa.rlike(r"\A[-0.]+\z"), "0")
        .otherwise(integer_text)
        .try_cast("bigint")
    )


def as_float(value: Column) -> Column:
    """Convert a number, a string in JSON number format, or a boolean to a double."""
    is_castable = ~value.startswith(_STRING_MARKER) | value.rlike(_NUMBER_STRING)
    return coalesce(
        as_boolean(value).cast("double"), when(is_castable, value.try_cast("double"))
    )


def as_members(value: Column) -> Column:
    """Parse a nested object into a map of members, which may contain duplicate keys."""
    return from_json(when(value.startswith("{"), value), OBJECT_TYPE)


def unmark_members(members: Column) -> Column:
    """Strip the string markers and return a map from key to JSON text."""

    def unmark_entry(entry: Column) -> Column:
        value = entry["value"]
        string_json = when(value.startswith(_STRING_MARKER), quote(as_string(value)))
        other_json = coalesce(_unmark_strings(value), lit("null"))
        return struct(as_string(entry["key"]), string_json.otherwise(other_json))

    return map_from_entries(transform(map_entries(members), unmark_entry))


def json_text(value: Column) -> Column:
    """Serialize any Spark value to JSON text. Null stays null."""
    return when(value.isNotNull(), _strip_brackets(to_json(array(value))))


def quote(text: Column) -> Column:
    """Serialize a string to JSON. Much faster than ``json_text`` when nothing needs escaping."""
    quoted = concat(lit('"'), text, lit('"'))
    return when(text.rlike(r'["\\\x00-\x1f]'), json_text(text)).otherwise(quoted)


def append_members(json_object: Column, members: Column) -> Column:
    """Append members, given as a map from key to JSON text, to a serialized JSON object."""
    new_members = transform(
        map_entries(members),
        lambda entry: concat(quote(entry["key"]), lit(":"), entry["value"]),
    )
    existing_members = array_remove(array(_strip_brackets(json_object)), "")
    extended = concat(lit("{"), concat_ws(",", existing_members, new_members), lit("}"))
    return when(size(members) > 0, extended).otherwise(json_object)


def _strip_brackets(json: Column) -> Column:
    return regexp_extract(json, r"(?s)\A.(.*).\z", 1)
