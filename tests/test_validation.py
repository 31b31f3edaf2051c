"""Tests for decoding and validation. Corrupt payloads and email addresses are synthetic."""

from __future__ import annotations

import json
import time
from random import Random

from meterlake.operators.validation import check, decode
from meterlake.schemas import TopicNames
from tests.builders import (
    ABSENT,
    make_message,
    messages,
    encode_payload,
    prompt,
    response,
)


def run(spark, step, payloads, **overrides) -> list[dict]:
    rows = [
        make_message(payload, offset, **overrides)
        for offset, payload in enumerate(payloads)
    ]
    return (
        step(messages(spark, rows))
        .drop("members")
        .orderBy("offset_no")
        .toArrow()
        .to_pylist()
    )


def get_validation_errors(spark, payloads, **overrides) -> list[dict]:
    validated_rows = run(spark, check, payloads, **overrides)
    return [
        {error["field"]: error["reason"] for error in row["errors"]}
        for row in validated_rows
    ]


def get_python_parse_status(payload: bytes | None) -> str:
    def reject_constant(constant: str):
        raise ValueError(constant)

    if payload is None:
        return "no_payload"
    try:
        value = json.loads(payload.decode(), parse_constant=reject_constant)
    except UnicodeDecodeError:
        return "bad_utf8"
    except ValueError:
        return "bad_json"
    return "ok" if isinstance(value, dict) else "not_object"


def test_decode_matches_strict_json_parser(spark):
    payloads = [
        *(
            None,
            b"",
            b" ",
            b"{}",
            b" {}\r\n",
            b"{}{}",
            b"{},{}",
            b"{},1",
            b"{}]",
            b"{},1] x",
        ),
        *(
            b"null",
            b"[1]",
            b'"x"',
            b"1",
            b"{'a':1}",
            b'{"a":NaN}',
            b'{"a":01}',
            b'{"a":1,}',
        ),
        *(
            b"\xef\xbb\xbf{}",
            b"\x0c{}",
            b'{"a":"\t"}',
            b"{}/**/",
            b'{"a":1e999}',
            b'{"":{"":0}}',
        ),
        *(b'"\xc0\xaf"', b'"\xed\xa0\x80"', b'"\xf4\x90\x80\x80"', b'"\xe2\x82"'),
        *(rb'{"\ud800":1,"\ud801":2,"?":3}', rb'{"a":"\\ud800\ud83d\ude00"}'),
        b'{"a":' * 900 + b"1" + b"}" * 900,
    ]
    rng = Random(5)
    template = rb'{"a": [1.5e3, true, null], "b": {"c": "\\\u00e9\""}, "a": -0}'
    for _ in range(3000):
        pos = rng.randrange(len(template))
        mutation = rng.choices(b'{}[]",:\\ 0e.-u\xc3', k=2)
        payloads.append(
            template[:pos] + bytes(mutation[: rng.randrange(3)]) + template[pos + 1 :]
        )

    outcomes = [row["outcome"] for row in run(spark, decode, payloads)]

    assert dict(zip(payloads, outcomes)) == {
        payload: get_python_parse_status(payload) for payload in payloads
    }


def test_reports_all_prompt_validation_errors(spark):
    cases = [
        (prompt(prompt=ABSENT, ts="nope", team="", event_type="my_prompt_v2"), {}),
        (prompt(prompt=None), {"prompt": "null_value"}),
        (prompt(prompt=5), {"prompt": "wrong_type"}),
        (prompt(event_type="Prompt"), {"event_type": "pattern"}),
        (
            prompt(user_id=42, team=ABSENT, Team="x"),
            {"user_id": "wrong_type", "team": "missing"},
        ),
        (
            encode_payload(response()),
            {"event_type": "pattern", "prompt_hash": "missing"},
        ),
        (b"[1]", {"$": "not_object"}),
    ]
    payloads, expected = zip(*cases)
    assert get_validation_errors(spark, payloads) == list(expected)


def test_loosely_typed_numbers_are_coerced(spark):
    def get_coerced_values(field: str, literals) -> dict:
        template = encode_payload(response(**{field: "HERE"}))
        payloads = [
            template.replace(b'"HERE"', literal.encode()) for literal in literals
        ]
        rows = run(spark, check, payloads, topic="llm.responses.v0")
        assert all((row[field] is None) == (row["store"] == "rejects") for row in rows)
        return {literal: row[field] for literal, row in zip(literals, rows)}

    integer_cases = {
        **dict.fromkeys(["120", "120.0", "1.2e2", '"120"', '"+0120"'], 120),
        **{
            "true": 1,
            "false": 0,
            "-1": -1,
            str(2**63 - 1): 2**63 - 1,
            str(-(2**63)): -(2**63),
        },
        **dict.fromkeys(
            ["120.5", "1e-1", '"120.0"', '" 120"', '"١٢"', '""', "[1]", "{}", "null"]
        ),
        **dict.fromkeys([str(2**63), f'"{2**63}"', f"{2**63}e0", "-1e19", "1e999"]),
        **{f"{number}.0": number for number in (2**53 + 1, 2**63 - 1, -(2**63))},
        **dict.fromkeys(["12000E-2", "0.0012e+5", "120." + "0" * 1100], 120),
        **dict.fromkeys(["0.0", "-0.0", "0e999999999999", "0e-7"], 0),
        **dict.fromkeys(
            [f"{-(2**63) - 1}.0", "120.00000000000000001", "1e-400", "1" * 1100]
        ),
        **dict.fromkeys(["1e-99999999999999999999", "1e99999999999999999999", "[1.0]"]),
    }
    float_cases = {
        **{
            "0": 0.0,
            "0.00163": 0.00163,
            '"-1.5e-3"': -0.0015,
            "true": 1.0,
            str(2**64): 2.0**64,
        },
        **dict.fromkeys(['"free"', '"NaN"', '"1d"', '" 1"', '"1\\n"', "[]", "null"]),
    }
    assert get_coerced_values("latency_ms", integer_cases) == integer_cases
    assert get_coerced_values("total_cost_usd", float_cases) == float_cases


def test_flags_must_be_an_object(spark):
    payloads = [response(flags=flags) for flags in ({}, [], None, "{}")]
    reasons = [errors.get("flags") for errors in get_validation_errors(spark, payloads)]
    assert reasons == [None, "wrong_type", "null_value", "wrong_type"]


def test_unknown_fields_and_flags_are_preserved(spark):
    flags = {"toxicity": "true", "pii_leak": True, "review": {"score": 3}}
    (row,) = run(
        spark, check, [response(flags=flags, region="né", note=None, hops=[1, "2"])]
    )

    assert row["flags"] == {
        "toxicity": None,
        "prompt_injection": None,
        "pii_leak": True,
    }
    assert dict(row["extra_flags"]) == {"toxicity": '"true"', "review": '{"score":3}'}
    assert dict(row["extra"]) == {"region": '"né"', "note": "null", "hops": '[1,"2"]'}


def test_unknown_numeric_fields_preserve_precision(spark):
    numbers = {"at": "1744000000.123456789", "huge": "1e400", "long": "9" * 1100}
    numbers["nested"] = '{"a":[0.10,-1E-400,"1.5"],"1.5":2}'
    extra_json = "".join(f', "{name}": {text} ' for name, text in numbers.items())

    (row,) = run(
        spark,
        check,
        [encode_payload(prompt(prompt='"x": 1.5,'))[:-1] + extra_json.encode() + b"}"],
    )

    assert dict(row["extra"]) == numbers and row["prompt"] == '"x": 1.5,'


def test_parses_payload_with_large_array(spark):
    (row,) = run(spark, check, [prompt(steps=[1, "a"] * 100_000 + [0.5])])

    assert dict(row["extra"])["steps"].endswith('1,"a",0.5]')


def test_nesting_beyond_parser_limit_is_rejected_as_bad_json(spark):
    assert get_validation_errors(spark, [b'{"a":' * 1100 + b"1" + b"}" * 1100]) == [
        {"$": "bad_json"}
    ]


def test_duplicate_json_keys_use_last_value(spark):
    duplicate_keys = (
        b', "team": "last", "flags": {"toxicity": false, "toxicity": true}}'
    )
    (row,) = run(
        spark,
        check,
        [encode_payload(response(team=5))[:-1] + duplicate_keys],
        topic="other",
    )

    assert (row["store"], row["team"], row["flags"]["toxicity"]) == (
        "responses",
        "last",
        True,
    )


def test_wide_payload_is_validated_within_time_limit(spark):
    wide_payload = (
        encode_payload(prompt(**{f"key{n}": n for n in range(100_000)}))[:-1]
        + b', "key7": "last"}'
    )

    start_time = time.monotonic()
    (row,) = run(spark, check, [wide_payload])

    assert time.monotonic() - start_time < 60
    assert len(row["extra"]) == 100_000 and dict(row["extra"])["key7"] == '"last"'


def test_validation_does_not_raise_on_pathological_payloads(spark):
    valid_prefix = encode_payload(response())[:-1]
    suffixes = [
        rb', "\ud800": 1, "\ud801": {"\udc00": "\ud800"}, "flags": {"\ud800": 1, "\ud801": 2}}',
        b', "deep": ' + b"[" * 5000 + b"]" * 5000 + b"}",
        b', "total_cost_usd": 1e999, "flags": {"huge": -1e999, "": null}}',
        b', "tokens_in": ' + b"9" * 5000 + b"}",
    ]

    rows = run(
        spark,
        check,
        [valid_prefix + suffix for suffix in suffixes],
        topic="llm.responses",
    )

    assert [row["store"] for row in rows] == [
        "responses",
        "rejects",
        "responses",
        "rejects",
    ]


def test_prompts_are_redacted_after_json_unescaping(spark):
    escaped_payload = encode_payload(prompt(prompt="to ann@mail.example")).replace(
        b"@", rb"\u0040"
    )
    rows = run(spark, check, [escaped_payload, prompt(prompt=ABSENT)])

    assert [row["prompt"] for row in rows] == ["to [REDACTED_EMAIL]", ""]
    assert "mail.example" not in repr(rows)


def test_event_kind_depends_only_on_topic(spark):
    def decode_with_custom_topic(df):
        return decode(df, TopicNames(prompts="asks"))

    assert (
        run(spark, decode_with_custom_topic, [response()], topic="asks")[0]["kind"]
        == "prompts"
    )
    assert run(spark, decode_with_custom_topic, [prompt()])[0]["kind"] == "responses"
