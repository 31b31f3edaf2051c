"""Generate a small test archive in which nearly every row is an edge case.

Values are sampled from short lists, so ties, duplicates and exact boundary values are common. All
data is synthetic, including the email addresses and the deliberately corrupted payloads.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from meterlake import schemas
from meterlake.sources.archive import TABLES
from tests.builders import ABSENT, make_arrow_table, make_message, encode_payload

SNAPSHOT_SCHEMA = {
    "day_text": "string",
    **{k: v for k, v in schemas.GOLD_SCHEMA.items() if k != "day"},
}

# Covers day, week and month boundaries, and the Berlin daylight saving time gap on 30 March.
BASE_TIMESTAMPS = [
    *(datetime(2025, 3, day, 23, 30) for day in (23, 25, 26, 27, 28, 30, 31)),
    datetime(2025, 3, 30, 1, 30),
    datetime(2025, 4, 9, 23, 30),
]
TIME_OFFSETS = [
    timedelta(seconds=s) for s in (0, 0, 1, 60, 300, 1800, 3600, 0.25, 1800.000001)
]
MODELS = ["velmo-mini"] * 4 + ["velmo-2.5", "Velmo-Mini", "velmo-mini ", "", "模型"]
USERS = ["batch"] * 5 + ["", "É", "\U0001f600", "\uff21", *(f"u{n}" for n in range(12))]
TEAMS = ["helpdesk", "helpdesk", "", "équipe"]
TEXTS = [
    "",
    " \u00a0\x1f",
    "plain words",
    "plain words",
    'say "hi"\\\n\u200b\U0001f600 x y',
    "a@b.example+c@d.example user123456@mail.example 12345",
    "٣١٢٣٤٥ 3.14159 000-123-4567 name@host",
]
INVALID_TIMESTAMPS = [
    "",
    "12:30",
    "2025-03-10",
    "2025-02-30T00:00:00",
    "2025-03-25T24:00:00",
]
EDGE_CASE_VALUES = [
    ABSENT,
    None,
    5,
    120.0,
    0.5,
    1e2,
    "+7",
    " 7",
    "1.5e1",
    "x",
    True,
    [],
    {},
    2**64,
]


def write_edge_case_archive(
    archive_dir: Path, seed: int = 7, num_calls: int = 260
) -> str:
    """Write all archive tables as Parquet and return the directory path."""
    rng = Random(seed)
    prompts, responses = _events(rng, num_calls)
    tables = {
        "bronze_prompts": prompts,
        "bronze_responses": responses,
        "broker_messages": _generate_messages(rng, num_calls // 3),
        "call_log": _generate_call_log(rng, num_calls),
        "gold_snapshot": _generate_snapshot(rng, num_calls // 6),
    }
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, TABLES.get(name, SNAPSHOT_SCHEMA)),
            archive_dir / f"{name}.parquet",
        )
    return str(archive_dir)


def _random_timestamp(rng: Random) -> datetime:
    return rng.choice(BASE_TIMESTAMPS) + rng.choice(TIME_OFFSETS)


def _random_caller(rng: Random) -> dict:
    return dict(zip(schemas.CALLER_FIELDS, map(rng.choice, (USERS, TEAMS, MODELS))))


def _random_flags(rng: Random) -> dict:
    return {
        flag: rng.choice([False] * 6 + [True, None]) for flag in schemas.SAFETY_FLAGS
    }


def _random_time_fields(rng: Random, event_time: datetime) -> dict:
    timestamp_strings = [
        *[f"{event_time.isoformat()}+00:00"] * 12,
        *[f"{event_time:%Y-%m-%d %H:%M:%S.%f}789Z"] * 3,
        *[f"{(event_time - timedelta(hours=5, minutes=30)).isoformat()}-05:30"] * 3,
        "1969-12-31T23:59:59.5",
        rng.choice(INVALID_TIMESTAMPS),
    ]
    arrival_time = rng.choice([event_time] * 4 + [rng.choice(BASE_TIMESTAMPS)])
    return {
        "ts": rng.choice(timestamp_strings),
        "arrival_date": arrival_time.date(),
        "arrival_hour": rng.choice([f"{arrival_time:%H}"] * 60 + ["7", "24"]),
    }


def _events(rng: Random, num_calls: int) -> tuple[list[dict], list[dict]]:
    prompts, responses = [], []
    for i in range(num_calls):
        event_time = _random_timestamp(rng)
        caller = _random_caller(rng)
        shared_fields = {
            "prompt_id": rng.choice([f"p{i}"] * 12 + ["reused", "", f"p{i // 2}"]),
            "region": rng.choice([None, "north"]),
        }
        prompt = {
            "event_type": "prompt",
            "prompt": rng.choice(TEXTS),
            "prompt_hash": f"h{rng.randrange(40)}",
            "parent_prompt_id": rng.choice([None, f"p{i + rng.randint(-2, 1)}"]),
        }
        prompt.update(shared_fields, **caller, **_random_time_fields(rng, event_time))
        prompts += [prompt] * rng.choice([1] * 8 + [0, 2])
        for _ in range(rng.choice([1] * 6 + [0, 2])):
            response = {
                "event_type": "final_response.v2",
                "latency_ms": rng.choice([-1, 0, 2**32, 500, rng.randrange(4000)]),
                "tokens_in": rng.choice([0, 500, 1000, rng.randrange(900), -5]),
                "tokens_out": rng.choice([1, 8, 500, rng.randrange(900), 2**29, -1]),
                "total_cost_usd": rng.choice(
                    [None, 0.0, -0.001, 0.001, 0.00123, 0.003, 0.7]
                ),
                "http_status": rng.choice([200] * 9 + [201, 429, 500, 599, 0]),
                "flags": _random_flags(rng),
                **rng.choice([caller] * 9 + [_random_caller(rng)]),
                **_random_time_fields(
                    rng,
                    event_time + rng.choice([1] * 4 + [-1]) * rng.choice(TIME_OFFSETS),
                ),
            }
            responses += [{**response, **shared_fields}] * rng.choice([1] * 9 + [3])
    return prompts, responses


def _generate_messages(rng: Random, num_calls: int) -> list[dict]:
    rows, offset = [], 2**32 - 40
    prompts, responses = _events(rng, num_calls)
    for event in rng.sample(prompts + responses, len(prompts + responses)):
        arrived_at = datetime.combine(
            event["arrival_date"], rng.choice(BASE_TIMESTAMPS).time()
        )
        if rng.random() < 0.3:
            event = {**event, rng.choice(list(event)): rng.choice(EDGE_CASE_VALUES)}
        payload = encode_payload(event)
        duplicate_key_payload = (
            b' {"team": 1, "x": {"k": 1, "k": 2},' + payload[1:] + b"\n"
        )
        malformed_payloads = [
            None,
            b"",
            payload[:40],
            payload + payload,
            b"\xff" + payload,
            b"[" + payload + b"]",
            b"null",
        ]
        offset += rng.choice([1] * 6 + [2, 2**16, 2**17])
        row = make_message(
            event, offset, partition_no=rng.randrange(2), arrived_at=arrived_at
        )
        row["payload"] = rng.choice(
            [payload] * 8 + [duplicate_key_payload, rng.choice(malformed_payloads)]
        )
        row["topic"] = rng.choice([row["topic"]] * 15 + ["llm.responses.v0"])
        rows.append(row)
    return rows


def _generate_call_log(rng: Random, num_calls: int) -> list[dict]:
    rows = []
    for i in range(num_calls):
        started_at = _random_timestamp(rng)
        nullable_fields = {
            **_random_caller(rng),
            "prompt": rng.choice(TEXTS),
            "finished_at": started_at
            + rng.choice([1] * 5 + [-1]) * rng.choice(TIME_OFFSETS),
            "latency_ms": rng.randrange(-1, 50),
            "tokens_out": rng.randrange(-20, 50),
            "price_per_1k": Decimal(rng.choice(["0.00250", "0.00500", "0.02400"])),
            "http_status": rng.choice([200, 200, 201, 500]),
            "flags": _random_flags(rng),
        }
        row = {
            name: None if rng.random() < 0.05 else value
            for name, value in nullable_fields.items()
        }
        row.update(
            prompt_id=f"c{i}", started_at=started_at, model=nullable_fields["model"]
        )
        rows += [row] * rng.choice([1] * 9 + [3])
    return rows


def _generate_snapshot(rng: Random, num_rows: int) -> list[dict]:
    date_strings = [
        "2024-05-01",
        "2024-05-01 00:00:00",
        "2024-05-02",
        "2024-02-30",
        "2024-5-1",
        "2024",
        "",
    ]
    return [
        {
            "day_text": rng.choice(date_strings),
            "model": rng.choice(MODELS),
            "requests": rng.randrange(1, 9),
            "p95_latency_ms": rng.choice([None, 100, 301]),
            "total_cost_usd": rng.random(),
            "error_rate": rng.random(),
        }
        for _ in range(num_rows)
    ]
