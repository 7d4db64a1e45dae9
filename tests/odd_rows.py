"""Edge-case datasets covering nulls, duplicates, ties, clock skew, cycles and hot keys.

All rows, including the corrupted records, are synthetic test data.
"""

import json
import math
import random
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta
from decimal import Decimal

from tagmill.sources import datasets
from tests.builders import at
from tests.payload_cases import INVALID_PAYLOADS, TS, VALID_PAYLOADS

TAG_CACHE = [
    ("A", '{"tid":1,"aid":10,"is_alarm":true}'),
    ("B", '{"tid":2,"aid":10,"is_alarm"=false}'),
    ("B2", '{"tid":"2","aid":11.0,"is_alarm":"TRUE"}'),
    (" b ", "{tid:3,aid:999}"),
    ("", '{"tid":4,"aid":12}'),
    ("NO_ASSET", '{"tid":5,"aid":1.5,"is_alarm":true}'),
    ("BROKEN", '{"tid":6,"aid":10'),
    ("EMPTY", None),
    ("QUIET", '{"tid":7,"aid":10}'),
]

_TIMESTAMPS = [
    TS,
    "2024-01-30",
    "2024-01-30 08:00:00",
    "2024-02-30T00:00:00Z",
    "now",
    None,
]
_ATTRIBUTES = [
    None,
    [],
    [("lane", "east")],
    [("firmware", "2"), ("lane", "East"), ("lane", "west")],
    [("lane", None), ("lane", "west")],
    [("lane", "")],
    [("Lane", "east"), (None, "east")],
    [("lane", "../a b/%=°")],
    [("lane", "007")],
]


def _generate_bus_messages() -> Iterator[tuple]:
    rng = random.Random(1)
    messages = [
        (at(30, 8, i), None, text)
        for i, text in enumerate([*VALID_PAYLOADS, *INVALID_PAYLOADS])
    ]
    for _ in range(300):
        published_at = at(30, rng.randrange(6 * 48) / 6)
        delay = rng.choice(
            [0, 0, 60, 3600, 3601, -300, -301, 86400, -86400, -86401, 2 * 10**9]
        )
        ts = (published_at - timedelta(seconds=delay)).isoformat()
        readings = [
            {
                "q": rng.choice([192, 192, 191, None]),
                "v": rng.choice([1.25, -7, None]),
                "ts": ts,
            }
            for _ in range(rng.randint(1, 2))
        ]
        payload = json.dumps(
            {rng.choice(["A", "A", "B", "B2", "NEW", "LATE"]): readings}
        )
        messages.append(
            (published_at, rng.choice(["hot", "hot", "hot", "Hot", "", None]), payload)
        )
    messages += [
        (at(30, minutes / 60), "retrier", "{}")
        for minutes in (0, 0, 9, 19, 30, 90, 151)
    ]
    for hour in range(12):
        local_time = at(30, hour + 5.5, -hour).isoformat()
        messages.append(
            (at(30, hour), "shifted", json.dumps({"B": [{"ts": local_time}]}))
        )
    for message_id, (published_at, publisher, payload) in enumerate(messages):
        row = (message_id, published_at, publisher, payload, rng.choice(_ATTRIBUTES))
        yield from [row] * (100 if message_id == 0 else rng.choice([1, 1, 1, 2]))


def _generate_outbox_readings() -> Iterator[tuple]:
    rng = random.Random(2)
    names = ["A", "A", "B", "a", "", None, 'say "\\hi"\n', "軸😀", "[x]"]
    values = [
        0.1,
        -0.0,
        1.0000000005,
        -1.5e-9,
        2e23,
        1e29,
        5e-324,
        math.nan,
        -math.inf,
        None,
    ]
    for reading_id in rng.sample(range(200), 200):
        reading = (rng.choice(names), rng.choice([192, -1, None]), rng.choice(values))
        yield reading_id, rng.choice(
            [0, 0, 0, -1, -2, reading_id]
        ), *reading, rng.choice(_TIMESTAMPS)
    yield 200, 999, None, 192, 1.0, TS


def _generate_tag_cache_changes() -> Iterator[tuple]:
    rng = random.Random(3)
    records = ['{"tid":1,"aid":10,"is_alarm":true}'] * 3 + [
        '{"tid":8,"aid":10}',
        "{",
        None,
    ]
    changes = [
        (at(30, rng.randrange(192) / 4), op, "A", rng.choice(records))
        for op in rng.choices(["put", "put", "put", "delete", "PUT"], k=150)
    ]
    changes += [
        (at(31, 20), "put", "NEW", '{"tid":21,"aid":10}'),
        (at(30, 14), "put", "NEW", '{"tid":20,"aid":10}'),
        (at(30, 14), "put", "NEW", '{"tid":22,"aid":10}'),
        (at(30, 1), "put", "NEW", '{"tid":23}'),
        (at(31, 12), "put", "LATE", '{"tid":24,"aid":10}'),
        (at(30, 9), "delete", "B", None),
        (at(30, 8), "put", "B", '{"tid":25,"aid":10}'),
        (at(30, 9), "delete", "NEVER", None),
    ]
    # Build a long chain in which each tag name shares one tag ID with the next.
    for position, name_suffix in enumerate(rng.sample(range(20), 20)):
        changes += [
            (at(31, n), "put", f"N{name_suffix}", f"{{tid:{100 + position + n}}}")
            for n in (0, 1)
        ]
    for change_id, change in enumerate(changes):
        yield from [(change_id, *change)] * rng.choice([1, 1, 2])


def _generate_fact_history() -> Iterator[tuple]:
    rng = random.Random(4)
    signals = {
        (
            1,
            10,
            "A",
        ): lambda n: f"{rng.gauss(math.sin(n / 20), 0.1) + 50 * (n % 97 == 9):.3f}",
        (2, 10, "B"): lambda n: n // 7 % 3,
        (2, 11, "B2"): lambda n: n,
        (3, 10, "FROZEN"): lambda n: "0.1",
        (
            4,
            10,
            "FINE",
        ): lambda n: f"32484222.{rng.randrange(10) + 900 * (n == 70):09d}",
        (5, 777, "WILD"): lambda n: (
            "1e25" if n == 3 else rng.randrange(5) + 90 * (n == 80)
        ),
        (6, 10, "BLANK"): lambda n: None,
    }
    for (tag_id, asset_id, name), signal in signals.items():
        count = 600 if name == "A" else 96
        for n in range(count):
            if 0.5 < n / count < 0.56:
                continue
            value = signal(n)
            event_time = at(26, n * 72 / count, rng.choice([0, 0, 1]))
            quality = rng.choice([192, 200, None] if n % 40 < 25 else [0, 191])
            tag_fields = (tag_id, asset_id, name in ("A", "B"), name)
            decimal_value = None if value is None else Decimal(value)
            written_at = event_time + timedelta(
                seconds=rng.choice([1, 2.5, 3600, 3601, -5])
            )
            yield from [
                (*tag_fields, decimal_value, quality, event_time, written_at)
            ] * rng.choice([1, 1, 1, 2])
            if n % 30 == 0 and name in ("A", "B"):
                yield *tag_fields, rng.choice(
                    [Decimal(-9), None]
                ), 100, event_time, written_at
    yield from [
        (1, 10, True, "A", Decimal("0.5"), 192, at(30, 8, 250_000), at(29))
    ] * 400
    for skewed_time in (datetime(1969, 12, 31, 23, 50), datetime(2031, 1, 1)):
        yield 1, 10, False, "A", Decimal(1), 0, skewed_time.replace(tzinfo=UTC), at(27)
    yield 7, 31, False, "", Decimal(1), 192, at(28), at(26)


def _generate_error_history() -> Iterator[tuple]:
    names = ["A"] * 20 + [
        "a",
        "a",
        " B",
        "B3",
        "B3",
        "NO_ASSET",
        "QUIT",
        "QUIET😀",
        "FAR AWAY",
        "",
    ]
    for i, name in enumerate(names):
        event_time = at(26, i) if i % 4 else None
        yield name, "Not Found in cache", Decimal(i), 192, event_time, at(27, i)
    yield "B", "Invalid timestamp: now", None, None, None, at(27)
    yield "BB", "not found in cache", None, None, at(26), at(27)


def _generate_asset_register() -> Iterator[tuple]:
    parents = {1: None, 2: 1, 10: 2, 11: 2, 12: 404, 13: 12, 20: 20, 21: 20}
    parents |= {30: 31, 31: 32, 32: 30, 33: 32, 34: 33}
    parents |= {100: 1} | {child_id: child_id - 1 for child_id in range(101, 170)}
    for asset_id, parent_id in parents.items():
        yield asset_id, parent_id, None if asset_id == 11 else f"asset {asset_id}", None


def _shuffle_rows(rows: Iterator[tuple]) -> list[tuple]:
    rows = list(rows)
    return random.Random(0).sample(rows, len(rows))


DATASETS = {
    datasets.BUS_MESSAGES: _shuffle_rows(_generate_bus_messages()),
    datasets.OUTBOX_READINGS: list(_generate_outbox_readings()),
    datasets.TAG_CACHE: TAG_CACHE,
    datasets.TAG_CACHE_CHANGES: _shuffle_rows(_generate_tag_cache_changes()),
    datasets.FACT_HISTORY: _shuffle_rows(_generate_fact_history()),
    datasets.ERROR_HISTORY: list(_generate_error_history()),
    datasets.DEAD_LETTERS: [
        (text, TS, "error")
        for text in [*INVALID_PAYLOADS, *INVALID_PAYLOADS, *VALID_PAYLOADS]
    ],
    datasets.ASSET_REGISTER: list(_generate_asset_register()),
}
