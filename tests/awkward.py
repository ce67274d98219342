"""A small synthetic dataset covering the edge cases that the tables allow.

Values are drawn from small sets, so ties, duplicates and nulls occur in every combination.
Timestamps fall on window, day and DST boundaries. Malformed messages are corrupted on purpose.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from playtally.schema import (
    CATALOG_SCHEMA,
    LAKE_SCHEMA,
    MESSAGE_SCHEMA,
    PLAY_FIELDS,
    PLAY_SCHEMA,
)
from tests.support import make_message, write_table

LEGACY_SCHEMA = LAKE_SCHEMA.replace("event_time timestamp", "event_time string")
SCHEMAS = {
    "song_plays": LAKE_SCHEMA,
    "legacy_plays": LEGACY_SCHEMA,
    "unsent_plays": PLAY_SCHEMA,
    "play_messages": MESSAGE_SCHEMA,
    "song_catalog": CATALOG_SCHEMA,
}

# The last two sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    'quo"te\\',
    "é",
    "é",
    "line\nbreak",
    "～",
    "\U0001f3b5",
]
EDGE_CASE_DURATIONS = [None, 0, -(2**31), 2**31 - 1]
INVALID_TIMESTAMPS = [
    None,
    "",
    "unknown",
    "2025-02-30 10:00:00",
    "2025-03-10 24:00:00",
    "2025-03-10 10:00:60",
    "2025-3-10 10:00:00",
    " 2025-03-10 10:00:00",
    "2025-03-10 10:00:00\n",
    "2025-03-10 10:00:00.5",
    "2025-03-10 10:00:00Z",
    "2025-03-10T10:00:00",
    "2025-03-10T10:00:00Z",
    "2025-13-10T10:00:00Z",
    "10/03/2025 10:00",
]
LEGACY_TIMESTAMPS = [
    "2024-12-20",
    " 2024-12-20 ",
    "2024-02-30",
    "2024-12-20T23:30:00.123456-05:00",
    "2024-12-20 00:30:00+01:00",
    "2024-12-20T10:00:00.25Z",
    "2024-11-03 01:30:00",
    "now",
    "epoch",
]
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "{}",
    "[]",
    "null",
    "7",
    '"text"',
    "plain text",
    b"\x8f\xfe{",
]
MISTYPED_FIELDS = [
    ("duration_ms", "61000"),
    ("duration_ms", "-0042"),
    ("duration_ms", "+5"),
    ("duration_ms", "2147483648"),
    ("duration_ms", ""),
    ("duration_ms", 2**31),
    ("duration_ms", 1.5),
    ("duration_ms", {"song_id": "S0"}),
    ("completed", "true"),
    ("completed", "false"),
    ("completed", "TRUE"),
    ("completed", 1),
    ("completed", [True]),
    ("user_id", 17),
    ("SONG_ID", "S0"),
    ("context", {"country": "ZZ", "queue": [1, 2]}),
]

LAKE_BASE_TIMES = [
    datetime(1969, 12, 31, 23, 50),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 12, 15),
    datetime(2024, 12, 30),
    datetime(2025, 1, 1),
    datetime(2025, 1, 31, 18),
    datetime(2025, 2, 1),
    datetime(2025, 2, 2, 6),
    datetime(2025, 2, 8),
    datetime(2025, 2, 24),
    datetime(2025, 3, 3),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 10),
    datetime(2035, 12, 13),
]
STREAM_BASE_TIMES = [
    datetime(2025, 3, 10) + timedelta(hours=hours) for hours in (0, 12, 24, 36)
]


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all tables to ``data_dir``. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_table(data_dir, name, tables.get(name, []), schema)
    return str(data_dir)


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    lake_rows = [
        _make_lake_row(rng, _random_time_near(rng, LAKE_BASE_TIMES))
        for _ in range(1500)
    ]
    repeat_play_ids = {"user_id": "U0", "song_id": "S1"}
    repeat_times = [LAKE_BASE_TIMES[4] + timedelta(minutes=30 * i) for i in range(120)]
    lake_rows += [
        _make_lake_row(rng, event_time) | repeat_play_ids for event_time in repeat_times
    ]
    lake_rows += rng.choices(lake_rows, k=80) + [{}] * 20
    unsent = rng.choices(lake_rows, k=60) + [
        _make_play(rng, _random_time_near(rng, LAKE_BASE_TIMES)) for _ in range(60)
    ]
    return write_tables(
        data_dir,
        song_plays=lake_rows,
        unsent_plays=unsent + unsent[-10:],
        legacy_plays=[
            lake_rows[0] | {"event_time": text}
            for text in INVALID_TIMESTAMPS + LEGACY_TIMESTAMPS
        ],
        play_messages=_make_messages(rng, lake_rows),
        song_catalog=[
            {
                "song_id": f"S{i}",
                "title": f"Title {i}",
                "artist": f"Artist {i % 12}",
                "weight": 5,
            }
            for i in [*range(2, 30), 999]
        ],
    )


def _random_time_near(rng: random.Random, base_times: list[datetime]) -> datetime:
    offset = timedelta(
        minutes=5 * rng.randint(-14, 14), seconds=rng.choice([0, 0, 0, 1, -1])
    )
    return rng.choice(base_times) + offset


def _make_play(rng: random.Random, event_time: datetime) -> dict:
    def maybe_corrupt(value, edge_cases=EDGE_CASE_STRINGS, probability=0.08):
        return rng.choice(edge_cases) if rng.random() < probability else value

    song = int(rng.paretovariate(0.5)) % 60
    return {
        "song_id": maybe_corrupt(f"S{song}", probability=0.04),
        "title": maybe_corrupt(
            f"Title {song}", [None, "", f" TITLE {song}", f"title {song + 12} "]
        ),
        "artist": maybe_corrupt(f"Artist {song % 12}"),
        "user_id": maybe_corrupt(f"U{int(rng.paretovariate(0.4)) % 40}"),
        "timestamp": maybe_corrupt(event_time.isoformat(" "), INVALID_TIMESTAMPS),
        "duration_ms": maybe_corrupt(
            rng.choice([30_000, 299_999, 300_000]), EDGE_CASE_DURATIONS
        ),
        "completed": rng.choice([True, True, True, False, None]),
        "device": maybe_corrupt(rng.choice(["mobile", "tablet", "tv"])),
        "country": maybe_corrupt(rng.choice(["US", "US", "DE", "us"])),
    }


def _make_lake_row(rng: random.Random, event_time: datetime) -> dict:
    row = _make_play(rng, event_time) | {
        "event_time": event_time,
        "date": event_time.date(),
        "hour": event_time.hour,
    }
    corruptions = [
        {"event_time": None},
        {"event_time": event_time - timedelta(hours=1)},
        {
            "event_time": event_time
            + timedelta(microseconds=rng.choice([-1, 1, 500_000]))
        },
        {"date": None},
        {"hour": rng.choice([None, -1, 24])},
        {"title": rng.choice(EDGE_CASE_STRINGS), "song_id": None},
    ]
    return row | rng.choice(corruptions) if rng.random() < 0.15 else row


def _make_messages(rng: random.Random, lake_rows: list[dict]) -> list[dict]:
    next_offsets = {
        ("song-plays", 0): 0,
        ("song-plays", 1): 2**32 - 200,
        ("replays", 0): 5,
    }
    past_plays = [
        row for row in lake_rows if not (row.get("timestamp") or "").startswith("2035")
    ]
    messages = []
    for _ in range(1500):
        broker_time = _random_time_near(rng, STREAM_BASE_TIMES)
        delay = timedelta(minutes=rng.choice([0, 0, 0, 0, 0, 1, 10, 20, 70, 1450, -60]))
        payload = _make_play(rng, broker_time - delay)
        if rng.random() < 0.25:
            archived = rng.choice(past_plays)
            payload = rng.choice(
                [
                    rng.choice(MALFORMED_PAYLOADS),
                    json.dumps(payload)[: rng.randint(1, 150)],
                    json.dumps([payload]),
                    json.dumps(payload, indent=1, sort_keys=True, ensure_ascii=False),
                    payload | dict([rng.choice(MISTYPED_FIELDS)]),
                    payload | dict(rng.choices(MISTYPED_FIELDS, k=2)),
                    rng.choice(messages)["msg_value"] if messages else payload,
                    {name: archived.get(name) for name in PLAY_FIELDS},
                ]
            )
        topic, partition = topic_partition = rng.choice(list(next_offsets))
        next_offsets[topic_partition] += rng.choices([1, 2, 2**21], [97, 2, 1])[0]
        broker_time += timedelta(microseconds=rng.choice([0, 0, 0, 1, -1, 1500]))
        message = make_message(
            payload,
            next_offsets[topic_partition],
            broker_time,
            topic=topic,
            msg_partition=partition,
        )
        messages.append(message)
    return messages
