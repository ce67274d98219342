"""Tests for encoding and decoding play messages. All malformed payloads are synthetic."""

import json
import random
from datetime import datetime

from playtally.operators.codec import decode_plays, decode_with_repairs, encode_plays
from playtally.schema import PLAY_FIELDS, PLAY_SCHEMA, PLAY_TYPES
from tests.awkward import INVALID_TIMESTAMPS, EDGE_CASE_STRINGS
from tests.support import (
    BASE_TIME,
    assert_same_rows,
    make_df,
    make_message_df,
    make_play,
)

NULL_PLAY = dict.fromkeys(PLAY_FIELDS)


def decode_values(spark, values, decode=decode_plays):
    """Decode each value and return its outcome and nine play fields, in input order."""
    rows = decode(make_message_df(spark, values)).orderBy("msg_offset").collect()
    return [(row.outcome, {name: row[name] for name in PLAY_FIELDS}) for row in rows]


def test_non_object_payload_decodes_to_all_nulls(spark):
    valid_json = json.dumps(make_play())
    truncated = [valid_json[:-1], valid_json[:40]]
    values = [
        None,
        "",
        " ",
        "null",
        "7",
        "plain",
        b"\x8f\xfe",
        f"[{valid_json}]",
        *truncated,
    ]
    assert decode_values(spark, values) == [("malformed", NULL_PLAY)] * len(values)


def test_type_mismatch_nulls_only_affected_field(spark):
    invalid_fields = [
        ("duration_ms", "60000"),
        ("duration_ms", 2**31),
        ("duration_ms", 0.5),
        ("duration_ms", {"country": "ZZ"}),
        ("completed", "true"),
        ("completed", 1),
        ("completed", [True]),
    ]
    values = [make_play() | {name: value} for name, value in invalid_fields]
    assert decode_values(spark, values) == [
        ("wrong_type", make_play() | {name: None}) for name, _ in invalid_fields
    ]


def test_ignores_json_formatting_and_unknown_fields(spark):
    play = make_play(title="Déjà \U0001f3b5")
    values = [
        json.dumps(play, indent=2, sort_keys=True, ensure_ascii=False),
        play | {"context": {"song_id": "S9"}, "TITLE": "other", "_misfit": "x"},
    ]
    assert decode_values(spark, values) == [("accepted", play)] * 2


def strictly_read(text):
    """Parse the nine play fields using Python's JSON parser as a reference."""
    try:
        parsed = json.loads(text)
    except ValueError:
        return NULL_PLAY
    duration = parsed.get("duration_ms")
    completed = parsed.get("completed")
    string_fields = {
        name: None if parsed.get(name) is None else str(parsed[name])
        for name in PLAY_FIELDS
    }
    return string_fields | {
        "duration_ms": (
            duration if type(duration) is int and -(2**31) <= duration < 2**31 else None
        ),
        "completed": completed if type(completed) is bool else None,
    }


def test_decoding_fuzzed_json_matches_strict_parser(spark):
    rng = random.Random(11)
    string_values = [
        *map(json.dumps, EDGE_CASE_STRINGS),
        '"\\/\\u0041"',
        '"{\\"a\\": 1}"',
        "-17",
        "9" * 30,
    ]
    numbers = ["0", "-2147483648", "2147483647", "2147483648", "1e3", "1000.0", '"NaN"']
    nested = [
        "[]",
        "{}",
        '[{"completed": true}]',
        '{"a": {"title": "inner"}, "duration_ms": 1}',
    ]
    all_values = [
        *string_values,
        *numbers,
        *nested,
        "true",
        "false",
        json.dumps("x" * 9000),
    ]
    payloads = []
    for _ in range(3000):
        names = rng.sample([*PLAY_FIELDS, "Title", "extra", ""], rng.randint(0, 12))
        whitespace = rng.choice(["", " ", "\r\n\t"])
        pools = [
            string_values if PLAY_TYPES.get(name) == "string" else all_values
            for name in names
        ]
        members = [
            f'"{name}"{whitespace}:{whitespace}{rng.choice(pool)}'
            for name, pool in zip(names, pools)
        ]
        payload = whitespace.join(["", "{", f"{whitespace},".join(members), "}", ""])
        payloads.append(
            payload[: rng.randrange(len(payload))] if rng.random() < 0.3 else payload
        )
    assert [fields for _, fields in decode_values(spark, payloads)] == list(
        map(strictly_read, payloads)
    )


def test_first_validation_failure_determines_outcome(spark):
    values = [
        make_play(None, None, completed=1),
        make_play("", None),
        {},
        make_play(time=None),
        make_play(user_id=17, duration_ms=None, completed=None),
    ]
    outcomes = [outcome for outcome, _ in decode_values(spark, values)]
    assert outcomes == [
        "wrong_type",
        "missing_song",
        "missing_song",
        "bad_time",
        "accepted",
    ]


def test_event_time_requires_exact_timestamp_format(spark):
    values = [make_play(), *[make_play(timestamp=text) for text in INVALID_TIMESTAMPS]]
    rows = decode_plays(make_message_df(spark, values)).orderBy("msg_offset").collect()
    assert [row.event_time for row in rows] == [BASE_TIME] + [None] * len(
        INVALID_TIMESTAMPS
    )


def test_parses_calendar_boundary_timestamps(spark):
    times = [
        datetime(1, 1, 2),
        datetime(1582, 10, 10),
        datetime(9999, 12, 30, 23, 59, 59),
    ]
    plays_df = decode_plays(
        make_message_df(spark, [make_play(time=time) for time in times])
    )
    assert [row.event_time for row in plays_df.orderBy("msg_offset").collect()] == times


def test_repairs_only_known_format_errors(spark):
    repairable = make_play(
        duration_ms="60000", completed="true", timestamp="2025-03-10T12:00:00Z"
    )
    unrepairable = [
        make_play(duration_ms=" 5"),
        make_play(duration_ms="2147483648"),
        make_play(completed="TRUE"),
    ]
    results = decode_values(spark, [repairable, *unrepairable], decode_with_repairs)
    assert results[0] == ("accepted", make_play())
    assert [outcome for outcome, _ in results[1:]] == ["wrong_type"] * len(unrepairable)


def test_encode_decode_round_trip(spark):
    texts = [*EDGE_CASE_STRINGS, "\x00\t ", "null", "x" * 70_000]
    edge_cases = [
        make_play(text, title=text, device=text, duration_ms=-(2**31)) for text in texts
    ]
    plays_df = make_df(
        spark, [make_play(), make_play(), NULL_PLAY, *edge_cases], PLAY_SCHEMA
    )
    decoded_df = decode_plays(encode_plays(plays_df))
    assert_same_rows(decoded_df.select(*PLAY_FIELDS), plays_df)
    for row in decoded_df.collect():
        assert row.msg_key == (row.song_id.encode() if row.song_id else None)
