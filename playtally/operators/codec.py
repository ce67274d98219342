"""Serialize and deserialize play messages. All functions support batch and streaming input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    from_json,
    lit,
    nullif,
    regexp_replace,
    struct,
    to_json,
    transform,
    when,
)

from playtally.functions.time import (
    CLOCK_PATTERN,
    DATE_PATTERN,
    matches_fully,
    parse_event_time,
)
from playtally.schema import PLAY_FIELDS, PLAY_SCHEMA

ACCEPTED = "accepted"

# The JSON parser stores the raw text in this column when any part of it does not match the schema.
_CORRUPT_RECORD_COLUMN = "_misfit"
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def encode_plays(plays: DataFrame) -> DataFrame:
    """Encode each play's nine fields as a JSON message keyed by song. Key and value are UTF-8 bytes."""
    value = to_json(struct(*PLAY_FIELDS), {"ignoreNullFields": "false"})
    return plays.select(
        nullif(col("song_id"), lit("")).cast("binary").alias("msg_key"),
        value.cast("binary").alias("msg_value"),
    )


def decode_plays(messages: DataFrame) -> DataFrame:
    """Add the nine play fields, ``event_time`` and ``outcome`` to each message.

    Invalid payloads never fail the job. A missing or mistyped field is null without affecting the
    others; all nine are null if the payload is not a JSON object. ``outcome`` is the first match
    among 'malformed', 'wrong_type', 'missing_song', 'bad_time' and 'accepted'.
    """
    # Predicate pushdown inlines a projection into each filter, which would parse once per condition.
    # Spark cannot push filters through a generator, so the parse is wrapped in one.
    parsed = array(_parse_json(col("msg_value").cast("string"), PLAY_SCHEMA))
    with_play = messages.select(
        "*", explode(transform(parsed, _null_unless_json_object)).alias("_play")
    )
    play = col("_play")
    parse_error = when(play.isNull(), "malformed").when(
        play[_CORRUPT_RECORD_COLUMN].isNotNull(), "wrong_type"
    )
    plays = with_play.withColumns({name: play[name] for name in PLAY_FIELDS})
    return _with_validation_outcome(plays, parse_error).drop("_play")


def decode_with_repairs(messages: DataFrame) -> DataFrame:
    """Decode like ``decode_plays``, but repair exactly three known producer formatting errors.

    These are a quoted integer in ``duration_ms``, a quoted 'true' or 'false' in ``completed``, and
    an ISO 8601 ``timestamp`` with a T separator and an optional Z suffix.
    """
    raw_fields = col("_sent")
    raw_duration = raw_fields["duration_ms"]
    raw_completed = raw_fields["completed"]
    parsed_as_strings = _parse_json(
        col("msg_value").cast("string"), "duration_ms string, completed string"
    )
    coerced_duration = when(
        matches_fully(raw_duration, r"-?\d+"), raw_duration.try_cast("int")
    )
    coerced_completed = when(
        raw_completed.isin("true", "false"), raw_completed == "true"
    )
    iso_pattern = rf"\A({DATE_PATTERN})T({CLOCK_PATTERN})Z?\z"
    repairs = {
        "duration_ms": coalesce("duration_ms", coerced_duration),
        "completed": coalesce("completed", coerced_completed),
        "timestamp": regexp_replace("timestamp", iso_pattern, "$1 $2"),
    }
    repaired = (
        decode_plays(messages)
        .withColumn("_sent", parsed_as_strings)
        .withColumns(repairs)
    )

    has_type_error = (raw_duration.isNotNull() & col("duration_ms").isNull()) | (
        raw_completed.isNotNull() & col("completed").isNull()
    )
    parse_error = when(col("outcome") == "malformed", "malformed").when(
        has_type_error, "wrong_type"
    )
    return _with_validation_outcome(repaired, parse_error).drop("_sent")


def is_accepted() -> Column:
    """Return whether a decoded message passed validation."""
    return col("outcome") == ACCEPTED


def drop_accepted_payloads(decoded: DataFrame) -> DataFrame:
    """Keep ``msg_value`` only for rejected messages, making the result much cheaper to cache."""
    return decoded.withColumn("msg_value", when(~is_accepted(), col("msg_value")))


def _parse_json(text: Column, schema: str = "") -> Column:
    return from_json(
        text,
        ", ".join(filter(None, [schema, f"{_CORRUPT_RECORD_COLUMN} string"])),
        _STRICT_JSON_OPTIONS,
    )


def _null_unless_json_object(play: Column) -> Column:
    """Return null unless the payload was a complete JSON object. Only corrupt records are reparsed."""
    return when(
        _parse_json(play[_CORRUPT_RECORD_COLUMN])[_CORRUPT_RECORD_COLUMN].isNull(), play
    )


def _with_validation_outcome(plays: DataFrame, parse_error: Column) -> DataFrame:
    field_outcome = (
        when(nullif(col("song_id"), lit("")).isNull(), "missing_song")
        .when(col("event_time").isNull(), "bad_time")
        .otherwise(ACCEPTED)
    )
    with_event_time = plays.withColumn("event_time", parse_event_time(col("timestamp")))
    return with_event_time.withColumn("outcome", coalesce(parse_error, field_outcome))
