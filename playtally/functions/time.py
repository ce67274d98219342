"""Timestamp parsing and bucketing, independent of the session and system time zones."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    timestamp_seconds,
    to_utc_timestamp,
    transform,
    trim,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# Clients send timestamps as yyyy-MM-dd HH:mm:ss. Year 0000 is not a valid calendar year.
DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
CLOCK_PATTERN = r"\d\d:\d\d:\d\d"
_ZONE_PATTERN = r"(Z|[+-]\d\d:\d\d)"


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether all of ``text`` matches ``pattern``; a trailing newline fails the match."""
    return text.rlike(rf"\A{pattern}\z")


def parse_event_time(text: Column, time_zone: str = "UTC") -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as local time in ``time_zone``; null for any other format.

    Times in a DST gap shift forward, and ambiguous times resolve to the earlier instant.
    """
    is_well_formed = matches_fully(text, f"{DATE_PATTERN} {CLOCK_PATTERN}")
    parsed_ts = when(is_well_formed, concat(text, lit("Z")).try_cast("timestamp"))
    return parsed_ts if time_zone == "UTC" else to_utc_timestamp(parsed_ts, time_zone)


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO date or timestamp (optional fraction, offset defaults to UTC); else null."""
    trimmed = trim(text)
    local_datetime_pattern = rf"{DATE_PATTERN}[ T]{CLOCK_PATTERN}(\.\d{{1,6}})?"
    suffix = (
        when(matches_fully(trimmed, local_datetime_pattern), "Z")
        .when(matches_fully(trimmed, local_datetime_pattern + _ZONE_PATTERN), "")
        .when(matches_fully(trimmed, DATE_PATTERN), "T00:00:00Z")
    )
    return concat(trimmed, suffix).try_cast("timestamp")


def to_seconds(duration: timedelta) -> int:
    """Convert a window or bucket duration to seconds, which must be a positive whole number."""
    seconds, remainder = divmod(duration, timedelta(seconds=1))
    if seconds <= 0 or remainder:
        raise ValueError(f"expected a positive number of whole seconds, got {duration}")
    return seconds


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are assumed to be in UTC already."""
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def since_epoch(dt: datetime) -> timedelta:
    """Return the time elapsed from the Unix epoch to ``dt``."""
    return as_utc(dt) - _EPOCH


def timestamp_literal(dt: datetime) -> Column:
    """Return ``dt`` as a timestamp literal."""
    return timestamp_micros(lit(to_micros(since_epoch(dt))))


def utc_midnight(day: date) -> Column:
    """Return the start of ``day`` in UTC as a timestamp literal."""
    return timestamp_literal(datetime(day.year, day.month, day.day))


def add_duration(time: Column | str, duration: timedelta) -> Column:
    """Add ``duration`` to ``time`` as elapsed time, regardless of DST transitions."""
    return timestamp_micros(unix_micros(time) + to_micros(duration))


def time_bucket_index(time: Column | str, bucket_size: timedelta) -> Column:
    """Return the index of the epoch-aligned, half-open bucket containing ``time``."""
    return floor(unix_seconds(time) / to_seconds(bucket_size))


def time_bucket_start(time: Column | str, bucket_size: timedelta) -> Column:
    """Return the start of the epoch-aligned bucket containing ``time``."""
    return timestamp_seconds(
        time_bucket_index(time, bucket_size) * to_seconds(bucket_size)
    )


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of ``time``."""
    return date_from_unix_date(time_bucket_index(time, DAY).cast("int"))


def utc_hour(time: Column | str) -> Column:
    """Return the UTC hour of ``time`` (0 to 23)."""
    return pmod(time_bucket_index(time, HOUR), lit(24)).cast("int")


def utc_week(time: Column | str) -> Column:
    """Return the Monday of the UTC week containing ``time``."""
    return trunc(utc_date(time), "week")


def utc_month(time: Column | str) -> Column:
    """Return the first day of the UTC month containing ``time``."""
    return trunc(utc_date(time), "month")


def explode_date_range(first_day: date, last_day: date) -> Column:
    """Generate one row per date from ``first_day`` to ``last_day``, inclusive."""
    epoch_days = sequence(unix_date(lit(first_day)), unix_date(lit(last_day)), lit(1))
    return explode(transform(epoch_days, date_from_unix_date))
