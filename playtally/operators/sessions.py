"""Sessionization: group plays whose consecutive start times are at most a given gap apart.

Two plays in the same gap-sized time bucket always share a session. Plays can therefore be
pre-aggregated to one span per listener and bucket before sorting, so a listener's span count is
bounded by the time range, regardless of how many plays the account has.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_distinct, count_if, size

from playtally.functions.measures import (
    completed_plays,
    row_count,
    sums,
    total_duration,
)
from playtally.functions.time import add_duration, time_bucket_index
from playtally.operators.audience import filter_identified_plays
from playtally.operators.skew import HOT_ROWS, split_hot_keys
from playtally.session import compute_task_count

SESSION_GAP = timedelta(minutes=30)

_SESSION_KEYS = ("user_id", "session_number")
_PLAYS_PER_TASK = 500_000


def aggregate_slot_spans(
    plays: DataFrame, keys: Sequence[str], gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Aggregate time bounds and play totals by ``keys`` and time bucket (``slot``)."""
    return _aggregate_spans(
        plays, *keys, time_bucket_index("event_time", gap).alias("slot")
    )


def assign_session_numbers(
    spans: DataFrame,
    keys: Sequence[str],
    gap: timedelta = SESSION_GAP,
    bound_columns: tuple[str, str] = ("session_start", "session_end"),
) -> DataFrame:
    """Assign a ``session_number`` to each span. Spans may overlap."""
    start, end = bound_columns
    key_window = Window.partitionBy(*keys).orderBy(start)
    max_previous_end = F.max(end).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("_breaks", col(start) > add_duration(max_previous_end, gap))
        .withColumn("session_number", count_if("_breaks").over(key_window) + 1)
        .drop("_breaks")
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Merge the spans of each key that are within ``gap`` of each other."""
    sessions = assign_session_numbers(spans, keys, gap).groupBy(*keys, "session_number")
    return sessions.agg(*_session_bounds(), *sums("plays", "completed_plays")).drop(
        "session_number"
    )


def listening_sessions(
    plays: DataFrame, gap: timedelta = SESSION_GAP, hot_rows: int = HOT_ROWS
) -> DataFrame:
    """Return one row per session, numbered from 1 for each listener.

    A regular listener's plays are sorted in one task, which takes a single shuffle. For accounts
    with more than ``hot_rows`` plays, the plays stay distributed and only their time buckets are
    sorted. The task count scales with the number of plays to keep the data per task bounded.
    """
    regular_plays, hot_plays = split_hot_keys(
        filter_identified_plays(plays), "user_id", hot_rows
    )
    num_tasks = compute_task_count(plays.sparkSession, plays.count(), _PLAYS_PER_TASK)
    bounds = "event_time", "event_time"
    sessionized = assign_session_numbers(
        regular_plays.repartition(num_tasks, "user_id"), ["user_id"], gap, bounds
    )
    # A session has at most ``hot_rows`` plays here, so ``collect_set`` fits in memory.
    song_count = size(collect_set("song_id")).cast("bigint").alias("songs")
    sessions = sessionized.groupBy(*_SESSION_KEYS).agg(
        *_session_bounds(*bounds),
        row_count(),
        completed_plays(),
        song_count,
        total_duration(),
    )
    if hot_plays is None:
        return sessions

    slots = assign_session_numbers(
        aggregate_slot_spans(hot_plays, ["user_id"], gap), ["user_id"], gap
    )
    hot_song_spans = aggregate_slot_spans(hot_plays, ["user_id", "song_id"], gap)
    hot_sessionized = hot_song_spans.join(
        slots.select(*_SESSION_KEYS, "slot"), ["user_id", "slot"]
    )
    return sessions.unionByName(_aggregate_sessions(hot_sessionized))


def _aggregate_spans(plays: DataFrame, *keys: Column | str) -> DataFrame:
    return plays.groupBy(*keys).agg(
        *_session_bounds("event_time", "event_time"),
        row_count(),
        completed_plays(),
        total_duration(),
    )


def _aggregate_sessions(song_spans: DataFrame) -> DataFrame:
    return song_spans.groupBy(*_SESSION_KEYS).agg(
        *_session_bounds(),
        *sums("plays", "completed_plays"),
        count_distinct("song_id").alias("songs"),
        *sums("total_duration_ms"),
    )


def _session_bounds(
    start: str = "session_start", end: str = "session_end"
) -> list[Column]:
    return [F.min(start).alias("session_start"), F.max(end).alias("session_end")]
