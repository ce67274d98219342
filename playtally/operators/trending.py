"""Trending: completed plays counted in epoch-aligned, half-open event-time windows."""

import math
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, first, lit, try_divide

from playtally.functions.measures import row_count, sums
from playtally.functions.time import (
    to_seconds,
    add_duration,
    since_epoch,
    time_bucket_index,
    time_bucket_start,
)
from playtally.operators.joins import union_by_name
from playtally.operators.ranking import (
    desc_with_tie_breaks,
    top,
    top_n_with_group_total,
)

# Default trending window duration, allowed lateness and leaderboard size.
WINDOW_DURATION = timedelta(minutes=10)
ALLOWED_LATENESS = timedelta(minutes=10)
LEADERBOARD_SIZE = 10

WINDOW_COLUMNS = ("window_start", "window_end")
SONG_COLUMNS = ("song_id", "title", "artist")

_MIN_DATETIME_TO_EPOCH = -since_epoch(datetime.min)


def filter_countable_plays(plays: DataFrame) -> DataFrame:
    """Keep the plays that count toward trending: completed, with a non-null event time."""
    return plays.filter(col("completed") & col("event_time").isNotNull())


def compute_window_counts(
    plays: DataFrame,
    window: timedelta = WINDOW_DURATION,
    keys: Sequence[str] = SONG_COLUMNS,
    measures: Sequence[Column] = (),
    lateness: timedelta | None = None,
) -> DataFrame:
    """Aggregate ``play_count`` and ``measures`` by window and ``keys``, for a batch or a stream.

    ``lateness`` sets the watermark delay: a stream closes a window once it has counted a play that
    far past the window's end. Without it, every window stays open to late plays.
    """
    countable_plays = filter_countable_plays(plays)
    if lateness is None:
        return _count_by_window(countable_plays, window, keys, measures)
    # The watermark starts at the Unix epoch and drops older rows, so shift event times forward.
    time_shift = (_MIN_DATETIME_TO_EPOCH // window + 1) * window
    shifted = countable_plays.withColumn(
        "event_time", add_duration("event_time", time_shift)
    )
    watermarked = shifted.withWatermark(
        "event_time", f"{lateness.total_seconds():.0f} seconds"
    )
    counts = _count_by_window(watermarked, window, keys, measures)
    return counts.withColumns(
        {bound: add_duration(bound, -time_shift) for bound in WINDOW_COLUMNS}
    )


def merge_panes(
    panes: DataFrame, window: timedelta, slide: timedelta, keys: Sequence[str]
) -> DataFrame:
    """Roll up tumbling pane counts into sliding windows that start every ``slide``."""
    sliding_window = F.window(
        "window_start", f"{to_seconds(window)} seconds", f"{to_seconds(slide)} seconds"
    )
    return _with_window_bounds(
        panes.groupBy(sliding_window, *keys).agg(*sums("play_count"))
    )


def compute_sliding_counts(
    plays: DataFrame,
    window: timedelta,
    slide: timedelta,
    keys: Sequence[str] = SONG_COLUMNS,
) -> DataFrame:
    """Count plays in sliding windows, pre-aggregating into panes so that only counts fan out."""
    pane_duration = timedelta(seconds=math.gcd(to_seconds(window), to_seconds(slide)))
    return merge_panes(
        compute_window_counts(plays, pane_duration, keys), window, slide, keys
    )


def leaderboard_order() -> list[Column]:
    """Return the sort order for a leaderboard across all windows."""
    return desc_with_tie_breaks("play_count", "window_start", *SONG_COLUMNS)


def build_leaderboard(counts: DataFrame, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the top ``size`` play counts across all windows."""
    return top(counts, leaderboard_order(), size)


def build_latest_leaderboard(
    counts: DataFrame, size: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top ``size`` play counts in the latest window."""
    top_counts = top(
        counts,
        [desc("window_start"), *desc_with_tie_breaks("play_count", *SONG_COLUMNS)],
        size,
    )
    latest_start = first("window_start").over(Window.orderBy("rank"))
    return (
        top_counts.withColumn("_newest", latest_start)
        .filter("window_start = _newest")
        .drop("_newest")
    )


def build_window_leaderboards(
    counts: DataFrame, size: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return each window's leaderboard. ``window_plays`` totals all songs, even unranked ones."""
    return top_n_with_group_total(
        counts, ["window_start"], "play_count", SONG_COLUMNS, size
    ).select(
        "rank",
        *WINDOW_COLUMNS,
        *SONG_COLUMNS,
        "play_count",
        col("group_total").alias("window_plays"),
    )


def detect_surges(
    counts: DataFrame,
    window: timedelta = WINDOW_DURATION,
    lookback: int = 6,
    min_plays: int = 5,
    factor: int = 3,
) -> DataFrame:
    """Find windows where a song's play count is at least ``factor`` times its trailing mean.

    The mean covers the previous ``lookback`` windows. ``counts`` has one row per window and song,
    so the number of rows per song is bounded by the time range.
    """
    song_window = Window.partitionBy("song_id").orderBy(
        time_bucket_index("window_start", window)
    )
    trailing_sum = coalesce(
        F.sum("play_count").over(song_window.rangeBetween(-lookback, -1)), lit(0)
    )
    play_count = col("play_count")
    previous_plays = col("previous_hour_plays")
    return (
        counts.select(
            *WINDOW_COLUMNS,
            "song_id",
            "play_count",
            trailing_sum.alias("previous_hour_plays"),
        )
        .filter(
            (play_count >= min_plays)
            & (play_count * lookback >= previous_plays * factor)
        )
        .withColumn("surge", try_divide(play_count * lookback, previous_plays))
    )


def is_on_time(
    window: timedelta = WINDOW_DURATION, lateness: timedelta = ALLOWED_LATENESS
) -> Column:
    """Check whether a play reached the broker before its window's end plus ``lateness``."""
    return col("broker_time") < add_duration(
        time_bucket_start("event_time", window), window + lateness
    )


def align_window_counts(**counts: DataFrame) -> DataFrame:
    """Combine window counts into one column per input, filling missing groups with 0."""
    renamed_counts = [
        df.withColumnRenamed("play_count", name) for name, df in counts.items()
    ]
    return (
        union_by_name(*renamed_counts)
        .groupBy(*WINDOW_COLUMNS, *SONG_COLUMNS)
        .agg(*sums(*counts))
        .fillna(0, list(counts))
    )


def reconcile_window_counts(
    streaming_counts: DataFrame, batch_counts: DataFrame
) -> DataFrame:
    """Return the groups whose counts differ, with ``difference`` as batch minus streaming."""
    aligned_counts = align_window_counts(
        hot_count=streaming_counts, cold_count=batch_counts
    )
    difference = col("cold_count") - col("hot_count")
    return aligned_counts.withColumn("difference", difference).filter(
        col("difference") != 0
    )


def _count_by_window(
    plays: DataFrame, window: timedelta, keys: Sequence[str], measures: Sequence[Column]
) -> DataFrame:
    groups = plays.groupBy(
        F.window("event_time", f"{to_seconds(window)} seconds"), *keys
    )
    return _with_window_bounds(groups.agg(row_count("play_count"), *measures))


def _with_window_bounds(counts: DataFrame) -> DataFrame:
    start = col("window.start")
    end = col("window.end")
    return counts.select(
        start.alias("window_start"), end.alias("window_end"), "*"
    ).drop("window")
