"""Streaming trend queries and their batch equivalents."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from playtally.functions.time import HOUR
from playtally.operators import trending
from playtally.operators.codec import decode_plays
from playtally.sources import dataset
from playtally.sources.topics import FileTopic
from playtally.sources.workspace import make_output_path
from playtally.streaming.boards import ArtistCounts, CountryBoards, ViralAlerts
from playtally.streaming.replay import replay_to_view, split_at_times, split_evenly
from playtally.streaming.songs import DecayedPopularity
from playtally.streaming.trending import (
    ClosedWindows,
    RunningCounts,
    SongWindows,
    TrendingNow,
    WindowListeners,
)

log = logging.getLogger(__name__)


def trending_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming counts of completed plays per ten-minute window and song."""
    counts = RunningCounts(spark, make_output_path(spark, "trending"))
    return counts.catch_up(dataset.open_recorded_source(spark, data_dir))


def trending_restart(
    spark: SparkSession, data_dir: str, stop_at: datetime = datetime(2025, 3, 11, 0, 5)
) -> DataFrame:
    """Stop and restart the stream to check recovery; return final counts and those at the stop."""
    output_dir = make_output_path(spark, "trending-restart")
    topic = FileTopic(spark, f"{output_dir}/topics")
    counts_path = f"{output_dir}/trending"
    before_stop, backlog = split_at_times(
        dataset.play_messages(spark, data_dir), stop_at
    )
    topic.deliver(before_stop)
    counts_at_stop = RunningCounts(spark, counts_path).catch_up(topic)
    topic.deliver(backlog)
    final_counts = RunningCounts(spark, counts_path).catch_up(topic)
    return trending.align_window_counts(
        play_count=final_counts, count_at_stop=counts_at_stop
    )


def trending_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten songs in the stream's latest window."""
    leaderboard = TrendingNow(spark, make_output_path(spark, "trending-now"))
    return leaderboard.catch_up(dataset.open_recorded_source(spark, data_dir))


def trending_closed_windows(
    spark: SparkSession, data_dir: str, waves: int = 3
) -> DataFrame:
    """Replay messages in ``waves`` batches and return windows closed by a ten-minute watermark."""
    closed_windows = ClosedWindows(spark, make_output_path(spark, "closed-windows"))
    replay_to_view(
        closed_windows, split_evenly(dataset.play_messages(spark, data_dir), waves)
    )
    log.info(
        "%d counts came after their window had closed", closed_windows.dropped_as_late()
    )
    return closed_windows.read()


def trending_upsert_stream(
    spark: SparkSession, data_dir: str, waves: int = 2
) -> DataFrame:
    """Replay messages in ``waves`` batches, upserting counts per window and song into a table."""
    table = SongWindows(spark, make_output_path(spark, "song-windows"))
    replay_to_view(table, split_evenly(dataset.play_messages(spark, data_dir), waves))
    return table.read()


def viral_songs_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect windows where a song's plays are at least three times its trailing-hour baseline."""
    alerts = ViralAlerts(spark, make_output_path(spark, "viral"))
    return alerts.catch_up(dataset.open_recorded_source(spark, data_dir))


def country_trending_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three songs per country over a one-hour window sliding every ten minutes."""
    leaderboards = CountryBoards(spark, make_output_path(spark, "country-boards"))
    return leaderboards.catch_up(dataset.open_recorded_source(spark, data_dir))


def artist_trending_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming play counts per window and artist, using catalogue artist names."""
    catalog = dataset.song_catalog(spark, data_dir)
    counts = ArtistCounts(spark, make_output_path(spark, "artist-counts"), catalog)
    return counts.catch_up(dataset.open_recorded_source(spark, data_dir))


def decayed_popularity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a streaming popularity score per song, decayed with a six-hour half-life."""
    scores = DecayedPopularity(spark, make_output_path(spark, "popularity"))
    return scores.catch_up(dataset.open_recorded_source(spark, data_dir))


def approx_window_listeners_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct listeners for each streaming window count."""
    listeners = WindowListeners(spark, make_output_path(spark, "window-listeners"))
    return listeners.catch_up(dataset.open_recorded_source(spark, data_dir))


def trending_window_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the top ten songs per window from the topic's retained messages."""
    plays = decode_plays(dataset.play_messages(spark, data_dir))
    return trending.build_window_leaderboards(trending.compute_window_counts(plays))


def trending_replay(
    spark: SparkSession, data_dir: str, window: timedelta = HOUR
) -> DataFrame:
    """Recompute trending counts over the whole lake with the given window duration."""
    return trending.compute_window_counts(dataset.song_plays(spark, data_dir), window)


def trending_replay_sliding(
    spark: SparkSession,
    data_dir: str,
    window: timedelta = timedelta(minutes=30),
    slide: timedelta = trending.WINDOW_DURATION,
) -> DataFrame:
    """Recompute the lake's trending counts in sliding windows so boundaries do not split spikes."""
    return trending.compute_sliding_counts(
        dataset.song_plays(spark, data_dir), window, slide
    )
