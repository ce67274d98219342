"""Listener activity, retention and session queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playtally.operators import audience, sessions, sharing
from playtally.sources.dataset import open_recorded_source, song_plays
from playtally.sources.workspace import make_output_path
from playtally.streaming.sessions import LiveSessions


def active_listeners(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 12, 30),
    last: date = date(2025, 3, 9),
) -> DataFrame:
    """Count new and daily, weekly and monthly active listeners from ``first`` through ``last``."""
    return audience.active_listeners(song_plays(spark, data_dir), first, last)


def listener_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention rates for each weekly cohort of new listeners."""
    return audience.listener_retention(song_plays(spark, data_dir))


def listener_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down weekly audience growth into new, retained, reactivated and churned listeners."""
    return audience.listener_growth(song_plays(spark, data_dir))


def listener_recap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly recap of what each listener played most."""
    return audience.listener_recap(song_plays(spark, data_dir))


def listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each listener's plays, splitting on inactivity gaps of over 30 minutes."""
    return sessions.listening_sessions(song_plays(spark, data_dir))


def sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the message stream. A late-arriving play can merge two sessions."""
    live_sessions = LiveSessions(spark, make_output_path(spark, "sessions"))
    return live_sessions.catch_up(open_recorded_source(spark, data_dir))


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent plays per day."""
    return audience.peak_concurrency(song_plays(spark, data_dir))


def repeat_play_abuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect listeners who repeat a song often enough in one day to distort its play counts."""
    return audience.repeat_play_abuse(song_plays(spark, data_dir))


def shared_account_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accounts with concurrent plays across devices or countries, and the overlap time."""
    return sharing.detect_shared_accounts(song_plays(spark, data_dir))
