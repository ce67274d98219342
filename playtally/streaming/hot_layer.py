"""Streaming application that feeds the live leaderboard and the lake from one message stream."""

import threading
from datetime import timedelta

from playtally.operators.trending import WINDOW_DURATION
from playtally.sources.topics import LIVE_CONFIG, Intake, Source
from playtally.streaming.archive import archive_plays, get_checkpoint_path
from playtally.streaming.control import supervise_queries
from playtally.streaming.trending import Leaderboard


def run_hot_layer(
    source: Source,
    lake: str,
    trending: str,
    consumer_config: Intake = LIVE_CONFIG,
    window: timedelta = WINDOW_DURATION,
    stop: threading.Event | None = None,
) -> Leaderboard:
    """Archive every message to ``lake`` and maintain counts and a top ten under ``trending``.

    The two sinks run as separate queries with their own checkpoints, so neither slows the other.
    Blocks until ``stop`` is set, the process is interrupted, either query fails or, if
    ``consumer_config`` has no trigger interval, the source is exhausted.
    """
    messages = source.subscribe(consumer_config, get_checkpoint_path(lake))
    leaderboard = Leaderboard(messages.sparkSession, trending, window)
    supervise_queries(
        lambda: archive_plays(messages, lake, consumer_config),
        lambda: leaderboard.start(messages, consumer_config),
        stop=stop,
    )
    return leaderboard
