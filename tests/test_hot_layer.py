"""Tests for the streaming application's leaderboard output and shutdown behaviour."""

import threading

import pytest
from pyspark.errors import StreamingQueryException

from playtally.sources.topics import CATCH_UP_CONFIG, FileTopic, Intake
from playtally.streaming.archive import archive_plays
from playtally.streaming.hot_layer import run_hot_layer
from playtally.streaming.trending import Leaderboard
from tests.support import make_message_df, make_play

CONTINUOUS_INTAKE = Intake(start="earliest", interval="100 milliseconds")


class InterruptingEvent(threading.Event):
    def wait(self, timeout=None):
        raise KeyboardInterrupt


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Provide an application runner and assert on teardown that its archive queries stopped.

    Archive queries are tracked explicitly because they run in a separate Spark session.
    """
    topic = FileTopic(spark, f"{tmp_path}/topics")
    archive_queries = []

    def start_archive(*args):
        archive_queries.append(archive_plays(*args))
        return archive_queries[-1]

    def publish_and_run(plays, consumer_config, **kwargs):
        topic.publish(make_message_df(spark, plays))
        run_hot_layer(
            topic, f"{tmp_path}/lake", f"{tmp_path}/trending", consumer_config, **kwargs
        )

    monkeypatch.setattr("playtally.streaming.hot_layer.archive_plays", start_archive)
    yield publish_and_run
    assert archive_queries and not any(query.isActive for query in archive_queries)


def test_prints_untruncated_top_ten_after_each_trigger(run, capsys):
    title = "A very long title " * 20
    run([make_play(f"S{number:02}") for number in range(12)], CATCH_UP_CONFIG)
    first_output = capsys.readouterr().out
    run([make_play("S99", title=title)] * 2, CATCH_UP_CONFIG)
    second_output = capsys.readouterr().out
    assert "Title S09" in first_output and "Title S10" not in first_output
    assert (
        title in second_output
        and "Title S08" in second_output
        and "Title S09" not in second_output
    )


@pytest.mark.parametrize("blocked", ["lake/date=2025-03-10", "trending/board"])
def test_failure_in_either_sink_stops_job(spark, tmp_path, run, blocked):
    (tmp_path / blocked).parent.mkdir()
    (tmp_path / blocked).write_text("a file where a folder is needed")
    with pytest.raises(StreamingQueryException):
        run([make_play()], CONTINUOUS_INTAKE)
    assert spark.streams.active == []


def test_graceful_shutdown_completes_in_flight_batches(
    spark, tmp_path, run, monkeypatch
):
    stop_event = threading.Event()

    def request_stop_mid_batch(view, df):
        stop_event.set()
        return df

    monkeypatch.setattr(Leaderboard, "summarise", request_stop_mid_batch)
    run([make_play()], CONTINUOUS_INTAKE, stop=stop_event)
    assert spark.streams.active == []
    assert len(list(tmp_path.glob("*/_checkpoint/commits/0"))) == 2


def test_keyboard_interrupt_stops_both_queries(spark, run):
    with pytest.raises(KeyboardInterrupt):
        run([make_play()], CONTINUOUS_INTAKE, stop=InterruptingEvent())
    assert spark.streams.active == []
