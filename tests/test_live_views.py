"""Tests for live views under out-of-order delivery, restarts and replayed micro-batches."""

from datetime import datetime

import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from playtally.plans.sql import load_sql
from playtally.sources import dataset
from playtally.sources.topics import CATCH_UP_CONFIG, FileTopic
from playtally.streaming import boards, songs, trending
from playtally.streaming.ingest import DistinctPlays, ValidatedIngest
from playtally.streaming.ledger import MergeOnReadTable
from playtally.streaming.replay import replay_to_view, split_evenly
from playtally.streaming.sessions import LiveSessions
from tests.support import (
    assert_same_rows,
    make_timestamp,
    remove_last_log_entry,
    make_message_df,
    make_play,
    rows_of,
    run_sql,
)

# (view class, optional static table loader, reference SQL query the view must match)
VIEWS = [
    (trending.RunningCounts, None, "trending_stream"),
    (trending.Leaderboard, None, "trending_stream"),
    (trending.SongWindows, None, "trending_upsert_stream"),
    (trending.TrendingNow, None, "trending_now"),
    (boards.ViralAlerts, None, "viral_songs_stream"),
    (boards.CountryBoards, None, "country_trending_stream"),
    (boards.ArtistCounts, dataset.song_catalog, "artist_trending_stream"),
    (songs.DecayedPopularity, None, "decayed_popularity_stream"),
    (songs.SongDirectory, dataset.song_catalog, "catalog_upsert_stream"),
    (songs.ServingTotals, dataset.song_plays, "serving_song_totals"),
    (LiveSessions, None, "sessions_stream"),
    (DistinctPlays, None, "dedup_stream"),
]


@pytest.fixture
def topic(spark, tmp_path):
    return FileTopic(spark, f"{tmp_path}/topics")


@pytest.fixture
def path(tmp_path):
    return f"{tmp_path}/view"


def deliver_out_of_order_with_replay(view_factory, topic, messages):
    """Deliver messages in three out-of-order batches, restarting the view for each.

    The second batch is replayed and also triggers compaction of any merge-on-read table.
    """
    for batch_index in range(3):
        view = view_factory()
        for attribute in vars(view).values():
            if isinstance(attribute, MergeOnReadTable):
                attribute.fold_every = 2
        topic.deliver(
            messages.filter(pmod(xxhash64("msg_offset"), lit(3)) == batch_index)
        )
        view.follow(topic)
        if batch_index == 1:
            remove_last_log_entry(view.checkpoint, "commits")
    return view


def test_validated_ingest_writes_each_message_exactly_once(
    spark, awkward_dir, topic, path
):
    messages = dataset.play_messages(spark, awkward_dir)
    view = deliver_out_of_order_with_replay(
        lambda: ValidatedIngest(spark, path, f"{path}-rejects"), topic, messages
    )
    expected = run_sql(awkward_dir, load_sql("validated_ingest_stream"))
    assert_same_rows(view.read(), expected.fetchall())
    assert (
        view.quarantine.read().select(*messages.columns).exceptAll(messages).isEmpty()
    )


def test_validated_ingest_rejects_output_owned_by_another_checkpoint(
    spark, topic, path
):
    topic.publish(make_message_df(spark, [None]))
    ValidatedIngest(spark, path, f"{path}-rejects").follow(topic)
    with pytest.raises(ValueError, match="another checkpoint"):
        ValidatedIngest(spark, f"{path}-new", f"{path}-rejects").follow(topic)


def test_running_counts_are_published_in_descending_order(spark, topic, path):
    topic.publish(make_message_df(spark, [make_play(song_id) for song_id in "ABBBCC"]))
    files = sorted(trending.RunningCounts(spark, path).catch_up(topic).inputFiles())
    song_ids = [
        row.song_id for file in files for row in spark.read.parquet(file).collect()
    ]
    assert song_ids == ["B", "C", "A"]


def test_late_plays_retract_viral_alert(spark, topic, path):
    alerts = boards.ViralAlerts(spark, path)
    topic.publish(make_message_df(spark, [make_play(time=make_timestamp(720))] * 5))
    assert rows_of(alerts.catch_up(topic), "window_start", "surge") == [
        (make_timestamp(720), None)
    ]
    topic.publish(
        make_message_df(
            spark, [make_play(time=make_timestamp(660 + 5 * i)) for i in range(11)]
        )
    )
    assert alerts.catch_up(topic).collect() == []


def test_view_handles_min_and_max_timestamps(spark, topic, path):
    alerts = boards.ViralAlerts(spark, path)
    for _ in range(2):
        topic.publish(
            make_message_df(
                spark, [make_play(time=datetime.min), make_play(time=datetime.max)] * 5
            )
        )
        alerts.follow(topic)
    assert rows_of(alerts.read(), "play_count") == [(10,), (10,)]


def test_late_play_merges_sessions_across_midnight(spark, topic, path):
    sessions = LiveSessions(spark, path)
    topic.publish(
        make_message_df(
            spark,
            [make_play(time=make_timestamp(700)), make_play(time=make_timestamp(760))],
        )
    )
    assert sessions.catch_up(topic).count() == 2
    topic.publish(make_message_df(spark, [make_play(time=make_timestamp(730))]))
    assert rows_of(sessions.catch_up(topic)) == [
        ("U1", make_timestamp(700), make_timestamp(760), 3, 3)
    ]


def test_closed_window_is_emitted_once_and_evicted_from_state(spark, topic, path):
    def run_batch(*minutes):
        view = trending.ClosedWindows(spark, path)
        topic.publish(
            make_message_df(
                spark, [make_play(time=make_timestamp(minute)) for minute in minutes]
            )
        )
        query = view.start(topic.subscribe(CATCH_UP_CONFIG, view.checkpoint))
        query.awaitTermination()
        open_window_count = query.lastProgress.stateOperators[0].numRowsTotal
        emitted_rows = rows_of(view.read(), "window_start", "play_count")
        return emitted_rows, open_window_count, view.dropped_as_late()

    assert run_batch(1, 19) == ([], 2, 0)
    assert run_batch(2, 20) == ([(make_timestamp(0), 2)], 2, 0)
    assert run_batch(3, 11, 300) == (
        [(make_timestamp(0), 2), (make_timestamp(10), 2), (make_timestamp(20), 1)],
        1,
        1,
    )


def test_listeners_are_deduplicated_across_batches(spark, path):
    popular_song_plays = [make_play(user_id=f"U{i}") for i in range(3000)]
    edge_case_plays = [make_play("S2", user_id=None), make_play("S3", user_id="")]
    view = trending.WindowListeners(spark, path)
    replay_to_view(
        view,
        [
            make_message_df(spark, popular_song_plays[:2000]),
            make_message_df(spark, popular_song_plays + edge_case_plays),
        ],
    )
    popular_song_row, null_user_row, empty_user_row = rows_of(
        view.read(), "song_id", "play_count", "approx_listeners"
    )
    assert popular_song_row == ("S1", 5000, pytest.approx(3000, rel=0.05))
    assert (null_user_row, empty_user_row) == (("S2", 1, 0), ("S3", 1, 1))


@pytest.mark.parametrize(
    "count, sizes", [(0, [0]), (1, [1]), (2, [1, 1]), (9, [3, 3, 3])]
)
def test_messages_with_same_timestamp_are_split_into_batches(spark, count, sizes):
    batches = split_evenly(make_message_df(spark, [make_play()] * count), 3)
    assert [batch.count() for batch in batches] == sizes
