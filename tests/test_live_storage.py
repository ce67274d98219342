"""Tests for micro-batch I/O and snapshot isolation in live tables."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import concat, explode, lit, sequence

from playtally.operators.matching import anti_join_lake
from playtally.schema import CATALOG_SCHEMA
from playtally.sources import live_table
from playtally.sources.live_table import VersionedTable
from playtally.sources.storage import Storage
from playtally.sources.table import batch_commit_id
from playtally.sources.topics import FileTopic
from playtally.sources.workspace import materialize
from playtally.streaming import boards, songs, trending
from tests.support import (
    make_timestamp,
    make_lake_df,
    make_message_df,
    make_play,
    rows_of,
    stored,
    make_df_from_tuples,
)

SCHEMA = "plays bigint, hour int"


@pytest.fixture
def topic(spark, tmp_path):
    return FileTopic(spark, f"{tmp_path}/topics")


@pytest.fixture
def path(tmp_path):
    return f"{tmp_path}/view"


def list_files(path, pattern="**/*.parquet"):
    return set(Path(path).glob(pattern))


def corrupt_files(paths):
    """Overwrite files with invalid bytes so that reading them fails."""
    assert paths
    for file in paths:
        file.write_bytes(b"damaged on purpose")


def count_shuffled_rows(df):
    """Return the total shuffle records written by a DataFrame that has already been collected."""

    def sum_shuffle_records(node):
        node_name = node.nodeName()
        if node_name == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node_name.endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node_name == "Exchange"
            else 0
        )
        return node_records + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def test_readers_see_consistent_snapshots_throughout_replace(spark, path, monkeypatch):
    table = VersionedTable(spark, path, SCHEMA, ["hour"])
    old_rows = [(1, 1), (1, 2), (1, 3)]
    new_rows = [(2, 1), (2, 2)]
    table.append(make_df_from_tuples(spark, old_rows, SCHEMA), batch_commit_id(0))
    snapshots = [table.read()]
    original_move = Storage.move

    def move_and_read(storage, source, target):
        original_move(storage, source, target)
        snapshots.append(VersionedTable(spark, path, SCHEMA, ["hour"]).read())

    monkeypatch.setattr(Storage, "move", move_and_read)
    table.replace(
        make_df_from_tuples(spark, new_rows, SCHEMA), batch_commit_id(1), [(3,)]
    )
    assert list(map(rows_of, snapshots)) == [old_rows] * 5 + [new_rows]


def test_old_versions_and_commit_markers_are_cleaned_up(spark, path, monkeypatch):
    monkeypatch.setattr(live_table, "KEPT_VERSIONS", 1)
    table = VersionedTable(spark, path, SCHEMA, ["hour"])
    for batch_id in (0, 1, 2, 9, 10, 1):
        table.replace(
            make_df_from_tuples(spark, [(batch_id, None)], SCHEMA),
            batch_commit_id(batch_id),
        )
    assert rows_of(table.read()) == [(10, None)]
    assert len(list_files(path, "_versions/*/*")) == 2
    assert [marker.name for marker in list_files(path, "_applied/*")] == ["trigger-10"]


@pytest.mark.parametrize("kind", [boards.ViralAlerts, boards.CountryBoards])
def test_new_play_does_not_read_or_rewrite_unaffected_partitions(
    spark, topic, path, kind
):
    topic.publish(
        make_message_df(spark, [make_play(), make_play(time=make_timestamp(-300))] * 5)
    )
    kind(spark, path).follow(topic)
    corrupt_files(unaffected_files := list_files(path, "**/hour=[67]/*/*.parquet"))
    topic.publish(make_message_df(spark, [make_play()]))
    result = kind(spark, path).catch_up(topic)
    assert list_files(path, "**/hour=[67]/*/*.parquet") == unaffected_files
    updated_files = [file for file in result.inputFiles() if "hour=12" in file]
    assert rows_of(spark.read.parquet(*updated_files), "play_count") == [(6,)]


def test_new_play_does_not_rewrite_catalog_files(spark, topic, path):
    catalog = make_df_from_tuples(
        spark, [(f"S{i}", "Title", "Artist", 5) for i in range(100)], CATALOG_SCHEMA
    )
    directory = songs.SongDirectory(spark, path, catalog)
    directory.seed()
    seed_files = set(directory.read().inputFiles())
    topic.publish(make_message_df(spark, [make_play()]))
    (added_file,) = set(directory.catch_up(topic).inputFiles()) ^ seed_files
    assert rows_of(spark.read.parquet(added_file), "song_id", "last_play") == [
        ("S1", make_timestamp())
    ]


def test_serving_totals_do_not_rescan_lake_after_seeding(spark, tmp_path, topic, path):
    make_lake_df(spark, [stored(), stored(time=make_timestamp(days=-9))]).write.parquet(
        f"{tmp_path}/lake"
    )
    totals = songs.ServingTotals(spark, path, spark.read.parquet(f"{tmp_path}/lake"))
    totals.seed()
    corrupt_files(
        list_files(tmp_path, "lake/*.parquet")
        | list_files(path, "_index/date=2025-03-01/*.parquet")
    )
    topic.publish(
        make_message_df(
            spark, [make_play(), make_play(device=None), make_play(time=None)]
        )
    )
    assert rows_of(totals.catch_up(topic), "cold_plays", "hot_plays") == [(2, 2)]


def test_anti_join_shuffle_size_is_independent_of_lake_size(spark):
    plays = materialize(
        make_lake_df(spark, [stored(user_id="U7"), stored(user_id="new")])
    )
    shuffle_counts = []
    for lake_size in (1000, 10_000):
        user_number = explode(sequence(lit(1), lit(lake_size)))
        numbered_plays = make_lake_df(spark, [stored()]).withColumn("n", user_number)
        lake = materialize(numbered_plays.withColumn("user_id", concat(lit("U"), "n")))
        new_plays = anti_join_lake(plays, lake)
        assert [row.user_id for row in new_plays.collect()] == ["new"]
        shuffle_counts.append(count_shuffled_rows(new_plays))
    assert 0 < shuffle_counts[0] == shuffle_counts[1] < 10


def test_watermark_does_not_drop_pre_epoch_play(spark, topic, path):
    window_start = datetime(1969, 12, 31, 23, 50)
    topic.publish(
        make_message_df(spark, [make_play(time=window_start.replace(minute=55))])
    )
    leaderboard = trending.TrendingNow(spark, f"{path}-now").catch_up(topic)
    assert rows_of(leaderboard, "window_start", "play_count") == [(window_start, 1)]
    topic.publish(make_message_df(spark, [make_play()]))
    closed_windows = trending.ClosedWindows(spark, path).catch_up(topic)
    assert rows_of(closed_windows, "window_start", "play_count") == [(window_start, 1)]
