"""Test that song totals shuffle minimal data per micro-batch and do not double-count plays."""

import pytest

from playtally.operators import matching
from playtally.sources.topics import FileTopic
from playtally.sources.workspace import materialize
from playtally.streaming.songs import ServingTotals
from tests.costs import recording_results, get_executed_plan_nodes, total
from tests.support import (
    make_timestamp,
    make_lake_df,
    make_message_df,
    make_play,
    rows_of,
    stored,
)


def test_micro_batch_shuffles_digests_without_reparsing_timestamps(spark, tmp_path):
    totals = ServingTotals(spark, str(tmp_path), make_lake_df(spark, []))
    plays = materialize(
        make_lake_df(spark, [stored()] * 50 + [stored(title="Other")]).coalesce(1)
    )
    summary = totals.summarise(totals.prepare(plays))
    assert sorted(row.hot_plays for row in summary.collect()) == [1, 50]
    plan_nodes = get_executed_plan_nodes(summary)
    assert total(plan_nodes, "Exchange", "shuffleRecordsWritten") == 2
    assert total(plan_nodes, "Exchange.*title", "shuffleRecordsWritten") == 0
    assert not any("RLIKE" in text for _, text, _ in plan_nodes)


@pytest.mark.parametrize("limit, narrowed", [(4, True), (3, False)])
def test_anti_join_collects_times_and_row_count_in_one_scan(
    spark, monkeypatch, limit, narrowed
):
    monkeypatch.setattr(matching, "BROADCAST_ROWS", limit)
    rows = [
        stored("S1", None),
        stored("S2", timestamp=""),
        stored("S3"),
        stored("S4", None),
    ]
    plays = materialize(make_lake_df(spark, rows))
    with recording_results(plays) as plan_nodes:
        new_plays = matching.anti_join_lake(plays, make_lake_df(spark, rows[:3]))
    assert total(plan_nodes, "FileScan") == len(rows)
    assert (
        "xxhash64" in new_plays._jdf.queryExecution().analyzed().toString()
    ) == narrowed
    assert rows_of(new_plays, "song_id") == [("S4",)]


def test_totals_handle_nulls_retries_and_invalid_timestamps(spark, tmp_path):
    lake_rows = [
        stored(),
        stored(),
        stored(None),
        stored("", None),
        stored("S2", user_id=None),
    ]
    lake_rows += [
        stored("S3", event_time=make_timestamp(days=-2)),
        stored("S4", None, timestamp="soon"),
    ]
    archived_plays = [
        make_play(),
        make_play("", None),
        make_play("S2", user_id=None),
        make_play("S3"),
    ]
    archived_plays += [make_play("S4", timestamp="soon")]
    new_plays = [
        make_play(time=make_timestamp(5)),
        make_play(None),
        None,
        make_play("S2", user_id=""),
        make_play("S5", None),
    ]
    topic = FileTopic(spark, f"{tmp_path}/topics")
    topic.publish(make_message_df(spark, (archived_plays + new_plays) * 2))
    totals = ServingTotals(spark, f"{tmp_path}/totals", make_lake_df(spark, lake_rows))
    assert rows_of(totals.catch_up(topic)) == [
        ("", 1, 0, 1, None),
        ("S1", 2, 2, 4, make_timestamp(5)),
        ("S2", 1, 2, 3, make_timestamp()),
        ("S3", 1, 0, 1, make_timestamp(days=-2)),
        ("S4", 1, 0, 1, None),
        ("S5", 0, 2, 2, None),
    ]
