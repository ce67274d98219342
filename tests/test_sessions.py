"""Test that sessionization keeps the number of plays per task bounded as the input grows."""

import pytest
from pyspark.sql.functions import spark_partition_id

from playtally.operators import sessions
from tests.support import make_timestamp, make_lake_df, rows_of, stored


@pytest.mark.parametrize("listeners", [500, 3000])
def test_plays_per_task_stay_bounded_as_input_grows(spark, monkeypatch, listeners):
    monkeypatch.setattr(sessions, "_PLAYS_PER_TASK", 500, raising=False)
    songs = "S1", "S1", None, "S2"
    rows = [
        stored(song, make_timestamp(), user_id=f"U{user}")
        for user in range(listeners)
        for song in songs
    ]
    result = sessions.listening_sessions(make_lake_df(spark, rows))
    assert rows_of(result, "plays", "songs") == [(4, 2)] * listeners
    plays_per_task = (
        result.withColumn("task", spark_partition_id()).groupBy("task").sum("plays")
    )
    assert max(play_count for _, play_count in plays_per_task.collect()) < 750
