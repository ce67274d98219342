"""Test that scene detection avoids broadcasts and is independent of how links are partitioned."""

import random

from playtally.models import scenes
from playtally.sources.workspace import materialize
from tests.support import assert_same_rows, make_df_from_tuples


def test_scene_detection_avoids_broadcasts_and_is_independent_of_partitioning(
    spark, monkeypatch, broadcasting_steps
):
    rng = random.Random(2)
    user_songs = [
        (f"U{user}", song)
        for user in range(40)
        for song in ["hit", *[f"S{user % 2}-{n}" for n in rng.sample(range(6), 4)]]
    ]
    plays = make_df_from_tuples(spark, user_songs, "user_id string, song_id string")
    baseline = materialize(scenes.find_scenes(plays))
    assert baseline.count() == 13 and not broadcasting_steps
    monkeypatch.setattr(scenes, "_LINKS_PER_LANE", 2)
    assert_same_rows(scenes.find_scenes(plays), baseline)
