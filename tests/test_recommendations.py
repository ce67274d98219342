"""Tests that recommendations avoid broadcasts and prune artists that cannot reach the top k."""

from playtally.models import recommendations
from playtally.plans import learning
from playtally.sources.workspace import materialize
from tests.support import make_timestamp, make_lake_df, rows_of, stored


def test_listener_and_song_tables_are_not_broadcast(
    spark, awkward_dir, broadcasting_steps
):
    assert not learning.song_recommendations(spark, awkward_dir).isEmpty()
    plays = make_lake_df(
        spark, [stored(), stored("S2", user_id="U2"), stored("S2", make_timestamp(2))]
    )
    baseline = recommendations.recommend_by_popularity(plays, make_timestamp(1))
    assert rows_of(
        materialize(recommendations.count_hits(plays, make_timestamp(1), hits=baseline))
    ) == [(1,)]
    assert not broadcasting_steps


def test_candidates_below_score_threshold_are_pruned(spark, monkeypatch):
    rows = [
        stored(f"hit {i:02}", user_id=f"fan {user_number}")
        for i in range(15)
        for user_number in range(50)
    ]
    rows += [
        stored(f"rarity {i}", user_id=f"U{i}", artist="Obscure") for i in range(30)
    ]
    rows += [
        stored(f"old {i}", make_timestamp(days=-300), user_id="U0", artist="Faded")
        for i in range(2)
    ]
    rows += [stored("old 2", make_timestamp(days=-300), user_id="U1", artist="Faded")]
    original_best_unheard = recommendations._best_unheard
    candidate_ids = []

    def capture_candidates(scored, *args):
        candidate_ids.extend(
            song_id
            for (song_id,) in rows_of(scored.filter("user_id = 'U1'"), "song_id")
        )
        return original_best_unheard(scored, *args)

    monkeypatch.setattr(recommendations, "_best_unheard", capture_candidates)
    recommended = recommendations.recommend(
        make_lake_df(spark, rows), make_timestamp(1)
    ).filter("user_id = 'U1'")
    assert rows_of(recommended, "rank", "song_id") == [
        (i + 1, f"hit {i:02}") for i in range(10)
    ]
    assert candidate_ids and all(song_id.startswith("hit") for song_id in candidate_ids)
