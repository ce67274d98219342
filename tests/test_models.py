"""Tests for ML models: holdout evaluation, brute-force comparisons and data leakage checks."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from playtally.functions.time import timestamp_literal
from playtally.models import (
    churn,
    completion,
    forecast,
    recommendations,
    scenes,
    segments,
)
from playtally.plans import learning
from playtally.plans.learning import HOLDOUT_START
from playtally.sources.dataset import song_plays
from tests.support import (
    assert_same_rows,
    make_timestamp,
    make_lake_df,
    rows_of,
    stored,
    make_df_from_tuples,
)


def filter_training_plays(plays):
    return plays.filter(col("event_time") < timestamp_literal(HOLDOUT_START))


def split_listening_history(plays):
    """Return each user's songs before HOLDOUT_START and the (user, song) pairs from then on."""
    songs_by_user = defaultdict(set)
    holdout_pairs = set()
    for user_id, song_id, event_time in (
        plays.select("user_id", "song_id", "event_time").dropna().collect()
    ):
        if event_time < HOLDOUT_START:
            songs_by_user[user_id].add(song_id)
        else:
            holdout_pairs.add((user_id, song_id))
    return songs_by_user, holdout_pairs


def recommend_popular_unplayed(songs_by_user):
    listener_counts = Counter(
        song_id for played_songs in songs_by_user.values() for song_id in played_songs
    )
    ranked_songs = sorted(
        listener_counts, key=lambda song_id: (-listener_counts[song_id], song_id)
    )
    return {
        (user_id, song_id)
        for user_id, played_songs in songs_by_user.items()
        for song_id in [
            song_id for song_id in ranked_songs if song_id not in played_songs
        ][:10]
    }


def test_recommendation_hits_are_within_tolerance_of_popularity_baseline(
    spark, sample_dir, capsys
):
    songs_by_user, holdout_pairs = split_listening_history(
        song_plays(spark, sample_dir)
    )
    recommended = set(
        rows_of(learning.song_recommendations(spark, sample_dir), "user_id", "song_id")
    )
    baseline = recommend_popular_unplayed(songs_by_user)
    hits = len(recommended & holdout_pairs)
    baseline_hits = len(baseline & holdout_pairs)
    assert recommended != baseline and hits >= 0.95 * baseline_hits > 0
    assert f"|{hits}|{baseline_hits}|" in capsys.readouterr().out.replace(" ", "")


def test_bucketing_users_does_not_change_recommendations(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(recommendations, "_READERS_PER_LANE", 2)
    plays = song_plays(spark, awkward_dir)
    recommended = recommendations.recommend_by_popularity(plays, HOLDOUT_START)
    expected = recommend_popular_unplayed(split_listening_history(plays)[0])
    assert rows_of(recommended, "user_id", "song_id") == sorted(expected)


def test_churn_predictions_do_not_use_future_data(spark, tmp_path):
    rng, rows = random.Random(8), []
    for user_number in range(700):
        play_probability, last_day = rng.choice([0.05, 0.2, 0.7]), rng.randint(-45, 40)
        active_days = [
            day for day in range(-45, last_day) if rng.random() < play_probability
        ]
        rows += [
            stored(time=make_timestamp(days=day), user_id=f"U{user_number}")
            for day in active_days
        ]
    rows += [
        stored(time=make_timestamp(days=day), user_id="edge")
        for day in (-29, -28, -28, 14)
    ]
    plays = make_lake_df(spark, rows)

    def fit_and_score(input_plays, model_name):
        model = churn.ChurnModel.fit(
            input_plays, make_timestamp(), f"{tmp_path}/{model_name}"
        )
        return model.score(churn.build_churn_dataset(input_plays, make_timestamp()))

    predictions = fit_and_score(plays, "all")
    assert rows_of(
        predictions.filter("user_id = 'edge'"), "active_days", "churned"
    ) == [(1, True)]
    metrics = churn.ChurnModel.quality(predictions).first()
    assert metrics.roc_area > 0.8 and metrics.log_loss < 0.8 * metrics.baseline_log_loss
    past_only_predictions = fit_and_score(
        plays.filter(
            col("event_time") < timestamp_literal(make_timestamp())
        ).repartition(3),
        "past",
    )
    assert rows_of(past_only_predictions, "user_id", "probability") == rows_of(
        predictions, "user_id", "probability"
    )


def test_recommendations_return_top_k_unplayed_songs_without_leakage(
    spark, awkward_dir
):
    plays = song_plays(spark, awkward_dir)
    songs_by_user, _ = split_listening_history(plays)
    training_songs = set().union(*songs_by_user.values())
    rows = rows_of(recommendations.recommend(plays, HOLDOUT_START))
    for user_id, played_songs in songs_by_user.items():
        ranked = [
            (-score, song_id)
            for row_user_id, _, song_id, score in rows
            if row_user_id == user_id
        ]
        recommended = {song_id for _, song_id in ranked}
        assert ranked == sorted(ranked) and recommended <= training_songs - played_songs
        assert (
            len(recommended)
            == len(ranked)
            == min(10, len(training_songs - played_songs))
        )
    assert_same_rows(
        recommendations.recommend(filter_training_plays(plays), HOLDOUT_START), rows
    )


def test_saved_completion_model_beats_base_rate(spark, sample_dir, tmp_path):
    training, holdout = completion.split_outcomes(
        song_plays(spark, sample_dir), HOLDOUT_START
    )
    completion.CompletionModel.fit(training, str(tmp_path))
    model = completion.CompletionModel(spark, str(tmp_path))
    predictions = model.score(holdout)

    rows = rows_of(predictions, "probability", "completed_plays", "plays")
    positive_probs = np.array(
        [prob for prob, completed_count, _ in rows for _ in range(completed_count)]
    )
    negative_probs = np.array(
        [
            prob
            for prob, completed_count, play_count in rows
            for _ in range(play_count - completed_count)
        ]
    )
    roc_auc = (np.sign(positive_probs[:, None] - negative_probs).mean() + 1) / 2
    log_loss = -np.log(np.concatenate([positive_probs, 1 - negative_probs])).mean()
    metrics = model.quality(predictions).first()
    assert (metrics.roc_area, metrics.log_loss) == pytest.approx((roc_auc, log_loss))
    assert roc_auc >= 0.64 and log_loss < metrics.baseline_log_loss


def test_completion_model_scores_null_and_unseen_values(spark, tmp_path):
    training_rows = [
        stored(device=None, completed=False),
        stored(),
        stored(completed=None),
    ] * 200
    model = completion.CompletionModel.fit(
        completion.aggregate_outcomes(make_lake_df(spark, training_rows)), str(tmp_path)
    )
    scoring_rows = [
        stored(),
        stored("S9", user_id="U9", device="watch"),
        stored(device=None),
    ]
    predictions = rows_of(
        model.score(make_lake_df(spark, scoring_rows)), "device", "probability"
    )
    seen_prob, unseen_prob, null_prob = [prob for _, prob in predictions]
    assert (
        0 < null_prob < 0.2
        and unseen_prob == pytest.approx(0.5)
        and 0.8 < seen_prob < 1
    )


def test_forecast_error_is_within_tolerance_of_seasonal_naive_baseline(
    spark, sample_dir
):
    plays = song_plays(spark, sample_dir)
    first_day = HOLDOUT_START.date()
    predictions = forecast.forecast_week(plays, first_day)
    errors = forecast.forecast_errors(predictions).first()
    assert 0 < errors.forecast_error <= 1.1 * errors.baseline_error
    past_only_predictions = forecast.forecast_week(
        filter_training_plays(plays), first_day
    )
    assert_same_rows(
        past_only_predictions.drop("actual_plays"), predictions.drop("actual_plays")
    )


def test_forecast_extrapolates_trend_with_weekly_seasonality(spark):
    weekday_weights = [1, 0, 0, 0, 0, 2, 3]
    event_times = [
        make_timestamp(days=7 * week + day)
        for week in range(-3, 0)
        for day, weight in enumerate(weekday_weights)
        for _ in range(weight * (week + 4))
    ]
    plays = make_lake_df(
        spark,
        [stored(time=event_time) for event_time in event_times]
        + [stored(country="JP"), {}],
    )
    predictions = (
        forecast.forecast_week(plays, make_timestamp().date(), weeks=3)
        .orderBy("date")
        .collect()
    )
    assert [row.forecast_plays for row in predictions] == pytest.approx(
        [4 * weight for weight in weekday_weights]
    )
    assert [row.baseline_plays for row in predictions] == [
        3 * weight for weight in weekday_weights
    ]


def test_segments_are_compact_and_independent_of_partitioning(
    spark, sample_dir, tmp_path
):
    listeners = learning.listener_segments(spark, sample_dir)
    labelled_points = np.array(rows_of(listeners, "segment", *segments.SHARE_COLUMNS))
    labels = labelled_points[:, 0].astype(int)
    points = labelled_points[:, 1:]
    assert set(labels) == set(range(6))
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(6)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.55 * len(points) * points.var(
        axis=0
    ).sum()

    features = listeners.drop("segment").repartition(5)
    profiles = segments.fit_segments(features, f"{tmp_path}/profiles")
    assert_same_rows(segments.assign_segments(features, profiles), listeners)


def test_segmentation_handles_fewer_listeners_than_segments(spark, tmp_path):
    edge_case_play = stored(time=make_timestamp(-361), device="Mobile", completed=None)
    features = segments.build_listener_features(
        make_lake_df(spark, [stored(), edge_case_play, stored(user_id=None), {}])
    )
    profiles = segments.fit_segments(features, f"{tmp_path}/profiles")
    expected_shares = (0.5, 0.0, 0.0, 0.0, 0.5, 0.0, 0.5, 0.0, 0.5)
    assert rows_of(segments.assign_segments(features, profiles)) == [
        ("U1", 0, 2, *expected_shares)
    ]


def test_scene_detection_recovers_genres_despite_hit_song_and_shared_account(spark):
    rng = random.Random(5)
    songs_by_genre = {genre: [f"{genre}{i}" for i in range(12)] for genre in "ABC"}
    user_song_pairs = [
        ("shared", song_id) for songs in songs_by_genre.values() for song_id in songs
    ]
    for genre, songs in songs_by_genre.items():
        for user_number in range(40):
            user_song_pairs += [
                (f"fan of {genre} {user_number}", song_id)
                for song_id in [*rng.sample(songs, 6), "hit"]
            ]
    plays = make_df_from_tuples(
        spark,
        [*user_song_pairs, (None, "A0"), ("U1", None)],
        "user_id string, song_id string",
    )

    scene_assignments = scenes.find_scenes(plays)
    songs_by_scene = defaultdict(list)
    for scene_id, song_id in rows_of(
        scene_assignments.filter("song_id != 'hit'"), "scene_id", "song_id"
    ):
        songs_by_scene[scene_id].append(song_id)
    assert sorted(songs_by_scene.values()) == [
        sorted(songs) for songs in songs_by_genre.values()
    ]
    charts = scenes.scene_charts(plays, scene_assignments, size=2)
    assert charts.count() == 6
    assert ("hit", 1, "hit", 120) in rows_of(charts.drop("share"))
