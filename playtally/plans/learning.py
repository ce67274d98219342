"""Models trained on the lake. Predictive models are evaluated on a holdout period."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from playtally.models import (
    churn,
    completion,
    forecast,
    recommendations,
    scenes,
    segments,
)
from playtally.sources.dataset import song_plays
from playtally.sources.workspace import materialize, make_output_path

HOLDOUT_START = datetime(2025, 3, 3)


def song_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each song to a scene, a community of songs with shared listeners."""
    return scenes.find_scenes(song_plays(spark, data_dir))


def scene_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten songs per scene, a proxy for genre since plays have no genre field."""
    return scenes.scene_charts(
        song_plays(spark, data_dir), song_communities(spark, data_dir)
    )


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save six audience segments, then assign each listener to one."""
    features = materialize(
        segments.build_listener_features(song_plays(spark, data_dir))
    )
    profiles = segments.fit_segments(features, make_output_path(spark, "segments"))
    return segments.assign_segments(features, profiles)


def song_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Recommend and save ten unplayed songs per listener; print model and baseline hit counts."""
    plays = song_plays(spark, data_dir)
    path = make_output_path(spark, "recommendations")
    recommendations.recommend(plays, cutoff).write.parquet(path)
    recommended = spark.read.parquet(path)
    baseline = recommendations.recommend_by_popularity(plays, cutoff)
    recommendations.count_hits(
        plays, cutoff, hits=recommended, baseline_hits=baseline
    ).show()
    return recommended


def completion_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Fit and save a play completion model, score the holdout set and print evaluation metrics."""
    training, holdout = completion.split_outcomes(song_plays(spark, data_dir), cutoff)
    model = completion.CompletionModel.fit(
        training, make_output_path(spark, "completion")
    )
    predictions = materialize(model.score(holdout))
    model.quality(predictions).show()
    return predictions


def listener_churn_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 2, 24)
) -> DataFrame:
    """Fit and save a churn model, score recent listeners and print evaluation metrics."""
    plays = song_plays(spark, data_dir)
    model = churn.ChurnModel.fit(plays, cutoff, make_output_path(spark, "churn"))
    predictions = materialize(model.score(churn.build_churn_dataset(plays, cutoff)))
    model.quality(predictions).show()
    return predictions


def daily_plays_forecast(
    spark: SparkSession, data_dir: str, first_day: date = HOLDOUT_START.date()
) -> DataFrame:
    """Forecast a week of daily plays per country and print the model and baseline errors."""
    predictions = forecast.forecast_week(song_plays(spark, data_dir), first_day)
    forecast.forecast_errors(predictions).show()
    return predictions
