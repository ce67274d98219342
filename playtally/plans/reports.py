"""Charts and reports over the whole lake."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playtally.operators import artists, charts, estimates, geography, summary
from playtally.sources.dataset import song_catalog, song_plays
from playtally.sources.table import Table
from playtally.sources.workspace import make_output_path


def summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake's all-time summary statistics as a single row."""
    return summary.summary_statistics(song_plays(spark, data_dir))


def weekly_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten songs per week."""
    return charts.weekly_chart(song_plays(spark, data_dir))


def fair_weekly_chart(
    spark: SparkSession, data_dir: str, daily_limit: int = 3
) -> DataFrame:
    """Return the weekly top ten with plays capped at ``daily_limit`` per listener, song and day."""
    return charts.fair_weekly_chart(song_plays(spark, data_dir), daily_limit)


def monthly_chart(
    spark: SparkSession, data_dir: str, month: date | None = None
) -> DataFrame:
    """Return the top ten songs per month, optionally filtered to ``month``."""
    return charts.monthly_chart(song_plays(spark, data_dir), month)


def weekly_country_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly top ten per country, with each song's global rank."""
    return charts.weekly_country_chart(song_plays(spark, data_dir))


def weekly_chart_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify rank changes in the weekly top ten: rises, falls, new entries and re-entries."""
    return charts.classify_chart_movement(
        charts.get_weekly_top_songs(song_plays(spark, data_dir))
    )


def chart_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each song's history in the weekly top ten."""
    return charts.chart_runs(charts.get_weekly_top_songs(song_plays(spark, data_dir)))


def monthly_artist_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten artists per month by listener count."""
    return artists.monthly_artist_chart(
        song_plays(spark, data_dir), song_catalog(spark, data_dir)
    )


def artist_payout_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's monthly royalty share under per-play and per-listener payouts."""
    return artists.payout_shares(
        song_plays(spark, data_dir), song_catalog(spark, data_dir)
    )


def trailing_song_plays(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 3, 9)
) -> DataFrame:
    """Count plays per song over the trailing week and month to ``as_of``, with weekly growth."""
    return charts.count_trailing_plays(song_plays(spark, data_dir), as_of)


def country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize plays, listeners, completion and listening time by country."""
    return geography.country_summary(song_plays(spark, data_dir))


def country_top_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most played song of all time in each country."""
    return geography.country_top_song(song_plays(spark, data_dir))


def country_device_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and listeners by country and device, with subtotals and a grand total."""
    return geography.country_device_totals(song_plays(spark, data_dir))


def country_favourites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each country's five most overrepresented songs relative to their global play share."""
    return geography.country_favourites(song_plays(spark, data_dir))


def listening_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate listening activity by country, weekday and hour."""
    return geography.listening_heatmap(song_plays(spark, data_dir))


def song_country_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each song's spread across countries over time."""
    return geography.song_country_spread(song_plays(spark, data_dir))


def approx_unique_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct song and listener counts per day and country."""
    return estimates.estimate_unique_counts(song_plays(spark, data_dir))


def approx_listeners_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and monthly distinct listeners per artist from stored daily sketches."""
    daily_sketches = Table(
        spark,
        make_output_path(spark, "audiences"),
        estimates.DAILY_SKETCH_SCHEMA,
        ["date"],
    )
    daily_sketches.append(
        estimates.build_daily_listener_sketches(song_plays(spark, data_dir)), "history"
    )
    return estimates.rollup_listener_sketches(daily_sketches.read())


def approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (songs with at least 0.5% of all plays) without counting every song."""
    return estimates.find_frequent_songs(song_plays(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate play duration quantiles by device and completion status."""
    return estimates.estimate_duration_quantiles(song_plays(spark, data_dir))
