"""Summary statistics for the whole lake and for each song."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, try_divide, when

from playtally.functions.measures import (
    completed_plays,
    completion_rate,
    mean_duration,
    row_count,
    sums,
    total_duration,
)
from playtally.operators.charts import ALL_TIME_CHART_SIZE, build_all_time_chart
from playtally.operators.sequences import compute_exact_medians


def compute_lake_totals(plays: DataFrame) -> DataFrame:
    """Return a single row with the total play count and distinct song count."""
    return plays.agg(
        row_count("total_plays"), F.count_distinct("song_id").alias("unique_songs")
    )


def build_all_time_report(
    plays: DataFrame, size: int = ALL_TIME_CHART_SIZE
) -> DataFrame:
    """Return the all-time chart with lake totals on every row. An empty lake yields no rows."""
    totals = compute_lake_totals(plays).select(struct("*")).scalar()
    chart = build_all_time_chart(plays, size)
    return chart.withColumn("totals", totals).select(*chart.columns, "totals.*")


def summary_statistics(plays: DataFrame) -> DataFrame:
    """Return a single row of all-time statistics.

    Each distinct count is a scalar subquery that reads only its own column. In a single
    aggregation, Spark would expand every input row into three.
    """

    def count_distinct(column: str):
        return plays.agg(F.count_distinct(column)).scalar()

    stats = plays.agg(
        row_count("total_plays"),
        completed_plays(),
        completion_rate(),
        total_duration(),
        mean_duration(),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )
    return stats.select(
        "total_plays",
        count_distinct("song_id").alias("unique_songs"),
        count_distinct("user_id").alias("unique_listeners"),
        *stats.columns[1:],
    )


def song_engagement(plays: DataFrame) -> DataFrame:
    """Compute the completion rate, play duration statistics and repeat listeners per song."""
    per_listener = (
        plays.filter("song_id IS NOT NULL")
        .groupBy("song_id", "user_id")
        .agg(
            row_count(),
            completed_plays(),
            total_duration(),
            count("completed").alias("flagged"),
            count("duration_ms").alias("timed"),
            F.min("duration_ms").alias("shortest"),
            F.max("duration_ms").alias("longest"),
        )
    )
    per_song = per_listener.groupBy("song_id").agg(
        *sums("plays"),
        count("user_id").alias("listeners"),
        count(when(col("plays") > 1, col("user_id"))).alias("repeat_listeners"),
        try_divide(F.sum("completed_plays"), F.sum("flagged")).alias("completion_rate"),
        F.min("shortest").alias("min_duration_ms"),
        F.max("longest").alias("max_duration_ms"),
        try_divide(F.sum("total_duration_ms"), F.sum("timed")).alias(
            "mean_duration_ms"
        ),
    )
    medians = compute_exact_medians(
        plays, "song_id", "duration_ms", "median_duration_ms"
    )
    return per_song.join(medians, "song_id", "left")
