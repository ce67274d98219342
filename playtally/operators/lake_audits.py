"""Data quality audits of the lake: invalid values, missing hours and catalog mismatches."""

from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    median,
    shiftright,
    sqrt,
    timestamp_seconds,
    unix_date,
    weekday,
    when,
)

from playtally.functions.measures import row_count, sum_where, sums
from playtally.functions.time import HOUR, as_utc, to_seconds, since_epoch
from playtally.operators.sequences import neighbours
from playtally.schema import (
    COUNTRIES,
    DEVICES,
    MAX_PLAY_DURATION_MS,
    PLAY_FIELDS,
    MIN_PLAY_DURATION_MS,
)

# Converts median absolute deviation (MAD) to standard deviation for a normal distribution.
_MAD_SCALE_FACTOR = 1.4826


def compute_daily_quality(plays: DataFrame) -> DataFrame:
    """Count blank rows, missing ids, invalid values and duplicates per partition date."""

    def is_null_or_empty(name: str) -> Column:
        return col(name).isNull() | (col(name) == "")

    violations = {
        "blank_rows": reduce(and_, [col(name).isNull() for name in PLAY_FIELDS]),
        "missing_song": is_null_or_empty("song_id"),
        "missing_user": is_null_or_empty("user_id"),
        "odd_duration": ~col("duration_ms").between(
            MIN_PLAY_DURATION_MS, MAX_PLAY_DURATION_MS
        ),
        "odd_device": ~col("device").isin(*DEVICES),
        "odd_country": ~col("country").isin(*COUNTRIES),
    }
    distinct_plays = plays.groupBy("date", *PLAY_FIELDS).agg(row_count("copies"))
    return distinct_plays.groupBy("date").agg(
        F.sum("copies").alias("row_count"),
        *[
            sum_where(condition, "copies").alias(name)
            for name, condition in violations.items()
        ],
        F.sum(col("copies") - 1).alias("repeated_rows"),
    )


def find_missing_hours(plays: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return the ranges of hourly partitions in ``[start, end)`` that contain no rows."""
    start_hour = since_epoch(start) // HOUR
    end_hour = since_epoch(end) // HOUR
    in_date_range = col("date").between(as_utc(start).date(), as_utc(end).date())
    present_hours = (
        plays.filter(in_date_range & col("hour").between(0, 23))
        .select((unix_date("date").cast("bigint") * 24 + col("hour")).alias("number"))
        .filter(col("number").between(start_hour, end_hour - 1))
        .distinct()
    )
    # Add sentinel hours just outside the range to bound leading and trailing gaps.
    sentinels = plays.sparkSession.range(1).select(
        explode(lit([start_hour - 1, end_hour])).alias("number")
    )
    pairs = neighbours(
        present_hours.unionByName(sentinels), [], ["number"], shiftright("number", 16)
    )
    gap_start = col("before.number") + 1
    gap_end = col("after.number")
    return pairs.filter(gap_end > gap_start).select(
        timestamp_seconds(gap_start * to_seconds(HOUR)).alias("gap_start"),
        timestamp_seconds(gap_end * to_seconds(HOUR)).alias("gap_end"),
        (gap_end - gap_start).alias("missing_hours"),
    )


def detect_volume_anomalies(
    plays: DataFrame, min_ratio: float = 1.5, z_threshold: float = 4
) -> DataFrame:
    """Flag hours with unusually low ('thin') or high ('swollen') row counts.

    Typical causes are a partial outage or a duplicate load. The baseline, ``usual_rows``, is the
    median for that hour of the week, over the weeks in which it has rows. An hour must differ from
    it by a factor of at least ``min_ratio`` and by more than ``z_threshold`` standard deviations.
    Plays are bursty and vary more than independent events, so the standard deviation is estimated
    from the same hour across all days.
    """
    count = col("row_count")
    baseline = col("usual_rows")
    residual = col("miss")
    hour_of_week_window = Window.partitionBy(weekday("date"), "hour")
    robust_stddev = _MAD_SCALE_FACTOR * median(residual).over(
        Window.partitionBy("hour")
    )
    return (
        plays.filter(col("date").isNotNull() & col("hour").between(0, 23))
        .groupBy("date", "hour")
        .agg(row_count("row_count"))
        .withColumn("usual_rows", median(count).over(hour_of_week_window))
        .withColumn("miss", F.abs(count - baseline) / sqrt(baseline))
        .withColumn("deviation", greatest(robust_stddev, lit(1)))
        .filter(greatest(count, baseline) >= min_ratio * least(count, baseline))
        .filter(residual > z_threshold * col("deviation"))
        .withColumn("finding", when(count < baseline, "thin").otherwise("swollen"))
        .drop("miss", "deviation")
    )


def find_catalog_mismatches(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Label songs 'unlisted', 'unplayed', 'mismatch' or 'ok', with play and name variant counts.

    Each catalog entry is unioned with the plays as one more title/artist variant. Two aggregations
    then replace an outer join, so no single task receives all rows for a song.
    """
    variant_cols = ["song_id", "title", "artist"]
    played = plays.filter("song_id IS NOT NULL").select(
        *variant_cols, lit(False).alias("official")
    )
    variants = (
        played.unionByName(catalog.select(*variant_cols, lit(True).alias("official")))
        .groupBy(*variant_cols)
        .agg(
            count_if(~col("official")).alias("plays"),
            bool_or("official").alias("official"),
        )
    )
    mismatched_plays = when(bool_or("official"), sum_where(~col("official"), "plays"))
    songs = variants.groupBy("song_id").agg(
        *sums("plays"),
        count_if(col("plays") > 0).alias("spellings"),
        mismatched_plays.alias("mismatched_plays"),
    )
    status = (
        when(col("mismatched_plays").isNull(), "unlisted")
        .when(col("plays") == 0, "unplayed")
        .when(col("mismatched_plays") > 0, "mismatch")
        .otherwise("ok")
    )
    return songs.select("song_id", status.alias("status"), *songs.columns[1:])
