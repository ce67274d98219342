"""Charts built from the data lake. Songs are keyed by title and artist, and every play counts."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    datediff,
    lag,
    last_day,
    least,
    lit,
    row_number,
    trunc,
    try_divide,
    when,
)

from playtally.functions.measures import listeners, row_count, sums
from playtally.functions.time import DAY, utc_midnight, utc_date, utc_week
from playtally.operators.audience import filter_identified_plays
from playtally.operators.joins import join_null_safe
from playtally.operators.ranking import (
    desc_with_tie_breaks,
    top,
    top_n_per_group,
    top_n_with_group_total,
    with_row_number,
)
from playtally.sources.workspace import materialize

CHART_SIZE = 10
ALL_TIME_CHART_SIZE = 5

SONG_NAME_COLUMNS = ("title", "artist")
_WEEKLY_SONG_KEYS = ("week_start", *SONG_NAME_COLUMNS)


def build_all_time_chart(
    plays: DataFrame, size: int = ALL_TIME_CHART_SIZE
) -> DataFrame:
    """Return the most played songs of all time. Plays with null title and artist rank as one group."""
    return top(
        plays.groupBy(*SONG_NAME_COLUMNS).agg(row_count("play_count")),
        _chart_order(),
        size,
    )


def get_weekly_top_songs(plays: DataFrame, size: int = CHART_SIZE) -> DataFrame:
    """Return the most played songs of each UTC week. Weeks start on Monday."""
    counts = (
        _with_week_start(plays).groupBy(*_WEEKLY_SONG_KEYS).agg(row_count("play_count"))
    )
    entries = top_n_per_group(counts, ["week_start"], _chart_order(), size)
    return entries.select("week_start", "rank", *SONG_NAME_COLUMNS, "play_count")


def weekly_chart(plays: DataFrame, size: int = CHART_SIZE) -> DataFrame:
    """Return ``get_weekly_top_songs`` with each entry's listener count.

    Counting listeners for every song would shuffle most of the data lake, so a second scan
    counts them for the charted songs only.
    """
    chart = materialize(get_weekly_top_songs(plays, size))
    entry_keys = ["week_start", "rank"]
    charted = join_null_safe(
        _with_week_start(plays).select(*_WEEKLY_SONG_KEYS, "user_id"),
        chart,
        _WEEKLY_SONG_KEYS,
    )
    return chart.join(charted.groupBy(*entry_keys).agg(listeners()), entry_keys)


def fair_weekly_chart(
    plays: DataFrame, daily_limit: int = 3, size: int = CHART_SIZE
) -> DataFrame:
    """Build a weekly chart resistant to repeat-play abuse, with each entry's uncapped rank.

    ``counted_plays`` excludes duplicates from retries and plays without a listener, and is capped
    at ``daily_limit`` plays per song, listener and day.
    """
    deduped = (
        _with_week_start(filter_identified_plays(plays))
        .select(*_WEEKLY_SONG_KEYS, "user_id", "event_time")
        .distinct()
    )
    counts = (
        deduped.groupBy(*_WEEKLY_SONG_KEYS, "user_id", utc_date("event_time"))
        .agg(least(row_count(), lit(daily_limit)).alias("counted_plays"))
        .groupBy(*_WEEKLY_SONG_KEYS)
        .agg(*sums("counted_plays"))
    )
    entries = top_n_per_group(
        counts,
        ["week_start"],
        desc_with_tie_breaks("counted_plays", *SONG_NAME_COLUMNS),
        size,
    )
    uncapped_counts = materialize(
        _with_week_start(plays).groupBy(*_WEEKLY_SONG_KEYS).agg(row_count("play_count"))
    )
    uncapped_ranks = with_row_number(
        uncapped_counts, ["week_start"], _chart_order(), "ordinary_rank"
    )
    return join_null_safe(entries, uncapped_ranks, _WEEKLY_SONG_KEYS).select(
        "week_start",
        "rank",
        *SONG_NAME_COLUMNS,
        "counted_plays",
        col("ordinary_rank").cast("int")
    )


def monthly_chart(
    plays: DataFrame, month: date | None = None, size: int = CHART_SIZE
) -> DataFrame:
    """Return each month's top songs and their share of its plays, based on the stored ``date``.

    If ``month`` is given, only that month is charted and all other partitions are pruned.
    """
    if month is not None:
        plays = plays.filter(
            col("date").between(month.replace(day=1), last_day(lit(month)))
        )
    counts = (
        plays.filter("date IS NOT NULL AND title IS NOT NULL")
        .groupBy(trunc("date", "month").alias("month_start"), *SONG_NAME_COLUMNS)
        .agg(row_count("play_count"))
    )
    share = (col("play_count") / col("group_total")).alias("share")
    return top_n_with_group_total(
        counts, ["month_start"], "play_count", SONG_NAME_COLUMNS, size
    ).select("month_start", "rank", *SONG_NAME_COLUMNS, "play_count", share)


def weekly_country_chart(plays: DataFrame, size: int = CHART_SIZE) -> DataFrame:
    """Build a weekly chart per country, with each entry's global rank among all songs."""
    country_counts = materialize(
        _with_week_start(plays)
        .groupBy("week_start", "country", *SONG_NAME_COLUMNS)
        .agg(row_count("play_count"))
    )
    global_counts = country_counts.groupBy(*_WEEKLY_SONG_KEYS).agg(*sums("play_count"))
    global_ranks = with_row_number(
        global_counts, ["week_start"], _chart_order(), "global_rank"
    )
    entries = top_n_per_group(
        country_counts.filter("country IS NOT NULL"),
        ["week_start", "country"],
        _chart_order(),
        size,
    )
    return join_null_safe(
        entries, global_ranks.drop("play_count"), _WEEKLY_SONG_KEYS
    ).select(
        "week_start", "country", "rank", *SONG_NAME_COLUMNS, "play_count", "global_rank"
    )


def classify_chart_movement(chart: DataFrame) -> DataFrame:
    """Classify each weekly chart entry as 'up', 'down', 'same', 'new' or 'return'."""
    song_window = Window.partitionBy(*SONG_NAME_COLUMNS).orderBy("week_start")
    gap_days = datediff("week_start", lag("week_start").over(song_window))
    previous_rank = when(gap_days == 7, lag("rank").over(song_window))
    movement = (
        when(gap_days.isNull(), "new")
        .when(previous_rank.isNull(), "return")
        .when(col("rank") < previous_rank, "up")
        .when(col("rank") > previous_rank, "down")
        .otherwise("same")
    )
    entries = chart.select("week_start", "rank", *SONG_NAME_COLUMNS, "play_count")
    return entries.withColumns({"previous_rank": previous_rank, "movement": movement})


def chart_runs(chart: DataFrame) -> DataFrame:
    """Summarize each song's weekly chart history: peak rank, weeks on chart and longest streak."""
    song_window = Window.partitionBy(*SONG_NAME_COLUMNS)
    # Gaps and islands: subtracting one week per appearance maps consecutive weeks to the same date.
    run_key = date_sub(
        "week_start", 7 * row_number().over(song_window.orderBy("week_start"))
    )
    return (
        chart.withColumns({"run": run_key, "peak": F.min("rank").over(song_window)})
        .withColumn(
            "run_length",
            count("rank").over(Window.partitionBy(*SONG_NAME_COLUMNS, "run")),
        )
        .groupBy(*SONG_NAME_COLUMNS)
        .agg(
            row_count("weeks_on_chart"),
            F.min("rank").alias("peak_rank"),
            count_if(col("rank") == col("peak")).alias("weeks_at_peak"),
            F.min("week_start").alias("first_week"),
            F.max("week_start").alias("last_week"),
            F.max("run_length").alias("longest_run"),
        )
    )


def count_trailing_plays(plays: DataFrame, as_of: date) -> DataFrame:
    """Count each song's plays in the 7 and 30 days through ``as_of``, with week-over-week growth."""
    age = datediff(lit(as_of), utc_date("event_time"))
    this_week = count_if(age < 7)
    last_week = count_if(age.between(7, 13))
    return (
        plays.filter(
            col("song_id").isNotNull() & (col("event_time") < utc_midnight(as_of + DAY))
        )
        .groupBy("song_id")
        .agg(
            this_week.alias("plays_7d"),
            last_week.alias("plays_previous_7d"),
            count_if(age < 30).alias("plays_30d"),
            try_divide(this_week - last_week, last_week).alias("growth"),
            F.min(age).alias("days_since_last_play"),
        )
    )


def _chart_order() -> list[Column]:
    return desc_with_tie_breaks("play_count", *SONG_NAME_COLUMNS)


def _with_week_start(plays: DataFrame) -> DataFrame:
    valid_plays = plays.filter("event_time IS NOT NULL AND title IS NOT NULL")
    return valid_plays.withColumn("week_start", utc_week("event_time"))
