"""Listener reports.

Plays are always pre-aggregated by day or week before being grouped by listener, so even a shared
account with a large share of all plays contributes only a few rows to a window partition.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    first,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from playtally.functions.measures import row_count, sum_where, sums, total_duration
from playtally.functions.time import (
    DAY,
    MINUTE,
    explode_date_range,
    to_micros,
    utc_date,
    utc_month,
    utc_week,
)
from playtally.operators.joins import union_by_name
from playtally.sources.workspace import materialize

ACTIVITY_WINDOW_DAYS = (1, 7, 30)


def filter_identified_plays(plays: DataFrame) -> DataFrame:
    """Keep plays with a non-null ``user_id`` and ``event_time``."""
    return plays.filter("user_id IS NOT NULL AND event_time IS NOT NULL")


def active_listeners(plays: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return exact 1-, 7- and 30-day active and new listener counts for each date in a range.

    On each date, a listener is counted only via their most recent active day. This makes the
    counts additive and avoids a distinct count over a 30-day window.
    """
    max_window_days = max(ACTIVITY_WINDOW_DAYS)
    active_days = (
        filter_identified_plays(plays)
        .select("user_id", utc_date("event_time").alias("day"))
        .distinct()
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    days_until_next = datediff(lead("day").over(user_window), "day")
    activity = (
        active_days.filter(col("day") <= end_date)
        .select(
            "day",
            least(days_until_next, lit(max_window_days)).alias("reach"),
            lag("day").over(user_window).isNull().alias("debut"),
        )
        .groupBy("day", "reach", "debut")
        .count()
    )
    age = col("age")
    counts = (
        activity.withColumn("age", explode(sequence(lit(0), col("reach") - 1)))
        .groupBy(date_add("day", age).alias("date"))
        .agg(
            *[
                sum_where(age < days, "count").alias(f"active_{days}d")
                for days in ACTIVITY_WINDOW_DAYS
            ],
            sum_where((age == 0) & col("debut"), "count").alias("new_listeners"),
        )
    )
    calendar = plays.sparkSession.range(1).select(
        explode_date_range(start_date, end_date).alias("date")
    )
    return calendar.join(counts, "date", "left").fillna(0)


def listener_retention(plays: DataFrame) -> DataFrame:
    """Compute the share of each weekly cohort of new listeners active in each later week."""
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int")
    cohort_window = Window.partitionBy("cohort_week").orderBy("weeks_later")
    return (
        _get_active_weeks(plays)
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", weeks_later.alias("weeks_later"))
        .agg(row_count("active_listeners"))
        .withColumn("cohort_size", first("active_listeners").over(cohort_window))
        .withColumn("retention", col("active_listeners") / col("cohort_size"))
    )


def listener_growth(plays: DataFrame) -> DataFrame:
    """Count each week's active, new, retained, returned and churned (lost) listeners.

    A listener churns in a week if they were active the previous week but not in that one. The
    week-over-week change in active listeners is therefore new plus returned minus churned.
    """
    user_window = Window.partitionBy("user_id").orderBy("week")
    activity = _get_active_weeks(plays).select(
        "week",
        datediff("week", lag("week").over(user_window)).alias("absence"),
        datediff(lead("week").over(user_window), "week").eqNullSafe(7).alias("stays"),
    )
    weekly_counts = activity.groupBy(col("week").alias("week_start")).agg(
        row_count("active_listeners"),
        count_if(col("absence").isNull()).alias("new_listeners"),
        count_if(col("absence") == 7).alias("retained_listeners"),
        count_if(col("absence") > 7).alias("returned_listeners"),
        count_if(~col("stays")).alias("lost_listeners"),
    )
    weekly_counts = materialize(weekly_counts)
    churn = weekly_counts.select(
        date_add("week_start", 7).alias("week_start"), "lost_listeners"
    )
    return (
        union_by_name(weekly_counts.drop("lost_listeners"), churn)
        .filter(col("week_start") <= weekly_counts.agg(F.max("week_start")).scalar())
        .groupBy("week_start")
        .agg(*sums(*weekly_counts.columns[1:]))
        .fillna(0)
    )


def listener_recap(plays: DataFrame) -> DataFrame:
    """Summarize each listener's monthly totals and their top song, artist and device.

    Grouping sets count a listener's plays by day, song, artist and device in a single pass. In
    the rows for each grouping set, the other three dimensions are null.
    """
    group_keys = ["user_id", "month_start"]
    dimensions = ["day", "song_id", "artist", "device"]
    aggregates = (
        filter_identified_plays(plays)
        .withColumns(
            {"month_start": utc_month("event_time"), "day": utc_date("event_time")}
        )
        .groupingSets(
            [[*group_keys, dimension] for dimension in dimensions],
            *group_keys,
            *dimensions,
        )
        .agg(row_count(), total_duration())
    )

    def sum_over_days(name: str) -> Column:
        return F.sum(when(col("day").isNotNull(), col(name))).alias(name)

    def get_most_played(dimension: str) -> Column:
        sort_key = when(col(dimension).isNotNull(), struct(-col("plays"), dimension))
        return F.min(sort_key)[dimension].alias(f"top_{dimension}")

    return aggregates.groupBy(*group_keys).agg(
        sum_over_days("plays"),
        count("day").alias("active_days"),
        count("song_id").alias("songs"),
        sum_over_days("total_duration_ms"),
        *[get_most_played(dimension) for dimension in dimensions[1:]],
    )


def select_song_starts(plays: DataFrame) -> DataFrame:
    """Select ``user_id``, ``event_time`` and ``song_id`` where all three are non-null."""
    return (
        filter_identified_plays(plays)
        .filter("song_id IS NOT NULL")
        .select("user_id", "event_time", "song_id")
    )


def repeat_play_abuse(plays: DataFrame, min_plays: int = 20) -> DataFrame:
    """Find listeners with at least ``min_plays`` plays of a song in a day, and their share of its plays.

    Plays are deduplicated first, so producer retries do not cause false positives.
    """
    starts = (
        select_song_starts(plays).distinct().withColumn("date", utc_date("event_time"))
    )
    daily_counts = starts.groupBy("date", "user_id", "song_id").agg(
        row_count(),
        F.min("event_time").alias("first_play"),
        F.max("event_time").alias("last_play"),
    )
    song_totals = starts.groupBy("date", "song_id").agg(row_count("song_plays"))
    # Songs with many flagged listeners skew the join. Spark only splits skewed partitions
    # if both sides come directly from a shuffle.
    return (
        daily_counts.filter(col("plays") >= min_plays)
        .join(song_totals.hint("rebalance"), ["date", "song_id"])
        .select(
            *daily_counts.columns,
            (col("plays") / col("song_plays")).alias("share_of_song"),
        )
    )


def peak_concurrency(plays: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent plays per UTC day and when it was first reached.

    Plays are split at midnight so that days are independent, then converted to +1 and -1 deltas.
    A running sum is computed in two stages: within each minute, then across a day's 1,440 minutes.
    """
    start = unix_micros("event_time")
    end = start + col("duration_ms").cast("bigint") * 1000

    def floor_to(micros: Column, interval) -> Column:
        return micros - pmod(micros, lit(to_micros(interval)))

    day_start = col("midnight")
    day_starts = sequence(floor_to(start, DAY), end - 1, lit(to_micros(DAY)))
    start_event = struct(greatest(start, day_start).alias("at"), lit(1).alias("step"))
    end_event = struct(end.alias("at"), lit(-1).alias("step"))
    deltas = (
        plays.filter("event_time IS NOT NULL AND duration_ms > 0")
        .withColumn("midnight", explode(day_starts))
        .select("midnight", inline(array(start_event, end_event)))
        .filter(col("at") < day_start + to_micros(DAY))
        .groupBy("at")
        .agg(*sums("step"))
        .withColumn("minute", floor_to(col("at"), MINUTE))
    )

    def get_earliest_peak(concurrency: Column) -> list[Column]:
        peak = F.min(struct((-concurrency).alias("depth"), "at"))
        return [(-peak["depth"]).alias("level"), peak["at"].alias("at")]

    minute_stats = (
        deltas.withColumn(
            "level", F.sum("step").over(Window.partitionBy("minute").orderBy("at"))
        )
        .groupBy("minute")
        .agg(*sums("step"), *get_earliest_peak(col("level")))
        .withColumn("date", utc_date(timestamp_micros("minute")))
    )
    running_total = F.sum("step").over(Window.partitionBy("date").orderBy("minute"))
    peaks = (
        minute_stats.withColumn("carried", running_total - col("step"))
        .groupBy("date")
        .agg(*get_earliest_peak(col("carried") + col("level")))
    )
    return peaks.select(
        "date",
        col("level").alias("peak_plays"),
        timestamp_micros("at").alias("peak_time"),
    )


def _get_active_weeks(plays: DataFrame) -> DataFrame:
    return (
        filter_identified_plays(plays)
        .select("user_id", utc_week("event_time").alias("week"))
        .distinct()
    )
