"""Reports by country. Codes are not normalized, so 'us' and 'US' count as different countries."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    floor,
    get,
    grouping_id,
    lit,
    map_from_entries,
    row_number,
    sequence,
    struct,
    try_element_at,
    unix_micros,
    weekday,
)

from playtally.functions.measures import (
    completed_plays,
    completion_rate,
    listeners,
    mean_duration,
    row_count,
    sums,
    total_duration,
)
from playtally.functions.time import (
    DAY,
    WEEK,
    add_duration,
    time_bucket_index,
    utc_date,
    utc_hour,
)
from playtally.operators.charts import SONG_NAME_COLUMNS
from playtally.operators.ranking import (
    desc_with_tie_breaks,
    top_n_per_group,
    top_n_with_group_total,
)
from playtally.sources.workspace import materialize


def country_summary(plays: DataFrame) -> DataFrame:
    """Aggregate plays, listeners, completion rate and duration per country, including null."""
    countries = plays.groupBy("country").agg(
        row_count(), listeners(), completion_rate(), total_duration(), mean_duration()
    )
    share = col("plays") / plays.agg(row_count()).scalar()
    return countries.select(
        "country", "plays", share.alias("share"), *countries.columns[2:]
    )


def country_top_song(plays: DataFrame) -> DataFrame:
    """Return each country's most played song and its total plays with a non-null title."""
    valid_plays = plays.filter("country IS NOT NULL AND title IS NOT NULL")
    counts = valid_plays.groupBy("country", *SONG_NAME_COLUMNS).agg(
        row_count("play_count")
    )
    return top_n_with_group_total(
        counts, ["country"], "play_count", SONG_NAME_COLUMNS, 1
    ).select(
        "country",
        *SONG_NAME_COLUMNS,
        "play_count",
        col("group_total").alias("country_plays"),
    )


def country_device_totals(plays: DataFrame) -> DataFrame:
    """Compute a cube of totals over country and device; ``level`` identifies the grouping set.

    The cube expands each input row into four, so plays are pre-aggregated per listener.
    """
    per_listener = plays.groupBy("country", "device", "user_id").agg(
        row_count(), completed_plays(), total_duration()
    )
    levels = lit(["country_device", "country", "device", "all"])
    totals = per_listener.cube("country", "device").agg(
        get(levels, grouping_id().cast("int")).alias("level"),
        *sums("plays", "completed_plays"),
        listeners(),
        *sums("total_duration_ms"),
    )
    return totals.select("level", *totals.drop("level").columns)


def listening_heatmap(plays: DataFrame) -> DataFrame:
    """Count plays per country for all 168 UTC hours of the week; weekday 1 is Monday."""
    hour_of_week = weekday(utc_date("event_time")) * 24 + utc_hour("event_time")
    histograms = (
        plays.filter("country IS NOT NULL AND event_time IS NOT NULL")
        .groupBy("country", hour_of_week.alias("cell"))
        .agg(row_count())
        .groupBy("country")
        .agg(
            map_from_entries(collect_list(struct("cell", "plays"))).alias("cells"),
            F.sum("plays").alias("total"),
        )
    )
    cell = col("cell")
    cell_plays = coalesce(try_element_at("cells", cell), lit(0))
    return histograms.withColumn(
        "cell", explode(sequence(lit(0), lit(7 * 24 - 1)))
    ).select(
        "country",
        (floor(cell / 24) + 1).cast("int").alias("weekday"),
        (cell % 24).alias("hour"),
        cell_plays.alias("plays"),
        (cell_plays / col("total")).alias("share"),
    )


def country_favourites(plays: DataFrame, n: int = 5, min_plays: int = 10) -> DataFrame:
    """Return each country's top ``n`` songs by lift: local share of plays over global share."""
    valid_plays = plays.filter("country IS NOT NULL AND song_id IS NOT NULL")
    counts = valid_plays.groupBy("country", "song_id").agg(row_count())
    song_totals = counts.groupBy("song_id").agg(F.sum("plays").alias("song_plays"))
    country_totals = counts.groupBy("country").agg(
        F.sum("plays").alias("country_plays")
    )

    # Within a country, lift is proportional to plays / song_plays, so rank by that ratio.
    order_cols = [
        *ratio_desc_order("plays", "song_plays"),
        *desc_with_tie_breaks("plays", "song_id"),
    ]
    candidates = counts.filter(col("plays") >= min_plays).join(song_totals, "song_id")
    global_share = (
        col("song_plays") / country_totals.agg(F.sum("country_plays")).scalar()
    )
    lift = col("plays") / col("country_plays") / global_share
    return (
        top_n_per_group(candidates, ["country"], order_cols, n)
        .join(country_totals, "country")
        .select("country", "rank", "song_id", "plays", lift.alias("lift"))
    )


def ratio_desc_order(numerator: str, denominator: str) -> list[Column]:
    """Return exact descending sort keys for the ratio ``numerator / denominator``.

    Requires counts with ``numerator <= denominator < 10**18``. Uses 36 digits of long division
    because a double lacks the precision to distinguish close ratios of large counts.
    """
    scale = lit(10**18).cast("decimal(19,0)")
    divisor = col(denominator).cast("decimal(18,0)")
    dividend = col(numerator).cast("decimal(18,0)") * scale
    partial_dividends = (dividend, dividend % divisor * scale)
    return [call_function("div", value, divisor).desc() for value in partial_dividends]


def song_country_spread(plays: DataFrame, launch_period: timedelta = WEEK) -> DataFrame:
    """Return each song's first play per country and its plays in the ensuing ``launch_period``."""
    keys = ["song_id", "country"]
    valid_plays = plays.filter(
        "song_id IS NOT NULL AND country IS NOT NULL AND event_time IS NOT NULL"
    )
    first_play = F.min("event_time").alias("first_play")
    first_plays = materialize(valid_plays.groupBy(*keys).agg(first_play, row_count()))
    counts_by_time = valid_plays.groupBy(*keys, "event_time").agg(
        row_count("moment_plays")
    )

    # Adding the day to the join key reduces skew from popular songs and drops later days.
    launch_end = add_duration("first_play", launch_period)
    launch_days = sequence(
        time_bucket_index("first_play", DAY), time_bucket_index(launch_end, DAY)
    )
    launch_counts = (
        counts_by_time.withColumn("day", time_bucket_index("event_time", DAY))
        .join(first_plays.withColumn("day", explode(launch_days)), [*keys, "day"])
        .filter(col("event_time") < launch_end)
        .groupBy(*keys, "first_play", "plays")
        .agg(F.sum("moment_plays").alias("first_week_plays"))
    )

    song_window = Window.partitionBy("song_id").orderBy("first_play", "country")
    lag_micros = unix_micros("first_play") - unix_micros(
        first("first_play").over(song_window)
    )
    return launch_counts.select(
        *keys,
        "first_play",
        row_number().over(song_window).alias("arrival_order"),
        call_function("div", lag_micros, lit(1_000_000)).alias("seconds_behind"),
        "first_week_plays",
        "plays",
    )
