"""Forecast next week's daily plays per country from a weekly trend and day-of-week seasonality."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    element_at,
    explode,
    floor,
    get,
    greatest,
    lit,
    pmod,
    sequence,
)

from playtally.functions.measures import row_count, sum_where, sums
from playtally.functions.time import WEEK, utc_midnight, utc_date
from playtally.sources.workspace import materialize

TRAINING_WEEKS = 9

# Exponential decay in the trend fit: each week's weight relative to the following week.
_WEEKLY_DECAY = 0.8
# Prior strength, in plays, for smoothing a country's weekday shares towards the global shares.
_PRIOR_PLAYS = 5000


def forecast_week(
    plays: DataFrame, start_date: date, weeks: int = TRAINING_WEEKS
) -> DataFrame:
    """Forecast the seven days from ``start_date``, training only on the preceding ``weeks`` weeks.

    Each row also includes the actual plays and, as a baseline, the plays from one week earlier.
    """
    if weeks < 2:
        raise ValueError(f"a trend needs at least two weeks, got {weeks}")
    day_offset = datediff(utc_date("event_time"), lit(start_date))
    event_time = col("event_time")
    in_range = (event_time >= utc_midnight(start_date - weeks * WEEK)) & (
        event_time < utc_midnight(start_date + WEEK)
    )
    # Week 0 is the forecast week; the training weeks are -1, -2 and so on.
    daily = materialize(
        plays.filter(col("country").isNotNull() & in_range)
        .withColumns({"week": floor(day_offset / 7), "day": pmod(day_offset, lit(7))})
        .groupBy("country", "week", "day")
        .agg(row_count())
    )
    week = col("week")
    training = daily.filter("week < 0")

    trend_weight = element_at(lit(_trend_weights(weeks)), week.cast("int"))
    country_totals = training.groupBy("country").agg(
        F.sum("plays").alias("country_plays"),
        greatest(F.sum(col("plays") * trend_weight), lit(0.0)).alias("next_week"),
    )
    weekday_totals = daily.groupBy("country", "day").agg(
        sum_where(week < 0, "plays").alias("day_plays"),
        sum_where(week == 0, "plays").alias("actual_plays"),
        sum_where(week == -1, "plays").alias("baseline_plays"),
    )
    weekday_shares = [
        sum_where(col("day") == day, "plays") / F.sum("plays") for day in range(7)
    ]
    global_share = get(training.agg(array(*weekday_shares)).scalar(), col("day"))
    smoothed_plays = col("day_plays") + _PRIOR_PLAYS * global_share
    share = smoothed_plays / (col("country_plays") + _PRIOR_PLAYS)
    return (
        country_totals.withColumn("day", explode(sequence(lit(0), lit(6))))
        .join(weekday_totals, ["country", "day"], "left")
        .fillna(0)
        .select(
            "country",
            date_add(lit(start_date), col("day")).alias("date"),
            (col("next_week") * share).alias("forecast_plays"),
            "actual_plays",
            "baseline_plays",
        )
    )


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Return one row with total actual plays and the total absolute forecast and baseline errors."""

    def sum_abs_error(name: str) -> Column:
        return F.sum(F.abs(col(f"{name}_plays") - col("actual_plays"))).alias(
            f"{name}_error"
        )

    return forecast.agg(
        *sums("actual_plays"), sum_abs_error("forecast"), sum_abs_error("baseline")
    )


def _trend_weights(weeks: int) -> list[float]:
    """Return each week's coefficient, oldest first, in a weighted least squares forecast of week 0.

    The fit is linear in the weekly totals, so missing weeks count as 0 without zero-filling.
    """
    weights = {week: _WEEKLY_DECAY**-week for week in range(-weeks, 0)}
    total_weight = sum(weights.values())
    mean_week = sum(week * weight for week, weight in weights.items()) / total_weight
    sum_squares = sum(
        weight * (week - mean_week) ** 2 for week, weight in weights.items()
    )
    return [
        weight * (1 / total_weight - mean_week * (week - mean_week) / sum_squares)
        for week, weight in weights.items()
    ]
