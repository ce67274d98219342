"""Account sharing detection based on concurrent plays from different devices or countries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    greatest,
    inline,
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

from playtally.functions.measures import sum_where, sums
from playtally.functions.time import MINUTE, to_micros
from playtally.schema import MAX_PLAY_DURATION_MS

DEVICE_COUNTRY_COLUMNS = ("device", "country")

_SLICE_MICROS = to_micros(30 * MINUTE)


def detect_shared_accounts(plays: DataFrame) -> DataFrame:
    """Return accounts active on multiple (device, country) pairs at once, with the overlap time.

    Play durations are capped at the maximum a producer allows. Plays are split into independent
    30-minute buckets, so even the busiest account is processed by many tasks. One sweep-line pass
    finds when each pair is active, and a second counts the active pairs (``places``).
    """
    start = unix_micros("event_time")
    end = start + least("duration_ms", lit(MAX_PLAY_DURATION_MS)).cast("bigint") * 1000
    bucket_start, timestamp, delta, concurrency = map(
        col, ("opening", "at", "step", "places")
    )
    bucket_starts = sequence(
        start - pmod(start, lit(_SLICE_MICROS)), end - 1, lit(_SLICE_MICROS)
    )
    start_event = struct(
        greatest(start, bucket_start).alias("at"), lit(1).alias("step")
    )
    end_event = struct(
        least(end, bucket_start + _SLICE_MICROS).alias("at"), lit(-1).alias("step")
    )

    bucket_keys = ["user_id", "opening"]
    active_plays = F.sum(delta).over(
        Window.partitionBy(*bucket_keys, *DEVICE_COUNTRY_COLUMNS).orderBy(timestamp)
    )
    account_window = Window.partitionBy(*bucket_keys).orderBy(timestamp)
    intervals = (
        plays.dropna(subset=["user_id", "event_time", *DEVICE_COUNTRY_COLUMNS])
        .filter("duration_ms > 0")
        .withColumn("opening", explode(bucket_starts))
        .select(
            *bucket_keys, *DEVICE_COUNTRY_COLUMNS, inline(array(start_event, end_event))
        )
        .groupBy(*bucket_keys, *DEVICE_COUNTRY_COLUMNS, timestamp)
        .agg(*sums("step"))
        .repartition(*bucket_keys)
        .withColumn(
            "step",
            (active_plays > 0).cast("int") - (active_plays - delta > 0).cast("int"),
        )
        .groupBy(*bucket_keys, timestamp)
        .agg(*sums("step"))
        .withColumns(
            {
                "places": F.sum(delta).over(account_window),
                "length": lead(timestamp).over(account_window) - timestamp,
            }
        )
    )

    def sum_active_ms(min_concurrency: int):
        return call_function(
            "div", sum_where(concurrency >= min_concurrency, "length"), lit(1000)
        )

    totals = intervals.groupBy("user_id").agg(
        sum_active_ms(1).alias("listening_ms"),
        sum_active_ms(2).alias("shared_ms"),
        F.max(concurrency).alias("peak_places"),
        timestamp_micros(F.min(when(concurrency > 1, timestamp))).alias("first_shared"),
    )
    return totals.filter("peak_places > 1")
