"""Topic audits: message loss, throughput, lag and late data dropped by watermarks."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_from_unix_date,
    desc,
    explode,
    floor,
    greatest,
    inline,
    lead,
    least,
    lit,
    map_from_entries,
    octet_length,
    sequence,
    sha2,
    shiftright,
    struct,
    try_divide,
    unhex,
    unix_micros,
    unix_millis,
    when,
    zeroifnull,
)

from playtally.functions.measures import row_count, sum_where, sums
from playtally.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    to_seconds,
    time_bucket_index,
    time_bucket_start,
)
from playtally.operators.codec import decode_plays
from playtally.operators.joins import union_by_name
from playtally.operators.sequences import neighbours
from playtally.operators.trending import (
    ALLOWED_LATENESS,
    WINDOW_DURATION,
    filter_countable_plays,
)
from playtally.sources.workspace import materialize

TOPIC_PARTITION_COLUMNS = ("topic", "msg_partition")

# Throughput is measured per trigger interval of the streaming service.
TRIGGER_INTERVAL = timedelta(seconds=30)

# Offsets are unique, so a block of 2**16 offsets contains at most that many rows.
_OFFSET_BLOCK_BITS = 16
_MINUTES_PER_DAY = 1440


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the missing offset ranges between consecutive messages in each partition."""
    block = shiftright("msg_offset", _OFFSET_BLOCK_BITS)
    pairs = neighbours(
        messages, TOPIC_PARTITION_COLUMNS, ["msg_offset", "broker_time"], block
    )
    prev_offset = col("before.msg_offset")
    next_offset = col("after.msg_offset")
    return pairs.filter(next_offset - prev_offset > 1).select(
        *TOPIC_PARTITION_COLUMNS,
        (prev_offset + 1).alias("first_missing"),
        (next_offset - 1).alias("last_missing"),
        (next_offset - prev_offset - 1).alias("missing_count"),
        col("before.broker_time").alias("time_before"),
        col("after.broker_time").alias("time_after"),
    )


def reconcile_deliveries(produced: DataFrame, consumed: DataFrame) -> DataFrame:
    """Count produced, consumed, lost and duplicated messages for each message key.

    Messages are matched by key and value digest, so a loss and a duplicate do not cancel out.
    """

    def hash_and_tag(messages: DataFrame, tag: str) -> DataFrame:
        digest = unhex(sha2("msg_value", 256)).alias("digest")
        return messages.select("msg_key", digest, lit(1).alias(tag))

    count_diff = col("sent") - col("taken")
    return (
        union_by_name(hash_and_tag(produced, "sent"), hash_and_tag(consumed, "taken"))
        .groupBy("msg_key", "digest")
        .agg(count("sent").alias("sent"), count("taken").alias("taken"))
        .groupBy(col("msg_key").cast("string"))
        .agg(
            *sums("sent", "taken"),
            sum_where(count_diff > 0, count_diff).alias("lost"),
            sum_where(count_diff < 0, -count_diff).alias("repeated"),
        )
    )


def intake_rate_and_lag(
    messages: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Compute throughput, peak 30-second message count and lag per partition and arrival hour."""
    lag_ms = unix_millis("broker_time") - unix_millis("event_time")
    per_trigger = (
        decode_plays(messages)
        .groupBy(
            *TOPIC_PARTITION_COLUMNS,
            time_bucket_start("broker_time", TRIGGER_INTERVAL).alias("slot"),
        )
        .agg(
            row_count("messages"),
            F.sum(coalesce(octet_length("msg_value"), lit(0))).alias("value_bytes"),
            count_if(lag_ms > lateness // timedelta(milliseconds=1)).alias(
                "late_messages"
            ),
            F.max(lag_ms).alias("max_lag_ms"),
        )
    )
    per_hour = per_trigger.groupBy(
        *TOPIC_PARTITION_COLUMNS, time_bucket_start("slot", HOUR).alias("hour_start")
    ).agg(
        *sums("messages", "value_bytes"),
        F.max("messages").alias("peak_30s"),
        *sums("late_messages"),
        F.max("max_lag_ms").alias("max_lag_ms"),
    )
    share = col("messages") / F.sum("messages").over(
        Window.partitionBy("topic", "hour_start")
    )
    leading_columns = [*TOPIC_PARTITION_COLUMNS, "hour_start", "messages"]
    return per_hour.select(
        *leading_columns, share.alias("share"), *per_hour.drop(*leading_columns).columns
    )


def simulate_consumer_backlog(
    messages: DataFrame,
    rate_limits: Sequence[int] = (10, 100, 1000, 10_000),
    interval: timedelta = TRIGGER_INTERVAL,
) -> DataFrame:
    """Simulate the daily backlog of a consumer reading ``cap`` messages after each ``interval``.

    The backlog is the maximum excess of arrivals over capacity in any period ending at the current
    trigger, computed with two running aggregates. These run over trigger intervals, whose count is
    bounded by topic retention. Backlog remaining at midnight carries over to the next day, even
    without new arrivals, and is tracked for up to a year after the last arrival.
    """
    trigger_window = Window.partitionBy("topic", "cap").orderBy("slot")
    current_slot = col("slot")
    rate_limit = col("cap")
    backlog = col("queue")
    excess = F.sum("messages").over(trigger_window) - rate_limit * current_slot
    pending_messages = col("excess") - F.min(col("excess") - col("messages")).over(
        trigger_window
    )
    max_wait_seconds = ceil(col("peak_backlog") / rate_limit) * to_seconds(interval)

    def to_epoch_day(slot_index: Column) -> Column:
        return floor(slot_index * to_seconds(interval) / to_seconds(DAY))

    next_arrival = coalesce(
        lead(current_slot).over(trigger_window), current_slot + 365 * DAY // interval
    )
    last_backlog_slot = (
        least(current_slot + ceil(backlog / rate_limit), next_arrival) - 1
    )
    elapsed_slots = greatest(
        ceil(col("day") * to_seconds(DAY) / to_seconds(interval)) - current_slot, lit(0)
    )
    return (
        messages.groupBy(
            "topic", time_bucket_index("broker_time", interval).alias("slot")
        )
        .agg(row_count("messages"))
        .withColumn("cap", explode(lit(list(rate_limits))))
        .withColumn("excess", excess)
        .withColumn("queue", pending_messages)
        .withColumn("last_day", to_epoch_day(last_backlog_slot))
        .withColumn("day", explode(sequence(to_epoch_day(current_slot), "last_day")))
        .select(
            "topic",
            "cap",
            date_from_unix_date(col("day").cast("int")).alias("date"),
            when(elapsed_slots == 0, col("messages")).otherwise(0).alias("messages"),
            (backlog - rate_limit * elapsed_slots).alias("queue"),
        )
        .groupBy("topic", "cap", "date")
        .agg(*sums("messages"), F.max("queue").alias("peak_backlog"))
        .withColumn("longest_wait_seconds", max_wait_seconds)
    )


def estimate_watermark_losses(
    messages: DataFrame, delay_minutes: Sequence[int] = (1, 10, 60, 1440)
) -> DataFrame:
    """Estimate the worst-case number of countable plays dropped for each watermark delay.

    A window closes on arrival of the first play whose event time is at least the delay past the
    window's end, and later arrivals for that window are dropped. Close times depend only on the
    first arrival of each event-time minute, so the plays themselves are never sorted.
    """
    window_minutes = WINDOW_DURATION // MINUTE
    window_index = floor(col("minute") / window_minutes).alias("window")
    plays = materialize(
        filter_countable_plays(decode_plays(messages)).select(
            time_bucket_index("event_time", MINUTE).alias("minute"),
            unix_micros("broker_time").alias("arrival"),
        )
    )
    first_arrivals = plays.groupBy("minute").agg(F.min("arrival").alias("arrival"))
    deadlines = (
        first_arrivals.select(window_index)
        .distinct()
        .withColumn("delay", explode(lit(list(delay_minutes))))
        .withColumn("minute", (col("window") + 1) * window_minutes + col("delay"))
    )
    close_times = (
        _with_earliest_arrival(union_by_name(first_arrivals, deadlines))
        .filter("window IS NOT NULL")
        .groupBy("window")
        .agg(map_from_entries(collect_set(struct("delay", "reached"))).alias("closes"))
    )

    lost_columns = {delay: f"lost_{i}" for i, delay in enumerate(delay_minutes)}
    per_window = (
        plays.select(window_index, "arrival")
        .join(materialize(close_times), "window")
        .groupBy("window")
        .agg(
            row_count(),
            *[
                count_if(col("arrival") > col("closes")[delay]).alias(name)
                for delay, name in lost_columns.items()
            ],
        )
    )
    delay_summaries = [
        struct(
            lit(delay).alias("delay_minutes"),
            zeroifnull(F.sum("plays")).alias("plays"),
            zeroifnull(F.sum(name)).alias("lost_plays"),
            count_if(col(name) > 0).alias("windows_affected"),
        )
        for delay, name in lost_columns.items()
    ]
    return (
        per_window.agg(array(*delay_summaries).alias("report"))
        .select(inline("report"))
        .withColumn("lost_share", try_divide("lost_plays", "plays"))
    )


def _with_earliest_arrival(timeline: DataFrame) -> DataFrame:
    """Add ``reached``, the minimum ``arrival`` over rows at or after each row's ``minute``.

    The running minimum is partitioned by day, and one row per day propagates it across days.
    """
    with_day = timeline.withColumn("day", floor(col("minute") / _MINUTES_PER_DAY))
    later_days_window = Window.orderBy(desc("day")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    per_day = (
        with_day.groupBy("day")
        .agg(F.min("arrival").alias("arrival"))
        .select("day", F.min("arrival").over(later_days_window).alias("after_day"))
    )
    intraday_min = F.min("arrival").over(
        Window.partitionBy("day").orderBy(desc("minute"))
    )
    return with_day.join(per_day, "day").withColumn(
        "reached", least(intraday_min, "after_day")
    )
