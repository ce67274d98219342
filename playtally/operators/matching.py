"""Deduplication against stored plays. A play has no id, so its nine fields form the key."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc_nulls_first,
    lag,
    row_number,
    xxhash64,
)

from playtally.functions.measures import row_count, sums
from playtally.functions.time import MINUTE, parse_event_time, time_bucket_index
from playtally.operators.joins import join_null_safe
from playtally.schema import PLAY_FIELDS

# Maximum number of rows whose key hashes may be broadcast.
BROADCAST_ROWS = 1_000_000

# Beyond this many ranges, adjacent ones are merged to keep the scan filter small.
_MAX_RANGES = 48


def anti_join_stored(
    df: DataFrame, stored: DataFrame, keys: Sequence[str], size: int | None = None
) -> DataFrame:
    """Return the rows of ``df`` with no null-safe match in ``stored`` on ``keys``.

    An anti join cannot broadcast its left side and would shuffle all of ``stored``. If ``df`` is
    small, its key hashes are broadcast to pre-filter ``stored`` to likely matches without a shuffle.
    ``df`` is read several times, so materialize or cache it. Pass its row count as ``size`` to
    skip counting it.
    """
    stored = stored.select(*keys)
    if (df.count() if size is None else size) <= BROADCAST_ROWS:
        key_hashes = broadcast(df.select(xxhash64(*keys).alias("_hash")))
        stored = stored.join(key_hashes, xxhash64(*keys) == col("_hash"), "left_semi")
    return join_null_safe(df, stored.distinct(), keys, "left_anti")


def anti_join_lake(
    plays: DataFrame, lake: DataFrame, keys: Sequence[str] = PLAY_FIELDS
) -> DataFrame:
    """Apply ``anti_join_stored``, scanning only lake row groups near the timestamps of ``plays``.

    A stored play may be in the wrong partition, so partition pruning is unsafe. The raw timestamp
    string is part of the play, so filtering on it is safe and lets Parquet skip other row groups.
    """
    timestamp_filter, size = _build_timestamp_filter(plays)
    return anti_join_stored(plays, lake.filter(timestamp_filter), keys, size)


def _build_timestamp_filter(plays: DataFrame) -> tuple[Column, int]:
    """Return a narrow range filter covering the raw timestamps of ``plays``, and the play count."""
    raw_timestamp = col("timestamp")
    # Start with one range per minute, or one per first character for unparseable timestamps.
    minute = time_bucket_index(parse_event_time(raw_timestamp), MINUTE).alias("minute")
    by_lower_bound = Window.orderBy("low")
    by_gap_desc = Window.orderBy(desc_nulls_first("gap"), "low")
    ranges = (
        plays.groupBy(minute, F.ascii(raw_timestamp))
        .agg(
            F.min(raw_timestamp).alias("low"),
            F.max(raw_timestamp).alias("high"),
            row_count(),
        )
        .withColumn("gap", col("minute") - lag("minute").over(by_lower_bound))
        .withColumn("opens", row_number().over(by_gap_desc) <= _MAX_RANGES)
        .withColumn("range", count_if("opens").over(by_lower_bound))
        .groupBy("range")
        .agg(F.min("low"), F.max("high"), *sums("plays"))
        .collect()
    )
    predicates = [
        raw_timestamp.between(low, high)
        for _, low, high, _ in ranges
        if low is not None
    ]
    return reduce(or_, predicates, raw_timestamp.isNull()), sum(
        row.plays for row in ranges
    )
