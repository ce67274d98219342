"""Approximate aggregations using mergeable sketches, whose size does not grow with the input."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    trunc,
)

from playtally.functions.measures import row_count, sums
from playtally.functions.sketches import distinct_sketch, merged_estimate
from playtally.functions.time import utc_date
from playtally.operators.audience import filter_identified_plays

DAILY_SKETCH_SCHEMA = "artist string, date date, plays bigint, audience binary"
QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}

# Partial sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 256


def estimate_unique_counts(plays: DataFrame) -> DataFrame:
    """Count plays and estimate distinct songs and listeners per partition date and country."""
    return plays.groupBy("date", "country").agg(
        row_count(),
        hll_sketch_estimate(distinct_sketch("song_id")).alias("approx_songs"),
        hll_sketch_estimate(distinct_sketch("user_id")).alias("approx_listeners"),
    )


def build_daily_listener_sketches(plays: DataFrame) -> DataFrame:
    """Return the play count and an HLL sketch of listeners per artist and UTC day."""
    return (
        filter_identified_plays(plays)
        .filter("artist IS NOT NULL")
        .groupBy("artist", utc_date("event_time").alias("date"))
        .agg(row_count(), distinct_sketch("user_id").alias("audience"))
    )


def rollup_listener_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into weekly and monthly plays and estimated listeners per artist."""

    def period_struct(unit: str) -> Column:
        return struct(
            lit(unit).alias("period"), trunc("date", unit).alias("period_start")
        )

    return (
        daily_sketches.select(
            "*", inline(array(period_struct("week"), period_struct("month")))
        )
        .groupBy("artist", "period", "period_start")
        .agg(*sums("plays"), merged_estimate("audience").alias("approx_listeners"))
    )


def find_frequent_songs(
    plays: DataFrame, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Return every song with at least ``share`` of all plays, and none below ``share - error``.

    A frequent-items sketch with ``m`` entries is off by at most ``3.5 / m`` of all plays, in any
    row order. The sketch is sized for ``error / 4``, with the threshold midway between the bounds.
    """
    if not 0 < error < share <= 1:
        raise ValueError("expected 0 < error < share <= 1")
    sketch_size = lit(math.ceil(4 * 3.5 / error))
    max_songs = lit(math.ceil(1 / (share - error)))
    partial_sketch = call_function(
        "approx_top_k_accumulate", col("song_id"), sketch_size
    )
    merged_sketch = call_function("approx_top_k_combine", col("summary"), sketch_size)
    frequent_songs = call_function("approx_top_k_estimate", col("summary"), max_songs)
    return (
        plays.filter("song_id IS NOT NULL")
        .select("song_id", (spark_partition_id() % _MERGE_GROUPS).alias("group"))
        .groupBy("group")
        .agg(partial_sketch.alias("summary"), row_count("total_plays"))
        # Group by a constant so empty input yields no rows; a global merge would fail on it.
        .groupBy(lit("all"))
        .agg(merged_sketch.alias("summary"), *sums("total_plays"))
        .select(inline(frequent_songs).alias("song_id", "approx_plays"), "total_plays")
        .filter(col("approx_plays") >= col("total_plays") * (share - error / 2))
    )


def estimate_duration_quantiles(
    plays: DataFrame, rank_error: float = 0.0002
) -> DataFrame:
    """Estimate the p50, p90 and p99 play duration per device and ``completed`` flag."""
    quantiles = percentile_approx(
        "duration_ms", list(QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        plays.filter("duration_ms IS NOT NULL")
        .groupBy("device", "completed")
        .agg(
            row_count(), *[quantiles[i].alias(name) for i, name in enumerate(QUANTILES)]
        )
    )
