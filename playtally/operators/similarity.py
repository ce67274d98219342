"""Exact set similarity join on song audiences, without comparing all pairs of songs.

The sizes of two audiences determine their required overlap. Each audience is sorted by its
listeners' distinct song counts (``breadth``), and a suffix of the most active listeners, shorter
than the required overlap, is excluded. A similar pair must have the remaining overlap in its
prefixes. This is prefix filtering (Bayardo et al., 2007; Wang et al., 2012). The suffix includes
all broad (high-breadth) listeners where possible, so accounts that have played everything only
generate a candidate if they alone could make the pair similar. Verification then counts only the
candidates' suffixes, so each listener is counted once.

Verification costs one row per listener in the smaller song's suffix, so the broad listener
threshold depends on audience size. Moderately active listeners do not fill a popular song's
suffix, and a pair of such songs needs a quarter of its required overlap to become a candidate,
rather than one coincidental listener. Small audiences, where one listener is already a quarter,
are pruned with a bitmap filter (Sandes et al., 2017).
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    ceil,
    col,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from playtally.functions.measures import row_count
from playtally.operators.joins import join_without_broadcast
from playtally.operators.skew import HOT_ROWS, split_hot_keys
from playtally.session import get_shuffle_partitions
from playtally.sources.workspace import materialize

# A listener's songs are salted into buckets (``lane``) of about this size, spread across tasks.
SONGS_PER_BUCKET = 512

# A listener with more songs than this can count as broad: too costly for candidate generation.
_BROAD = 64
# A song's broad threshold is this many songs per listener, capped at ``_BROAD_LISTENER_THRESHOLD``.
_BROAD_PER_LISTENER = 16
_BROAD_LISTENER_THRESHOLD = 2048
# A song's audience is salted so that each task does about this many lookups to verify candidates.
_LOOKUPS_PER_LANE = 1_000_000
# Each listener sets one bit in one of these 64-bit words of an audience's bitmap.
_BITMAP_COLUMNS = [f"word_{index}" for index in range(4)]
# Larger audiences get no bitmap because it would be too saturated to prune any pairs.
_MAX_BITMAP_AUDIENCE = 128


def find_similar_songs(
    plays: DataFrame,
    min_shared: int = 3,
    min_similarity: Fraction = Fraction(1, 5),
    songs_per_lane: int = SONGS_PER_BUCKET,
) -> DataFrame:
    """Return all song pairs that meet the shared listener and Jaccard similarity thresholds."""
    if min_shared < 1 or not 0 < min_similarity <= 1:
        raise ValueError("expected min_shared >= 1 and 0 < min_similarity <= 1")
    user_songs = materialize(plays.select("user_id", "song_id").dropna().distinct())
    audiences = _build_ordered_audiences(user_songs).filter(col("size") >= min_shared)
    candidates = materialize(
        generate_candidate_pairs(
            audiences, min_shared, min_similarity, songs_per_lane, ordered=True
        )
    )

    lookups = _with_small_audience(candidates, audiences)
    large_audiences = audiences.withColumnRenamed("song_id", "large")
    suffix_overlaps = (
        join_without_broadcast(
            lookups, large_audiences, ["large", "user_id"], "left_semi"
        )
        .groupBy("small", "large")
        .agg(row_count("in_tail"))
    )
    overlap = col("shared_listeners")
    union_size = col("small_size") + col("large_size") - overlap
    similar_pairs = (
        join_without_broadcast(candidates, suffix_overlaps, ["small", "large"], "left")
        .withColumn("shared_listeners", col("counted") + zeroifnull("in_tail"))
        .filter(
            (overlap >= min_shared)
            & (overlap >= _ceil_product(union_size, min_similarity))
        )
    )
    small, large = [
        struct(col(side).alias("song"), col(f"{side}_size").alias("size"))
        for side in ("small", "large")
    ]
    first = least(small, large)
    second = greatest(small, large)
    return similar_pairs.select(
        first["song"].alias("song_a"),
        second["song"].alias("song_b"),
        first["size"].alias("listeners_a"),
        second["size"].alias("listeners_b"),
        overlap,
        (overlap / union_size).alias("similarity"),
    )


def generate_candidate_pairs(
    user_songs: DataFrame,
    min_shared: int,
    min_similarity: Fraction,
    songs_per_lane: int,
    ordered: bool = False,
) -> DataFrame:
    """Return a superset of the similar song pairs, as ``small`` and ``large`` by audience size.

    ``counted`` is the exact overlap among the small song's listeners with ``rest >= last_rest``.
    Set ``ordered`` if ``user_songs`` is already the output of ``_build_ordered_audiences``.
    """

    def compute_min_overlap(size_sum: Column) -> Column:
        jaccard_bound = _ceil_product(size_sum, min_similarity / (1 + min_similarity))
        return greatest(jaccard_bound, lit(min_shared))

    def compute_suffix_length(overlap: Column) -> Column:
        # A suffix shorter than ``overlap - 1`` requires several prefix matches instead of one.
        return least(overlap - 1, greatest(shiftright(overlap * 3, 2), "broad"))

    size = col("size")
    audiences = (
        user_songs if ordered else _build_ordered_audiences(user_songs)
    ).filter(size >= min_shared)
    num_buckets = ceil(col("breadth") / songs_per_lane)
    # The lowest overlap required by any pairing already filters out most highly active listeners.
    small_prefixes = audiences.filter(
        col("rest") > compute_suffix_length(compute_min_overlap(2 * size))
    ).withColumn("lane", pmod(xxhash64("song_id"), num_buckets))
    min_other_size = _ceil_product(size, min_similarity)
    large_prefixes = audiences.filter(
        col("rest") > compute_suffix_length(compute_min_overlap(size + min_other_size))
    ).withColumn("lane", explode(sequence(lit(0), num_buckets - 1)))

    def alias_side(df: DataFrame, side: str) -> DataFrame:
        stat_columns = "size", "rest", "broad", *_BITMAP_COLUMNS
        aliased_stats = [
            col(column).alias(f"{side}_{column}") for column in stat_columns
        ]
        return df.select("user_id", "lane", col("song_id").alias(side), *aliased_stats)

    def compute_max_overlap(side: str, other: str) -> Column:
        # Each bit set only in this song's bitmap implies a listener that the other song lacks.
        unshared_bits = sum(
            expr(f"bit_count({side}_{word} & ~{other}_{word})")
            for word in _BITMAP_COLUMNS
        )
        return col(f"{side}_size") - zeroifnull(unshared_bits)

    min_overlap = compute_min_overlap(col("small_size") + col("large_size"))
    suffix_length = compute_suffix_length(min_overlap)
    return (
        join_without_broadcast(
            alias_side(small_prefixes, "small"),
            alias_side(large_prefixes, "large"),
            ["user_id", "lane"],
        )
        .filter(
            "small_size < large_size OR (small_size = large_size AND small < large)"
        )
        .filter(col("small_size") >= min_overlap)
        .filter(compute_max_overlap("small", "large") >= min_overlap)
        .filter(compute_max_overlap("large", "small") >= min_overlap)
        .withColumn("broad", greatest("small_broad", "large_broad"))
        .filter(least("small_rest", "large_rest") > suffix_length)
        .groupBy("small", "large", "small_size", "large_size", "broad")
        .agg(row_count("counted"), F.min("small_rest").alias("last_rest"))
        .filter(col("counted") + suffix_length >= min_overlap)
        .drop("broad")
    )


def _with_small_audience(candidates: DataFrame, audiences: DataFrame) -> DataFrame:
    """Join each candidate to its small song's uncounted listeners, salting to bound task size."""
    num_buckets = least(
        ceil(F.sum("small_size") / _LOOKUPS_PER_LANE), F.max("small_size")
    )
    max_last_rest = F.max("last_rest").alias("reach")
    bucket_counts = materialize(
        candidates.groupBy("small").agg(num_buckets.alias("lanes"), max_last_rest)
    )
    salted_listeners = (
        join_without_broadcast(
            audiences.withColumnRenamed("song_id", "small"), bucket_counts, ["small"]
        )
        .filter("rest < reach")
        .select(
            "small", "user_id", "rest", pmod(xxhash64("user_id"), "lanes").alias("lane")
        )
    )
    bucket_ids = explode(sequence(lit(0), col("lanes") - 1))
    # The join's output is much larger than its input, so AQE must not coalesce its partitions.
    replicated_candidates = (
        join_without_broadcast(candidates, bucket_counts, ["small"])
        .withColumn("lane", bucket_ids)
        .repartition(get_shuffle_partitions(audiences.sparkSession), "small", "lane")
    )
    return join_without_broadcast(
        replicated_candidates, salted_listeners, ["small", "lane"]
    ).filter("rest < last_rest")


def _build_ordered_audiences(user_songs: DataFrame) -> DataFrame:
    """Add each listener's song count (``breadth``) and audience statistics, then materialize.

    Single-song listeners count toward the statistics but are dropped from the output. A hot song's
    listeners are pre-aggregated by breadth, so its full audience is never sorted or shuffled to
    a single task.
    """
    song_counts = materialize(user_songs.groupBy("user_id").agg(row_count("breadth")))
    bit_index = pmod(F.hash("user_id"), lit(64 * len(_BITMAP_COLUMNS)))
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index % 64)
    bitmap = {
        word: when(shiftright(bit_index, 6) == word_index, bit_mask).otherwise(0)
        for word_index, word in enumerate(_BITMAP_COLUMNS)
    }
    regular_rows, hot_song_rows = split_hot_keys(user_songs, "song_id", HOT_ROWS)
    with_breadth = join_without_broadcast(regular_rows, song_counts, ["user_id"])
    audiences = _with_audience_stats(
        with_breadth.withColumns({"count": lit(1), **bitmap})
    )
    if hot_song_rows is not None:
        with_breadth = materialize(
            join_without_broadcast(hot_song_rows, song_counts, ["user_id"])
        )
        null_bitmap = dict.fromkeys(_BITMAP_COLUMNS, lit(None).cast("bigint"))
        histogram = (
            with_breadth.groupBy("song_id", "breadth")
            .agg(row_count("count"))
            .withColumns(null_bitmap)
        )
        hot_audiences = join_without_broadcast(
            with_breadth, _with_audience_stats(histogram), ["song_id", "breadth"]
        )
        audiences = audiences.unionByName(hot_audiences)
    return materialize(audiences.filter("breadth > 1"))


def _with_audience_stats(listeners: DataFrame) -> DataFrame:
    """Add per-song audience statistics to rows that each represent ``count`` listeners.

    ``size`` is the audience size, ``rest`` counts listeners with at least this row's ``breadth``,
    ``broad`` counts broad listeners, and ``_BITMAP_COLUMNS`` hold the audience's bitmap.
    """
    breadth_window = Window.partitionBy("song_id").orderBy(desc("breadth"))
    song_window = breadth_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    scaled_threshold = least(
        col("size") * _BROAD_PER_LISTENER, lit(_BROAD_LISTENER_THRESHOLD)
    )
    is_broad = col("breadth") > greatest(scaled_threshold, lit(_BROAD))
    has_bitmap = col("size") <= _MAX_BITMAP_AUDIENCE
    totals = {
        "size": F.sum("count").over(song_window),
        "rest": F.sum("count").over(breadth_window),
    }
    size_dependent_stats = {
        "broad": F.sum(when(is_broad, col("count")).otherwise(0)).over(song_window),
        **{
            word: when(has_bitmap, bit_or(word).over(song_window))
            for word in _BITMAP_COLUMNS
        },
    }
    return listeners.withColumns(totals).withColumns(size_dependent_stats).drop("count")


def _ceil_product(count: Column, factor: Fraction) -> Column:
    """Compute ``ceil(count * factor)`` using integer arithmetic only."""
    scaled = count * factor.numerator + (factor.denominator - 1)
    return call_function("div", scaled, lit(factor.denominator))
