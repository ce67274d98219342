"""Song recommendations based on recent popularity and each listener's artist affinity.

A song's popularity (``appeal``) is its time-decayed share of the audience. A listener's affinity
for an artist (``leaning``) is the ratio of the artist's songs they have heard to the number
expected for an equally active listener, shrunk toward 1 by a gamma prior fitted to the play
history. The score is popularity times affinity.

The top unheard songs are computed exactly without scoring every user-song pair. Within an artist,
songs rank by popularity. The same holds across all artists a listener has not heard, since they
share one affinity. Each ranking therefore only needs to be read deep enough to skip the songs
already heard. The second ranking gives a lower bound on the qualifying scores, and artists whose
best song scores below that bound are pruned.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    unix_seconds,
    when,
    xxhash64,
    zeroifnull,
)

from playtally.functions.measures import row_count
from playtally.functions.time import WEEK, timestamp_literal, to_seconds
from playtally.operators.audience import filter_identified_plays
from playtally.operators.joins import join_without_broadcast, union_by_name
from playtally.operators.ranking import (
    desc_with_tie_breaks,
    top_n_per_group,
    with_row_number,
)
from playtally.sources.workspace import materialize

DEFAULT_TOP_K = 10

_USER_SONG_KEYS = ["user_id", "song_id"]
# Lower bound on the time-decayed weight, so that every song has nonzero popularity.
_MIN_WEIGHT = 1e-6
# Upper bound on the prior shape, also used when the history shows no artist affinity.
_MAX_PRIOR_SHAPE = 100.0
_RANKS_PER_ROW = 1024
_SALTED_RANK_KEYS = ["place", "lane"]
_READERS_PER_LANE = 100_000
# Any chart beyond this limit has less than 0.1% of the listener rows.
_MAX_SALTED_CHARTS = 1000


def recommend(
    plays: DataFrame,
    cutoff: datetime,
    size: int = DEFAULT_TOP_K,
    half_life: timedelta = WEEK,
) -> DataFrame:
    """Return each listener's top ``size`` unheard songs, using only plays before ``cutoff``."""
    history = _get_play_history(plays, cutoff)
    age = unix_seconds(timestamp_literal(cutoff)) - unix_seconds(F.max("event_time"))
    weight = greatest(F.pow(lit(0.5), age / to_seconds(half_life)), lit(_MIN_WEIGHT))
    # Use decimal weights so that sums, and therefore ties, do not depend on row order.
    heard = materialize(
        history.groupBy(*_USER_SONG_KEYS).agg(
            weight.cast("decimal(8,7)").alias("weight")
        )
    )
    songs = _rank_songs(history, heard)

    heard_songs = join_without_broadcast(heard, songs, ["song_id"])
    user_artist_counts = materialize(
        heard_songs.groupBy("user_id", "act").agg(row_count("known"))
    )
    user_totals = user_artist_counts.groupBy("user_id").agg(
        F.sum("known").alias("breadth")
    )
    listeners = materialize(_with_score_lower_bound(user_totals, songs, size))
    artist_aggs = F.sum("reach").alias("act_reach"), F.max("appeal").alias(
        "best_appeal"
    )
    artists = materialize(songs.groupBy("act").agg(*artist_aggs))
    prior = _fit_prior(user_artist_counts, listeners, songs, artists)

    expected = col("breadth") * col("act_reach")
    affinity = greatest((col("known") + prior) / (expected + prior), lit(1.0))
    affinities = materialize(
        join_without_broadcast(
            join_without_broadcast(user_artist_counts, listeners, ["user_id"]),
            artists,
            ["act"],
        )
        .filter(col("best_appeal") * affinity >= col("floor"))
        .select("user_id", "act", "known", "floor", affinity.alias("leaning"))
    )
    default_affinities = listeners.withColumns(
        {"known": col("breadth"), "leaning": lit(1.0)}
    )
    candidates = union_by_name(
        _join_top_candidates(
            affinities, songs.withColumnRenamed("act_place", "place"), ["act"], size
        ),
        _join_top_candidates(
            default_affinities,
            songs.withColumnRenamed("overall_place", "place"),
            [],
            size,
        ),
    )
    score = col("appeal") * col("leaning")
    scored = candidates.filter(score >= col("floor")).select(
        *_USER_SONG_KEYS, score.alias("score")
    )
    return _best_unheard(scored, heard, size)


def recommend_by_popularity(
    plays: DataFrame, cutoff: datetime, size: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return a baseline: each listener's top unheard songs by listener count before ``cutoff``."""
    heard = materialize(
        _get_play_history(plays, cutoff).select(*_USER_SONG_KEYS).distinct()
    )
    songs = heard.groupBy("song_id").agg(row_count().cast("double").alias("score"))
    chart = with_row_number(
        songs, [], desc_with_tie_breaks("score", "song_id"), "place"
    )
    listeners = heard.groupBy("user_id").agg(row_count("known"))
    candidates = _join_top_candidates(listeners, chart, [], size).select(
        *_USER_SONG_KEYS, "score"
    )
    return _best_unheard(candidates, heard, size)


def count_hits(plays: DataFrame, cutoff: datetime, **lists: DataFrame) -> DataFrame:
    """Return one row counting each named list's user-song pairs played at or after ``cutoff``."""
    holdout = (
        plays.filter(col("event_time") >= timestamp_literal(cutoff))
        .select(*_USER_SONG_KEYS)
        .distinct()
    )
    labeled = union_by_name(
        *[
            df.select(*_USER_SONG_KEYS, lit(name).alias("list"))
            for name, df in lists.items()
        ]
    )
    hits = join_without_broadcast(labeled, holdout, _USER_SONG_KEYS, "left_semi")
    return hits.agg(*[count_if(col("list") == name).alias(name) for name in lists])


def _get_play_history(plays: DataFrame, cutoff: datetime) -> DataFrame:
    before_cutoff = filter_identified_plays(plays).filter(
        col("event_time") < timestamp_literal(cutoff)
    )
    return before_cutoff.filter("song_id IS NOT NULL")


def _rank_songs(history: DataFrame, heard: DataFrame) -> DataFrame:
    """Compute each song's artist key, ``reach`` and ``appeal`` shares, and popularity ranks.

    The key (``act``) hashes the song's most frequent artist name, or its ID if it has no artist.
    """
    artist_counts = (
        history.filter("artist != ''").groupBy("song_id", "artist").agg(row_count())
    )
    primary_artists = top_n_per_group(
        artist_counts, ["song_id"], desc_with_tie_breaks("plays", "artist"), 1
    )
    agg_exprs = [row_count("listeners"), F.sum("weight").cast("double").alias("weight")]
    song_stats = heard.groupBy("song_id").agg(*agg_exprs)
    totals = heard.agg(*agg_exprs).first()
    songs = join_without_broadcast(
        song_stats, primary_artists, ["song_id"], "left"
    ).select(
        "song_id",
        xxhash64("artist", when(col("artist").isNull(), col("song_id"))).alias("act"),
        (col("listeners") / totals.listeners).alias("reach"),
        (col("weight") / totals.weight).alias("appeal"),
    )
    order = desc_with_tie_breaks("appeal", "song_id")
    ranked_by_artist = with_row_number(songs, ["act"], order, "act_place")
    return materialize(with_row_number(ranked_by_artist, [], order, "overall_place"))


def _with_score_lower_bound(
    listeners: DataFrame, songs: DataFrame, size: int
) -> DataFrame:
    """Add ``floor``, a score that at least ``size`` unheard songs reach, or 0 if too few exist.

    Affinity is at least 1, so the popularity at rank ``breadth + size`` is a valid lower bound.
    """
    lower_bounds = songs.select(
        (col("overall_place") - size).alias("breadth"), "appeal"
    )
    joined = join_without_broadcast(listeners, lower_bounds, ["breadth"], "left")
    return joined.select(*listeners.columns, zeroifnull("appeal").alias("floor"))


def _fit_prior(
    user_artist_counts: DataFrame,
    listeners: DataFrame,
    songs: DataFrame,
    artists: DataFrame,
) -> float:
    """Estimate the shape of the gamma prior by the method of moments.

    With affinities of mean 1 and shape ``k``, two songs heard by one listener share an artist
    ``1 + 1 / k`` times as often as expected by chance.
    """

    def count_ordered_pairs(name: str):
        return col(name).cast("double") * (col(name) - 1)

    terms = union_by_name(
        user_artist_counts.select(count_ordered_pairs("known").alias("observed")),
        listeners.select(count_ordered_pairs("breadth").alias("possible")),
        artists.select((col("act_reach") ** 2).alias("chance")),
        songs.select((-(col("reach") ** 2)).alias("chance")),
    )
    pairs = terms.agg(
        *[zeroifnull(F.sum(name)).alias(name) for name in terms.columns]
    ).first()
    expected = pairs.possible * pairs.chance
    if not 0 < expected < pairs.observed:
        return _MAX_PRIOR_SHAPE
    return min(float(f"{expected / (pairs.observed - expected):.6g}"), _MAX_PRIOR_SHAPE)


def _join_top_candidates(
    listeners: DataFrame, chart: DataFrame, keys: Sequence[str], size: int
) -> DataFrame:
    """Join each listener to the top ``known + size`` ranks, enough for ``size`` unheard songs.

    Every listener of a chart joins to its top ranks, which skews the join. For charts with many
    listeners, the join key is salted (``lane``) and the top ranks are replicated to each bucket.
    """
    max_rank = col("known") + size
    start_rank = col("first_place")
    rank = col("place")
    end_rank = least(start_rank + _RANKS_PER_ROW - 1, max_rank)
    start_ranks = sequence(lit(1), max_rank, lit(_RANKS_PER_ROW))

    chart_id = xxhash64(lit(0), *keys).alias("chart")
    bucket_counts = listeners.groupBy(chart_id).agg(
        ceil(row_count() / _READERS_PER_LANE).alias("lanes")
    )
    skewed_charts = (
        bucket_counts.filter("lanes > 1")
        .orderBy(desc("lanes"))
        .take(_MAX_SALTED_CHARTS)
    )
    buckets_by_chart = create_map(
        *[lit(n).cast("bigint") for row in skewed_charts for n in row]
    )
    chart_buckets = buckets_by_chart[chart_id] if skewed_charts else lit(None)
    num_buckets = coalesce(when(rank <= _RANKS_PER_ROW, chart_buckets), lit(1))
    salted_listeners = (
        listeners.withColumn("first_place", explode(start_ranks))
        .withColumn("place", explode(sequence(start_rank, end_rank)))
        .withColumn("lane", pmod(xxhash64("user_id"), num_buckets) + 1)
    )
    replicated_chart = chart.withColumn("lane", explode(sequence(lit(1), num_buckets)))
    return join_without_broadcast(
        salted_listeners, replicated_chart, [*keys, *_SALTED_RANK_KEYS]
    )


def _best_unheard(scored: DataFrame, heard: DataFrame, size: int) -> DataFrame:
    pairs = union_by_name(
        scored, heard.select(*_USER_SONG_KEYS, lit(True).alias("heard"))
    ).groupBy(*_USER_SONG_KEYS)
    candidates = pairs.agg(F.max("score").alias("score"), count("heard").alias("heard"))
    unheard = candidates.filter("heard = 0")
    top_songs = top_n_per_group(
        unheard, ["user_id"], desc_with_tie_breaks("score", "song_id"), size
    )
    return top_songs.select("user_id", "rank", "song_id", "score")
