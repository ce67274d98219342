"""Song-to-song transition counts and the rankings derived from them."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, struct

from playtally.functions.measures import row_count, sums
from playtally.functions.time import add_duration
from playtally.operators.audience import select_song_starts
from playtally.operators.graphs import compute_pagerank
from playtally.operators.joins import join_without_broadcast, union_by_name
from playtally.operators.ranking import top_n_with_group_total
from playtally.operators.sequences import neighbours
from playtally.operators.sessions import SESSION_GAP
from playtally.operators.skew import HOT_ROWS, range_partition_and_sort, split_hot_keys
from playtally.sources.workspace import materialize


def transition_counts(
    plays: DataFrame, gap: timedelta = SESSION_GAP, hot_rows: int = HOT_ROWS
) -> DataFrame:
    """Count how often a listener followed one song with a different one within ``gap``.

    A typical listener's plays are sorted in one task, where duplicates end up adjacent and add no
    transition. Listeners with more than ``hot_rows`` rows are range-partitioned to avoid skew.
    """
    order_cols = ["event_time", "song_id"]
    regular_plays, hot_plays = split_hot_keys(
        select_song_starts(plays), "user_id", hot_rows
    )
    prev_play = lag(struct(*order_cols)).over(
        Window.partitionBy("user_id").orderBy(*order_cols)
    )
    pairs = regular_plays.select(
        prev_play.alias("before"), struct(*order_cols).alias("after")
    )
    if hot_plays is not None:
        sorted_hot = range_partition_and_sort(
            hot_plays.distinct(), "user_id", *order_cols
        )
        pairs = union_by_name(
            pairs, neighbours(sorted_hot, ["user_id"], order_cols, col("_slice"))
        )
    from_song = col("before.song_id")
    to_song = col("after.song_id")
    within_gap = col("after.event_time") <= add_duration("before.event_time", gap)
    return (
        pairs.filter(within_gap & (from_song != to_song))
        .groupBy(from_song.alias("song_id"), to_song.alias("next_song_id"))
        .agg(row_count("transitions"))
    )


def get_top_next_songs(plays: DataFrame, n: int = 5) -> DataFrame:
    """Return each song's ``n`` most frequent next songs, with their transition probabilities."""
    counts = transition_counts(plays)
    probability = (col("transitions") / col("group_total")).alias("probability")
    return top_n_with_group_total(
        counts, ["song_id"], "transitions", ["next_song_id"], n
    ).select("song_id", "rank", "next_song_id", "transitions", probability)


def compute_song_pagerank(plays: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each song's PageRank and weighted in- and out-degree in the transition graph."""
    edges = materialize(transition_counts(plays).toDF("source", "target", "weight"))
    node_weights = union_by_name(
        select_song_starts(plays).select(col("song_id").alias("node")).distinct(),
        edges.select(col("target").alias("node"), col("weight").alias("incoming")),
        edges.select(col("source").alias("node"), col("weight").alias("outgoing")),
    )
    degrees = materialize(
        node_weights.groupBy("node").agg(*sums("incoming", "outgoing")).fillna(0)
    )
    scores = compute_pagerank(degrees.select("node"), edges, damping)
    return join_without_broadcast(scores, degrees, ["node"]).withColumnRenamed(
        "node", "song_id"
    )
