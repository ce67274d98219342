"""Scenes: communities of songs with shared listeners, a proxy for the genre data that plays lack.

Listeners and songs form a bipartite graph, and each song starts in its own scene. Label
propagation alternates between listeners and songs, assigning each node to the scene where its edge
count most exceeds that expected from the scene's size (Barber and Clark, 2009). Once this
converges, whole scenes are merged (Liu and Murata, 2010). Both steps increase modularity. The
method determines the number of scenes automatically and never generates song pairs.
"""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from playtally.functions.measures import row_count, sums
from playtally.operators.charts import CHART_SIZE
from playtally.operators.joins import join_without_broadcast, union_by_name
from playtally.operators.ranking import top_n_with_group_total
from playtally.session import compute_task_count
from playtally.sources.workspace import (
    cached,
    materialize,
    materialize_with_metrics,
    scratch,
)

log = logging.getLogger(__name__)

# Approximate edges per salt bucket for high-degree nodes, such as hit songs and shared accounts.
_LINKS_PER_LANE = 50_000
_EDGES_PER_TASK = 1_000_000


class _CommunityAssignment(NamedTuple):
    """The ``scene`` assigned to each listener and song, and the resulting modularity."""

    users: DataFrame
    songs: DataFrame
    modularity: float


def find_scenes(plays: DataFrame, min_gain: float = 0.001) -> DataFrame:
    """Assign each song with listeners to a scene, identified by its top song by listener count.

    ``loyalty`` is the share of the song's listeners who belong to its scene: high for a song
    specific to the scene, low for a broadly popular hit. Iteration stops when modularity, which
    is at most 1, improves by less than ``min_gain``.
    """
    if min_gain <= 0:
        raise ValueError(f"min_gain must be positive, got {min_gain}")
    graph = _ListeningGraph(plays)
    with cached(graph.links["user"]), cached(graph.links["song"]), scratch() as scope:
        best = graph.settle(
            graph.songs.withColumn("scene", xxhash64("song_id")), min_gain
        )
        while (songs := graph.merge(best, min_gain)) is not None:
            merged = graph.settle(songs, min_gain)
            if merged.modularity - best.modularity < min_gain:
                break
            best = merged
            scope.keep_only(best.users, best.songs)
        scope.keep_only(best.songs)
    log.info("scenes settled at a modularity of %.3f", best.modularity)

    scenes = best.songs.groupBy("scene").agg(
        F.min(struct(-col("song_links"), "song_id"))["song_id"].alias("scene_id"),
        row_count("scene_songs"),
    )
    return join_without_broadcast(best.songs, materialize(scenes), ["scene"]).select(
        "song_id",
        "scene_id",
        "scene_songs",
        col("song_links").alias("listeners"),
        (col("inside") / col("song_links")).alias("loyalty"),
    )


def scene_charts(
    plays: DataFrame, scenes: DataFrame, size: int = CHART_SIZE
) -> DataFrame:
    """Return the most played songs in each scene, with their share of the scene's plays."""
    play_counts = plays.groupBy("song_id").agg(row_count("play_count"))
    with_scenes = join_without_broadcast(play_counts, scenes, ["song_id"])
    share = (col("play_count") / col("group_total")).alias("share")
    top_songs = top_n_with_group_total(
        materialize(with_scenes), ["scene_id"], "play_count", ["song_id"], size
    )
    return top_songs.select("scene_id", "rank", "song_id", "play_count", share)


class _ListeningGraph:
    """Bipartite graph with one edge per listener-song pair, annotated with both node degrees.

    The edges (``links``) are partitioned once by ``user`` and once by ``song``. Each iteration
    reuses that partitioning and shuffles a node's scene only to the partitions holding its edges.
    """

    def __init__(self, plays: DataFrame):
        pairs = plays.filter("user_id != '' AND song_id != ''").select(
            "user_id", "song_id"
        )
        distinct_pairs = materialize(pairs.distinct())
        users = materialize(
            distinct_pairs.groupBy("user_id").agg(row_count("user_links"))
        )
        self.songs = materialize(
            distinct_pairs.groupBy("song_id").agg(row_count("song_links"))
        )
        with_user_degree = join_without_broadcast(distinct_pairs, users, ["user_id"])
        edges = materialize(
            join_without_broadcast(with_user_degree, self.songs, ["song_id"])
        )
        self.total = max(edges.count(), 1)
        num_partitions = compute_task_count(
            plays.sparkSession, self.total, _EDGES_PER_TASK
        )
        self.links = {
            side: edges.withColumn(
                "lane", pmod(xxhash64("user_id", "song_id"), _salt_bucket_count(side))
            )
            .repartition(num_partitions, f"{side}_id", "lane")
            .sortWithinPartitions(f"{side}_id", "lane")
            for side in ("user", "song")
        }

    def settle(self, songs: DataFrame, min_gain: float) -> _CommunityAssignment:
        """Run label propagation, starting from the scenes in ``songs``, until modularity converges."""
        modularity = -1.0
        with scratch() as scope:
            while True:
                users = materialize(self._choose("user", "song", songs))
                reassigned_songs = self._choose("song", "user", users)
                songs, metrics = materialize_with_metrics(
                    reassigned_songs, modularity=self._excess_share()
                )
                scope.keep_only(users, songs)
                if metrics.modularity - modularity < min_gain:
                    return _CommunityAssignment(users, songs, metrics.modularity)
                modularity = metrics.modularity

    def merge(
        self, assignment: _CommunityAssignment, min_gain: float
    ) -> DataFrame | None:
        """Merge scenes and return the reassigned songs, or None if the gain is below ``min_gain``.

        A scene merges into the larger scene with the highest gain, unless that has its own target.
        """
        candidates = self._attractions(assignment).groupBy("scene")
        proposals = materialize(
            candidates.agg(F.max(struct("excess", "host")).alias("best"))
        )
        proposals = proposals.select("scene", "best.*")
        merges = join_without_broadcast(
            proposals, proposals.selectExpr("scene AS host"), ["host"], "left_anti"
        )
        merges, metrics = materialize_with_metrics(merges, gain=self._excess_share())
        if metrics.gain < min_gain:
            return None
        with_targets = join_without_broadcast(
            assignment.songs, merges, ["scene"], "left"
        )
        scene = coalesce("host", "scene").alias("scene")
        return materialize(with_targets.select("song_id", "song_links", scene))

    def _choose(self, side: str, other_side: str, other_nodes: DataFrame) -> DataFrame:
        """Assign each ``side`` node to the scene where its edges most exceed the expected count."""
        node_cols = [f"{side}_id", f"{side}_links"]
        sizes = other_nodes.groupBy("scene").agg(
            F.sum(f"{other_side}_links").alias("size")
        )
        with_scene_size = join_without_broadcast(
            other_nodes, materialize(sizes), ["scene"]
        )
        excess = col("inside") - col(f"{side}_links") * (col("size") / self.total)
        return (
            self._links_with(other_side, with_scene_size, "scene", "size")
            .groupBy(*node_cols, "scene", "size")
            .agg(row_count("inside"))
            .groupBy(*node_cols)
            .agg(F.max(struct(excess.alias("excess"), "scene", "inside")).alias("best"))
            .select(*node_cols, "best.*")
        )

    def _attractions(self, assignment: _CommunityAssignment) -> DataFrame:
        """Return merge candidates: a ``scene`` and larger ``host`` sharing more edges than expected."""
        members = union_by_name(assignment.users, assignment.songs).groupBy("scene")
        sizes = materialize(members.agg(*sums("user_links", "song_links")).fillna(0))
        size = (col("user_links") + col("song_links")).alias("size")
        sizes = sizes.select("scene", struct(size, *sizes.columns))

        smaller = least("first", "second")
        larger = greatest("first", "second")
        expected_out = smaller["user_links"] * (larger["song_links"] / self.total)
        expected_in = larger["user_links"] * (smaller["song_links"] / self.total)
        excess = (col("between") - expected_out - expected_in).alias("excess")
        user_edges = self._links_with(
            "user", assignment.users, col("scene").alias("home")
        )
        cross_scene_counts = (
            join_without_broadcast(
                user_edges,
                assignment.songs.selectExpr("song_id", "scene AS away"),
                ["song_id"],
            )
            .filter("home != away")
            .groupBy(
                least("home", "away").alias("low"),
                greatest("home", "away").alias("high"),
            )
            .agg(row_count("between"))
        )
        with_first_size = join_without_broadcast(
            cross_scene_counts, sizes.toDF("low", "first"), ["low"]
        )
        return (
            join_without_broadcast(
                with_first_size, sizes.toDF("high", "second"), ["high"]
            )
            .select(
                smaller["scene"].alias("scene"), larger["scene"].alias("host"), excess
            )
            .filter("excess > 0")
        )

    def _links_with(
        self, side: str, nodes: DataFrame, *columns: Column | str
    ) -> DataFrame:
        """Join ``columns`` from ``nodes`` onto each edge by its ``side`` endpoint."""
        salt = explode(sequence(lit(0), _salt_bucket_count(side) - 1)).alias("lane")
        replicated_nodes = nodes.select(f"{side}_id", salt, *columns)
        return join_without_broadcast(
            self.links[side], replicated_nodes, [f"{side}_id", "lane"]
        )

    def _excess_share(self) -> Column:
        return zeroifnull(F.sum("excess")) / self.total


def _salt_bucket_count(side: str) -> Column:
    return ceil(col(f"{side}_links") / _LINKS_PER_LANE)
