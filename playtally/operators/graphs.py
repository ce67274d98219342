"""Iterative graph algorithms. Each pass is materialized, so executor loss costs at most one."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from playtally.functions.measures import row_count, sum_where
from playtally.operators.joins import join_without_broadcast, union_by_name
from playtally.operators.skew import with_group_aggregate
from playtally.session import SHUFFLE_PARTITIONS_KEY, overriding, compute_task_count
from playtally.sources.workspace import (
    cached,
    materialize,
    materialize_with_metrics,
    scratch,
)

# A high-degree node's edges are salted into buckets of about this size to spread them over tasks.
EDGES_PER_BUCKET = 100_000

_STEPS_PER_PASS = 6
# Every task of every step adds driver overhead, so use a small number of large tasks.
_EDGES_PER_TASK = 2_000_000


def compute_pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    edges_per_lane: int = EDGES_PER_BUCKET,
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node`` by power iteration.

    With probability ``damping``, the random walk follows an edge (``source``, ``target``,
    ``weight``) chosen by weight. Otherwise, and always from a dangling node, it teleports to a
    random node. Iteration stops once the relative change in every score is within ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, got {damping}")
    out_stats = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("exit_weight"),
        ceil(row_count() / edges_per_lane).alias("lanes"),
    )
    node_stats, graph_metrics = materialize_with_metrics(
        join_without_broadcast(nodes, out_stats, ["node"], "left").fillna({"lanes": 1}),
        hubs=count_if(col("lanes") > 1),
    )
    # If no node needs salting, each step's output is already partitioned for the next join.
    keys = ["node", "lane"] if graph_metrics.hubs else ["node"]
    links = materialize(_links(node_stats, edges))
    num_partitions = compute_task_count(
        links.sparkSession, links.count(), _EDGES_PER_TASK
    )
    links = links.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
    # All steps have the same known size and no skew, so AQE would only add planning overhead.
    static_conf = {
        SHUFFLE_PARTITIONS_KEY: str(num_partitions),
        "spark.sql.adaptive.enabled": "false",
    }

    is_dangling = col("exit_weight").isNull().alias("dead_end")
    ranks = node_stats.select("node", "lanes", is_dangling, lit(1.0).alias("rank"))
    jump = 1 - damping
    propagated_rank = damping * sum_where(~col("dead_end"), "rank")
    metric_exprs = {
        "total": F.sum("rank"),
        "jump": try_divide(F.sum("rank") - propagated_rank, row_count()),
        "change": F.max(F.abs(col("rank") - col("previous")) / col("rank")),
    }
    extrapolator = _PowerExtrapolator(damping**_STEPS_PER_PASS)
    with overriding(links.sparkSession, static_conf), cached(
        links
    ), scratch() as checkpoints:
        while True:
            new_ranks = _walk(ranks, links, keys, damping, jump)
            new_ranks, metrics = materialize_with_metrics(new_ranks, **metric_exprs)
            if metrics.change is None or metrics.change <= tolerance:
                checkpoints.keep_only(new_ranks)
                return new_ranks.select(
                    "node", (col("rank") / metrics.total).alias("score")
                )
            if extrapolator.is_due(metrics.change):
                extrapolated = extrapolator.extrapolate(ranks, new_ranks)
                new_ranks, metrics = materialize_with_metrics(
                    extrapolated, jump=metric_exprs["jump"]
                )
            ranks, jump = checkpoints.keep_only(new_ranks), metrics.jump


class _PowerExtrapolator:
    """Power extrapolation (Haveliwala et al., 2003), applied while it speeds up convergence.

    In a small closed set of nodes, the error shrinks only by a factor of ``decay`` per pass, long
    after the rest has converged. The limit is estimated from the ranks before and after one pass.
    """

    def __init__(self, decay: float):
        self.decay, self.change = decay, math.inf
        self.taken, self.helps = False, True

    def is_due(self, change: float) -> bool:
        """Record the latest pass's ``change`` and return whether to extrapolate."""
        is_slow = change > 0.8 * self.decay * self.change
        self.helps = self.helps and not (self.taken and is_slow)
        self.taken, self.change = self.helps and is_slow, change
        return self.taken

    def extrapolate(self, before: DataFrame, after: DataFrame) -> DataFrame:
        """Estimate the converged ranks, with the teleport term ``jump`` as a lower bound."""
        start_ranks = before.select("node", col("rank").alias("start"))
        limit = (col("rank") - self.decay * col("start")) / (1 - self.decay)
        rank = greatest(limit, col("jump")).alias("rank")
        return join_without_broadcast(after, start_ranks, ["node"]).select(
            "node", "lanes", "dead_end", rank
        )


def _links(node_stats: DataFrame, edges: DataFrame) -> DataFrame:
    """Return edges with their salt bucket (``lane``) and transition probability (``chance``).

    Every node also gets a self-loop with a null ``chance``. It keeps nodes without incoming edges
    in the result and carries each node's own columns through the aggregation.
    """
    transitions = join_without_broadcast(
        edges.withColumnRenamed("source", "node"), node_stats, ["node"]
    ).select(
        "node",
        pmod(xxhash64("target"), col("lanes")).alias("lane"),
        "target",
        (col("weight") / col("exit_weight")).alias("chance"),
    )
    self_loops = node_stats.select(
        "node", lit(0).alias("lane"), col("node").alias("target")
    )
    return union_by_name(transitions, self_loops)


def _walk(
    ranks: DataFrame, links: DataFrame, keys: list[str], damping: float, jump: float
) -> DataFrame:
    """Run one pass of power iteration steps; ``previous`` holds the rank before the last step."""

    def self_loop_value(name: str) -> Column:
        return F.max(when(col("chance").isNull(), col(name)))

    salts = explode(sequence(lit(0), col("lanes") - 1))
    target = col("target").alias("node")
    incoming_rank = zeroifnull(F.sum(col("chance") * col("rank")))
    agg_exprs = [
        *[self_loop_value(name).alias(name) for name in ("lanes", "dead_end", "jump")],
        self_loop_value("rank").alias("previous"),
        (self_loop_value("jump") + damping * incoming_rank).alias("rank"),
    ]
    # Pass the teleport term as a column so the steps' generated code is the same in every pass.
    ranks = ranks.withColumn("jump", lit(jump))
    links = links.hint("merge")
    for _ in range(_STEPS_PER_PASS):
        ranks = (
            ranks.withColumn("lane", salts)
            .join(links, keys)
            .groupBy(target)
            .agg(*agg_exprs)
        )
    return ranks


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the minimum node in its connected component.

    ``links`` is a two-column edge list. Roots themselves get no row. Uses the alternating
    large-star/small-star algorithm (Kiveris et al., 2014): the number of passes is logarithmic in
    the path length, and the number of edges never increases.
    """
    node_cols = links.columns
    edges = links.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("root")
    )
    with scratch() as checkpoints:
        edges = materialize(edges.filter("node != root").distinct())
        while not _is_star_forest(edges):
            edges = checkpoints.keep_only(
                materialize(_small_star(materialize(_large_star(edges))))
            )
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.toDF("centre", "other").unionByName(
        edges.toDF("other", "centre")
    )
    return (
        with_group_aggregate(symmetric_edges, "centre", F.min, "other", "least")
        .filter("other > centre")
        .select(col("other").alias("node"), least("least", "centre").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    new_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    edges_with_min = with_group_aggregate(edges, "node", F.min, "root", "least")
    return edges_with_min.select(
        new_node.alias("node"), col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf connected to exactly one root."""
    endpoints = edges.select(
        posexplode(array("root", "node")).alias("has_root", "member")
    )
    degrees = endpoints.groupBy("member").agg(
        F.max("has_root").alias("has_root"), row_count("links")
    )
    return degrees.filter("has_root = 1 AND links > 1").isEmpty()
