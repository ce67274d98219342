"""Test that PageRank converges in few iterations, uses few tasks and avoids broadcasts."""

from playtally.operators import flow, graphs
from playtally.session import compute_task_count
from playtally.sources.workspace import materialize
from tests.support import assert_same_rows, make_timestamp, make_lake_df, stored


def test_pagerank_converges_early_on_cycle_without_broadcasts(
    spark, monkeypatch, broadcasting_steps
):
    original_walk, calls = graphs._walk, []

    def spy_walk(*args):
        calls.append(args)
        return original_walk(*args)

    monkeypatch.setattr(graphs, "_walk", spy_walk)
    plays = make_lake_df(
        spark,
        [stored(song, make_timestamp(minute)) for minute, song in enumerate("ABCB")],
    )
    ranked = materialize(flow.compute_song_pagerank(plays))
    assert_same_rows(
        ranked, [("A", 0.05, 0, 1), ("B", 18 / 37, 2, 1), ("C", 0.95 - 18 / 37, 1, 1)]
    )
    assert len(calls) < 6
    assert not broadcasting_steps


def test_extrapolation_is_disabled_after_ineffective_attempt():
    extrapolator = graphs._PowerExtrapolator(0.5)
    residuals = 1.0, 0.5, 0.01, 0.005, 0.004, 0.002, 0.001
    assert [residual for residual in residuals if extrapolator.is_due(residual)] == [
        0.5,
        0.005,
    ]


def test_task_count_exceeds_cores_only_when_rows_per_task_limit_is_exceeded(spark):
    cores = spark.sparkContext.defaultParallelism
    task_counts = [
        compute_task_count(spark, rows_per_core * cores, 10**6)
        for rows_per_core in (0, 10**5, 10**6, 10**7)
    ]
    assert task_counts == [1, cores, cores, 10 * cores]
