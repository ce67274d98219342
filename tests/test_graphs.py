"""Validate graph algorithms and audience similarity against brute-force implementations."""

import itertools
import random
from fractions import Fraction

import numpy as np
import pytest

from playtally.operators.graphs import connected_components, compute_pagerank
from playtally.operators.similarity import generate_candidate_pairs, find_similar_songs
from playtally.plans.songs import song_flow_rank
from playtally.plans.sql import load_sql
from tests.support import assert_same_rows, rows_of, run_sql, make_df_from_tuples


def solve_stationary_distribution(nodes, edges, damping=0.85):
    """Compute PageRank scores by solving the linear system directly."""
    node_index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[node_index[source], node_index[target]] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - damping * transition_matrix.T, teleport
            ),
        )
    )


def test_flow_rank_matches_stationary_distribution(spark, awkward_dir):
    edges = run_sql(awkward_dir, load_sql("transition_counts")).fetchall()
    songs_sql = """
        SELECT DISTINCT song_id FROM song_plays
        WHERE song_id IS NOT NULL AND user_id IS NOT NULL AND event_time IS NOT NULL"""
    songs = [song for (song,) in run_sql(awkward_dir, songs_sql).fetchall()]

    def count_transitions(song, endpoint_index):
        return sum(edge[2] for edge in edges if edge[endpoint_index] == song)

    scores = solve_stationary_distribution(songs, edges)
    expected = [
        (song, scores[song], count_transitions(song, 1), count_transitions(song, 0))
        for song in songs
    ]
    assert_same_rows(song_flow_rank(spark, awkward_dir), expected)


def test_salting_hub_edges_does_not_change_pagerank(spark):
    nodes = ["hub", "alone", *"abcdefgh"]
    edges = [("hub", leaf, weight) for weight, leaf in enumerate(nodes[2:], 1)] + [
        ("a", "hub", 2)
    ]
    scores_df = compute_pagerank(
        make_df_from_tuples(spark, zip(nodes), "node string"),
        make_df_from_tuples(
            spark, edges, "source string, target string, weight bigint"
        ),
        edges_per_lane=3,
    )
    assert_same_rows(scores_df, solve_stationary_distribution(nodes, edges).items())


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(1).sample(range(100, 160), 60)
    edges = [
        *itertools.pairwise(chain),
        *[(99, leaf) for leaf in range(40)],
        (70, 70),
        (99, 0),
    ]
    expected = [(node, 0) for node in [*range(1, 40), 99]] + [
        (n, 100) for n in range(101, 160)
    ]
    assert (
        rows_of(connected_components(make_df_from_tuples(spark, edges, "a int, b int")))
        == expected
    )


@pytest.mark.parametrize(
    "min_shared, similarity", [(3, Fraction(1, 5)), (1, Fraction(1, 2))]
)
def test_similar_songs_match_brute_force_jaccard(
    spark, monkeypatch, min_shared, similarity
):
    monkeypatch.setattr("playtally.operators.similarity._BROAD", 20)
    monkeypatch.setattr("playtally.operators.similarity._LOOKUPS_PER_LANE", 50)
    rng = random.Random(3)
    audience_params = [(rng.choice([6, 20, 80]), rng.random()) for _ in range(70)]
    audiences = {
        f"S{song:02}": {
            f"U{user}" for user in range(num_users) if rng.random() < probability
        }
        | {""}
        for song, (num_users, probability) in enumerate(audience_params)
    }
    expected = [
        (
            a,
            b,
            len(users_a),
            len(users_b),
            len(users_a & users_b),
            len(users_a & users_b) / len(users_a | users_b),
        )
        for (a, users_a), (b, users_b) in itertools.combinations(audiences.items(), 2)
        if len(users_a & users_b)
        >= max(min_shared, similarity * len(users_a | users_b))
    ]
    user_songs = [
        (user, song) for song, users in audiences.items() for user in [*users, None]
    ]
    plays_df = make_df_from_tuples(
        spark, user_songs * 2, "user_id string, song_id string"
    )
    assert_same_rows(
        find_similar_songs(plays_df, min_shared, similarity, songs_per_lane=8), expected
    )


@pytest.mark.parametrize("accounts, fans", [(2, 1), (5, 13)])
def test_users_who_played_every_song_generate_no_candidate_pairs(spark, accounts, fans):
    user_songs = [
        (f"cafe {n}", f"S{song}") for song in range(500) for n in range(accounts)
    ]
    user_songs += [
        (f"fan {n} of {song}", f"S{song}") for song in range(500) for n in range(fans)
    ]
    user_songs_df = make_df_from_tuples(
        spark, user_songs, "user_id string, song_id string"
    )
    assert generate_candidate_pairs(
        user_songs_df, 3, Fraction(1, 5), songs_per_lane=64
    ).isEmpty()
