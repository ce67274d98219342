"""Test that song similarity prunes pairs with incidental overlap before comparing audiences."""

import itertools
import random
from fractions import Fraction

import pytest

from playtally.operators import similarity
from playtally.operators.similarity import generate_candidate_pairs, find_similar_songs
from playtally.operators.skew import HOT_ROWS
from playtally.sources.workspace import materialize
from tests.costs import recording_writes, get_executed_plan_nodes, total
from tests.support import assert_same_rows, rows_of, make_df_from_tuples

USER_SONG_SCHEMA = "user_id string, song_id string"


@pytest.mark.parametrize(
    "songs, listeners, size, most", [(500, 400, 60, 300), (400, 400, 6, 40)]
)
def test_incidental_overlap_generates_few_candidate_pairs(
    spark, songs, listeners, size, most
):
    rng = random.Random(1)
    audiences = {
        f"S{song}": rng.sample(range(listeners), size // 2) for song in range(songs)
    }
    for song_index, audience in enumerate(audiences.values()):
        audience += [f"passer-by {song_index // 20}"]
        audience += [f"fan {n} of {song_index}" for n in range(size // 2 - 1)]
    audiences["twin"] = audiences["S0"]
    user_songs = [
        (f"U{user}", song) for song, users in audiences.items() for user in users
    ]
    user_songs += [
        (f"U{user}", f"rarity {n} of {user}")
        for user in range(listeners)
        for n in range(70)
    ]
    user_songs_df = make_df_from_tuples(
        spark, user_songs, "user_id string, song_id string"
    )
    candidates = rows_of(
        generate_candidate_pairs(user_songs_df, 3, Fraction(1, 5), 512),
        "small",
        "large",
    )
    assert ("S0", "twin") in candidates and len(candidates) < most


def test_counted_listeners_are_not_reshuffled_per_candidate_pair(spark):
    num_songs, num_listeners = 40, 60
    user_songs = [
        (f"U{user}", f"S{song}")
        for song in range(num_songs)
        for user in range(num_listeners)
    ]
    user_songs += [
        (f"U{user}", f"rarity {n} of {user}")
        for user in range(num_listeners)
        for n in range(user)
    ]
    with recording_writes() as plan_nodes:
        similar = materialize(
            find_similar_songs(make_df_from_tuples(spark, user_songs, USER_SONG_SCHEMA))
        )
    num_pairs = num_songs * (num_songs - 1) // 2
    assert rows_of(similar, "shared_listeners") == [(num_listeners,)] * num_pairs
    lookup_shuffle_records = total(
        plan_nodes, r"Exchange hashpartitioning\(large", "shuffleRecordsWritten"
    )
    assert 0 < lookup_shuffle_records < num_pairs * num_listeners / 2
    song_shuffle_records = total(
        plan_nodes, r"Exchange hashpartitioning\(song_id", "shuffleRecordsWritten"
    )
    assert 0 < song_shuffle_records < 2 * len(user_songs)
    assert total(plan_nodes, "BroadcastExchange") == 0


@pytest.mark.parametrize("hot_rows", [1, 20, HOT_ROWS])
def test_matches_brute_force_with_hot_keys_nulls_and_duplicates(
    spark, monkeypatch, hot_rows
):
    monkeypatch.setattr(similarity, "HOT_ROWS", hot_rows, raising=False)
    monkeypatch.setattr(similarity, "_BROAD", 15)
    monkeypatch.setattr(similarity, "_BROAD_PER_LISTENER", 1)
    rng = random.Random(5)
    audiences = {}
    for song in ["", "s1", *[f"S{i}" for i in range(60)]]:
        pool_size = rng.choice([5, 25, 90])
        sampled_listeners = {
            f"U{user}"
            for user in rng.sample(range(pool_size), rng.randint(1, pool_size))
        }
        exclusive_listeners = {f"fan {n} of {song}" for n in range(rng.randint(0, 4))}
        audiences[song] = sampled_listeners | exclusive_listeners | {""}
    expected = [
        (
            a,
            b,
            len(users_a),
            len(users_b),
            len(users_a & users_b),
            len(users_a & users_b) / len(users_a | users_b),
        )
        for (a, users_a), (b, users_b) in itertools.combinations(
            sorted(audiences.items()), 2
        )
        if len(users_a & users_b) >= 3
        and 5 * len(users_a & users_b) >= len(users_a | users_b)
    ]
    user_songs = [
        (user, song) for song, users in audiences.items() for user in [*users, None]
    ]
    user_songs += [*user_songs[::3], ("U1", None), (None, None)]
    assert_same_rows(
        find_similar_songs(make_df_from_tuples(spark, user_songs, USER_SONG_SCHEMA)),
        expected,
    )


def test_hot_song_listeners_are_not_shuffled_to_one_task(spark, monkeypatch):
    monkeypatch.setattr(similarity, "HOT_ROWS", 100, raising=False)
    user_songs = [
        (f"U{user}", song) for song in ("hit", "remix") for user in range(1000)
    ]
    with recording_writes() as plan_nodes:
        similar = find_similar_songs(
            make_df_from_tuples(spark, user_songs, USER_SONG_SCHEMA)
        )
    assert rows_of(similar, "shared_listeners") == [(1000,)]
    song_shuffle_records = total(
        plan_nodes,
        r"Exchange hashpartitioning\(song_id#\d+, \d",
        "shuffleRecordsWritten",
    )
    assert 0 < song_shuffle_records < 100


def test_incidental_pairs_with_unequal_audiences_are_pruned_before_shuffle(spark):
    rng = random.Random(7)
    audiences = [rng.sample(range(2000), size) for size in [40] * 150 + [120] * 6]
    audiences.append(audiences[-1][:24])
    user_songs = [
        (f"U{user}", f"S{song}")
        for song, users in enumerate(audiences)
        for user in users
    ]
    candidates = generate_candidate_pairs(
        make_df_from_tuples(spark, user_songs, USER_SONG_SCHEMA), 3, Fraction(1, 5), 512
    )
    assert ("S156", "S155") in [
        (pair.small, pair.large) for pair in candidates.collect()
    ]
    pair_exchange_pattern = r"Exchange hashpartitioning\(small"
    assert (
        0
        < total(
            get_executed_plan_nodes(candidates),
            pair_exchange_pattern,
            "shuffleRecordsWritten",
        )
        < 150
    )
