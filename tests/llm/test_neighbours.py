"""Test approximate nearest-neighbour search against brute force."""

import numpy as np
import pytest

from playtally.llm.neighbours import build_index, find_nearest_neighbours
from playtally.llm.quantiser import ProductQuantiser
from tests.llm.support import with_extra_columns
from tests.support import assert_same_rows, rows_of, make_df_from_tuples

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def search(spark, rows, query_filter="true", **index_options):
    vectors_df = with_extra_columns(
        make_df_from_tuples(spark, rows, VECTOR_SCHEMA), "cell shard score query_id"
    )
    index = build_index(vectors_df, **index_options)
    return index, rows_of(
        find_nearest_neighbours(index, vectors_df.filter(query_filter))
    )


def test_cells_are_traversed_by_ascending_summed_distance():
    points = np.random.default_rng(1).normal(size=(300, 7))
    quantiser = ProductQuantiser(points, 9)
    first_distances, second_distances = (
        distances[0] for distances in quantiser.distances(points[:1])
    )
    expected = np.argsort(
        np.add.outer(first_distances, second_distances).ravel()
    ).tolist()
    assert list(quantiser.traverse(first_distances, second_distances)) == expected
    assert quantiser.cells(points[:1]).tolist() == expected[:1]


@pytest.mark.parametrize(
    "spread, most_cells", [(0.3, 0.25), (100, 0.8)], ids=["clustered", "even"]
)
def test_probing_subset_of_cells_achieves_high_recall(
    spark, monkeypatch, spread, most_cells
):
    monkeypatch.setattr("playtally.llm.neighbours._QUERIES_PER_BLOCK", 50)
    rng = np.random.default_rng(2)
    points = rng.normal(size=(40, 16)).repeat(100, axis=0) + spread * rng.normal(
        size=(4000, 16)
    )
    index, results = search(
        spark,
        enumerate(points.tolist()),
        "vec_id % 50 = 0",
        sample_rows=1500,
        shard_rows=300,
    )
    unit_vectors = points / np.linalg.norm(points, axis=1)[:, None]
    ground_truth = {
        query_id: np.argsort(-unit_vectors @ unit_vectors[query_id])[1:6]
        for query_id in range(0, 4000, 50)
    }
    assert [row[:2] for row in results] == [
        (query_id, rank) for query_id in ground_truth for rank in range(1, 6)
    ]
    assert (
        np.mean(
            [
                neighbour_id in ground_truth[query_id]
                for query_id, _, neighbour_id, _ in results
            ]
        )
        >= 0.93
    )
    assert [row[3] for row in results] == pytest.approx(
        [unit_vectors[r[0]] @ unit_vectors[r[2]] for r in results]
    )
    assert index.entries.count() == 4000
    assert index.depth <= most_cells * np.count_nonzero(index.cell_rows)


def test_recall_holds_when_every_sampled_vector_is_a_centroid(spark, monkeypatch):
    monkeypatch.setattr("playtally.llm.neighbours._ROWS_PER_CELL", 1)
    points = np.random.default_rng(4).normal(size=(4000, 64))
    _, results = search(
        spark, enumerate(points.tolist()), "vec_id % 10 = 0", sample_rows=64
    )
    unit_vectors = points / np.linalg.norm(points, axis=1)[:, None]
    ground_truth = {
        query_id: np.argsort(-unit_vectors @ unit_vectors[query_id])[1:6]
        for query_id in range(0, 4000, 10)
    }
    assert (
        np.mean(
            [
                neighbour_id in ground_truth[query_id]
                for query_id, _, neighbour_id, _ in results
            ]
        )
        >= 0.97
    )


def test_duplicate_vectors_are_split_across_shards_and_ties_break_by_lowest_id(spark):
    points = np.random.default_rng(3).normal(size=(900, 9))
    points[::3] = points[0]
    index, results = search(
        spark, enumerate(points.tolist()), "vec_id IN (6, 600)", shard_rows=50
    )
    assert [row[2] for row in results] == [0, 3, 9, 12, 15, 0, 3, 6, 9, 12]
    assert (
        max(count for _, count in index.entries.groupBy("shard").count().collect())
        < 100
    )


def test_ignores_invalid_vectors_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [np.nan, 1.0],
        [-np.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        (1, [1e300, 0.0]),
        *[(2, [3e-300, 4e-300])] * 9,
        (3, [-1.0, 0.0]),
        (None, [1.0, 1.0]),
    ]
    _, results = search(spark, [*rows, *enumerate(invalid_vectors, 10)])
    expected = [(1, 1, 2, 0.6), (1, 2, 3, -1.0), (2, 1, 1, 0.6), (2, 2, 3, -0.6)]
    assert_same_rows(results, [*expected, (3, 1, 2, -0.6), (3, 2, 1, -1.0)])


@pytest.mark.parametrize("rows", [[], [(1, [2.0])]])
def test_returns_no_neighbours_without_candidates(spark, rows):
    assert search(spark, rows)[1] == []
