"""The two codebooks of an inverted multi-index (Babenko and Lempitsky, 2012)."""

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np

_KMEANS_ITERATIONS = 10
_POINT_BATCH_SIZE = 2048


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to avoid overflow and underflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit length, so Euclidean and cosine distance give the same ranking."""
    return vectors / l2_norms(vectors)[:, None]


class ProductQuantiser:
    """One codebook per half of a normalised vector. A cell id encodes a pair of centroids."""

    def __init__(self, sample: np.ndarray, centroids: int):
        self.codebooks = [
            _k_means(subvectors, centroids) for subvectors in _split_subvectors(sample)
        ]
        self.width = len(self.codebooks[1])
        self.n_cells = len(self.codebooks[0]) * self.width

    def distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return the squared distances from subvectors to centroids, one matrix per codebook."""
        return list(map(_squared_distances, _split_subvectors(vectors), self.codebooks))

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first_codes, second_codes = map(
            _nearest_centroids, _split_subvectors(vectors), self.codebooks
        )
        return first_codes * self.width + second_codes

    def traverse(
        self, first_dists: np.ndarray, second_dists: np.ndarray
    ) -> Iterator[int]:
        """Yield all cells in ascending order of one vector's summed subvector distances.

        Uses the multi-sequence algorithm. With both lists sorted, a pair can only follow its
        predecessor, so the heap holds at most one pair per row and unvisited cells cost nothing.
        """
        rows = np.argsort(first_dists, kind="stable")
        columns = np.argsort(second_dists, kind="stable")
        row_dists = first_dists[rows].tolist()
        column_dists = second_dists[columns].tolist()
        rows = (rows * self.width).tolist()
        columns = columns.tolist()
        heap = [(row_dists[0] + column_dists[0], 0, 0)]
        while heap:
            _, row, column = heappop(heap)
            yield rows[row] + columns[column]
            if column == 0 and row + 1 < len(rows):
                heappush(heap, (row_dists[row + 1] + column_dists[0], row + 1, 0))
            if column + 1 < len(columns):
                heappush(
                    heap, (row_dists[row] + column_dists[column + 1], row, column + 1)
                )


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(l2_normalise(vectors), 2, axis=1)


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.array_split(points, len(points) // _POINT_BATCH_SIZE + 1)
    return np.concatenate(
        [_squared_distances(batch, centroids).argmin(axis=1) for batch in batches]
    )


def _k_means(points: np.ndarray, n_clusters: int) -> np.ndarray:
    """Run Lloyd's algorithm, initialised with the first points, which arrive in hash order."""
    centroids = points[:n_clusters].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        cluster_sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        np.divide(sums, cluster_sizes, out=centroids, where=cluster_sizes > 0)
    return centroids
