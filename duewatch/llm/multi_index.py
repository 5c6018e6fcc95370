"""Cell assignment and traversal for an inverted multi-index (Babenko and Lempitsky, CVPR 2012).

Each half of a vector is quantised with its own codebook, and the pair of centroids identifies the
vector's cell. A few hundred centroids therefore define tens of thousands of cells.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np


@dataclass(frozen=True)
class Codebooks:
    """Centroids for each half of a vector. The pair `(i, j)` maps to cell `i * len(second) + j`."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, max_centroids: int) -> Self:
        """Fit up to `max_centroids` centroids for each half using k-means."""
        return cls(
            *(
                _fit_k_means(half, max_centroids)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    @property
    def cells(self) -> int:
        return len(self.first) * len(self.second)

    @property
    def dimension(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def cell_of(self, vectors: np.ndarray) -> np.ndarray:
        first_half, second_half = np.array_split(vectors, 2, axis=1)
        return _find_nearest_centroids(first_half, self.first) * len(
            self.second
        ) + _find_nearest_centroids(second_half, self.second)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells in ascending order of total distance from `query` to their two centroids.

        The distance is the negated inner product. With both codebooks sorted by distance, a pair
        only needs to be pushed once its predecessor has been popped, which keeps the heap small.
        """
        first_half, second_half = np.array_split(query, 2)
        row_dists, row_offsets = _rank_by_distance(
            self.first @ -first_half, len(self.second)
        )
        col_dists, col_offsets = _rank_by_distance(self.second @ -second_half, 1)
        heap = [(row_dists[0] + col_dists[0], 0, 0)]
        while heap:
            _, row, col = heapq.heappop(heap)
            yield row_offsets[row] + col_offsets[col]
            if col + 1 < len(col_offsets):
                heapq.heappush(
                    heap, (row_dists[row] + col_dists[col + 1], row, col + 1)
                )
            if col == 0 and row + 1 < len(row_offsets):
                heapq.heappush(heap, (row_dists[row + 1] + col_dists[0], row + 1, 0))


def _rank_by_distance(
    distances: np.ndarray, stride: int
) -> tuple[list[float], list[int]]:
    order = np.argsort(distances, kind="stable")
    return distances[order].tolist(), (order * stride).tolist()


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)


def _fit_k_means(
    points: np.ndarray, max_centroids: int, iterations: int = 12
) -> np.ndarray:
    unique_points = np.unique(points, axis=0)
    centroids = np.random.default_rng(0).permutation(unique_points)[:max_centroids]
    for _ in range(iterations):
        labels = _find_nearest_centroids(unique_points, centroids)
        cluster_sizes = np.bincount(labels, minlength=len(centroids))[:, None]
        sums = np.column_stack(
            [np.bincount(labels, coords, len(centroids)) for coords in unique_points.T]
        )
        np.divide(sums, cluster_sizes, out=centroids, where=cluster_sizes > 0)
    return centroids
