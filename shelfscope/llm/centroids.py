"""In-memory part of the vector index: balanced cluster centroids and a graph to search them."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

DEGREE = 16
BEAM_WIDTH = 12
# Maximum number of distances any step holds in memory at once.
_MAX_MATRIX_CELLS = 2**19
# Added to every squared distance so ratios stay finite when a point coincides with a centroid.
_EPSILON = 1e-6


class CentroidGraph:
    """Graph of balanced cluster centroids, each linked to its ``DEGREE`` nearest neighbours."""

    def __init__(self, centres: np.ndarray):
        self.centres = centres
        n_centroids = len(self.centres)
        neighbours = [
            np.argsort(self.distances(self.centres[batch]))[:, : DEGREE + 1].copy()
            for batch in _row_slices(n_centroids, n_centroids)
        ]
        # A ring through all centroids keeps the graph connected.
        self._links = np.column_stack(
            [np.concatenate(neighbours), np.roll(np.arange(n_centroids), 1)]
        )
        self._entries = np.arange(0, n_centroids, math.isqrt(n_centroids))

    @classmethod
    def fit(cls, sample: np.ndarray, n_clusters: int) -> CentroidGraph:
        """Fit a graph of at most ``n_clusters`` centroids to the distinct points of a sample."""
        sample = np.unique(sample.astype(np.float32), axis=0)
        initial_centroids = _bisect_clusters(
            sample, min(n_clusters, len(sample)), np.random.default_rng(0)
        )
        return cls(_refine_centroids(sample, np.array(list(initial_centroids))))

    def __len__(self) -> int:
        return len(self.centres)

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Compute the squared distance from each point to every centroid by brute force."""
        return _squared_distances(points.astype(np.float32), self.centres)

    def near(
        self, points: np.ndarray, ratio: float, nth: int = 1
    ) -> Iterator[np.ndarray]:
        """Yield the indices of the centroids near each point, nearest first.

        The search radius is ``ratio`` times the distance to the point's ``nth`` nearest centroid.
        """
        rank = min(nth, len(self)) - 1
        for batch in _row_slices(len(points), len(self)):
            for distances in self._search(
                points[batch].astype(np.float32), ratio**2, rank
            ):
                nearby = np.flatnonzero(
                    distances <= np.partition(distances, rank)[rank] * ratio**2
                )
                yield nearby[np.argsort(distances[nearby], kind="stable")]

    def _search(
        self, points: np.ndarray, squared_ratio: float, rank: int
    ) -> np.ndarray:
        """Run a beam search and return squared distances, infinite for unreached centroids.

        Expands every centroid that is within the ratio or among the ``BEAM_WIDTH`` nearest.
        """
        distances = np.full((len(points), len(self)), np.inf)
        expanded = np.zeros(distances.shape, bool)
        reached = np.zeros(distances.shape, bool)
        reached[:, self._entries] = True
        beam_rank = min(BEAM_WIDTH, len(self)) - 1
        while True:
            rows, centroid_ids = np.nonzero(reached & np.isinf(distances))
            if not len(rows):
                return distances
            for batch in _row_slices(len(rows), points.shape[1]):
                deltas = points[rows[batch]] - self.centres[centroid_ids[batch]]
                distances[rows[batch], centroid_ids[batch]] = (
                    np.einsum("ij,ij->i", deltas, deltas) + _EPSILON
                )
            ranked = np.sort(distances)
            thresholds = np.maximum(
                ranked[:, rank] * squared_ratio, ranked[:, beam_rank]
            )
            rows, centroid_ids = np.nonzero(
                (distances <= thresholds[:, None]) & ~expanded
            )
            expanded[rows, centroid_ids] = True
            reached[rows[:, None], self._links[centroid_ids]] = True


def _bisect_clusters(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield centroids by bisecting k-means, placing each split to balance the cluster sizes."""
    if n_clusters == 1:
        yield points.mean(axis=0)
        return
    split_index = len(points) * (n_clusters // 2) // n_clusters
    direction = np.subtract(*points[rng.choice(len(points), 2, replace=False)])
    for _ in range(4):
        low, high = np.split(points[np.argsort(points @ direction)], [split_index])
        direction = high.mean(axis=0) - low.mean(axis=0)
    yield from _bisect_clusters(low, n_clusters // 2, rng)
    yield from _bisect_clusters(high, n_clusters - n_clusters // 2, rng)


def _refine_centroids(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Refine centroids with k-means steps, since posting lists are filled by nearest centroid."""
    for _ in range(2):
        batches = _row_slices(len(points), len(centres))
        assignments = np.concatenate(
            [_squared_distances(points[batch], centres).argmin(1) for batch in batches]
        )
        sums = centres.copy()
        np.add.at(sums, assignments, points)
        counts = np.bincount(assignments, minlength=len(centres)) + 1
        centres = sums / counts.astype(np.float32)[:, None]
    return centres


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    squared_norms = (points**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1)
    return np.maximum(squared_norms - 2 * points @ centres.T, 0) + _EPSILON


def _row_slices(n_rows: int, n_cols: int) -> list[slice]:
    batch_size = max(_MAX_MATRIX_CELLS // n_cols, 1)
    return [slice(start, start + batch_size) for start in range(0, n_rows, batch_size)]
