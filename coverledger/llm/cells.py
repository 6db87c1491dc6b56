"""Partition the unit sphere into cells with spherical k-means and select the cells to probe for near-duplicates."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

_BLOCK_ROWS = 256
_ROUNDING_TOLERANCE = 1e-6
_FIT_TOLERANCE = 1e-4


@dataclass(frozen=True)
class CoarseQuantizer:
    """Centroids for subspaces of consecutive dimensions. A cell combines one centroid from each subspace.

    A single subspace is plain spherical k-means. With more, the cell count is the product of their centroid counts
    (Babenko and Lempitsky, "The inverted multi-index", 2012), so it can scale with the data without growing the model.
    """

    centres: tuple[np.ndarray, ...]

    @classmethod
    def fit(cls, points: np.ndarray, n_cells: int, max_centres: int) -> CoarseQuantizer:
        """Fit about ``n_cells`` cells to shuffled unit vectors, with up to ``max_centres`` centroids per subspace."""
        n_subspaces = 1
        while max_centres**n_subspaces < n_cells and n_subspaces < points.shape[1]:
            n_subspaces += 1
        n_centroids = min(math.ceil(n_cells ** (1 / n_subspaces)), max_centres)
        return cls(
            tuple(
                spherical_kmeans(subvectors, n_centroids)
                for subvectors in np.array_split(points, n_subspaces, axis=1)
            )
        )

    @property
    def width(self) -> int:
        """The total number of dimensions."""
        return sum(centroids.shape[1] for centroids in self.centres)

    def nearest(self, points: np.ndarray, k: int) -> np.ndarray:
        """Return up to ``k`` nearest cells for each point, starting with its home (nearest) cell."""
        cells = np.zeros((len(points), 1), np.int64)
        scores = np.zeros((len(points), 1))
        for subvectors, centroids in zip(
            np.array_split(points, len(self.centres), axis=1), self.centres
        ):
            centroid_ids, cosines = _top_k(subvectors @ centroids.T, k)
            candidate_cells = (
                cells[:, :, None] * len(centroids) + centroid_ids[:, None]
            ).reshape(len(points), -1)
            top_indices, scores = _top_k(
                (scores[:, :, None] + cosines[:, None]).reshape(len(points), -1), k
            )
            cells = np.take_along_axis(candidate_cells, top_indices, axis=1)
        return cells

    def within_reach(
        self, points: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's home cell and a mask of the cells it must probe for full recall.

        Requires a single subspace. The distances from two similar points to a cell boundary between them sum to at
        most their distance from each other, so one of them lies within half that distance of the boundary.
        """
        (centroids,), margin = self.centres, math.sqrt(max(2 - 2 * threshold, 0)) / 2
        cosines = points @ centroids.T
        home_cells = cosines.argmax(axis=1)
        centroid_distances = np.sqrt(
            np.maximum(2 - 2 * centroids[home_cells] @ centroids.T, 0)
        )
        return (
            home_cells,
            cosines.max(axis=1, keepdims=True) - cosines
            <= margin * centroid_distances + _ROUNDING_TOLERANCE,
        )

    def recall(self, points: np.ndarray, threshold: float, probes: int) -> float:
        """Estimate recall with ``probes`` cells on the hardest pairs: synthetic neighbours exactly at the threshold."""
        orthogonal = np.random.default_rng(0).normal(size=points.shape)
        orthogonal -= points * (orthogonal * points).sum(axis=1, keepdims=True)
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), _ROUNDING_TOLERANCE
        )
        neighbours = (
            threshold * points + math.sqrt(max(1 - threshold**2, 0)) * orthogonal
        )
        point_cells = self.nearest(points, probes)
        neighbour_cells = self.nearest(neighbours, probes)
        return float(
            (
                (point_cells == neighbour_cells[:, :1])
                | (neighbour_cells == point_cells[:, :1])
            )
            .any(axis=1)
            .mean()
        )


def spherical_kmeans(points: np.ndarray, n_clusters: int) -> np.ndarray:
    """Fit up to ``n_clusters`` unit centroids, iterating until convergence. ``points`` must be in random order."""
    centroids = points[:n_clusters].copy()
    score = -np.inf
    while True:
        sums = np.zeros_like(centroids)
        for start in range(0, len(points), _BLOCK_ROWS):
            block = points[start : start + _BLOCK_ROWS]
            np.add.at(sums, (block @ centroids.T).argmax(axis=1), block)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
        prev_score = score
        score = norms.sum() / len(points)
        if score - prev_score < _FIT_TOLERANCE:
            return centroids


def _top_k(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of the ``k`` largest entries in each row, in descending order."""
    indices = np.argpartition(-values, min(k, values.shape[1]) - 1, axis=1)[:, :k]
    indices = np.take_along_axis(
        indices,
        np.argsort(-np.take_along_axis(values, indices, axis=1), axis=1),
        axis=1,
    )
    return indices, np.take_along_axis(values, indices, axis=1)
