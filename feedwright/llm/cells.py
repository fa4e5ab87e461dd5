"""Spherical k-means and Voronoi cell assignment for near-duplicate vector search."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_KMEANS_ITERATIONS = 5
_MAX_SCORES_PER_BATCH = 2**21
_EPSILON = 1e-9


def normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalize nonzero, finite vectors of equal dimension into a float64 matrix."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def fit_centroids(sample: np.ndarray, max_cells: int, threshold: float) -> np.ndarray:
    """Fit up to ``max_cells`` unit centroids to a randomly ordered sample of unit vectors.

    Centroids are kept an angle of at least ``2 * arccos(threshold)`` apart. Otherwise a large
    near-duplicate cluster would get many centroids, and cell boundaries would split matching pairs.
    """
    max_cosine = 2 * threshold**2 - 1
    centroids = _select_separated_centroids(sample[:max_cells], max_cosine)
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        for batch in _split_row_batches(sample, len(centroids)):
            np.add.at(sums, (batch @ centroids.T).argmax(axis=1), batch)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = _select_separated_centroids(
            np.divide(sums, norms, out=centroids, where=norms > 0), max_cosine
        )
    return centroids


def find_nearest_cells(
    vectors: np.ndarray, centroids: np.ndarray, n_probes: int, threshold: float
) -> np.ndarray:
    """Return each unit vector's ``n_probes`` nearest cells, with -1 for any too far for a match."""
    max_distance = np.sqrt(2 - 2 * threshold)
    results = []
    for batch in _split_row_batches(vectors, len(centroids)):
        scores = batch @ centroids.T
        row_idx = np.arange(len(batch))
        best_cell = scores.argmax(axis=1)
        best_score = scores.max(axis=1)
        cells = np.empty((len(batch), n_probes), np.int32)
        for probe in range(n_probes):
            cell = scores.argmax(axis=1)
            separation = np.linalg.norm(centroids[best_cell] - centroids[cell], axis=1)
            cells[:, probe] = np.where(
                best_score - scores[row_idx, cell] <= max_distance * separation,
                cell,
                -1,
            )
            scores[row_idx, cell] = -np.inf
        results.append(cells)
    return np.concatenate(results)


def is_in_core(
    vectors: np.ndarray, centroids: np.ndarray, threshold: float
) -> np.ndarray:
    """Check row-wise whether each unit vector is within ``arccos(threshold) / 2`` of its centroid.

    By the triangle inequality, any two such vectors that share a centroid are near duplicates.
    """
    centroids = centroids.astype(np.float64)
    cosines = np.vecdot(vectors, centroids) / np.linalg.norm(centroids, axis=1)
    return cosines >= np.sqrt((1 + threshold) / 2) + _EPSILON


def _split_row_batches(rows: np.ndarray, scores_per_row: int) -> list[np.ndarray]:
    batch_size = max(_MAX_SCORES_PER_BATCH // scores_per_row, 1)
    return [
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    ]


def _select_separated_centroids(centroids: np.ndarray, max_cosine: float) -> np.ndarray:
    selected, count = np.empty_like(centroids), 0
    for centroid in centroids:
        if not (selected[:count] @ centroid >= max_cosine).any():
            selected[count] = centroid
            count += 1
    return selected[:count]
