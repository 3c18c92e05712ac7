"""An inverted-list product quantizer (IVF-PQ) for unit vectors (Jégou, Douze and Schmid, 2011)."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

SUBSPACE_WIDTH = 8
CODEWORDS = 256
CODEBOOK_SAMPLE_SIZE = 32 * CODEWORDS
CALIBRATION_SAMPLE_SIZE = 4096
LLOYD_ITERATIONS = 8

_ASSIGNMENT_BATCH_SIZE = 2048


@dataclass(frozen=True)
class ProductQuantizer:
    """Coarse centroids (``centres``), a codebook per residual subspace, and the lists to search per query (``probes``)."""

    centres: np.ndarray
    codebooks: np.ndarray
    probes: int

    @classmethod
    def fit(
        cls, vectors: np.ndarray, num_lists: int, threshold: float, recall: float
    ) -> ProductQuantizer:
        """Fit on a shuffled sample of ``vectors``, whose dimension must be a multiple of ``SUBSPACE_WIDTH``."""
        centroids = _k_means(vectors, num_lists)
        sample = vectors[:CODEBOOK_SAMPLE_SIZE]
        residuals = _split_subspaces(
            sample - centroids[_find_nearest_centroids(sample, centroids)]
        )
        codebooks = np.stack(
            [
                _k_means(np.ascontiguousarray(subvectors), CODEWORDS)
                for subvectors in residuals
            ]
        )
        return cls(
            centroids,
            codebooks,
            _calibrate_probe_count(vectors, centroids, threshold, recall),
        )

    @property
    def width(self) -> int:
        return self.centres.shape[1]

    def nearest_lists(self, vectors: np.ndarray) -> np.ndarray:
        """Return the inverted lists to probe for each vector, starting with the list it is assigned to."""
        return np.argsort(
            _compute_distance_scores(vectors, self.centres), axis=1, kind="stable"
        )[:, : self.probes]

    def encode(self, vectors: np.ndarray, list_ids: np.ndarray) -> np.ndarray:
        residuals = _split_subspaces(vectors - self.centres[list_ids])
        return np.stack(
            [_find_nearest_centroids(*pair) for pair in zip(residuals, self.codebooks)],
            axis=1,
        ).astype(np.uint8)

    def decode(self, list_ids: np.ndarray, codes: np.ndarray) -> np.ndarray:
        return self.centres[list_ids] + self.codebooks[
            np.arange(len(self.codebooks)), codes
        ].reshape(len(codes), -1)

    def lookup_tables(self, vectors: np.ndarray) -> np.ndarray:
        """Compute each vector's inner product with each codeword, per subspace. The tables apply to all lists."""
        return _split_subspaces(vectors) @ self.codebooks.transpose(0, 2, 1)


def _split_subspaces(vectors: np.ndarray) -> np.ndarray:
    return vectors.reshape(len(vectors), -1, SUBSPACE_WIDTH).transpose(1, 0, 2)


def _compute_distance_scores(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return scores that rank the centroids in the same order as their Euclidean distance from each vector."""
    return (centroids**2).sum(axis=1) / 2 - vectors @ centroids.T


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.array_split(vectors, math.ceil(len(vectors) / _ASSIGNMENT_BATCH_SIZE))
    return np.concatenate(
        [_compute_distance_scores(batch, centroids).argmin(axis=1) for batch in batches]
    )


def _k_means(vectors: np.ndarray, num_clusters: int) -> np.ndarray:
    centroids = vectors[:num_clusters].copy()
    for _ in range(LLOYD_ITERATIONS):
        assignments = _find_nearest_centroids(vectors, centroids)
        cluster_sizes = np.bincount(assignments, minlength=len(centroids))
        sums = np.stack(
            [
                np.bincount(assignments, coordinates, len(centroids))
                for coordinates in vectors.T
            ],
            axis=1,
        )
        centroids[cluster_sizes > 0] = (
            sums[cluster_sizes > 0] / cluster_sizes[cluster_sizes > 0, None]
        )
    return centroids


def _calibrate_probe_count(
    vectors: np.ndarray, centroids: np.ndarray, threshold: float, recall: float
) -> int:
    """Return the minimum probe count that achieves ``recall`` on worst-case pairs, those exactly at the threshold.

    Pairs are synthesised by rotating sample vectors along differences of other samples, to follow the data's variance.
    """
    rng = np.random.default_rng(0)
    anchors, sample_a, sample_b = vectors[
        rng.integers(len(vectors), size=(3, CALIBRATION_SAMPLE_SIZE))
    ]
    tangents = sample_a - sample_b + rng.normal(scale=1e-4, size=anchors.shape)
    tangents -= anchors * (tangents * anchors).sum(axis=1, keepdims=True)
    tangents /= np.linalg.norm(tangents, axis=1, keepdims=True)
    rotated = (threshold * anchors + math.sqrt(1 - threshold**2) * tangents).astype(
        np.float32
    )

    required_probes = []
    for queries, targets in ((anchors, rotated), (rotated, anchors)):
        scores = _compute_distance_scores(queries, centroids)
        target_list_scores = np.take_along_axis(
            scores, _find_nearest_centroids(targets, centroids)[:, None], axis=1
        )
        required_probes.append(
            np.quantile(
                (scores <= target_list_scores).sum(axis=1), recall, method="higher"
            )
        )
    return int(max(required_probes))
