"""Inverted file index with product quantisation (IVF-PQ) for unit vectors (Jégou, Douze and Schmid, 2011).

Each vector is assigned to the inverted list of its nearest centroid. Its residual is split into low-dimensional
subvectors, and each subvector is encoded as the one-byte index of its nearest codeword.
"""

import math
from typing import NamedTuple

import numpy as np

_SUBSPACE_DIMENSIONS = 4
_NUM_CODEWORDS = 256
_RESIDUALS_PER_CODEWORD = 32
# The centroids only determine how the work is partitioned, so a few k-means iterations are enough.
_KMEANS_ITERATIONS = 8
_DISTANCES_PER_BATCH = 1 << 21


class Quantizer(NamedTuple):
    # One row per inverted list.
    centroids: np.ndarray
    # One codebook per subspace.
    codebooks: list[np.ndarray]
    # Effective dimensionality of the vectors, measured as the participation ratio of their covariance.
    effective_dimensions: float

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> "Quantizer":
        """Train the quantizer on a sample of unit vectors, which must be in random order."""
        sample = sample.astype(np.float32)
        centroids = k_means(sample, lists)
        subsample = sample[-_NUM_CODEWORDS * _RESIDUALS_PER_CODEWORD :]
        codebooks = [
            k_means(subvectors, _NUM_CODEWORDS)
            for subvectors in _split_subspaces(
                subsample - centroids[_nearest_centroids(subsample, centroids)]
            )
        ]
        variances = (
            np.linalg.svd(subsample - subsample.mean(axis=0), compute_uv=False).astype(
                np.float64
            )
            ** 2
        )
        return cls(
            centroids,
            codebooks,
            variances.sum() ** 2 / (variances @ variances) if variances.any() else 1.0,
        )

    @property
    def batch_size(self) -> int:
        """Number of vectors to pass to each ``route`` call."""
        return _DISTANCES_PER_BATCH // len(self.centroids) + 1

    def advance(self, distance: float, num_std_devs: float) -> float:
        """Estimate an upper bound on the projection of a displacement of length ``distance`` onto any one direction.

        The projection has standard deviation ``distance / sqrt(effective_dimensions)`` and never exceeds ``distance``.
        """
        return distance * min(1.0, num_std_devs / math.sqrt(self.effective_dimensions))

    def route(
        self, vectors: np.ndarray, radius: float, num_std_devs: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's assigned inverted list and a boolean mask of the lists it must probe.

        Neighbours in different lists lie on opposite sides of the hyperplane bisecting the two centroids, so one of
        them is within half the ``advance`` bound of that hyperplane. An infinite ``num_std_devs`` gives full recall.
        """
        return assign_and_probe(
            vectors, self.centroids, self.advance(radius, num_std_devs) / 2
        )

    def encode(
        self, vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the PQ codes of the vectors' residuals and each vector's Euclidean reconstruction error."""
        residuals = vectors - self.centroids[list_ids]
        codes = [
            _nearest_centroids(subvectors, codebook)
            for subvectors, codebook in zip(_split_subspaces(residuals), self.codebooks)
        ]
        decoded = np.hstack(
            [codebook[code] for code, codebook in zip(codes, self.codebooks)]
        )
        return np.column_stack(codes).astype(np.uint8), np.linalg.norm(
            residuals - decoded, axis=1
        )

    def squared_distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Return asymmetric squared distances from queries (columns) to one list's codes (rows) via lookup tables."""
        distances = np.zeros((len(codes), len(queries)), np.float32)
        residuals = (queries - self.centroids[list_id]).astype(np.float32)
        for subvectors, codebook, code in zip(
            _split_subspaces(residuals), self.codebooks, codes.T
        ):
            distances += _squared_distances(codebook, subvectors)[code]
        return distances


def assign_and_probe(
    vectors: np.ndarray, centroids: np.ndarray, margin: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's nearest centroid, and a mask of it and those whose bisector is within ``margin``."""
    centroids = centroids.astype(np.float64)
    distances = _squared_distances(vectors, centroids)
    assignments = distances.argmin(axis=1)
    centroid_distances = np.sqrt(_squared_distances(centroids[assignments], centroids))
    return (
        assignments,
        distances - distances.min(axis=1, keepdims=True)
        <= 2 * margin * centroid_distances + 1e-9,
    )


def scalar_quantize(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Quantize unit vectors to int8, returning the codes and each vector's error after ``scalar_dequantize``."""
    codes = np.rint(
        vectors * (127 / np.abs(vectors).max(axis=1, keepdims=True))
    ).astype(np.int8)
    return codes, np.linalg.norm(vectors - scalar_dequantize(codes), axis=1)


def scalar_dequantize(codes: np.ndarray) -> np.ndarray:
    """Reconstruct unit vectors from the codes produced by ``scalar_quantize``."""
    vectors = codes.view(np.int8).astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _split_subspaces(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(
        vectors, math.ceil(vectors.shape[1] / _SUBSPACE_DIMENSIONS), axis=1
    )


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.maximum(
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T, 0
    )


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = (centroids**2).sum(axis=1) / 2
    batches = np.array_split(
        points, len(points) * len(centroids) // _DISTANCES_PER_BATCH + 1
    )
    return np.concatenate(
        [(batch @ centroids.T - half_squared_norms).argmax(axis=1) for batch in batches]
    )


def k_means(points: np.ndarray, k: int) -> np.ndarray:
    """Return at most ``k`` centroids, initialised from the first ``k`` points. Empty clusters are dropped."""
    centroids = points[:k]
    for _ in range(_KMEANS_ITERATIONS):
        _, assignments, cluster_sizes = np.unique(
            _nearest_centroids(points, centroids),
            return_inverse=True,
            return_counts=True,
        )
        sums = np.column_stack(
            [np.bincount(assignments, column) for column in points.T]
        )
        centroids = (sums / cluster_sizes[:, None]).astype(np.float32)
    return centroids
