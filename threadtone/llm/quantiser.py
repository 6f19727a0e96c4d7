"""IVF-PQ for unit vectors: inverted lists with product-quantised residuals (Jégou et al., 2011)."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from threadtone.llm.arrays import normalise_rows

_CODEBOOK_SIZE = 256
_SUBSPACE_WIDTH = 4
_K_MEANS_ITERATIONS = 10
_DISTANCES_PER_BATCH = 1 << 21
_CALIBRATION_PAIRS = 4096
# Tolerance for rounding error in float32 products.
_SLACK = 1e-3


@dataclass(frozen=True)
class ProductQuantiser:
    """An IVF-PQ model: a centroid per inverted list, a codebook per subspace, and probe limits.

    ``reach`` is the search radius, the maximum distance to a match. A query probes every list whose
    cell boundary is within ``margin`` or whose centroid is within ``reach``.
    """

    centres: np.ndarray
    codebooks: list[np.ndarray]
    reach: float
    margin: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, lists: int, cosine: float, recall: float
    ) -> ProductQuantiser:
        """Train on unit vectors. With ``recall=1``, no pair of similarity >= ``cosine`` is missed."""
        rng = np.random.default_rng(0)
        sample = sample.astype(np.float32)
        centroids = _k_means(sample, lists, rng)
        residuals = sample - centroids[nearest_centroids(sample, centroids)]
        residuals = rng.permutation(residuals)[: 40 * _CODEBOOK_SIZE]
        codebooks = [
            _k_means(subvectors, _CODEBOOK_SIZE, rng)
            for subvectors in _subspaces(residuals)
        ]
        radius = math.sqrt(2 - 2 * cosine)
        margin = (
            radius
            if recall == 1
            else _calibrate_probe_margin(sample, centroids, cosine, recall, rng)
        )
        return cls(centroids, codebooks, radius, margin)

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's inverted list id, PQ codes and reconstruction error."""
        list_ids = nearest_centroids(vectors.astype(np.float32), self.centres)
        residuals = _subspaces((vectors - self.centres[list_ids]).astype(np.float32))
        codes = np.column_stack(
            [nearest_centroids(*pair) for pair in zip(residuals, self.codebooks)]
        )
        errors = np.linalg.norm(vectors - self.decode(list_ids, codes), axis=1)
        return list_ids, codes.astype(np.uint8), errors

    def probes(self, vectors: np.ndarray, list_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the inverted lists (columns) that each vector (row) must probe."""
        sq_distances, boundary_distances = _distances_to_lists(
            vectors, list_ids, self.centres
        )
        return (boundary_distances <= self.margin) | (sq_distances <= self.reach**2)

    def decode(self, lists: np.ndarray | int, codes: np.ndarray) -> np.ndarray:
        subvectors = [codebook[code] for codebook, code in zip(self.codebooks, codes.T)]
        return self.centres[lists] + np.hstack(subvectors)

    def asymmetric_distances(
        self, queries: np.ndarray, list_ids: np.ndarray | int, codes: np.ndarray
    ) -> np.ndarray:
        """Return squared distances from the PQ-encoded vectors (rows) to the queries (columns)."""
        return _squared_distances(
            self.decode(list_ids, codes), queries.astype(np.float32)
        )

    def may_reach(
        self,
        queries: np.ndarray,
        list_ids: np.ndarray | int,
        codes: np.ndarray,
        errors: np.ndarray,
        cosine: float,
    ) -> np.ndarray:
        """Return a mask of the (vector, query) pairs whose similarity may be at least ``cosine``.

        By the triangle inequality, a vector is closer to a query than its reconstruction by at most
        its reconstruction error, so there are no false negatives.
        """
        thresholds = (np.square(math.sqrt(2 - 2 * cosine) + errors) + _SLACK).astype(
            np.float32
        )
        return (
            self.asymmetric_distances(queries, list_ids, codes) <= thresholds[:, None]
        )


def quantise_int8(vectors: np.ndarray) -> np.ndarray:
    """Quantise vectors to int8 with per-vector absmax scaling, keeping only their direction."""
    return np.rint(127 * vectors / np.abs(vectors).max(axis=1, keepdims=True)).astype(
        np.int8
    )


def dequantise_int8(quantised: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reconstruct unit vectors from ``quantise_int8`` output, with an error bound for each."""
    norms = np.linalg.norm(quantised.astype(np.float64), axis=1)
    return quantised / norms[:, None], math.sqrt(quantised.shape[1]) / norms


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest centroid."""
    half_sq_norms = np.square(centroids).sum(axis=1) / 2
    batch_size = max(1, _DISTANCES_PER_BATCH // len(centroids))
    batches = np.split(vectors, range(batch_size, len(vectors), batch_size))
    return np.concatenate(
        [(half_sq_norms - batch @ centroids.T).argmin(axis=1) for batch in batches]
    )


def _squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances in one matmul; two extra columns add the squared norms."""
    left = [-2 * x, np.square(x).sum(axis=1), np.ones(len(x), x.dtype)]
    right = [y, np.ones(len(y), y.dtype), np.square(y).sum(axis=1)]
    return np.column_stack(left) @ np.column_stack(right).T


def _distances_to_lists(
    vectors: np.ndarray, list_ids: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return squared centroid distances and boundary distances, both shaped (vectors, lists).

    All members of a list lie beyond the hyperplane midway between its centroid and the vector's
    assigned centroid, so the distance to this boundary is a lower bound for every member.
    """
    centroids = centroids.astype(np.float64)
    sq_distances = _squared_distances(vectors, centroids)
    sq_distance_diffs = sq_distances - np.take_along_axis(
        sq_distances, list_ids[:, None], axis=1
    )
    centroid_distances = np.sqrt(
        np.maximum(_squared_distances(centroids[list_ids], centroids), _SLACK**2)
    )
    return sq_distances, np.maximum(sq_distance_diffs - _SLACK, 0) / (
        2 * centroid_distances
    )


def _subspaces(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(
        vectors, math.ceil(vectors.shape[1] / _SUBSPACE_WIDTH), axis=1
    )


def _k_means(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = rng.choice(points, min(num_clusters, len(points)), replace=False)
    for _ in range(_K_MEANS_ITERATIONS):
        assignments = nearest_centroids(points, centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))
        sums = np.transpose(
            [np.bincount(assignments, column, len(centroids)) for column in points.T]
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _calibrate_probe_margin(
    sample: np.ndarray,
    centroids: np.ndarray,
    cosine: float,
    recall: float,
    rng: np.random.Generator,
) -> float:
    """Estimate the margin that achieves ``recall`` on synthetic pairs of similarity ``cosine``."""

    def perturb(vectors: np.ndarray) -> np.ndarray:
        orthogonal = rng.standard_normal(vectors.shape, dtype=np.float32)
        orthogonal -= vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
        return cosine * vectors + math.sqrt(1 - cosine**2) * normalise_rows(orthogonal)

    # The centroids are biased towards the training sample, so generate the pairs away from it.
    queries = normalise_rows(perturb(perturb(rng.choice(sample, _CALIBRATION_PAIRS))))
    match_list_ids = nearest_centroids(perturb(queries), centroids)
    _, boundary_distances = _distances_to_lists(
        queries, nearest_centroids(queries, centroids), centroids
    )
    return float(
        np.quantile(
            boundary_distances[np.arange(len(queries)), match_list_ids],
            recall,
            method="higher",
        )
    )
