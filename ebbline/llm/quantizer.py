"""IVF-PQ: inverted lists with product-quantized residuals (Jégou, Douze and Schmid, 2011)."""

from dataclasses import dataclass
from math import ceil

import numpy as np

NUM_SUBSPACES = 16
_NUM_CODEWORDS = 256
_CODEBOOK_SAMPLE_SIZE = 32 * _NUM_CODEWORDS
_KMEANS_ITERATIONS = 8
_CALIBRATION_PAIRS = 4096
_ROWS_PER_CHUNK = 1024
# Upper bound on the float32 rounding error in a difference of squared distances.
_ROUNDING_TOLERANCE = 1e-4


@dataclass(frozen=True)
class Quantizer:
    """The `centroids` of the inverted lists, and one codebook per subspace.

    A vector probes every list whose boundary with its assigned list is within `margin` of it.
    """

    centroids: np.ndarray
    codebooks: np.ndarray
    margin: float

    def index(
        self, unit_vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the lists to probe, PQ codes and quantization error for each unit vector.

        Each row of list ids starts with the vector's assigned list and is padded with -1.
        """
        points = resize_vectors(unit_vectors, self.centroids.shape[1])
        assignments, boundary_dists = _boundary_distances(points, self.centroids)
        is_probed = boundary_dists <= self.margin
        list_ids = boundary_dists.argsort(axis=1)[:, : is_probed.sum(axis=1).max()]
        list_ids = np.where(np.take_along_axis(is_probed, list_ids, 1), list_ids, -1)
        subvectors = _split_subvectors(points - self.centroids[assignments])
        codes = [
            _nearest_centroids(subspace, codebook)
            for subspace, codebook in zip(subvectors, self.codebooks)
        ]
        error_vectors = subvectors - np.array(
            [codebook[code] for codebook, code in zip(self.codebooks, codes)]
        )
        errors = np.sqrt(np.square(error_vectors).sum(axis=(0, 2)))
        return list_ids, np.column_stack(codes).astype(np.uint8), errors

    def margins_needed(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the minimum margin that makes each (left, right) unit vector pair a candidate."""
        (left_lists, left_dists), (right_lists, right_dists) = (
            _boundary_distances(
                resize_vectors(unit_vectors, self.centroids.shape[1]), self.centroids
            )
            for unit_vectors in (left, right)
        )
        return np.minimum(
            left_dists[:, right_lists], right_dists[:, left_lists].T
        ).clip(0)

    def asymmetric_distances(
        self, codes: np.ndarray, list_id: int, queries: np.ndarray
    ) -> np.ndarray:
        """Return distances from encoded vectors in `list_id` (rows) to exact queries (columns)."""
        residuals = (
            resize_vectors(queries, self.centroids.shape[1]) - self.centroids[list_id]
        )
        squared_dists = np.tile(np.square(residuals).sum(axis=1), (len(codes), 1))
        for subspace, codebook, code in zip(
            _split_subvectors(residuals), self.codebooks, codes.T
        ):
            unique_codes, inverse = np.unique(code, return_inverse=True)
            lookup_table = -2 * codebook[unique_codes] @ subspace.T
            lookup_table += np.square(codebook[unique_codes]).sum(axis=1, keepdims=True)
            squared_dists += lookup_table[inverse]
        return np.sqrt(np.maximum(squared_dists, 0))


def fit_quantizer(
    sample: np.ndarray, n_lists: int, min_cosine: float, recall: float
) -> Quantizer:
    """Fit on unit vectors, calibrating the margin to reach `recall` for pairs at `min_cosine`."""
    rng = np.random.default_rng(0)
    points = resize_vectors(
        sample, NUM_SUBSPACES * ceil(sample.shape[1] / NUM_SUBSPACES)
    )
    # Training vectors are biased towards their centroids, so calibrate the margin on a holdout set.
    holdout, points = np.split(points, [min(len(points) // 4, _CALIBRATION_PAIRS)])
    centroids = _kmeans(points, n_lists, rng)
    codebook_sample = points[:_CODEBOOK_SAMPLE_SIZE]
    residuals = _split_subvectors(
        codebook_sample - centroids[_nearest_centroids(codebook_sample, centroids)]
    )
    codebooks = np.array(
        [_kmeans(subspace, _NUM_CODEWORDS, rng) for subspace in residuals]
    )
    if recall == 1 or not len(holdout):
        return Quantizer(centroids, codebooks, lossless_margin(min_cosine))
    return Quantizer(
        centroids,
        codebooks,
        _estimate_margin(holdout, centroids, min_cosine, recall, rng),
    )


def lossless_margin(min_cosine: float) -> float:
    """Return the margin that guarantees full recall.

    If a boundary separates two vectors, one of them is within half their distance of it.
    """
    return float(np.sqrt(2 - 2 * min_cosine) / 2)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero rows to unit length in float64, avoiding overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def resize_vectors(vectors: np.ndarray, dimensions: int) -> np.ndarray:
    """Truncate or zero-pad rows to `dimensions`. Neither increases pairwise distances."""
    padding = max(0, dimensions - vectors.shape[1])
    return np.pad(vectors[:, :dimensions].astype(np.float32), ((0, 0), (0, padding)))


def _boundary_distances(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's assigned list and a lower bound on its distance to each list boundary.

    The boundary between two lists is the hyperplane halfway between their centroids.
    """
    distances = _distances(points, centroids)
    assignments = distances.argmin(axis=1)
    centroids_f64 = centroids.astype(np.float64)
    squared_dists = (
        _distances(centroids_f64[assignments], centroids_f64)
        + np.square(centroids_f64).sum(axis=1)[assignments, None]
    )
    centroid_dists = np.sqrt(
        np.maximum(squared_dists, _ROUNDING_TOLERANCE**2), dtype=np.float32
    )
    boundary_dists = (
        distances - distances.min(axis=1, keepdims=True) - _ROUNDING_TOLERANCE
    ) / (2 * centroid_dists)
    boundary_dists[np.arange(len(points)), assignments] = -np.inf
    return assignments, boundary_dists


def _estimate_margin(
    points: np.ndarray,
    centroids: np.ndarray,
    min_cosine: float,
    recall: float,
    rng: np.random.Generator,
) -> float:
    """Estimate the margin for `recall` from synthetic pairs, rotated apart to `min_cosine`."""
    anchors, directions = points[
        rng.integers(len(points), size=(2, _CALIBRATION_PAIRS))
    ]
    directions = directions + rng.normal(scale=1e-3, size=directions.shape)
    orthogonal = l2_normalize(
        directions - anchors * (directions * anchors).sum(axis=1, keepdims=True)
    )
    rotated = (min_cosine * anchors + np.sqrt(1 - min_cosine**2) * orthogonal).astype(
        np.float32
    )
    (anchor_lists, anchor_dists), (rotated_lists, rotated_dists) = (
        _boundary_distances(x, centroids) for x in (anchors, rotated)
    )
    pair_indices = np.arange(len(anchors))
    required_margins = np.minimum(
        anchor_dists[pair_indices, rotated_lists],
        rotated_dists[pair_indices, anchor_lists],
    )
    return float(max(0, np.quantile(required_margins, recall, method="higher")))


def _split_subvectors(points: np.ndarray) -> np.ndarray:
    return points.reshape(len(points), NUM_SUBSPACES, -1).transpose(1, 0, 2).copy()


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, minus each point's squared norm."""
    return np.square(centroids).sum(axis=1) - points @ (2 * centroids.T)


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = np.array_split(points, len(points) // _ROWS_PER_CHUNK + 1)
    return np.concatenate(
        [_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
    )


def _kmeans(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    centroids = points[rng.permutation(len(points))[:k]]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _nearest_centroids(points, centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))
        sums = np.column_stack(
            [np.bincount(assignments, coords, len(centroids)) for coords in points.T]
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
