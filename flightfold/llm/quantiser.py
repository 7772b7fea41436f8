"""An inverted-file product quantiser (IVF-PQ) for unit vectors (Jégou, Douze and Schmid 2011)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flightfold.llm.batches import lengths_to_offsets, ranges

_NUM_CODEWORDS = 256
_CODEBOOK_SAMPLE_SIZE = 16 * _NUM_CODEWORDS
_KMEANS_ITERATIONS = 8
_BATCH_SIZE = 1024


def normalise_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    """L2-normalise finite, non-zero vectors, then truncate or zero-pad them to ``dim`` dimensions.

    Truncation can only reduce the distance between two vectors, so it causes no false negatives.
    """
    sizes = pc.list_value_length(vectors).to_numpy().astype(np.int64)
    values = pc.list_flatten(vectors).to_numpy().astype(np.float64)
    starts = lengths_to_offsets(sizes)[:-1]
    # Scaling by a power of two is exact, and keeps the squares from overflowing.
    values = np.ldexp(
        values, -np.frexp(np.maximum.reduceat(abs(values), starts))[1].repeat(sizes)
    )
    values /= np.sqrt(np.add.reduceat(values * values, starts)).repeat(sizes)
    clipped_sizes = np.minimum(sizes, dim)
    matrix = np.zeros((len(sizes), dim))
    matrix[np.arange(dim) < clipped_sizes[:, None]] = values[
        ranges(starts, clipped_sizes)
    ]
    return matrix


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(axis=1)[:, None]
        + (centroids**2).sum(axis=1)
        - 2 * points @ centroids.T
    )


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.array_split(points, len(points) // _BATCH_SIZE + 1)
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    return np.concatenate(
        [(batch @ centroids.T - half_sq_norms).argmax(axis=1) for batch in batches]
    )


def _k_means(points: np.ndarray, n_clusters: int) -> np.ndarray:
    centroids = points[:n_clusters].copy()
    for _ in range(_KMEANS_ITERATIONS):
        cluster_ids = _nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        sizes = np.bincount(cluster_ids, minlength=len(centroids))
        np.add.at(sums, cluster_ids, points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


@dataclass(frozen=True)
class Quantiser:
    """The centroids of the inverted lists, and one codebook per residual subspace."""

    centres: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(cls, sample: pa.Array, n_lists: int, subspace_size: int) -> "Quantiser":
        """Train the coarse centroids and codebooks with k-means. The sample must be shuffled."""
        n_subspaces = -(-int(np.median(pc.list_value_length(sample))) // subspace_size)
        points = normalise_vectors(sample, n_subspaces * subspace_size).astype(
            np.float32
        )
        centroids = np.unique(_k_means(points, n_lists), axis=0)
        residuals = (points - centroids[_nearest_centroids(points, centroids)])[
            :_CODEBOOK_SAMPLE_SIZE
        ]
        codebooks = [
            _k_means(subvectors, _NUM_CODEWORDS)
            for subvectors in np.hsplit(residuals, n_subspaces)
        ]
        return cls(centroids.astype(np.float64), np.stack(codebooks))

    @property
    def width(self) -> int:
        return self.centres.shape[1]

    def _residual_parts(
        self, points: np.ndarray, list_ids: np.ndarray | int
    ) -> list[np.ndarray]:
        return np.hsplit(
            (points - self.centres[list_ids]).astype(np.float32), len(self.codebooks)
        )

    def encode(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each point's inverted list id, PQ codes and reconstruction error."""
        list_ids = _nearest_centroids(points, self.centres)
        codes, squared_error = [], 0
        for subvectors, codebook in zip(
            self._residual_parts(points, list_ids), self.codebooks
        ):
            codes.append(_nearest_centroids(subvectors, codebook))
            squared_error += ((subvectors - codebook[codes[-1]]) ** 2).sum(axis=1)
        return (
            list_ids,
            np.stack(codes, axis=1).astype(np.uint8),
            np.sqrt(squared_error),
        )

    def within_reach(
        self, points: np.ndarray, list_ids: np.ndarray, radius: float
    ) -> np.ndarray:
        """For each point, flag lists whose boundary with its assigned list is within ``radius``."""
        sq_distances = _squared_distances(points, self.centres)
        excess = sq_distances - np.take_along_axis(
            sq_distances, list_ids[:, None], axis=1
        )
        centroid_distances = np.sqrt(
            np.maximum(_squared_distances(self.centres[list_ids], self.centres), 0)
        )
        return excess <= 2 * radius * centroid_distances

    def distances(
        self, points: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute asymmetric distances from exact points to one list's codes by table lookup."""
        sq_distances = np.zeros((len(codes), len(points)), np.float32)
        residuals = self._residual_parts(points, list_id)
        for subvectors, codebook, subspace_codes in zip(
            residuals, self.codebooks, codes.T
        ):
            unique_codes, inverse = np.unique(subspace_codes, return_inverse=True)
            sq_distances += _squared_distances(codebook[unique_codes], subvectors)[
                inverse
            ]
        return np.sqrt(np.maximum(sq_distances, 0)).T
