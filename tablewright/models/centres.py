"""NumPy routines for the inverted index: k-means centroids and nearest-neighbour search within a single task."""

from __future__ import annotations

import math

import numpy as np

CELLS_AT_ONCE = 1 << 20
K_MEANS_ITERATIONS = 6
# Upper bound on the relative rounding error of a squared distance computed from inner products.
INNER_PRODUCT_TOLERANCE = 1e-11


def chunk_rows(rows: np.ndarray, n_targets: int) -> list[np.ndarray]:
    """Split rows into one or more chunks to limit the memory used by their distances to ``n_targets`` points."""
    return np.array_split(
        rows, max(min(math.ceil(len(rows) * n_targets / CELLS_AT_ONCE), len(rows)), 1)
    )


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)


def _sort_by_locality(points: np.ndarray) -> np.ndarray:
    """Sort points by recursive bisection along an approximate diameter, so that consecutive points are close."""
    if len(points) <= 2:
        return points
    axis_start = points[_squared_norms(points - points[0]).argmax()]
    axis_end = points[_squared_norms(points - axis_start).argmax()]
    sorted_points = points[
        np.argsort((points - axis_start) @ (axis_end - axis_start), kind="stable")
    ]
    return np.vstack(
        [_sort_by_locality(half) for half in np.array_split(sorted_points, 2)]
    )


class Centroids:
    """Cluster centroids to which vectors are assigned. Those not ``in_use`` are treated as infinitely distant."""

    def __init__(self, points: np.ndarray, in_use: np.ndarray | bool = True) -> None:
        # Centre on the median to preserve precision in the inner products when the data is far from zero.
        self.points = points
        self.middle = np.median(points, axis=0)
        self.lengths = np.where(in_use, _squared_norms(points - self.middle), np.inf)
        self.weights = -2 * (points - self.middle).T

    @classmethod
    def fit(cls, sample: np.ndarray, n_clusters: int, seed: int) -> Centroids:
        """Run a few k-means iterations. Initializing from sample rows allocates centroids in proportion to density."""
        points = np.random.default_rng(seed % 2**64).choice(
            sample, n_clusters, replace=False
        )
        for _ in range(K_MEANS_ITERATIONS):
            assignments = cls(points).nearest(sample)
            order = np.argsort(assignments, kind="stable")
            cluster_ids, starts, sizes = np.unique(
                assignments[order], return_index=True, return_counts=True
            )
            points[cluster_ids] = (
                np.add.reduceat(sample[order], starts) / sizes[:, None]
            )
        return cls(_sort_by_locality(points))

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Return the squared distances to all centroids, minus a per-vector constant."""
        return (vectors - self.middle) @ self.weights + self.lengths

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of each vector's nearest centroid."""
        return np.concatenate(
            [
                self.distances(chunk).argmin(axis=1)
                for chunk in chunk_rows(vectors, len(self.points))
            ]
        )

    def several_nearest(self, vectors: np.ndarray, n_nearest: int) -> np.ndarray:
        """Return the indexes of each vector's ``n_nearest`` closest centroids, in ascending index order."""
        chunks = chunk_rows(vectors, len(self.points))
        indexes = [
            np.argpartition(self.distances(chunk), n_nearest - 1)[:, :n_nearest].astype(
                np.int32
            )
            for chunk in chunks
        ]
        return np.sort(np.vstack(indexes))

    def within_reach(
        self, vectors: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted, paired vector and centroid indexes for clusters that may overlap each vector's search radius.

        A cluster's points lie beyond the hyperplane bisecting its centroid and the vector's nearest one, so it is
        pruned if that hyperplane is outside the radius. Clusters within rounding error of the bound are kept.
        """
        in_use, pairs = np.isfinite(self.lengths), []
        norms = np.sqrt(np.where(in_use, self.lengths, 0))
        for chunk in chunk_rows(np.arange(len(vectors)), len(self.points)):
            distances = self.distances(vectors[chunk])
            radius = radii[chunk, None]
            nearest = distances.argmin(axis=1)
            norm_sums = norms[nearest, None] + norms
            sq_separation = np.where(
                in_use,
                self.distances(self.points[nearest]) + self.lengths[nearest, None],
                0,
            )
            separation = np.sqrt(
                np.abs(sq_separation) + INNER_PRODUCT_TOLERANCE * norm_sums**2
            )
            error_scale = (
                np.sqrt(_squared_norms(vectors[chunk] - self.middle))[:, None]
                + radius
                + norm_sums
            )
            excess = distances - distances.min(axis=1, keepdims=True)
            rows, cluster_ids = np.nonzero(
                excess
                <= 2 * separation * radius + INNER_PRODUCT_TOLERANCE * error_scale**2
            )
            pairs.append((chunk[rows], cluster_ids.astype(np.int32)))
        return tuple(map(np.concatenate, zip(*pairs)))


class NearestNeighbourAccumulator:
    """Track each query's k nearest ``rows`` of ``vectors`` seen so far, breaking distance ties by lowest id.

    Empty slots have infinite distance. Inner products are only used to select candidates; the final
    ``distances`` are computed from vector differences, which stay accurate near zero.
    """

    def __init__(
        self, queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
    ) -> None:
        self.queries = queries
        self.vectors = vectors
        self.ids = ids
        self.k = k
        self.rows = np.zeros((len(queries), k), np.int64)
        self.distances = np.full((len(queries), k), np.inf)

    def compare(
        self, query_indexes: np.ndarray, rows: np.ndarray, centroid: np.ndarray
    ) -> None:
        """Update the given queries' neighbours from ``rows``, which must be new to them and lie near ``centroid``."""
        points = self.vectors[rows] - centroid
        weights = -2 * points.T
        point_sq_norms = _squared_norms(points)
        for chunk in chunk_rows(query_indexes, len(rows)):
            offsets = self.queries[chunk] - centroid
            query_sq_norms, partial_dists = _squared_norms(offsets), offsets @ weights
            partial_dists += point_sq_norms
            bounds = self.distances[chunk, -1] ** 2
            can_improve = partial_dists.min(axis=1) <= bounds * (
                1 + INNER_PRODUCT_TOLERANCE
            ) - query_sq_norms * (1 - INNER_PRODUCT_TOLERANCE)
            chunk, partial_dists, bounds, query_sq_norms = (
                arr[can_improve]
                for arr in (chunk, partial_dists, bounds, query_sq_norms)
            )
            if len(rows) > self.k:
                bounds = np.minimum(
                    bounds,
                    np.abs(
                        np.partition(partial_dists, self.k - 1)[:, self.k - 1]
                        + query_sq_norms
                    ),
                )
            thresholds = bounds * (1 + INNER_PRODUCT_TOLERANCE) - query_sq_norms * (
                1 - INNER_PRODUCT_TOLERANCE
            )
            query_positions, candidates = np.nonzero(
                partial_dists <= thresholds[:, None]
            )
            self._admit(chunk, chunk[query_positions], rows[candidates])

    def _admit(
        self, query_indexes: np.ndarray, pair_queries: np.ndarray, rows: np.ndarray
    ) -> None:
        distances = np.sqrt(
            _squared_norms(self.queries[pair_queries] - self.vectors[rows])
        )
        pair_queries = np.concatenate([np.repeat(query_indexes, self.k), pair_queries])
        rows = np.concatenate([self.rows[query_indexes].ravel(), rows])
        distances = np.concatenate([self.distances[query_indexes].ravel(), distances])
        order = np.lexsort((self.ids[rows], distances, pair_queries))
        top_k = order[
            np.searchsorted(pair_queries[order], query_indexes)[:, None]
            + np.arange(self.k)
        ]
        self.rows[query_indexes], self.distances[query_indexes] = (
            rows[top_k],
            distances[top_k],
        )
