"""A k-d tree for splitting feature space into Spark partitions, and nearest-neighbour search within a partition."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tablewright.arrays import group_duplicate_rows

# Relative tolerance for floating-point error in squared distances.
ROUNDING_TOLERANCE = 1e-12

LEAF_POINTS = 640
QUERIES_PER_BATCH = 16_384
MAX_DISTANCES_PER_BATCH = 1 << 17
MAX_NEW_PAIRS = 1 << 18
# Squared distances do not overflow for coordinates up to this magnitude.
MAX_COORDINATE = 1e140


@dataclass(frozen=True)
class KdTree:
    """An array-backed k-d tree.

    Each node has a bounding box and either a split, with children ``left`` and ``left + 1``, or its point indices.
    """

    axis: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    low: np.ndarray
    high: np.ndarray
    members: dict[int, np.ndarray]

    @classmethod
    def build(
        cls, points: np.ndarray, leaf_size: int, min_size: int, tight: bool
    ) -> KdTree:
        """Build a tree using median splits. Bounding boxes are minimal if ``tight``; otherwise they tile all space."""
        inf_bounds = np.full(points.shape[1], np.inf)
        coords = points.T.copy()
        nodes = [(np.arange(len(points)), -inf_bounds, inf_bounds)]
        splits = []
        members = {}
        # Children are appended during iteration, so nodes are numbered in breadth-first order.
        for node, (point_idx, low, high) in enumerate(nodes):
            node_coords = coords.take(point_idx, axis=1)
            mins = node_coords.min(axis=1, initial=np.inf)
            maxs = node_coords.max(axis=1, initial=-np.inf)
            axis, threshold = (
                _median_split(node_coords, maxs - mins, min_size)
                if len(point_idx) > leaf_size
                else (-1, 0.0)
            )
            splits.append(
                (axis, threshold, len(nodes), *((mins, maxs) if tight else (low, high)))
            )
            if axis < 0:
                members[node] = point_idx
                continue
            left_mask = node_coords[axis] <= threshold
            axis_mask = np.arange(len(low)) == axis
            nodes.append(
                (point_idx[left_mask], low, np.where(axis_mask, threshold, high))
            )
            nodes.append(
                (point_idx[~left_mask], np.where(axis_mask, threshold, low), high)
            )
        return cls(*map(np.array, zip(*splits)), members if tight else {})

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf that each point falls in."""
        nodes = np.zeros(len(points), np.int32)
        active_idx = np.arange(len(points))
        while len(active_idx := active_idx[self.axis[nodes[active_idx]] >= 0]):
            parents = nodes[active_idx]
            nodes[active_idx] = self.left[parents] + (
                points[active_idx, self.axis[parents]] > self.cut[parents]
            )
        return nodes

    def reach(
        self, points: np.ndarray, radius: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of the points whose search radius intersects its bounding box."""
        sq_radius = radius**2 * (1 + ROUNDING_TOLERANCE)
        stack = [(0, np.arange(len(points)), points.T.copy())]
        while stack:
            node, point_idx, coords = stack.pop()
            delta = coords - np.minimum(
                np.maximum(coords, self.low[node, :, None]), self.high[node, :, None]
            )
            matches = np.flatnonzero(
                np.einsum("ij,ij->j", delta, delta) <= sq_radius[point_idx]
            )
            if len(matches) and self.axis[node] < 0:
                yield node, point_idx[matches]
            elif len(matches):
                candidates = point_idx[matches], coords.take(matches, axis=1)
                stack += [
                    (self.left[node], *candidates),
                    (self.left[node] + 1, *candidates),
                ]


def _median_split(
    coords: np.ndarray, extent: np.ndarray, min_size: int
) -> tuple[int, float]:
    """Return the widest axis whose median split leaves at least ``min_size`` points per side, and its threshold.

    Tied values can rule out an axis. Return ``(-1, 0.0)`` if no axis qualifies.
    """
    n_points = coords.shape[1]
    for axis in np.argsort(-extent).tolist():
        values = coords[axis]
        median = np.partition(values, n_points // 2)[n_points // 2]
        splits = [
            (np.count_nonzero(values <= t), t)
            for t in (np.nextafter(median, -np.inf), median)
        ]
        n_left, threshold = min(splits, key=lambda split: abs(2 * split[0] - n_points))
        if min(n_left, n_points - n_left) >= min_size:
            return axis, threshold
    return -1, 0.0


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)


class PointIndex:
    """An in-memory index for k-nearest-neighbour search. Ties are broken by the input order of the points."""

    def __init__(self, points: np.ndarray, k: int) -> None:
        self.size, self.k = len(points), k
        self.tree = KdTree.build(points, max(LEAF_POINTS, 30 * k), k, tight=True)
        self.leaves = {}
        for leaf, members in self.tree.members.items():
            leaf_points = points.take(members, axis=0)
            center = np.sort(leaf_points, axis=0)[len(leaf_points) // 2]
            sq_norms = (1 - ROUNDING_TOLERANCE) * _squared_norms(leaf_points - center)
            self.leaves[leaf] = (
                leaf_points,
                center,
                np.vstack(
                    [-2 * (leaf_points - center).T, sq_norms, np.ones(len(leaf_points))]
                ),
            )

    def _excess(
        self, leaf: int, queries: np.ndarray, rows: np.ndarray, radius: np.ndarray
    ) -> Iterator[tuple]:
        """Yield batches of query indices, lower bounds on ``distance**2 - radius**2`` for each of the leaf's
        points, and squared distances from the queries to the leaf's center.
        """
        leaf_points, center, coefficients = self.leaves[leaf]
        batch_size = max(1, MAX_DISTANCES_PER_BATCH // len(leaf_points))
        augmented_queries = np.ones((len(rows), len(coefficients)))
        sq_norms = _squared_norms(
            np.subtract(
                queries.take(rows, axis=0), center, out=augmented_queries[:, :-2]
            )
        )
        augmented_queries[:, -1] = (1 - ROUNDING_TOLERANCE) * sq_norms - radius[
            rows
        ] ** 2
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(rows), batch_size)
        ):
            yield rows[batch], augmented_queries[batch] @ coefficients, sq_norms[batch]

    def _radius_at_home(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's k-th neighbour distance, using only its own leaf."""
        sq_radius = np.zeros(len(queries))
        own_leaves = self.tree.locate(queries)
        zero_radius = np.zeros(len(queries))
        order = np.argsort(own_leaves)
        kth = min(self.k, self.size) - 1
        leaves, starts = np.unique(own_leaves[order], return_index=True)
        for leaf, rows in zip(leaves.tolist(), np.split(order, starts[1:])):
            for batch_rows, lower_bounds, sq_norms in self._excess(
                leaf, queries, rows, zero_radius
            ):
                sq_radius[batch_rows] = (
                    np.partition(lower_bounds, kth, axis=1)[:, kth]
                    + 8 * ROUNDING_TOLERANCE * sq_norms
                )
        return (1 + 4 * ROUNDING_TOLERANCE) * np.sqrt(np.maximum(sq_radius, 0))

    def _reach(
        self, queries: np.ndarray, radius: np.ndarray, slack: float
    ) -> np.ndarray:
        """Return the leaf pruning radius: ``radius`` reduced by the slack, without pruning the query's own leaf."""
        if not slack:
            return radius
        leaves = self.tree.locate(queries)
        box_distance = np.linalg.norm(
            queries - np.clip(queries, self.tree.low[leaves], self.tree.high[leaves]),
            axis=1,
        )
        return np.maximum(radius / (1 + slack), np.minimum(box_distance, radius))

    def _candidates(
        self, queries: np.ndarray, radius: np.ndarray, slack: float
    ) -> tuple[np.ndarray, ...]:
        """Return query indices, point indices and distances of pairs within the radius, including each query's top k.

        A matrix product prefilters the pairs, and exact distances are computed only for those that pass. A large
        radius can match any number of points, so the buffer is periodically pruned to the top k per query.
        """
        chunks = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        n_new_pairs = 0
        for leaf, rows in self.tree.reach(queries, self._reach(queries, radius, slack)):
            leaf_points = self.leaves[leaf][0]
            members = self.tree.members[leaf]
            for batch_rows, lower_bounds, _ in self._excess(
                leaf, queries, rows, radius
            ):
                matches = np.flatnonzero(lower_bounds <= 0)
                row_idx = matches // len(leaf_points)
                query_idx = batch_rows[row_idx]
                member_idx = matches - row_idx * len(leaf_points)
                sq_distances = _squared_norms(
                    queries.take(query_idx, axis=0)
                    - leaf_points.take(member_idx, axis=0)
                )
                chunks.append((query_idx, members[member_idx], np.sqrt(sq_distances)))
                n_new_pairs += len(query_idx)
                if n_new_pairs > MAX_NEW_PAIRS:
                    chunks = [_merge_nearest_pairs(chunks, self.k)]
                    n_new_pairs = 0
        return tuple(map(np.concatenate, zip(*chunks)))

    def search(
        self, queries: np.ndarray, radius: np.ndarray | None, slack: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and distances of each query's k nearest points, padded with -1 and infinity.

        If ``radius`` is given, points beyond it may be omitted. Duplicate queries must have the same radius.
        """
        # Deduplicate the queries and sort them by leaf, since nearby queries visit the same leaves.
        order, starts = group_duplicate_rows(queries)
        unique_idx = order[starts]
        sorted_unique_idx = unique_idx[
            np.argsort(self.tree.locate(queries[unique_idx]))
        ]

        positions = np.full((len(queries), self.k), -1)
        distances = np.full((len(queries), self.k), np.inf)
        for start in range(0, len(sorted_unique_idx), QUERIES_PER_BATCH):
            rows = sorted_unique_idx[start : start + QUERIES_PER_BATCH]
            batch_radius = (
                np.full(len(rows), np.inf) if radius is None else radius[rows]
            )
            is_unbounded = np.isinf(batch_radius)
            batch_radius[is_unbounded] = self._radius_at_home(
                queries[rows[is_unbounded]]
            )
            query_idx, point_idx, distance = self._candidates(
                queries[rows], batch_radius, slack
            )
            top_k, rank = _top_k_per_query(query_idx, point_idx, distance, self.k)
            positions[rows[query_idx[top_k]], rank] = point_idx[top_k]
            distances[rows[query_idx[top_k]], rank] = distance[top_k]

        representative_idx = np.empty_like(order)
        representative_idx[order] = np.repeat(
            unique_idx, np.diff(starts, append=len(order))
        )
        return positions[representative_idx], distances[representative_idx]


def _merge_nearest_pairs(
    chunks: list[tuple[np.ndarray, ...]], k: int
) -> tuple[np.ndarray, ...]:
    """Concatenate chunks of (query index, point index, distance) arrays and keep the k nearest pairs per query."""
    pairs = tuple(map(np.concatenate, zip(*chunks)))
    top_k, _ = _top_k_per_query(*pairs, k)
    return tuple(values[top_k] for values in pairs)


def _top_k_per_query(
    query_idx: np.ndarray, point_idx: np.ndarray, distance: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the indices and ranks of each query's top k pairs, ordered by distance and then point index."""
    # Use a fast integer sort on the query index and the distance's leading bits, so only ties need an exact sort.
    sort_key = query_idx << 32 | distance.view(np.int64) >> 32
    counts = np.bincount(query_idx)
    kth = np.cumsum(counts) - counts + np.minimum(counts, k) - 1
    candidates = np.flatnonzero(sort_key <= np.sort(sort_key)[kth[query_idx]])
    candidates = candidates[np.argsort(sort_key[candidates])]

    same_as_next = np.flatnonzero(np.diff(sort_key[candidates]) == 0)
    tie_positions = np.union1d(same_as_next, same_as_next + 1)
    tied_idx = candidates[tie_positions]
    candidates[tie_positions] = tied_idx[
        np.lexsort((point_idx[tied_idx], distance[tied_idx], query_idx[tied_idx]))
    ]

    counts = np.bincount(query_idx[candidates])
    rank = np.arange(len(candidates)) - np.repeat(np.cumsum(counts) - counts, counts)
    return candidates[rank < k], rank[rank < k]
