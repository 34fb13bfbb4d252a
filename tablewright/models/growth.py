"""Level-wise training of multiple decision trees from class histograms (Panda et al., 2009).

Each level takes one pass over the binned rows. Small histograms are summed as dense arrays. At deeper
levels they are kept sparse and shuffled by node group, so that only the best splits are collected.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablewright.arrays import (
    Block,
    CachedBlocks,
    packed,
    release_memory,
    to_list_array,
    to_matrix,
    deserialize_blocks,
)
from tablewright.models.base import CLASS_INDEX, FEATURES
from tablewright.runtime import core_count
from tablewright.stages import saveable

MAX_SUMMED_CELLS = 1 << 19
CELLS_PER_GROUP = 1 << 17
MAX_CELLS_PER_TASK = 1 << 19
ROW_VISITS_PER_TASK = 100_000
# Binning and counting a block use several times its size in memory.
BLOCK_BYTES = 4 << 20

HistogramShape = tuple[int, int, int]


@saveable
@dataclass(frozen=True)
class Tree:
    """A decision tree stored as per-node arrays of class counts and splits. ``feature`` is -1 for a leaf.

    A row goes to node ``left`` if its feature value is at most the threshold, otherwise to ``left + 1``.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    counts: np.ndarray

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf node index for each row."""
        is_internal = self.feature >= 0
        # Leaves point to themselves, so all rows can take the same number of steps.
        next_node = np.where(is_internal, self.left, np.arange(len(is_internal)))
        threshold = np.where(is_internal, self.threshold, np.inf)
        values = vectors.ravel()
        row_offsets = np.arange(len(vectors)) * vectors.shape[1]
        node = np.zeros(len(vectors), np.intp)
        while is_internal[node].any():
            node = next_node[node] + (
                values[row_offsets + self.feature[node]] > threshold[node]
            )
        return node

    def pruned(self, max_depth: int, min_split: int) -> Tree:
        """Return a pruned copy, equivalent to training with these stricter limits."""
        levels, split_masks = [np.array([0])], []
        while len(level := levels[-1]):
            meets_min_split = self.counts[level].sum(axis=1) >= min_split
            split_masks.append(
                (self.feature[level] >= 0)
                & meets_min_split
                & (len(split_masks) < max_depth)
            )
            levels.append((self.left[level[split_masks[-1]], None] + [0, 1]).ravel())
        nodes = np.concatenate(levels)
        is_internal = np.concatenate(split_masks)
        left = np.where(is_internal, 2 * np.cumsum(is_internal) - 1, -1)
        return Tree(
            np.where(is_internal, self.feature[nodes], -1),
            self.threshold[nodes],
            left,
            self.counts[nodes],
        )


class TreeSpec(NamedTuple):
    """Settings for one tree, trained on a resample excluding the held-out fold."""

    resample: int
    held_out: int
    criterion: str
    max_depth: int
    min_split: int


class _Frontier(NamedTuple):
    """A partially grown tree and the nodes to try splitting next. Its thresholds are still bin indices."""

    plan: TreeSpec
    tree: Tree
    nodes: np.ndarray


def _count_block(
    block: Block, frontier: _Frontier, shape: HistogramShape
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's flat indices into the (frontier node, feature, bin, class) histogram, and their weights."""
    bins, classes, row_weights, resamples, folds = block
    n_features, n_bins, n_classes = shape
    rows = np.flatnonzero(
        (resamples == frontier.plan.resample) & (folds != frontier.plan.held_out)
    )
    node_to_slot = np.full(len(frontier.tree.left), -1)
    node_to_slot[frontier.nodes] = np.arange(len(frontier.nodes))
    slots = node_to_slot[frontier.tree.leaves(bins[rows])]
    rows, slots = rows[slots >= 0], slots[slots >= 0]
    cells = (bins[rows] + np.arange(n_features) * n_bins) * n_classes
    cells += (slots * (n_features * n_bins * n_classes) + classes[rows])[:, None]
    return cells.ravel(), np.repeat(row_weights[rows], n_features)


def _sum_weights_by_cell(
    cells: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted indices of the non-empty cells and the total weight of each."""
    if len(cells) and cells.max() < 8 * len(cells):
        totals = np.bincount(cells, weights)
        return (unique_cells := np.flatnonzero(totals)), totals[unique_cells]
    unique_cells, inverse = np.unique(cells, return_inverse=True)
    return unique_cells, np.bincount(inverse, weights).astype(float)


def _sparse_totals(
    parts: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Apply :func:`_sum_weights_by_cell` across parts, flushing partial totals when the buffer grows too large."""
    buffer, n_pending = [], 0
    for cells, weights in parts:
        buffer.append((cells, weights))
        n_pending += len(cells)
        if n_pending > MAX_CELLS_PER_TASK:
            buffer = [_sum_weights_by_cell(*map(np.concatenate, zip(*buffer)))]
            n_pending = 0
            if len(buffer[0][0]) > MAX_CELLS_PER_TASK:
                yield buffer.pop()
    if buffer:
        yield _sum_weights_by_cell(*map(np.concatenate, zip(*buffer)))


def _purity(counts: np.ndarray, criterion: str) -> np.ndarray:
    """Return a child node's size times its negated impurity, up to a constant, or ``-inf`` if it is empty."""
    size = counts.sum(axis=-1)
    if criterion == "gini":
        purity = np.einsum("...k,...k->...", counts, counts) / np.maximum(size, 1)
    else:
        purity = (counts * np.log(np.maximum(counts, 1))).sum(axis=-1) - size * np.log(
            np.maximum(size, 1)
        )
    return np.where(size > 0, purity, -np.inf)


def _choose_splits(
    histogram: np.ndarray, criterion: str
) -> dict[str, np.ndarray | pa.Array]:
    """Return each node's best split: the feature, the left child's last bin and both children's class counts."""
    left = histogram.cumsum(axis=2)
    right = left[:, :, -1:] - left
    scores = (_purity(left, criterion) + _purity(right, criterion)).reshape(
        len(histogram), -1
    )
    node, (feature, last_bin) = np.arange(len(histogram)), np.divmod(
        scores.argmax(axis=1), histogram.shape[2]
    )
    is_impure = np.count_nonzero(left[:, 0, -1], axis=1) > 1
    return {
        "feature": np.where(is_impure & (scores.max(axis=1) > -np.inf), feature, -1),
        "last_bin": last_bin,
        "sides": to_list_array(
            np.hstack([left[node, feature, last_bin], right[node, feature, last_bin]])
        ),
    }


def _find_splits_dense(
    blocks: CachedBlocks, frontiers: dict[int, _Frontier], shape: HistogramShape
) -> dict[int, pa.Table]:
    """Find each tree's best splits from dense histograms summed across all tasks."""

    def build_histograms(block: Block) -> Iterator[tuple[int, tuple]]:
        for tree_id, frontier in frontiers.items():
            cells, weights = _count_block(block, frontier, shape)
            yield tree_id, (
                np.bincount(cells, weights, len(frontier.nodes) * math.prod(shape)),
            )

    return {
        tree_id: pa.table(
            _choose_splits(
                histogram.reshape(-1, *shape), frontiers[tree_id].plan.criterion
            )
        )
        for tree_id, (histogram,) in blocks.sum(build_histograms).items()
    }


def _find_splits_sparse(
    blocks: CachedBlocks, frontiers: dict[int, _Frontier], shape: HistogramShape
) -> dict[int, pa.Table]:
    """Find each tree's best splits from sparse histograms shuffled by node group."""
    cells_per_node = math.prod(shape)
    nodes_per_group = max(1, CELLS_PER_GROUP // cells_per_node)
    cells_per_group = nodes_per_group * cells_per_node
    tree_info = {
        tree_id: (frontier.plan.criterion, len(frontier.nodes))
        for tree_id, frontier in frontiers.items()
    }

    def to_grouped_batch(
        tree_id: int, cells: np.ndarray, weights: np.ndarray
    ) -> pa.RecordBatch:
        groups, starts = np.unique(cells // cells_per_group, return_index=True)
        offsets = np.append(starts, len(cells)).astype(np.int32)
        return pa.record_batch(
            {
                "tree": np.full(len(groups), tree_id),
                "group": groups,
                "cells": pa.ListArray.from_arrays(
                    offsets, (cells % cells_per_group).astype(np.int32)
                ),
                "weights": pa.ListArray.from_arrays(offsets, weights),
            }
        )

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Binned rows are far smaller than the histograms of all trees, so process each batch one tree at a time.
        for batch in batches:
            for tree_id, frontier in frontiers.items():
                parts = (
                    _count_block(block, frontier, shape)
                    for block in deserialize_blocks([batch])
                )
                yield from (
                    to_grouped_batch(tree_id, *totals)
                    for totals in _sparse_totals(parts)
                )
        release_memory()

    def find_splits(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tree_id = key[0].as_py()
        first_slot = key[1].as_py() * nodes_per_group
        criterion, n_nodes = tree_info[tree_id]
        slots = np.arange(first_slot, min(first_slot + nodes_per_group, n_nodes))
        histogram = np.zeros(len(slots) * cells_per_node)
        for batch in batches:
            histogram += np.bincount(
                batch["cells"].flatten(), batch["weights"].flatten(), len(histogram)
            )
        best_splits = _choose_splits(histogram.reshape(-1, *shape), criterion)
        yield pa.record_batch(
            {"tree": np.full(len(slots), tree_id), "slot": slots} | best_splits
        )

    n_groups = sum(-(-n_nodes // nodes_per_group) for _, n_nodes in tree_info.values())
    partials = blocks.table.mapInArrow(
        build_histograms,
        "tree long, group long, cells array<int>, weights array<double>",
    )
    partitioned = partials.repartition(
        min(n_groups, core_count(partials.sparkSession)), "tree", "group"
    )
    schema = "tree long, slot long, feature long, last_bin long, sides array<double>"
    splits = (
        partitioned.groupBy("tree", "group")
        .applyInArrow(find_splits, schema)
        .toArrow()
        .sort_by("slot")
    )
    return {
        tree_id: splits.filter(splits["tree"].to_numpy() == tree_id)
        for tree_id in frontiers
    }


def _expand_frontier(frontier: _Frontier, splits: pa.Table) -> _Frontier:
    """Apply the splits and return the next frontier: the impure children that are large enough to split."""
    tree = frontier.tree
    n_classes = frontier.tree.counts.shape[1]
    feature = splits["feature"].to_numpy()
    split_counts = to_matrix(splits["sides"], 2 * n_classes).reshape(-1, 2, n_classes)
    child_counts = split_counts[feature >= 0].reshape(-1, n_classes)
    child_ids = len(tree.left) + np.arange(len(child_counts))
    new_tree = Tree(
        *(
            np.append(array, np.full(len(child_counts), -1))
            for array in (tree.feature, tree.threshold, tree.left)
        ),
        np.vstack([tree.counts, child_counts]),
    )
    evaluated_nodes = frontier.nodes[: len(splits)]
    new_tree.counts[evaluated_nodes] = split_counts.sum(axis=1)
    new_tree.feature[evaluated_nodes], new_tree.threshold[evaluated_nodes] = (
        feature,
        splits["last_bin"].to_numpy(),
    )
    new_tree.left[evaluated_nodes[feature >= 0]] = child_ids[::2]
    sizes = child_counts.sum(axis=1)
    splittable = (sizes >= frontier.plan.min_split) & (child_counts.max(axis=1) < sizes)
    return _Frontier(frontier.plan, new_tree, child_ids[splittable])


def grow_trees(
    rows: DataFrame,
    n_rows: int,
    edges: np.ndarray,
    n_classes: int,
    specs: Sequence[TreeSpec],
) -> list[Tree]:
    """Train one tree per spec, each on up to ``n_rows`` rows. ``edges`` holds each feature's bin edges."""
    shape = (len(edges), edges.shape[1] + 1, n_classes)

    def to_block(batch: pa.Table) -> Block:
        vectors = to_matrix(batch[FEATURES], len(edges))
        bins = np.column_stack(
            [
                np.searchsorted(thresholds, values)
                for thresholds, values in zip(edges, vectors.T)
            ]
        )
        metadata = (
            batch[name].to_numpy().astype(np.int16)
            for name in (CLASS_INDEX, "copies", "resample", "fold")
        )
        return bins.astype(np.min_scalar_type(edges.shape[1])), *metadata

    root = Tree(
        np.array([-1]), np.array([-1]), np.array([-1]), np.zeros((1, n_classes))
    )
    frontiers = [_Frontier(spec, root, np.array([0])) for spec in specs]
    n_tasks = n_rows * len(specs) / ROW_VISITS_PER_TASK
    training_rows = rows.select(FEATURES, CLASS_INDEX, "copies", "resample", "fold")
    with packed(training_rows, to_block, n_tasks, BLOCK_BYTES) as blocks:
        for depth in range(max(spec.max_depth for spec in specs)):
            active = {
                i: f
                for i, f in enumerate(frontiers)
                if len(f.nodes) and depth < f.plan.max_depth
            }
            if not active:
                break
            n_cells = sum(
                len(frontier.nodes) for frontier in active.values()
            ) * math.prod(shape)
            find_splits = (
                _find_splits_dense
                if n_cells <= MAX_SUMMED_CELLS
                else _find_splits_sparse
            )
            for tree_id, splits in find_splits(blocks, active, shape).items():
                frontiers[tree_id] = _expand_frontier(active[tree_id], splits)

    def resolve_thresholds(tree: Tree) -> Tree:
        return replace(
            tree,
            threshold=edges[
                tree.feature, np.where(tree.feature >= 0, tree.threshold, 0)
            ],
        )

    return [resolve_thresholds(frontier.tree) for frontier in frontiers]
