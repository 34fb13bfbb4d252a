"""Decision tree classifier.

MLlib's tree has no minimum size for the node being split, and scans the data separately for every fit.
Here the trees for all resamples and folds are grown together, one pass per level, and a smaller
``max_depth`` or larger ``min_split`` is obtained by pruning. A full hyperparameter search therefore
takes the same number of passes as a single fit.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.arrays import map_vectors, to_matrix
from tablewright.functions.numeric import prevent_inlining, is_complete, argmax_class
from tablewright.models.base import (
    FEATURES,
    LABEL,
    PREDICTION,
    PROBABILITY,
    Classifier,
    ClassifierModel,
    Folds,
    Hyperparameters,
    TrainingSet,
    CrossValidationResult,
)
from tablewright.models.growth import TreeSpec, Tree, grow_trees
from tablewright.operators.value_summary import ValueSpan, feature_spans
from tablewright.runtime import run_concurrently

LEAF_COL = "leaf"
NO_FOLD = -1
CRITERIA = ("gini", "entropy")
MAX_INLINE_NODES = 127


@dataclass(eq=False)
class TreeModel(ClassifierModel):
    """Fitted tree that also adds a ``leaf`` column. ``probability`` is the leaf's training class distribution."""

    tree: Tree
    n_features: int

    def _leaf_below(self, node: int, values: dict[int, Column]) -> Column | int:
        feature = self.tree.feature[node]
        left = int(self.tree.left[node])
        if feature < 0:
            return node
        goes_left = values[feature] <= float(self.tree.threshold[node])
        return F.when(goes_left, self._leaf_below(left, values)).otherwise(
            self._leaf_below(left + 1, values)
        )

    def _with_leaf(self, df: DataFrame) -> DataFrame:
        tree = self.tree
        if len(tree.left) > MAX_INLINE_NODES:
            leaf_array = map_vectors(
                FEATURES,
                self.n_features,
                lambda vectors: tree.leaves(vectors)[:, None].astype(float),
            )
            return df.withColumn(LEAF_COL, leaf_array).withColumn(
                LEAF_COL, F.col(LEAF_COL)[0].cast("int")
            )
        split_features = set(tree.feature.tolist()) - {-1}
        feature_cols = {
            f"_x{j}": F.coalesce(F.get(FEATURES, j), F.lit(0.0)) for j in split_features
        }
        leaf = F.when(
            is_complete(FEATURES, self.n_features),
            self._leaf_below(0, {j: F.col(f"_x{j}") for j in split_features}),
        )
        return (
            df.withColumns(feature_cols)
            .withColumn(LEAF_COL, prevent_inlining(leaf))
            .drop(*feature_cols)
        )

    def _shares(self) -> Column:
        probabilities = self.tree.counts / self.tree.counts.sum(axis=1, keepdims=True)
        return F.from_json(F.lit(str(probabilities.tolist())), "array<array<double>>")

    def add_scores(self, df: DataFrame) -> DataFrame:
        scored_df = self._with_leaf(df).withColumn(
            PROBABILITY, F.get(self._shares(), LEAF_COL)
        )
        return scored_df.withColumn(PREDICTION, argmax_class(PROBABILITY, self.classes))


@dataclass(eq=False)
class DecisionTree(Classifier):
    """Decision tree with binary threshold splits. Nodes with fewer than ``min_split`` rows are not split.

    Candidate thresholds divide each feature into ``max_bins`` bins and are computed in one pass over all rows.
    Frequent values get their own bin, as does every value of a low-cardinality feature.
    """

    criterion: str = "gini"
    max_depth: int = 6
    min_split: int = 2
    max_bins: int = 64

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.criterion not in CRITERIA or self.max_depth < 1 or self.max_bins < 2:
            raise ValueError(
                f"Expected a criterion in {CRITERIA}, a positive depth and at least 2 bins: {self}"
            )

    def _edges(self, training: TrainingSet) -> np.ndarray:
        """Compute each feature's bin edges, concurrently precomputing the class counts needed for training."""
        compute_spans = partial(
            feature_spans,
            training.rows,
            FEATURES,
            training.n_features,
            1 / self.max_bins,
        )
        spans_by_feature, _ = run_concurrently(
            training.rows.sparkSession, compute_spans, lambda: training.class_counts
        )
        return np.array(
            [
                _compute_split_thresholds(spans, self.max_bins)
                for spans in spans_by_feature
            ]
        )

    def train(self, training: TrainingSet) -> TreeModel:
        spec = TreeSpec(0, NO_FOLD, self.criterion, self.max_depth, self.min_split)
        bin_edges = self._edges(training)
        n_classes = len(training.classes)
        (tree,) = grow_trees(
            _add_resample_columns(training, 0),
            training.n_rows,
            bin_edges,
            n_classes,
            [spec],
        )
        return TreeModel(training.classes, tree, training.n_features)

    def cross_validate(
        self, folds: Folds, candidates: Sequence[Hyperparameters]
    ) -> CrossValidationResult:
        """Cross-validate the candidates, growing the full-data tree with the fold trees to avoid a separate refit."""
        if any(
            params.keys() - {"criterion", "max_depth", "min_split"}
            for params in candidates
        ):
            return super().cross_validate(folds, candidates)
        training = folds.source
        n_features = folds.source.n_features
        df, refit_split = folds.rows, (0, NO_FOLD)
        if folds.resampled:
            df, refit_split = df.unionByName(
                _add_resample_columns(training, folds.n_resamples)
            ), (folds.n_resamples, NO_FOLD)
        splits = [refit_split, *np.ndindex(folds.n_resamples, folds.n_folds)]

        estimators, specs = [self.with_settings(params) for params in candidates], []
        for criterion in dict.fromkeys(estimator.criterion for estimator in estimators):
            group = [
                estimator
                for estimator in estimators
                if estimator.criterion == criterion
            ]
            limits = max(estimator.max_depth for estimator in group), min(
                estimator.min_split for estimator in group
            )
            specs += [TreeSpec(*split, criterion, *limits) for split in splits]
        unpruned_trees = grow_trees(
            df, training.n_rows, self._edges(training), len(training.classes), specs
        )
        tree_by_key = {spec[:3]: tree for spec, tree in zip(specs, unpruned_trees)}
        trees = {
            s: [
                tree_by_key[*s, e.criterion].pruned(e.max_depth, e.min_split)
                for e in estimators
            ]
            for s in splits
        }

        def predict(
            resample: int, fold: int, held_out: pa.RecordBatch
        ) -> list[np.ndarray]:
            vectors = to_matrix(held_out[FEATURES], n_features)
            return [
                tree.counts.argmax(axis=1)[tree.leaves(vectors)]
                for tree in trees[resample, fold]
            ]

        refit_models = [
            TreeModel(training.classes, tree, n_features)
            for tree in trees.pop(refit_split)
        ]
        return CrossValidationResult(
            folds.accuracy(folds.rows.drop(LABEL), len(candidates), predict),
            refit_models,
        )


def _compute_split_thresholds(spans: list[ValueSpan], n_bins: int) -> np.ndarray:
    """Compute thresholds by repeatedly bisecting the splittable bin with the most rows.

    Bins are split only at span boundaries. Stops at ``n_bins`` bins or when no bin can be split.
    """
    low, high = np.array([(span.low, span.high) for span in spans]).T
    cum_counts = np.cumsum([0, *(span.count for span in spans)])
    boundaries = np.array([0, len(spans)])
    for _ in range(min(n_bins, len(spans)) - 1):
        largest_bin = np.where(
            np.diff(boundaries) > 1, np.diff(cum_counts[boundaries]), 0
        ).argmax()
        start, end = boundaries[largest_bin : largest_bin + 2]
        imbalance = np.abs(
            2 * cum_counts[start + 1 : end] - cum_counts[start] - cum_counts[end]
        )
        boundaries = np.insert(
            boundaries, largest_bin + 1, start + 1 + imbalance.argmin()
        )
    left_max = high[boundaries[1:-1] - 1]
    right_min = low[boundaries[1:-1]]
    midpoints = np.clip(
        left_max / 2 + right_min / 2, left_max, np.nextafter(right_min, -np.inf)
    )
    return np.pad(midpoints, (0, n_bins - 1 - len(midpoints)), constant_values=high[-1])


def _add_resample_columns(training: TrainingSet, number: int) -> DataFrame:
    return training.indexed.withColumns(
        {"copies": F.lit(1), "resample": F.lit(number), "fold": F.lit(0)}
    )
