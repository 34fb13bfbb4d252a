"""K-nearest-neighbour classification."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.arrays import to_list_array
from tablewright.functions.numeric import argmax_class
from tablewright.models.base import (
    CLASS_INDEX,
    FEATURES,
    ID,
    PREDICTION,
    PROBABILITY,
    Classifier,
    ClassifierModel,
    Folds,
    Hyperparameters,
    TrainingSet,
    CrossValidationResult,
    with_normalized_totals,
)
from tablewright.models.inverted_index import (
    N_CANDIDATES,
    InvertedIndex,
    search_other_folds,
)
from tablewright.models.neighbours import (
    NEIGHBOURS_COL,
    SearchConfig,
    nearest_neighbours,
)

WEIGHTINGS = ("uniform", "distance")
# Above this many features, axis-aligned cells prune almost no candidates.
MAX_CELL_FEATURES = 16


def _needs_index(n_features: int, slack: float, recall: float) -> bool:
    return recall < 1 or (n_features > MAX_CELL_FEATURES and not slack)


def _vote_totals(
    neighbours: pa.ListArray, k: int, weighting: str, n_classes: int
) -> np.ndarray:
    """Sum the votes of the first k neighbours per row and class. Each entry counts as ``copies`` neighbours."""
    entries = neighbours.flatten()
    row_idx = np.repeat(np.arange(len(neighbours)), neighbours.value_lengths())
    distance, class_idx, copies = (
        entries.field(name).to_numpy() for name in ("distance", CLASS_INDEX, "copies")
    )
    copies_before = np.cumsum(copies) - copies
    offsets = neighbours.offsets.to_numpy()
    votes = np.clip(
        k - (copies_before - copies_before[offsets[row_idx] - offsets[0]]), 0, copies
    ).astype(float)
    if weighting == "distance":
        has_exact_match = (
            np.bincount(row_idx, distance == 0, len(neighbours))[row_idx] > 0
        )
        votes *= np.divide(
            1, distance, out=(distance == 0).astype(float), where=~has_exact_match
        )
    totals = np.bincount(
        row_idx * n_classes + class_idx, votes, len(neighbours) * n_classes
    )
    return totals.astype(float).reshape(-1, n_classes)


@dataclass(eq=False)
class NeighboursModel(ClassifierModel):
    """A k-NN model that stores its training rows in a DataFrame or index. ``probability`` is each class's vote share."""

    shuffles_rows: ClassVar[bool] = True
    examples: DataFrame | InvertedIndex
    n_rows: int
    n_features: int
    k: int
    weighting: str
    slack: float

    def with_neighbours(self, df: DataFrame, exclude_self: bool = False) -> DataFrame:
        """Add a ``neighbours`` column, nearest first. ``exclude_self`` omits neighbours with the row's own id."""
        if isinstance(self.examples, InvertedIndex):
            search_fn = (
                self.examples.search_exactly
                if self.examples.is_exact
                else self.examples.search
            )
            return search_fn(df, exclude_self).drop(N_CANDIDATES)
        search = SearchConfig(self.n_features, self.k + exclude_self, self.slack)
        neighbours_df = nearest_neighbours(df, self.examples, self.n_rows, search)
        if not exclude_self:
            return neighbours_df
        other_neighbours = F.filter(
            NEIGHBOURS_COL, lambda neighbour: neighbour[ID] != F.col(ID)
        )
        return neighbours_df.withColumn(
            NEIGHBOURS_COL, F.slice(other_neighbours, 1, self.k)
        )

    def votes(self, weighting: str | None = None) -> Column:
        """Return the per-class vote totals of a row's ``neighbours``, or null if it has none."""
        k, weighting, n_classes = self.k, weighting or self.weighting, len(self.classes)

        @F.arrow_udf("array<double>")
        def count_votes(neighbours: pa.Array) -> pa.Array:
            has_neighbours = neighbours.value_lengths().to_numpy() > 0
            return to_list_array(
                _vote_totals(neighbours, k, weighting, n_classes)[has_neighbours],
                has_neighbours,
            )

        return count_votes(NEIGHBOURS_COL)

    def add_scores(self, df: DataFrame) -> DataFrame:
        votes_df = self.with_neighbours(df).withColumn("_votes", self.votes())
        scored_df = with_normalized_totals(
            votes_df, "_votes", len(self.classes), PROBABILITY
        )
        return scored_df.withColumn(
            PREDICTION, argmax_class("_votes", self.classes)
        ).drop(NEIGHBOURS_COL, "_votes")


@dataclass(eq=False)
class NearestNeighbours(Classifier):
    """Classify by a vote of the ``k`` nearest training rows. Ties go to the smallest class label.

    With 'distance' weighting, each vote has weight 1 / distance. If any neighbours are at distance 0, only
    they vote. The search is exact by default and uses spatial partitioning, or an :class:`InvertedIndex` above
    16 features. A positive ``slack`` selects an approximate spatial search (see :class:`SearchConfig`). A
    ``recall`` below 1 always uses the index, tuned to reach that recall on the rows passed to ``fit``.
    """

    k: int = 5
    weighting: str = "uniform"
    slack: float = 0.0
    recall: float = 1.0

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.k < 1 or self.weighting not in WEIGHTINGS or self.slack < 0:
            raise ValueError(
                f"Expected a positive k, a weighting in {WEIGHTINGS} and no negative slack: {self}"
            )
        if not 0 < self.recall <= 1 or (self.slack and self.recall < 1):
            raise ValueError(
                f"Expected a recall above 0 and at most 1, and no slack beside one below 1: {self}"
            )

    def _fit(self, df: DataFrame) -> NeighboursModel:
        return self.train(TrainingSet(df), likely_queries=df)

    def train(
        self, training: TrainingSet, likely_queries: DataFrame | None = None
    ) -> NeighboursModel:
        examples = training.indexed.select(ID, FEATURES, CLASS_INDEX)
        if _needs_index(training.n_features, self.slack, self.recall):
            examples = InvertedIndex.build(examples, self.k)
        if self.recall < 1:
            examples = examples.tuned(
                training.rows if likely_queries is None else likely_queries, self.recall
            )
        shape = training.n_rows, training.n_features
        return NeighboursModel(
            training.classes, examples, *shape, self.k, self.weighting, self.slack
        )

    def cross_validate(
        self, folds: Folds, candidates: Sequence[Hyperparameters]
    ) -> CrossValidationResult:
        """Evaluate all candidates with one search, using their largest k, lowest slack and highest recall."""
        classifiers = [self.with_settings(params) for params in candidates]
        vote_params = [(c.k, c.weighting) for c in classifiers]
        n_classes = len(folds.source.classes)
        search = SearchConfig(
            folds.source.n_features,
            max(c.k for c in classifiers),
            min(c.slack for c in classifiers),
        )
        query_df = folds.rows.select(
            "resample", "fold", "copies", CLASS_INDEX, ID, FEATURES
        )
        recall = max(c.recall for c in classifiers)
        if _needs_index(folds.source.n_features, search.slack, recall):
            neighbours_df = search_other_folds(
                query_df, folds.n_resamples, folds.n_folds, search.k, recall
            )
        else:
            neighbours_df = nearest_neighbours(
                query_df, folds.rows, folds.n_rows, search, folds.n_resamples
            )

        def predict(
            resample: int, fold: int, batch: pa.RecordBatch
        ) -> list[np.ndarray]:
            return [
                _vote_totals(batch[NEIGHBOURS_COL], *params, n_classes).argmax(axis=1)
                for params in vote_params
            ]

        return CrossValidationResult(
            folds.accuracy(neighbours_df.drop(ID, FEATURES), len(candidates), predict)
        )
