"""Grid search and random search with stratified cross-validation."""

from __future__ import annotations

import random
import statistics
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.draws import random_key
from tablewright.models.base import (
    CLASS_INDEX,
    ID,
    Classifier,
    ClassifierModel,
    Folds,
    TrainingSet,
)
from tablewright.operators.bootstrap import REPLICATE, poisson_resamples
from tablewright.operators.splitting import assign_folds

TIE_TOLERANCE = 1e-12

ParamGrid = Mapping[str, Sequence]


def expand_param_grid(
    grid: ParamGrid, sample_size: int | None = None, seed: int = 0
) -> list[dict]:
    """Return all parameter combinations in grid order, randomly sampled down to ``sample_size`` if given."""
    candidates = [dict(zip(grid, values)) for values in product(*grid.values())]
    if sample_size is None or sample_size >= len(candidates):
        return candidates
    return [
        candidates[index]
        for index in sorted(
            random.Random(seed).sample(range(len(candidates)), sample_size)
        )
    ]


def best_score_index(scores: np.ndarray) -> int:
    """Return the index of the first score within ``TIE_TOLERANCE`` of the maximum."""
    return int(np.argmax(scores >= np.nanmax(scores) - TIE_TOLERANCE))


def stratified_folds(training: TrainingSet, n_folds: int) -> Folds:
    """Build stratified folds without resampling by splitting each class into contiguous blocks in id order."""
    df, n_rows = assign_folds(training.indexed, ID, n_folds, CLASS_INDEX)
    df = df.withColumns({"resample": F.lit(0), "copies": F.lit(1)})
    return Folds(training, df, n_rows, 1, n_folds, resampled=False)


def bootstrap_folds(
    training: TrainingSet, n_resamples: int, n_folds: int, seed: int
) -> Folds:
    """Build shuffled, stratified folds for each bootstrap resample. All copies of a row share a fold."""
    df = poisson_resamples(training.indexed, ID, n_resamples, seed)
    df = df.withColumn("resample", F.col(REPLICATE) - 1).drop(REPLICATE)
    sort_key = random_key(seed, ID, "resample", F.lit("fold"))
    stratum = F.col("resample") * len(training.classes) + F.col(CLASS_INDEX)
    df, n_rows = assign_folds(df, sort_key, n_folds, stratum)
    return Folds(training, df, n_rows, n_resamples, n_folds, resampled=True)


class TuningResult(NamedTuple):
    """The result of a hyperparameter search.

    Attributes:
        accuracies: Mean fold accuracy by resample and candidate.
        winners: Index of the best candidate in each resample.
        best: The most frequent index in ``winners``.
        model: The best candidate, refitted on all rows.
    """

    accuracies: np.ndarray
    winners: list[int]
    best: int
    model: ClassifierModel


def tune(
    classifier: Classifier,
    folds: Folds,
    candidates: Sequence[dict],
    cv_result: Validation | None = None,
) -> TuningResult:
    """Cross-validate the candidates, select the one that is best in the most resamples and refit it on all rows.

    Pass ``cv_result`` if the candidates have already been cross-validated alongside other classifiers.
    """
    fold_accuracies, refit_models = cv_result or classifier.cross_validate(
        folds, candidates
    )
    accuracies = np.nanmean(fold_accuracies, axis=2)
    best_per_resample = [
        best_score_index(resample_scores) for resample_scores in accuracies
    ]
    best = min(statistics.multimode(best_per_resample))
    model = (
        refit_models[best]
        if refit_models
        else classifier.with_settings(candidates[best]).train(folds.source)
    )
    return TuningResult(accuracies, best_per_resample, best, model)


@dataclass(eq=False)
class TunedModel(ClassifierModel):
    """The candidate with the highest mean fold accuracy, refitted on all rows."""

    model: ClassifierModel
    candidates: list[dict]
    accuracies: list[float]
    best: int

    @property
    def results(self) -> list[tuple]:
        """One tuple per candidate: its parameter values in grid order, mean accuracy and whether it is the best."""
        scored = enumerate(zip(self.candidates, self.accuracies))
        return [
            (*params.values(), accuracy, index == self.best)
            for index, (params, accuracy) in scored
        ]

    def add_scores(self, df: DataFrame) -> DataFrame:
        return self.model.add_scores(df)


@dataclass(eq=False)
class GridSearch(Classifier):
    """Search a full hyperparameter grid, or a seeded random subset of ``sample`` combinations.

    Candidates are ranked by unweighted mean fold accuracy, with ties broken by grid order.
    """

    classifier: Classifier
    grid: ParamGrid
    folds: int = 3
    sample: int | None = None
    seed: int = 0

    def train(self, training: TrainingSet) -> TunedModel:
        candidates = expand_param_grid(self.grid, self.sample, self.seed)
        with training.held() as training:
            result = tune(
                self.classifier, stratified_folds(training, self.folds), candidates
            )
        return TunedModel(
            training.classes,
            result.model,
            candidates,
            result.accuracies[0].tolist(),
            result.best,
        )
