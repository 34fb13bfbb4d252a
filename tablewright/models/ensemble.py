"""A voting ensemble whose members are weighted by cross-validation accuracy."""

from __future__ import annotations

import logging
import statistics
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.names import column, columns
from tablewright.functions.numeric import weighted_sum
from tablewright.models.base import (
    MARGIN,
    PREDICTION,
    PROBABILITY,
    Classifier,
    ClassifierModel,
    Folds,
    TrainingSet,
    CrossValidationResult,
    add_model_predictions,
)
from tablewright.models.gaussian import (
    GaussianClassifier,
    LinearDiscriminant,
    NaiveBayes,
    QuadraticDiscriminant,
    cross_validate_gaussian_classifiers,
)
from tablewright.models.knn import NearestNeighbours
from tablewright.models.tree import DecisionTree
from tablewright.models.tuning import (
    ParamGrid,
    bootstrap_folds,
    expand_param_grid,
    tune,
)
from tablewright.runtime import cached, run_concurrently
from tablewright.stages import saveable

log = logging.getLogger(__name__)

MAX_EXACT_FEATURES = 16
HIGH_DIM_RECALL = 0.95
# Suggested grids for the default members. The linear discriminant and naive Bayes need no tuning.
PRESET_GRIDS: dict[str, ParamGrid] = {
    "qda": {"shrinkage": [step / 7 for step in range(8)]},
    "knn": {"k": [5, 10, 20, 35], "weighting": ["distance", "uniform"]},
    "tree": {
        "criterion": ["entropy", "gini"],
        "max_depth": [3, 6, 9, 10, 12],
        "min_split": [10, 20, 30],
    },
}


def default_members(n_features: int) -> dict[str, Classifier]:
    """Return five classifiers that tend to make different kinds of errors.

    Above 16 features an exact neighbour search would compare nearly all pairs, so k-NN uses an approximate index.
    """
    return {
        "lda": LinearDiscriminant(),
        "qda": QuadraticDiscriminant(),
        "gnb": NaiveBayes(),
        "knn": NearestNeighbours(
            recall=1.0 if n_features <= MAX_EXACT_FEATURES else HIGH_DIM_RECALL
        ),
        "tree": DecisionTree(),
    }


@saveable
@dataclass(frozen=True)
class Member:
    """A member refitted with ``settings``, plus its best score and best hyperparameters for each resample."""

    model: ClassifierModel
    settings: dict
    scores: list[float]
    winners: list[dict]

    @property
    def median_score(self) -> float:
        """The median score across resamples. The member's weight is proportional to it."""
        return statistics.median(self.scores)


@dataclass(eq=False)
class EnsembleModel(ClassifierModel):
    """A fitted ensemble whose ``prediction`` is the weighted hard vote, with ties broken by smallest class label.

    ``probability`` and ``margin`` are weighted means over the members that provide them, so their argmax
    can differ from the vote. Each member's prediction is added as a column named after the member.
    """

    members: dict[str, Member]
    weights: dict[str, float]

    def _vote(self) -> Column:
        """Return the predicted label with the highest total member weight."""
        weights = [self.weights[name] for name in self.members]
        predictions = columns(self.members)

        def build_sort_key(label: Column) -> Column:
            vote_weight = weighted_sum(
                weights, [other.eqNullSafe(label).cast("int") for other in predictions]
            )
            return F.struct((-vote_weight).alias("against"), label.alias("label"))

        return F.array_min(F.array(*map(build_sort_key, predictions)))["label"]

    def _blend(self, score_cols: Mapping[str, str]) -> Column:
        """Return the element-wise weighted mean of the score columns, which are keyed by member name."""
        total_weight = sum(self.weights[name] for name in score_cols) or 1

        def apply_weight(name: str) -> Column:
            return F.transform(
                column(score_cols[name]),
                lambda score: score * (self.weights[name] / total_weight),
            )

        return reduce(
            lambda acc, scores: F.zip_with(acc, scores, lambda a, b: a + b),
            map(apply_weight, score_cols),
        )

    def add_scores(self, df: DataFrame) -> DataFrame:
        scored_df = add_model_predictions(
            df, {name: member.model for name, member in self.members.items()}
        )
        blended_cols = []
        for kind in (PROBABILITY, MARGIN):
            if score_cols := {
                name: f"{name}_{kind}"
                for name in self.members
                if f"{name}_{kind}" in scored_df.columns
            }:
                blended_cols.append(self._blend(score_cols).alias(kind))
        passthrough_cols = dict.fromkeys([*df.columns, *self.members])
        return scored_df.select(
            *columns(passthrough_cols), self._vote().alias(PREDICTION), *blended_cols
        )

    def score(self, df: DataFrame, metric: str = "precision") -> float | None:
        return super().score(df, metric)


@dataclass(eq=False)
class VotingEnsemble(Classifier):
    """Tune and score every member on the same bootstrap resamples, then refit it on all rows.

    In each resample a member's score is the best mean fold accuracy among its grid candidates. Its
    weight is proportional to its median score, and it is refitted with the most frequently selected candidate.

    Attributes:
        members: The classifiers by name. Defaults to :func:`default_members`.
        grids: The hyperparameter grids by member name, such as :data:`PRESET_GRIDS`.
        sample: The number of candidates to sample at random from each grid; None searches the full grid.
    """

    members: Mapping[str, Classifier] | None = None
    grids: Mapping[str, ParamGrid] = field(default_factory=dict)
    sample: int | None = 5
    folds: int = 3
    resamples: int = 5
    seed: int = 0

    def train(self, training: TrainingSet) -> EnsembleModel:
        if self.members is None:
            return self.with_settings(
                {"members": default_members(training.n_features)}
            ).train(training)
        gaussian_names = [
            name
            for name, member in self.members.items()
            if isinstance(member, GaussianClassifier)
        ]
        other_names = [name for name in self.members if name not in gaussian_names]
        with training.held() as training:
            folds = bootstrap_folds(training, self.resamples, self.folds, self.seed)
            with cached(folds.rows) as folds_df:
                gaussian_members, *other_members = run_concurrently(
                    folds_df.sparkSession,
                    partial(self._tune_gaussians, gaussian_names, folds),
                    *[partial(self._tune, name, folds) for name in other_names],
                )
        tuned = dict(
            zip(gaussian_names + other_names, gaussian_members + other_members)
        )
        members = {name: tuned[name] for name in self.members}
        total = sum(member.median_score for member in members.values())
        weights = {
            name: m.median_score / total if total else 1 / len(members)
            for name, m in members.items()
        }
        log.info("Ensemble weights: %s", weights)
        return EnsembleModel(training.classes, members, weights)

    def _candidates(self, name: str) -> list[dict]:
        return expand_param_grid(self.grids.get(name, {}), self.sample, self.seed)

    def _tune_gaussians(self, names: list[str], folds: Folds) -> list[Member]:
        """Tune the Gaussian members, scoring all their candidates in a single pass over the folds."""
        if not names:
            return []
        trials = [(name, params) for name in names for params in self._candidates(name)]
        accuracy = cross_validate_gaussian_classifiers(
            [self.members[name].with_settings(params) for name, params in trials], folds
        )
        return [
            self._tune(
                name,
                folds,
                CrossValidationResult(
                    accuracy[:, [member_name == name for member_name, _ in trials]]
                ),
            )
            for name in names
        ]

    def _tune(
        self, name: str, folds: Folds, cv_result: CrossValidationResult | None = None
    ) -> Member:
        candidates = self._candidates(name)
        result = tune(self.members[name], folds, candidates, cv_result)
        scores = [
            float(accuracies[best])
            for accuracies, best in zip(result.accuracies, result.winners)
        ]
        return Member(
            result.model,
            candidates[result.best],
            scores,
            [candidates[best] for best in result.winners],
        )
