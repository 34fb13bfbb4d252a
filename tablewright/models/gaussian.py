"""Classifiers with Gaussian class distributions. Each is fitted from a single aggregation of per-class moments."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.arrays import map_vectors, to_matrix
from tablewright.functions.names import columns
from tablewright.functions.numeric import (
    pairwise_sum,
    prevent_inlining,
    is_complete,
    argmax_class,
    weighted_sum,
)
from tablewright.models.base import (
    FEATURES,
    LABEL,
    MARGIN,
    NO_TRAINING_ROWS_MESSAGE,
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
from tablewright.operators.moments import Moments
from tablewright.stages import saveable

SINGULARITY_TOLERANCE = 1e-12
# Clip deviations to this value so that squaring an extreme outlier does not overflow.
MAX_DEVIATION = 1e100
# Larger expressions exceed the JVM's JIT compilation limit and run faster in NumPy.
MAX_INLINE_TERMS = 200


@saveable
@dataclass(frozen=True)
class Discriminant:
    """Unnormalized log posteriors: ``constant + linear @ z - |whitening @ z + offset|^2 / 2``.

    ``z`` is a feature vector minus ``center``; the other arrays have one entry per class.
    """

    center: np.ndarray
    constant: np.ndarray
    linear: np.ndarray
    whitening: np.ndarray
    offset: np.ndarray

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        z = np.clip(vectors - self.center, -MAX_DEVIATION, MAX_DEVIATION)
        scores = z @ self.linear.T + self.constant
        for k, (whitening, offset) in enumerate(zip(self.whitening, self.offset)):
            whitened = z @ whitening.T + offset
            scores[:, k] -= np.einsum("ij,ij->i", whitened, whitened) / 2
        return scores


@dataclass(eq=False)
class GaussianModel(ClassifierModel):
    """A fitted Gaussian classifier. Scoring is a row-wise projection, so it also supports streaming DataFrames."""

    discriminant: Discriminant
    gives_margins: bool

    def _with_margins(self, df: DataFrame) -> DataFrame:
        d = self.discriminant
        if (
            np.count_nonzero(d.linear) + np.count_nonzero(d.whitening)
            > MAX_INLINE_TERMS
        ):
            return df.withColumn(MARGIN, map_vectors(FEATURES, len(d.center), d))
        low = F.lit(-MAX_DEVIATION)
        high = F.lit(MAX_DEVIATION)
        two = F.lit(2.0)
        deviations = {
            f"_z{j}": F.least(F.greatest(F.get(FEATURES, j) - center, low), high)
            for j, center in enumerate(d.center.tolist())
        }
        z = [F.col(name) for name in deviations]
        margin_exprs = []
        for constant, linear, whitening, offset in zip(
            d.constant, d.linear, d.whitening, d.offset
        ):
            squares = [
                F.pow(weighted_sum(row, z, shift), two)
                for row, shift in zip(whitening, offset)
            ]
            score = weighted_sum(linear, z, constant)
            margin_exprs.append(
                score - pairwise_sum(squares) * 0.5 if squares else score
            )
        margins = F.when(is_complete(FEATURES, len(z)), F.array(*margin_exprs))
        return df.withColumns(deviations).withColumn(MARGIN, prevent_inlining(margins))

    def add_scores(self, df: DataFrame) -> DataFrame:
        margins = F.col(MARGIN)
        max_margin = F.array_max(MARGIN)
        odds = [F.exp(margins[k] - max_margin) for k in range(len(self.classes))]
        scored_df = self._with_margins(df).withColumns(
            {"_odds": F.array(*odds), PREDICTION: argmax_class(MARGIN, self.classes)}
        )
        score_cols = (
            [PREDICTION, PROBABILITY, MARGIN]
            if self.gives_margins
            else [PREDICTION, PROBABILITY]
        )
        return with_normalized_totals(
            scored_df, "_odds", len(odds), PROBABILITY
        ).select(*columns(df.columns), *score_cols)


class GaussianClassifier(Classifier):
    """Base class for Gaussian classifiers, with per-class means and training class frequencies as priors."""

    gives_margins: ClassVar[bool] = True

    @abstractmethod
    def discriminant(
        self, moments: dict[object, Moments], total: Moments
    ) -> Discriminant:
        """Fit the discriminant from the per-class moments (in class order) and the overall moments."""

    def _solve(self, moments: dict[object, Moments]) -> Discriminant:
        if not moments:
            raise ValueError(NO_TRAINING_ROWS_MESSAGE)
        first, *others = moments.values()
        return self.discriminant(moments, sum(others, first))

    def train(self, training: TrainingSet) -> GaussianModel:
        moments = training.class_moments
        return GaussianModel(list(moments), self._solve(moments), self.gives_margins)

    def cross_validate(
        self, folds: Folds, candidates: Sequence[Hyperparameters]
    ) -> CrossValidationResult:
        return CrossValidationResult(
            cross_validate_gaussian_classifiers(
                [self.with_settings(params) for params in candidates], folds
            )
        )


def cross_validate_gaussian_classifiers(
    classifiers: Sequence[GaussianClassifier], folds: Folds
) -> np.ndarray:
    """Held-out accuracy by resample, classifier and fold, for Gaussian classifiers of any kinds.

    Two passes serve them all: the moments of the training folds are sums of per-fold moments.
    """
    classes = folds.source.classes
    n_features = folds.source.n_features
    fits = {}
    for resample, held_out in np.ndindex(folds.n_resamples, folds.n_folds):
        merged: dict[int, Moments] = {}
        for (fold_resample, fold, index), moments in sorted(
            folds.class_moments.items()
        ):
            if fold_resample == resample and fold != held_out:
                merged[index] = merged.get(index, Moments.empty(n_features)) + moments
        moments_by_label = {classes[index]: merged[index] for index in sorted(merged)}
        fits[resample, held_out] = np.array(sorted(merged)), [
            c._solve(moments_by_label) for c in classifiers
        ]

    def predict(resample: int, fold: int, batch: pa.RecordBatch) -> list[np.ndarray]:
        vectors, (class_indexes, discriminants) = (
            to_matrix(batch[FEATURES], n_features),
            fits[resample, fold],
        )
        return [
            class_indexes[discriminant(vectors).argmax(axis=1)]
            for discriminant in discriminants
        ]

    return folds.accuracy(folds.rows.drop(LABEL), len(classifiers), predict)


def _log_priors(moments: dict[object, Moments], total: Moments) -> np.ndarray:
    return np.log([stats.count / total.count for stats in moments.values()])


def _correlation(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the correlation matrix and scale factors. Scaling makes rank tests independent of feature units."""
    scale = np.sqrt(np.diag(covariance))
    scale = np.where(scale > 0, scale, 1.0)
    return covariance / np.outer(scale, scale), scale


def _build_quadratic_discriminant(
    moments: dict[object, Moments], total: Moments, covariances: list[np.ndarray]
) -> Discriminant:
    whitening = []
    for label, covariance in zip(moments, covariances):
        correlation, scale = _correlation(covariance)
        if np.linalg.eigvalsh(correlation)[0] <= SINGULARITY_TOLERANCE:
            raise ValueError(
                f"The covariance of class {label!r} is singular; it needs more rows or shrinkage"
            )
        whitening.append(
            np.tril(np.linalg.inv(np.linalg.cholesky(correlation))) / scale
        )
    offset = np.array(
        [w @ (total.mean - stats.mean) for w, stats in zip(whitening, moments.values())]
    )
    constant = _log_priors(moments, total) + [
        np.log(np.diag(w)).sum() for w in whitening
    ]
    return Discriminant(
        total.mean, constant, np.zeros_like(offset), np.array(whitening), offset
    )


@dataclass(eq=False)
class LinearDiscriminant(GaussianClassifier):
    """Linear discriminant analysis (LDA) with a pooled covariance matrix. Singular directions are ignored."""

    def discriminant(
        self, moments: dict[object, Moments], total: Moments
    ) -> Discriminant:
        pooled_cov = sum(stats.scatter for stats in moments.values()) / max(
            total.count - len(moments), 1
        )
        correlation, scale = _correlation(pooled_cov)
        precision = np.linalg.pinv(
            correlation, SINGULARITY_TOLERANCE, hermitian=True
        ) / np.outer(scale, scale)
        means = np.array([stats.mean - total.mean for stats in moments.values()])
        linear = means @ precision
        constant = _log_priors(moments, total) - (linear * means).sum(axis=1) / 2
        return Discriminant(
            total.mean,
            constant,
            linear,
            np.zeros((len(means), 0, len(scale))),
            means[:, :0],
        )


@dataclass(eq=False)
class QuadraticDiscriminant(GaussianClassifier):
    """QDA with each class's sample covariance S regularized to ``(1 - shrinkage) * S + shrinkage * I``."""

    shrinkage: float = 0.0

    def discriminant(
        self, moments: dict[object, Moments], total: Moments
    ) -> Discriminant:
        if not 0 <= self.shrinkage <= 1:
            raise ValueError(
                f"shrinkage must lie between 0 and 1, not {self.shrinkage}"
            )
        ridge = self.shrinkage * np.eye(len(total.mean))
        covariances = [
            stats.scatter / max(stats.count - 1, 1) for stats in moments.values()
        ]
        return _build_quadratic_discriminant(
            moments, total, [(1 - self.shrinkage) * cov + ridge for cov in covariances]
        )


@dataclass(eq=False)
class NaiveBayes(GaussianClassifier):
    """Gaussian naive Bayes. Adds ``smoothing`` times the largest overall feature variance to every variance."""

    gives_margins: ClassVar[bool] = False
    smoothing: float = 1e-9

    def discriminant(
        self, moments: dict[object, Moments], total: Moments
    ) -> Discriminant:
        epsilon = self.smoothing * np.diag(total.scatter).max() / total.count
        variances = [
            np.diag(stats.scatter) / stats.count + epsilon for stats in moments.values()
        ]
        return _build_quadratic_discriminant(
            moments, total, [np.diag(variance) for variance in variances]
        )
