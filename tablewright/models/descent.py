"""Linear regression by full-batch gradient descent."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewright.models.regression import LinearModel
from tablewright.operators.moments import table_moments
from tablewright.runtime import create_local_dataframe
from tablewright.stages import Learner

log = logging.getLogger(__name__)


@dataclass(eq=False)
class GradientDescentModel(LinearModel):
    """The final model on the original predictor scale, with its training history and stopping reason.

    ``outcome`` is 'converged', 'diverged' or 'step limit'.
    """

    steps: list[list[float]]
    outcome: str

    def trace(self, spark: SparkSession) -> DataFrame:
        """Return ``mse``, ``intercept`` and ``b_<predictor>`` per zero-based ``step``, for the scaled predictors."""
        schema = StructType().add("step", "integer")
        for name in ["mse", "intercept", *(f"b_{name}" for name in self.predictors)]:
            schema.add(name, "double")
        return create_local_dataframe(
            spark, [(index, *step) for index, step in enumerate(self.steps)], schema
        )


@dataclass(eq=False)
class GradientDescent(Learner):
    """Minimize mean squared error, starting from zero weights, until a step improves it by less than ``tolerance``.

    The full-batch loss and gradient are exact functions of the table's moments, so the table
    is scanned once regardless of the number of steps. ``standardize`` first centres the predictors on
    their mean and scales them by their sample standard deviation.
    """

    predictors: Sequence[str]
    response: str
    rate: float = 1.0
    tolerance: float = 10.0
    max_steps: int = 1000
    standardize: bool = True

    def _fit(self, df: DataFrame) -> GradientDescentModel:
        moments = table_moments(df, [*self.predictors, self.response])
        n_features = len(self.predictors)
        if moments.count < 2:
            raise ValueError(
                f"Gradient descent needs at least 2 complete rows, not {moments.count}"
            )
        center = np.zeros(n_features + 1)
        scale = np.ones(n_features + 1)
        if self.standardize:
            stddev = np.sqrt(
                np.diag(moments.scatter)[:n_features] / (moments.count - 1)
            )
            center[:n_features], scale[:n_features] = moments.mean[
                :n_features
            ], np.where(stddev > 0, stddev, 1)
        mean = (moments.mean - center) / scale
        covariance = moments.scatter / np.outer(scale, scale) / moments.count

        # A row's residual is the intercept plus the dot product of its scaled values and these weights.
        intercept = 0.0
        weights = np.append(np.zeros(n_features), -1.0)
        history, stop_reason = [], "step limit"
        for _ in range(self.max_steps + 1):
            residual_mean = intercept + mean @ weights
            residual_cov = covariance @ weights
            history.append(
                [
                    float(residual_mean**2 + weights @ residual_cov),
                    float(intercept),
                    *weights[:n_features].tolist(),
                ]
            )
            if (
                len(history) > 1
                and not (improvement := history[-2][0] - history[-1][0])
                >= self.tolerance
            ):
                stop_reason = "converged" if improvement >= 0 else "diverged"
                break
            intercept -= self.rate * residual_mean
            weights[:n_features] -= (
                self.rate * (residual_cov + residual_mean * mean)[:n_features]
            )

        level = logging.INFO if stop_reason == "converged" else logging.WARNING
        log.log(
            level,
            "Gradient descent ended after step %d: %s",
            len(history) - 1,
            stop_reason,
        )
        mse, intercept, *scaled_slopes = history[-1]
        slopes = np.array(scaled_slopes) / scale[:n_features]
        r2 = 1 - mse / float(covariance[-1, -1]) if covariance[-1, -1] > 0 else None
        raw_intercept = float(intercept - slopes @ center[:n_features])
        return GradientDescentModel(
            list(self.predictors),
            slopes.tolist(),
            raw_intercept,
            moments.count,
            r2,
            history,
            stop_reason,
        )
