"""Adapters for using any MLlib estimator in tuning, ensembles and evaluation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.names import column, columns
from tablewright.functions.numeric import class_at, is_complete
from tablewright.models.base import (
    CLASS_INDEX,
    FEATURES,
    MARGIN,
    PREDICTION,
    PROBABILITY,
    Classifier,
    ClassifierModel,
    Hyperparameters,
    TrainingSet,
)
from tablewright.models.regression import FITTED_COL, filter_finite_rows
from tablewright.runtime import cached, repartition_if_small
from tablewright.stages import Fitted, Learner

_COLUMN_PARAMS = {
    "featuresCol": "_vector",
    "labelCol": "_target",
    "predictionCol": "_prediction",
    "probabilityCol": "_probability",
    "rawPredictionCol": "_raw",
}


def _with_params(estimator: Estimator, params: Hyperparameters) -> Estimator:
    return estimator.copy(
        {estimator.getParam(name): value for name, value in params.items()}
    )


def _fit(
    estimator: Estimator, df: DataFrame, features: Column, target: Column
) -> PipelineModel:
    configured = _with_params(
        estimator,
        {name: col for name, col in _COLUMN_PARAMS.items() if estimator.hasParam(name)},
    )
    training_df = df.select(
        array_to_vector(features).alias("_vector"),
        target.cast("double").alias("_target"),
    )
    with cached(repartition_if_small(training_df)) as cached_df:
        return PipelineModel([configured.fit(cached_df)])


def _apply_model(
    model: PipelineModel, df: DataFrame, features: Column, n_features: int
) -> DataFrame:
    """Score ``df``. MLlib rejects incomplete vectors, so replace them with zeros and set ``_usable`` to false."""
    is_valid = is_complete("_vector", n_features)
    vector = array_to_vector(
        F.when(is_valid, F.col("_vector")).otherwise(
            F.array_repeat(F.lit(0.0), n_features)
        )
    )
    return model.transform(
        df.withColumn("_vector", features).withColumns(
            {"_usable": is_valid, "_vector": vector}
        )
    )


@dataclass(eq=False)
class MLlibClassifierModel(ClassifierModel):
    """A fitted MLlib classifier."""

    model: PipelineModel
    n_features: int
    gives_margins: bool

    def add_scores(self, df: DataFrame) -> DataFrame:
        scored_df = _apply_model(self.model, df, F.col(FEATURES), self.n_features)
        scores = {PREDICTION: class_at(F.col("_prediction").cast("int"), self.classes)}
        if "_probability" in scored_df.columns:
            scores[PROBABILITY] = vector_to_array(F.col("_probability"))
        if self.gives_margins:
            scores[MARGIN] = vector_to_array(F.col("_raw"))
        is_valid = F.col("_usable")
        return scored_df.select(
            *columns(df.columns),
            *[F.when(is_valid, s).alias(name) for name, s in scores.items()],
        )


@dataclass(eq=False)
class MLlibClassifier(Classifier):
    """Wrap an MLlib classifier. Raw predictions are exposed as margins unless they only restate probabilities.

    Parameter grids use the estimator's own parameter names, such as ``regParam``.
    """

    estimator: Estimator

    def with_settings(self, params: Hyperparameters) -> Self:
        return type(self)(_with_params(self.estimator, params))

    def train(self, training: TrainingSet) -> MLlibClassifierModel:
        model = _fit(
            self.estimator, training.indexed, F.col(FEATURES), F.col(CLASS_INDEX)
        )
        has_param = self.estimator.hasParam
        has_margins = isinstance(self.estimator, LogisticRegression) or (
            has_param("rawPredictionCol") and not has_param("probabilityCol")
        )
        return MLlibClassifierModel(
            training.classes, model, training.n_features, has_margins
        )


@dataclass(eq=False)
class MLlibRegressorModel(Fitted):
    """A fitted MLlib regressor. Adds predictions in the ``fitted`` column."""

    model: PipelineModel
    predictors: list[str]

    def _transform(self, df: DataFrame) -> DataFrame:
        features = F.array(*columns(self.predictors)).cast("array<double>")
        scored_df = _apply_model(self.model, df, features, len(self.predictors))
        fitted_df = scored_df.withColumn(
            FITTED_COL, F.when(F.col("_usable"), F.col("_prediction"))
        )
        return fitted_df.drop("_usable", *_COLUMN_PARAMS.values())


@dataclass(eq=False)
class MLlibRegressor(Learner):
    """Wrap an MLlib regressor. ``partial(MLlibRegressor, estimator)`` is a ``regression.Regressor``."""

    estimator: Estimator
    predictors: Sequence[str]
    response: str

    def _fit(self, df: DataFrame) -> MLlibRegressorModel:
        valid_df = filter_finite_rows(df, [*self.predictors, self.response])
        features = F.array(*columns(self.predictors)).cast("array<double>")
        return MLlibRegressorModel(
            _fit(self.estimator, valid_df, features, column(self.response)),
            list(self.predictors),
        )
