"""Base classes and shared utilities for classifiers.

A classifier reads the columns ``id`` (a unique integer), ``features`` (``array<double>``) and
``label``. Its model adds ``prediction`` and, where supported, ``probability`` and ``margin``: arrays
with one score per class, in the order of its ``classes``. Rows with incomplete features are
excluded from training and get null scores.
"""

from __future__ import annotations

import dataclasses
from abc import abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import product
from typing import Any, ClassVar, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.arrays import sum_over_batches
from tablewright.evaluation.metrics import score_predictions
from tablewright.functions.draws import uniform
from tablewright.functions.names import ColumnOrName, column, columns
from tablewright.functions.numeric import pairwise_sum, class_index, is_complete
from tablewright.operators.bootstrap import expand_copies
from tablewright.operators.cleaning import drop_sparse_rows, value_or_null
from tablewright.operators.encoding import MAX_CLASSES
from tablewright.operators.moments import Moments, vector_moments
from tablewright.runtime import (
    cached,
    collect_bounded,
    computed_once,
    run_concurrently,
    repartition_if_small,
)
from tablewright.stages import Fitted, Learner

ID = "id"
FEATURES = "features"
LABEL = "label"
CLASS_INDEX = "class_index"
PREDICTION = "prediction"
PROBABILITY = "probability"
MARGIN = "margin"
SCORE_COLUMNS = (PREDICTION, PROBABILITY, MARGIN)
N_FEATURES_KEY = "n_features"
NO_TRAINING_ROWS_MESSAGE = (
    "There are no labelled rows with complete features to train on"
)

Hyperparameters = Mapping[str, Any]


def as_examples(
    df: DataFrame,
    id_col: ColumnOrName,
    features: str | Sequence[ColumnOrName],
    label: ColumnOrName | None = None,
    n_features: int | None = None,
) -> DataFrame:
    """Add the classifier input columns and keep only rows whose features are all finite.

    ``features`` is a list of numeric columns, or the name of an array column of length ``n_features``.
    """
    if isinstance(features, str):
        if n_features is None:
            raise ValueError(
                f"Give n_features, the length that the lists in {features} must have"
            )
        vector = column(features)
    else:
        vector = F.array(*columns(features))
        n_features = len(features)
    input_cols = {ID: column(id_col), FEATURES: vector.cast("array<double>")}
    if label is not None:
        input_cols[LABEL] = column(label)
    return (
        df.withColumns(input_cols)
        .filter(is_complete(FEATURES, n_features))
        .withMetadata(FEATURES, {N_FEATURES_KEY: n_features})
    )


def with_normalized_totals(
    df: DataFrame, totals_col: str, size: int, output_col: str
) -> DataFrame:
    """Add an array of the ``size`` totals normalized to sum to 1, or null if any total is null."""
    totals = [F.get(totals_col, k) for k in range(size)]
    grand_total = F.col(output_col)
    normalized = F.when(
        grand_total.isNotNull(), F.array(*[total / grand_total for total in totals])
    )
    return df.withColumn(output_col, pairwise_sum(totals)).withColumn(
        output_col, normalized
    )


class TrainingSet:
    """The labelled rows with complete features. Their statistics are computed once and shared by all fits."""

    def __init__(self, df: DataFrame) -> None:
        labelled_df = df.filter(value_or_null(df, LABEL).isNotNull())
        declared_size = df.schema[FEATURES].metadata.get(N_FEATURES_KEY)
        self.n_features: int = (
            declared_size
            or labelled_df.agg(F.mode(F.array_size(FEATURES), True)).first()[0]
            or 1
        )
        vector = (
            F.col(FEATURES)
            .cast("array<double>")
            .alias(FEATURES, metadata={N_FEATURES_KEY: self.n_features})
        )
        complete_df = labelled_df.filter(is_complete(FEATURES, self.n_features))
        self.rows = complete_df.select(F.col(ID).cast("long"), vector, LABEL)

    @contextmanager
    def held(self) -> Iterator[TrainingSet]:
        """Yield a cached copy, repartitioned if small, for the repeated passes of a hyperparameter search."""
        training = TrainingSet(repartition_if_small(self.rows))
        with cached(training.rows):
            yield training

    @computed_once
    def class_counts(self) -> dict:
        """The row count per class, in class order."""
        counts = collect_bounded(
            self.rows.groupBy(LABEL).count(), "classes", MAX_CLASSES
        ).to_pydict()
        if not counts[LABEL]:
            raise ValueError(NO_TRAINING_ROWS_MESSAGE)
        return dict(sorted(zip(counts[LABEL], counts["count"])))

    @computed_once
    def class_moments(self) -> dict[object, Moments]:
        """The feature moments per class, in class order."""
        moments = vector_moments(self.rows, FEATURES, self.n_features, [LABEL])
        if not moments:
            raise ValueError(NO_TRAINING_ROWS_MESSAGE)
        return {label: moments[(label,)] for (label,) in sorted(moments)}

    @property
    def classes(self) -> list:
        """The sorted class labels."""
        return list(self.class_counts)

    @property
    def n_rows(self) -> int:
        """The number of rows."""
        return sum(self.class_counts.values())

    @computed_once
    def indexed(self) -> DataFrame:
        """The training rows with a ``class_index`` column."""
        return self.rows.withColumn(CLASS_INDEX, class_index(LABEL, self.classes))

    def sample(self, size: int, seed: int) -> pa.Table:
        """Sample up to ``size`` rows of :attr:`indexed`, sorted by ``draw`` and independent of partitioning."""
        randomized_df = self.indexed.withColumn(
            "draw", uniform(seed, ID, F.lit("sample"))
        )
        return (
            randomized_df.filter(F.col("draw") < (2 * size + 50) / self.n_rows)
            .orderBy("draw", ID)
            .limit(size)
            .toArrow()
        )

    def sample_by_class(self, sizes: Sequence[int], seed: int) -> pa.Table:
        """Sample up to ``sizes[k]`` rows per class k of :attr:`indexed`, sorted by id and independent of partitioning."""
        fractions = [
            (2 * size + 50) / count
            for size, count in zip(sizes, self.class_counts.values(), strict=True)
        ]
        randomized_df = self.indexed.withColumn(
            "draw", uniform(seed, ID, F.lit("sample by class"))
        )
        candidates_df = randomized_df.filter(
            F.col("draw") < F.get(F.lit(fractions), CLASS_INDEX)
        )
        ranked_df = candidates_df.withColumn(
            "place",
            F.row_number().over(Window.partitionBy(CLASS_INDEX).orderBy("draw", ID)),
        )
        return (
            ranked_df.filter(F.col("place") <= F.get(F.lit(list(sizes)), CLASS_INDEX))
            .toArrow()
            .sort_by(ID)
        )


@dataclass(frozen=True)
class Folds:
    """Resamples of a training set, each split into cross-validation folds.

    ``rows`` holds the indexed training rows plus ``copies`` and the zero-based ``resample`` and ``fold``. Unless
    ``resampled`` is set, the only resample is the training set itself.
    """

    source: TrainingSet
    rows: DataFrame
    n_rows: int
    n_resamples: int
    n_folds: int
    resampled: bool

    @computed_once
    def class_moments(self) -> dict[tuple[int, int, int], Moments]:
        """The feature moments, keyed by resample, fold and class index."""
        group_cols = ["resample", "fold", CLASS_INDEX]
        return vector_moments(
            expand_copies(self.rows), FEATURES, self.source.n_features, group_cols
        )

    def accuracy(
        self,
        df: DataFrame,
        n_candidates: int,
        predict: Callable[[int, int, pa.RecordBatch], Sequence[np.ndarray]],
    ) -> np.ndarray:
        """Compute accuracy by resample, candidate and fold in a single pass over ``df``.

        ``predict(resample, fold, held_out)`` must return one array of class indexes per candidate.
        """
        n_folds = self.n_folds

        def count_correct(
            batch: pa.RecordBatch,
        ) -> Iterator[tuple[tuple[int, int], tuple]]:
            splits = batch["resample"].to_numpy() * n_folds + batch["fold"].to_numpy()
            for split in np.unique(splits).tolist():
                held_out = batch.filter(splits == split)
                actual, copies = (
                    held_out[CLASS_INDEX].to_numpy(),
                    held_out["copies"].to_numpy(),
                )
                n_correct = [
                    copies[predicted == actual].sum()
                    for predicted in predict(*divmod(split, n_folds), held_out)
                ]
                yield divmod(split, n_folds), (np.array(n_correct), copies.sum())

        accuracy = np.full((self.n_resamples, n_candidates, n_folds), np.nan)
        for (resample, fold), (n_correct, n_total) in sum_over_batches(
            df, count_correct
        ).items():
            accuracy[resample, :, fold] = n_correct / n_total
        return accuracy


@dataclass(eq=False)
class ClassifierModel(Fitted):
    """A fitted classifier. Subclasses implement :meth:`add_scores`."""

    shuffles_rows: ClassVar[bool] = False
    classes: list

    @abstractmethod
    def add_scores(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and, where supported, ``probability`` and ``margin``."""

    def _transform(self, df: DataFrame) -> DataFrame:
        stale_cols = set(SCORE_COLUMNS) & set(df.columns)
        return self.add_scores(df.drop(*stale_cols) if stale_cols else df)

    def score(self, df: DataFrame, metric: str = "accuracy") -> float | None:
        """Compute 'accuracy', support-weighted 'precision' or 'log_loss' on the labelled rows of ``df``."""
        return score_predictions(
            self.transform(drop_sparse_rows(df, [LABEL], "any")), self.classes, metric
        )


def add_model_predictions(
    df: DataFrame, models: Mapping[str, ClassifierModel]
) -> DataFrame:
    """Add each model's prediction under its name, and its scores as ``<name>_probability`` and ``<name>_margin``.

    Existing columns with these names are replaced.
    """
    # Apply models that join with their training rows first, to avoid shuffling the other models' scores.
    for name, model in sorted(
        models.items(), key=lambda item: not item[1].shuffles_rows
    ):
        scored_df = model.transform(df)
        renames = {
            PREDICTION: name,
            PROBABILITY: f"{name}_{PROBABILITY}",
            MARGIN: f"{name}_{MARGIN}",
        }
        passthrough_cols = set(df.columns) - set(renames.values())
        output_cols = [
            col
            for col in scored_df.columns
            if col in renames or col in passthrough_cols
        ]
        df = scored_df.select(
            [
                column(col).alias(renames[col]) if col in renames else column(col)
                for col in output_cols
            ]
        )
    return df


class CrossValidationResult(NamedTuple):
    """Held-out accuracy by resample, candidate and fold.

    A classifier that can fit every candidate on all rows in the same passes returns those models too.
    """

    accuracy: np.ndarray
    refitted: Sequence[ClassifierModel] = ()


class Classifier(Learner):
    """Base estimator for classifiers. Subclasses are dataclasses of hyperparameters that implement :meth:`train`."""

    @abstractmethod
    def train(self, training: TrainingSet) -> ClassifierModel:
        """Fit on all rows of the training set."""

    def _fit(self, df: DataFrame) -> ClassifierModel:
        return self.train(TrainingSet(df))

    def fit_predict(self, df: DataFrame) -> DataFrame:
        """Fit on the labelled rows and score all rows."""
        return self.fit(df).transform(df)

    def with_settings(self, params: Hyperparameters) -> Self:
        """Return a copy with the given hyperparameters overridden."""
        return dataclasses.replace(self, **params)

    def cross_validate(
        self, folds: Folds, candidates: Sequence[Hyperparameters]
    ) -> CrossValidationResult:
        """Fit once per resample, candidate and fold. The built-in classifiers override this to share data passes."""

        def evaluate_fold(
            resample: int, params: Hyperparameters, fold: int
        ) -> float | None:
            resample_df = expand_copies(
                folds.rows.filter(F.col("resample") == resample)
            )
            model = self.with_settings(params).fit(
                resample_df.filter(F.col("fold") != fold)
            )
            return model.score(resample_df.filter(F.col("fold") == fold))

        combinations = product(
            range(folds.n_resamples), candidates, range(folds.n_folds)
        )
        scores = run_concurrently(
            folds.rows.sparkSession, *[partial(evaluate_fold, *c) for c in combinations]
        )
        return CrossValidationResult(
            np.array(scores, float).reshape(
                folds.n_resamples, len(candidates), folds.n_folds
            )
        )
