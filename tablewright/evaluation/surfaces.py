"""Decision surfaces: predictions of two-feature classifiers over a mesh grid."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tablewright.evaluation.abstention import confident_rows
from tablewright.evaluation.metrics import metric_aggregate
from tablewright.functions.names import as_name_list, column, columns
from tablewright.functions.numeric import argmax_class
from tablewright.models.base import (
    FEATURES,
    ID,
    LABEL,
    MARGIN,
    PREDICTION,
    PROBABILITY,
    Classifier,
    ClassifierModel,
    TrainingSet,
    as_examples,
    add_model_predictions,
)
from tablewright.models.ensemble import VotingEnsemble, default_members
from tablewright.models.regression import filter_finite_rows
from tablewright.models.svm import SupportVectorMachine
from tablewright.operators.cleaning import drop_sparse_rows
from tablewright.operators.splitting import IS_TEST, mark_test_rows
from tablewright.runtime import (
    run_concurrently,
    core_count,
    create_local_dataframe,
    repartition_if_small,
)
from tablewright.sources.workspace import checkpoint

log = logging.getLogger(__name__)

MESH_COLUMNS = ["ix", "iy", "x1", "x2"]
MESH_PADDING = 0.5
POINTS = "points"
MESH_POINTS_PER_TASK = 1_000_000


def resolve_classifiers(
    names: Sequence[str] | Mapping[str, Classifier],
) -> Mapping[str, Classifier]:
    """Map names (lda, qda, gnb, knn, tree, svm, ensemble) to default classifiers. Mappings are returned unchanged."""
    if isinstance(names, Mapping):
        return names
    defaults = default_members(n_features=2) | {
        "svm": SupportVectorMachine("gaussian"),
        "ensemble": VotingEnsemble(),
    }
    if unknown := [name for name in names if name not in defaults]:
        raise ValueError(f"Unknown classifiers {unknown}; choose from {list(defaults)}")
    return {name: defaults[name] for name in names}


def mesh_grid(
    spark: SparkSession,
    x1_range: tuple[float, float],
    x2_range: tuple[float, float],
    step: float,
    max_points: int | None = None,
) -> DataFrame:
    """Build an evenly spaced ``ix, iy, x1, x2`` grid over two ``[start, end)`` ranges without a cross join.

    A single outlier can inflate a range, so the grid size is logged and determines the partition count. The grid
    is never truncated; exceeding ``max_points`` raises a ``ValueError``.
    """

    def count_points(start: float, end: float) -> int:
        estimate = max(math.ceil((end - start) / step) - 1, 0)
        return next(
            count
            for count in range(estimate, estimate + 3)
            if start + step * count >= end
        )

    nx = count_points(*x1_range)
    ny = count_points(*x2_range)
    log.info("The mesh has %d x %d = %d points", nx, ny, nx * ny)
    if max_points is not None and nx * ny > max_points:
        raise ValueError(
            f"A mesh of {nx:,} x {ny:,} points exceeds {max_points:,}; remove outliers or widen the step"
        )
    ids_df = spark.range(
        nx * ny,
        numPartitions=max(core_count(spark), math.ceil(nx * ny / MESH_POINTS_PER_TASK)),
    )
    grid_df = ids_df.withColumns(
        {"ix": (F.col(ID) / ny).cast("int"), "iy": (F.col(ID) % ny).cast("int")}
    )
    return grid_df.withColumns(
        {"x1": x1_range[0] + step * F.col("ix"), "x2": x2_range[0] + step * F.col("iy")}
    )


class SurfaceEvaluation(NamedTuple):
    """The mesh with one prediction column per model, and each model's score on the test set."""

    surface: DataFrame
    scores: dict[str, float | None]


@dataclass(frozen=True)
class DecisionSurfaces:
    """Classifiers fitted on a shared train/test split, and a mesh covering the feature ranges.

    ``rows`` contains the ids, both raw features, their scaled versions (``<name>_s``), ``label`` and ``is_test``.
    """

    rows: DataFrame
    mesh: DataFrame
    models: dict[str, ClassifierModel]

    def table(self) -> DataFrame:
        """Return the mesh with each model's prediction and score columns, named as in ``add_model_predictions``.

        Margins determine the class when available, so the ensemble's surface reflects its blended scores.
        """
        return self._score(self.mesh.withColumn(FEATURES, F.array("x1", "x2"))).drop(
            ID, FEATURES
        )

    def _score(self, points_df: DataFrame) -> DataFrame:
        scored_df = add_model_predictions(points_df, self.models)
        for name, model in self.models.items():
            if f"{name}_{MARGIN}" in scored_df.columns:
                margins = column(f"{name}_{MARGIN}")
                if len(model.classes) == 2:
                    margin_class = F.when(
                        margins[1] >= margins[0], model.classes[1]
                    ).otherwise(model.classes[0])
                else:
                    margin_class = argmax_class(f"{name}_{MARGIN}", model.classes)
                scored_df = scored_df.withColumn(
                    name, F.when(F.isnull("ix"), column(name)).otherwise(margin_class)
                )
        return scored_df

    def _score_all_points(self) -> DataFrame:
        """Score the union of the mesh and the test set, so each model joins its training data only once."""
        mesh_df = self.mesh.withColumn(FEATURES, F.array("x1", "x2"))
        test_df = self.rows.filter(F.col(IS_TEST)).select(ID, FEATURES, LABEL)
        return self._score(mesh_df.unionByName(test_df, allowMissingColumns=True))

    def _outcomes(self, scored_df: DataFrame, metric: str) -> dict[str, dict[str, str]]:
        """Map each model to its prediction column and, if the metric requires it, its probability column."""
        if metric != "log_loss":
            return {name: {PREDICTION: name} for name in self.models}
        if unsupported := [
            name
            for name in self.models
            if f"{name}_{PROBABILITY}" not in scored_df.columns
        ]:
            raise ValueError(
                f"Log loss needs probabilities, which {unsupported} do not give"
            )
        return {
            name: {PREDICTION: name, PROBABILITY: f"{name}_{PROBABILITY}"}
            for name in self.models
        }

    def _per_model(
        self, scored_df: DataFrame, metric: str, *extra_aggs: Column
    ) -> list[Row]:
        """Collect each model's name, its score on the labelled rows, and any extra aggregates of its ``prediction``."""
        model_structs = [
            F.struct(
                F.lit(name).alias("model"),
                *[column(source).alias(alias) for alias, source in col_map.items()],
            )
            for name, col_map in self._outcomes(scored_df, metric).items()
        ]
        unpivoted_df = scored_df.select("ix", LABEL, F.inline(F.array(*model_structs)))
        score = metric_aggregate(next(iter(self.models.values())).classes, metric)
        return (
            unpivoted_df.groupBy("model")
            .agg(score.alias("score"), *extra_aggs)
            .collect()
        )

    def evaluate(
        self,
        metric: str = "accuracy",
        carried: Sequence[str] = (),
        path: str | None = None,
    ) -> SurfaceEvaluation:
        """Score the mesh and the test set in one pass and materialize the result once.

        ``carried`` lists the score columns of :meth:`table` to keep in the surface. If ``path`` is set, the result is
        written there as the Parquet partitions ``points=surface`` and ``points=held_out``; otherwise it is checkpointed.
        """
        scored_df, on_mesh = self._score_all_points(), F.isnotnull("ix")
        surface_cols = [*MESH_COLUMNS, *self.models, *carried]
        metric_cols = [
            source
            for col_map in self._outcomes(scored_df, metric).values()
            for source in col_map.values()
        ]
        scored_df = scored_df.select(
            columns(dict.fromkeys([*surface_cols, *metric_cols, LABEL]))
        )
        scored_df = scored_df.withColumn(
            POINTS, F.when(on_mesh, "surface").otherwise("held_out")
        )
        if path is None:
            saved_df = checkpoint(scored_df)
        else:
            scored_df.write.partitionBy(POINTS).parquet(path)
            saved_df = scored_df.sparkSession.read.schema(scored_df.schema).parquet(
                path
            )
        scores = dict.fromkeys(self.models) | dict(
            self._per_model(saved_df.filter(F.col(POINTS) == "held_out"), metric)
        )
        log.info("Held-out %s: %s", metric, scores)
        return SurfaceEvaluation(
            saved_df.filter(F.col(POINTS) == "surface").select(columns(surface_cols)),
            scores,
        )

    def leaderboard(self, metric: str = "accuracy") -> DataFrame:
        """Return ``n_train``, ``n_test``, the test ``score`` and the sorted surface ``classes`` for each ``model``.

        Scores and classes come from a single aggregation, so the predictions are never materialized.
        """
        spark = self.rows.sparkSession
        surface_classes = F.sort_array(
            F.collect_set(F.when(F.isnotnull("ix"), F.col(PREDICTION)))
        )
        split_sizes, model_rows = run_concurrently(
            spark,
            self.rows.agg(F.count_if(~F.col(IS_TEST)), F.count_if(IS_TEST)).first,
            lambda: self._per_model(self._score_all_points(), metric, surface_classes),
        )
        results = {name: aggregates for name, *aggregates in model_rows}
        log.info(
            "Held-out %s: %s", metric, {name: results[name][0] for name in self.models}
        )
        label_type = self.rows.schema[LABEL].dataType.simpleString()
        schema = f"model string, n_train long, n_test long, score double, classes array<{label_type}>"
        return create_local_dataframe(
            spark,
            [(name, *split_sizes, *results[name]) for name in self.models],
            schema,
        )

    def observations(self, model_name: str) -> DataFrame:
        """Return all training and test rows with the given model's ``prediction`` and highest ``probability``."""
        scored_df = self.models[model_name].transform(self.rows)
        max_prob = (
            F.array_max(PROBABILITY)
            if PROBABILITY in scored_df.columns
            else F.lit(None).cast("double")
        )
        return scored_df.select(
            *columns(self.rows.columns), PREDICTION, max_prob.alias(PROBABILITY)
        ).drop(FEATURES)


def fit_surfaces(
    df: DataFrame,
    id_cols: str | Sequence[str],
    features: tuple[str, str],
    label_col: str,
    classifiers: Sequence[str] | Mapping[str, Classifier],
    test_fraction: float = 0.3,
    seed: int = 0,
    scale: bool = True,
    step: float = 0.02,
    certainty: float | None = None,
    max_mesh_points: int | None = None,
) -> DecisionSurfaces:
    """Drop incomplete rows, scale the features, and fit every classifier on the same train/test split.

    If ``certainty`` is set, the first classifier is fitted on all rows beforehand, and only rows predicted with
    confidence above that threshold are kept. Scaling uses both training and test rows because it defines the axes.
    The mesh size is logged and validated against ``max_mesh_points`` before the models are fitted.
    """
    spark, ids, classifiers = (
        df.sparkSession,
        as_name_list(id_cols),
        resolve_classifiers(classifiers),
    )
    valid_df = drop_sparse_rows(filter_finite_rows(df, features), [label_col], "any")
    has_integer_id = len(ids) == 1 and dict(df.dtypes)[ids[0]].endswith("int")
    row_id = column(ids[0]) if has_integer_id else F.xxhash64(*columns(ids))
    labelled_df = valid_df.select(
        *columns([*ids, *features]), column(label_col).alias(LABEL)
    )
    if certainty is not None:
        predictions_df = next(iter(classifiers.values())).fit_predict(
            as_examples(labelled_df, row_id, features)
        )
        labelled_df = checkpoint(
            confident_rows(predictions_df, certainty).rows.select(
                columns(labelled_df.columns)
            )
        )

    axes, split_df = run_concurrently(
        spark,
        partial(_fit_axes, labelled_df, features, scale),
        partial(mark_test_rows, labelled_df, ids, test_fraction, seed, portable=True),
    )
    ranges = [
        (
            axis.scaled(axis.least) - MESH_PADDING,
            axis.scaled(axis.greatest) + MESH_PADDING,
        )
        for axis in axes
    ]
    mesh_df = mesh_grid(spark, *ranges, step, max_mesh_points)

    scaled = {
        f"{name}_s": axis.scaled(column(name)) for name, axis in zip(features, axes)
    }
    examples_df = checkpoint(
        repartition_if_small(
            as_examples(split_df.withColumns(scaled), row_id, list(scaled))
        )
    )
    train_set = TrainingSet(examples_df.filter(~F.col(IS_TEST)))
    models = run_concurrently(
        spark,
        *[partial(classifier.train, train_set) for classifier in classifiers.values()],
    )
    return DecisionSurfaces(examples_df, mesh_df, dict(zip(classifiers, models)))


class _Axis(NamedTuple):
    least: float
    greatest: float
    mean: float = 0.0
    deviation: float = 1.0

    def scaled(self, value: Column | float) -> Column | float:
        return (value - self.mean) / (self.deviation or 1.0)


def _fit_axes(rows: DataFrame, features: Sequence[str], scale: bool) -> list[_Axis]:
    agg_funcs = [F.min, F.max, F.avg, F.stddev_pop] if scale else [F.min, F.max]
    agg_exprs = [
        F.array(*[func(feature.cast("double")) for func in agg_funcs])
        for feature in columns(features)
    ]
    axes = [_Axis(*stats) for stats in rows.agg(*agg_exprs).first()]
    if axes[0].least is None:
        raise ValueError(f"There are no rows with a label and finite {list(features)}")
    return axes
