"""Decision surfaces and leaderboards, mostly for predicting the wage decile from two test scores."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.evaluation.surfaces import MESH_COLUMNS, DecisionSurfaces, fit_surfaces
from tablewright.functions.names import quote
from tablewright.models.base import as_examples
from tablewright.operators.encoding import LabelEncoder
from tablewright.operators.features import QuantileBinner
from tablewright.plans.inputs import N_FEATURES, SEED, TEST_FRACTION
from tablewright.runtime import run_concurrently
from tablewright.sources.stata import read_stata_files, read_stata_folder
from tablewright.sources.workspace import new_folder_path

log = logging.getLogger(__name__)

SINGLE_CLASSIFIERS = ["lda", "qda", "gnb", "knn", "tree"]


def write_decile_surfaces(
    spark: SparkSession,
    files: DataFrame | str,
    feature_cols: tuple[str, str],
    label_col: str,
    models: Sequence[str],
    output_dir: str,
) -> DataFrame:
    """Fit models on Stata data to predict one variable's decile from two others, and write their decision surfaces.

    ``files`` is a folder path or a DataFrame of ``file_id`` and ``file_bytes``. The surface table is written to
    ``surfaces/points=surface`` in ``output_dir``, along with the held-out predictions and ``unreadable_files``.
    """
    schema = ", ".join(f"{quote(name)} double" for name in (*feature_cols, label_col))
    if isinstance(files, str):
        stata_data = read_stata_folder(spark, files, schema)
    else:
        stata_data = read_stata_files(files, "file_id", "file_bytes", schema)
    binned = (
        QuantileBinner(label_col, 10, "decile")
        .fit(stata_data.observations)
        .transform(stata_data.observations)
    )
    id_cols = stata_data.observations.columns[:2]
    surfaces = fit_surfaces(
        binned, id_cols, feature_cols, "decile", models, TEST_FRACTION, SEED
    )
    evaluation, _ = run_concurrently(
        spark,
        lambda: surfaces.evaluate(path=f"{output_dir}/surfaces"),
        lambda: stata_data.unreadable.write.parquet(f"{output_dir}/unreadable_files"),
    )
    return evaluation.surface


def wage_decision_surfaces(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute decision surfaces for five classifiers that predict wage decile from IQ and KWW in the survey files."""
    folder = output_dir or new_folder_path(spark, "wage_decision_surfaces")
    files = spark.read.parquet(f"{data_dir}/survey_files.parquet")
    return write_decile_surfaces(
        spark, files, ("IQ", "KWW"), "lwage", SINGLE_CLASSIFIERS, folder
    )


def _fit_wage_surfaces(survey_df: DataFrame, models: Sequence[str]) -> DecisionSurfaces:
    binned = (
        QuantileBinner("lwage", 10, "decile", allow_repeated_edges=True)
        .fit(survey_df)
        .transform(survey_df)
    )
    return fit_surfaces(
        binned, "person_id", ("iq", "kww"), "decile", models, TEST_FRACTION, SEED
    )


def wage_model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare six wage decile classifiers by held-out accuracy and by the distinct deciles they predict."""
    survey_df = spark.read.parquet(f"{data_dir}/wage_survey.parquet")
    surfaces = _fit_wage_surfaces(survey_df, [*SINGLE_CLASSIFIERS, "svm"])
    surface_classes = F.array_join(F.col("classes").cast("array<string>"), ",").alias(
        "surface_classes"
    )
    leaderboard = surfaces.leaderboard("accuracy")
    return leaderboard.select(
        "model", "n_train", "n_test", F.col("score").alias("accuracy"), surface_classes
    )


def score_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each respondent underlying the LDA decision surface, with the predicted class and its probability."""
    survey_df = spark.read.parquet(f"{data_dir}/wage_survey.parquet")
    scored = (
        _fit_wage_surfaces(survey_df, ["lda"])
        .observations("lda")
        .withColumnRenamed("label", "actual")
    )
    return scored.select(
        "person_id",
        "is_test",
        "iq",
        "kww",
        "iq_s",
        "kww_s",
        "actual",
        "prediction",
        "probability",
    )


def confident_decision_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log-odds surface against the smallest class, refitting after dropping low-confidence vectors."""
    vectors = spark.read.parquet(f"{data_dir}/feature_vectors.parquet")
    examples = as_examples(vectors, "vec_id", "features", n_features=N_FEATURES)
    labelled = examples.dropna(subset="label")
    binary_label = (LabelEncoder().fit(labelled).side() > 0).cast("int").alias("binary")
    points = labelled.select(
        "vec_id",
        F.col("features")[0].alias("u"),
        F.col("features")[1].alias("v"),
        binary_label,
    )
    surfaces = fit_surfaces(
        points,
        "vec_id",
        ("u", "v"),
        "binary",
        ["qda"],
        TEST_FRACTION,
        SEED,
        certainty=0.7,
    )
    surface = surfaces.evaluate("accuracy", carried=["qda_margin"]).surface
    log.info(
        "Classes on the surface: %s",
        surface.agg(F.sort_array(F.collect_set("qda"))).first()[0],
    )
    log_odds = F.col("qda_margin")[1] - F.col("qda_margin")[0]
    return surface.select(
        *MESH_COLUMNS, log_odds.alias("margin"), F.col("qda").alias("prediction")
    )


def ensemble_decision_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ensemble's wage decile surface, with its highest blended margin and held-out weighted precision."""
    survey_df = spark.read.parquet(f"{data_dir}/wage_survey.parquet")
    surfaces = _fit_wage_surfaces(survey_df, ["ensemble"])
    surface, scores = surfaces.evaluate("precision", carried=["ensemble_margin"])
    return surface.select(
        *MESH_COLUMNS,
        F.col("ensemble").alias("prediction"),
        F.array_max("ensemble_margin").alias("margin"),
        F.lit(scores["ensemble"]).alias("held_out_precision"),
    )
