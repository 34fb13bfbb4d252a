"""Jobs that tune classifiers, fit the voting ensemble, and blend stored scores from external models."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.evaluation.blending import (
    blend_scores,
    compute_member_weights,
    find_models_without_scores,
    weighted_vote,
)
from tablewright.evaluation.metrics import accuracy_and_precision
from tablewright.functions.numeric import class_at
from tablewright.models.base import as_examples
from tablewright.models.ensemble import PRESET_GRIDS, EnsembleModel, VotingEnsemble
from tablewright.models.gaussian import QuadraticDiscriminant
from tablewright.models.knn import NearestNeighbours
from tablewright.models.tree import DecisionTree
from tablewright.models.tuning import GridSearch
from tablewright.operators.splitting import mark_test_rows, split_by_test_flag
from tablewright.plans.inputs import (
    EMBEDDING_DIM,
    N_FEATURES,
    SCORE_CLASSES,
    SEED,
    TEST_FRACTION,
)
from tablewright.runtime import create_local_dataframe
from tablewright.sources.workspace import new_folder_path

log = logging.getLogger(__name__)

SEARCH_RESULT_SCHEMA = "mean_accuracy double, is_best boolean"


def grid_search_qda(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate eight QDA shrinkage values, then refit and save the best model."""
    vectors = spark.read.parquet(f"{data_dir}/feature_vectors.parquet")
    examples = as_examples(vectors, "vec_id", "features", n_features=N_FEATURES)
    tuned_model = GridSearch(QuadraticDiscriminant(), PRESET_GRIDS["qda"]).fit(examples)
    folder = output_dir or new_folder_path(spark, "grid_search_qda")
    tuned_model.save(f"{folder}/model")
    rows = [(grid_no, *result) for grid_no, result in enumerate(tuned_model.results)]
    return create_local_dataframe(
        spark, rows, f"grid_no int, shrinkage double, {SEARCH_RESULT_SCHEMA}"
    )


def grid_search_knn(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate four values of k with both vote weightings, and save the best k-NN model with all rows."""
    vectors = spark.read.parquet(f"{data_dir}/feature_vectors.parquet")
    examples = as_examples(vectors, "vec_id", "features", n_features=N_FEATURES)
    tuned_model = GridSearch(NearestNeighbours(), PRESET_GRIDS["knn"]).fit(examples)
    folder = output_dir or new_folder_path(spark, "grid_search_knn")
    tuned_model.save(f"{folder}/model")
    return create_local_dataframe(
        spark, tuned_model.results, f"k int, weighting string, {SEARCH_RESULT_SCHEMA}"
    )


def random_search_tree(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate five random decision tree parameter combinations, then refit and save the best model."""
    vectors = spark.read.parquet(f"{data_dir}/feature_vectors.parquet")
    examples = as_examples(vectors, "vec_id", "features", n_features=N_FEATURES)
    tuned_model = GridSearch(
        DecisionTree(), PRESET_GRIDS["tree"], sample=5, seed=SEED
    ).fit(examples)
    folder = output_dir or new_folder_path(spark, "random_search_tree")
    tuned_model.save(f"{folder}/model")
    return create_local_dataframe(
        spark,
        tuned_model.results,
        f"criterion string, max_depth int, min_split int, {SEARCH_RESULT_SCHEMA}",
    )


def _resample_scores(spark: SparkSession, model: EnsembleModel) -> DataFrame:
    rows = [
        (
            name,
            round_no,
            score,
            member.median_score,
            model.weights[name],
            json.dumps(best_params),
            json.dumps(member.settings),
        )
        for name, member in model.members.items()
        for round_no, (score, best_params) in enumerate(
            zip(member.scores, member.winners), start=1
        )
    ]
    score_schema = "model string, round_no int, cv_score double, median_score double, weight double"
    return create_local_dataframe(
        spark, rows, f"{score_schema}, winning_settings string, final_settings string"
    )


def ensemble_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the five-member ensemble, and return each member's weight and per-resample scores."""
    vectors = spark.read.parquet(f"{data_dir}/feature_vectors.parquet")
    examples = as_examples(vectors, "vec_id", "features", n_features=N_FEATURES)
    model = VotingEnsemble(seed=SEED).fit(examples)
    folder = output_dir or new_folder_path(spark, "ensemble_fit")
    model.save(f"{folder}/model")
    return _resample_scores(spark, model).drop("winning_settings", "final_settings")


def ensemble_fit_wide(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the ensemble on the embeddings, for which the k-NN member uses an indexed search."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    examples = as_examples(embeddings, "vec_id", "embedding", n_features=EMBEDDING_DIM)
    # Without shrinkage, a class with fewer rows than features has a singular covariance matrix.
    model = VotingEnsemble(
        grids={"qda": {"shrinkage": [0.001, 0.01, 0.1]}}, seed=SEED
    ).fit(examples)
    folder = output_dir or new_folder_path(spark, "ensemble_fit_wide")
    model.save(f"{folder}/model")
    return _resample_scores(spark, model)


def ensemble_tuned_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the ensemble with a random search per member, reporting the best hyperparameters as JSON."""
    vectors = spark.read.parquet(f"{data_dir}/feature_vectors.parquet")
    examples = as_examples(vectors, "vec_id", "features", n_features=N_FEATURES)
    model = VotingEnsemble(grids=PRESET_GRIDS, sample=5, seed=SEED).fit(examples)
    folder = output_dir or new_folder_path(spark, "ensemble_tuned_fit")
    model.save(f"{folder}/model")
    return _resample_scores(spark, model)


def ensemble_predict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit, save and reload the ensemble, then classify the unlabelled vectors by weighted vote."""
    folder = output_dir or new_folder_path(spark, "ensemble_predict")
    vectors = spark.read.parquet(f"{data_dir}/feature_vectors.parquet")
    examples = as_examples(vectors, "vec_id", "features", n_features=N_FEATURES)
    VotingEnsemble(seed=SEED).fit(examples).save(f"{folder}/model")

    model = EnsembleModel.load(f"{folder}/model")
    unlabelled = examples.filter(F.isnull("label")).select("vec_id", "features")
    weight_cols = [
        F.lit(weight).alias(f"w_{name}") for name, weight in model.weights.items()
    ]
    return model.transform(unlabelled).select(
        "vec_id", *model.members, *weight_cols, "prediction"
    )


def ensemble_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ensemble with its members by accuracy and weighted precision on a holdout set."""
    vectors = spark.read.parquet(f"{data_dir}/feature_vectors.parquet")
    examples = as_examples(vectors, "vec_id", "features", n_features=N_FEATURES)
    labelled = examples.dropna(subset="label")
    train, test = split_by_test_flag(
        mark_test_rows(labelled, "vec_id", TEST_FRACTION, SEED, stratify="label")
    )
    model = VotingEnsemble(seed=SEED).fit(train)
    predictions = model.transform(test).withColumnRenamed("prediction", "ensemble")
    unpivoted = predictions.unpivot(
        "label", [*model.members, "ensemble"], "model", "prediction"
    )
    return accuracy_and_precision(unpivoted, model.classes, ["model"])


def ensemble_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each case by the external models' hard vote, weighted by their median validation scores."""
    scores = spark.read.parquet(f"{data_dir}/model_scores.parquet")
    weights = compute_member_weights(
        spark.read.parquet(f"{data_dir}/model_rounds.parquet"), "cv_score"
    )
    return weighted_vote(scores, weights, SCORE_CLASSES, "case_id")


def ensemble_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend the external models' class probabilities for each case."""
    scores = spark.read.parquet(f"{data_dir}/model_scores.parquet")
    weights = compute_member_weights(
        spark.read.parquet(f"{data_dir}/model_rounds.parquet"), "cv_score"
    )
    blended = blend_scores(scores, weights, SCORE_CLASSES, "case_id", "probability")
    probability_cols = [
        F.col("probability")[k].alias(f"p_{label}")
        for k, label in enumerate(SCORE_CLASSES)
    ]
    return blended.select("case_id", "n_members", *probability_cols)


def ensemble_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend decision scores per case and class across the external models that provide them."""
    scores = spark.read.parquet(f"{data_dir}/model_scores.parquet")
    weights = compute_member_weights(
        spark.read.parquet(f"{data_dir}/model_rounds.parquet"), "cv_score"
    )
    log.info(
        "Models that give no margins: %s", find_models_without_scores(scores, "margin")
    )
    blended = blend_scores(scores, weights, SCORE_CLASSES, "case_id", "margin")
    exploded = blended.select(
        "case_id", "n_members", F.posexplode("margin").alias("index", "margin")
    )
    return exploded.select(
        "case_id",
        class_at("index", SCORE_CLASSES).alias("class_label"),
        "n_members",
        "margin",
    )
