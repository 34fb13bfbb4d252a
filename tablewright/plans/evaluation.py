"""Classifier evaluation jobs: abstention, confusion matrices, accuracy, log loss and lift."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.evaluation import abstention, lift, metrics
from tablewright.evaluation.blending import find_models_without_scores
from tablewright.functions.numeric import pairwise_sum, is_complete, argmax_class
from tablewright.models.base import (
    Classifier,
    ClassifierModel,
    TrainingSet,
    as_examples,
)
from tablewright.models.gaussian import LinearDiscriminant, QuadraticDiscriminant
from tablewright.models.mllib import MLlibClassifier
from tablewright.plans.inputs import (
    N_FEATURES,
    SCORE_CLASSES,
    SEED,
    TEST_FRACTION,
    build_listing_cleaner,
)
from tablewright.runtime import materialize_bounded
from tablewright.sources.workspace import new_folder_path

log = logging.getLogger(__name__)


def _portion_as_percent() -> Column:
    return F.round(100 * F.col("portion")).cast("int").alias("pct")


def classify_or_abstain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify a scored case if its top probability exceeds twice the uniform baseline; otherwise abstain."""
    scores = spark.read.parquet(f"{data_dir}/model_scores.parquet")
    valid_scores = scores.filter(is_complete("probability", len(SCORE_CLASSES)))
    predictions = abstention.classify_or_abstain(valid_scores, SCORE_CLASSES)
    return predictions.select(
        "case_id", "model", "top_probability", "classified", "prediction"
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's accuracy-coverage trade-off across confidence thresholds."""
    thresholds = [0.25, 0.4, 0.5, 0.6, 0.8, 0.9, 1.0]
    scores = spark.read.parquet(f"{data_dir}/model_scores.parquet")
    return abstention.threshold_sweep(scores, SCORE_CLASSES, thresholds, ["model"])


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix at its best confidence threshold."""
    scores = spark.read.parquet(f"{data_dir}/model_scores.parquet")
    matrix = materialize_bounded(
        abstention.confusion_matrix(
            scores, SCORE_CLASSES, [0.4, 0.5, 0.6, 0.8], ["model"]
        ),
        "models",
    )
    for summary in dict.fromkeys(
        matrix.select("model", "rate", "threshold", "n_classified", "n_rows").collect()
    ):
        log.info(
            "%s has its best rate, %s, above %g, where it classifies %d of %d rows",
            *summary,
        )
    return matrix.drop("rate", "n_rows", "n_classified")


def fit_threshold_confusion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a QDA model, compute holdout confusion matrices at seven thresholds, and write the best matrix."""
    vectors = spark.read.parquet(f"{data_dir}/feature_vectors.parquet")
    examples = as_examples(vectors, "vec_id", "features", n_features=N_FEATURES)
    thresholds = [0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 0.99]
    report = abstention.fit_and_sweep(
        examples, QuadraticDiscriminant(), thresholds, TEST_FRACTION, SEED
    )
    folder = output_dir or new_folder_path(spark, "fit_threshold_confusion")
    report.best.write.parquet(f"{folder}/best_matrix")
    return report.cells


def confident_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the labelled vectors that an LDA model classifies with confidence above 0.8."""
    vectors = spark.read.parquet(f"{data_dir}/feature_vectors.parquet")
    examples = as_examples(vectors, "vec_id", "features", n_features=N_FEATURES)
    labelled = examples.dropna(subset="label")
    confident = abstention.confident_rows(
        LinearDiscriminant().fit_predict(labelled), threshold=0.8
    )
    folder = output_dir or new_folder_path(spark, "confident_rows")
    path = f"{folder}/rows"
    confident.rows.select(
        "vec_id", "features", "label", F.col("certainty").alias("top_probability")
    ).write.parquet(path)
    counts = {
        "n_before": F.lit(confident.n_before).cast("long"),
        "n_after": F.lit(confident.n_after).cast("long"),
    }
    return spark.read.parquet(path).drop("features").withColumns(counts)


def accuracy_and_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and support-weighted precision for each external model."""
    scores = metrics.filter_evaluable_rows(
        spark.read.parquet(f"{data_dir}/model_scores.parquet"), SCORE_CLASSES
    )
    predictions = scores.withColumn(
        "prediction", argmax_class("probability", SCORE_CLASSES)
    )
    return metrics.accuracy_and_precision(predictions, SCORE_CLASSES, ["model"])


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total, mean and sample-weighted log loss for each external model."""
    scores = spark.read.parquet(f"{data_dir}/model_scores.parquet")
    losses = materialize_bounded(
        metrics.log_loss(scores, SCORE_CLASSES, ["model"], weight_col="weight"),
        "models",
    )
    for row in losses.filter(F.col("n_wrong_length") > 0).collect():
        log.info(
            "%s has %d rows without one probability per class",
            row.model,
            row.n_wrong_length,
        )
    return losses.filter(F.col("n_rows") > 0).drop("n_wrong_length")


def _load_target_scores(
    spark: SparkSession, data_dir: str, targets: list[str]
) -> DataFrame:
    """Load external model scores for the target classes, falling back to margins for models without probabilities."""
    scores = spark.read.parquet(f"{data_dir}/model_scores.parquet")
    use_margin = F.col("model").isin(find_models_without_scores(scores, "probability"))
    scores = scores.withColumn(
        "scores", F.when(use_margin, F.col("margin")).otherwise(F.col("probability"))
    )
    labelled = scores.filter(F.col("label").isin(SCORE_CLASSES))
    return lift.build_target_scores(
        labelled, SCORE_CLASSES, targets, "scores", "case_id", ["model"]
    )


def lift_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute top-decile lift for each model and class."""
    lifts = lift.exact_lift(
        _load_target_scores(spark, data_dir, SCORE_CLASSES), [0.1], ["model"]
    )
    return lifts.select(
        "model",
        F.col("target").alias("target_class"),
        "targeted",
        "hits",
        "prior",
        "lift",
    )


def lift_curve_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's full lift curve for the rare class d, without sorting the scores."""
    curves = lift.approximate_lift(
        _load_target_scores(spark, data_dir, ["d"]), lift.curve_portions(50), ["model"]
    )
    return curves.select(
        "model", _portion_as_percent(), "targeted", "prior", "hits", "lift"
    )


def lift_curve_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the LDA and QDA lift curves for class 5 on a holdout set."""
    classifiers = {"lda": LinearDiscriminant(), "qda": QuadraticDiscriminant()}
    vectors = spark.read.parquet(f"{data_dir}/feature_vectors.parquet")
    examples = as_examples(vectors, "vec_id", "features", n_features=N_FEATURES)
    curves = lift.classifier_lift(
        examples, classifiers, [5], lift.curve_portions(50), TEST_FRACTION, SEED
    )
    return curves.select("model", _portion_as_percent(), "targeted", "hits", "lift")


def clean_classify_target(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier on the listings and select the 10% of new listings most likely to sell."""
    listings = spark.read.parquet(f"{data_dir}/listings.parquet")
    new_listings = spark.read.parquet(f"{data_dir}/new_listings.parquet")
    return lift.build_target_list(
        listings,
        new_listings,
        build_listing_cleaner(one_hot=[]),
        features=["price", "qty", "rooms", "size_text"],
        classifier=LinearDiscriminant(),
        folder=output_dir or new_folder_path(spark, "clean_classify_target"),
        portion=0.1,
        test_share=TEST_FRACTION,
        seed=SEED,
    )


def mllib_lift_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class lift curves for MLlib's logistic regression on a stratified holdout set."""
    classifiers = {"logistic": MLlibClassifier(LogisticRegression())}
    vectors = spark.read.parquet(f"{data_dir}/feature_vectors.parquet")
    examples = as_examples(vectors, "vec_id", "features", n_features=N_FEATURES)
    deciles = [step / 10 for step in range(1, 11)]
    curves = lift.classifier_lift(
        examples, classifiers, None, deciles, TEST_FRACTION, SEED, stratify=True
    )
    return curves.select(
        F.col("target").alias("target_label"),
        _portion_as_percent(),
        "targeted",
        "hits",
        "prior",
        "lift",
    )


@dataclass(eq=False)
class NearestMeanModel(ClassifierModel):
    """Nearest-mean model whose margin for each class is the negative squared distance to the class mean."""

    means: list[list[float]]

    def add_scores(self, df: DataFrame) -> DataFrame:
        squared_distances = [
            pairwise_sum(
                [(F.get("features", j) - value) ** 2 for j, value in enumerate(mean)]
            )
            for mean in self.means
        ]
        scored = df.withColumn(
            "margin", F.array(*[-distance for distance in squared_distances])
        )
        return scored.withColumn("prediction", argmax_class("margin", self.classes))


@dataclass(eq=False)
class NearestMean(Classifier):
    """Example custom classifier that outputs margins but no probabilities."""

    def train(self, training: TrainingSet) -> NearestMeanModel:
        moments = training.class_moments
        return NearestMeanModel(
            list(moments),
            [class_stats.mean.tolist() for class_stats in moments.values()],
        )


def custom_estimator_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class top-decile lift for a nearest-mean classifier, evaluated on its training data."""
    vectors = spark.read.parquet(f"{data_dir}/feature_vectors.parquet")
    examples = as_examples(vectors, "vec_id", "features", n_features=N_FEATURES)
    lifts = lift.classifier_lift(
        examples, {"nearest_mean": NearestMean()}, test_share=None
    )
    return lifts.select(
        F.col("target").alias("target_label"), "targeted", "hits", "prior", "lift"
    )
