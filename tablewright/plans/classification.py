"""Jobs that train individual classifiers on the feature vectors and score every row."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.numeric import class_at, argmax_class
from tablewright.models.base import (
    ClassifierModel,
    TrainingSet,
    as_examples,
    add_model_predictions,
)
from tablewright.models.gaussian import (
    LinearDiscriminant,
    NaiveBayes,
    QuadraticDiscriminant,
)
from tablewright.models.inverted_index import InvertedIndex
from tablewright.models.kernels import (
    KERNELS,
    GaussianKernel,
    PolynomialKernel,
    compute_kernel_values,
)
from tablewright.models.knn import NearestNeighbours, NeighboursModel
from tablewright.models.svm import SupportVectorMachine, SupportVectorModel
from tablewright.models.tree import DecisionTree
from tablewright.operators.encoding import LabelEncoder
from tablewright.plans.inputs import EMBEDDING_DIM, N_FEATURES, SEED
from tablewright.runtime import run_concurrently, create_local_dataframe
from tablewright.sources.workspace import new_folder_path

log = logging.getLogger(__name__)

# Stored vectors with a weight at or below this threshold are not treated as support vectors.
MIN_SUPPORT_WEIGHT = 0.05
SVM_BIAS = 0.25
# Recall is tuned on a sample, so leave a margin above the required recall of 0.9.
TARGET_RECALL = 0.94


def lda_classify(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a linear discriminant model, and predict the most likely class for each vector."""
    vectors = spark.read.parquet(f"{data_dir}/feature_vectors.parquet")
    examples = as_examples(vectors, "vec_id", "features", n_features=N_FEATURES)
    model = LinearDiscriminant().fit(examples)
    output_path = output_dir or new_folder_path(spark, "lda_classify")
    model.save(f"{output_path}/model")
    return model.transform(examples).select(
        "vec_id", "prediction", F.array_max("probability").alias("probability")
    )


def qda_classify(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a quadratic discriminant model, and predict the most likely class for each vector."""
    vectors = spark.read.parquet(f"{data_dir}/feature_vectors.parquet")
    examples = as_examples(vectors, "vec_id", "features", n_features=N_FEATURES)
    model = QuadraticDiscriminant().fit(examples)
    output_path = output_dir or new_folder_path(spark, "qda_classify")
    model.save(f"{output_path}/model")
    return model.transform(examples).select(
        "vec_id", "prediction", F.array_max("probability").alias("probability")
    )


def gaussian_nb_classify(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a Gaussian naive Bayes classifier, and predict the most likely class for each vector."""
    vectors = spark.read.parquet(f"{data_dir}/feature_vectors.parquet")
    examples = as_examples(vectors, "vec_id", "features", n_features=N_FEATURES)
    model = NaiveBayes().fit(examples)
    output_path = output_dir or new_folder_path(spark, "gaussian_nb_classify")
    model.save(f"{output_path}/model")
    return model.transform(examples).select(
        "vec_id", "prediction", F.array_max("probability").alias("probability")
    )


def decision_tree_classify(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a decision tree (Gini impurity, max depth 6), and predict each vector's leaf and class."""
    vectors = spark.read.parquet(f"{data_dir}/feature_vectors.parquet")
    examples = as_examples(vectors, "vec_id", "features", n_features=N_FEATURES)
    model = DecisionTree("gini", max_depth=6, min_split=10).fit(examples)
    output_path = output_dir or new_folder_path(spark, "decision_tree_classify")
    model.save(f"{output_path}/model")
    probability = F.array_max("probability").alias("probability")
    return model.transform(examples).select(
        "vec_id", "label", "leaf", "prediction", probability
    )


def knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each unlabelled vector with exact k-NN (k=5), using both uniform and distance-weighted voting."""
    vectors = spark.read.parquet(f"{data_dir}/feature_vectors.parquet")
    examples = as_examples(vectors, "vec_id", "features", n_features=N_FEATURES)
    model = NearestNeighbours(k=5).fit(examples)
    neighbours_df = model.with_neighbours(
        examples.filter(F.isnull("label")).select("vec_id", "features")
    )
    return neighbours_df.withColumns(
        {"plain": model.votes("uniform"), "weighted": model.votes("distance")}
    ).select(
        "vec_id",
        argmax_class("plain", model.classes).alias("prediction"),
        F.array_max("plain").cast("int").alias("votes"),
        argmax_class("weighted", model.classes).alias("weighted_prediction"),
        F.array_max("neighbours.distance").alias("radius"),
    )


def knn_classify_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's labelled neighbours and prediction from approximate k-NN (k=5), pruning borderline cells."""
    vectors = spark.read.parquet(f"{data_dir}/feature_vectors.parquet")
    examples = as_examples(vectors, "vec_id", "features", n_features=N_FEATURES)
    return _predict_with_neighbours(
        NearestNeighbours(k=5, slack=1.0).fit(examples), examples
    )


def knn_classify_wide(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index and save the labelled embeddings, and return five approximate neighbours and a prediction per embedding."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    examples = as_examples(embeddings, "vec_id", "embedding", n_features=EMBEDDING_DIM)
    model = NearestNeighbours(k=5, recall=TARGET_RECALL).fit(examples)
    output_path = output_dir or new_folder_path(spark, "knn_classify_wide")
    model.save(f"{output_path}/model")
    return _predict_with_neighbours(model, examples)


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings, and find ten approximate nearest neighbours (excluding self) per id divisible by 100."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    examples = as_examples(
        embeddings, "vec_id", "embedding", n_features=EMBEDDING_DIM
    ).select("id", "features")
    queries = examples.filter(F.col("id") % 100 == 0)
    neighbours_df = (
        InvertedIndex.build(examples, k=10)
        .tuned(queries, TARGET_RECALL)
        .search(queries, exclude_self=True)
    )
    return _explode_neighbours(neighbours_df, "n_candidates")


def search_embeddings_exactly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten exact nearest neighbours (excluding self) per id divisible by 100, breaking ties by lowest id."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    examples = as_examples(
        embeddings, "vec_id", "embedding", n_features=EMBEDDING_DIM
    ).select("id", "features")
    queries = examples.filter(F.col("id") % 100 == 0)
    return _explode_neighbours(
        InvertedIndex.build(examples, k=10).search_exactly(queries, exclude_self=True)
    )


def embedding_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the embedding index's recall and mean candidate count by number of inverted lists probed."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    examples = as_examples(embeddings, "vec_id", "embedding", n_features=EMBEDDING_DIM)
    recalls, candidates = InvertedIndex.build(examples, k=10).recall_curve(examples)
    points = zip(range(1, len(recalls) + 1), recalls, candidates)
    return create_local_dataframe(
        spark, points, "n_probes int, recall double, mean_candidates double"
    )


def _predict_with_neighbours(model: NeighboursModel, examples: DataFrame) -> DataFrame:
    neighbours_df = model.with_neighbours(
        examples.select("id", "features"), exclude_self=True
    )
    scored_df = neighbours_df.withColumn("votes", model.votes()).withColumn(
        "prediction", argmax_class("votes", model.classes)
    )
    return _explode_neighbours(scored_df, "prediction")


def _explode_neighbours(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.select(
        "id", *extra_cols, F.posexplode("neighbours").alias("position", "near")
    ).select(
        F.col("id").alias("vec_id"),
        (F.col("position") + 1).alias("place"),
        F.col("near.id").alias("neighbour_id"),
        "near.distance",
        *extra_cols,
    )


def laplacian_kernel(u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Compute the Laplacian kernel ``exp(-sum(|u - v|))``, as an example of a custom kernel."""
    return np.exp(-sum(np.abs(u[:, [axis]] - v[:, axis]) for axis in range(u.shape[1])))


def kernel_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute four kernels between every vector and each of the stored landmarks."""
    kernels = {
        "k_linear": "linear",
        "k_polynomial": PolynomialKernel(degree=3),
        "k_gaussian": GaussianKernel(gamma=1),
        "k_custom": laplacian_kernel,
    }
    vectors = spark.read.parquet(f"{data_dir}/feature_vectors.parquet")
    examples = as_examples(vectors, "vec_id", "features", n_features=N_FEATURES)
    landmarks = spark.read.parquet(f"{data_dir}/landmarks.parquet")
    return compute_kernel_values(
        examples, landmarks, kernels, "vec_id", "landmark_id", N_FEATURES
    )


def _score_per_kernel(
    examples: DataFrame, models: Mapping[str, ClassifierModel], *extra_cols: str
) -> DataFrame:
    """Score the examples with every model in a single scan, returning one row per example and kernel."""
    score_structs = [
        F.struct(
            F.lit(name).alias("kernel"),
            F.col(f"{name}_margin")[1].alias("margin"),
            F.col(name).alias("prediction"),
        )
        for name in models
    ]
    scored_df = add_model_predictions(examples, models).select(
        "vec_id", *extra_cols, F.inline(F.array(*score_structs))
    )
    return scored_df.select("vec_id", "kernel", *extra_cols, "margin", "prediction")


def svm_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every vector with the stored support vectors, using each of the three built-in kernels."""
    support_vectors = spark.read.parquet(f"{data_dir}/landmarks.parquet").filter(
        F.col("alpha") > MIN_SUPPORT_WEIGHT
    )
    weight = F.col("alpha") * F.col("side")
    model = SupportVectorModel.from_support_vectors(
        support_vectors, weight, N_FEATURES, "linear", SVM_BIAS
    )
    vectors = spark.read.parquet(f"{data_dir}/feature_vectors.parquet")
    examples = as_examples(vectors, "vec_id", "features", n_features=N_FEATURES)
    return _score_per_kernel(
        examples, {name: model.with_kernel(name) for name in KERNELS}
    )


def _binarize_labels(examples: DataFrame) -> DataFrame:
    """Encode the lowest class label as -1 and all others as +1."""
    return examples.withColumn("label", LabelEncoder().fit(examples).side()).withColumn(
        "side", F.col("label")
    )


def svm_fit_predict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a linear SVM (lowest class label vs. rest), and score every vector."""
    vectors = spark.read.parquet(f"{data_dir}/feature_vectors.parquet")
    examples = _binarize_labels(
        as_examples(vectors, "vec_id", "features", n_features=N_FEATURES)
    )
    model = SupportVectorMachine("linear", c=1).fit(examples)
    output_path = output_dir or new_folder_path(spark, "svm_fit_predict")
    model.save(f"{output_path}/model")
    log.info("Training accuracy: %.4f", model.score(examples))
    return model.transform(examples).select(
        "vec_id", "side", F.col("margin")[1].alias("margin"), "prediction"
    )


def kernel_svm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save Gaussian and polynomial kernel SVMs (lowest class label vs. rest), and score every vector."""
    output_path = output_dir or new_folder_path(spark, "kernel_svm")
    vectors = spark.read.parquet(f"{data_dir}/feature_vectors.parquet")
    examples = _binarize_labels(
        as_examples(vectors, "vec_id", "features", n_features=N_FEATURES)
    )
    kernels = ["gaussian", "polynomial"]
    training_set = TrainingSet(examples)

    def train(kernel: str) -> ClassifierModel:
        model = SupportVectorMachine(kernel, c=1, seed=SEED).train(training_set)
        model.save(f"{output_path}/{kernel}")
        log.info(
            "Training accuracy with the %s kernel: %.4f", kernel, model.score(examples)
        )
        return model

    models = run_concurrently(spark, *[partial(train, kernel) for kernel in kernels])
    return _score_per_kernel(examples, dict(zip(kernels, models)), "side")


def svm_probability(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a multi-class Gaussian kernel SVM, and predict calibrated class probabilities for each vector."""
    vectors = spark.read.parquet(f"{data_dir}/feature_vectors.parquet")
    examples = as_examples(vectors, "vec_id", "features", n_features=N_FEATURES)
    model = SupportVectorMachine("gaussian", c=1, probability=True, seed=SEED).fit(
        examples
    )
    output_path = output_dir or new_folder_path(spark, "svm_probability")
    model.save(f"{output_path}/model")
    exploded_df = model.transform(examples).select(
        "vec_id", F.posexplode("probability").alias("index", "probability")
    )
    return exploded_df.select(
        "vec_id", class_at("index", model.classes).alias("class_label"), "probability"
    )
