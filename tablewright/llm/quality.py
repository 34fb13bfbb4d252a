"""Text quality scoring: random-indexing word vectors, mean-pooled per document, and a small calibrated network."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.words import hash_words, slice_text_batches
from tablewright.runtime import repartition_if_small

# The nonzero values of a sparse index vector, placed at random positions.
INDEX_SIGNS = (1, 1, -1, -1)
CALIBRATION_STRIDE = 5
BATCH_ROWS = 256
LEARNING_RATE = 0.01
WEIGHT_DECAY = 0.003


def _separate_punctuation(text: Column) -> Column:
    """Make each run of punctuation a separate token. Punctuation and case are kept because both signal quality."""
    return F.regexp_replace(text, r"\p{Punct}+", " $0 ")


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))


def learn_word_vectors(
    docs: DataFrame,
    n_slots: int = 1 << 15,
    dimensions: int = 64,
    window: int = 2,
    seed: int = 0,
) -> np.ndarray:
    """Learn one word vector per hash slot from ``text`` by random indexing (Kanerva, Kristoferson and Holst, 2000).

    Words are hashed into ``n_slots`` slots, which bounds the table size for any vocabulary. Each slot has a sparse
    random index vector, and a context vector that sums the index vectors of the ``window`` words on either side of
    its occurrences. Its word vector is the sum of the two, each normalised to unit length.

    Null and empty texts contribute nothing, long texts are not truncated, and duplicate rows are counted each time.
    Other columns are ignored. For empty input, each slot gets only its index vector.
    """
    rng = np.random.default_rng(seed)
    index_positions = (
        rng.random((dimensions, n_slots))
        .argsort(axis=0)[: len(INDEX_SIGNS)]
        .astype(np.int16)
    )
    dim_columns = [f"d{dimension}" for dimension in range(dimensions)]

    def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_slots, dimensions), np.int64)
        for batch in slice_text_batches(batches):
            word_hashes, offsets = hash_words(batch["text"])
            slots = (word_hashes % n_slots).astype(np.intp)
            doc_indices = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
            for distance in range(1, window + 1):
                same_doc = doc_indices[distance:] == doc_indices[:-distance]
                left = slots[:-distance][same_doc]
                right = slots[distance:][same_doc]
                for word, neighbour in ((left, right), (right, left)):
                    for positions, sign in zip(index_positions, INDEX_SIGNS):
                        np.add.at(
                            sums.ravel(), word * dimensions + positions[neighbour], sign
                        )
        nonzero_slots = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [nonzero_slots, *sums[nonzero_slots].T.copy()], ["slot", *dim_columns]
        )

    texts = repartition_if_small(docs.select("text")).select(
        _separate_punctuation(F.col("text")).alias("text")
    )
    partial_sums = texts.mapInArrow(
        sum_contexts, ", ".join(f"{name} long" for name in ["slot", *dim_columns])
    )
    totals = partial_sums.groupBy("slot").sum(*dim_columns).toArrow()

    vectors = np.zeros((n_slots, dimensions))
    vectors[totals["slot"].to_numpy()] = np.column_stack(
        [column.to_numpy() for column in totals.columns[1:]]
    )
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    for positions, sign in zip(index_positions, INDEX_SIGNS):
        vectors[np.arange(n_slots), positions] += sign / np.sqrt(len(INDEX_SIGNS))
    return vectors.astype(np.float32)


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return one feature vector per text, all zeros for a text with no words.

    The features are the mean word vector; its L2 norm, which grows when a few words dominate; the ratio of distinct
    slots to words; and ``log1p`` of the word count.
    """
    word_hashes, offsets = hash_words(texts)
    slots = (word_hashes % len(vectors)).astype(np.int32)
    features = np.zeros((len(texts), vectors.shape[1] + 3), np.float32)
    for row, (start, end) in enumerate(pairwise(offsets)):
        if n_words := end - start:
            distinct_slots, counts = np.unique(slots[start:end], return_counts=True)
            mean = (counts / n_words).astype(np.float32) @ vectors[distinct_slots]
            features[row, :-3] = mean
            features[row, -3:] = (
                np.sqrt(mean @ mean),
                len(distinct_slots) / n_words,
                np.log1p(n_words),
            )
    return features


@dataclass(frozen=True)
class FeedForwardNetwork:
    """A binary classifier with standardised inputs, one ReLU hidden layer and a temperature-scaled logit."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        hidden = np.maximum(
            (features - self.centre) / self.scale @ self.hidden_weights
            + self.hidden_bias,
            0,
        )
        return (hidden @ self.output_weights + self.output_bias) / self.temperature


def train_network(
    features: np.ndarray, labels: np.ndarray, hidden_units: int, steps: int, seed: int
) -> FeedForwardNetwork:
    """Minimise log loss with Adam, then calibrate the temperature on a holdout of every fifth row of each class.

    With fewer than two classes, the network predicts the smoothed positive rate for every text.
    """
    rng = np.random.default_rng(seed)
    n_features = features.shape[1]
    features = features.astype(np.float64)
    n_positive = labels.sum()
    params = [
        rng.normal(0, 1 / np.sqrt(n_features), (n_features, hidden_units)),
        np.zeros(hidden_units),
        np.zeros(hidden_units),
        np.log([(n_positive + 1) / (len(labels) - n_positive + 1)]),
    ]
    if n_positive in (0, len(labels)):
        return FeedForwardNetwork(np.zeros(n_features), np.ones(n_features), *params)

    is_holdout = (
        np.where(labels == 1, np.cumsum(labels), np.cumsum(1 - labels))
        % CALIBRATION_STRIDE
        == 0
    )
    centre = features[~is_holdout].mean(axis=0)
    scale = np.maximum(features[~is_holdout].std(axis=0), 1e-3)
    inputs = (features[~is_holdout] - centre) / scale
    targets = labels[~is_holdout]
    hidden_weights, hidden_bias, output_weights, output_bias = params
    first_moments = [np.zeros_like(param) for param in params]
    second_moments = [np.zeros_like(param) for param in params]
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(targets), size=BATCH_ROWS)
        hidden = np.maximum(inputs[batch_indices] @ hidden_weights + hidden_bias, 0)
        errors = (
            _sigmoid(hidden @ output_weights + output_bias) - targets[batch_indices]
        ) / BATCH_ROWS
        hidden_errors = np.outer(errors, output_weights) * (hidden > 0)
        gradients = [
            inputs[batch_indices].T @ hidden_errors + WEIGHT_DECAY * hidden_weights,
            hidden_errors.sum(axis=0),
            hidden.T @ errors + WEIGHT_DECAY * output_weights,
            errors.sum(keepdims=True),
        ]
        learning_rate = LEARNING_RATE * (1 - (step - 1) / steps)
        for param, gradient, m, v in zip(
            params, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            param -= (
                learning_rate
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
            )

    network = FeedForwardNetwork(centre, scale, *params)
    return replace(
        network,
        temperature=fit_temperature(
            network.logits(features[is_holdout]), labels[is_holdout]
        ),
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss, or 1 for empty input.

    Labels are smoothed as in Platt scaling, to avoid overconfidence on a small, perfectly classified sample.
    """
    if len(labels) == 0:
        return 1.0
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    temperatures = np.geomspace(0.05, 20, 401)
    return float(
        min(
            temperatures,
            key=lambda t: np.sum(np.logaddexp(0, logits / t) - targets * logits / t),
        )
    )


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and the network that scores the pooled document features."""

    vectors: np.ndarray
    network: FeedForwardNetwork


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 50_000,
    hidden_units: int = 32,
    steps: int = 1500,
    seed: int = 0,
    n_slots: int = 1 << 15,
) -> QualityModel:
    """Learn word vectors from all of ``docs`` (``doc_id``, ``text``), and train the network on ``labels``.

    ``labels`` has ``doc_id`` and a ``label`` of 0 or 1. At most ``max_training_rows`` documents are sampled by id
    hash, and only their features are collected to the driver. Rows with a null id or any other label are ignored, as
    are other columns. Labels are deduplicated per document by taking the minimum. Without labels, every text scores
    0.5. Increase ``n_slots``, the number of word vectors, for a large vocabulary.
    """
    vectors = learn_word_vectors(docs, n_slots, seed=seed)

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            yield batch.drop_columns("text").append_column(
                "features", pa.array(list(pool_word_vectors(batch["text"], vectors)))
            )

    sampled_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.min("label").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id")
        .limit(max_training_rows)
    )
    examples = (
        repartition_if_small(docs.select(F.col("doc_id").cast("long"), "text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", _separate_punctuation(F.col("text")).alias("text"))
        .mapInArrow(featurise, "doc_id long, label int, features array<float>")
        .groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, vectors.shape[1] + 3)
    )
    return QualityModel(
        vectors,
        train_network(
            features, examples["label"].to_numpy(), hidden_units, steps, seed
        ),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the calibrated probability of label 1, computed only from each row's full ``text``.

    A null text is scored as empty, and identical texts get identical scores. An existing ``score`` column is
    replaced, and empty input gives empty output.
    """

    @F.arrow_udf("double")
    def predict_proba(texts: pa.Array) -> pa.Array:
        batches = slice_text_batches([pa.record_batch({"text": texts})])
        logits = [
            model.network.logits(pool_word_vectors(batch["text"], model.vectors))
            for batch in batches
        ]
        # Round for reproducibility: the low-order bits of a matrix product depend on a row's position in its batch.
        return pa.array(_sigmoid(np.concatenate([[], *logits])).round(9))

    return repartition_if_small(docs).withColumn(
        "score", predict_proba(_separate_punctuation(F.col("text")))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on two thirds of the labels and score every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select(
        "doc_id", F.col("quality").alias("label")
    )
    is_holdout = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit_quality_model(docs, labels.filter(~is_holdout))
    return score_quality(docs, model).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
