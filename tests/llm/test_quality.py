import re
import string
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from tablewright.llm import quality
from tablewright.llm.quality import fit_quality_model, learn_word_vectors, score_quality
from tablewright.llm.words import hash_words
from tests.llm.texts import prose, split_words, words
from tests.support import assert_close, assert_rows_equal, to_pandas

LABEL_SCHEMA = "doc_id long, label int"


def junk(seed, count):
    # Synthetic, deliberately corrupted text used as low-quality test data.
    return " ".join(f"{word.upper()}$$$" for word in words(seed, count))


def test_held_out_accuracy_and_calibration(spark, corpus_dir, corpus):
    result = to_pandas(quality.quality_scores(spark, corpus_dir), "doc_id")
    assert list(result.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in corpus.doc_id
    ]
    assert (
        result.score.between(0, 1).all()
        and (result.predicted == (result.score >= 0.5)).all()
    )
    held_out = result[result.held_out].merge(
        pq.read_table(f"{corpus_dir}/labels.parquet").to_pandas()
    )
    assert (
        (held_out.predicted == held_out.quality).groupby(held_out.quality).mean() > 0.9
    ).all()
    assert abs(held_out.score.mean() - held_out.quality.mean()) < 0.04


def test_word_vectors_reflect_context_regardless_of_row_order_and_partitioning(
    documents,
):
    rows = list(
        enumerate(
            [
                "the big cat sat down",
                "the big dog sat down",
                "pay your tax by june",
                None,
                "",
            ]
            * 20
        )
    )
    vectors = learn_word_vectors(documents(rows))
    cat, dog, tax = vectors[hash_words(pa.array(["cat dog tax"]))[0] % len(vectors)]
    assert cat @ dog > cat @ tax + 0.5
    assert (vectors == learn_word_vectors(documents(rows[::-1]).coalesce(1))).all()


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(2000, 2))
    labels = (points.prod(axis=1) > 0).astype(int)
    network = quality.train_network(
        points[:1000], labels[:1000], hidden_units=16, steps=500, seed=0
    )
    assert np.mean((network.logits(points[1000:]) > 0) == labels[1000:]) > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(int)
    assert quality.fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)


def test_training_and_scoring_handle_edge_cases(documents, cluttered):
    rows = [
        (doc_id, (prose if doc_id % 2 else junk)(doc_id, 20 + 9 * doc_id))
        for doc_id in range(120)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(120)] + [
        (None, 1),
        (1, 1),
        (2, None),
        (4, 7),
        (999, 0),
    ]
    docs = documents([*rows, rows[0], (None, "no id"), (500, None)])
    model = fit_quality_model(
        docs, cluttered(LABEL_SCHEMA, labels), max_training_rows=100
    )

    eval_rows = [
        (1, prose(-1, 500)),
        (2, junk(-2, 500)),
        (3, prose(-3, 500) + junk(-3, 100_000)),
        (4, None),
        (5, ""),
    ]
    scored = score_quality(documents([*eval_rows, (None, eval_rows[0][1])]), model)
    scores = dict(scored.select("doc_id", "score").collect())
    assert (
        scores[None] == scores[1] > 0.7
        and max(scores[2], scores[3]) < 0.3
        and 0 <= scores[4] == scores[5] <= 1
    )


def test_empty_input_and_single_class_labels(documents, cluttered):
    docs = documents([(1, "a"), (2, None)])
    untrained_model = fit_quality_model(documents([]), cluttered(LABEL_SCHEMA, []))
    assert score_quality(documents([]), untrained_model).isEmpty()
    assert_rows_equal(
        score_quality(docs, untrained_model).select("score"), [(0.5,)] * 2
    )
    single_class_model = fit_quality_model(
        docs, cluttered(LABEL_SCHEMA, [(1, 1), (2, 1)])
    )
    assert_rows_equal(
        score_quality(docs, single_class_model).select("score"), [(0.75,)] * 2
    )


def test_vectors_pooling_and_scores_match_python_reference(spark, corpus_dir, corpus):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    labels = spark.read.parquet(f"{corpus_dir}/labels.parquet").withColumnRenamed(
        "quality", "label"
    )
    model = fit_quality_model(docs, labels, steps=200, n_slots=1000)

    def hash_to_slots(text):
        spaced = re.sub(f"[{re.escape(string.punctuation)}]+", r" \g<0> ", text)
        return [
            xxhash.xxh3_64_intdigest(word.encode()) % 1000
            for word in split_words(spaced)
        ]

    hashed_docs = list(map(hash_to_slots, corpus.text))
    index_vectors = np.zeros((1000, 64))
    cooccurrence = np.zeros((1000, 1000))
    for slot, random_values in enumerate(np.random.default_rng(0).random((64, 1000)).T):
        index_vectors[slot, random_values.argsort()[:4]] = 1, 1, -1, -1
    for pair, count in Counter(
        pair
        for doc in hashed_docs
        for offset in (1, 2)
        for pair in zip(doc, doc[offset:])
    ).items():
        cooccurrence[pair] = count
    context_vectors = (cooccurrence + cooccurrence.T) @ index_vectors
    vectors = (
        context_vectors / np.linalg.norm(context_vectors, axis=1, keepdims=True)
        + index_vectors / 2
    )
    assert_close(model.vectors, vectors, 1e-6)

    def score(slots, net=model.network):
        mean = vectors[slots].mean(axis=0)
        features = np.array(
            [
                *mean,
                np.linalg.norm(mean),
                len(set(slots)) / len(slots),
                np.log(1 + len(slots)),
            ]
        )
        hidden = (
            (features - net.centre) / net.scale @ net.hidden_weights + net.hidden_bias
        ).clip(0)
        return 1 / (
            1
            + np.exp(
                -(hidden @ net.output_weights + net.output_bias[0]) / net.temperature
            )
        )

    assert_close(
        to_pandas(score_quality(docs, model), "doc_id").score,
        list(map(score, hashed_docs)),
        1e-4,
    )
