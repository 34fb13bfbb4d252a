import math

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from tablewright.models import gaussian, growth, tree
from tablewright.models.base import Classifier, ClassifierModel, Folds, TrainingSet
from tablewright.models.ensemble import VotingEnsemble
from tablewright.models.gaussian import (
    LinearDiscriminant,
    NaiveBayes,
    QuadraticDiscriminant,
)
from tablewright.models.kernels import KERNELS, compute_kernel_values
from tablewright.models.knn import NearestNeighbours
from tablewright.models.mllib import MLlibClassifier
from tablewright.models.regression import LinearModel
from tablewright.models.svm import SupportVectorMachine, SupportVectorModel
from tablewright.models.tree import DecisionTree
from tablewright.models.tuning import (
    GridSearch,
    bootstrap_folds,
    expand_param_grid,
    tune,
)
from tablewright.operators.features import Standardizer
from tablewright.plans.classification import laplacian_kernel
from tests import brute_force as plain
from tests.odd_tables import NAN
from tests.support import assert_close, assert_rows_equal, make_labelled_df, to_pandas

RNG = np.random.default_rng(5)
POINTS = RNG.normal(size=(300, 2))
RING_LABELS = (np.hypot(*POINTS.T) > 1.1).astype(int)
THREE_CLASS_LABELS = np.digitize(
    POINTS.sum(axis=1) + RNG.normal(0, 0.4, 300), [-0.6, 0.6]
)


@pytest.fixture
def thirds(spark):
    return make_labelled_df(spark, POINTS, THREE_CLASS_LABELS)


CLASSIFIERS = {
    "lda": LinearDiscriminant,
    "gnb": NaiveBayes,
    "knn": NearestNeighbours,
    "tree": DecisionTree,
    "svm": lambda: SupportVectorMachine("gaussian", probability=True, n_landmarks=20),
    "mllib": lambda: MLlibClassifier(LogisticRegression(maxIter=5)),
    "search": lambda: GridSearch(QuadraticDiscriminant(), {"shrinkage": [0, 0.5]}),
    "ensemble": lambda: VotingEnsemble(
        {"one.a": LinearDiscriminant(), "two": NearestNeighbours()}, resamples=1
    ),
}


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_classifier_handles_string_labels_invalid_vectors_and_save_load(
    spark, table, thirds, tmp_path, name
):
    invalid_df = table(
        "id long, features array<double>, label int",
        (-1, None, 0),
        (-2, [1.0], 1),
        (-3, [NAN, 1.0], 2),
    )
    df = thirds.union(invalid_df).withColumn(
        "label", F.lit(["low", "mid", "top's"])[F.col("label")]
    )
    model = CLASSIFIERS[name]().fit(df)
    model.save(str(tmp_path))
    scored = to_pandas(ClassifierModel.load(str(tmp_path)).transform(df), "id")
    assert model.classes == ["low", "mid", "top's"] and scored[
        ["prediction", "probability"]
    ][:3].isna().all(axis=None)
    assert_close(np.vstack(scored.probability[3:]).sum(axis=1), 1)
    assert (
        np.mean(scored.prediction[3:] == scored.label[3:])
        == model.score(df, "accuracy")
        > 0.7
    )


def test_save_does_not_overwrite_and_load_validates_model_type(spark, thirds, tmp_path):
    model = LinearDiscriminant().fit(thirds)
    model.save(str(tmp_path))
    with pytest.raises(FileExistsError):
        model.save(str(tmp_path))
    with pytest.raises(TypeError, match="GaussianModel"):
        LinearModel.load(str(tmp_path))


def test_fitted_pipeline_save_load_round_trip(thirds, tmp_path):
    stages = [
        Standardizer(["id"], suffix="_s"),
        LinearDiscriminant(),
        SQLTransformer(statement="TABLE __THIS__"),
    ]
    model = Pipeline(stages=stages).fit(thirds)
    model.save(f"{tmp_path}/pipeline")
    assert_rows_equal(
        PipelineModel.load(f"{tmp_path}/pipeline").transform(thirds),
        model.transform(thirds).collect(),
    )


def test_svm_with_custom_kernel_requires_kernel_on_load(thirds, tmp_path):
    model = SupportVectorMachine(laplacian_kernel, n_landmarks=20).fit(thirds)
    model.save(str(tmp_path))
    with pytest.raises(TypeError, match="kernel=laplacian_kernel"):
        SupportVectorModel.load(str(tmp_path))
    loaded = SupportVectorModel.load(str(tmp_path), kernel=laplacian_kernel)
    assert_rows_equal(loaded.transform(thirds), model.transform(thirds).collect())


def test_load_rejects_class_not_marked_saveable(spark, tmp_path):
    # Simulate a tampered state file.
    (tmp_path / "state.json").write_text(
        '{"class": ["collections", "Counter"], "fields": {}}'
    )
    with pytest.raises(TypeError, match="import collections"):
        ClassifierModel.load(str(tmp_path))


@pytest.mark.parametrize("inline_terms", [200, 0])
def test_gaussian_scores_match_in_jvm_and_numpy_and_are_finite_for_outliers(
    spark, thirds, monkeypatch, inline_terms
):
    monkeypatch.setattr(gaussian, "MAX_INLINE_TERMS", inline_terms)
    scored = to_pandas(
        QuadraticDiscriminant(0.3)
        .fit(thirds)
        .transform(make_labelled_df(spark, [*POINTS, [1e300, -1e300]])),
        "id",
    )
    assert_close(
        np.vstack(scored.probability[:-1]),
        plain.gaussian("qda", POINTS, THREE_CLASS_LABELS, POINTS, 0.3)[1],
    )
    assert math.isclose(scored.probability.iloc[-1].sum(), 1)


def test_qda_reports_singular_class_and_lda_tolerates_redundant_feature(spark):
    collinear = np.column_stack(
        [
            POINTS,
            np.where(THREE_CLASS_LABELS == 1, POINTS.sum(axis=1), RNG.normal(size=300)),
        ]
    )
    with pytest.raises(ValueError, match="class 1 is singular"):
        QuadraticDiscriminant().fit(
            make_labelled_df(spark, collinear, THREE_CLASS_LABELS)
        )
    redundant_df = make_labelled_df(
        spark,
        np.column_stack([POINTS * [1e-6, 1e6] + 5, POINTS[:, 1]]),
        THREE_CLASS_LABELS,
    )
    assert list(
        to_pandas(LinearDiscriminant().fit_predict(redundant_df), "id").prediction
    ) == list(plain.predict("lda", POINTS, THREE_CLASS_LABELS, POINTS))


@pytest.mark.parametrize("criterion", tree.CRITERIA)
@pytest.mark.parametrize("shuffled", [False, True])
def test_tree_with_one_bin_per_value_matches_exact_greedy_tree(
    spark, monkeypatch, criterion, shuffled
):
    if shuffled:
        for name, value in {
            "MAX_SUMMED_CELLS": 0,
            "CELLS_PER_GROUP": 400,
            "MAX_CELLS_PER_TASK": 10,
        }.items():
            monkeypatch.setattr(growth, name, value)
        monkeypatch.setattr(tree, "MAX_INLINE_NODES", 0)
    rounded = np.round(POINTS * 4)
    model = DecisionTree(criterion, max_depth=4, min_split=40).fit(
        make_labelled_df(spark, rounded, THREE_CLASS_LABELS)
    )
    scored = to_pandas(model.transform(make_labelled_df(spark, rounded)), "id")
    assert list(scored.prediction) == list(
        plain.tree(rounded, THREE_CLASS_LABELS, rounded, criterion, 4, 40)
    )
    assert model.tree.counts[model.tree.feature >= 0].sum(axis=1).min() >= 40


@pytest.mark.parametrize(("offset", "scale"), [(0, 1), (1e9, 1e-3)])
def test_tree_splits_between_adjacent_frequent_values(spark, offset, scale):
    rng = np.random.default_rng(0)
    groups = rng.choice(3, 30_000, p=[0.4, 0.4, 0.2])
    values = np.where(groups < 2, groups, rng.uniform(1.5, 2.5, len(groups)))
    df = make_labelled_df(
        spark,
        np.column_stack([offset + scale * values, rng.normal(size=len(groups))]),
        groups == 0,
    )
    assert DecisionTree(max_depth=1).fit(df).score(df) == 1
    assert GridSearch(DecisionTree(), {"max_depth": [1, 3]}).fit(df).accuracies == [
        1,
        1,
    ]


@pytest.mark.parametrize(
    ("features", "labels"),
    [([[1.0]] * 3, [4, 2, 2]), ([[1.0], [2.0], [3.0]], [2, 2, 2])],
)
def test_tree_does_not_split_identical_vectors_or_single_class(spark, features, labels):
    assert_rows_equal(
        DecisionTree()
        .fit_predict(make_labelled_df(spark, features, labels))
        .select("leaf", "prediction"),
        [(0, 2)] * 3,
    )


@pytest.mark.parametrize(
    ("classifier", "grid"),
    [
        (QuadraticDiscriminant(), {"shrinkage": [0, 0.9]}),
        (DecisionTree(max_depth=2), {"min_split": [2, 110]}),
        (DecisionTree("entropy"), {"max_depth": [1, 2]}),
    ],
)
def test_shared_pass_cross_validation_matches_per_fold_fits(spark, classifier, grid):
    folds = bootstrap_folds(
        TrainingSet(
            make_labelled_df(
                spark, np.clip(np.round(POINTS), -1, 1), THREE_CLASS_LABELS
            )
        ),
        2,
        2,
        seed=0,
    )
    shared_result, per_fold_result = (
        method(classifier, folds, expand_param_grid(grid))
        for method in (type(classifier).cross_validate, Classifier.cross_validate)
    )
    assert_close(shared_result.accuracy, per_fold_result.accuracy)


def test_gaussian_members_share_one_pass_and_match_standalone_scores(
    thirds, monkeypatch
):
    members = {
        "qda": QuadraticDiscriminant(),
        "lda": LinearDiscriminant(),
        "gnb": NaiveBayes(),
    }
    grids = {"qda": {"shrinkage": [1, 0.5, 0]}, "gnb": {"smoothing": [10, 1e-9]}}
    original_accuracy = Folds.accuracy
    settings_per_pass = []

    def spy_accuracy(folds, rows, n_settings, predict):
        settings_per_pass.append(n_settings)
        return original_accuracy(folds, rows, n_settings, predict)

    monkeypatch.setattr(Folds, "accuracy", spy_accuracy)
    ensemble = VotingEnsemble(members, grids, resamples=2).fit(thirds)
    assert settings_per_pass == [6]
    folds = bootstrap_folds(TrainingSet(thirds), 2, 3, 0)
    for name, member in ensemble.members.items():
        candidates = expand_param_grid(grids.get(name, {}))
        standalone_result = tune(members[name], folds, candidates)
        assert member.settings == candidates[standalone_result.best]
        assert_close(member.scores, standalone_result.accuracies.max(axis=1))


def test_random_search_is_seeded_and_exhaustive_on_small_grid():
    grid = {"a": [1, 2, 3], "b": "wxyz"}
    assert (
        expand_param_grid(grid, 5, seed=1)
        == expand_param_grid(grid, 5, seed=1)
        != expand_param_grid(grid, 5, seed=2)
    )
    assert (
        len(expand_param_grid(grid, 5)) == 5
        and len(expand_param_grid(grid, 50)) == 12
        and expand_param_grid({}, 5) == [{}]
    )


def test_grid_search_tunes_native_mllib_params(spark):
    df = make_labelled_df(spark, POINTS, THREE_CLASS_LABELS == 2)
    tuned = GridSearch(
        MLlibClassifier(LinearSVC(maxIter=5)), {"regParam": [1e3, 1e-3]}, folds=2
    ).fit(df)
    assert tuned.best == 1 and tuned.transform(df).columns == [
        *df.columns,
        "prediction",
        "margin",
    ]


def test_kernel_values(table):
    u = table("a int, features array<int>", (1, [1, 2]))
    v = table("b int, features array<double>", (2, [2, 0]))
    assert_rows_equal(
        compute_kernel_values(u, v, {name: name for name in KERNELS}, "a", "b", 2),
        [(1, 2, 2.0, 27.0, math.exp(-5))],
    )


@pytest.mark.parametrize(
    ("features", "labels", "c"),
    [
        (POINTS, THREE_CLASS_LABELS > 0, 0.01),
        (POINTS * [100, 0.1] + 500, THREE_CLASS_LABELS > 0, 1),
        (POINTS + 9 * RING_LABELS[:, None], RING_LABELS, 10),
    ],
    ids=["soft", "unscaled", "separable"],
)
def test_linear_svm_loss_is_within_one_percent_of_optimum(spark, features, labels, c):
    decision = (
        SupportVectorMachine(c=c)
        .fit(make_labelled_df(spark, features, labels))
        .decision
    )
    signed_labels = 2.0 * labels - 1
    loss = plain.hinge_loss(
        features, signed_labels, decision.coefficients[:, 0], decision.biases[0], c
    )
    assert loss <= 1.01 * plain.min_hinge_loss(
        features - features.mean(axis=0), signed_labels, c
    )


def test_only_nonlinear_kernels_separate_rings(spark):
    def laplacian(u, v):
        return np.exp(-np.abs(u[:, None] - v).sum(axis=2))

    rings_df = make_labelled_df(spark, POINTS, RING_LABELS)
    scores = [
        SupportVectorMachine(kernel).fit(rings_df).score(rings_df)
        for kernel in ("linear", "polynomial", laplacian)
    ]
    assert scores[0] < 0.75 and min(scores[1:]) > 0.95


def test_calibration_uses_stratified_sample_and_preserves_rare_class_prior(spark):
    is_rare = np.arange(20_000) < 200
    df = make_labelled_df(
        spark,
        np.random.default_rng(0).normal(size=(len(is_rare), 2))
        + 2.5 * is_rare[:, None],
        is_rare,
    )
    assert np.bincount(
        TrainingSet(df).sample_by_class([300, 50], seed=0)["class_index"]
    ).tolist() == [300, 50]
    scored = to_pandas(
        SupportVectorMachine(probability=True, calibration_rows=300).fit_predict(df),
        "id",
    )
    probabilities = np.vstack(scored.probability)[:, 1]
    assert (
        probabilities.mean() == pytest.approx(0.01, rel=0.4)
        and probabilities[is_rare].mean() > 0.4
    )


def test_svm_raises_when_not_converged(thirds):
    with pytest.raises(RuntimeError, match="not converged after 2 passes"):
        SupportVectorMachine(max_passes=2).fit(thirds)


def test_svm_params(spark, thirds):
    assert (
        SupportVectorMachine(bias=0.5).fit(thirds).decision.biases.tolist() == [0.5] * 3
    )
    for params in ({"c": 0}, {"c": NAN}, {"kernel": "cubic"}):
        with pytest.raises(ValueError):
            SupportVectorMachine(**params)
    empty_model = SupportVectorModel.from_support_vectors(
        thirds.limit(0), "label", 2, "linear"
    )
    for kernel in KERNELS:
        scored_df = empty_model.with_kernel(kernel).transform(
            thirds.where(F.col("id") == 0)
        )
        assert_rows_equal(
            scored_df.select(F.col("margin")[1], "prediction"), [(0.0, 1)]
        )
