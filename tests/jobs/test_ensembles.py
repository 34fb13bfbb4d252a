import json
import math
from functools import partial

import numpy as np

from tablewright.models.ensemble import PRESET_GRIDS, EnsembleModel
from tablewright.models.tuning import TunedModel
from tablewright.plans import ensembles
from tests import brute_force as plain
from tests.support import assert_close, load_labelled_vectors, to_pandas, usable_vectors

MEMBERS = ["lda", "qda", "gnb", "knn", "tree"]


def assert_first_max_is_best(result, expected):
    assert_close(result.mean_accuracy, expected, 1e-12)
    assert list(np.flatnonzero(result.is_best)) == [np.argmax(np.round(expected, 12))]


def test_grid_search_qda(spark, data_dir, tmp_path):
    _, features, labels = load_labelled_vectors(data_dir)
    result = to_pandas(
        ensembles.grid_search_qda(spark, data_dir, str(tmp_path)), "grid_no"
    )

    def compute_cv_accuracy(shrinkage):
        return plain.cross_validate(
            lambda *data: plain.gaussian("qda", *data, shrinkage)[0], features, labels
        )

    assert_first_max_is_best(
        result, [compute_cv_accuracy(step / 7) for step in range(8)]
    )
    assert result.is_best[TunedModel.load(f"{tmp_path}/model").best]


def test_grid_search_knn(spark, data_dir):
    _, features, labels = load_labelled_vectors(data_dir)
    expected = np.zeros((4, 2))
    for held_out in (plain.stratified_folds(labels) == fold for fold in range(3)):
        indices, distances = plain.neighbours(
            features[~held_out], features[held_out], 35
        )
        for row, k in zip(expected, (5, 10, 20, 35)):
            predictions = [
                plain.majority_vote(labels[~held_out][indices[:, :k]], d)[0]
                for d in (distances[:, :k], None)
            ]
            row += np.mean(predictions == labels[held_out], axis=1) / 3
    assert_first_max_is_best(
        to_pandas(ensembles.grid_search_knn(spark, data_dir), "k", "weighting"),
        expected.ravel(),
    )


def test_random_search_tree(spark, data_dir):
    _, features, labels = load_labelled_vectors(data_dir)
    result = to_pandas(
        ensembles.random_search_tree(spark, data_dir),
        "criterion",
        "max_depth",
        "min_split",
    )
    assert len(result) == 5 and list(result.mean_accuracy[result.is_best]) == [
        result.mean_accuracy.max()
    ]
    for params, accuracy in zip(
        result.iloc[:, :3].to_dict("records"), result.mean_accuracy
    ):
        assert all(
            value in PRESET_GRIDS["tree"][name] for name, value in params.items()
        )
        reference_accuracy = plain.cross_validate(
            partial(plain.tree, **params), features, labels
        )
        assert abs(accuracy - reference_accuracy) <= 0.02 + 2 / math.sqrt(len(labels))


def assert_weighted_by_median(result):
    assert (
        list(result.model) == sorted(MEMBERS * 5)
        and list(result.round_no) == [1, 2, 3, 4, 5] * 5
    )
    medians = result.groupby("model").cv_score.median()
    assert_close(
        result[["median_score", "weight"]].T,
        [medians[result.model], medians[result.model] / medians.sum()],
    )
    return medians


def test_ensemble_fit(spark, data_dir):
    _, features, labels = load_labelled_vectors(data_dir)
    result = to_pandas(ensembles.ensemble_fit(spark, data_dir), "model", "round_no")
    for name, median in assert_weighted_by_median(result).items():
        reference_accuracy = plain.cross_validate(
            partial(plain.predict, name), features, labels
        )
        assert abs(median - reference_accuracy) <= 0.04 + 2 / math.sqrt(len(labels))


def test_ensemble_tuned_fit_refits_with_most_frequent_best_params(
    spark, data_dir, tmp_path
):
    result = to_pandas(
        ensembles.ensemble_tuned_fit(spark, data_dir, str(tmp_path)),
        "model",
        "round_no",
    )
    assert_weighted_by_median(result)
    saved_model = EnsembleModel.load(f"{tmp_path}/model")
    for name, rows in result.groupby("model"):
        (final_params,), win_counts = (
            set(rows.final_settings),
            rows.winning_settings.value_counts(),
        )
        assert (
            win_counts[final_params] == win_counts.max()
            and json.loads(final_params) == saved_model.members[name].settings
        )
        assert json.loads(final_params).keys() == PRESET_GRIDS.get(name, {}).keys()


def test_ensemble_predict(spark, data_dir):
    (ids, features, all_labels), (_, train, labels) = usable_vectors(
        data_dir
    ), load_labelled_vectors(data_dir)
    result = to_pandas(ensembles.ensemble_predict(spark, data_dir), "vec_id")
    assert list(result.vec_id) == list(ids[np.isnan(all_labels)])
    for name in MEMBERS:
        agreement = np.mean(
            result[name]
            == plain.predict(name, train, labels, features[np.isnan(all_labels)])
        )
        assert agreement >= (0.7 if name == "tree" else 1)
    (weights,), classes = result[
        [f"w_{name}" for name in MEMBERS]
    ].drop_duplicates().to_numpy(), np.unique(labels)
    assert weights.min() > 0 and math.isclose(weights.sum(), 1)
    vote_totals = np.column_stack(
        [(result[MEMBERS] == label).to_numpy() @ weights for label in classes]
    )
    assert list(result.prediction) == list(classes[vote_totals.argmax(axis=1)])


def test_ensemble_holdout_accuracy_is_no_worse_than_median_member(spark, data_dir):
    result = to_pandas(
        ensembles.ensemble_holdout_scores(spark, data_dir), "model"
    ).set_index("model")
    assert set(result.n_rows) == {-(-3 * len(load_labelled_vectors(data_dir)[0]) // 10)}
    tolerance = 1 / math.sqrt(result.n_rows["ensemble"])
    assert result.accuracy["ensemble"] >= max(
        result.accuracy[MEMBERS].median() - tolerance, 0.7
    )
