import math

import numpy as np
import pandas as pd
import pytest

from tablewright.plans import classification, evaluation, inputs_sql, streams
from tablewright.plans.cleaning_sql import CLEAN_TABLE
from tablewright.stages import Fitted
from tests import brute_force as plain
from tests.support import (
    assert_close,
    load_labelled_vectors,
    load,
    run_sql,
    to_pandas,
    usable_vectors,
)


@pytest.mark.parametrize(
    ("kind", "job"),
    [
        ("lda", classification.lda_classify),
        ("qda", classification.qda_classify),
        ("gnb", classification.gaussian_nb_classify),
    ],
)
def test_gaussian_classifiers_and_saved_models_match_reference(
    spark, data_dir, tmp_path, kind, job
):
    (ids, features, _), (_, train, labels) = usable_vectors(
        data_dir
    ), load_labelled_vectors(data_dir)
    predictions, posteriors = plain.gaussian(kind, train, labels, features)
    result = to_pandas(job(spark, data_dir, str(tmp_path)), "vec_id")
    assert list(result.vec_id) == list(ids) and list(result.prediction) == list(
        predictions
    )
    assert_close(result.probability, posteriors.max(axis=1))
    vectors = spark.read.parquet(f"{data_dir}/feature_vectors.parquet")
    rescored = to_pandas(
        Fitted.load(f"{tmp_path}/model").transform(vectors).dropna(subset="prediction"),
        "vec_id",
    )
    assert_close(np.vstack(rescored.probability), posteriors)


def test_decision_tree_classify(spark, data_dir):
    (ids, features, _), (_, train, labels) = usable_vectors(
        data_dir
    ), load_labelled_vectors(data_dir)
    result = to_pandas(classification.decision_tree_classify(spark, data_dir), "vec_id")
    assert list(result.vec_id) == list(ids) and result.leaf.nunique() <= 64
    for _, rows in result.groupby("leaf"):
        class_freqs = rows.label.value_counts(normalize=True)
        leaf_features = features[rows.index]
        assert_close(rows.probability, class_freqs.max())
        assert (class_freqs[rows.prediction] == class_freqs.max()).all()
        assert (
            (features >= leaf_features.min(axis=0))
            & (features <= leaf_features.max(axis=0))
        ).all(axis=1).sum() == len(rows)
    reference_accuracy = np.mean(
        plain.tree(train, labels, train, min_split=10) == labels
    )
    assert (result.label == result.prediction).sum() / len(
        labels
    ) >= reference_accuracy - 0.03 - 1 / math.sqrt(len(labels))


@pytest.mark.parametrize("partitioned", [False, True])
def test_knn_classify(spark, data_dir, request, partitioned):
    if partitioned:
        request.getfixturevalue("no_broadcast")
    (ids, features, all_labels), (_, train, labels) = usable_vectors(
        data_dir
    ), load_labelled_vectors(data_dir)
    indices, distances = plain.neighbours(train, features[np.isnan(all_labels)], 5)
    expected = [
        *plain.majority_vote(labels[indices]),
        plain.majority_vote(labels[indices], distances)[0],
        distances[:, -1],
    ]
    result = to_pandas(classification.knn_classify(spark, data_dir), "vec_id")
    assert list(result.vec_id) == list(ids[np.isnan(all_labels)])
    assert_close(result.iloc[:, 1:].T, expected, 1e-12)


@pytest.mark.parametrize("partitioned", [False, True])
def test_knn_classify_approx(spark, data_dir, request, partitioned):
    if partitioned:
        request.getfixturevalue("no_broadcast")
    (ids, features, all_labels), (train_ids, train, labels) = usable_vectors(
        data_dir
    ), load_labelled_vectors(data_dir)
    kth_distances = plain.neighbours(
        train,
        features,
        5,
        np.where(np.isnan(all_labels), -1, np.searchsorted(train_ids, ids)),
    )[1][:, -1:]
    result = to_pandas(
        classification.knn_classify_approx(spark, data_dir),
        "vec_id",
        "distance",
        "neighbour_id",
    )
    indices = np.searchsorted(train_ids, result.neighbour_id).reshape(-1, 5)
    distances = result.distance.to_numpy()
    assert list(result.vec_id) == list(ids.repeat(5)) and list(result.place) == [
        1,
        2,
        3,
        4,
        5,
    ] * len(ids)
    assert (result.vec_id != result.neighbour_id).all()
    assert_close(
        distances.reshape(-1, 5),
        np.linalg.norm(train[indices] - features[:, None], axis=2),
        1e-12,
    )
    assert list(result.prediction) == list(
        plain.majority_vote(labels[indices])[0].repeat(5)
    )
    assert np.mean(distances.reshape(-1, 5) <= kth_distances + 1e-12) >= 0.93


def assert_equal_for_equal_vectors(data_dir, values):
    _, first_indices, inverse = np.unique(
        usable_vectors(data_dir)[1], axis=0, return_index=True, return_inverse=True
    )
    assert (
        len(first_indices) < len(inverse)
        and (np.asarray(values) == np.asarray(values)[first_indices[inverse]]).all()
    )


def to_signed_labels(labels):
    return np.where(
        np.isnan(labels), np.nan, np.where(labels == np.nanmin(labels), -1.0, 1.0)
    )


def test_svm_fit_predict_loss_is_within_one_percent_of_minimum(
    spark, data_dir, reports
):
    _, features, labels = usable_vectors(data_dir)
    signed_labels = to_signed_labels(labels)
    is_labelled = ~np.isnan(labels)
    result = to_pandas(classification.svm_fit_predict(spark, data_dir), "vec_id")
    (bias, *weights), residuals = plain.fit_least_squares(features, result.margin)
    assert_close(residuals, 0)
    assert_close(
        result[["side", "prediction"]].T,
        [signed_labels, np.where(result.margin >= 0, 1, -1)],
    )
    loss = plain.hinge_loss(
        features[is_labelled], signed_labels[is_labelled], np.array(weights), bias
    )
    assert loss <= 1.01 * plain.min_hinge_loss(
        features[is_labelled], signed_labels[is_labelled]
    )
    assert "Training accuracy" in reports.text


def test_kernel_svm_accuracy_is_comparable_to_knn(spark, data_dir):
    (ids, _, _), (_, train, labels) = usable_vectors(data_dir), load_labelled_vectors(
        data_dir
    )
    min_accuracy = (
        plain.leave_one_out_accuracy(train, to_signed_labels(labels))
        - 0.03
        - 1 / math.sqrt(len(labels))
    )
    result = to_pandas(classification.kernel_svm(spark, data_dir), "kernel", "vec_id")
    assert (
        list(result.vec_id) == list(ids) * 2
        and (result.prediction == np.where(result.margin >= 0, 1, -1)).all()
    )
    assert (
        (result.side == result.prediction).groupby(result.kernel).sum() / len(labels)
        >= min_accuracy
    ).all()
    assert_equal_for_equal_vectors(
        data_dir, result.pivot(index="vec_id", columns="kernel", values="margin")
    )


def test_svm_probability_is_accurate_and_calibrated(spark, data_dir):
    ids, train, labels = load_labelled_vectors(data_dir)
    result = to_pandas(
        classification.svm_probability(spark, data_dir), "vec_id", "class_label"
    )
    probabilities = result.pivot(
        index="vec_id", columns="class_label", values="probability"
    )
    assert (
        list(probabilities.index) == list(usable_vectors(data_dir)[0])
        and result.probability.between(0, 1).all()
    )
    assert_close(probabilities.sum(axis=1), 1)
    assert_equal_for_equal_vectors(data_dir, probabilities)
    accuracy = np.mean(probabilities.loc[ids].idxmax(axis=1) == labels)
    tolerance = 1 / math.sqrt(len(ids))
    assert accuracy >= plain.leave_one_out_accuracy(train, labels) - 0.04 - tolerance
    assert (
        abs(probabilities.loc[ids].max(axis=1).mean() - accuracy)
        <= 0.05 + 2 * tolerance
    )


def test_confident_rows(spark, data_dir):
    ids, features, labels = load_labelled_vectors(data_dir)
    confidence = plain.gaussian("lda", features, labels, features)[1].max(axis=1)
    result = to_pandas(evaluation.confident_rows(spark, data_dir), "vec_id")
    assert list(result.vec_id) == list(ids[confidence > 0.8])
    assert_close(
        result[["label", "top_probability"]].T,
        [labels[confidence > 0.8], confidence[confidence > 0.8]],
    )
    assert (result.n_before == len(ids)).all() and (result.n_after == len(result)).all()


def test_lift_curve_holdout(spark, data_dir):
    ids, features, labels = load_labelled_vectors(data_dir)
    is_test = plain.md5_holdout_mask(ids)
    result = to_pandas(evaluation.lift_curve_holdout(spark, data_dir), "model", "pct")
    percents = np.arange(1, 100, 2)
    is_hit = labels[is_test] == 5
    n_targeted = np.floor(percents / 100 * is_test.sum()).astype(int)
    for kind in ("lda", "qda"):
        scores = plain.gaussian(
            kind, features[~is_test], labels[~is_test], features[is_test]
        )[1][:, 1]
        hits = np.append(0, is_hit[np.argsort(-scores, kind="stable")].cumsum())[
            n_targeted
        ]
        lift = hits / np.where(n_targeted > 0, n_targeted * is_hit.mean(), np.nan)
        assert_close(
            result[result.model == kind].iloc[:, 1:].T,
            [percents, n_targeted, hits, lift],
        )


def test_stream_classify_vectors(spark, data_dir):
    (ids, features, _), (_, train, labels) = usable_vectors(
        data_dir
    ), load_labelled_vectors(data_dir)
    predictions, posteriors = plain.gaussian("lda", train, labels, features)
    is_confident = posteriors.max(axis=1) > 2 / posteriors.shape[1]
    result = to_pandas(
        streams.stream_classify_vectors(spark, data_dir), "vec_id"
    ).set_index("vec_id")
    assert len(result) == len(load(data_dir, "feature_vectors"))
    assert list(result.outcome[ids]) == list(
        np.where(is_confident, "classified", "unclassified")
    )
    assert_close(
        result.loc[ids].iloc[:, 1:].T,
        [np.where(is_confident, predictions, np.nan), posteriors.max(axis=1)],
    )
    invalid = result.drop(ids)
    assert (invalid.outcome == "invalid").all() and invalid.iloc[:, 1:].isna().all(
        axis=None
    )


def test_mllib_lift_curve(spark, data_dir):
    _, _, labels = load_labelled_vectors(data_dir)
    result = to_pandas(
        evaluation.mllib_lift_curve(spark, data_dir), "target_label", "pct"
    )
    endpoints, (classes, counts) = result[result.pct == 100], np.unique(
        labels, return_counts=True
    )
    assert (
        list(endpoints.target_label) == list(classes)
        and (abs(endpoints.hits - 0.3 * counts) < 2).all()
    )
    assert_close(endpoints.lift, 1)
    assert result[result.pct == 10].lift.median() > 2


def test_fit_threshold_confusion(spark, data_dir, tmp_path, reports):
    ids, features, labels = load_labelled_vectors(data_dir)
    is_test = plain.md5_holdout_mask(ids)
    expected = []
    predictions, posteriors = plain.gaussian(
        "qda", features[~is_test], labels[~is_test], features[is_test]
    )
    for threshold_no, threshold in enumerate(
        [0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 0.99], start=1
    ):
        is_confident = posteriors.max(axis=1) > threshold
        outcomes = np.where(
            is_confident, predictions.astype(int).astype(str), "unclassified"
        )
        accuracy = (
            np.mean((predictions == labels[is_test])[is_confident])
            if is_confident.any()
            else np.nan
        )
        expected += [
            (
                threshold_no,
                threshold,
                value,
                label,
                np.sum((outcomes == value) & (labels[is_test] == label)),
                is_confident.sum(),
                accuracy,
            )
            for value in np.unique(outcomes)
            for label in np.unique(labels)
        ]
    result = evaluation.fit_threshold_confusion(spark, data_dir, str(tmp_path))
    expected = pd.DataFrame(expected, columns=result.columns[:-1])
    expected["is_best"] = (
        expected.threshold_no == expected.threshold_no[expected.rate.idxmax()]
    )
    pd.testing.assert_frame_equal(
        to_pandas(result, "threshold_no", "predicted", "actual"),
        expected,
        check_dtype=False,
    )
    best_matrix = to_pandas(spark.read.parquet(f"{tmp_path}/best_matrix"), "predicted")
    assert list(best_matrix.filter(like="actual_").to_numpy().ravel()) == list(
        expected.n_rows[expected.is_best]
    )
    assert (
        "Chance is 0.2500" in reports.text
        and f"of {is_test.sum()} rows" in reports.text
    )


def test_clean_classify_target(spark, data_dir, tmp_path, reports):
    def load_features(sql):
        columns, rows = run_sql(data_dir, f"FROM ({sql}) ORDER BY row_id")
        df = pd.DataFrame(rows, columns=columns)
        features = df[["price", "qty", "rooms", "size_text"]].to_numpy(float)
        return df, features, np.isfinite(features).all(axis=1)

    def score_and_flag_top_decile(rows):
        probabilities = plain.gaussian("lda", train, labels, rows)[1][:, 1]
        return (
            probabilities,
            np.argsort(np.argsort(-probabilities.round(12), kind="stable"))
            < len(rows) // 10,
        )

    history, features, is_complete = load_features(CLEAN_TABLE)
    is_valid = is_complete & history.label.isin([0, 1])
    is_test = plain.md5_holdout_mask(history.row_id[is_valid])
    sold = history.label[is_valid].to_numpy()
    train = features[is_valid][~is_test]
    labels = sold[~is_test]
    lift = (
        sold[is_test][score_and_flag_top_decile(features[is_valid][is_test])[1]].mean()
        / sold[is_test].mean()
    )

    parse_exprs = f"{inputs_sql.number('rooms')} AS rooms, {inputs_sql.first_number('size_text')} AS size_text"
    new_listings, features, is_complete = load_features(
        f"SELECT row_id, price, qty, {parse_exprs} FROM new_listings"
    )
    result = to_pandas(
        evaluation.clean_classify_target(spark, data_dir, str(tmp_path)), "row_id"
    )
    assert list(result.row_id) == list(new_listings.row_id) and Fitted.is_saved(
        spark, f"{tmp_path}/model"
    )
    assert_close(
        result[is_complete][["probability", "targeted"]].T,
        score_and_flag_top_decile(features[is_complete]),
    )
    assert (
        result.probability[~is_complete].isna().all()
        and not result.targeted[~is_complete].any()
    )
    assert_close(result.held_out_lift, lift)
    assert (
        f"{(~is_complete).sum()} of {len(is_complete)} delivered rows" in reports.text
    )
