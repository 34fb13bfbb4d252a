import io
import math
import struct

import numpy as np
import pandas as pd

from tablewright.plans import storage, surfaces
from tests import brute_force as plain
from tests.support import assert_close, load_labelled_vectors, load, to_pandas


def load_office_returns(data_dir):
    dfs, unreadable_ids = [], set()
    for file in load(data_dir, "survey_files").sort_values("file_id").itertuples():
        try:
            df = (
                pd.read_stata(io.BytesIO(file.file_bytes))
                .rename(columns=str.lower)
                .astype({"lwage": float})
            )
        except (ValueError, struct.error):
            unreadable_ids.add(file.file_id)
            continue
        dfs += [df.assign(file_id=file.file_id, obs_no=np.arange(len(df)) + 1)] * bool(
            len(df)
        )
    return pd.concat(dfs, ignore_index=True), unreadable_ids


def prepare_wage_data(survey, keys):
    """Return the valid rows, their standardized IQ and KWW scores, their wage deciles and the holdout mask."""
    survey = survey.assign(
        decile=plain.assign_deciles(survey.lwage.to_numpy()), key=keys
    )
    survey = survey[np.isfinite(survey[["iq", "kww", "decile"]]).all(axis=1)]
    scaled = plain.standardize(survey[["iq", "kww"]].to_numpy(float))
    return survey, scaled, survey.decile.to_numpy(), plain.md5_holdout_mask(survey.key)


def load_respondents(data_dir):
    survey = load(data_dir, "wage_survey").sort_values("person_id")
    return prepare_wage_data(survey, survey.person_id)


def test_ingest_stata_files(spark, data_dir, tmp_path):
    expected, unreadable_ids = load_office_returns(data_dir)
    result = to_pandas(
        storage.ingest_stata_files(spark, data_dir, str(tmp_path)), "file_id", "obs_no"
    )
    pd.testing.assert_frame_equal(
        result, expected[list(result)], check_dtype=False, check_exact=True
    )
    assert {
        row.file_id
        for row in spark.read.parquet(f"{tmp_path}/unreadable_files").collect()
        if row.reason
    } == unreadable_ids


def test_wage_decision_surfaces(spark, data_dir, reports):
    survey = load_office_returns(data_dir)[0]
    _, scaled, deciles, is_test = prepare_wage_data(
        survey, survey.file_id.astype(str) + ":" + survey.obs_no.astype(str)
    )
    train = scaled[~is_test]
    labels = deciles[~is_test]
    mesh = plain.mesh(scaled)
    result = to_pandas(surfaces.wage_decision_surfaces(spark, data_dir), "ix", "iy")
    assert_close(result[["x1", "x2"]], mesh)
    for kind in ("lda", "qda", "gnb"):
        assert (result[kind] == plain.predict(kind, train, labels, mesh)).all()

    indices, distances = plain.neighbours(train, mesh[::97], 6)
    has_no_tie = distances[:, 5] - distances[:, 4] > 1e-9
    assert (
        has_no_tie.any()
        and (result.knn[::97] == plain.majority_vote(labels[indices[:, :5]])[0])[
            has_no_tie
        ].all()
    )
    assert result.tree.isin(labels).all() and "Held-out accuracy" in reports.text
    # Score each training row at its nearest mesh point; the accuracy should be close to the reference tree's.
    ix, iy = np.rint((train - mesh[0]) / 0.02).astype(int).T
    accuracy = np.mean(
        result.tree.to_numpy()[ix * (result.iy.max() + 1) + iy] == labels
    )
    assert abs(accuracy - np.mean(plain.tree(train, labels, train) == labels)) < 0.02


def test_wage_model_leaderboard(spark, data_dir):
    _, scaled, deciles, is_test = load_respondents(data_dir)
    result = to_pandas(
        surfaces.wage_model_leaderboard(spark, data_dir), "model"
    ).set_index("model")
    assert (
        len(result) == 6
        and (result.n_train == (~is_test).sum()).all()
        and (result.n_test == is_test.sum()).all()
    )
    for kind in ("lda", "qda", "gnb"):
        holdout_predictions, mesh_predictions = (
            plain.predict(kind, scaled[~is_test], deciles[~is_test], points)
            for points in (scaled[is_test], plain.mesh(scaled))
        )
        assert_close(
            result.accuracy[kind], np.mean(holdout_predictions == deciles[is_test])
        )
        assert result.surface_classes[kind] == ",".join(
            str(int(decile)) for decile in np.unique(mesh_predictions)
        )
    assert (
        result.accuracy >= result.accuracy["lda"] - 0.08 - 2 / math.sqrt(is_test.sum())
    ).all()


def test_score_observations(spark, data_dir):
    survey, scaled, deciles, is_test = load_respondents(data_dir)
    predictions, posteriors = plain.gaussian(
        "lda", scaled[~is_test], deciles[~is_test], scaled
    )
    result = to_pandas(surfaces.score_observations(spark, data_dir), "person_id")
    assert list(result.person_id) == list(survey.person_id)
    assert_close(
        result.iloc[:, 1:].T,
        [
            is_test,
            survey.iq,
            survey.kww,
            *scaled.T,
            deciles,
            predictions,
            posteriors.max(axis=1),
        ],
    )


def test_confident_decision_surface(spark, data_dir, reports):
    ids, features, labels = load_labelled_vectors(data_dir)
    features_2d = features[:, :2]
    binary_labels = (labels > labels.min()).astype(int)
    is_confident = (
        plain.gaussian("qda", features_2d, binary_labels, features_2d)[1].max(axis=1)
        > 0.7
    )
    scaled = plain.standardize(features_2d[is_confident])
    is_test = plain.md5_holdout_mask(ids[is_confident])
    mesh = plain.mesh(scaled)
    margins = np.diff(
        plain.gaussian_scores(
            "qda", scaled[~is_test], binary_labels[is_confident][~is_test], mesh
        )[1]
    )[:, 0]
    result = to_pandas(surfaces.confident_decision_surface(spark, data_dir), "ix", "iy")
    assert_close(result.iloc[:, 2:].T, [*mesh.T, margins, margins >= 0], 1e-9)
    assert f"{is_confident.sum()} of {len(is_confident)} rows" in reports.text


def test_ensemble_decision_surface_is_weighted_average_of_member_margins(
    spark, data_dir, reports
):
    _, scaled, deciles, is_test = load_respondents(data_dir)
    train = scaled[~is_test]
    labels = deciles[~is_test]
    mesh = plain.mesh(scaled)
    result = to_pandas(surfaces.ensemble_decision_surface(spark, data_dir), "ix", "iy")
    (weights,) = [
        record.args
        for record in reports.records
        if record.msg.startswith("Ensemble weights")
    ]

    # LDA margins omit the terms shared by all classes, so cancel them out of the reference scores.
    pooled_cov = np.cov(
        (train - pd.DataFrame(train).groupby(labels).transform("mean")).T, ddof=10
    )
    offsets = mesh - train.mean(axis=0)
    shared_terms = (
        (offsets * np.linalg.solve(pooled_cov, offsets.T).T).sum(axis=1)
        + np.linalg.slogdet(pooled_cov)[1]
    ) / 2
    lda_scores, qda_scores = (
        plain.gaussian_scores(kind, train, labels, mesh)[1] for kind in ("lda", "qda")
    )
    margins = np.average(
        [lda_scores + shared_terms[:, None], qda_scores],
        axis=0,
        weights=[weights["lda"], weights["qda"]],
    )
    assert_close(
        result[["x1", "x2", "prediction", "margin"]].T,
        [*mesh.T, margins.argmax(axis=1), margins.max(axis=1)],
    )

    member_votes = {
        kind: plain.predict(kind, train, labels, scaled[is_test]) for kind in weights
    }
    predictions = sum(
        weights[kind] * (votes[:, None] == np.arange(10))
        for kind, votes in member_votes.items()
    ).argmax(axis=1)
    precisions = pd.Series(predictions == deciles[is_test]).groupby(predictions).mean()
    assert (
        result.held_out_precision
        - precisions.reindex(deciles[is_test], fill_value=0).mean()
    ).abs().max() < 0.015
