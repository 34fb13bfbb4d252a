import math
from itertools import combinations

import numpy as np

from tablewright.plans import sampling
from tests import brute_force as plain
from tests.support import assert_close, load_finite_answers, load, to_pandas


def assert_uniform_split(is_test):
    for chunk in np.array_split(np.asarray(is_test), 10):
        assert abs(chunk.sum() - 0.3 * len(chunk)) <= 3 * math.sqrt(len(chunk)) + 1


def test_train_test_split(spark, data_dir, tmp_path):
    survey = load(data_dir, "wage_survey")
    result = to_pandas(
        sampling.train_test_split(spark, data_dir, str(tmp_path)), "person_id"
    )
    assert list(result.person_id) == sorted(survey.person_id)
    assert result.is_test.sum() == -(-3 * len(survey) // 10)
    assert_uniform_split(result.is_test)
    for split, mask in {"train": ~result.is_test, "test": result.is_test}.items():
        stored_df = to_pandas(spark.read.parquet(f"{tmp_path}/{split}"), "person_id")
        assert list(stored_df) == list(survey) and list(stored_df.person_id) == list(
            result.person_id[mask]
        )


def test_stratified_split(spark, data_dir):
    class_counts = load(data_dir, "feature_vectors").label.value_counts().sort_index()
    n_test = -(-3 * class_counts.sum() // 10)
    quotas, remainders = divmod(n_test * class_counts, class_counts.sum())
    quotas[remainders.nlargest(n_test - quotas.sum(), keep="first").index] += 1
    result = to_pandas(sampling.stratified_split(spark, data_dir), "vec_id")
    assert len(result) == class_counts.sum()
    assert list(result.groupby("label").is_test.sum()) == list(quotas)
    assert list(result.class_quota) == list(quotas[result.label])
    assert_uniform_split(result.is_test)


def test_bootstrap_samples(spark, data_dir):
    ids = load(data_dir, "wage_survey").person_id
    result = to_pandas(
        sampling.bootstrap_samples(spark, data_dir), "replicate", "person_id"
    )
    copies = (
        result.pivot(index="person_id", columns="replicate", values="copies")
        .reindex(ids)
        .fillna(0)
    )
    tolerance = 3 / math.sqrt(len(ids)) + 0.001
    assert result.copies.min() >= 1 and copies.sum().to_dict() == dict.fromkeys(
        range(1, 6), len(ids)
    )
    assert (abs((copies > 0).mean() - 0.632) < tolerance).all() and (
        abs((copies == 1).mean() - 0.368) < tolerance
    ).all()
    assert all(
        abs((copies[a] * copies[b] > 0).mean() - 0.4) < tolerance
        for a, b in combinations(copies, 2)
    )


def test_bootstrap_replicates_std_approximates_robust_standard_errors(spark, data_dir):
    survey = load_finite_answers(data_dir, "schooling", "lwage")
    coefficients, residuals = plain.fit_least_squares(
        survey[["schooling"]], survey.lwage
    )
    influence = (
        np.linalg.pinv(np.column_stack([np.ones(len(survey)), survey.schooling]))
        * residuals
    )
    standard_errors = np.linalg.norm(influence, axis=1)
    result = to_pandas(sampling.bootstrap_replicates(spark, data_dir), "replicate")
    assert list(result.replicate) == list(range(1, 201))
    assert (abs(result.n_drawn - len(survey)) <= 5 * math.sqrt(len(survey))).all()
    assert (
        abs(result[["intercept", "slope"]].mean() - coefficients)
        < 0.5 * standard_errors
    ).all()
    assert (abs(result[["intercept", "slope"]].std() / standard_errors - 1) < 0.3).all()


def test_bootstrap_custom_statistic(spark, data_dir):
    survey = load_finite_answers(data_dir, "iq", "lwage")
    r = survey.iq.corr(survey.lwage)
    scale = 1 / math.sqrt(len(survey))
    result = to_pandas(
        sampling.bootstrap_custom_statistic(spark, data_dir), "replicate", "statistic"
    )
    estimates = result.pivot(index="replicate", columns="statistic", values="estimate")
    assert list(estimates.index) == list(range(51))
    assert_close(estimates.loc[0], [r, survey.lwage.median()])
    assert (abs(estimates["correlation"] - r) < 6 * scale).all()
    assert 0.5 < estimates["correlation"][1:].std() / ((1 - r**2) * scale) < 2
    assert (
        estimates["median"]
        .between(*survey.lwage.quantile([0.5 - 3 * scale, 0.5 + 3 * scale]))
        .all()
    )
