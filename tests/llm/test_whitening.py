import math

import numpy as np
import pytest

from tablewright.llm.whitening import (
    WhiteningModel,
    fit_whitening,
    solve_triangular,
    triangular_factor,
    whitened_embeddings,
)
from tests.support import assert_close, assert_rows_equal, load, to_pandas

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def make_matrix_with_stddevs(stddevs, n_rows, seed=0):
    """Return a centred matrix with exactly the given standard deviations along random orthogonal directions."""
    rng = np.random.default_rng(seed)
    noise = rng.normal(size=(n_rows, len(stddevs)))
    rotation = np.linalg.qr(rng.normal(size=(len(stddevs),) * 2)).Q
    return (
        np.linalg.qr(noise - noise.mean(axis=0)).Q
        * math.sqrt(n_rows)
        * stddevs
        @ rotation
    )


def whiten_with_numpy(matrix, n_components):
    scores, singular_values, components = np.linalg.svd(
        matrix - matrix.mean(axis=0), full_matrices=False
    )
    signs = np.sign([component[np.abs(component).argmax()] for component in components])
    return (scores * signs * math.sqrt(len(matrix)))[
        :, :n_components
    ], singular_values**2 / (singular_values**2).sum()


def test_solve_triangular_inverts_matrix_product():
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(9, 7))
    upper = np.triu(rng.normal(size=(7, 7))) + 3 * np.eye(7)
    assert_close(solve_triangular(matrix @ upper, upper), matrix, 1e-12)


@pytest.mark.parametrize("digits", [0, 4, 8, 11, 12, 13, 16, 30])
def test_triangular_factor_preserves_small_singular_values(digits):
    matrix = make_matrix_with_stddevs(np.logspace(0, -digits, 12), 2000)
    factor = triangular_factor(
        lambda solve: solve(matrix).T @ solve(matrix), *matrix.shape
    )
    actual = np.linalg.svdvals(factor)
    expected = np.linalg.svdvals(matrix)
    assert not np.tril(factor, -1).any()
    np.testing.assert_allclose(
        actual[expected > 1e-11 * expected[0]],
        expected[expected > 1e-11 * expected[0]],
        rtol=1e-5,
    )


def test_reloaded_model_matches_numpy_on_data_with_large_mean(cluttered, tmp_path):
    matrix = np.round(make_matrix_with_stddevs(np.linspace(40, 5, 10), 900))
    df = cluttered(VECTOR_SCHEMA, enumerate((matrix + 1e15).tolist()))
    fit_whitening(df, 4).save(f"{tmp_path}/whitening")
    model = WhiteningModel.load(f"{tmp_path}/whitening")
    expected, variance_ratios = whiten_with_numpy(matrix, 4)
    result = model.transform(df)
    assert result.columns == [*df.columns, "whitened"]
    assert_close(np.vstack(to_pandas(result, "vec_id").whitened), expected, 1e-11)
    assert_close(model.explained, variance_ratios[:4], 1e-13)


def test_ill_conditioned_data_is_whitened_in_every_direction(cluttered):
    stddevs = np.logspace(0, -10, 8)
    df = cluttered(
        VECTOR_SCHEMA, enumerate(make_matrix_with_stddevs(stddevs, 600).tolist())
    )
    model = fit_whitening(df)
    np.testing.assert_allclose(model.variances, stddevs**2, rtol=1e-4)
    assert (
        model.identity_error(df) < 1e-4 < model.identity_error(df.where(df.vec_id < 50))
    )


def test_drops_zero_variance_components(cluttered):
    base_features = np.random.default_rng(1).integers(-9, 9, (50, 2))
    matrix = np.column_stack(
        [base_features, base_features.sum(axis=1), np.full(50, 7)]
    ).astype(float)
    df = cluttered(VECTOR_SCHEMA, enumerate(matrix.tolist()))
    actual = np.vstack(
        to_pandas(fit_whitening(df, 16).transform(df), "vec_id").whitened
    )
    assert_close(actual, whiten_with_numpy(matrix, 2)[0], 1e-10)


def test_invalid_vectors_return_null_and_duplicates_count_in_fit(cluttered):
    valid_rows = [(1, [0.0, 5.0]), (1, [0.0, 5.0]), (None, [3.0, 5.0])]
    invalid_rows = [
        (2, None),
        (3, []),
        (4, [1.0] * 9000),
        (5, [None, 1.0]),
        (6, [math.nan, 1.0]),
        (7, [math.inf, 1.0]),
    ]
    df = cluttered(VECTOR_SCHEMA, valid_rows + invalid_rows).withColumnRenamed(
        "size", "whitened"
    )
    result = fit_whitening(df).transform(df)
    low, high = -math.sqrt(0.5), math.sqrt(2)
    expected = [
        (1, low),
        (1, low),
        (None, high),
        *[(vec_id, None) for vec_id, _ in invalid_rows],
    ]
    assert_rows_equal(result.select("vec_id", result.whitened[0]), expected)


@pytest.mark.parametrize(
    ("rows", "expected"), [([], []), ([(1, [2.0, 3.0])] * 2, [([],)] * 2)]
)
def test_fewer_than_two_distinct_vectors_yield_no_components(cluttered, rows, expected):
    df = cluttered(VECTOR_SCHEMA, rows)
    model = fit_whitening(df)
    assert_rows_equal(model.transform(df).select("whitened"), expected)
    assert model.explained.size == 0 and model.identity_error(df) == 0


def test_whitened_embeddings_job_matches_numpy(spark, corpus_dir):
    matrix = np.vstack(
        load(corpus_dir, "embeddings").sort_values("vec_id").embedding
    ).astype(float)
    actual = np.vstack(
        to_pandas(whitened_embeddings(spark, corpus_dir), "vec_id").whitened
    )
    assert_close(actual, whiten_with_numpy(matrix, 16)[0])


def test_incremental_fit_matches_full_fit_when_batch_means_differ(cluttered, tmp_path):
    matrix = np.round(make_matrix_with_stddevs(np.linspace(40, 5, 10), 600))
    matrix[400:] += np.arange(10) * 9
    df = cluttered(VECTOR_SCHEMA, enumerate((matrix + 1e15).tolist()))
    fit_whitening(df.where("vec_id < 3"), 4).save(f"{tmp_path}/whitening")
    model = WhiteningModel.load(f"{tmp_path}/whitening")
    for batch_filter in ("vec_id BETWEEN 3 AND 399", "vec_id = 400", "vec_id > 400"):
        model = model.extended(df.where(batch_filter))
    expected, variance_ratios = whiten_with_numpy(matrix, 4)
    assert_close(
        np.vstack(to_pandas(model.transform(df), "vec_id").whitened), expected, 1e-10
    )
    assert_close(model.explained, variance_ratios[:4], 1e-11)


def test_incremental_fit_keeps_low_variance_components_and_skips_invalid_rows(
    cluttered,
):
    stddevs = np.logspace(0, -10, 6)
    df = cluttered(
        VECTOR_SCHEMA, enumerate(make_matrix_with_stddevs(stddevs, 400).tolist())
    )
    model = (
        fit_whitening(df.limit(0))
        .extended(df.where("vec_id < 150"))
        .extended(df.where("vec_id >= 150"))
    )
    np.testing.assert_allclose(model.variances, stddevs**2, rtol=1e-4)
    assert (
        model.extended(
            cluttered(VECTOR_SCHEMA, [(1, None), (2, [1.0]), (3, [math.nan] * 6)])
        )
        is model
    )
