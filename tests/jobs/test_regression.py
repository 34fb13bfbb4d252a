import numpy as np
import pandas as pd

from tablewright.models.regression import LinearModel
from tablewright.plans import regression
from tablewright.plans.cleaning_sql import CLEAN_TABLE
from tests import brute_force as plain
from tests.support import assert_close, load_finite_answers, run_sql, to_pandas


def test_linear_fit_and_saved_model_match_reference(spark, data_dir, tmp_path):
    feature_cols = ["iq", "kww", "schooling", "experience", "tenure"]
    survey = load_finite_answers(data_dir, "lwage", *feature_cols)
    result = to_pandas(
        regression.linear_fit(spark, data_dir, str(tmp_path)), "term"
    ).set_index("term")
    expected = plain.fit_least_squares(survey[feature_cols], survey.lwage)[0]
    assert_close(result.coefficient[["intercept", *feature_cols]], expected)
    assert set(result.n_rows) == {len(survey)}
    assert_close(list(LinearModel.load(f"{tmp_path}/model").terms.values()), expected)


def test_regression_metrics(spark, data_dir):
    feature_cols = ["iq", "kww", "schooling", "experience"]
    survey = load_finite_answers(data_dir, "wave", "lwage", *feature_cols)
    test = survey[survey.wave >= 2018]
    train = survey[survey.wave < 2018]
    intercept, *slopes = plain.fit_least_squares(train[feature_cols], train.lwage)[0]
    expected = []
    for subset in (test, train):
        residuals = subset.lwage - intercept - subset[feature_cols] @ slopes
        n = len(subset)
        r2 = plain.r_squared(subset.lwage, residuals)
        expected.append(
            [n, np.mean(residuals**2), r2, 1 - (1 - r2) * (n - 1) / (n - 5)]
        )
    assert_close(
        to_pandas(regression.regression_metrics(spark, data_dir), "subset").iloc[:, 1:],
        expected,
    )


def test_compare_interaction(spark, data_dir):
    survey = load_finite_answers(data_dir, "schooling", "children", "lwage")
    a, b = survey.schooling, survey.children
    terms = {"*": a * b, "+": a + b, "/": a / b, "**": a**b, "reciprocal": 1 / (a * b)}
    result = to_pandas(
        regression.compare_interaction(spark, data_dir), "interaction", "with_term"
    )
    assert len(result) == 10
    for interaction, with_term, *scores in result.itertuples(index=False):
        is_finite = np.isfinite(terms[interaction])
        design = np.column_stack([a, b, terms[interaction]])[is_finite, : 2 + with_term]
        residuals, (n, p) = (
            plain.fit_least_squares(design, survey.lwage[is_finite])[1],
            design.shape,
        )
        r2 = plain.r_squared(survey.lwage[is_finite], residuals)
        assert_close(
            scores, [n, np.mean(residuals**2), r2, 1 - (1 - r2) * (n - 1) / (n - p - 1)]
        )


def test_polynomial_fit(spark, data_dir):
    survey = load_finite_answers(data_dir, "lwage", "experience", "tenure", "schooling")
    terms = [
        ("experience", 1),
        ("experience", 2),
        ("experience", 3),
        ("tenure", 1),
        ("tenure", 2),
        ("schooling", 1),
    ]
    design = np.column_stack([survey[name] ** degree for name, degree in terms])
    expected, residuals = plain.fit_least_squares(design, survey.lwage)
    result = to_pandas(
        regression.polynomial_fit(spark, data_dir), "column_name", "degree"
    )
    coefficients = result.set_index(["column_name", "degree"]).coefficient[
        [("intercept", 0), *terms]
    ]
    np.testing.assert_allclose(coefficients, expected, rtol=1e-7)
    assert_close(
        result[["r2", "n_rows"]],
        [[plain.r_squared(survey.lwage, residuals), len(survey)]] * 7,
    )


def test_polynomial_curve(spark, data_dir, reports):
    survey = load_finite_answers(data_dir, "lwage", "experience")
    x = np.linspace(survey.experience.min(), survey.experience.max(), 500)
    fitted = np.polyval(np.polyfit(survey.experience, survey.lwage, 3), x)
    assert_close(
        to_pandas(regression.polynomial_curve(spark, data_dir), "point_no").T,
        [range(500), x, fitted],
    )
    assert "R-squared" in reports.text


def test_vif_scores(spark, data_dir):
    design = load_finite_answers(data_dir, *regression.DESIGN_COLUMNS)[
        regression.DESIGN_COLUMNS
    ]
    result = to_pandas(regression.vif_scores(spark, data_dir), "column_name")
    expected = [
        [
            plain.variance_inflation_factor(design, name, centered)
            for centered in (False, True)
        ]
        for name in sorted(design)
    ]
    assert_close(result[["vif", "vif_centered"]], expected)


def test_vif_prune(spark, data_dir, tmp_path):
    pruned_df, dropped_vifs = plain.prune_by_vif(
        load_finite_answers(data_dir, *regression.DESIGN_COLUMNS)[
            regression.DESIGN_COLUMNS
        ],
        5,
    )
    result = to_pandas(
        regression.vif_prune(spark, data_dir, str(tmp_path)), "column_name"
    ).set_index("column_name")
    assert list(result.dropped_at.dropna().sort_values().items()) == [
        (name, i) for i, name in enumerate(dropped_vifs, start=1)
    ]
    assert_close(
        result.vif[[*dropped_vifs, *pruned_df]],
        [
            *dropped_vifs.values(),
            *(plain.variance_inflation_factor(pruned_df, name) for name in pruned_df),
        ],
    )
    assert spark.read.parquet(f"{tmp_path}/design").columns == ["person_id", *pruned_df]


def test_gradient_descent_steps_match_full_batch_reference(spark, data_dir):
    feature_cols = ["iq", "kww", "experience", "tenure"]
    survey = load_finite_answers(data_dir, "lwage", *feature_cols)
    design = np.column_stack(
        [
            np.ones(len(survey)),
            (survey[feature_cols] - survey[feature_cols].mean())
            / survey[feature_cols].std(),
        ]
    )
    wage = np.exp(survey.lwage.to_numpy())
    weights = np.zeros(5)
    trace = [[0, np.mean(wage**2), *weights]]
    while len(trace) < 2 or (trace[-2][1] - trace[-1][1] >= 10 and len(trace) <= 1000):
        weights = weights - design.T @ (design @ weights - wage) / len(wage)
        trace.append([len(trace), np.mean((design @ weights - wage) ** 2), *weights])
    assert_close(to_pandas(regression.gradient_descent(spark, data_dir), "step"), trace)


def test_clean_prune_regress(spark, data_dir, tmp_path):
    feature_cols = ["rooms", "size_text", "listed", "qty", "visits"]
    columns, rows = run_sql(data_dir, CLEAN_TABLE)
    cleaned_df = pd.DataFrame(rows, columns=columns)[[*feature_cols, "price"]].astype(
        float
    )
    cleaned_df = cleaned_df[np.isfinite(cleaned_df).all(axis=1)]
    pruned_df, dropped_vifs = plain.prune_by_vif(cleaned_df[feature_cols], 3)
    expected, residuals = plain.fit_least_squares(pruned_df, cleaned_df.price)
    result = to_pandas(
        regression.clean_prune_regress(spark, data_dir, str(tmp_path)), "term"
    ).set_index("term")
    stored_df = to_pandas(spark.read.parquet(f"{tmp_path}/design"), "row_id").drop(
        columns="row_id"
    )
    assert_close(
        sorted(stored_df.to_numpy().tolist()),
        sorted(cleaned_df[[*pruned_df, "price"]].to_numpy().tolist()),
    )
    assert (
        set(result.index[~result.kept])
        == set(dropped_vifs)
        == set(result.index[result.coefficient.isna()])
    )
    assert_close(result.coefficient[["intercept", *pruned_df]], expected)
    assert_close(
        result[["r2", "n_rows"]],
        [[plain.r_squared(cleaned_df.price, residuals), len(cleaned_df)]] * 6,
    )


def test_custom_regressor_diagnostics(spark, data_dir, tmp_path, reports):
    survey = load_finite_answers(data_dir, "lwage", "schooling", "savings")
    a = survey.schooling.to_numpy()
    b = np.arcsinh(survey.savings.to_numpy())
    y = survey.lwage.to_numpy()
    result = to_pandas(
        regression.custom_regressor_diagnostics(spark, data_dir, str(tmp_path)),
        "design",
        "person_id",
    )
    for design, terms in {
        "plain": [a, b],
        "interaction": [a, b, a * b],
        "polynomial": [b, b**2],
    }.items():
        # Solve ridge regression as least squares by augmenting the design matrix with one penalty row per term.
        matrix = np.column_stack([np.ones(len(y)), *terms])
        penalty = np.diag(np.sqrt(0.1 * len(y) * matrix.var(axis=0)))
        coefficients = np.linalg.lstsq(
            np.vstack([matrix, penalty]), np.append(y, np.zeros(len(penalty)))
        )[0]
        fitted = matrix @ coefficients
        diagnostics = result[result.design == design]
        r2 = plain.r_squared(y, y - fitted)
        adjusted_r2 = 1 - (1 - r2) * (len(y) - 1) / (len(y) - len(terms) - 1)
        assert (
            list(diagnostics.person_id) == list(survey.person_id)
            and f"The {design} design" in reports.text
        )
        assert_close(diagnostics[["fitted", "residual"]].T, [fitted, y - fitted])
        assert_close(
            diagnostics.experience,
            survey.experience.where(np.isfinite(survey.experience)),
        )
        assert_close(
            diagnostics[["mse", "r2", "adjusted_r2"]].drop_duplicates(),
            [[np.mean((y - fitted) ** 2), r2, adjusted_r2]],
        )
    grid = np.linspace(b.min(), b.max(), 500)
    curve = to_pandas(spark.read.parquet(f"{tmp_path}/curve"), "point_no")
    assert_close(curve[["x", "fitted"]].T, [grid, np.polyval(coefficients[::-1], grid)])
