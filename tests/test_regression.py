import math
from functools import partial

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from tablewright import arrays
from tablewright.models.collinearity import (
    CollinearityPruner,
    variance_inflation_factors,
)
from tablewright.models.descent import GradientDescent
from tablewright.models.mllib import MLlibRegressor
from tablewright.models.regression import (
    LeastSquares,
    PolynomialModel,
    PolynomialRegression,
    compare_interactions,
    regression_scores,
    with_residuals,
)
from tablewright.operators.moments import grouped_moments
from tests.odd_tables import INF, NAN
from tests.support import assert_close, assert_rows_equal, to_pandas


@pytest.fixture
def pairs(table):
    return table(
        "x double, y double",
        (1, 2),
        (2, 4),
        (3, 5),
        (4, 4),
        (5, 5),
        (6, NAN),
        (INF, 1),
        (None, 1),
    )


def test_least_squares_coefficients_and_scores(pairs):
    model = LeastSquares(["x"], "y").fit(pairs)
    assert model.terms == pytest.approx({"intercept": 2.2, "x": 0.6})
    assert_rows_equal(
        regression_scores(model, pairs, ["x"], "y"), [(5, 0.48, 0.6, 7 / 15)]
    )


@pytest.mark.parametrize("slope, intercept", [(0.1, 0.3), (0.0, 0.7)])
def test_rank_deficient_fit_has_no_coefficients(pairs, slope, intercept):
    df = pairs.withColumn("z", slope * F.col("x") + intercept)
    model = LeastSquares(["x", "z"], "y").fit(df)
    assert (
        model.coefficients is None
        and with_residuals(model, df, "y").dropna(subset="residual").isEmpty()
    )
    assert_rows_equal(
        regression_scores(model, df, ["x", "z"], "y"), [(5, None, None, None)]
    )


def test_fit_on_empty_input_has_no_coefficients(pairs):
    assert LeastSquares(["x"], "y").fit(pairs.limit(0)).terms == {
        "intercept": None,
        "x": None,
    }


@pytest.mark.parametrize(("width", "fan_in"), [(3, 32), (8, 32), (8, 2)])
def test_moments_are_numerically_stable_with_large_mean(
    table, monkeypatch, width, fan_in
):
    monkeypatch.setattr(arrays, "MERGE_FAN_IN", fan_in)
    values = np.random.default_rng(0).normal(1e7, 1, (200, width))
    columns = [f"c{i}" for i in range(width)]
    df = table(
        f"g string, {' double, '.join(columns)} double",
        *[("a" if i % 2 else None, *v) for i, v in enumerate(values)],
    )
    moments = grouped_moments(df, columns, ["g"])
    for group, group_values in {None: values[::2], "a": values[1::2]}.items():
        assert moments[(group,)].count == 100
        assert_close(moments[(group,)].scatter / 99, np.cov(group_values.T), 1e-7)


def test_polynomial_regression_recovers_cubic_in_years_after_save_and_load(
    spark, tmp_path
):
    df = (
        spark.range(1990, 2021)
        .select("id", (F.col("id") - 2000) ** 3)
        .toDF("year", "y")
    )
    PolynomialRegression(["year"], "y", 3).fit(df).save(str(tmp_path))
    model = PolynomialModel.load(str(tmp_path))
    assert_close(list(model.raw_coefficients().values()), [-8e9, 12e6, -6e3, 1])
    assert_close(
        to_pandas(model.curve(spark, 4), "point_no").fitted, [-1000, 0, 1000, 8000]
    )
    for undersized_df in (df.limit(3), df.limit(0)):
        assert (
            PolynomialRegression(["year"], "y", 3)
            .fit(undersized_df)
            .curve(spark)
            .isEmpty()
        )


def test_mllib_regressor_is_interchangeable_with_least_squares(spark):
    a, b = F.col("id") % 7, F.col("id") % 4
    df = spark.range(60).select(a, b, F.sin("id") + a * b).toDF("a", "b", "y")
    regressor = partial(MLlibRegressor, LinearRegression())
    sort_keys = ("interaction", "with_term")
    least_squares_pdf, mllib_pdf = (
        to_pandas(compare_interactions(df, "a", "b", "y", ["*", "/"], r), *sort_keys)
        for r in (LeastSquares, regressor)
    )
    assert_close(least_squares_pdf.iloc[:, 2:], mllib_pdf.iloc[:, 2:])
    curves = [
        PolynomialRegression(["a"], "y", 2, r).fit(df).curve(spark, 5)
        for r in (LeastSquares, regressor)
    ]
    assert_close(*[to_pandas(curve, "point_no") for curve in curves])


def test_pruner_drops_first_high_vif_column_and_respects_centring(pairs):
    assert_rows_equal(
        variance_inflation_factors(pairs, ["x", "y"]),
        [(name, 215 / 17, 2.5) for name in "xy"],
    )
    model = CollinearityPruner(["x", "y"]).fit(pairs)
    assert (list(model.dropped), model.kept, model.transform(pairs).columns) == (
        ["x"],
        {"y": 1.0},
        ["y"],
    )
    assert not CollinearityPruner(["x", "y"], centered=True).fit(pairs).dropped


def test_vif_is_infinite_only_for_perfectly_collinear_columns(pairs):
    vif_pdf = to_pandas(
        variance_inflation_factors(
            pairs.withColumn("z", F.col("x") / 3), ["x", "y", "z"]
        ),
        "column_name",
    )
    assert_close(vif_pdf.vif_centered, [math.inf, 2.5, math.inf])


@pytest.mark.parametrize("standardize", [True, False])
def test_gradient_descent_converges_to_least_squares_solution(pairs, standardize):
    model = GradientDescent(["x"], "y", 0.1, 1e-14, 10_000, standardize).fit(pairs)
    assert model.outcome == "converged" and model.terms == pytest.approx(
        {"intercept": 2.2, "x": 0.6}, abs=1e-4
    )


def test_gradient_descent_reports_stop_reason(pairs):
    diverging, slow = (
        GradientDescent(["x"], "y", rate, 0, max_steps=3).fit(pairs)
        for rate in (3, 0.01)
    )
    assert (diverging.outcome, len(diverging.steps), slow.outcome, len(slow.steps)) == (
        "diverged",
        2,
        "step limit",
        4,
    )
