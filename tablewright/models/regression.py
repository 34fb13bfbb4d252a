"""Ordinary least squares from a single aggregation, plus regression diagnostics.

Fits use only rows where the response and all predictors are finite. Only their moments (a matrix
with one row per input column) are collected to the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from numpy.polynomial import Polynomial
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.names import column, columns
from tablewright.functions.numeric import (
    INTERACTIONS,
    all_finite,
    finite,
    interaction,
    weighted_sum,
)
from tablewright.operators.bootstrap import bootstrap_moments
from tablewright.operators.features import Degrees, from_numpy, power_terms
from tablewright.operators.moments import Moments, grouped_moments, table_moments
from tablewright.runtime import (
    run_concurrently,
    materialize_bounded,
    create_local_dataframe,
)
from tablewright.sources.workspace import checkpoint
from tablewright.stages import Fitted, Learner

log = logging.getLogger(__name__)

FITTED_COL = "fitted"
# A column is treated as collinear when other columns leave less than this fraction of its variance unexplained.
COLLINEARITY_TOLERANCE = 1e-12

# Estimator factory taking the predictor and response names. The fitted model must add a ``fitted`` column.
Regressor = Callable[[Sequence[str], str], Learner]


class LeastSquaresSolution(NamedTuple):
    """A least-squares solution. If it is not ``unique``, collinear columns have coefficient 0."""

    coefficients: np.ndarray
    residual_sum: float
    unique: bool


def solve_normal_equations(gram_matrix: np.ndarray) -> LeastSquaresSolution:
    """Regress the last column on the others, given the Gram matrix of all columns.

    Uses Gauss-Jordan elimination in column order, skipping columns that are collinear with earlier ones.
    """
    reduced, pivots = gram_matrix.astype(float), []
    for pivot in range(len(gram_matrix) - 1):
        if reduced[pivot, pivot] > COLLINEARITY_TOLERANCE * gram_matrix[pivot, pivot]:
            pivot_row = reduced[pivot] / reduced[pivot, pivot]
            reduced -= np.outer(reduced[:, pivot], pivot_row)
            reduced[pivot] = pivot_row
            pivots.append(pivot)
    coefficients = np.zeros(len(gram_matrix) - 1)
    coefficients[pivots] = reduced[pivots, -1]
    return LeastSquaresSolution(
        coefficients, max(float(reduced[-1, -1]), 0.0), len(pivots) == len(coefficients)
    )


def filter_finite_rows(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Return the rows where all the given columns are finite."""
    return df.filter(all_finite(col_names))


@dataclass(eq=False)
class LinearModel(Fitted):
    """Linear model that adds ``fitted``. If the fit is not unique, coefficients are None and ``fitted`` is null."""

    predictors: list[str]
    coefficients: list[float] | None
    intercept: float | None
    n_rows: int
    r2: float | None

    @property
    def terms(self) -> dict[str, float | None]:
        """Coefficients keyed by predictor name, plus 'intercept'."""
        return {"intercept": self.intercept} | dict(
            zip(self.predictors, self.coefficients or [None] * len(self.predictors))
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        if self.coefficients is None:
            return df.withColumn(FITTED_COL, F.lit(None).cast("double"))
        prediction = weighted_sum(
            self.coefficients, columns(self.predictors), self.intercept
        )
        return df.withColumn(FITTED_COL, finite(prediction))


@dataclass(eq=False)
class LeastSquares(Learner):
    """Ordinary least squares with an intercept."""

    predictors: Sequence[str]
    response: str

    def _fit(self, df: DataFrame) -> LinearModel:
        moments = table_moments(df, [*self.predictors, self.response])
        slopes, residual_sum, unique = solve_normal_equations(moments.scatter)
        if not (unique and moments.count):
            return LinearModel(list(self.predictors), None, None, moments.count, None)
        intercept = float(moments.mean[-1] - slopes @ moments.mean[:-1])
        total_sum = float(moments.scatter[-1, -1])
        r2 = 1 - residual_sum / total_sum if total_sum > 0 else None
        return LinearModel(
            list(self.predictors), slopes.tolist(), intercept, moments.count, r2
        )


def bootstrap_linear_fits(
    df: DataFrame, id_col: str, x: str, y: str, replicates: int, seed: int = 0
) -> DataFrame:
    """Fit ``y ~ x`` on each bootstrap resample of the (x, y) pairs.

    Returns one row per ``replicate`` (numbered from 1) with ``n_drawn``, ``slope`` and ``intercept``.
    The slope and intercept are null if the fit is not unique.
    """
    fits = []
    for replicate, (count, mean, scatter) in enumerate(
        bootstrap_moments(df, id_col, [x, y], replicates, seed), start=1
    ):
        (slope,), _, unique = solve_normal_equations(scatter)
        fits.append(
            (
                replicate,
                count,
                *((slope, mean[1] - slope * mean[0]) if unique else (None, None)),
            )
        )
    return create_local_dataframe(
        df.sparkSession,
        fits,
        "replicate int, n_drawn long, slope double, intercept double",
    )


def with_residuals(model: Fitted, df: DataFrame, response: str) -> DataFrame:
    """Add ``fitted`` and ``residual`` columns to ``df``, which may be training or held-out data."""
    return model.transform(df).withColumn(
        "residual", finite(response) - F.col(FITTED_COL)
    )


def _scores(n_predictors: Column) -> list[Column]:
    """Build ``mse``, ``r2`` and ``adjusted_r2`` from the ``n_rows``, ``residual_sum`` and ``total_sum`` columns."""
    n_rows = F.col("n_rows")
    unexplained = F.try_divide("residual_sum", "total_sum")
    residual_dof = n_rows - n_predictors - 1
    return [
        F.try_divide("residual_sum", n_rows).alias("mse"),
        (1 - unexplained).alias("r2"),
        F.when(residual_dof > 0, 1 - unexplained * (n_rows - 1) / residual_dof).alias(
            "adjusted_r2"
        ),
    ]


def _sums_of_squares(
    fitted_df: DataFrame, response: str, by: Sequence[str] = ()
) -> DataFrame:
    y = column(response)
    return fitted_df.groupBy(columns(by)).agg(
        F.count("*").alias("n_rows"),
        F.sum((y - F.col(FITTED_COL)) ** 2).alias("residual_sum"),
        (F.var_pop(y) * F.count("*")).alias("total_sum"),
    )


def regression_scores(
    model: Fitted,
    df: DataFrame,
    predictors: Sequence[str],
    response: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n_rows``, ``mse``, ``r2`` and ``adjusted_r2`` for each group.

    Only rows with finite predictors and response are scored. R-squared is relative to the group mean.
    """
    sums_df = _sums_of_squares(
        model.transform(filter_finite_rows(df, [*predictors, response])), response, by
    )
    return sums_df.select(*columns(by), "n_rows", *_scores(F.lit(len(predictors))))


def compare_interactions(
    df: DataFrame,
    a: str,
    b: str,
    response: str,
    kinds: Sequence[str] = tuple(INTERACTIONS),
    regressor: Regressor = LeastSquares,
) -> DataFrame:
    """Compute in-sample metrics for ``response ~ a + b`` with and without each kind of interaction term.

    For each kind, both fits use only the rows where its term is finite. With least squares, all fits
    share a single scan.
    """
    base_df = df.select(columns([a, b, response])).toDF("a", "b", "y")
    specs = [(kind, with_term) for kind in kinds for with_term in (False, True)]
    if regressor is LeastSquares:
        terms = F.posexplode(
            F.array(*[interaction("a", "b", kind) for kind in kinds])
        ).alias("number", "term")
        moments_by_kind = grouped_moments(
            base_df.select("*", terms), ["a", "b", "term", "y"], ["number"]
        )

        def compute_sums_of_squares(kind: str, with_term: bool) -> tuple:
            moments = moments_by_kind.get((kinds.index(kind),), Moments.empty(4))
            scatter = (moments if with_term else moments.subset([0, 1, 3])).scatter
            return (
                moments.count,
                solve_normal_equations(scatter).residual_sum,
                scatter[-1, -1],
            )

        sums = [compute_sums_of_squares(*spec) for spec in specs]
    else:

        def compute_sums_of_squares(kind: str, with_term: bool) -> tuple:
            train_df = filter_finite_rows(
                base_df.withColumn("term", interaction("a", "b", kind)), ["term", "y"]
            )
            model = regressor(["a", "b", "term"][: 2 + with_term], "y").fit(train_df)
            return tuple(_sums_of_squares(model.transform(train_df), "y").first())

        sums = run_concurrently(
            df.sparkSession,
            *[partial(compute_sums_of_squares, *spec) for spec in specs],
        )

    schema = "interaction string, with_term boolean, n_rows long, residual_sum double, total_sum double"
    sums_df = create_local_dataframe(
        df.sparkSession, [(*spec, *stats) for spec, stats in zip(specs, sums)], schema
    )
    return sums_df.select(
        "interaction",
        "with_term",
        "n_rows",
        *_scores(2 + F.col("with_term").cast("int")),
    )


@dataclass(eq=False)
class PolynomialModel(Fitted):
    """Polynomial model whose predictors are first min-max scaled from their ``ranges`` to [-1, 1]."""

    terms: list[tuple[str, int]]
    ranges: dict[str, tuple[float, float]]
    model: Fitted | None = None

    def _window(self, name: str) -> tuple[float, float]:
        low, high = self.ranges[name]
        return (low + high) / 2, (high - low) / 2 or 1.0

    def powers(self) -> dict[str, Column]:
        """Return the scaled polynomial feature columns used by the underlying model."""
        scaling = {name: self._window(name) for name in self.ranges}
        scaled = {
            name: (column(name) - center) / scale
            for name, (center, scale) in scaling.items()
        }
        return {
            f"_power{i}": scaled[name] ** degree
            for i, (name, degree) in enumerate(self.terms)
        }

    def raw_coefficients(self) -> dict[tuple[str, int], float | None]:
        """Return the coefficients on the original scale, with ('intercept', 0) first. Least squares only."""
        keys = [("intercept", 0), *map(tuple, self.terms)]
        if self.model.coefficients is None:
            return dict.fromkeys(keys)
        unscaled = dict.fromkeys(keys, 0.0) | {keys[0]: self.model.intercept}
        for (name, degree), coefficient in zip(self.terms, self.model.coefficients):
            center, scale = self._window(name)
            for power, factor in enumerate(
                (Polynomial([-center / scale, 1 / scale]) ** degree).coef
            ):
                unscaled[(name, power) if power else keys[0]] += coefficient * float(
                    factor
                )
        return unscaled

    def curve(self, spark: SparkSession, n_points: int = 500) -> DataFrame:
        """Evaluate a univariate model at evenly spaced ``x`` values across the training range."""
        if len(self.ranges) != 1:
            raise ValueError(
                f"A curve needs a model of one variable, not of {list(self.ranges)}"
            )
        ((name, (low, high)),) = self.ranges.items()
        x = low + (high - low) * F.col("id") / max(n_points - 1, 1)
        grid = spark.range(n_points, numPartitions=1).select(
            F.col("id").cast("int").alias("_point"), x.alias(name)
        )
        return (
            self.transform(grid)
            .select("_point", column(name), FITTED_COL)
            .toDF("point_no", "x", FITTED_COL)
            .dropna()
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        powers = self.powers()
        return self.model.transform(df.withColumns(powers)).drop(*powers)


@dataclass(eq=False)
class PolynomialRegression(Learner):
    """Polynomial regression with a shared or per-predictor degree and no interaction terms.

    Raw powers of a column far from zero are nearly collinear, so an initial scan finds each column's
    range for scaling.
    """

    predictors: Sequence[str]
    response: str
    degrees: Degrees = 2
    regressor: Regressor = LeastSquares

    def _fit(self, df: DataFrame) -> PolynomialModel:
        terms = power_terms(self.predictors, self.degrees)
        train_df = filter_finite_rows(df, [*self.predictors, self.response])
        bounds = train_df.agg(
            *[F.struct(F.min(x), F.max(x)) for x in columns(self.predictors)]
        ).first()
        ranges = {
            name: (float(low or 0), float(high or 0))
            for name, (low, high) in zip(self.predictors, bounds)
        }
        powers = PolynomialModel(terms, ranges).powers()
        return PolynomialModel(
            terms,
            ranges,
            self.regressor(list(powers), self.response).fit(
                train_df.withColumns(powers)
            ),
        )


class RegressionDiagnostics(NamedTuple):
    """The output of :func:`diagnose_regressor`.

    Attributes:
        residuals: The fitted value and residual for each input row and ``design``, with that design's metrics.
        curve: The fitted curve of the quadratic design.
    """

    residuals: DataFrame
    curve: DataFrame


def diagnose_regressor(
    df: DataFrame,
    a: str,
    b: str,
    response: str,
    regressor: Regressor = LeastSquares,
    transformation: Callable[[np.ndarray], np.ndarray] | None = None,
    curve_points: int = 500,
) -> RegressionDiagnostics:
    """Fit a regressor on three designs: 'plain' (a, b), 'interaction' (a, b, ab) and 'polynomial' (b, b^2).

    ``transformation`` is a vectorized function applied to ``b`` before fitting. All designs use the rows where
    a, b and the response are finite, and are evaluated by in-sample ``mse``, ``r2`` and ``adjusted_r2``.
    """
    spark, b_col = df.sparkSession, F.col("_b")
    transformed = (
        from_numpy(transformation)(column(b))
        if transformation
        else column(b).cast("double")
    )
    train_df = filter_finite_rows(
        checkpoint(
            filter_finite_rows(df, [a, b, response]).withColumn("_b", transformed)
        ),
        ["_b"],
    )
    train_df = train_df.withColumns({"_ab": column(a) * b_col, "_bb": b_col * b_col})
    designs = {
        "plain": [a, "_b"],
        "interaction": [a, "_b", "_ab"],
        "polynomial": ["_b", "_bb"],
    }
    models = run_concurrently(
        spark,
        *[
            partial(regressor(terms, response).fit, train_df)
            for terms in designs.values()
        ],
    )

    scored_df, fit_structs = train_df, []
    for (name, terms), model in zip(designs.items(), models):
        scored_df = model.transform(scored_df).withColumnRenamed(FITTED_COL, f"_{name}")
        fields = (
            F.lit(name).alias("design"),
            F.lit(len(terms)).alias("_terms"),
            F.col(f"_{name}").alias(FITTED_COL),
        )
        fit_structs.append(F.struct(*fields))
    long_df = scored_df.select(*columns(df.columns), F.inline(F.array(*fit_structs)))
    sums_df = _sums_of_squares(long_df, response, ["design", "_terms"])
    metrics_df = materialize_bounded(
        sums_df.select("design", *_scores(F.col("_terms"))), "designs"
    )
    for row in metrics_df.collect():
        log.info(
            "The %s design has an MSE of %s, an R-squared of %s and an adjusted one of %s",
            *row,
        )
    residuals = long_df.withColumn(
        "residual", column(response) - F.col(FITTED_COL)
    ).join(F.broadcast(metrics_df), "design")

    low, high = train_df.agg(F.min(b_col), F.max(b_col)).first()
    grid = spark.range(0 if low is None else curve_points, numPartitions=1).toDF(
        "point_no"
    )
    x = F.lit(low) + (F.lit(high) - F.lit(low)) * F.col("point_no") / max(
        curve_points - 1, 1
    )
    curve = models[-1].transform(
        grid.withColumn("_b", x).withColumn("_bb", b_col * b_col)
    )
    return RegressionDiagnostics(
        residuals.drop("_terms"), curve.select("point_no", b_col.alias("x"), FITTED_COL)
    )
