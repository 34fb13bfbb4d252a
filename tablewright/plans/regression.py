"""Wage and price regressions, and their diagnostics."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.numeric import finite
from tablewright.models.collinearity import (
    CollinearityPruner,
    variance_inflation_factors,
)
from tablewright.models.descent import GradientDescent
from tablewright.models.regression import (
    LeastSquares,
    LinearModel,
    PolynomialRegression,
    compare_interactions,
    diagnose_regressor,
    filter_finite_rows,
    regression_scores,
    with_residuals,
)
from tablewright.operators.cleaner import LABEL
from tablewright.operators.moments import table_moments
from tablewright.plans.inputs import build_listing_cleaner
from tablewright.runtime import run_concurrently, create_local_dataframe
from tablewright.sources.workspace import checkpoint, new_folder_path
from tablewright.stages import Learner

log = logging.getLogger(__name__)

FIRST_HOLDOUT_WAVE = 2018
DESIGN_COLUMNS = [
    "age",
    "schooling",
    "experience",
    "tenure",
    "iq",
    "kww",
    "weekly_hours",
    "children",
    "savings",
]


def linear_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Regress log wage on test scores, schooling, experience and tenure, and save the model."""
    predictors = ["iq", "kww", "schooling", "experience", "tenure"]
    model = LeastSquares(predictors, "lwage").fit(
        spark.read.parquet(f"{data_dir}/wage_survey.parquet")
    )
    output_path = output_dir or new_folder_path(spark, "linear_fit")
    model.save(f"{output_path}/model")
    rows = [
        (term, coefficient, model.n_rows) for term, coefficient in model.terms.items()
    ]
    return create_local_dataframe(
        spark, rows, "term string, coefficient double, n_rows long"
    )


def holdout_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training waves and return train and test residuals alongside experience, an omitted predictor."""
    predictors = ["iq", "schooling"]
    survey = filter_finite_rows(
        spark.read.parquet(f"{data_dir}/wage_survey.parquet"),
        ["wave", "lwage", *predictors],
    )
    survey = survey.withColumn("is_test", F.col("wave") >= FIRST_HOLDOUT_WAVE)
    model = LeastSquares(predictors, "lwage").fit(survey.filter(~F.col("is_test")))
    residuals = with_residuals(model, survey, "lwage")
    return residuals.select(
        "person_id",
        "is_test",
        finite("experience").alias("experience"),
        "fitted",
        "residual",
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a wage regression on the training and holdout survey waves."""
    predictors = ["iq", "kww", "schooling", "experience"]
    subset = F.when(F.col("is_test"), "test").otherwise("train")
    survey = filter_finite_rows(
        spark.read.parquet(f"{data_dir}/wage_survey.parquet"),
        ["wave", "lwage", *predictors],
    )
    survey = survey.withColumn(
        "is_test", F.col("wave") >= FIRST_HOLDOUT_WAVE
    ).withColumn("subset", subset)
    model = LeastSquares(predictors, "lwage").fit(survey.filter(~F.col("is_test")))
    return regression_scores(model, survey, predictors, "lwage", by=["subset"])


def compare_interaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether any interaction term of schooling and children improves the log wage fit."""
    survey = spark.read.parquet(f"{data_dir}/wage_survey.parquet")
    return compare_interactions(survey, "schooling", "children", "lwage")


def polynomial_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit log wage as cubic in experience, quadratic in tenure and linear in schooling."""
    degrees = {"experience": 3, "tenure": 2, "schooling": 1}
    survey = spark.read.parquet(f"{data_dir}/wage_survey.parquet")
    fit = PolynomialRegression(list(degrees), "lwage", degrees).fit(survey)
    rows = [
        (*term, coefficient, fit.model.r2, fit.model.n_rows)
        for term, coefficient in fit.raw_coefficients().items()
    ]
    return create_local_dataframe(
        spark,
        rows,
        "column_name string, degree int, coefficient double, r2 double, n_rows long",
    )


def polynomial_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a cubic fit of log wage on experience at 500 points across the range of experience."""
    fit = PolynomialRegression(["experience"], "lwage", 3).fit(
        spark.read.parquet(f"{data_dir}/wage_survey.parquet")
    )
    log.info("In-sample R-squared: %s", fit.model.r2)
    return fit.curve(spark)


@dataclass(eq=False)
class Ridge(Learner):
    """Example custom regressor: least squares with an L2 penalty on the standardized coefficients."""

    predictors: Sequence[str]
    response: str
    penalty: float = 0.1

    def _fit(self, df: DataFrame) -> LinearModel:
        n_rows, means, scatter = table_moments(df, [*self.predictors, self.response])
        regularized_scatter = scatter[:-1, :-1] * (
            1 + self.penalty * np.eye(len(self.predictors))
        )
        slopes = np.linalg.lstsq(regularized_scatter, scatter[:-1, -1])[0]
        return LinearModel(
            list(self.predictors),
            slopes.tolist(),
            means[-1] - slopes @ means[:-1],
            n_rows,
            None,
        )


def custom_regressor_diagnostics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return diagnostics for a ridge fit of log wage on schooling and arcsinh(savings); write its quadratic curve."""
    survey = spark.read.parquet(f"{data_dir}/wage_survey.parquet")
    survey = survey.select(
        "person_id",
        "schooling",
        "savings",
        "lwage",
        finite("experience").alias("experience"),
    )
    residuals, curve = diagnose_regressor(
        survey, "schooling", "savings", "lwage", Ridge, np.arcsinh
    )
    output_path = output_dir or new_folder_path(spark, "custom_regressor_diagnostics")
    curve.write.parquet(f"{output_path}/curve")
    return residuals.select(
        "person_id",
        "design",
        "experience",
        "fitted",
        "residual",
        "mse",
        "r2",
        "adjusted_r2",
    )


def vif_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wage predictor's variance inflation factor (VIF), with and without an intercept."""
    return variance_inflation_factors(
        spark.read.parquet(f"{data_dir}/wage_survey.parquet"), DESIGN_COLUMNS
    )


def vif_prune(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Iteratively drop collinear wage predictors and write the pruned design matrix."""
    survey = spark.read.parquet(f"{data_dir}/wage_survey.parquet")
    design = filter_finite_rows(
        survey.select("person_id", *DESIGN_COLUMNS), DESIGN_COLUMNS
    )
    pruner_model = CollinearityPruner(DESIGN_COLUMNS, threshold=5).fit(design)
    output_path = output_dir or new_folder_path(spark, "vif_prune")
    pruner_model.transform(design).write.parquet(f"{output_path}/design")
    return pruner_model.report(spark)


def gradient_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress monthly wage on four scaled predictors by gradient descent and return the iteration history."""
    survey = spark.read.parquet(f"{data_dir}/wage_survey.parquet").withColumn(
        "wage", F.exp(finite("lwage"))
    )
    estimator = GradientDescent(
        ["iq", "kww", "experience", "tenure"], "wage", rate=1, tolerance=10
    )
    return estimator.fit(survey).trace(spark)


def clean_prune_regress(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the raw listings, prune collinear features, write the design matrix and fit a price regression."""
    predictors = ["rooms", "size_text", "listed", "qty", "visits"]
    listings = spark.read.parquet(f"{data_dir}/listings.parquet")
    cleaned = (
        build_listing_cleaner(target="price", one_hot=[])
        .fit(listings)
        .transform(listings)
    )
    if missing_cols := [name for name in predictors if name not in cleaned.columns]:
        raise ValueError(f"No listing has a value in {missing_cols}")
    design = filter_finite_rows(
        checkpoint(cleaned.select("row_id", *predictors, LABEL)), [*predictors, LABEL]
    )
    pruner_model = CollinearityPruner(predictors, threshold=3).fit(design)
    output_path = output_dir or new_folder_path(spark, "clean_prune_regress")
    model, _ = run_concurrently(
        spark,
        lambda: LeastSquares(list(pruner_model.kept), LABEL).fit(design),
        lambda: pruner_model.transform(design).write.parquet(f"{output_path}/design"),
    )
    rows = [
        (term, term in model.terms, model.terms.get(term), model.r2, model.n_rows)
        for term in ["intercept", *predictors]
    ]
    return create_local_dataframe(
        spark,
        rows,
        "term string, kept boolean, coefficient double, r2 double, n_rows long",
    )
