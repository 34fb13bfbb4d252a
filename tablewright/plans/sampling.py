"""Train/test split and bootstrap resampling jobs."""

from __future__ import annotations

import numpy as np
from numpy.polynomial import polynomial
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.models.regression import bootstrap_linear_fits, filter_finite_rows
from tablewright.operators.array_statistics import (
    MergeableStatistic,
    aggregate_groups,
    bootstrap_arrays,
    bootstrap_groups,
    confidence_intervals,
)
from tablewright.operators.bootstrap import (
    bootstrap,
    correlation,
    exact_resamples,
    median,
)
from tablewright.operators.splitting import mark_test_rows, split_by_test_flag
from tablewright.plans.inputs import SEED, TEST_FRACTION
from tablewright.runtime import run_concurrently, repartition_if_small
from tablewright.sources.workspace import new_folder_path


def train_test_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Randomly hold out exactly 30% of the respondents and write the train and test sets."""
    output_path = output_dir or new_folder_path(spark, "train_test_split")
    survey = spark.read.parquet(f"{data_dir}/wage_survey.parquet")
    flagged = mark_test_rows(survey, "person_id", TEST_FRACTION, SEED)
    train, test = split_by_test_flag(flagged)
    run_concurrently(
        spark,
        lambda: train.write.parquet(f"{output_path}/train"),
        lambda: test.write.parquet(f"{output_path}/test"),
    )
    return flagged.select("person_id", "is_test")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly hold out exactly 30% of the labelled vectors, stratified by label."""
    vectors = spark.read.parquet(f"{data_dir}/feature_vectors.parquet")
    labelled = vectors.select("vec_id", "label").dropna(subset="label")
    return mark_test_rows(
        labelled,
        "vec_id",
        TEST_FRACTION,
        SEED,
        stratify="label",
        quota_col="class_quota",
    )


def bootstrap_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw five resamples of the respondents with replacement, each with exactly the input's row count."""
    return exact_resamples(
        spark.read.parquet(f"{data_dir}/wage_survey.parquet"),
        "person_id",
        replicates=5,
        seed=SEED,
    )


def bootstrap_replicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress log wage on schooling for 200 bootstrap resamples to estimate the uncertainty of the slope."""
    survey = spark.read.parquet(f"{data_dir}/wage_survey.parquet").select(
        "person_id", "schooling", "lwage"
    )
    valid_rows = repartition_if_small(
        filter_finite_rows(survey, ["schooling", "lwage"])
    )
    return bootstrap_linear_fits(
        valid_rows, "person_id", "schooling", "lwage", replicates=200, seed=SEED
    )


def bootstrap_custom_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the correlation of IQ with log wage and the median log wage. Replicate 0 is the original sample."""
    survey = spark.read.parquet(f"{data_dir}/wage_survey.parquet").select(
        "person_id", "iq", "lwage"
    )
    valid_rows = repartition_if_small(filter_finite_rows(survey, ["iq", "lwage"]))
    statistics = {"correlation": correlation("iq", "lwage"), "median": median("lwage")}
    estimates = bootstrap(
        valid_rows, "person_id", statistics, 50, SEED, with_original=True
    )
    return estimates.unpivot("replicate", list(statistics), "statistic", "estimate")


def polynomial_coefficients(x: np.ndarray, y: np.ndarray, degree: int) -> np.ndarray:
    """Example custom statistic: least-squares polynomial coefficients, constant term first, or NaN if not unique."""
    return (
        polynomial.polyfit(x, y, degree)
        if len(np.unique(x)) > degree
        else np.full(degree + 1, np.nan)
    )


def _compute_qr_summary(
    x: np.ndarray, y: np.ndarray, degree: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the square R factor of ``[Vandermonde(x) | y]`` and enough distinct x values to check for a unique fit."""
    r_factor = np.linalg.qr(
        np.column_stack([polynomial.polyvander(x, degree), y]), mode="r"
    )
    return (
        np.pad(r_factor, [(0, degree + 2 - len(r_factor)), (0, 0)]),
        np.unique(x)[: degree + 1],
    )


def _merge_qr_summaries(a: tuple, b: tuple) -> tuple[np.ndarray, np.ndarray]:
    return (
        np.linalg.qr(np.vstack([a[0], b[0]]), mode="r"),
        np.union1d(a[1], b[1])[: len(a[0])],
    )


def _solve_qr_summary(summary: tuple, degree: int) -> np.ndarray:
    r_factor, distinct_x = summary
    if len(distinct_x) <= degree:
        return np.full(degree + 1, np.nan)
    return np.linalg.solve(r_factor[:-1, :-1], r_factor[:-1, -1])


MERGEABLE_POLYNOMIAL_FIT = MergeableStatistic(
    _compute_qr_summary, _merge_qr_summaries, _solve_qr_summary
)


def bootstrap_array_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a quadratic NumPy fit of log wage on experience. Replicate 0 is the original sample."""
    input_cols = ["experience", "lwage"]
    valid_rows = filter_finite_rows(
        spark.read.parquet(f"{data_dir}/wage_survey.parquet"), input_cols
    )
    return bootstrap_arrays(
        valid_rows,
        "person_id",
        input_cols,
        polynomial_coefficients,
        200,
        SEED,
        {"degree": 2},
        in_parts=MERGEABLE_POLYNOMIAL_FIT,
    )


def bootstrap_distribution_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log wage ECDF from 4 to 10 in steps of 0.1, with a 95% confidence band from 200 resamples."""
    levels = [tenths / 10 for tenths in range(40, 101)]
    ecdf = MergeableStatistic(
        summarise=lambda wages, levels: np.bincount(
            np.searchsorted(levels, wages), minlength=len(levels) + 1
        ),
        finish=lambda counts, levels: counts.cumsum()[:-1] / (counts.sum() or np.nan),
    )
    wages = filter_finite_rows(
        spark.read.parquet(f"{data_dir}/wage_survey.parquet"), ["lwage"]
    )
    estimates = bootstrap_arrays(
        wages, "person_id", ["lwage"], ecdf, 200, SEED, {"levels": levels}
    )
    level = F.get(F.lit(levels), "position").alias("lwage")
    return confidence_intervals(estimates).select(
        level, F.col("estimate").alias("share"), "lower", "upper"
    )


def wage_lines_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress log wage on schooling for each sector and wave, using a mergeable NumPy aggregate."""
    input_cols = ["schooling", "lwage"]
    group_cols = ["sector", "wave"]
    valid_rows = filter_finite_rows(
        spark.read.parquet(f"{data_dir}/wage_survey.parquet"), input_cols
    )
    estimates = aggregate_groups(
        valid_rows, group_cols, input_cols, MERGEABLE_POLYNOMIAL_FIT, degree=1
    )
    return estimates.select(
        *group_cols,
        F.get(F.lit(["intercept", "slope"]), "position").alias("term"),
        "n_rows",
        "estimate",
    )


def bootstrap_sector_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit log wage as quadratic in experience per sector, with standard errors and 95% CIs from 200 resamples."""
    input_cols = ["experience", "lwage"]
    valid_rows = filter_finite_rows(
        spark.read.parquet(f"{data_dir}/wage_survey.parquet"), input_cols
    )
    estimates = bootstrap_groups(
        valid_rows,
        "sector",
        "person_id",
        input_cols,
        MERGEABLE_POLYNOMIAL_FIT,
        200,
        SEED,
        {"degree": 2},
    )
    return confidence_intervals(estimates, "sector").withColumnRenamed(
        "position", "power"
    )
