"""Check the jobs that bootstrap NumPy functions against NumPy on the same resamples."""

import numpy as np

from tablewright.models.regression import filter_finite_rows
from tablewright.operators.bootstrap import poisson_resamples
from tablewright.plans import sampling
from tablewright.plans.inputs import SEED
from tests.support import assert_close, resampled_arrays, to_pandas


def resamples(spark, data_dir, *col_names):
    survey_df = filter_finite_rows(
        spark.read.parquet(f"{data_dir}/wage_survey.parquet"), col_names
    )
    return resampled_arrays(
        poisson_resamples(survey_df, "person_id", 200, SEED, with_original=True),
        *col_names,
    )


def test_quadratic_fits_match_numpy_and_robust_standard_errors(spark, data_dir):
    result = to_pandas(
        sampling.bootstrap_array_function(spark, data_dir), "replicate", "position"
    )
    estimates = result.estimate.to_numpy().reshape(201, 3)
    samples = resamples(spark, data_dir, "experience", "lwage")
    assert_close(estimates, [np.polyfit(x, y, 2)[::-1] for x, y in samples])
    assert result.n_drawn[::3].tolist() == [len(x) for x, _ in samples]

    design = np.vander(samples[0][0], 3, increasing=True)
    std_errors = np.sqrt(
        np.linalg.pinv(design) ** 2 @ (samples[0][1] - design @ estimates[0]) ** 2
    )
    assert (np.abs(estimates[1:].mean(axis=0) - estimates[0]) < 0.5 * std_errors).all()
    np.testing.assert_allclose(estimates[1:].std(axis=0), std_errors, rtol=0.3)


def test_ecdf_confidence_band_matches_resample_quantiles(spark, data_dir):
    band = to_pandas(sampling.bootstrap_distribution_band(spark, data_dir), "lwage")
    levels = np.arange(40, 101) / 10
    ecdfs = np.array(
        [
            (wages[:, None] <= levels).mean(axis=0)
            for (wages,) in resamples(spark, data_dir, "lwage")
        ]
    )
    assert_close(
        band,
        np.column_stack(
            [levels, ecdfs[0], *np.quantile(ecdfs[1:], [0.025, 0.975], axis=0)]
        ),
    )


def test_sector_confidence_intervals_match_numpy(spark, data_dir):
    result = to_pandas(
        sampling.bootstrap_sector_intervals(spark, data_dir).fillna("", "sector"),
        "sector",
        "power",
    )
    survey_df = filter_finite_rows(
        spark.read.parquet(f"{data_dir}/wage_survey.parquet"), ["experience", "lwage"]
    )
    survey_df = survey_df.select("person_id", "sector", "experience", "lwage").fillna(
        "", "sector"
    )
    samples = (
        poisson_resamples(survey_df, "person_id", 200, SEED, with_original=True)
        .toArrow()
        .to_pandas()
    )
    assert set(result.sector) == set(samples.sector)
    for sector, rows in samples.groupby("sector"):
        full_rank = [
            pdf for _, pdf in rows.groupby("replicate") if pdf.experience.nunique() > 2
        ]
        fits = np.array(
            [
                np.polyfit(pdf.experience, pdf.lwage, 2, w=np.sqrt(1.0 * pdf.copies))[
                    ::-1
                ]
                for pdf in full_rank
            ]
        )
        pdf = result[result.sector == sector]
        assert pdf.n_replicates.tolist() == [max(len(fits) - 1, 0)] * 3
        if len(fits) > 2:
            expected = [
                fits[0],
                fits[1:].std(axis=0, ddof=1),
                *np.quantile(fits[1:], [0.025, 0.975], axis=0),
            ]
            assert_close(
                pdf[["estimate", "standard_error", "lower", "upper"]],
                np.column_stack(expected),
                1e-6,
            )
