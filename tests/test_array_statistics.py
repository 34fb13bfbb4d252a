"""Compare array statistics against NumPy on identical resamples."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.operators import array_statistics
from tablewright.operators.array_statistics import (
    MergeableStatistic,
    aggregate_arrays,
    aggregate_groups,
    block_average,
    bootstrap_arrays,
    bootstrap_groups,
    confidence_intervals,
)
from tablewright.operators.bootstrap import poisson_resamples
from tablewright.plans.sampling import MERGEABLE_POLYNOMIAL_FIT, polynomial_coefficients
from tests.support import assert_close, assert_rows_equal, resampled_arrays, to_pandas

PAIR_SCHEMA = "id long, x int, y double"


@pytest.fixture
def pairs(table):
    rng = np.random.default_rng(0)
    x = rng.integers(30, size=3000)
    return table(
        PAIR_SCHEMA,
        *zip(range(0, 3000 << 33, 1 << 33), x, 1 + x / 9 + rng.normal(size=3000))
    ).repartition(3)


def resamples(df, n_replicates, seed=3):
    return resampled_arrays(
        poisson_resamples(df, "id", n_replicates, seed, with_original=True), "x", "y"
    )


def estimates(result):
    return (
        to_pandas(result, "replicate", "position")
        .pivot(index="replicate", columns="position")
        .estimate.to_numpy()
    )


def test_plain_function_receives_full_resamples_and_kwargs(pairs):
    def compute_statistics(x, y, *, shares, function):
        assert type(x) is type(y) is np.ndarray and shares == (0.1, 0.5)
        return [*np.quantile(y, shares), function(x), None]

    kwargs = {"shares": (0.1, 0.5), "function": np.std}
    result = bootstrap_arrays(
        pairs, "id", ["x", "y"], compute_statistics, 9, seed=3, keywords=kwargs
    )
    samples = enumerate(resamples(pairs, 9))
    expected = [
        (replicate, position, len(x), value)
        for replicate, (x, y) in samples
        for position, value in enumerate(compute_statistics(x, y, **kwargs))
    ]
    assert_rows_equal(result, expected)


def test_partial_aggregation_above_max_rows_matches_numpy(
    pairs, configure, monkeypatch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    monkeypatch.setattr(array_statistics, "PART_ROWS", 200)

    def summarise_with_size_check(x, y, degree):
        assert len(x) <= 500
        return MERGEABLE_POLYNOMIAL_FIT.summarise(x, y, degree)

    mergeable_fit = MergeableStatistic(
        summarise_with_size_check,
        MERGEABLE_POLYNOMIAL_FIT.merge,
        MERGEABLE_POLYNOMIAL_FIT.finish,
    )
    args = pairs, "id", ["x", "y"], polynomial_coefficients, 12, 3, {"degree": 3}
    expected = [np.polyfit(x, y, 3)[::-1] for x, y in resamples(pairs, 12)]
    assert_close(
        estimates(bootstrap_arrays(*args, in_parts=mergeable_fit, max_rows=500)),
        expected,
    )
    with pytest.raises(ValueError, match="in_parts"):
        bootstrap_arrays(*args, max_rows=500)


def test_block_average_approximates_smooth_statistics_on_sorted_input(pairs):
    def median_and_correlation(x, y):
        assert len(x) < 1000
        return np.median(y), np.corrcoef(x, y)[0, 1]

    block_statistic = block_average(median_and_correlation)
    actual = estimates(
        bootstrap_arrays(
            pairs.orderBy("y"),
            "id",
            ["x", "y"],
            block_statistic,
            60,
            seed=3,
            max_rows=750,
        )
    )
    expected = np.array(
        [(np.median(y), np.corrcoef(x, y)[0, 1]) for x, y in resamples(pairs, 60)]
    )
    assert (np.abs(actual[0] - expected[0]) < expected[1:].std(axis=0) / 2).all()
    np.testing.assert_allclose(
        actual[1:].std(axis=0), expected[1:].std(axis=0), rtol=0.3
    )


def test_mergeable_statistic_works_as_aggregate_and_callable(table):
    max_statistic = MergeableStatistic(
        lambda x, y, sign: np.array([np.nanmax(sign * x), np.isnan(y).any()]),
        np.maximum,
    )
    df = table(PAIR_SCHEMA, (1, 4, 0.5), (1, 4, 0.5), (None, -7, None))
    assert_rows_equal(
        aggregate_arrays(df, ["x", "y"], max_statistic, sign=-1), [(0, 7.0), (1, 1.0)]
    )
    assert max_statistic(np.array([4, -7]), np.ones(2), sign=1).tolist() == [4, 0]


@pytest.mark.parametrize(
    "function",
    [polynomial_coefficients, MERGEABLE_POLYNOMIAL_FIT],
    ids=["plain", "in parts"],
)
@pytest.mark.parametrize(
    "rows", [[], [(1, 0, 1.0), (2, 1, 3.0), (3, 1, 2.0)]], ids=["empty", "two values"]
)
def test_underdetermined_fit_returns_nulls(table, function, rows):
    result = bootstrap_arrays(
        table(PAIR_SCHEMA, *rows),
        "id",
        ["x", "y"],
        function,
        40,
        keywords={"degree": 2},
    )
    assert_rows_equal(
        result.drop("n_drawn"),
        [
            (replicate, position, None)
            for replicate in range(41)
            for position in range(3)
        ],
    )


def test_skewed_group_uses_partial_aggregation_and_matches_numpy(
    pairs, configure, monkeypatch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    monkeypatch.setattr(array_statistics, "PART_ROWS", 200)

    def summarise_with_size_check(x, y, degree):
        assert len(x) <= 300
        return MERGEABLE_POLYNOMIAL_FIT.summarise(x, y, degree)

    mergeable_fit = MergeableStatistic(
        summarise_with_size_check,
        MERGEABLE_POLYNOMIAL_FIT.merge,
        MERGEABLE_POLYNOMIAL_FIT.finish,
    )
    keyed_df = pairs.withColumn(
        "key", F.when(F.col("x") < 20, "hot").when(F.col("x") < 25, "cold")
    )
    result = bootstrap_groups(
        keyed_df, "key", "id", ["x", "y"], mergeable_fit, 5, 3, {"degree": 1}
    ).checkpoint()
    for group_filter in (F.col("key").eqNullSafe(key) for key in ("hot", "cold", None)):
        expected = [
            np.polyfit(x, y, 1)[::-1]
            for x, y in resamples(keyed_df.where(group_filter), 5)
        ]
        assert_close(estimates(result.where(group_filter)), expected)


def test_aggregate_groups_handles_null_keys_nan_keys_and_empty_input(table):
    scaled_sum = MergeableStatistic(lambda x, scale: scale * x.sum(keepdims=True))
    schema = "`a.b` double, row boolean, x int"
    df = table(
        schema,
        (np.nan, True, 1),
        (np.nan, True, 2),
        (None, None, 4),
        (None, None, 4),
        (0.5, None, None),
    )
    expected = [
        (np.nan, True, 0, 2, 6.0),
        (None, None, 0, 2, 16.0),
        (0.5, None, 0, 1, None),
    ]
    assert_rows_equal(
        aggregate_groups(df, ["a.b", "row"], ["x"], scaled_sum, scale=2), expected
    )
    assert aggregate_groups(table(schema), "row", ["x"], scaled_sum, scale=2).isEmpty()
    with pytest.raises(ValueError, match="any size"):
        aggregate_groups(df, "row", ["x"], block_average(np.median))


def test_confidence_intervals_exclude_null_estimates_and_original_sample(table):
    rows = [
        (0, 0, 9.0),
        (1, 0, 1.0),
        (2, 0, 2.0),
        (3, 0, 3.0),
        (4, 0, None),
        (0, 1, None),
        (1, 1, None),
    ]
    intervals_df = confidence_intervals(
        table("replicate int, position int, estimate double", *rows), level=0.5
    )
    assert_rows_equal(
        intervals_df,
        [(0, 9.0, -7.0, 1.0, 1.5, 2.5, 3), (1, None, None, None, None, None, 0)],
    )
