"""Tests for order statistics, ranking, train/test splits and resampling."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablewright.operators import bootstrap, ranking, splitting
from tablewright.operators.ranking import ecdf, ecdf_summary, rank_rows
from tests.brute_force import md5_holdout_mask, stratified_folds
from tests.odd_tables import INF, NAN
from tests.support import assert_close, assert_rows_equal, to_pandas

RNG = np.random.default_rng(3)


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        (
            "double",
            [*RNG.standard_cauchy(500), *[0.0, -0.0] * 150, 1.7e308, -1.7e308, 5e-324],
        ),
        ("double", [1 + step * 2.0**-52 for step in range(300)]),
        ("long", [-(2**63), 2**63 - 1, *range(2**62, 2**62 + 300)]),
        ("int", [7]),
    ],
)
def test_order_statistics_are_exact_for_any_number_of_passes(
    table, monkeypatch, kind, values
):
    monkeypatch.setattr(ranking, "SLOTS_PER_RANGE", 8)
    invalid_values = [None, NAN, INF, -INF] if kind == "double" else [None]
    ranks = {0, len(values) // 3, len(values) // 2, len(values) - 1}
    stats = ranking.order_statistics(
        table(f"x {kind}", *[(x,) for x in values + invalid_values]),
        "x",
        lambda _: {(): ranks},
    )
    assert stats.sizes == {(): len(values)}
    assert {rank: stats.value((), rank) for rank in ranks} == {
        rank: sorted(values)[rank] for rank in ranks
    }


def test_quantiles_per_group(table):
    groups = {
        "a": RNG.normal(100, 0.01, 333),
        None: RNG.integers(5, size=100).astype(float),
    }
    df = table(
        "g string, x double",
        *[(name, x) for name, values in groups.items() for x in values],
    )
    quantiles = ranking.exact_quantiles(df, "x", [0, 0.1, 0.5, 1], ["g"])
    for name, values in groups.items():
        assert_close(quantiles[(name,)], np.quantile(values, [0, 0.1, 0.5, 1]), 1e-14)


def test_ranks_continue_across_partitions_and_restart_per_group(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    group_key = F.nullif(F.least(F.col("id") % 10, F.lit(2)), F.lit(1))
    df = spark.range(3_000).withColumns(
        {"g": group_key, "score": F.col("id") * 7919 % 5}
    )
    ranked = rank_rows(df, [F.desc("score"), "id"], ["g"])
    assert ranked.sizes == {(0,): 300, (None,): 300, (2,): 2_400}
    assert (
        ranked.rows.where(F.col("g") == 2)
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 1
    )
    window_rank = F.row_number().over(
        Window.partitionBy("g").orderBy(F.desc("score"), "id")
    )
    assert_rows_equal(ranked.rows, df.select("*", window_rank).collect())


def test_ecdf_assigns_distinct_heights_to_ties(table):
    df = table("id int, y double", (1, 2), (2, 4), (3, 5), (4, 4), (5, 5), (6, NAN))
    assert_rows_equal(
        ecdf(df, "y", "id").select("y", "height"),
        [(2.0, 0.2), (4.0, 0.4), (4.0, 0.6), (5.0, 0.8), (5.0, 1.0)],
    )
    nan_df = df.where(F.col("id") == 6)
    assert ecdf(nan_df, "y", "id").isEmpty() and ecdf_summary(nan_df, ["y"]).isEmpty()


def held_out(df, **options):
    return {
        row.id
        for row in splitting.mark_test_rows(df, "id", **options)
        .where(F.col("is_test"))
        .collect()
    }


def test_split_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(101)
    test_ids = held_out(df, seed=1)
    assert len(test_ids) == 31 and test_ids == held_out(
        df.repartition(7), seed=1
    ) != held_out(df, seed=2)
    assert (
        len(held_out(df, test_share=0)),
        len(held_out(df, test_share=1)),
        held_out(df.limit(0)),
    ) == (0, 101, set())


@pytest.mark.parametrize("bits", [60, 2])
def test_portable_split_resolves_key_collisions_with_full_digest(
    spark, monkeypatch, bits
):
    original_md5_key = splitting.md5_key
    monkeypatch.setattr(
        splitting,
        "md5_key",
        lambda *args: F.shiftright(original_md5_key(*args), 60 - bits),
    )
    assert held_out(spark.range(200), seed=42, portable=True) == set(
        np.flatnonzero(md5_holdout_mask(range(200)))
    )


def test_null_and_nan_are_separate_strata(spark):
    stratum = F.when(F.col("id") % 3 == 0, 1.0).when(F.col("id") % 3 == 2, float("nan"))
    df = spark.range(300).withColumn("stratum", stratum)
    by_stratum = splitting.mark_test_rows(df, "id", stratify="stratum").groupBy(
        "stratum"
    )
    assert_rows_equal(
        by_stratum.agg(F.count("*"), F.count_if("is_test")).drop("stratum"),
        [(100, 30)] * 3,
    )


def test_largest_remainder_allocation_breaks_ties_by_lowest_class_label():
    assert splitting.allocate_test_counts(
        {(10,): 5, (2,): 5, (None,): 5, (7,): 5}, 0.3
    ) == {(2,): 2, (7,): 2, (10,): 1, (None,): 1}


def test_folds_are_consecutive_blocks_of_each_class(table):
    labels = np.array([0] * 10 + [2] * 2 + [0, 3] * 4)
    folds_df, n_rows = splitting.assign_folds(
        table("id long, label int", *enumerate(labels.tolist())), "id", 3, "label"
    )
    assert n_rows == len(labels) and list(to_pandas(folds_df, "id").fold) == list(
        stratified_folds(labels)
    )


def test_resamples_depend_on_seed_but_not_partitioning(spark):
    df = spark.range(300).select(F.col("id").cast("string"))
    for resample in (bootstrap.exact_resamples, bootstrap.poisson_resamples):
        sampled_rows = set(resample(df, "id", 2, seed=1).collect())
        assert (
            sampled_rows
            == set(resample(df.repartition(5), "id", 2, seed=1).collect())
            != set(resample(df, "id", 2, seed=-2).collect())
        )
        assert resample(df.limit(0), "id", 2).isEmpty()


def test_bootstrap_statistics_match_resampled_rows(spark):
    df = spark.range(3).withColumns({"x": F.col("id") ** 2, "one": F.lit(1.0)})
    statistics = {
        "median": bootstrap.median("x"),
        "mean": F.avg("x"),
        "r": bootstrap.correlation("x", "one"),
    }
    resamples_pdf = to_pandas(
        bootstrap.poisson_resamples(df, "id", 60), "replicate", "id"
    )
    samples = [
        resamples_pdf.x.repeat(resamples_pdf.copies * (resamples_pdf.replicate == n))
        for n in range(1, 61)
    ]
    assert any(len(sample) == 0 for sample in samples)
    expected = [
        (
            n,
            len(s),
            *((float(np.median(s)), float(s.mean())) if len(s) else (None, None)),
            None,
        )
        for n, s in enumerate(samples, start=1)
    ]
    assert_rows_equal(bootstrap.bootstrap(df, "id", statistics, 60), expected)
