"""Test that approximate jobs stay within their documented error bounds."""

import numpy as np
import pandas as pd

from tablewright.plans import cleaning, counting, evaluation, features
from tests.support import assert_close, load, to_pandas


def finite_sorted(column):
    values = column.to_numpy(float)
    return np.sort(values[np.isfinite(values)])


def assert_quantiles(sorted_values, quantiles, probabilities):
    tolerance = 0.001 * len(sorted_values) + 1
    expected_ranks = np.asarray(probabilities) * len(sorted_values)
    assert (
        np.searchsorted(sorted_values, quantiles, "left") <= expected_ranks + tolerance
    ).all()
    assert (
        np.searchsorted(sorted_values, quantiles, "right") >= expected_ranks - tolerance
    ).all()
    assert (
        np.isin(quantiles, sorted_values).all()
        and (np.diff(quantiles) >= 0).all()
        and max(quantiles) == sorted_values[-1]
    )


def test_cardinality_screen_approx(spark, data_dir):
    listings = load(data_dir, "listings").drop(columns="row_id")
    result = to_pandas(
        cleaning.cardinality_screen_approx(spark, data_dir), "column_name"
    ).set_index("column_name")
    exact_counts = listings.nunique()[result.index]
    assert result.n_filled.to_dict() == listings.count().to_dict()
    assert (abs(result.n_distinct - exact_counts) <= 0.05 * exact_counts).all()
    assert (result.kept == (result.n_distinct <= 20)).all()


def test_ecdf_approx(spark, data_dir):
    listings = load(data_dir, "listings")
    result = to_pandas(counting.ecdf_approx(spark, data_dir), "column_name", "pct")
    assert list(result.pct) == list(range(1, 101)) * 3
    for name, curve in result.groupby("column_name"):
        assert set(curve.n_values) == {len(finite_sorted(listings[name]))}
        assert_quantiles(finite_sorted(listings[name]), curve.x, curve.pct / 100)


def test_quantile_bin_approx(spark, data_dir):
    prices = load(data_dir, "listings").sort_values("row_id").price
    result = to_pandas(features.quantile_bin_approx(spark, data_dir), "row_id")
    assert_close(result.price, prices.where(np.isfinite(prices)), 0)
    assert (result.price.isna() == result.bin.isna()).all()
    bins = result.groupby("bin").agg(
        low=("price", "min"), high=("price", "max"), edge=("upper_edge", "max")
    )
    assert (bins.high <= bins.edge).all() and (
        bins.low.to_numpy()[1:] > bins.edge.to_numpy()[:-1]
    ).all()
    assert_quantiles(finite_sorted(prices), bins.edge, (bins.index + 1) / 20)


def test_lift_curve_approx_is_bounded_by_worst_and_best_tie_breaking(spark, data_dir):
    result = to_pandas(evaluation.lift_curve_approx(spark, data_dir), "model", "pct")
    for model, rows in load(data_dir, "model_scores").groupby("model"):
        scores = rows.probability if rows.probability.notna().any() else rows.margin
        is_valid = rows.label.isin(list("abcd")) & scores.map(
            lambda s: s is not None and len(s) == 4 and np.isfinite(s).all()
        )
        scored_df = pd.DataFrame(
            {"score": scores[is_valid].str[3], "hit": rows.label[is_valid] == "d"}
        )
        curve, n = result[result.model == model], len(scored_df)
        assert list(curve.pct) == list(range(1, 100, 2)) and list(
            curve.targeted
        ) == list(np.floor(curve.pct / 100 * n))
        min_hits, max_hits = (
            np.append(
                0,
                scored_df.sort_values(
                    ["score", "hit"], ascending=[False, hits_last]
                ).hit.cumsum(),
            )[curve.targeted]
            for hits_last in (True, False)
        )
        assert curve.hits.between(
            min_hits - 0.002 * n - 1, max_hits + 0.002 * n + 1
        ).all()
        assert curve.hits.is_monotonic_increasing
        assert_close(curve.prior, scored_df.hit.mean())
        assert_close(curve.lift, curve.hits / (curve.targeted * curve.prior))
