from functools import reduce

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.operators import value_summary
from tablewright.operators.value_summary import ValueSummary, feature_spans
from tests.support import make_labelled_df

DOUBLES = st.floats(allow_nan=False, allow_infinity=False) | st.sampled_from(
    [0.0, -0.0, 1.0, 1.5]
)


@settings(deadline=None)
@given(
    st.lists(st.lists(DOUBLES, min_size=1, max_size=40), min_size=1, max_size=5),
    st.integers(2, 12),
)
def test_merged_summaries_match_global_summary_for_any_partitioning(
    partitions, max_cells
):
    values = np.concatenate(partitions)
    merged = reduce(
        ValueSummary.merged,
        [ValueSummary.of(np.array(partition), max_cells) for partition in partitions],
    )
    cells = merged.spans(most=len(values))
    assert (
        cells == ValueSummary.of(values, max_cells).spans(most=len(values))
        and len(cells) <= max_cells
    )
    assert sum(cell.count for cell in cells) == len(values)
    for low, high, count in cells:
        assert {low, high} <= set(values) and np.count_nonzero(
            (values >= low) & (values <= high)
        ) == count


@pytest.fixture
def passes(monkeypatch):
    calls = []
    original = value_summary.sum_over_batches
    monkeypatch.setattr(
        value_summary,
        "sum_over_batches",
        lambda *args: calls.append(1) or original(*args),
    )
    return calls


def assert_spans_bounded_or_single_valued(spans, values, max_count):
    counts = [
        np.count_nonzero((values >= low) & (values <= high)) for low, high, _ in spans
    ]
    assert sum(counts) == sum(span.count for span in spans) == len(values)
    assert all(
        count <= max_count or span.low == span.high
        for span, count in zip(spans, counts)
    )


def test_single_pass_isolates_heavy_hitters_regardless_of_scale_and_partitioning(
    spark, passes
):
    rng = np.random.default_rng(0)
    normal = rng.normal(size=30_000)
    uniform = rng.random(30_000)
    with_heavy_hitters = np.select([uniform < 0.3, uniform < 0.33], [0.7, -1.1], normal)
    features = np.column_stack(
        [
            with_heavy_hitters,
            1e9 + with_heavy_hitters / 1000,
            np.exp(9 * normal),
            rng.integers(3, size=30_000),
        ]
    )
    df = make_labelled_df(spark, features)
    spans_by_feature = feature_spans(df, "features", 4, 1 / 64)
    assert len(passes) == 1
    for spans, values in zip(spans_by_feature, features.T):
        assert_spans_bounded_or_single_valued(spans, values, len(values) / 64)
    assert [span.low for span in spans_by_feature[0] if span.count > 500] == [-1.1, 0.7]
    assert feature_spans(df.repartition(7), "features", 4, 1 / 64) == spans_by_feature


def test_second_pass_splits_dense_cluster_within_wide_value_range(spark, passes):
    rng = np.random.default_rng(1)
    values = np.concatenate(
        [rng.uniform(0, 1e6, 10_000), 777 + rng.random(10_000) / 1e6]
    )
    (spans,) = feature_spans(
        make_labelled_df(spark, values[:, None]), "features", 1, 1 / 64
    )
    assert_spans_bounded_or_single_valued(spans, values, len(values) / 64)
    assert len(passes) == 2
