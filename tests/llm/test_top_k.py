import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tablewright.llm.top_k import (
    TOP_MATCHES_SQL,
    SortedListReader,
    find_top_k_rows,
    top_inner_products,
    top_matches,
)
from tests.support import assert_rows_equal, load, run_sql

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def top_k_brute_force(queries, vectors, k, scale=256, exclude_own=True):
    """Yield the top-k matches per query by scoring every pair with exact Python integer arithmetic."""
    quantised = [
        [
            (key, [math.floor(scale * float(x)) for x in embedding])
            for key, embedding in rows
        ]
        for rows in (queries, vectors)
    ]
    for query_id, query in quantised[0]:
        candidates = [
            row
            for row in quantised[1]
            if len(row[1]) == len(query) and not (exclude_own and row[0] == query_id)
        ]
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], start=1)
        )


def make_list_reader(vectors):
    return SortedListReader(np.argsort(vectors, axis=0), np.sort(vectors, axis=0))


@settings(deadline=None, max_examples=300)
@given(st.data(), st.integers(1, 40), st.integers(1, 5), st.integers(1, 7))
def test_early_termination_returns_exact_top_k(data, n_rows, n_dims, k):
    vectors, queries = (
        data.draw(arrays(int, (n, n_dims), elements=st.integers(-9, 9)))
        for n in (n_rows, 1)
    )
    top_rows, scores, _ = find_top_k_rows(make_list_reader(vectors), queries, k)
    exact_scores = (vectors @ queries[0]).tolist()
    assert (
        top_rows[0].tolist()
        == sorted(range(n_rows), key=lambda row: (-exact_scores[row], row))[:k]
    )
    assert scores[0].tolist() == [exact_scores[row] for row in top_rows[0]]


def test_bounds_contain_and_converge_to_exact_scores():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-99, 99, (301, 8))
    queries = rng.integers(-9, 9, (20, 8))
    reader = make_list_reader(vectors)
    scores = queries @ vectors.T
    gap = np.inf
    while reader.share_read < 1:
        reader.read_on()
        lower, upper = reader.bounds(queries, np.arange(len(vectors)))
        assert (
            (lower <= scores).all()
            and (scores <= upper).all()
            and (upper - lower <= gap).all()
        )
        gap = upper - lower
    assert not gap.any()


def test_well_separated_top_k_is_found_without_full_scan():
    vectors = np.random.default_rng(1).integers(-5, 6, (1000, 6))
    vectors[[10, 500, 900]] = np.array([[300], [200], [100]]) * [1, -1, 1, -1, 1, -1]
    top_rows, _, fraction_read = find_top_k_rows(
        make_list_reader(vectors), np.array([[1, -2, 3, -1, 2, -3]]), 3
    )
    assert top_rows.tolist() == [[10, 500, 900]] and fraction_read.tolist() == [0.5]


@pytest.mark.parametrize("exclude_own", [True, False])
def test_sharded_search_with_skew_and_ties_matches_brute_force(
    cluttered, no_broadcast, exclude_own
):
    matrix = np.random.default_rng(2).integers(-3, 4, (600, 5)) / 4
    matrix[::3], matrix[7] = [1, 1, 1, 1, -1], 0
    vectors = [(i * 2**33 - 9, row) for i, row in enumerate(matrix.tolist())]
    queries = vectors[::7]
    result = top_inner_products(
        cluttered(VECTOR_SCHEMA, queries),
        cluttered(VECTOR_SCHEMA, vectors),
        k=4,
        exclude_own=exclude_own,
        block_cells=300,
    )
    assert_rows_equal(
        result.drop("share_read"),
        list(top_k_brute_force(queries, vectors, 4, exclude_own=exclude_own)),
    )


def test_ignores_invalid_rows_and_only_compares_equal_dimensions(cluttered):
    valid_rows = [
        (1, [1.0, 0.5]),
        (2, [-0.001, 2.0]),
        (3, [0.3]),
        (4, []),
        (5, []),
        (6, [0.1] * 5000),
        (7, [0.2] * 5000),
    ]
    invalid_rows = [
        (None, [9.0, 9.0]),
        (8, None),
        (9, [None, 1.0]),
        (10, [math.nan, 1.0]),
        (11, [-math.inf, 1.0]),
    ]
    df = cluttered(
        VECTOR_SCHEMA, valid_rows + invalid_rows + valid_rows[:2] + [(1, [0.0, 7.0])]
    )
    assert_rows_equal(
        top_inner_products(df, df).drop("share_read"),
        list(top_k_brute_force(valid_rows, valid_rows, 5)),
    )
    assert_rows_equal(top_inner_products(df.limit(0), df), [])
    assert_rows_equal(top_inner_products(df, df.limit(0)), [])


@pytest.mark.parametrize("large", [2.0**28 + 1, 2.0**45 + 1])
def test_scores_stay_exact_beyond_double_precision(table, large):
    queries = [(0, [large, large, 1.0])]
    vectors = [
        (vec_id, [large, -large, float(vec_id % 5)]) for vec_id in range(1, 30)
    ] + [(30, [3.0, 0.0, 1.0])]
    result = top_inner_products(
        table(VECTOR_SCHEMA, *queries), table(VECTOR_SCHEMA, *vectors), k=3, scale=1
    )
    assert_rows_equal(
        result.drop("share_read"), list(top_k_brute_force(queries, vectors, 3, scale=1))
    )


def test_top_matches_job_agrees_with_brute_force_and_sql(spark, corpus_dir):
    vectors = list(
        load(corpus_dir, "embeddings")[["vec_id", "embedding"]].itertuples(index=False)
    )
    result = top_matches(spark, corpus_dir)
    assert_rows_equal(
        result,
        list(
            top_k_brute_force(
                [row for row in vectors if row.vec_id % 50 == 0], vectors, 5
            )
        ),
    )
    columns, expected = run_sql(corpus_dir, TOP_MATCHES_SQL)
    assert result.columns == columns
    assert_rows_equal(result, expected)


@settings(deadline=None, max_examples=300)
@given(st.data(), st.integers(1, 40), st.integers(1, 7))
def test_pruning_keeps_top_k_rows_at_or_above_threshold(data, n_rows, k):
    vectors, queries = (
        data.draw(arrays(int, (n, 3), elements=st.integers(-5, 5))) for n in (n_rows, 4)
    )
    thresholds = data.draw(arrays(int, 4, elements=st.integers(-40, 40)))
    top_rows, scores, _ = find_top_k_rows(
        make_list_reader(vectors), queries, k, thresholds
    )
    for rows, actual_scores, exact_scores, threshold in zip(
        top_rows, scores, queries @ vectors.T, thresholds, strict=True
    ):
        expected = np.argsort(-exact_scores, stable=True)[:k]
        assert (
            rows[actual_scores >= threshold].tolist()
            == expected[exact_scores[expected] >= threshold].tolist()
        )


def test_high_score_thresholds_terminate_scan_earlier():
    rng = np.random.default_rng(0)
    vectors = rng.normal(0, 30, (2000, 8)).round()
    queries = rng.normal(0, 30, (50, 8)).round()
    high_thresholds = 2 * (queries @ vectors.T).max(axis=1)
    read_with_thresholds, read_without_thresholds = (
        find_top_k_rows(make_list_reader(vectors), queries, 5, thresholds)[2].mean()
        for thresholds in (high_thresholds, None)
    )
    assert read_with_thresholds < 0.6 < read_without_thresholds


def test_incremental_search_matches_full_search(cluttered, no_broadcast):
    rows = list(
        enumerate(
            np.random.default_rng(3).integers(-2, 3, (240, 4)).astype(float).tolist()
        )
    )
    queries_df = cluttered(VECTOR_SCHEMA, rows[::20])
    result = None
    for batch in (rows[238:], rows[120:238], [], rows[:120], [(-1, [0.0] * 4)]):
        result = top_inner_products(
            queries_df, cluttered(VECTOR_SCHEMA, batch), block_cells=200, earlier=result
        )
        result = cluttered(result.schema, result.collect())
    assert_rows_equal(
        result.select("query_id", "rank", "vec_id", "score"),
        top_k_brute_force(rows[::20], [*rows, *batch], 5),
    )
