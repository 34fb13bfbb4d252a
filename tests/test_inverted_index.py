"""Test the inverted index against brute-force search."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.models import inverted_index
from tablewright.models.centres import NearestNeighbourAccumulator
from tablewright.models.inverted_index import InvertedIndex, fit_centroids
from tablewright.models.knn import NearestNeighbours, NeighboursModel
from tablewright.models.tuning import GridSearch
from tests.support import assert_close, assert_rows_equal, make_labelled_df, to_pandas


def make_clustered_vectors(n_rows, width=48, seed=0):
    """Return embedding-like vectors from twelve approximately low-rank clusters, and their cluster IDs."""
    cluster_rng = np.random.default_rng(7)
    rng = np.random.default_rng(seed)
    centroids = cluster_rng.normal(size=(12, width))
    directions = cluster_rng.normal(size=(12, 6, width)) / 3
    cluster_ids = rng.integers(12, size=n_rows)
    offsets = np.einsum(
        "nd,ndw->nw", rng.normal(size=(n_rows, 6)), directions[cluster_ids]
    )
    return (
        centroids[cluster_ids] + offsets + rng.normal(size=(n_rows, width)) / 20,
        cluster_ids,
    )


def euclidean_distances(vectors, query):
    return np.linalg.norm(vectors - query, axis=1)


def check_neighbours_and_get_recall(results, queries, vectors, k):
    """Assert that each query has k distinct neighbours with correct distances, and return recall@k."""
    hits = 0
    for query, neighbours in zip(queries, results.neighbours, strict=True):
        ids = [neighbour["id"] for neighbour in neighbours]
        distances = euclidean_distances(vectors, query)
        assert len(set(ids)) == k
        assert_close(
            [neighbour["distance"] for neighbour in neighbours], distances[ids]
        )
        hits += np.count_nonzero(
            distances[ids] <= np.partition(distances, k - 1)[k - 1]
        )
    return hits / k / len(queries)


def test_inner_product_rounding_does_not_affect_ranking_at_large_offsets():
    vectors = 1e8 + np.random.default_rng(0).integers(3, size=(300, 20)) / 1024
    accumulator = NearestNeighbourAccumulator(
        vectors[:40], vectors, np.arange(300), k=4
    )
    for row_indices in np.array_split(np.arange(300)[::-1], 7):
        accumulator.compare(np.arange(40), row_indices, np.zeros(20))
    assert np.array_equal(
        accumulator.rows,
        [
            np.argsort(euclidean_distances(vectors, q), stable=True)[:4]
            for q in vectors[:40]
        ],
    )


def test_probing_all_lists_is_exact_across_shards_and_tiles(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(inverted_index, "TILE_CELLS", 4000)
    vectors = np.random.default_rng(1).integers(2, size=(900, 30)).astype(float)
    vectors[::3] = vectors[0]
    df = make_labelled_df(spark, vectors).repartition(3)
    index = InvertedIndex.build(df, 3, fit_centroids(df, sample_cells=60 * 30))
    assert (
        index.list_sizes.sum() == 600 + 4 and index.list_sizes.max() * 30 > 1.5 * 4000
    )

    results = to_pandas(index.search(df, exclude_self=True), "id")
    for query_id, neighbours in zip(results.id, results.neighbours, strict=True):
        expected_ids = [
            i
            for i in np.argsort(
                euclidean_distances(vectors, vectors[query_id]), stable=True
            )[:4]
            if i != query_id
        ]
        assert [neighbour["id"] for neighbour in neighbours] == expected_ids[:3]


def test_duplicates_are_capped_before_shuffle_and_plans_have_no_cross_join(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(
        inverted_index, "checkpoint", lambda df: df.explain() or df.checkpoint()
    )
    vectors_df = (
        make_labelled_df(spark, make_clustered_vectors(100)[0])
        .repartition(2)
        .checkpoint()
    )
    InvertedIndex.build(vectors_df, k=3).search(vectors_df).explain()
    plans = capsys.readouterr().out
    assert (
        "row_number(), 4, Partial" in plans
        and "Cartesian" not in plans
        and "NestedLoop" not in plans
    )


def test_recall_holds_for_unseen_queries_and_candidates_grow_sublinearly(spark):
    queries = make_clustered_vectors(300, seed=1)[0]
    mean_candidates = []
    for n_rows in (3000, 24_000):
        vectors = make_clustered_vectors(n_rows)[0]
        df = make_labelled_df(spark, vectors).checkpoint()
        results = to_pandas(
            InvertedIndex.build(df, k=5)
            .tuned(df, 0.95)
            .search(make_labelled_df(spark, queries)),
            "id",
        )
        assert check_neighbours_and_get_recall(results, queries, vectors, 5) >= 0.9
        mean_candidates.append(results.n_candidates.mean())
    assert (
        mean_candidates[1] < 4 * mean_candidates[0]
        and mean_candidates[1] < 0.03 * 24_000
    )


def test_single_probe_returns_k_neighbours_and_none_for_invalid_queries(spark, table):
    vectors = make_clustered_vectors(200, width=3)[0]
    index = replace(
        InvertedIndex.build(make_labelled_df(spark, vectors), k=40), n_probes=1
    )
    invalid_vectors = [None, [], [1.0], [1.0, None, 2.0], [1.0, math.nan, 2.0]]
    invalid_df = table(
        "id long, features array<double>, neighbours string",
        *[(None, v, "x") for v in invalid_vectors],
    )
    query_df = invalid_df.unionByName(
        table(invalid_df.schema, *[(None, [1e300, 0.0, 0.0], "x")] * 2)
    )
    assert_rows_equal(
        index.search(query_df, exclude_self=True).select(F.size("neighbours")),
        [(0,)] * 5 + [(40,)] * 2,
    )
    assert_rows_equal(index.tuned(invalid_df, 0.9).search(invalid_df.limit(0)), [])


def test_saved_model_scores_unseen_rows_independently_of_partitioning(spark, tmp_path):
    train_df = make_labelled_df(spark, *make_clustered_vectors(1500))
    test_df = make_labelled_df(spark, *make_clustered_vectors(200, seed=2))
    NearestNeighbours(k=3, recall=0.9).fit(train_df).save(f"{tmp_path}/model")
    loaded = NeighboursModel.load(f"{tmp_path}/model")
    assert loaded.classes == list(range(12)) and loaded.score(test_df) > 0.98
    refitted = NearestNeighbours(k=3, recall=0.9).fit(train_df.repartition(5))
    assert_rows_equal(
        refitted.with_neighbours(test_df.repartition(3)),
        loaded.with_neighbours(test_df).collect(),
    )


def test_returns_all_neighbours_when_fewer_than_k_rows(spark):
    df = make_labelled_df(spark, [[0.0, 0.0], [3.0, 4.0]], [1, 2])
    result_df = (
        NearestNeighbours(recall=0.9).fit(df).with_neighbours(df, exclude_self=True)
    )
    assert_rows_equal(
        result_df.select("neighbours.id", "neighbours.distance"),
        [([1], [5.0]), ([0], [5.0])],
    )


def test_approximate_knn_grid_search_scores_are_close_to_exact(spark):
    vectors = make_clustered_vectors(900)[0]
    df = make_labelled_df(spark, vectors, vectors[:, 0] > vectors[:, 1])
    grid = {"k": [1, 9]}
    exact_scores = GridSearch(NearestNeighbours(), grid).fit(df).accuracies
    assert GridSearch(NearestNeighbours(recall=0.97), grid).fit(
        df
    ).accuracies == pytest.approx(exact_scores, abs=0.015)
    assert max(exact_scores) < 0.98


def test_extended_index_finds_existing_and_appended_rows(spark, table):
    vectors = make_clustered_vectors(1200)[0]
    queries = make_clustered_vectors(60, seed=1)[0]
    df = make_labelled_df(spark, vectors)
    query_df = make_labelled_df(spark, queries)
    base_index = InvertedIndex.build(df.where(F.col("id") < 500), k=4)
    assert (
        base_index.extended(
            table("id long, features array<double>", (-1, [0.0]), (-2, None))
        )
        is base_index
    )

    extended_index = base_index.extended(df.where(F.col("id") >= 500))
    assert (
        extended_index.list_sizes.sum() == 1200
        and extended_index.centres is base_index.centres
    )
    assert (
        check_neighbours_and_get_recall(
            to_pandas(extended_index.search(query_df), "id"), queries, vectors, 4
        )
        == 1
    )
    results = to_pandas(extended_index.tuned(df, recall=0.97).search(query_df), "id")
    assert (
        check_neighbours_and_get_recall(results, queries, vectors, 4) >= 0.9
        and results.n_candidates.mean() < 300
    )
