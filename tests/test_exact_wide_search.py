"""Test exact high-dimensional nearest-neighbour search against brute force."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tablewright.models import inverted_index, knn
from tablewright.models.centres import Centroids
from tablewright.models.inverted_index import InvertedIndex
from tablewright.models.knn import NearestNeighbours, NeighboursModel
from tablewright.models.tuning import GridSearch
from tests.support import assert_rows_equal, make_labelled_df, to_pandas
from tests.test_inverted_index import euclidean_distances, make_clustered_vectors


def get_neighbour_ids(results):
    return [
        [neighbour["id"] for neighbour in neighbours]
        for neighbours in results.neighbours
    ]


@settings(deadline=None, max_examples=300)
@given(
    arrays(int, (40, 3), elements=st.integers(-4, 4)),
    st.sampled_from([0, 1e9]),
    st.sampled_from([0.1, 1, 1e100]),
)
def test_pruning_keeps_all_lists_with_vectors_within_radius(grid, shift, scale):
    centroids, queries, vectors = np.split(grid * scale + shift, [8, 14])
    list_ids = Centroids(centroids).nearest(vectors)
    distances = np.array([euclidean_distances(vectors, query) for query in queries])
    radii = np.sort(distances)[:, 2]
    candidate_pairs = set(
        zip(
            *Centroids(centroids, np.isin(np.arange(8), list_ids)).within_reach(
                queries, radii
            )
        )
    )
    assert {
        (query, list_ids[row])
        for query, row in np.argwhere(distances <= radii[:, None])
    } <= candidate_pairs
    assert {list_id for _, list_id in candidate_pairs} <= set(list_ids)


def test_exact_search_finds_true_neighbours_of_clustered_vectors_with_few_candidates(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(inverted_index, "TILE_CELLS", 1 << 16)
    vectors = make_clustered_vectors(6000)[0]
    queries = make_clustered_vectors(200, seed=1)[0]
    index = InvertedIndex.build(make_labelled_df(spark, vectors), k=5)
    results = to_pandas(index.search_exactly(make_labelled_df(spark, queries)), "id")
    assert get_neighbour_ids(results) == [
        np.argsort(euclidean_distances(vectors, query))[:5].tolist()
        for query in queries
    ]
    assert results.n_candidates.mean() < len(vectors) / 8


def test_extended_index_resolves_ties_and_duplicate_vectors_by_lowest_id(spark):
    vectors = 1e6 + np.random.default_rng(0).integers(2, size=(300, 20))
    vectors[::3] = vectors[0]
    df = make_labelled_df(spark, vectors)
    index = InvertedIndex.build(df.where("id >= 100"), k=4).extended(
        df.where("id < 100")
    )
    rankings = [
        np.argsort(euclidean_distances(vectors, query), stable=True)
        for query in vectors
    ]
    expected = [
        ranking[ranking != query_id][:4].tolist()
        for query_id, ranking in enumerate(rankings)
    ]
    assert (
        get_neighbour_ids(to_pandas(index.search_exactly(df, exclude_self=True), "id"))
        == expected
    )


def test_incomplete_queries_get_no_neighbours_and_small_index_returns_all_rows(
    spark, table
):
    index = InvertedIndex.build(make_labelled_df(spark, [[0, 0], [3, 4]]), k=5)
    query_df = table(
        "id long, features array<double>",
        (0, [0.0, 0.0]),
        (7, [3.0, 3.0]),
        (8, None),
        (9, [1.0]),
    )
    result_df = index.search_exactly(query_df, exclude_self=True)
    assert result_df.columns == ["id", "features", "neighbours", "n_candidates"]
    assert get_neighbour_ids(to_pandas(result_df, "id")) == [[1], [1, 0], [], []]
    assert index.search_exactly(query_df.limit(0)).isEmpty()


def test_high_dimensional_knn_matches_cell_search_predictions_and_cv_scores(
    spark, tmp_path, monkeypatch
):
    vectors, cluster_ids = make_clustered_vectors(400, width=20)
    df = make_labelled_df(spark, vectors, (cluster_ids + (vectors[:, 0] > 0)) % 3)
    grid = {"k": [1, 7]}
    NearestNeighbours().fit(df).save(f"{tmp_path}/model")
    model = NeighboursModel.load(f"{tmp_path}/model")
    accuracies = GridSearch(NearestNeighbours(), grid).fit(df).accuracies
    assert isinstance(model.examples, InvertedIndex)

    monkeypatch.setattr(knn, "MAX_CELL_FEATURES", 20)
    assert_rows_equal(
        model.transform(df), NearestNeighbours().fit(df).transform(df).collect()
    )
    assert GridSearch(NearestNeighbours(), grid).fit(df).accuracies == pytest.approx(
        accuracies
    )
