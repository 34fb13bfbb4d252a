"""Test embedding search jobs against brute-force nearest-neighbour search."""

from collections import Counter

import numpy as np
import pytest

from tablewright.models.base import as_examples
from tablewright.models.ensemble import EnsembleModel, VotingEnsemble
from tablewright.models.inverted_index import InvertedIndex
from tablewright.models.knn import NearestNeighbours, NeighboursModel
from tablewright.plans import classification, ensembles
from tablewright.plans.inputs import SEED
from tests.support import assert_close, load, to_pandas


@pytest.fixture
def usable(data_dir):
    df = load(data_dir, "embeddings").set_index("vec_id").sort_index()
    return df[
        [
            vector is not None and len(vector) == 64 and bool(np.isfinite(vector).all())
            for vector in df.embedding
        ]
    ]


def check_neighbours_and_get_recall(result, queries, candidates, k):
    """Validate each query's neighbours and their order, and return recall@k (the fraction within the true k-th distance)."""
    assert result.vec_id.tolist() == queries.index.repeat(k).tolist()
    matrix = np.vstack(candidates.embedding).astype(float)
    hits = 0
    for vec_id, neighbours in result.groupby("vec_id"):
        distances = np.linalg.norm(matrix - queries.embedding[vec_id], axis=1)
        assert (
            neighbours.place.tolist() == list(range(1, k + 1))
            and len(set(neighbours.neighbour_id) - {vec_id}) == k
        )
        assert_close(
            neighbours.distance,
            distances[
                [
                    candidates.index.get_loc(neighbour_id)
                    for neighbour_id in neighbours.neighbour_id
                ]
            ],
        )
        assert neighbours.sort_values(
            ["distance", "neighbour_id"]
        ).place.is_monotonic_increasing
        hits += (
            neighbours.distance
            <= np.sort(distances[candidates.index != vec_id])[k - 1] + 1e-12
        ).sum()
    return hits / len(result)


def test_knn_classify_wide_predicts_majority_label_of_neighbours(
    spark, data_dir, usable, tmp_path
):
    result = to_pandas(
        classification.knn_classify_wide(spark, data_dir, str(tmp_path)),
        "vec_id",
        "place",
    )
    labelled = usable.dropna(subset="label")
    assert check_neighbours_and_get_recall(result, usable, labelled, 5) >= 0.9
    for _, neighbours in result.groupby("vec_id"):
        votes = Counter(labelled.label[neighbours.neighbour_id])
        assert set(neighbours.prediction) == {
            min(votes, key=lambda label: (-votes[label], label))
        }
    assert NeighboursModel.load(f"{tmp_path}/model").classes == sorted(
        set(labelled.label)
    )


def test_search_embeddings_finds_neighbours_for_every_hundredth_id(
    spark, data_dir, usable
):
    result = to_pandas(
        classification.search_embeddings(spark, data_dir), "vec_id", "place"
    )
    assert (
        check_neighbours_and_get_recall(
            result, usable[usable.index % 100 == 0], usable, 10
        )
        >= 0.9
    )
    assert result.n_candidates.between(10, len(usable) - 1).all()


def test_recall_curve_converges_to_exhaustive_search(spark, data_dir, usable):
    curve = to_pandas(
        classification.embedding_recall_curve(spark, data_dir), "n_probes"
    )
    assert curve.recall.is_monotonic_increasing and curve.recall.iloc[-1] == 1
    n_indexed = sum(
        min(count, 11) for count in Counter(map(tuple, usable.embedding)).values()
    )
    assert (
        curve.mean_candidates.iloc[-1] == n_indexed
        and (curve.recall >= curve.mean_candidates / n_indexed).all()
    )


def test_ensemble_fit_wide_indexed_knn_scores_are_close_to_exact_knn(
    spark, data_dir, usable, tmp_path
):
    scores = to_pandas(
        ensembles.ensemble_fit_wide(spark, data_dir, str(tmp_path)), "model", "round_no"
    )
    examples = as_examples(
        spark.read.parquet(f"{data_dir}/embeddings.parquet"),
        "vec_id",
        "embedding",
        n_features=64,
    )
    exact_scores = (
        VotingEnsemble({"knn": NearestNeighbours()}, seed=SEED)
        .fit(examples)
        .members["knn"]
        .scores
    )
    assert scores.cv_score[scores.model == "knn"].tolist() == pytest.approx(
        exact_scores, abs=0.03
    )

    model = EnsembleModel.load(f"{tmp_path}/model")
    assert isinstance(model.members["knn"].model.examples, InvertedIndex)
    assert model.transform(examples).dropna(subset="prediction").count() == len(usable)
