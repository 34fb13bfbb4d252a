import numpy as np
import pytest
from pyspark.sql import functions as F
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.models import neighbours, point_index
from tablewright.models.base import TrainingSet
from tablewright.models.knn import NearestNeighbours
from tablewright.models.tuning import bootstrap_folds
from tests import brute_force as plain
from tests.support import assert_close, make_labelled_df, to_pandas


@pytest.fixture(params=["broadcast", "partitioned"])
def either_way(request, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "200")
    if request.param == "partitioned":
        request.getfixturevalue("no_broadcast")


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 400),
    st.integers(1, 4),
    st.integers(1, 7),
    st.sampled_from([1, 4, 1000]),
)
def test_point_index_matches_brute_force(seed, n_points, n_dims, k, scale):
    rng = np.random.default_rng(seed)
    points, queries = (
        np.round(rng.standard_cauchy((n, n_dims)) * scale) + 1e9 * (seed % 2)
        for n in (n_points, 30)
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(point_index, "LEAF_POINTS", 8)
        index = point_index.PointIndex(points, k)
    expected_indices, expected_distances = plain.neighbours(points, queries, k)
    indices, distances = index.search(queries, None, slack=0)
    assert (indices[:, :n_points] == expected_indices).all() and (
        indices[:, n_points:] == -1
    ).all()
    assert_close(distances[:, :n_points], expected_distances, 1e-14)
    assert (
        index.search(queries, None, slack=0.5)[1][:, :n_points]
        <= 1.5 * expected_distances + 1e-9
    ).all()


def test_knn_join_is_exact_with_duplicate_points_skewed_queries_and_outliers(
    spark, either_way
):
    rng = np.random.default_rng(0)
    train = np.vstack([rng.normal(size=(2_000, 3)), np.ones((1_000, 3)), [[1e9, 0, 0]]])
    queries = np.vstack(
        [rng.normal(size=(300, 3)), rng.normal(1, 0.05, (3_000, 3)), [[-50, 50, 0]]]
    )
    train = rng.permutation(np.round(train * 16))
    queries = np.round(queries * 16)
    model = NearestNeighbours(k=4).fit(
        make_labelled_df(spark, train, np.zeros(len(train)))
    )
    neighbours_df = model.with_neighbours(make_labelled_df(spark, queries))
    result_pdf = to_pandas(
        neighbours_df.select("id", F.col("neighbours.id").alias("ids")), "id"
    )
    assert (np.vstack(result_pdf.ids) == plain.neighbours(train, queries, 4)[0]).all()


def test_approximate_search_is_independent_of_session_config_and_partitioning(
    spark, configure, monkeypatch
):
    points = np.random.default_rng(0).normal(size=(3_000, 6))
    df = make_labelled_df(spark, points, np.zeros(len(points)))

    def find_neighbour_ids(broadcast_threshold, n_cores):
        configure("spark.sql.autoBroadcastJoinThreshold", broadcast_threshold)
        monkeypatch.setattr(neighbours, "core_count", lambda spark: n_cores)
        result_df = (
            NearestNeighbours(slack=1.0)
            .fit(df.repartition(n_cores))
            .with_neighbours(df.repartition(n_cores))
        )
        return np.vstack(
            to_pandas(
                result_df.select("id", result_df["neighbours.id"].alias("ids")), "id"
            ).ids
        )

    ids = find_neighbour_ids("10m", 2)
    assert (ids == find_neighbour_ids("-1", 11)).all() and (
        ids != plain.neighbours(points, points, 5)[0]
    ).any()


def test_handles_fewer_than_k_training_rows_exact_matches_and_invalid_queries(
    spark, table, either_way
):
    train_df = make_labelled_df(spark, [[0.0], [2.0], [3.0]], [7, 1, 1])
    queries_df = table(
        "id long, features array<double>",
        (1, [0.0]),
        (2, [0.5]),
        (3, None),
        (4, [1.0, 2.0]),
    )
    for weighting, expected in {
        "uniform": [1, 1, np.nan, np.nan],
        "distance": [7, 7, np.nan, np.nan],
    }.items():
        scored_pdf = to_pandas(
            NearestNeighbours(5, weighting).fit(train_df).transform(queries_df), "id"
        )
        assert_close(scored_pdf.prediction, expected)
    assert_close(scored_pdf.probability[0], [0, 1])


def test_cross_validation_counts_bootstrap_duplicates_and_holds_out_validation_fold(
    spark, either_way
):
    rng = np.random.default_rng(1)
    features = np.round(rng.normal(size=(400, 2)) * 4)
    folds = bootstrap_folds(
        TrainingSet(
            make_labelled_df(
                spark, features, features[:, 0] + rng.normal(0, 3, 400) > 0
            )
        ),
        2,
        3,
        0,
    )
    accuracy = NearestNeighbours().cross_validate(folds, [{"k": 3}, {"k": 8}]).accuracy
    pdf = to_pandas(folds.rows, "resample", "id")
    pdf = pdf.loc[pdf.index.repeat(pdf.copies)]
    for (resample, fold), val_pdf in pdf.groupby(["resample", "fold"]):
        train_pdf = pdf[(pdf["resample"] == resample) & (pdf.fold != fold)]
        labels = train_pdf.label.to_numpy()[
            plain.neighbours(features[train_pdf.id], features[val_pdf.id], 8)[0]
        ]
        assert_close(
            accuracy[resample, :, fold],
            [
                np.mean(plain.majority_vote(labels[:, :k])[0] == val_pdf.label)
                for k in (3, 8)
            ],
        )
