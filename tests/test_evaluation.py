from dataclasses import dataclass

import pytest
from pyspark.sql import functions as F

from tablewright.evaluation import abstention, lift, metrics
from tablewright.evaluation.surfaces import resolve_classifiers, fit_surfaces, mesh_grid
from tablewright.functions.numeric import argmax_class
from tablewright.models.base import ClassifierModel
from tablewright.models.ensemble import EnsembleModel, Member
from tablewright.models.gaussian import LinearDiscriminant
from tablewright.models.svm import SupportVectorMachine
from tests.support import assert_close, assert_rows_equal, make_labelled_df

CLASSES = ["a", "b", "c"]


@pytest.fixture
def scored(table):
    probs = [
        [0.8, 0.1, 0.1],
        [0.6, 0.3, 0.1],
        [0.1, 0.7, 0.2],
        [0.4, 0.4, 0.2],
        [0.05, 0.05, 0.9],
        [0.5, 0.3, 0.2],
    ]
    return table(
        "id long, label string, probability array<double>",
        *zip(range(6), "abbcca", probs),
    )


@dataclass(eq=False)
class ConstantScoreModel(ClassifierModel):
    scores: dict

    def add_scores(self, df):
        return df.withColumns(
            {name: F.lit(value) for name, value in self.scores.items()}
        )


def test_threshold_sweep(scored, reports):
    expected = [
        (1, 0.3, 6, 6, 4, 4 / 6, 4 / 6, False),
        (2, 0.5, 6, 4, 3, 0.75, 0.5, False),
        (3, 0.65, 6, 3, 3, 1.0, 0.5, True),
        (4, 0.75, 6, 2, 2, 1.0, 2 / 6, False),
        (5, 0.9, 6, 0, 0, None, 0.0, False),
    ]
    assert_rows_equal(
        abstention.threshold_sweep(scored, CLASSES, [row[1] for row in expected]),
        expected,
    )
    assert (
        abstention.threshold_sweep(scored, CLASSES).first().threshold == 2 / 3
        and "0.3333" in reports.text
    )


def test_confusion_matrix_at_best_threshold(scored):
    matrix = abstention.confusion_matrix(scored, CLASSES, [0.9, 0.5, 0.65])
    cells = {"a": (1, 0, 0), "b": (0, 1, 0), "c": (0, 0, 1), "unclassified": (1, 1, 1)}
    assert_rows_equal(
        matrix,
        [(predicted, 0.65, 1.0, 6, 3, *counts) for predicted, counts in cells.items()],
    )
    assert_rows_equal(
        abstention.confusion_matrix(scored, CLASSES, [0.95, 1]),
        [("unclassified", 0.95, None, 6, 0, 2, 2, 2)],
    )


def test_accuracy_and_weighted_precision(scored):
    predictions_df = scored.withColumn(
        "prediction", argmax_class("probability", CLASSES)
    )
    assert_rows_equal(
        metrics.accuracy_and_precision(predictions_df, CLASSES), [(6, 4 / 6, 5 / 6)]
    )
    with pytest.raises(ValueError, match="Unknown metric"):
        metrics.score_predictions(predictions_df, CLASSES, "recall")


def test_log_loss_with_array_and_scalar_probabilities(table):
    scalar_df = table(
        "label int, probability double", (1, 0.9), (0, 0.1), (0, 0.2), (1, 0.65)
    )
    halved_probs = F.array((1 - F.col("probability")) / 2, F.col("probability") / 2)
    unnormalized_df = scalar_df.select("label", halved_probs.alias("probability"))
    for df in (scalar_df, unnormalized_df):
        assert metrics.score_predictions(df, [0, 1], "log_loss") == pytest.approx(
            0.216162, abs=1e-6
        )
    assert_rows_equal(
        metrics.log_loss(unnormalized_df, [0, 1, 2]), [(0, None, None, None, 4)]
    )
    with pytest.raises(ValueError, match="two classes"):
        metrics.log_loss(scalar_df, [1])


def test_lift_targets_highest_scores(scored):
    lift_df = lift.exact_lift(
        lift.build_target_scores(scored, CLASSES, ["a"], "probability", "id"),
        [0.1, 0.5, 1.0],
    )
    assert_rows_equal(
        lift_df,
        [
            ("a", 0.1, 0, 0, 1 / 3, None),
            ("a", 0.5, 3, 2, 1 / 3, 2.0),
            ("a", 1.0, 6, 2, 1 / 3, 1.0),
        ],
    )


def test_lift_from_binary_margins_covers_both_classes(spark):
    df = make_labelled_df(spark, [[x] for x in range(20)], [x >= 10 for x in range(20)])
    lift_df = lift.classifier_lift(
        df, {"svm": SupportVectorMachine()}, portions=[0.25], test_share=None
    )
    assert_rows_equal(lift_df.select("target", "lift"), [(0, 2.0), (1, 2.0)])
    models = {"lda": LinearDiscriminant().fit(df)}
    assert (
        lift.classifier_lift(
            df, models, [1], [0.25], test_share=None, lowest_first=True
        )
        .first()
        .lift
        == 0
    )
    with pytest.raises(ValueError, match="target class 7"):
        lift.classifier_lift(df, {"lda": LinearDiscriminant()}, [7])
    with pytest.raises(ValueError, match="neither probabilities nor margins"):
        lift.classifier_lift(
            df, {"bare": ConstantScoreModel([0, 1], {"prediction": 0})}, test_share=None
        )


def test_confidence_falls_back_to_margins(table):
    result = abstention.confident_rows(
        table("id int, margin array<double>", (1, [2, -2]), (2, [-1, 1])), 1
    )
    assert (result.n_before, result.n_after, result.rows.first().id) == (2, 1, 1)


def test_hard_vote_can_differ_from_soft_vote(table):
    scores = {
        "x": {"prediction": "a", "probability": [0.9, 0.1], "margin": [2.0, -2.0]},
        "y": {"prediction": "b", "probability": [0.4, 0.6], "margin": [-0.5, 0.5]},
        "z": {"prediction": "b", "probability": [0.45, 0.55]},
    }
    members = {
        name: Member(ConstantScoreModel(["a", "b"], outputs), {}, [], [])
        for name, outputs in scores.items()
    }
    df = table("id int, label string", (1, "a"))
    model = EnsembleModel(["a", "b"], members, {"x": 0.45, "y": 0.3, "z": 0.25})
    row = model.transform(model.transform(df)).first()
    assert row.prediction == "b" and model.score(df) == 0
    assert_close(
        [*row.probability, *row.margin, model.score(df, "log_loss")],
        [0.6375, 0.3625, 1, -1, 0.450201],
        1e-6,
    )
    assert (
        EnsembleModel(["a", "b"], members, {"x": 0.5, "y": 0.25, "z": 0.25})
        .transform(df)
        .first()
        .prediction
        == "a"
    )


def test_mesh_grid_excludes_upper_bounds(spark):
    mesh = mesh_grid(spark, (0.0, 1.0), (2.0, 2.6), 0.5).drop("id")
    assert_rows_equal(
        mesh, [(0, 0, 0.0, 2.0), (0, 1, 0.0, 2.5), (1, 0, 0.5, 2.0), (1, 1, 0.5, 2.5)]
    )


def test_unscaled_surfaces_with_string_ids_and_labels(spark):
    df = spark.range(200).select(
        F.col("id").cast("string").alias("key"),
        (F.col("id") % 20).alias("a.x"),
        (F.col("id") % 7).alias("b"),
        F.when(F.col("id") % 20 < 10, "lo").otherwise("hi").alias("y"),
    )
    surfaces = fit_surfaces(
        df, "key", ("a.x", "b"), "y", ["lda", "gnb"], scale=False, step=1
    )
    assert_rows_equal(
        surfaces.table()
        .filter((F.col("iy") == 0) & F.col("ix").isin(0, 19))
        .select("x1", "lda", "gnb"),
        [(-0.5, "lo", "lo"), (18.5, "hi", "hi")],
    )
    assert all(
        0 < score < 0.3 for score in surfaces.evaluate("log_loss").scores.values()
    )
    with pytest.raises(ValueError, match="Unknown classifiers"):
        resolve_classifiers(["forest"])


def test_mesh_size_is_logged_sets_partitions_and_is_validated_before_fit(
    spark, table, reports
):
    assert mesh_grid(spark, (0, 10_000), (0, 5_000), 1).rdd.getNumPartitions() == 50
    assert "10000 x 5000 = 50000000 points" in reports.text
    df = table(
        "n int, a double, b double, y int",
        (1, 0, 0, 0),
        (2, 1, 1, 1),
        (3, 99_999, 99_999, 1),
    )
    with pytest.raises(ValueError, match="exceeds 1,000,000"):
        fit_surfaces(
            df,
            "n",
            ("a", "b"),
            "y",
            {"never fitted": None},
            scale=False,
            max_mesh_points=10**6,
        )


@pytest.mark.parametrize("metric", metrics.METRICS)
def test_leaderboard_and_saved_surface_match_per_model_scoring(spark, tmp_path, metric):
    noisy_label = ((F.col("id") % 20 + F.col("id") % 9) / 10).cast("int").alias("y")
    df = spark.range(300).select(
        "id", (F.col("id") % 20).alias("a"), (F.col("id") % 7).alias("b"), noisy_label
    )
    surfaces = fit_surfaces(
        df, "id", ("a", "b"), "y", ["lda", "gnb"], scale=False, step=1
    )
    surface, scores = surfaces.evaluate(metric, path=f"{tmp_path}/points")
    mesh = surfaces.table().select(surface.columns).collect()
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/points/points=surface").select(surface.columns),
        mesh,
    )

    expected = []
    for name, model in surfaces.models.items():
        holdout_df = model.transform(surfaces.rows.filter(F.col("is_test")))
        expected_score = metrics.score_predictions(holdout_df, model.classes, metric)
        assert scores[name] == pytest.approx(expected_score)
        expected.append(
            (name, 210, 90, expected_score, sorted({point[name] for point in mesh}))
        )
    assert_rows_equal(surfaces.leaderboard(metric), expected)
