"""Ensemble blending and voting over precomputed scores, with one input row per case and model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.names import column
from tablewright.functions.numeric import class_at, is_complete, argmax_index
from tablewright.operators.ranking import exact_quantiles
from tablewright.runtime import (
    collect_bounded,
    materialize_bounded,
    create_local_dataframe,
)

MODEL_COL = "model"
# Vote shares within this tolerance count as tied, since they differ only by floating-point summation order.
TIE_TOLERANCE = 1e-12


def compute_member_weights(validation: DataFrame, score_col: str) -> DataFrame:
    """Return the median finite validation score per ``model`` as ``member_weight``, keeping only positive weights."""
    medians = exact_quantiles(validation, score_col, [0.5], [MODEL_COL])
    positive_weights = [
        (model, median) for (model,), (median,) in medians.items() if median > 0
    ]
    return create_local_dataframe(
        validation.sparkSession,
        positive_weights,
        f"{MODEL_COL} string, member_weight double",
    )


def find_models_without_scores(scores: DataFrame, score_col: str) -> list[str]:
    """Return the models whose ``score_col`` is null in every row."""
    unscored_models = (
        scores.groupBy(MODEL_COL)
        .agg(F.count(column(score_col)).alias("given"))
        .filter(F.col("given") == 0)
    )
    return sorted(collect_bounded(unscored_models, "models")[MODEL_COL].to_pylist())


def _weighted_means_per_case(
    scores: DataFrame,
    weights: DataFrame,
    case_col: str,
    score_col: str,
    terms: list[Column],
) -> DataFrame:
    """Compute ``n_members`` and the weighted ``means`` of ``terms`` per case, over members with complete scores."""
    member_weights = F.broadcast(materialize_bounded(weights, "models"))
    valid_scores = scores.filter(is_complete(score_col, len(terms))).join(
        member_weights, MODEL_COL
    )
    n_members = F.count("*")
    weight = F.col("member_weight")
    # With a single member, return its scores directly to avoid rounding error.
    means = [
        F.when(n_members == 1, F.max(term)).otherwise(
            F.sum(weight * term) / F.sum(weight)
        )
        for term in terms
    ]
    return valid_scores.groupBy(column(case_col)).agg(
        n_members.cast("int").alias("n_members"), F.array(*means).alias("means")
    )


def blend_scores(
    scores: DataFrame,
    weights: DataFrame,
    classes: Sequence,
    case_col: str,
    score_col: str,
) -> DataFrame:
    """Return ``n_members`` and the weighted mean of the members' probabilities or margins for each case.

    Weights are renormalized over the members available for each case, so a missing model does not shrink the result.
    """
    class_scores = [column(score_col)[k] for k in range(len(classes))]
    return _weighted_means_per_case(
        scores, weights, case_col, score_col, class_scores
    ).withColumnRenamed("means", score_col)


def weighted_vote(
    scores: DataFrame,
    weights: DataFrame,
    classes: Sequence,
    case_col: str,
    score_col: str = "probability",
) -> DataFrame:
    """Return ``n_voters``, the ``prediction`` with the highest total weight and its ``vote_share`` for each case.

    Uses hard voting: each model gives its full weight to its top class. All ties go to the first class listed.
    """
    one_hot_votes = [(F.col("_top") == k).cast("double") for k in range(len(classes))]
    vote_shares = _weighted_means_per_case(
        scores.withColumn("_top", argmax_index(score_col)),
        weights,
        case_col,
        score_col,
        one_hot_votes,
    )
    is_max_share = F.array(
        *[
            F.col("means")[k] >= F.array_max("means") - TIE_TOLERANCE
            for k in range(len(classes))
        ]
    )
    return vote_shares.select(
        column(case_col),
        F.col("n_members").alias("n_voters"),
        class_at(F.array_position(is_max_share, True).cast("int") - 1, classes).alias(
            "prediction"
        ),
        F.array_max("means").alias("vote_share"),
    )
