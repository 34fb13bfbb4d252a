"""Accuracy, precision and log loss, each computed in a single aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tablewright.functions.names import column, columns
from tablewright.functions.numeric import (
    pairwise_sum,
    class_index,
    prevent_inlining,
    finite,
    is_complete,
)

METRICS = ("accuracy", "precision", "log_loss")
EPS = 1e-15


def filter_complete_scores(
    scored: DataFrame, score_col: str, n_classes: int
) -> DataFrame:
    """Keep rows with one finite score per class, without inlining the model's scoring expression into the filter."""
    return scored.withColumn(score_col, prevent_inlining(column(score_col))).filter(
        is_complete(score_col, n_classes)
    )


def filter_evaluable_rows(
    scored: DataFrame, classes: Sequence, score_col: str = "probability"
) -> DataFrame:
    """Keep rows that have a label in ``classes`` and one finite score per class."""
    return filter_complete_scores(
        scored.filter(F.col("label").isin(list(classes))), score_col, len(classes)
    )


def _accuracy_precision_aggregates(
    actual: Column, predicted: Column, n_rows: Column, n_classes: int
) -> tuple[Column, Column]:
    """Build aggregate expressions for accuracy and weighted precision from actual and predicted class indices."""

    def weighted_precision(k: int) -> Column:
        precision = F.try_divide(
            F.count_if((predicted == k) & (actual == k)), F.count_if(predicted == k)
        )
        return F.count_if(actual == k) * F.zeroifnull(precision)

    weighted_sum = pairwise_sum([weighted_precision(k) for k in range(n_classes)])
    return F.try_divide(F.count_if(actual == predicted), n_rows), F.try_divide(
        weighted_sum, n_rows
    )


def _row_log_loss(actual: Column, classes: Sequence, eps: float) -> Column:
    """Return the per-row log loss, or null if the class index is null or ``probability`` is incomplete."""
    if len(set(classes)) < 2:
        raise ValueError(f"Log loss needs at least two classes, not {list(classes)}")

    def clip_probability(index: Column | int) -> Column:
        return F.least(
            F.greatest(F.get("probability", index), F.lit(float(eps))), F.lit(1.0 - eps)
        )

    loss = -F.ln(
        clip_probability(actual)
        / pairwise_sum([clip_probability(k) for k in range(len(classes))])
    )
    return F.when(actual.isNotNull() & is_complete("probability", len(classes)), loss)


def accuracy_and_precision(
    predictions: DataFrame, classes: Sequence, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows``, ``accuracy`` and ``weighted_precision`` over rows with a non-null label and prediction.

    Per-class precision is weighted by support (the number of rows with that label), and is 0 for a class that is
    never predicted.
    """
    rows = predictions.filter(F.isnotnull("label") & F.isnotnull("prediction")).select(
        *columns(by),
        class_index("label", classes).alias("_actual"),
        class_index("prediction", classes).alias("_said"),
    )
    accuracy, precision = _accuracy_precision_aggregates(
        F.col("_actual"), F.col("_said"), F.count("*"), len(classes)
    )
    return rows.groupBy(columns(by)).agg(
        F.count("*").alias("n_rows"),
        accuracy.alias("accuracy"),
        precision.alias("weighted_precision"),
    )


def log_loss(
    scored: DataFrame,
    classes: Sequence,
    by: Sequence[str] = (),
    weight_col: str | None = None,
    eps: float = EPS,
) -> DataFrame:
    """Compute ``n_rows``, ``total_loss``, ``mean_loss`` and, over rows with a positive weight, ``weighted_loss``.

    Probabilities are clipped to ``[eps, 1 - eps]`` and renormalized to sum to 1. For binary classification,
    ``probability`` may be a scalar holding the probability of the second class. ``n_wrong_length`` counts the
    rows excluded because their array does not have one entry per class.
    """
    if not isinstance(scored.schema["probability"].dataType, ArrayType):
        scored = scored.withColumn(
            "probability", F.array(1 - F.col("probability"), "probability")
        )
    rows = scored.withColumn("_actual", class_index("label", classes)).withColumns(
        {
            "_loss": _row_log_loss(F.col("_actual"), classes, eps),
            "_weight": finite(weight_col) if weight_col else F.lit(1.0),
        }
    )
    weight = F.when((F.col("_weight") > 0) & F.isnotnull("_loss"), F.col("_weight"))
    return rows.groupBy(columns(by)).agg(
        F.count("_loss").alias("n_rows"),
        F.sum("_loss").alias("total_loss"),
        F.avg("_loss").alias("mean_loss"),
        (F.sum(F.col("_loss") * weight) / F.sum(weight)).alias("weighted_loss"),
        F.count_if(F.array_size("probability") != len(classes)).alias("n_wrong_length"),
    )


def metric_aggregate(classes: Sequence, metric: str) -> Column:
    """Return one of :data:`METRICS` as an expression for use alongside other aggregates. Ignores unlabelled rows."""
    if metric not in METRICS:
        raise ValueError(f"Unknown metric {metric!r}; choose from {METRICS}")
    if metric == "log_loss":
        return F.avg(_row_log_loss(class_index("label", classes), classes, EPS))
    is_evaluable = F.isnotnull("label") & F.isnotnull("prediction")
    actual, predicted = (
        F.when(is_evaluable, class_index(name, classes))
        for name in ("label", "prediction")
    )
    accuracy, precision = _accuracy_precision_aggregates(
        actual, predicted, F.count_if(is_evaluable), len(classes)
    )
    return accuracy if metric == "accuracy" else precision


def compute_metric_by_group(
    scored: DataFrame, classes: Sequence, metric: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute one of :data:`METRICS` per group and return it in the ``score`` column."""
    if metric not in METRICS:
        raise ValueError(f"Unknown metric {metric!r}; choose from {METRICS}")
    if metric == "log_loss":
        if "probability" not in scored.columns:
            raise ValueError("Log loss needs a model that gives probabilities")
        group_metrics = log_loss(scored, classes, by)
        metric_col = "mean_loss"
    else:
        group_metrics = accuracy_and_precision(scored, classes, by)
        metric_col = "accuracy" if metric == "accuracy" else "weighted_precision"
    return group_metrics.select(*columns(by), column(metric_col).alias("score"))


def score_predictions(
    scored: DataFrame, classes: Sequence, metric: str
) -> float | None:
    """Compute one of :data:`METRICS` over the entire DataFrame. Return None if there are no valid rows."""
    return compute_metric_by_group(scored, classes, metric).first().score
