"""Selective classification: abstain on low-confidence predictions and measure the accuracy/coverage trade-off."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.evaluation.metrics import filter_evaluable_rows
from tablewright.functions.names import columns, deduplicate_names
from tablewright.functions.numeric import (
    class_at,
    class_index,
    complete_or_null,
    prevent_inlining,
    argmax_class,
    argmax_index,
)
from tablewright.models.base import ID, Classifier, TrainingSet
from tablewright.operators.splitting import mark_test_rows, split_by_test_flag
from tablewright.runtime import materialize_bounded

log = logging.getLogger(__name__)

UNCLASSIFIED = "unclassified"


def default_threshold(classes: Sequence) -> float:
    """Return twice the random-guess probability. For two classes this is 1, so no row is classified."""
    return 2 / len(classes)


def get_preferred_score_col(scored: DataFrame, prefix: str = "") -> str:
    """Return the name of the model's probability column, falling back to its margin column."""
    for name in (f"{prefix}probability", f"{prefix}margin"):
        if name in scored.columns:
            return name
    raise ValueError("The classifier gives neither probabilities nor margins")


def classify_or_abstain(
    scored: DataFrame, classes: Sequence, threshold: float | None = None
) -> DataFrame:
    """Add ``top_probability``, ``classified`` and ``prediction``. The prediction is null unless the top probability
    is strictly above the threshold. All three are null for rows without one finite probability per class.
    """
    threshold = default_threshold(classes) if threshold is None else threshold
    top_probability = prevent_inlining(
        F.array_max(complete_or_null("probability", len(classes)))
    )
    is_confident = F.col("top_probability") > threshold
    return scored.withColumn("top_probability", top_probability).withColumns(
        {
            "classified": is_confident,
            "prediction": F.when(is_confident, argmax_class("probability", classes)),
        }
    )


def confusion_counts(
    scored: DataFrame,
    classes: Sequence,
    threshold: float | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``n_rows`` per ``predicted`` class (or 'unclassified') and ``actual`` class. Supports streaming."""
    rows = classify_or_abstain(
        filter_evaluable_rows(scored, classes), classes, threshold
    )
    predicted = F.coalesce(
        F.col("prediction").cast("string"), F.lit(UNCLASSIFIED)
    ).alias("predicted")
    return rows.groupBy(*columns(by), predicted, F.col("label").alias("actual")).agg(
        F.count("*").alias("n_rows")
    )


def _count_above_thresholds(
    scored: DataFrame, classes: Sequence, thresholds: Sequence[float], by: Sequence[str]
) -> DataFrame:
    """Count total rows and rows ``above`` each threshold, per group, predicted class and label."""
    rows = filter_evaluable_rows(scored, classes).select(
        *columns(by),
        argmax_index("probability").alias("said"),
        class_index("label", classes).alias("actual"),
        F.array_max("probability").alias("top"),
    )
    counts_above = F.array(
        *[F.count_if(F.col("top") > float(threshold)) for threshold in thresholds]
    )
    return rows.groupBy(*columns(by), "said", "actual").agg(
        F.count("*").alias("n"), counts_above.alias("above")
    )


def _aggregate_by_threshold(
    counts: DataFrame,
    thresholds: Sequence[float],
    by: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Aggregate ``counts`` to one row per group and threshold, including any per-group ``extra_aggs``."""
    counts_above = F.col("above")
    is_correct = F.col("said") == F.col("actual")
    threshold_stats = [
        F.struct(
            F.lit(float(threshold)).alias("threshold"),
            F.sum(counts_above[index]).alias("n_classified"),
            F.sum(F.when(is_correct, counts_above[index]).otherwise(0)).alias(
                "n_correct"
            ),
        )
        for index, threshold in enumerate(thresholds)
    ]
    totals = counts.groupBy(columns(by)).agg(
        *extra_aggs,
        F.sum("n").alias("n_rows"),
        F.array(*threshold_stats).alias("steps"),
    )
    rates = F.transform(
        "steps", lambda step: F.try_divide(step["n_correct"], step["n_classified"])
    ).alias("rates")
    exploded = totals.filter(F.col("n_rows") > 0).select(
        "*", rates, F.posexplode("steps").alias("position", "step")
    )
    threshold_no = F.col("position") + 1
    return exploded.select(
        *columns(totals.columns[:-2]),
        threshold_no.alias("threshold_no"),
        "step.threshold",
        "n_rows",
        "step.n_classified",
        "step.n_correct",
        F.get("rates", "position").alias("rate"),
        (F.col("step.n_correct") / F.col("n_rows")).alias("rate_all"),
        (
            threshold_no
            == F.coalesce(F.array_position("rates", F.array_max("rates")), F.lit(1))
        ).alias("is_best"),
    )


def threshold_sweep(
    scored: DataFrame,
    classes: Sequence,
    thresholds: Sequence[float] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count the classified and correctly classified rows at each threshold in a single scan.

    ``rate`` is the accuracy on classified rows and ``rate_all`` on all rows. ``is_best`` marks the
    highest ``rate``; ties go to the first threshold listed.
    """
    log.info(
        "A blind guess among %d classes is right at a rate of %.4f",
        len(classes),
        1 / len(classes),
    )
    thresholds = thresholds or [default_threshold(classes)]
    return _aggregate_by_threshold(
        _count_above_thresholds(scored, classes, thresholds, by), thresholds, by
    )


def _build_confusion_matrices(
    scored: DataFrame, classes: Sequence, thresholds: Sequence[float], by: Sequence[str]
) -> DataFrame:
    """Return the sweep metrics and ``counts`` by actual class, per group, threshold and ``predicted`` value."""
    # The collected list is bounded: each group has at most one row per pair of classes.
    pair_counts = F.collect_list(F.struct("said", "actual", "n", "above")).alias(
        "tallies"
    )
    sweep = _aggregate_by_threshold(
        _count_above_thresholds(scored, classes, thresholds, by),
        thresholds,
        by,
        pair_counts,
    )
    cells = sweep.select("*", F.inline("tallies")).withColumn(
        "sure", F.element_at("above", F.col("threshold_no"))
    )
    outcomes = F.stack(
        F.lit(2), "said", "sure", F.lit(None), F.col("n") - F.col("sure")
    ).alias("outcome", "cell")
    cells = cells.select("*", outcomes).filter(F.col("cell") > 0)

    predicted = F.coalesce(
        class_at("outcome", classes).cast("string"), F.lit(UNCLASSIFIED)
    ).alias("predicted")
    counts = [
        F.sum(F.when(F.col("actual") == k, F.col("cell")).otherwise(0))
        for k in range(len(classes))
    ]
    sweep_cols = [
        "threshold_no",
        "threshold",
        "rate",
        "n_rows",
        "n_classified",
        "is_best",
    ]
    return cells.groupBy(*columns(by), predicted, *sweep_cols).agg(
        F.array(*counts).alias("counts")
    )


def _select_best_matrix(
    matrices: DataFrame, classes: Sequence, by: Sequence[str]
) -> DataFrame:
    names = deduplicate_names(f"actual_{label}" for label in classes)
    counts = [F.col("counts")[k].alias(name) for k, name in enumerate(names)]
    best = matrices.filter(F.col("is_best"))
    return best.select(
        *columns(by),
        "predicted",
        "threshold",
        "rate",
        "n_rows",
        "n_classified",
        *counts,
    )


def confusion_matrix(
    scored: DataFrame,
    classes: Sequence,
    thresholds: Sequence[float] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the confusion matrix at the best threshold from :func:`threshold_sweep`, including abstentions.

    There is one row per ``predicted`` value, with an ``actual_<class>`` count per class and the group's ``threshold``,
    ``rate``, ``n_rows`` and ``n_classified``. Threshold selection and counting share a single scan.
    """
    thresholds = thresholds or [default_threshold(classes)]
    return _select_best_matrix(
        _build_confusion_matrices(scored, classes, thresholds, by), classes, by
    )


@dataclass(frozen=True)
class ThresholdReport:
    """``cells`` has ``n_rows`` per threshold, ``predicted`` and ``actual``; ``best`` is a :func:`confusion_matrix`."""

    cells: DataFrame
    best: DataFrame


def fit_and_sweep(
    examples: DataFrame,
    classifier: Classifier,
    thresholds: Sequence[float] | None = None,
    test_share: float = 0.3,
    seed: int = 0,
) -> ThresholdReport:
    """Split the labelled rows, fit the classifier, and build a test-set confusion matrix per threshold in one scan."""
    labelled = TrainingSet(examples)
    train, test = split_by_test_flag(
        mark_test_rows(labelled.rows, ID, test_share, seed, portable=True)
    )
    model = classifier.fit(train)
    classes = labelled.classes
    # Classes that appear only in the test set get a probability of 0.
    class_probs = {
        label: F.col("probability")[k] for k, label in enumerate(model.classes)
    }
    scored = model.transform(test).withColumn(
        "probability",
        F.array(*[class_probs.get(label, F.lit(0.0)) for label in classes]),
    )
    matrices = materialize_bounded(
        _build_confusion_matrices(
            scored, classes, thresholds or [default_threshold(classes)], ()
        ),
        "confusion cells",
    )

    best = _select_best_matrix(matrices, classes, ())
    for summary in best.select("rate", "threshold", "n_classified", "n_rows").take(1):
        log.info(
            "Chance is %.4f; the best rate is %s, above %g, on %d of %d rows",
            1 / len(classes),
            *summary,
        )
    cells = matrices.select("*", F.posexplode("counts").alias("index", "cell")).select(
        "threshold_no",
        "threshold",
        "predicted",
        class_at("index", classes).alias("actual"),
        F.col("cell").alias("n_rows"),
        "n_classified",
        "rate",
        "is_best",
    )
    return ThresholdReport(cells, best)


@dataclass(frozen=True)
class ConfidenceFilterResult:
    """The rows that passed a confidence filter, with the row counts before and after filtering."""

    rows: DataFrame
    n_before: int
    n_after: int


def confident_rows(scored: DataFrame, threshold: float) -> ConfidenceFilterResult:
    """Keep rows whose ``certainty`` (top probability, falling back to top margin) is strictly above ``threshold``."""
    with_confidence = scored.withColumn(
        "certainty", prevent_inlining(F.array_max(get_preferred_score_col(scored)))
    )
    is_confident = F.col("certainty") > threshold
    n_before, n_after = with_confidence.agg(
        F.count("*"), F.count_if(is_confident)
    ).first()
    log.info("%d of %d rows have a certainty above %g", n_after, n_before, threshold)
    return ConfidenceFilterResult(
        with_confidence.filter(is_confident), n_before, n_after
    )
