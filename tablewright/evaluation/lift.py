"""Lift: the rate of a class among its top-scoring rows, relative to its base rate."""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.evaluation.abstention import get_preferred_score_col
from tablewright.evaluation.metrics import filter_complete_scores
from tablewright.functions.names import column, columns
from tablewright.functions.numeric import all_finite, class_at, is_finite
from tablewright.models.base import (
    FEATURES,
    ID,
    LABEL,
    Classifier,
    ClassifierModel,
    TrainingSet,
    as_examples,
    add_model_predictions,
)
from tablewright.operators.cleaner import CleaningRules, TableCleaner
from tablewright.operators.joins import attach_group_values
from tablewright.operators.ranking import rank_rows, value_band
from tablewright.operators.splitting import mark_test_rows, split_by_test_flag
from tablewright.runtime import (
    cached,
    collect_tuples,
    run_concurrently,
    create_local_dataframe,
)
from tablewright.sources.workspace import checkpoint
from tablewright.stages import Fitted

log = logging.getLogger(__name__)

TARGET_COL = "target"
SKETCH_ACCURACY = 10_000
BANDS_PER_LOG_UNIT = 512
MAX_BANDS = 2_000_000


def curve_portions(n_points: int = 50) -> list[float]:
    """Return evenly spaced portions starting at 1%, e.g. 1%, 3%, ..., 99% for 50 points."""
    return [min((step * 100 / n_points + 1) / 100, 1.0) for step in range(n_points)]


def _get_target_index(target: object, classes: Sequence) -> int:
    if target not in classes:
        raise ValueError(
            f"The target class {target!r} is not among the classes {list(classes)}"
        )
    return classes.index(target)


def build_target_scores(
    scored: DataFrame,
    classes: Sequence,
    targets: Sequence,
    score_col: str,
    id_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Build the input for the lift functions: ``id``, ``score`` and ``hit`` per row and ``target`` class."""
    valid_rows = filter_complete_scores(
        scored.filter(F.isnotnull(LABEL)), score_col, len(classes)
    )
    target_scores = F.posexplode(
        F.array(
            *[
                column(score_col)[_get_target_index(target, classes)]
                for target in targets
            ]
        )
    )
    rows = valid_rows.select(
        *columns(by),
        column(id_col).alias(ID),
        LABEL,
        target_scores.alias(TARGET_COL, "score"),
    )
    with_target_class = rows.withColumn(TARGET_COL, class_at(TARGET_COL, targets))
    return with_target_class.withColumn("hit", F.col(LABEL) == F.col(TARGET_COL)).drop(
        LABEL
    )


class _ScoreBands(NamedTuple):
    """One group's score bands in descending score order, with cumulative row and hit counts starting at 0."""

    numbers: Sequence[int]
    rows: np.ndarray
    hits: np.ndarray

    def targeted(self, portions: Sequence[float]) -> np.ndarray:
        return np.floor(np.multiply(portions, self.rows[-1])).astype(np.int64)


def _count_bands(rows: DataFrame, keys: Sequence[str]) -> dict[tuple, _ScoreBands]:
    counts = rows.groupBy(*columns(keys), "band").agg(F.count("*"), F.count_if("hit"))
    bands_by_group = defaultdict(list)
    for *group, band, size, hits in collect_tuples(counts, "groups", MAX_BANDS):
        bands_by_group[tuple(group)].append((band, size, hits))

    def accumulate_counts(bands: list[tuple]) -> _ScoreBands:
        band_numbers, sizes, hits = zip(*sorted(bands))
        return _ScoreBands(band_numbers, np.cumsum([0, *sizes]), np.cumsum([0, *hits]))

    return {group: accumulate_counts(bands) for group, bands in bands_by_group.items()}


class _BandCutoff(NamedTuple):
    """A cutoff inside a band: the portion at index ``point`` includes the band's first ``rest`` rows."""

    point: int
    rest: int


def _count_hits_in_cutoff_bands(
    rows: DataFrame, keys: Sequence[str], cutoffs: dict[tuple, list[_BandCutoff]]
) -> list[tuple]:
    """Rank the rows of each band in ``cutoffs``, keyed by (group..., band), and return (group, point, hits) tuples."""
    bands = list(cutoffs)
    indexed_rows = attach_group_values(
        rows,
        [*keys, "band"],
        {band: [band_no] for band_no, band in enumerate(bands)},
        "band_no int",
    )
    with cached(indexed_rows.select("band_no", "score", ID, "hit")) as cutoff_band_rows:
        ranked = rank_rows(cutoff_band_rows, [F.desc("score"), ID], ["band_no"]).rows
    cutoffs_by_band_no = {
        (band_no,): [cutoffs[band]] for band_no, band in enumerate(bands)
    }
    hits = ranked.filter(F.col("hit"))
    hits = attach_group_values(
        hits,
        ["band_no"],
        cutoffs_by_band_no,
        "cuts array<struct<point: int, rest: long>>",
    )
    targeted = hits.select("band_no", "rank", F.inline("cuts")).filter(
        F.col("rank") <= F.col("rest")
    )
    counts = targeted.groupBy("band_no", "point").count()
    return [
        (bands[band_no][:-1], point, count)
        for band_no, point, count in counts.collect()
    ]


def _build_lift_table(
    rows: DataFrame,
    keys: Sequence[str],
    portions: Sequence[float],
    bands_by_group: dict[tuple, _ScoreBands],
    hits: dict[tuple, np.ndarray],
    hits_type: str,
) -> DataFrame:
    points = []
    for group, bands in bands_by_group.items():
        prior = float(bands.hits[-1] / bands.rows[-1])
        for portion, n_targeted, n_hits in zip(
            portions, bands.targeted(portions).tolist(), hits[group].tolist()
        ):
            expected_hits = n_targeted * prior
            points.append(
                (
                    *group,
                    portion,
                    n_targeted,
                    n_hits,
                    prior,
                    n_hits / expected_hits if expected_hits else None,
                )
            )
    metrics_schema = StructType.fromDDL(
        f"portion double, targeted long, hits {hits_type}, prior double, lift double"
    )
    return create_local_dataframe(
        rows.sparkSession,
        points,
        StructType([*(rows.schema[key] for key in keys), *metrics_schema]),
    )


def _validate_portions(portions: Sequence[float]) -> None:
    if not portions or not all(0 <= portion <= 1 for portion in portions):
        raise ValueError(f"Portions must lie between 0 and 1, not {list(portions)}")


def exact_lift(
    rows: DataFrame, portions: Sequence[float] = (0.1,), by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``targeted``, ``hits``, ``prior`` and ``lift`` per group and ``portion``.

    ``rows`` is the output of :func:`build_target_scores`. The top ``floor(portion * n)`` rows by score are targeted,
    with ties broken by lowest ID. Only score bands that contain a cutoff are sorted; the rest are just counted.
    """
    _validate_portions(portions)
    keys = [*by, TARGET_COL]
    rows = rows.withColumn("band", -value_band("score", BANDS_PER_LOG_UNIT))
    bands_by_group = _count_bands(rows, keys)
    hits, cutoffs = {}, defaultdict(list)
    for group, bands in bands_by_group.items():
        n_full_bands = (
            np.searchsorted(bands.rows, bands.targeted(portions), side="right") - 1
        )
        hits[group] = bands.hits[n_full_bands]
        for point, n_remaining in enumerate(
            (bands.targeted(portions) - bands.rows[n_full_bands]).tolist()
        ):
            if n_remaining:
                cutoffs[*group, bands.numbers[n_full_bands[point]]].append(
                    _BandCutoff(point, n_remaining)
                )
    if cutoffs:
        for group, point, count in _count_hits_in_cutoff_bands(rows, keys, cutoffs):
            hits[group][point] += count
    return _build_lift_table(rows, keys, portions, bands_by_group, hits, "long")


def approximate_lift(
    rows: DataFrame, portions: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Approximate :func:`exact_lift` in two scans without a sort. The error in ``hits`` is about 0.01% of the rows.

    Hits at and above the approximate cutoff scores are counted exactly and then interpolated, so
    hits are spread evenly across tied scores.
    """
    _validate_portions(portions)
    keys = [*by, TARGET_COL]
    percentiles = [1.0 - float(portion) for portion in sorted(portions)]
    approx_cutoffs = rows.groupBy(columns(keys)).agg(
        F.percentile_approx("score", percentiles, SKETCH_ACCURACY)
    )
    cutoffs_by_group = {
        tuple(group): (cutoffs,)
        for *group, cutoffs in collect_tuples(approx_cutoffs, "groups")
    }

    # Count the cutoffs above each score with an unrolled binary search.
    bucketed = attach_group_values(
        rows, keys, cutoffs_by_group, "cuts array<double>"
    ).withColumn("above", F.lit(0))
    n_above, score = F.col("above"), F.col("score")
    for step in (1 << bit for bit in reversed(range(len(portions).bit_length()))):
        bucketed = bucketed.withColumn(
            "above",
            n_above
            + F.when(F.get("cuts", n_above + step - 1) > score, step).otherwise(0),
        )
    at_cutoff = F.get("cuts", n_above).eqNullSafe(score).cast("int")
    bands_by_group = _count_bands(
        bucketed.withColumn("band", 2 * n_above + at_cutoff), keys
    )
    hits = {
        group: np.interp(bands.targeted(portions), bands.rows, bands.hits)
        for group, bands in bands_by_group.items()
    }
    return _build_lift_table(rows, keys, portions, bands_by_group, hits, "double")


def classifier_lift(
    examples: DataFrame,
    classifiers: Mapping[str, Classifier | ClassifierModel],
    targets: Sequence | None = None,
    portions: Sequence[float] = (0.1,),
    test_share: float | None = 0.3,
    seed: int = 0,
    stratify: bool = False,
    lowest_first: bool = False,
) -> DataFrame:
    """Split the examples, fit the classifiers and compute :func:`exact_lift` per ``model`` on the test set.

    ``targets`` defaults to all classes. If ``test_share`` is None, all rows are used for both training and testing.
    Already fitted models are not refitted. Rows are ranked by probability if available, otherwise by margin;
    ``lowest_first`` targets the lowest-scoring rows instead.
    """
    train = test = TrainingSet(examples).rows
    if test_share is not None:
        train, test = split_by_test_flag(
            mark_test_rows(
                train, ID, test_share, seed, [LABEL] * stratify, portable=True
            )
        )
    training_set = TrainingSet(train)

    def fit_if_needed(classifier: Classifier | ClassifierModel) -> ClassifierModel:
        return (
            classifier
            if isinstance(classifier, ClassifierModel)
            else classifier.train(training_set)
        )

    fitted_models = run_concurrently(
        examples.sparkSession,
        *[partial(fit_if_needed, classifier) for classifier in classifiers.values()],
    )
    models = dict(zip(classifiers, fitted_models))
    scored = add_model_predictions(test, models)
    score_structs = []
    for name, model in models.items():
        scores = column(get_preferred_score_col(scored, f"{name}_"))
        for target in targets or model.classes:
            score = F.get(scores, _get_target_index(target, model.classes)).alias(
                "score"
            )
            score_structs.append(
                F.struct(
                    F.lit(name).alias("model"), F.lit(target).alias(TARGET_COL), score
                )
            )
    rows = scored.select(ID, LABEL, F.inline(F.array(*score_structs))).filter(
        is_finite("score")
    )
    rows = checkpoint(
        rows.withColumn("hit", F.col(LABEL) == F.col(TARGET_COL)).drop(LABEL)
    )
    return exact_lift(
        rows.withColumn("score", -F.col("score")) if lowest_first else rows,
        portions,
        ["model"],
    )


@dataclass(eq=False)
class TargetingModel(Fitted):
    """Applies cleaning rules and a classifier to raw rows, returning each row's ID and target-class ``probability``."""

    rules: CleaningRules
    features: list[str]
    model: ClassifierModel
    target_class: object
    held_out_lift: float | None

    def _transform(self, df: DataFrame) -> DataFrame:
        vector = F.array(*columns(self.features)).cast("array<double>")
        scored = self.model.transform(
            self.rules.derive_features(df).withColumn(FEATURES, vector)
        )
        probability = F.get(
            "probability", _get_target_index(self.target_class, self.model.classes)
        )
        return scored.select(
            column(self.rules.id_col), probability.alias("probability")
        )


def build_target_list(
    history: DataFrame,
    new_batch: DataFrame,
    cleaner: TableCleaner,
    features: Sequence[str],
    classifier: Classifier,
    folder: str,
    portion: float = 0.1,
    test_share: float = 0.3,
    seed: int = 0,
) -> DataFrame:
    """Train a 0/1 classifier on raw ``history`` and flag the top-scoring ``portion`` of ``new_batch`` as ``targeted``.

    ``cleaner`` specifies the ID column, target column and column roles. The cleaning rules and model are saved to
    ``folder`` and reloaded to score the batch, and the results are written there too. Rows with a missing feature get
    a null ``probability`` and are not targeted. ``held_out_lift`` is the test-set lift at the same portion.
    """
    spark = history.sparkSession
    rules = cleaner.fit(history)
    cleaned = rules.transform(history)
    if missing_cols := [name for name in features if name not in cleaned.columns]:
        raise ValueError(f"Cleaning leaves no column {missing_cols}")
    cleaned = checkpoint(cleaned.select(columns([rules.id_col, *features, LABEL])))
    n_rows, n_complete = cleaned.agg(
        F.count("*"), F.count_if(all_finite(features))
    ).first()
    log.info(
        "%d of %d cleaned rows to learn from lack a feature",
        n_rows - n_complete,
        n_rows,
    )

    examples = as_examples(
        cleaned.filter(F.col(LABEL).isin(0, 1)), rules.id_col, features
    )
    train, test = split_by_test_flag(
        mark_test_rows(examples, ID, test_share, seed, portable=True)
    )
    model = classifier.fit(train)
    lift_row = exact_lift(
        build_target_scores(
            model.transform(test), model.classes, [1], "probability", ID
        ),
        [portion],
    ).first()
    TargetingModel(rules, list(features), model, 1, lift_row and lift_row.lift).save(
        f"{folder}/model"
    )

    loaded_model = TargetingModel.load(f"{folder}/model")
    scored = checkpoint(loaded_model.transform(new_batch)).withColumn(
        "_usable", F.isnotnull("probability")
    )
    ranked = rank_rows(scored, [F.desc("probability"), rules.id_col], by=["_usable"])
    n_scored = ranked.sizes.get((True,), 0)
    n_unscored = ranked.sizes.get((False,), 0)
    log.info(
        "%d of %d delivered rows lack a feature", n_unscored, n_scored + n_unscored
    )
    ranked.rows.select(
        column(rules.id_col),
        "probability",
        (F.col("_usable") & (F.col("rank") <= math.floor(portion * n_scored))).alias(
            "targeted"
        ),
        F.lit(loaded_model.held_out_lift).cast("double").alias("held_out_lift"),
    ).write.parquet(f"{folder}/scored")
    return spark.read.parquet(f"{folder}/scored")
