"""Soft-margin support vector machines, trained in the primal.

The dual problem requires the full kernel matrix. This module instead uses the Nystroem approximation
(Williams and Seeger, 2001), evaluating the kernel at a fixed number of sampled landmarks. Every row
contributes to the loss, and the cost is linear in the number of rows.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.arrays import (
    Block,
    map_vectors,
    packed,
    group_duplicate_rows,
    to_matrix,
)
from tablewright.functions.names import ColumnOrName, column
from tablewright.functions.numeric import (
    prevent_inlining,
    is_complete,
    argmax_class,
    weighted_sum,
)
from tablewright.models.base import (
    CLASS_INDEX,
    FEATURES,
    ID,
    MARGIN,
    PREDICTION,
    PROBABILITY,
    Classifier,
    ClassifierModel,
    TrainingSet,
)
from tablewright.models.hinge import HingeSolver
from tablewright.models.kernels import (
    MAX_LANDMARKS,
    Kernel,
    LinearKernel,
    resolve_kernel,
)
from tablewright.runtime import collect_bounded
from tablewright.stages import saveable

EXACT_TOLERANCE = 0.005
APPROXIMATE_TOLERANCE = 0.02
CALIBRATION_TOLERANCE = 0.05
ROWS_PER_BATCH = 384
KERNEL_VALUES_PER_TASK = 2_000_000
# Each task returns one Hessian per class pair. Below this size, transferring them costs more than computing them.
MIN_CLASS_ROWS_PER_TASK = 1_000


@saveable
@dataclass(frozen=True)
class DecisionFunction:
    """One-vs-one decision function with a binary SVM per class pair, in ``combinations`` order.

    A positive margin favours the second class of the pair. ``calibration`` holds each SVM's
    Platt scaling slope and intercept, which map margins to log odds.
    """

    kernel: Kernel
    vectors: np.ndarray
    coefficients: np.ndarray
    biases: np.ndarray
    n_classes: int = 2
    calibration: np.ndarray | None = None

    def pair_margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the decision value for each row and class pair."""
        # Matrix multiplication rounding depends on shape. Pad to a fixed batch size so equal rows get equal margins.
        padded = np.pad(rows, ((0, -len(rows) % ROWS_PER_BATCH), (0, 0)))
        margins = np.empty((len(padded), len(self.biases)))
        for batch in (
            slice(start, start + ROWS_PER_BATCH)
            for start in range(0, len(rows), ROWS_PER_BATCH)
        ):
            margins[batch] = (
                self.kernel(padded[batch], self.vectors) @ self.coefficients
                + self.biases
            )
        return margins[: len(rows)]

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        """Return per-class margins, followed by per-class probabilities if calibrated."""
        margins = self.pair_margins(rows)
        neg_classes, pos_classes = np.triu_indices(self.n_classes, 1)

        def sum_by_class(neg_values: np.ndarray, pos_values: np.ndarray) -> np.ndarray:
            totals = np.zeros((self.n_classes, len(rows)))
            for class_index, values in zip(
                [*neg_classes, *pos_classes], [*neg_values.T, *pos_values.T]
            ):
                totals[class_index] += values
            return totals.T.copy()

        scores = sum_by_class(-margins, margins)
        if self.n_classes > 2:
            # The multiclass margin is the one-vs-one vote count; summed decision values only break ties.
            scores = sum_by_class(margins < 0, margins >= 0) + scores / (
                3 * (np.abs(scores) + 1)
            )
        if self.calibration is None:
            return scores
        # Pairwise coupling follows Price, Knerr, Personnaz and Dreyfus (1994).
        odds = np.exp(
            np.clip(
                margins * self.calibration[:, 0] + self.calibration[:, 1], -200, 200
            )
        )
        coupled = 1 / (1 + sum_by_class(odds, 1 / odds))
        return np.hstack([scores, coupled / coupled.sum(axis=1, keepdims=True)])


@dataclass(eq=False)
class SupportVectorModel(ClassifierModel):
    """Fitted SVM. For binary classification, ``margin`` is ``[-m, m]`` and m = 0 predicts the second class."""

    decision: DecisionFunction

    @classmethod
    def from_support_vectors(
        cls,
        vectors_df: DataFrame,
        weight: ColumnOrName,
        n_features: int,
        kernel: str | Kernel,
        bias: float = 0.0,
    ) -> SupportVectorModel:
        """Build a binary SVM with classes -1 and +1 from a DataFrame of ``features`` and signed weights."""
        valid_df = vectors_df.filter(is_complete(FEATURES, n_features))
        valid_df = valid_df.select(
            F.col(FEATURES).cast("array<double>"), column(weight).cast("double")
        )
        features, weights = collect_bounded(
            valid_df, "support vectors", MAX_LANDMARKS
        ).columns
        coefficients = weights.to_numpy()[:, None]
        biases = np.array([float(bias)])
        return cls(
            [-1, 1],
            DecisionFunction(
                resolve_kernel(kernel),
                to_matrix(features, n_features),
                coefficients,
                biases,
            ),
        )

    def with_kernel(self, kernel: str | Kernel) -> SupportVectorModel:
        """Return a copy with the given kernel and the same vectors, weights and bias."""
        return replace(
            self, decision=replace(self.decision, kernel=resolve_kernel(kernel))
        )

    def add_scores(self, df: DataFrame) -> DataFrame:
        decision = self.decision
        n_classes = len(self.classes)
        n_features = decision.vectors.shape[1]
        if (
            decision.kernel == LinearKernel()
            and n_classes == 2
            and decision.calibration is None
        ):
            weights = decision.vectors.T @ decision.coefficients[:, 0]
            margin = weighted_sum(
                weights,
                [F.get(FEATURES, j) for j in range(n_features)],
                decision.biases[0],
            )
            scored_df = df.withColumn(
                "_scores",
                prevent_inlining(F.when(is_complete(FEATURES, n_features), margin)),
            )
            scored_df = scored_df.withColumn(
                MARGIN,
                F.when(F.isnotnull("_scores"), F.array(-F.col("_scores"), "_scores")),
            )
        else:
            scored_df = df.withColumn(
                "_scores", map_vectors(FEATURES, n_features, decision)
            )
            scored_df = scored_df.withColumn(MARGIN, F.slice("_scores", 1, n_classes))
        if decision.calibration is not None:
            scored_df = scored_df.withColumn(
                PROBABILITY, F.slice("_scores", n_classes + 1, n_classes)
            )
        if n_classes == 2:
            prediction = F.get(F.lit(self.classes), (F.col(MARGIN)[1] >= 0).cast("int"))
        else:
            prediction = argmax_class(MARGIN, self.classes)
        return scored_df.withColumn(PREDICTION, prediction).drop("_scores")


def _fit_sigmoid(margins: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept mapping margins to log odds, using the smoothed targets of Platt (1999)."""
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    target = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    prior = np.array([1.0, 0.0])
    params = prior
    for _ in range(200):
        # The curvature bound of Jaakkola and Jordan (2000) guarantees that each step improves the objective.
        log_odds = np.maximum(np.abs(design @ params), 1e-8)
        curvature = (design.T * (np.tanh(log_odds / 2) / (2 * log_odds))) @ design
        previous = params
        params = np.linalg.solve(
            curvature + 0.1 * np.eye(2), design.T @ (target - 0.5) + 0.1 * prior
        )
        if np.allclose(params, previous, atol=1e-4):
            break
    return params


def _first_distinct_vectors(vectors: np.ndarray, limit: int) -> np.ndarray:
    _, first_indices = np.unique(vectors, axis=0, return_index=True)
    return vectors[np.sort(first_indices)[:limit]]


def _calibrate(
    decision: DecisionFunction, held_out: pa.Table, class_sizes: list[int]
) -> np.ndarray:
    """Fit Platt scaling on each class pair's held-out rows, adjusted to the full training set's class priors."""
    features = to_matrix(held_out[FEATURES], decision.vectors.shape[1])
    labels = held_out[CLASS_INDEX].to_numpy()
    log_weights = np.log(class_sizes) - np.log(
        np.maximum(np.bincount(labels, minlength=len(class_sizes)), 1)
    )
    sigmoid_params = []
    for (negative, positive), margins in zip(
        combinations(range(decision.n_classes), 2), decision.pair_margins(features).T
    ):
        in_pair = np.isin(labels, (negative, positive))
        slope, intercept = _fit_sigmoid(margins[in_pair], labels[in_pair] == positive)
        sigmoid_params.append(
            (slope, intercept + log_weights[positive] - log_weights[negative])
        )
    return np.array(sigmoid_params)


@dataclass(eq=False)
class SupportVectorMachine(Classifier):
    """SVM classifier that minimises ``|w|^2 / 2 + c * (sum of hinge losses)``, using one-vs-one for multiclass.

    Attributes:
        kernel: A name in ``kernels.KERNELS`` or a :data:`Kernel`. The linear kernel is not approximated.
        bias: Overrides the fitted bias unless None.
        probability: Whether to calibrate probabilities on held-out rows. The final fit includes those rows.
        calibration_rows: Maximum number of rows per class to hold out, capped at a quarter of the class.
            They are collected to the driver and reweighted to match the overall class proportions.
        n_landmarks: Number of sampled vectors at which a non-linear kernel is evaluated. More landmarks allow
            finer decision boundaries, but the cost per pass grows quadratically.
        tolerance: Allowed relative gap between the loss and its minimum. The default is stricter for the
            linear kernel than for others, where the choice of landmarks matters more.
        max_passes: Maximum number of passes. Training raises an error if it has not converged by then.
    """

    kernel: str | Kernel = "linear"
    c: float = 1.0
    bias: float | None = None
    probability: bool = False
    calibration_rows: int = 2_000
    n_landmarks: int = 128
    tolerance: float | None = None
    max_passes: int = 200
    seed: int = 0

    def __post_init__(self) -> None:
        super().__post_init__()
        resolve_kernel(self.kernel)
        if not self.c > 0:
            raise ValueError(f"The penalty c must be positive, not {self.c}")

    def train(self, training: TrainingSet) -> SupportVectorModel:
        kernel = resolve_kernel(self.kernel)
        n_features = training.n_features
        n_classes = len(training.classes)
        if n_classes < 2:
            raise ValueError(
                f"A support vector machine needs two classes, not only {training.classes}"
            )
        is_linear = kernel == LinearKernel()
        class_sizes, held_out_ids = list(training.class_counts.values()), []
        if self.probability:
            held_out = training.sample_by_class(
                [min(self.calibration_rows, n // 4) for n in class_sizes], self.seed
            )
            held_out_ids = held_out[ID].to_numpy()
        if is_linear:
            # With the standard basis as landmarks, the linear kernel returns the features unchanged.
            landmarks = np.eye(n_features)
        else:
            sample = training.sample(3 * self.n_landmarks, self.seed)
            landmarks = _first_distinct_vectors(
                to_matrix(sample[FEATURES], n_features), self.n_landmarks
            )
        solver = HingeSolver(kernel, landmarks, n_classes, self.c, self.max_passes)
        tolerance = self.tolerance or (
            EXACT_TOLERANCE if is_linear else APPROXIMATE_TOLERANCE
        )

        def build_decision_function() -> DecisionFunction:
            coefficients, biases = solver.solution()
            biases = biases if self.bias is None else np.full_like(biases, self.bias)
            return DecisionFunction(kernel, landmarks, coefficients, biases, n_classes)

        def to_block(rows: pa.Table) -> Block:
            is_held_out = np.isin(rows[ID].to_numpy(), held_out_ids)
            arrays = (
                to_matrix(rows[FEATURES], n_features),
                rows[CLASS_INDEX].to_numpy(),
                is_held_out,
            )
            order, group_starts = group_duplicate_rows(np.column_stack(arrays))
            return *(array[order[group_starts]] for array in arrays), np.diff(
                group_starts, append=len(order)
            )

        calibration = None
        rows_per_task = KERNEL_VALUES_PER_TASK / (len(landmarks) * (n_classes - 1))
        n_tasks = training.n_rows / max(
            rows_per_task, MIN_CLASS_ROWS_PER_TASK * n_classes
        )
        with packed(
            training.indexed.select(ID, FEATURES, CLASS_INDEX), to_block, n_tasks
        ) as blocks:
            if self.probability:
                solver.minimise(blocks, CALIBRATION_TOLERANCE, skip_held_out=True)
                calibration = _calibrate(
                    build_decision_function(), held_out, class_sizes
                )
            solver.minimise(blocks, tolerance)
        return SupportVectorModel(
            training.classes,
            replace(build_decision_function(), calibration=calibration),
        )
