"""Distributed minimisation of the soft-margin SVM loss using Newton's method (Chapelle, 2007).

The hinge loss is smoothed, and the smoothing width shrinks as the fit improves. Each iteration is one
shuffle-free pass shared by all class pairs. Five to ten iterations suffice where a quasi-Newton solver
needs a hundred or more.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np

from tablewright.arrays import Block, CachedBlocks
from tablewright.models.kernels import Kernel, iter_chunk_slices

log = logging.getLogger(__name__)

# Every pass evaluates the loss at all of these step sizes, so the line search needs no extra pass.
LINE_SEARCH_STEP_SIZES = np.array([1, 0.5, 0.2, 0.05, 0.01, 1e-4, 0])
FIRST_WIDTH, NARROWING = 1.5, 3.0
MIN_EIGENVALUE_RATIO = 1e-10

ClassPair = tuple[int, int]


class _TrialStep(NamedTuple):
    """The candidate update from ``weights`` to ``weights + step`` that a pass evaluates for one binary SVM."""

    weights: np.ndarray
    step: np.ndarray
    width: float


class _LossStats(NamedTuple):
    """The loss at each step size, plus statistics at the full step: the duality gap due to smoothing, the
    gradient and Hessian of the loss, and the gradient's sensitivity to the smoothing width (``drift``).
    """

    losses: np.ndarray
    gap: float
    gradient: np.ndarray
    drift: np.ndarray
    hessian: np.ndarray

    @classmethod
    def of(
        cls,
        features: np.ndarray,
        row_weights: np.ndarray,
        label: int,
        trial: _TrialStep,
    ) -> _LossStats:
        """Sum the statistics over rows of one class. Each row holds its kernel values and a final 1 for the bias."""
        weights, step, width = trial
        # Smooth the hinge max(u, 0) of a row's margin violation u to (u + sqrt(u^2 + width^2)) / 2.
        violation = (1 - label * (features @ weights)) - np.outer(
            LINE_SEARCH_STEP_SIZES, label * (features @ step)
        )
        smooth_abs = np.sqrt(violation**2 + width**2)
        # This form avoids catastrophic cancellation for the many rows far on the correct side of the margin.
        smoothing_error = width**2 / (2 * (smooth_abs + np.abs(violation)))
        losses = np.maximum(violation, 0) + smoothing_error
        curvature = row_weights * width**2 / (2 * smooth_abs[0] * smooth_abs[0] ** 2)
        weighted = features * np.sqrt(curvature)[:, None]
        return cls(
            losses=losses @ row_weights,
            gap=np.abs(violation[0])
            @ (row_weights * smoothing_error[0] / smooth_abs[0]),
            gradient=-label * ((row_weights * losses[0] / smooth_abs[0]) @ features),
            drift=-label * ((curvature * violation[0]) @ features),
            hessian=weighted.T @ weighted,
        )


class _BinarySolver:
    """Newton solver for one class pair. The last element of ``weights`` is the bias, which is not regularised."""

    def __init__(self, size: int) -> None:
        self.weights = np.zeros(size)
        self.step = np.zeros(size)
        self.width = FIRST_WIDTH

    def advance(self, stats: _LossStats, tolerance: float) -> bool:
        """Apply the trial step, backtracking if needed, and prepare the next. Return whether the fit has converged."""
        candidates = self.weights + np.outer(LINE_SEARCH_STEP_SIZES, self.step)
        objective = (candidates[:, :-1] ** 2).sum(axis=1) / 2 + stats.losses
        if objective[0] > objective[-1] * (1 + 1e-12):
            self.weights, self.step = candidates[objective.argmin()], np.zeros_like(
                self.step
            )
            return False

        self.weights, penalty_mask = candidates[0], np.append(
            np.ones(len(self.step) - 1), 0
        )
        gradient = stats.gradient + penalty_mask * self.weights
        hessian = stats.hessian + np.diag(penalty_mask)
        self.step, correction = -np.linalg.solve(
            hessian, np.column_stack([gradient, stats.drift])
        ).T
        expected_decrease = -gradient @ self.step / 2
        if 2 * expected_decrease + stats.gap <= tolerance * objective[0]:
            return True
        if expected_decrease < stats.gap:
            self.width /= NARROWING
            self.step = self.step + (1 - 1 / NARROWING) * correction
        return False


class HingeSolver:
    """One-vs-one SVM solver. Each decision function is a linear combination of kernel values at the landmarks."""

    def __init__(
        self,
        kernel: Kernel,
        landmarks: np.ndarray,
        n_classes: int,
        c: float,
        max_passes: int,
    ) -> None:
        self.kernel = kernel
        self.landmarks = landmarks
        self.c = c
        self.max_passes = max_passes
        self.basis = _orthonormal_basis(kernel(landmarks, landmarks))
        self.machines = {
            pair: _BinarySolver(self.basis.shape[1])
            for pair in combinations(range(n_classes), 2)
        }

    def solution(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the coefficient matrix, indexed by landmark and class pair, and the bias for each pair."""
        weights = self.basis @ np.column_stack(
            [solver.weights for solver in self.machines.values()]
        )
        return weights[:-1], weights[-1]

    def minimise(
        self, blocks: CachedBlocks, tolerance: float, skip_held_out: bool = False
    ) -> None:
        """Train from the current weights on blocks of vectors, class indices, held-out flags and row weights."""
        active, basis = dict(self.machines), self.basis
        for n_passes in range(1, self.max_passes + 1):
            trials = {
                pair: _TrialStep(basis @ s.weights, basis @ s.step, s.width)
                for pair, s in active.items()
            }
            stats = self._measure(blocks, trials, skip_held_out)
            for pair in trials:
                if pair not in stats or active[pair].advance(
                    self._in_basis(stats[pair]), tolerance
                ):
                    del active[pair]
            if not active:
                log.info(
                    "Trained %d machines in %d passes", len(self.machines), n_passes
                )
                return
        raise RuntimeError(
            f"{len(active)} machines had not converged after {self.max_passes} passes; raise max_passes"
        )

    def _in_basis(self, stats: tuple) -> _LossStats:
        losses, gap, gradient, drift, hessian = (self.c * stat for stat in stats)
        return _LossStats(
            losses,
            gap,
            gradient @ self.basis,
            drift @ self.basis,
            self.basis.T @ hessian @ self.basis,
        )

    def _measure(
        self,
        blocks: CachedBlocks,
        trials: dict[ClassPair, _TrialStep],
        skip_held_out: bool,
    ) -> dict[ClassPair, tuple]:
        kernel, landmarks = self.kernel, self.landmarks

        def compute_block_stats(block: Block) -> Iterator[tuple[ClassPair, _LossStats]]:
            vectors, classes, is_held_out, row_weights = block
            for class_idx in sorted(
                {class_idx for pair in trials for class_idx in pair}
            ):
                class_rows = np.flatnonzero(
                    (classes == class_idx) & ~(is_held_out & skip_held_out)
                )
                for rows in (
                    class_rows[chunk]
                    for chunk in iter_chunk_slices(
                        len(class_rows), len(landmarks) + len(LINE_SEARCH_STEP_SIZES)
                    )
                ):
                    features = np.column_stack(
                        [kernel(vectors[rows], landmarks), np.ones(len(rows))]
                    )
                    for pair in (pair for pair in trials if class_idx in pair):
                        yield pair, _LossStats.of(
                            features,
                            row_weights[rows],
                            1 if class_idx == pair[1] else -1,
                            trials[pair],
                        )

        return blocks.sum(compute_block_stats)


def _orthonormal_basis(gram: np.ndarray) -> np.ndarray:
    """Return the matrix mapping weights, whose L2 norm is the function's norm, to landmark coefficients and bias."""
    scale = np.sqrt(np.where(np.diag(gram) > 0, np.diag(gram), 1))
    eigenvalues, eigenvectors = np.linalg.eigh(gram / np.outer(scale, scale))
    above_cutoff = eigenvalues > MIN_EIGENVALUE_RATIO * eigenvalues[-1]
    basis = np.pad(
        eigenvectors[:, above_cutoff]
        / np.sqrt(eigenvalues[above_cutoff])
        / scale[:, None],
        (0, 1),
    )
    basis[-1, -1] = 1
    return basis
