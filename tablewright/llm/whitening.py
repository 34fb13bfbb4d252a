"""Embedding whitening using shifted CholeskyQR (Fukaya, Kannan, Nakatsukasa, Yamamoto and Yanagisawa, 2020).

Forming the covariance matrix squares the condition number and loses low-variance directions. Instead, each pass
solves the centred rows against the current triangular factor, aggregates the Gram matrix of the result and
multiplies its Cholesky factor into the current factor. Once the result is orthogonal, the factor is the R of a QR
decomposition, and its SVD gives the components. Each pass shuffles only one small matrix per task, never the rows.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.arrays import map_vectors, sum_over_batches, to_matrix
from tablewright.functions.names import column
from tablewright.functions.numeric import is_complete
from tablewright.runtime import cached
from tablewright.stages import Fitted

log = logging.getLogger(__name__)

WHITENED_COL = "whitened"
MACHINE_EPSILON = np.finfo(float).eps
# Singular values below this fraction of the largest are treated as rounding noise and produce no component.
RANK_TOLERANCE = 1e-12
MAX_PASSES = 8

RowTransform = Callable[[np.ndarray], np.ndarray]


def solve_triangular(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Solve ``Q @ upper == rows`` for Q by recursive block forward substitution, without forming an inverse."""
    if len(upper) == 1:
        return rows / upper
    half = len(upper) // 2
    left = solve_triangular(rows[:, :half], upper[:half, :half])
    return np.hstack(
        [
            left,
            solve_triangular(
                rows[:, half:] - left @ upper[:half, half:], upper[half:, half:]
            ),
        ]
    )


def shifted_cholesky(gram: np.ndarray, n_rows: int) -> np.ndarray:
    """Return a Gram matrix's upper Cholesky factor, shifting its diagonal if rounding could make it indefinite."""
    width, (min_eigenvalue, max_eigenvalue) = (
        len(gram),
        np.linalg.eigvalsh(gram)[[0, -1]],
    )
    # Summation error typically grows as sqrt(n_rows). The worst-case bound would dominate at billions of rows.
    shift = (
        11 * width * (math.sqrt(n_rows) + width + 1) * MACHINE_EPSILON * max_eigenvalue
    )
    return np.linalg.cholesky(
        gram + (shift if min_eigenvalue < shift else 0) * np.eye(width), upper=True
    )


def triangular_factor(
    compute_gram: Callable[[RowTransform], np.ndarray], n_rows: int, width: int
) -> np.ndarray:
    """Compute R in the rows' QR decomposition. ``compute_gram(f)`` runs one pass that sums ``f(rows).T @ f(rows)``.

    Each shifted pass reduces the condition number by about five orders of magnitude. Iteration stops when the solved
    rows have roughly unit norm in every direction within R's numerical rank, which takes two passes for most data.
    """
    factors: list[np.ndarray] = []

    def orthogonalise(rows: np.ndarray) -> np.ndarray:
        for factor in factors:
            rows = solve_triangular(rows, factor)
        return rows

    product = np.eye(width)
    for pass_number in range(1, MAX_PASSES + 1):
        gram = compute_gram(orthogonalise)
        if not gram.any():
            return np.zeros_like(gram)
        factors.append(shifted_cholesky(gram, n_rows))
        product = factors[-1] @ product
        n_orthogonal = np.count_nonzero(np.abs(np.linalg.eigvalsh(gram) - 1) < 0.5)
        if pass_number > 1 and n_orthogonal >= np.linalg.matrix_rank(
            product, rtol=RANK_TOLERANCE
        ):
            log.info("Orthogonalised %d rows in %d passes", n_rows, pass_number)
            return product
    raise ArithmeticError(f"The rows are not orthogonal after {MAX_PASSES} passes")


def _compute_gram_stats(
    vectors: DataFrame, width: int, transform: RowTransform
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the row count, column sums and Gram matrix of a single-column DataFrame's transformed vectors."""

    def compute_batch_stats(batch: pa.RecordBatch) -> Iterator[tuple[int, tuple]]:
        rows = transform(to_matrix(batch.column(0), width).astype(float))
        yield 0, (len(rows), rows.sum(axis=0), rows.T @ rows)

    return sum_over_batches(vectors, compute_batch_stats).get(
        0, (0, np.zeros(0), np.zeros((0, 0)))
    )


@dataclass(eq=False)
class WhiteningModel(Fitted):
    """Centres vectors, projects them onto the principal components and scales them to unit variance.

    ``components`` holds one unit vector per row, ordered by descending ``variances``. The mean is stored as a data
    row, ``origin``, plus an ``offset``, because a single value would lose precision for data far from zero. The
    triangular ``factor`` covers all directions, including those beyond ``n_components``, to allow incremental updates.

    ``transform`` preserves all rows and columns, and adds or replaces the ``whitened`` column. Null, wrong-length and
    non-finite vectors produce null. It requires no shuffle and supports streaming DataFrames.
    """

    vector_col: str
    n_rows: int
    origin: np.ndarray
    offset: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    factor: np.ndarray
    n_components: int | None

    @classmethod
    def of_factor(
        cls,
        vector_col: str,
        n_rows: int,
        origin: np.ndarray,
        offset: np.ndarray,
        factor: np.ndarray,
        n_components: int | None,
    ) -> WhiteningModel:
        """Build a model from the R factor of the centred rows' QR decomposition."""
        _, singular_values, directions = np.linalg.svd(factor)
        indices = np.flatnonzero(singular_values > RANK_TOLERANCE * singular_values[0])[
            :n_components
        ]
        signs = np.sign(directions[indices, np.abs(directions[indices]).argmax(axis=1)])
        components = directions[indices] * signs[:, None]
        variances = singular_values**2 / max(n_rows, 1)
        total = float(variances.sum())
        return cls(
            vector_col,
            n_rows,
            origin,
            offset,
            components,
            variances[indices],
            total,
            factor,
            n_components,
        )

    def extended(self, df: DataFrame) -> WhiteningModel:
        """Return a model incrementally updated with the rows of ``df``, without rereading previous data.

        The new rows are factored separately. Stacking both factors with a correction row for the difference in means
        preserves the Gram matrix of all centred rows, so no covariance matrix is formed. Null, non-finite and
        wrong-length vectors are skipped. Previously seen vectors are counted again, and empty input is a no-op.
        """
        if not self.n_rows:
            return fit_whitening(df, self.n_components, self.vector_col)
        update = fit_whitening(
            df.filter(is_complete(self.vector_col, len(self.origin))),
            vector_col=self.vector_col,
        )
        if not update.n_rows:
            return self
        n_rows = self.n_rows + update.n_rows
        mean_diff = (update.origin - self.origin) + (update.offset - self.offset)
        stacked = np.vstack(
            [
                self.factor,
                update.factor,
                math.sqrt(self.n_rows * update.n_rows / n_rows) * mean_diff,
            ]
        )
        offset = self.offset + mean_diff * update.n_rows / n_rows
        factor = np.linalg.qr(stacked, mode="r")
        return WhiteningModel.of_factor(
            self.vector_col, n_rows, self.origin, offset, factor, self.n_components
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def identity_error(self, df: DataFrame) -> float:
        """Return the maximum absolute difference between the whitened vectors' covariance and the identity matrix."""
        valid_vectors = df.filter(
            is_complete(self.vector_col, len(self.origin))
        ).select(column(self.vector_col))
        n_rows, sums, gram = _compute_gram_stats(
            valid_vectors, len(self.origin), self._mapping()
        )
        covariance = (gram - np.outer(sums, sums) / max(n_rows, 1)) / max(n_rows, 1)
        return float(np.abs(covariance - np.eye(len(sums))).max(initial=0))

    def _mapping(self) -> RowTransform:
        origin = self.origin
        offset = self.offset
        weights = self.components.T / np.sqrt(self.variances)
        return lambda rows: (rows - origin - offset) @ weights

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            WHITENED_COL,
            map_vectors(self.vector_col, len(self.origin), self._mapping()),
        )


def fit_whitening(
    df: DataFrame, n_components: int | None = None, vector_col: str = "embedding"
) -> WhiteningModel:
    """Fit the top ``n_components`` (default: all) of the valid vectors' population covariance (divisor n).

    A vector is valid if it is non-null, non-empty, finite and of the most common length (the shorter on a tie).
    Duplicates are counted each time, so deduplicate first to avoid overweighting them. Zero-variance directions
    produce no component: n distinct vectors yield at most n - 1, and empty input yields none. Each component's
    largest-magnitude entry is positive, and components with equal variance may be any basis of their subspace. Other
    columns are ignored. Memory use is quadratic in the vector length and independent of the row count.
    """
    if n_components is not None and n_components < 1:
        raise ValueError(f"n_components must be positive, not {n_components}")
    finite = df.filter(is_complete(vector_col, F.size(column(vector_col)))).select(
        column(vector_col).alias("vector")
    )
    with cached(finite):
        length_stats = finite.groupBy(F.size("vector").alias("length")).agg(
            F.count("*").alias("n"), F.min("vector")
        )
        most_common = length_stats.orderBy(F.desc("n"), "length").first()
        if most_common is None:
            return WhiteningModel.of_factor(
                vector_col, 0, np.zeros(1), np.zeros(1), np.zeros((1, 1)), n_components
            )
        width = most_common[0]
        n_rows = most_common[1]
        origin = np.array(most_common[2], float)
        vectors = finite.filter(F.size("vector") == width)
        offset = (
            _compute_gram_stats(vectors, width, lambda rows: rows - origin)[1] / n_rows
        )

        def compute_gram(transform: RowTransform) -> np.ndarray:
            return _compute_gram_stats(
                vectors, width, lambda rows: transform(rows - origin - offset)
            )[2]

        factor = triangular_factor(compute_gram, n_rows, width)
    return WhiteningModel.of_factor(
        vector_col, n_rows, origin, offset, factor, n_components
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten all embeddings using a 16-component model fitted on the distinct embeddings."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    model = fit_whitening(embeddings.select("embedding").distinct(), n_components=16)
    log.info(
        "The components explain %.1f%% of the variance", 100 * model.explained.sum()
    )
    return model.transform(embeddings).select("vec_id", WHITENED_COL)
