"""Kernel functions and their evaluation between a large table and a bounded set of landmark vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from tablewright.arrays import to_matrix
from tablewright.functions.names import column
from tablewright.functions.numeric import is_complete
from tablewright.runtime import collect_bounded, repartition_if_small
from tablewright.stages import saveable

MAX_LANDMARKS = 100_000
KERNEL_VALUES_PER_CHUNK = 1 << 18

# Takes matrices of shape (n, p) and (m, p) and returns the (n, m) pairwise similarities of their rows.
Kernel = Callable[[np.ndarray, np.ndarray], np.ndarray]


@saveable
@dataclass(frozen=True)
class LinearKernel:
    """Linear kernel: ``u . v``."""

    def __call__(self, u: np.ndarray, v: np.ndarray) -> np.ndarray:
        return u @ v.T


@saveable
@dataclass(frozen=True)
class PolynomialKernel:
    """Polynomial kernel: ``(u . v + 1) ** degree``."""

    degree: int = 3

    def __call__(self, u: np.ndarray, v: np.ndarray) -> np.ndarray:
        base = u @ v.T + 1
        # Repeated multiplication is many times faster than general exponentiation.
        result = np.ones_like(base)
        for _ in range(self.degree):
            result *= base
        return result


@saveable
@dataclass(frozen=True)
class GaussianKernel:
    """Gaussian (RBF) kernel: ``exp(-gamma * |u - v| ** 2)``."""

    gamma: float = 1.0

    def __call__(self, u: np.ndarray, v: np.ndarray) -> np.ndarray:
        # Centring keeps the expanded squared distance numerically stable for vectors far from the origin.
        center = np.sort(v, axis=0)[len(v) // 2] if len(v) else 0
        u, v = u - center, v - center
        exponent = u @ (2 * self.gamma * v.T)
        exponent -= self.gamma * np.einsum("ij,ij->i", u, u)[:, None]
        exponent -= self.gamma * np.einsum("ij,ij->i", v, v)
        return np.exp(np.minimum(exponent, 0, out=exponent), out=exponent)


KERNELS: dict[str, Kernel] = {
    "linear": LinearKernel(),
    "polynomial": PolynomialKernel(),
    "gaussian": GaussianKernel(),
}


def resolve_kernel(kernel: str | Kernel) -> Kernel:
    """Look up a kernel by name in :data:`KERNELS`, or return a callable unchanged."""
    if callable(kernel):
        return kernel
    if kernel not in KERNELS:
        raise ValueError(
            f"Unknown kernel {kernel!r}; give a function or one of {list(KERNELS)}"
        )
    return KERNELS[kernel]


def iter_chunk_slices(n_rows: int, n_landmarks: int) -> Iterator[slice]:
    """Yield row slices small enough for their kernel values to fit in the CPU cache."""
    chunk_size = max(1, KERNEL_VALUES_PER_CHUNK // max(n_landmarks, 1))
    return (slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size))


def compute_kernel_values(
    df: DataFrame,
    landmarks: DataFrame,
    kernels: Mapping[str, str | Kernel],
    id_col: str,
    landmark_id_col: str,
    n_features: int,
    vector_col: str = "features",
) -> DataFrame:
    """Return one row per pair of complete vector and complete landmark, with both ids and a column per kernel.

    The landmarks are collected, subject to ``MAX_LANDMARKS``, and sent to every task to avoid a shuffle join.
    """

    def select_complete_vectors(table: DataFrame, key_col: str) -> DataFrame:
        valid_rows = table.filter(is_complete(vector_col, n_features))
        return valid_rows.select(
            column(key_col), column(vector_col).cast("array<double>")
        )

    landmark_ids, vectors = collect_bounded(
        select_complete_vectors(landmarks, landmark_id_col), "landmarks", MAX_LANDMARKS
    ).columns
    landmark_ids, vectors = landmark_ids.combine_chunks(), to_matrix(
        vectors, n_features
    )
    kernel_fns = [resolve_kernel(kernel) for kernel in kernels.values()]
    fields = [
        df.schema[id_col],
        landmarks.schema[landmark_id_col],
        *(StructField(n, DoubleType()) for n in kernels),
    ]
    names = [field.name for field in fields]

    def evaluate_kernels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in iter_chunk_slices(len(batch), len(vectors))
        ):
            row_idx, landmark_idx = np.indices((len(rows), len(vectors))).reshape(2, -1)
            values = [
                np.asarray(f(to_matrix(rows[1], n_features), vectors), float).ravel()
                for f in kernel_fns
            ]
            yield pa.record_batch(
                [rows[0].take(row_idx), landmark_ids.take(landmark_idx), *values],
                names=names,
            )

    return repartition_if_small(select_complete_vectors(df, id_col)).mapInArrow(
        evaluate_kernels, StructType(fields)
    )
