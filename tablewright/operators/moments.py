"""Sufficient statistics for linear and Gaussian models: counts, means and scatter matrices."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.arrays import sum_over_batches
from tablewright.functions.names import column, columns
from tablewright.functions.numeric import all_finite
from tablewright.runtime import collect_bounded

# Above this width, one aggregate per column pair exceeds the JVM's compilation limits and matrix products are faster.
MAX_AGGREGATED_WIDTH = 6


class Moments(NamedTuple):
    """Row count, mean vector and scatter matrix (the sum of outer products of the mean-centered rows)."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def empty(cls, width: int) -> Moments:
        """Return the moments of an empty dataset with ``width`` columns."""
        return cls(0, np.zeros(width), np.zeros((width, width)))

    @classmethod
    def of(cls, rows: np.ndarray) -> Moments:
        """Compute the moments of a matrix's rows. Constant columns have a scatter of exactly 0."""
        shifted = rows - rows[0]
        shifted_mean = shifted.mean(axis=0)
        shifted -= shifted_mean
        return cls(len(rows), rows[0] + shifted_mean, shifted.T @ shifted)

    def __add__(self, other: Moments) -> Moments:
        """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
        if not (self.count and other.count):
            return self if self.count else other
        count = self.count + other.count
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * (self.count * other.count / count)
        return Moments(
            count,
            self.mean + delta * (other.count / count),
            self.scatter + other.scatter + between_scatter,
        )

    def subset(self, indices: Sequence[int]) -> Moments:
        """Return the moments of the columns at the given indices."""
        return Moments(
            self.count, self.mean[list(indices)], self.scatter[np.ix_(indices, indices)]
        )

    @property
    def gram(self) -> np.ndarray:
        """The uncentered Gram matrix, ``X.T @ X``."""
        return self.scatter + self.count * np.outer(self.mean, self.mean)


def grouped_moments(
    df: DataFrame, names: Sequence[str], by: Sequence[str]
) -> dict[tuple, Moments]:
    """Compute per-group moments in a single scan, using only rows where all the given columns are finite."""
    return _compute_moments(df, columns(names), by)


def table_moments(df: DataFrame, names: Sequence[str]) -> Moments:
    """Compute ungrouped moments, using only rows where all the given columns are finite."""
    return grouped_moments(df, names, ()).get((), Moments.empty(len(names)))


def vector_moments(
    df: DataFrame, vector_col: str, width: int, by: Sequence[str]
) -> dict[tuple, Moments]:
    """Compute :func:`grouped_moments` over the elements of an array column."""
    return _compute_moments(
        df, [F.get(column(vector_col), i) for i in range(width)], by
    )


def _compute_moments(
    df: DataFrame, value_cols: list[Column], by: Sequence[str]
) -> dict[tuple, Moments]:
    width = len(value_cols)
    keys = [f"key{i}" for i in range(len(by))]
    names = [f"x{i}" for i in range(width)]
    rows = df.select(
        *columns(by), *[value.cast("double") for value in value_cols]
    ).toDF(*keys, *names)
    rows = rows.filter(all_finite(names))
    return (
        _moments_via_aggregates
        if width <= MAX_AGGREGATED_WIDTH
        else _moments_via_matrix_products
    )(rows, keys, names)


def _moments_via_aggregates(
    rows: DataFrame, keys: list[str], names: list[str]
) -> dict[tuple, Moments]:
    width = len(names)
    upper_indices = np.triu_indices(width)
    value_cols = columns(names)
    stats_df = rows.groupBy(*keys).agg(
        F.count("*").alias("count"),
        F.array(*map(F.avg, value_cols)).alias("mean"),
        F.array(
            *[F.covar_pop(value_cols[i], value_cols[j]) for i, j in zip(*upper_indices)]
        ).alias("covariance"),
    )
    result = {}
    for row in collect_bounded(stats_df, "groups").to_pylist():
        if row["count"]:
            scatter = np.zeros((width, width))
            scatter[upper_indices] = scatter.T[upper_indices] = (
                np.array(row["covariance"]) * row["count"]
            )
            result[tuple(row[key] for key in keys)] = Moments(
                row["count"], np.array(row["mean"]), scatter
            )
    return result


def _moments_via_matrix_products(
    rows: DataFrame, keys: list[str], names: list[str]
) -> dict[tuple, Moments]:
    def compute_batch_moments(batch: pa.RecordBatch) -> Iterator[tuple[tuple, Moments]]:
        matrix = np.array([batch[name].to_numpy() for name in names]).T
        if not keys:
            yield (), Moments.of(matrix)
            return
        indexed_keys = pa.table(batch.select(keys)).append_column(
            "row", pa.array(np.arange(len(matrix)))
        )
        for group in (
            indexed_keys.group_by(keys, use_threads=False)
            .aggregate([("row", "list")])
            .to_pylist()
        ):
            yield tuple(group[key] for key in keys), Moments.of(
                matrix[group["row_list"]]
            )

    totals = sum_over_batches(
        rows, compute_batch_moments, lambda a, b: Moments(*a) + Moments(*b)
    )
    return {group: Moments(*stats) for group, stats in totals.items()}
