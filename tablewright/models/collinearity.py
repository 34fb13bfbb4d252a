"""Variance inflation factors (VIF). All auxiliary regressions are solved from moments computed in a single scan."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tablewright.models.regression import COLLINEARITY_TOLERANCE, solve_normal_equations
from tablewright.operators.moments import table_moments
from tablewright.runtime import create_local_dataframe
from tablewright.stages import Fitted, Learner

log = logging.getLogger(__name__)


def variance_inflation_factor(
    cross_products: np.ndarray, target: int, indexes: Sequence[int]
) -> float:
    """Regress ``target`` on the other columns and return total / residual sum of squares, or inf for a perfect fit."""
    order = [index for index in indexes if index != target] + [target]
    if len(order) == 1:
        return 1.0
    tss = float(cross_products[target, target])
    rss = solve_normal_equations(cross_products[np.ix_(order, order)]).residual_sum
    return tss / rss if rss > COLLINEARITY_TOLERANCE * tss else math.inf


def variance_inflation_factors(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute each column's ``vif`` (no intercept) and ``vif_centered`` (with intercept) over the complete rows."""
    moments = table_moments(df, cols)
    indexes = range(len(cols))
    rows = [
        (
            name,
            variance_inflation_factor(moments.gram, i, indexes),
            variance_inflation_factor(moments.scatter, i, indexes),
        )
        for i, name in enumerate(cols)
    ]
    return create_local_dataframe(
        df.sparkSession, rows, "column_name string, vif double, vif_centered double"
    )


@dataclass(eq=False)
class PruningResult(Fitted):
    """The VIF of each ``dropped`` column at removal, in removal order, and the final VIF of each ``kept`` column."""

    dropped: dict[str, float]
    kept: dict[str, float]

    def report(self, spark: SparkSession) -> DataFrame:
        """Return one row per column with ``dropped_at`` (one-based removal step, null if kept) and ``vif``."""
        rows = [
            (name, step, vif)
            for step, (name, vif) in enumerate(self.dropped.items(), start=1)
        ]
        rows += [(name, None, vif) for name, vif in self.kept.items()]
        return create_local_dataframe(
            spark, rows, "column_name string, dropped_at int, vif double"
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.drop(*self.dropped)


@dataclass(eq=False)
class CollinearityPruner(Learner):
    """Repeatedly drop the first column whose VIF is strictly above the threshold, not the one with the highest VIF.

    List the most important columns last. ``centered`` adds an intercept to the auxiliary regressions.
    """

    names: Sequence[str]
    threshold: float = 5.0
    centered: bool = False

    def _fit(self, df: DataFrame) -> PruningResult:
        moments = table_moments(df, self.names)
        cross_products = moments.scatter if self.centered else moments.gram
        remaining = list(range(len(self.names)))
        dropped = {}
        kept = []
        # Dropping a column never increases another's VIF, so each column only needs to be checked once.
        for index, name in enumerate(self.names):
            vif = variance_inflation_factor(cross_products, index, remaining)
            if vif > self.threshold and len(remaining) > 1:
                remaining.remove(index)
                dropped[name] = vif
            else:
                kept.append(name)
        log.info("Dropped %d collinear columns: %s", len(dropped), dropped)
        return PruningResult(
            dropped,
            {
                name: variance_inflation_factor(cross_products, i, remaining)
                for name, i in zip(kept, remaining)
            },
        )
