"""Derived features, standardization and quantile binning. Estimators are fitted on finite values only."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.names import column
from tablewright.functions.numeric import (
    above_threshold,
    pairwise_sum,
    finite,
    is_finite,
    power,
    apply_with_sign,
)
from tablewright.functions.text import days_before
from tablewright.operators.cleaning import TIME_TYPES, columns_of_type
from tablewright.operators.ranking import exact_quantiles
from tablewright.stages import Fitted, Learner

Degrees = int | Mapping[str, int]


def add_transformations(
    df: DataFrame,
    names: Sequence[str] | None = None,
    function: Callable[[Column], Column] = F.log,
    keep_sign: bool = True,
    suffix: str = "_transformation",
) -> DataFrame:
    """Add a transformed copy of each column (all numeric columns by default).

    With ``keep_sign``, the function is applied to the absolute value and the input's sign is reapplied.
    Non-finite inputs and results become null. Wrap NumPy functions with :func:`from_numpy`.
    """
    names = columns_of_type(df) if names is None else names
    return df.withColumns(
        {
            name
            + suffix: (
                apply_with_sign(name, function)
                if keep_sign
                else finite(function(finite(name)))
            )
            for name in names
        }
    )


def from_numpy(
    function: Callable[[np.ndarray], np.ndarray],
) -> Callable[[Column], Column]:
    """Wrap an element-wise NumPy function in a pandas UDF, for operations with no Spark built-in."""

    @F.pandas_udf("double")
    def apply(values: pd.Series) -> pd.Series:
        with np.errstate(all="ignore"):
            return pd.Series(function(values.to_numpy(float)), values.index).where(
                values.notna()
            )

    return apply


def add_threshold_flag(df: DataFrame, name: str, threshold: float = 0) -> DataFrame:
    """Add ``<name>_dummy``: 1 where the column is strictly above the threshold, else 0."""
    return df.withColumn(f"{name}_dummy", above_threshold(name, threshold))


def dates_to_days(
    df: DataFrame, as_of: datetime, names: Sequence[str] | None = None
) -> DataFrame:
    """Convert date and timestamp columns (all of them by default) to fractional days before ``as_of``."""
    datetime_cols = [
        name
        for name in columns_of_type(df, TIME_TYPES)
        if names is None or name in names
    ]
    return df.withColumns({name: days_before(name, as_of) for name in datetime_cols})


def power_terms(names: Sequence[str], degrees: Degrees) -> list[tuple[str, int]]:
    """Return (column, exponent) pairs up to a maximum degree, given either globally or per column."""
    max_degrees = (
        degrees if isinstance(degrees, Mapping) else dict.fromkeys(names, degrees)
    )
    if set(max_degrees) != set(names) or any(
        type(degree) is not int or degree < 1 for degree in max_degrees.values()
    ):
        raise ValueError(
            f"Give one positive whole degree, or one for each of {list(names)}, not {degrees!r}"
        )
    return [
        (name, degree) for name in names for degree in range(1, max_degrees[name] + 1)
    ]


def add_powers(df: DataFrame, names: Sequence[str], degrees: Degrees) -> DataFrame:
    """Add polynomial features ``<name>_<k>`` up to each column's degree, without interaction terms."""
    return df.withColumns(
        {
            f"{name}_{degree}": power(name, degree)
            for name, degree in power_terms(names, degrees)
        }
    )


@dataclass(eq=False)
class StandardizerModel(Fitted):
    """Fitted per-column means and standard deviations. A column whose standard deviation is None scales to null."""

    means: dict[str, float | None]
    deviations: dict[str, float | None]
    suffix: str = ""

    def scaled(self, name: str) -> Column:
        """Return the column's z-score."""
        return (finite(name) - F.lit(self.means[name])) / F.lit(self.deviations[name])

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name + self.suffix: self.scaled(name) for name in self.means}
        )


@dataclass(eq=False)
class Standardizer(Learner):
    """Scale columns (all numeric columns by default) to zero mean and unit variance.

    By default, the sample standard deviation is used and constant columns become null. With ``population``,
    the population standard deviation is used and they become 0. Without a ``suffix``, the columns are overwritten.
    """

    names: Sequence[str] | None = None
    population: bool = False
    suffix: str = ""

    def _fit(self, df: DataFrame) -> StandardizerModel:
        names = columns_of_type(df) if self.names is None else self.names
        stddev_fn = F.stddev_pop if self.population else F.stddev_samp
        stats = df.agg(
            *[F.struct(F.avg(value), stddev_fn(value)) for value in map(finite, names)]
        ).first()
        fallback_stddev = 1.0 if self.population else None
        return StandardizerModel(
            {name: mean for name, (mean, _) in zip(names, stats)},
            {
                name: stddev or fallback_stddev
                for name, (_, stddev) in zip(names, stats)
            },
            self.suffix,
        )


@dataclass(eq=False)
class QuantileBinnerModel(Fitted):
    """Fitted right-closed bins, with edges spanning the column's minimum to its maximum."""

    name: str
    edges: list[float]
    output_col: str = "bin"

    def edge(self, index: Column) -> Column:
        """Return the edge at ``index``. Bin ``i`` has lower edge ``i`` and upper edge ``i + 1``."""
        return F.get(F.lit(self.edges).cast("array<double>"), index)

    def _transform(self, df: DataFrame) -> DataFrame:
        above_edge_flags = [
            (column(self.name) > float(edge)).cast("int") for edge in self.edges[1:-1]
        ]
        return df.withColumn(
            self.output_col,
            F.when(is_finite(self.name), pairwise_sum(above_edge_flags)),
        )


@dataclass(eq=False)
class QuantileBinner(Learner):
    """Discretize a column into ``bins`` equal-frequency bins, numbered from 0. Equal values share a bin.

    Edges are exact, interpolated quantiles by default. If ``rank_error`` is set (as a fraction of the row
    count), they are approximated with a single-pass sketch. Duplicate edges would leave a bin empty, so
    they raise ``ValueError`` unless ``allow_repeated_edges`` is set.
    """

    name: str
    bins: int = 10
    output_col: str = "bin"
    rank_error: float | None = None
    allow_repeated_edges: bool = False

    def _fit(self, df: DataFrame) -> QuantileBinnerModel:
        if self.bins < 1:
            raise ValueError(f"bins must be positive, not {self.bins}")
        probabilities = [Fraction(i, self.bins) for i in range(self.bins + 1)]
        if self.rank_error is None:
            edges = exact_quantiles(df, self.name, probabilities).get((), [])
        else:
            value = finite(self.name)
            sketch = F.percentile_approx(
                value, [float(p) for p in probabilities], math.ceil(1 / self.rank_error)
            )
            min_value, quantiles, max_value = df.agg(
                F.min(value), sketch, F.max(value)
            ).first()
            edges = [min_value, *quantiles[1:-1], max_value] if quantiles else []
        if len(set(edges)) < len(edges) and not self.allow_repeated_edges:
            raise ValueError(
                f"{self.name} has too many ties for {self.bins} bins; the edges repeat: {edges}"
            )
        return QuantileBinnerModel(self.name, edges, self.output_col)
