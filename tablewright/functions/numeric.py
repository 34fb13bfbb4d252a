"""Arithmetic on numbers and on ``array<double>`` vectors, in which null, NaN and infinity all count as missing."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.names import ColumnOrName, column

INTERACTIONS: dict[str, Callable[[Column, Column], Column]] = {
    "*": lambda a, b: a * b,
    "+": lambda a, b: a + b,
    "/": F.try_divide,
    "**": F.pow,
    "reciprocal": lambda a, b: F.try_divide(F.lit(1.0), a * b),
}


def is_finite(value: ColumnOrName) -> Column:
    """Return true for finite numbers, false for NaN and infinity, and null for null input."""
    return F.abs(column(value).cast("double")) < math.inf


def all_finite(values: Iterable[ColumnOrName]) -> Column:
    """Return true if all values are finite, otherwise false or null."""
    return reduce(and_, map(is_finite, values))


def finite(value: ColumnOrName) -> Column:
    """Cast the value to double, replacing NaN and infinity with null."""
    number = column(value).cast("double")
    # Infinity times zero is NaN. Unlike CASE WHEN, this lets Spark evaluate an expensive input only once.
    return F.nanvl(number + number * 0.0, F.lit(None))


def above_threshold(value: ColumnOrName, threshold: float = 0) -> Column:
    """Return 1 if the value is strictly above the threshold, otherwise 0 (including for null and NaN)."""
    value = column(value)
    return F.when((value > threshold) & ~F.isnan(value), 1).otherwise(0)


def apply_with_sign(
    value: ColumnOrName, func: Callable[[Column], Column] = F.log
) -> Column:
    """Compute ``func(|x|)`` and negate it for negative x, so log transforms work on signed values."""
    number = finite(value)
    return finite(func(F.abs(number))) * F.when(number < 0, -1.0).otherwise(1.0)


def interaction(a: ColumnOrName, b: ColumnOrName, operation: str = "*") -> Column:
    """Apply one of :data:`INTERACTIONS` to two columns. Returns null unless the inputs and result are finite."""
    if operation not in INTERACTIONS:
        raise ValueError(
            f"Unknown interaction {operation!r}; choose from {list(INTERACTIONS)}"
        )
    return finite(INTERACTIONS[operation](finite(a), finite(b)))


def power(value: ColumnOrName, degree: int) -> Column:
    """Raise the value to a positive power. Returns null if the result is not finite."""
    return finite(F.pow(column(value), F.lit(float(degree))))


def pairwise_sum(terms: Sequence[Column]) -> Column:
    """Sum the terms pairwise to keep the expression tree shallow."""
    if len(terms) < 2:
        return terms[0] if terms else F.lit(0)
    mid = len(terms) // 2
    return pairwise_sum(terms[:mid]) + pairwise_sum(terms[mid:])


def weighted_sum(
    weights: Iterable[float], terms: Iterable[Column], offset: float = 0.0
) -> Column:
    """Compute ``offset + sum(weight * term)``, skipping terms with zero weight."""
    weighted_terms = [
        term * float(weight)
        for weight, term in zip(weights, terms, strict=True)
        if weight
    ]
    return pairwise_sum(weighted_terms) + float(offset)


def is_complete(array_col: str, size: int | Column) -> Column:
    """Check that the array is non-empty and has exactly ``size`` elements, all finite. Never returns null."""
    values = column(array_col)
    # array_contains returns null instead of false if the array contains a null. NaN sorts above infinity.
    values_are_finite = ~F.array_contains(values, -math.inf) & (
        F.array_max(values) < math.inf
    )
    return ((F.size(values) == size) & values_are_finite).eqNullSafe(True)


def complete_or_null(array_col: str, size: int) -> Column:
    """Return the array if it consists of exactly ``size`` finite numbers, otherwise null."""
    return F.when(is_complete(array_col, size), column(array_col))


def class_index(label: ColumnOrName, classes: Sequence) -> Column:
    """Return the zero-based index of the label in ``classes``, or null if it is not found."""
    return (
        F.nullifzero(F.array_position(F.lit(list(classes)), column(label))) - 1
    ).cast("int")


def class_at(index: ColumnOrName, classes: Sequence) -> Column:
    """Return the class at a zero-based index. Inverse of :func:`class_index`."""
    return F.get(F.lit(list(classes)), column(index))


def argmax_index(scores_col: str) -> Column:
    """Return the zero-based index of the highest score in an array. Ties resolve to the lowest index."""
    return (
        F.array_position(column(scores_col), F.array_max(column(scores_col))).cast(
            "int"
        )
        - 1
    )


def argmax_class(scores_col: str, classes: Sequence) -> Column:
    """Return the class with the highest score in an array. Ties resolve to the lowest index."""
    return class_at(argmax_index(scores_col), classes)


def prevent_inlining(value: Column) -> Column:
    """Wrap the expression in a single-row generator to prevent inlining. Use only as a top-level output column.

    Spark inlines an expression into every downstream filter that references it, but never inlines a generator.
    """
    return F.explode(F.array(value))
