"""Individual data cleaning steps. Null and NaN are treated as missing; empty strings are not."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tablewright.functions.names import (
    as_name_list,
    column,
    columns,
    deduplicate_names,
    quote,
)
from tablewright.functions.numeric import pairwise_sum

CATEGORICAL = "categorical"
TIME_TYPES = (DateType, TimestampType, TimestampNTZType)


def value_or_null(df: DataFrame, name: str) -> Column:
    """Return the column with NaN replaced by null. Non-floating-point columns are returned unchanged."""
    value = column(name)
    return (
        F.when(~F.isnan(value), value)
        if isinstance(df.schema[name].dataType, (DoubleType, FloatType))
        else value
    )


def fingerprint(df: DataFrame, name: str) -> Column:
    """Return a compact key for equality comparisons, replacing long strings with their SHA-256 hash."""
    if df.schema[name].dataType == StringType():
        raw_bytes = column(name).cast("binary")
        return F.when(F.octet_length(column(name)) < 32, raw_bytes).otherwise(
            F.unhex(F.sha2(raw_bytes, 256))
        )
    return value_or_null(df, name)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, since Spark treats NaN as non-null and sorts it above all numbers."""
    float_fields = [
        field
        for field in df.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    ]
    cleaned_cols = {
        f.name: value_or_null(df, f.name).alias(f.name, metadata=f.metadata)
        for f in float_fields
    }
    return df.select([cleaned_cols.get(name, quote(name)) for name in df.columns])


def drop_duplicates(
    df: DataFrame, id_col: str, keep: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate on all columns except the id, keeping the row with the lowest id. NaN is converted to null.

    Partial aggregation combines duplicates before the shuffle. If ``keep`` is set, only the id and those
    columns are returned, and long strings in the other columns are hashed to reduce shuffle size.
    """
    data_cols = [name for name in df.columns if name != id_col]
    output_cols = [name for name in data_cols if keep is None or name in keep]
    fingerprints = [
        fingerprint(df, name) for name in data_cols if name not in output_cols
    ]
    deduplicated_df = (
        nan_to_null(df)
        .groupBy(*columns(output_cols), *fingerprints)
        .agg(F.min(column(id_col)).alias(id_col))
    )
    return deduplicated_df.select(
        columns(name for name in df.columns if name == id_col or name in output_cols)
    )


def count_non_null(df: DataFrame, subset: Sequence[str]) -> Column:
    """Count each row's non-missing values across the ``subset`` columns."""
    return pairwise_sum(
        [value_or_null(df, name).isNotNull().cast("int") for name in subset]
    )


def resolve_min_non_null(how: str, min_filled: int | None, n_values: int) -> int:
    """Return the minimum number of non-missing values, out of ``n_values``, required to keep a row or column.

    'all' drops it if all values are missing, and 'any' if any value is missing. ``min_filled`` overrides ``how``.
    """
    if how not in ("all", "any"):
        raise ValueError(f"how must be 'all' or 'any', not {how!r}")
    if min_filled is not None:
        return min_filled
    return 1 if how == "all" else n_values


def drop_sparse_rows(
    df: DataFrame,
    subset: Sequence[str],
    how: str = "all",
    min_filled: int | None = None,
) -> DataFrame:
    """Drop rows with too few non-missing values in ``subset``; see :func:`resolve_min_non_null`."""
    min_non_null = resolve_min_non_null(how, min_filled, len(subset))
    meets_threshold = count_non_null(df, subset) >= min_non_null
    if subset and min_non_null == len(subset):
        # These redundant null checks enable predicate pushdown to the file scan.
        meets_threshold &= reduce(and_, [column(name).isNotNull() for name in subset])
    return df.filter(meets_threshold)


def complete_cases(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Select the ``subset`` columns and drop rows with a missing value in any of them."""
    return drop_sparse_rows(df.select(columns(subset)), subset, "any")


def count_filled(df: DataFrame, subset: Sequence[str]) -> tuple[int, dict[str, int]]:
    """Compute the row count and the number of non-missing values per column in a single scan."""
    n_rows, *non_null_counts = df.agg(
        F.count("*"), *[F.count(value_or_null(df, name)) for name in subset]
    ).first()
    return n_rows, dict(zip(subset, non_null_counts))


@dataclass(frozen=True)
class ColumnFilterResult:
    """The result of a column filter: the filtered DataFrame and the count for each checked column."""

    table: DataFrame
    counts: dict[str, int]

    @property
    def verdicts(self) -> list[tuple[str, int, bool]]:
        """A ``(name, count, is_retained)`` tuple for each checked column."""
        return [
            (name, count, name in self.table.columns)
            for name, count in self.counts.items()
        ]


def drop_sparse_columns(
    df: DataFrame,
    subset: Sequence[str],
    how: str = "all",
    min_filled: int | None = None,
) -> ColumnFilterResult:
    """Drop columns in ``subset`` with too few non-missing values; see :func:`resolve_min_non_null`."""
    n_rows, non_null_counts = count_filled(df, subset)
    min_non_null = resolve_min_non_null(how, min_filled, n_rows)
    return ColumnFilterResult(
        df.drop(*[name for name in subset if non_null_counts[name] < min_non_null]),
        non_null_counts,
    )


def mark_categorical(df: DataFrame, names: str | Sequence[str]) -> DataFrame:
    """Mark columns as categorical in the schema metadata, which is preserved across Parquet round trips."""
    marked_cols = {
        name: column(name).alias(
            name, metadata=df.schema[name].metadata | {CATEGORICAL: True}
        )
        for name in as_name_list(names)
    }
    return df.select([marked_cols.get(name, quote(name)) for name in df.columns])


def categorical_columns(df: DataFrame) -> list[str]:
    """Return the names of the columns marked by :func:`mark_categorical`."""
    return [field.name for field in df.schema if field.metadata.get(CATEGORICAL)]


def columns_of_type(
    df: DataFrame, types: type[DataType] | tuple[type[DataType], ...] = NumericType
) -> list[str]:
    """Return the names of columns of the given types (numeric by default), excluding those marked categorical."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, types) and not f.metadata.get(CATEGORICAL)
    ]


def promote_header(df: DataFrame, order_col: str) -> tuple[DataFrame, list[str]]:
    """Name the columns after the cells of the first row by the unique ``order_col``, and remove that row.

    A null cell keeps the old name. Returns the table and the names exactly as written; in the table
    itself, names that Spark could not tell apart are numbered and empty ones keep the old name.
    """
    data_cols = [name for name in df.columns if name != order_col]
    sorted_df = df.orderBy(column(order_col)).select(
        column(order_col), *[c.cast("string") for c in columns(data_cols)]
    )
    header = sorted_df.first()
    if header is None:
        return df.select(columns([order_col, *data_cols])), data_cols
    header_names = [
        old if new is None else new for old, new in zip(data_cols, header[1:])
    ]
    unique_names = deduplicate_names(
        [new or old for old, new in zip(data_cols, header_names)], taken=[order_col]
    )
    data_df = df.filter(column(order_col) > header[0]).select(
        columns([order_col, *data_cols])
    )
    return data_df.toDF(order_col, *unique_names), header_names
