"""Column profiling: missing values, parse failures and cardinality."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.names import column
from tablewright.functions.text import parse_number
from tablewright.operators.cleaning import (
    ColumnFilterResult,
    fingerprint,
    value_or_null,
)


def _aggregate_per_column(
    df: DataFrame, names: Sequence[str], metrics: Sequence[Mapping[str, Column]]
) -> DataFrame:
    """Return one row per column with ``column_name``, ``n_rows`` and its metrics, using a single aggregation."""
    structs = [
        F.struct(
            F.lit(col_index).alias("number"),
            *[expr.alias(name) for name, expr in col_metrics.items()],
        )
        for col_index, col_metrics in enumerate(metrics)
    ]
    aggregated_df = df.agg(
        F.count("*").alias("n_rows"), F.array(*structs).alias("measures")
    )
    metrics_df = aggregated_df.select("n_rows", F.inline("measures"))
    return metrics_df.select(
        F.get(F.lit(list(names)), "number").alias("column_name"), "*"
    ).drop("number")


def null_profile(df: DataFrame, target: str | None = None) -> DataFrame:
    """Report the count and percentage of missing values for columns that have any, always including ``target``."""
    metrics = [
        {"n_missing": F.count_if(value_or_null(df, name).isNull())}
        for name in df.columns
    ]
    profile_df = _aggregate_per_column(df, df.columns, metrics).select(
        "column_name",
        F.col("column_name").eqNullSafe(target).alias("is_target"),
        "n_missing",
        F.try_divide(100.0 * F.col("n_missing"), "n_rows").alias("pct_missing"),
    )
    return profile_df.filter(F.col("is_target") | (F.col("n_missing") > 0))


def coerce_numeric(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace the columns with their parsed numeric values. Unparseable values become null."""
    return df.withColumns({name: parse_number(name) for name in names})


def coercion_report(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Summarize :func:`coerce_numeric` per column: input nulls, parse failures, percentage missing and mean."""
    parsed_df = df.select(
        *[column(name).isNull().alias(f"was_null{i}") for i, name in enumerate(names)],
        *[parse_number(name).alias(f"parsed{i}") for i, name in enumerate(names)],
    )
    metrics = [
        {
            "n_null": F.count_if(f"was_null{i}"),
            "n_parsed": F.count(f"parsed{i}"),
            "mean_value": F.avg(f"parsed{i}"),
        }
        for i in range(len(names))
    ]
    n_missing = F.col("n_rows") - F.col("n_parsed")
    return _aggregate_per_column(parsed_df, names, metrics).select(
        "column_name",
        "n_rows",
        "n_null",
        (n_missing - F.col("n_null")).alias("n_failed"),
        F.try_divide(100.0 * n_missing, "n_rows").alias("pct_missing"),
        "mean_value",
    )


def distinct_counts(df: DataFrame, names: Sequence[str]) -> dict[str, int]:
    """Return the exact number of distinct non-missing values in each column.

    All columns share one scan and one shuffle. Shuffled rows stay narrow by using one field per data type
    rather than one per column.
    """
    fingerprints_df = df.select([fingerprint(df, name).alias(name) for name in names])
    field_by_type = {
        dtype: f"slot{i}"
        for i, dtype in enumerate(dict.fromkeys(dict(fingerprints_df.dtypes).values()))
    }

    def build_value_struct(col_index: int, name: str, col_type: str) -> Column:
        fields = [
            (column(name) if dtype == col_type else F.lit(None)).alias(field)
            for dtype, field in field_by_type.items()
        ]
        return F.struct(
            F.when(column(name).isNotNull(), col_index).alias("number"), *fields
        )

    structs = [
        build_value_struct(i, *name_and_type)
        for i, name_and_type in enumerate(fingerprints_df.dtypes)
    ]
    distinct_df = (
        fingerprints_df.select(F.inline(F.array(*structs)))
        .dropna(subset="number")
        .distinct()
    )
    counts = dict(distinct_df.groupBy("number").count().collect())
    return {name: counts.get(i, 0) for i, name in enumerate(names)}


def drop_high_cardinality(
    df: DataFrame, names: Sequence[str], max_categories: int | None = 20
) -> ColumnFilterResult:
    """Drop any of the given columns with more than ``max_categories`` distinct values."""
    counts = distinct_counts(df, names)
    high_cardinality_cols = [
        name
        for name in names
        if max_categories is not None and counts[name] > max_categories
    ]
    return ColumnFilterResult(df.drop(*high_cardinality_cols), counts)


def estimate_distinct_counts(
    df: DataFrame, names: Sequence[str], precision: int = 14
) -> DataFrame:
    """Return each column's exact non-missing count (``n_filled``) and approximate distinct count (``n_distinct``).

    Only one HyperLogLog sketch per column is shuffled. The relative standard error is about
    ``2 ** (-precision / 2)``, which is 0.8% by default.
    """

    def build_metrics(value: Column) -> dict[str, Column]:
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), precision
        )
        return {"n_filled": F.count(value), "n_distinct": F.hll_sketch_estimate(sketch)}

    return _aggregate_per_column(
        df, names, [build_metrics(value_or_null(df, name)) for name in names]
    ).drop("n_rows")
