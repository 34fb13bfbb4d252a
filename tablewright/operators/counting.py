"""Value counts and pattern match counts. All counts use partial aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.names import as_name_list, column, columns, deduplicate_names
from tablewright.functions.text import TextPattern
from tablewright.operators.cleaning import drop_sparse_rows, value_or_null
from tablewright.operators.joins import merge, set_index
from tablewright.sources.workspace import checkpoint


def build_match_aggregates(
    text_col: str, patterns: Sequence[TextPattern | str], weight: Column | None = None
) -> list[Column]:
    """Build one aggregate expression per pattern that counts the matching rows or sums their ``weight``."""
    patterns = [
        TextPattern(pattern) if isinstance(pattern, str) else pattern
        for pattern in patterns
    ]
    matches = [pattern.found_in(text_col) for pattern in patterns]
    totals = [
        (
            F.count_if(m)
            if weight is None
            else F.coalesce(F.sum(F.when(m, weight)), F.lit(0))
        )
        for m in matches
    ]
    return [
        total.alias(name)
        for total, name in zip(
            totals, deduplicate_names(p.count_name for p in patterns)
        )
    ]


def pattern_counts(
    df: DataFrame,
    text_col: str,
    patterns: Sequence[TextPattern | str],
    by: str | Sequence[str],
    weight_col: str | None = None,
    sort: bool = False,
) -> DataFrame:
    """Count the rows whose text contains a match, or sum their ``weight_col``, for each group and pattern.

    Each row is counted at most once per pattern. Rows with a missing group key are excluded. All patterns
    share one scan; case sensitivity and literal matching are configured on each :class:`TextPattern`.
    """
    group_cols = as_name_list(by)
    weight = None if weight_col is None else value_or_null(df, weight_col)
    counts_df = (
        drop_sparse_rows(df, group_cols, "any")
        .groupBy(columns(group_cols))
        .agg(*build_match_aggregates(text_col, patterns, weight))
    )
    return counts_df.orderBy(columns(group_cols)) if sort else counts_df


def attach_pattern_counts(
    df: DataFrame,
    text_col: str,
    patterns: Sequence[TextPattern | str],
    by: str | Sequence[str],
    weight_col: str | None = None,
    onto: DataFrame | None = None,
) -> DataFrame:
    """Left join :func:`pattern_counts` to ``df``, or to ``onto`` if given. Unmatched rows get null counts."""
    counts_df = pattern_counts(df, text_col, patterns, by, weight_col)
    return merge(
        df if onto is None else onto, set_index(counts_df, by), left_on=by, how="left"
    )


def _count_by_value(df: DataFrame, name: str) -> DataFrame:
    return (
        drop_sparse_rows(df, [name], "any")
        .groupBy(column(name))
        .agg(F.count("*").alias("n_rows"))
    )


def value_counts(df: DataFrame, name: str) -> DataFrame:
    """Return each distinct value's count (``n_rows``) and relative frequency (``share``), ignoring missing values."""
    counts_df = checkpoint(_count_by_value(df, name))
    return counts_df.withColumn(
        "share", F.col("n_rows") / counts_df.agg(F.sum("n_rows")).scalar()
    )


def top_values_in_frequency_range(
    df: DataFrame, name: str, lower: int, upper: int, max_values: int = 20
) -> DataFrame:
    """Return the most frequent values whose row count is strictly between ``lower`` and ``upper``.

    ``place`` is the 1-based rank, with ties broken by value in ascending order.
    """
    in_range_df = _count_by_value(df, name).filter(
        (F.col("n_rows") > lower) & (F.col("n_rows") < upper)
    )
    top_df = in_range_df.orderBy(F.desc("n_rows"), column(name)).limit(max_values)
    sorted_array_df = top_df.agg(
        F.sort_array(
            F.collect_list(F.struct(-F.col("n_rows"), column(name), "n_rows"))
        ).alias("top")
    )
    ranked_df = sorted_array_df.select(F.posexplode("top").alias("position", "entry"))
    return ranked_df.select(
        F.col("entry")[name].alias(name),
        "entry.n_rows",
        (F.col("position") + 1).alias("place"),
    )
