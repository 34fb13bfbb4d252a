"""Row numbers, order statistics and distributions for tables and groups too large for a single task.

Row numbers are computed with range partitioning. Order statistics avoid a sort: a histogram locates the value
range containing each target rank, and those ranges are refined with further histograms until each contains
one distinct value. Only counts are shuffled, so ties and skewed groups add no cost. This typically takes two
scans, or about four for a trillion rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from tablewright.functions.names import ColumnOrName, column, columns
from tablewright.functions.numeric import prevent_inlining, finite, is_finite
from tablewright.operators.joins import attach_group_values
from tablewright.runtime import (
    as_tuples,
    collect_bounded,
    collect_tuples,
    create_local_dataframe,
)
from tablewright.sources.workspace import checkpoint

MAX_SPANS = 1_000_000

BANDS_PER_LOG_UNIT = 64
SLOTS_PER_RANGE = 4096
MAX_HISTOGRAM_CELLS = 4_000_000

GroupKey = tuple


@dataclass(frozen=True)
class RankedRows:
    """Ranked rows and per-group row counts, with each group keyed by the tuple of its ``by`` values."""

    rows: DataFrame
    sizes: dict[tuple, int]


def rank_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    name: str = "rank",
) -> RankedRows:
    """Assign 1-based row numbers per group, like ``row_number()``, while distributing each group across tasks.

    Rows are range-partitioned and sorted, and each partition's row numbers are offset by the number of
    preceding rows. End ``order_by`` with an id to make ranks deterministic and avoid skew from tied values.
    """
    sort_keys = [*columns(by), *columns(order_by)]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    # Range boundaries are resampled on every execution, so checkpoint to fix the partitioning before counting.
    partitioned_df = checkpoint(
        sorted_df.withColumns(
            {"_part": F.spark_partition_id(), "_slot": F.monotonically_increasing_id()}
        )
    )
    stats_df = partitioned_df.groupBy("_part", *columns(by)).agg(
        F.min("_slot"), F.count("*")
    )

    sizes: Counter = Counter()
    offsets = {}
    for partition_id, *values, min_id, count in sorted(
        collect_tuples(stats_df, "groups to rank", MAX_SPANS), key=itemgetter(0)
    ):
        group = tuple(values)
        offsets[partition_id, *group] = [sizes[group] + 1 - min_id]
        sizes[group] += count
    offset_df = attach_group_values(
        partitioned_df, ["_part", *by], offsets, "_shift long"
    )
    return RankedRows(
        offset_df.select(
            *columns(df.columns), (F.col("_slot") + F.col("_shift")).alias(name)
        ),
        dict(sizes),
    )


class ValueRange(NamedTuple):
    """A range of ``count`` values in ``[low, high]`` within one band, with ``below`` smaller values in its group."""

    band: int
    low: float
    high: float
    below: int
    count: int


@dataclass(frozen=True)
class OrderStatistics:
    """Per-group counts of finite values, and the run of equal values at each requested rank."""

    sizes: dict[GroupKey, int]
    runs: dict[tuple[GroupKey, int], ValueRange]

    def value(self, group: GroupKey, rank: int) -> float:
        """Return the group's value at the given 0-based rank."""
        return self.runs[group, rank].low


def value_band(name: str, bands_per_log_unit: int = BANDS_PER_LOG_UNIT) -> Column:
    """Map finite values to order-preserving integer log-scale bins, keeping cardinality low at any magnitude."""
    value = column(name).cast("double")
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * bands_per_log_unit)


def _add_value_bands(
    df: DataFrame, value: ColumnOrName, by: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Return the finite values with a ``band`` column, and the aliases of the grouping columns."""
    keys = [f"key{index}" for index in range(len(by))]
    value = column(value) if isinstance(value, str) else prevent_inlining(value)
    values = df.select(*columns(by), value).toDF(*keys, "value")
    if not isinstance(values.schema["value"].dataType, IntegralType):
        values = values.withColumn("value", F.col("value").cast("double"))
    return (
        values.filter(is_finite("value")).withColumn("band", value_band("value")),
        keys,
    )


def order_statistics(
    df: DataFrame,
    value: ColumnOrName,
    get_ranks: Callable[[dict[GroupKey, int]], dict[GroupKey, Iterable[int]]],
    by: Sequence[str] = (),
) -> OrderStatistics:
    """Find the values at exact ranks among the finite values of a numeric column, per group.

    ``get_ranks`` takes the group sizes and returns the 0-based target ranks for each group. Groups are
    keyed by the tuple of their ``by`` values.
    """
    values, keys = _add_value_bands(df, value, by)
    histograms = _collect_histogram(values, keys)
    sizes = {
        group: int(histogram["count"].sum()) for group, histogram in histograms.items()
    }
    runs = {
        (group, rank): _find_range_for_rank(rank, histograms[group], 0)
        for group, target_ranks in get_ranks(sizes).items()
        for rank in target_ranks
    }
    while unresolved := list(
        {(group, run) for (group, _), run in runs.items() if run.low != run.high}
    ):
        histograms = _refine_histogram(values, keys, unresolved, SLOTS_PER_RANGE)
        histograms_by_range = {
            range_key: histograms[(index,)]
            for index, range_key in enumerate(unresolved)
        }
        for (group, rank), run in runs.items():
            if (group, run) in histograms_by_range:
                runs[group, rank] = _find_range_for_rank(
                    rank, histograms_by_range[group, run], run.below
                )
    return OrderStatistics(sizes, runs)


def exact_quantiles(
    df: DataFrame,
    value: ColumnOrName,
    shares: Sequence[Fraction | float],
    by: Sequence[str] = (),
) -> dict[GroupKey, list[float]]:
    """Compute exact quantiles per group, using linear interpolation at position ``(n - 1) * share``."""

    def get_positions(size: int) -> list[tuple[int, Fraction]]:
        return [divmod((size - 1) * Fraction(str(share)), 1) for share in shares]

    def get_bounding_ranks(sizes: dict[GroupKey, int]) -> dict[GroupKey, set[int]]:
        return {
            group: {
                rank + step
                for rank, fraction in get_positions(size)
                for step in (0, bool(fraction))
            }
            for group, size in sizes.items()
        }

    stats = order_statistics(df, value, get_bounding_ranks, by)

    def interpolate(group: GroupKey, rank: int, fraction: Fraction) -> float:
        low = stats.value(group, rank)
        high = stats.value(group, rank + bool(fraction))
        return low + (high - low) * float(fraction)

    return {
        group: [interpolate(group, *pos) for pos in get_positions(size)]
        for group, size in stats.sizes.items()
    }


def _collect_histogram(
    values: DataFrame, keys: list[str], *slot: Column
) -> dict[GroupKey, dict[str, np.ndarray]]:
    """Collect the band, count, min and max of every non-empty bin per group, in ascending order."""
    bins_df = values.groupBy(*keys, "band", *slot).agg(
        F.count("*").alias("count"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    table = collect_bounded(bins_df, "groups to rank", MAX_HISTOGRAM_CELLS).sort_by(
        "low"
    )
    names = ["band", "low", "high", "count"]
    if not keys:
        return (
            {(): {name: table[name].to_numpy() for name in names}}
            if table.num_rows
            else {}
        )
    grouped = table.group_by(keys, use_threads=False).aggregate(
        [(name, "list") for name in names]
    )
    return {
        group: {name: grouped[f"{name}_list"][row].values.to_numpy() for name in names}
        for row, group in enumerate(as_tuples(grouped.select(keys)))
    }


def _refine_histogram(
    values: DataFrame,
    keys: list[str],
    ranges: list[tuple[GroupKey, ValueRange]],
    n_bins: int,
) -> dict:
    """Compute a finer histogram within each range, keyed by the range's index in ``ranges``."""
    value_type = values.schema["value"].dataType
    schema = StructType([values.schema[name] for name in (*keys, "band")])
    schema = (
        schema.add("first", value_type)
        .add("last", value_type)
        .add("range_no", "integer")
    )
    rows = [
        (*group, run.band, run.low, run.high, index)
        for index, (group, run) in enumerate(ranges)
    ]
    ranges_df = create_local_dataframe(values.sparkSession, rows, schema)
    filtered_df = values.filter(
        F.col("value").between(
            min(run.low for _, run in ranges), max(run.high for _, run in ranges)
        )
    )
    join_conditions = [
        filtered_df["band"] == ranges_df["band"],
        *(filtered_df[name].eqNullSafe(ranges_df[name]) for name in keys),
    ]
    matched_df = filtered_df.join(F.broadcast(ranges_df), join_conditions)
    value = F.col("value")
    low = F.col("first")
    high = F.col("last")
    matched_df = matched_df.filter(value.between(low, high)).drop(ranges_df["band"])
    n_bins = max(2, min(n_bins, MAX_HISTOGRAM_CELLS // len(ranges) - 1))
    return _collect_histogram(
        matched_df,
        ["range_no"],
        F.floor((value - low) / (high - low) * n_bins).alias("slot"),
    )


def _find_range_for_rank(
    rank: int, cells: dict[str, np.ndarray], below: int
) -> ValueRange:
    cumulative_counts = below + np.cumsum(cells["count"])
    bin_index = np.searchsorted(cumulative_counts, rank, side="right")
    bin_stats = {name: array[bin_index].item() for name, array in cells.items()}
    return ValueRange(
        below=int(cumulative_counts[bin_index]) - bin_stats["count"], **bin_stats
    )


def ecdf(df: DataFrame, name: str, id_col: str) -> DataFrame:
    """Return the empirical CDF: each finite value with its id, 1-based rank ``place`` and ``height`` (place / n).

    Ties are broken by id, so equal values get different heights.
    """
    ranked = rank_rows(
        df.select(columns([id_col, name])).filter(is_finite(name)),
        [name, id_col],
        name="place",
    )
    return ranked.rows.withColumn("height", F.col("place") / ranked.sizes.get((), 1))


def ecdf_summary(
    df: DataFrame, names: Sequence[str], n_points: int = 100, rank_error: float = 1e-4
) -> DataFrame:
    """Approximate each column's empirical CDF in a single pass using a quantile sketch.

    ``x`` is a column value whose rank is within ``rank_error * n_values`` of that of the quantile
    ``point / n_points``. The last point is the maximum. Columns with no finite values produce no rows.
    """
    probabilities = F.lit([point / n_points for point in range(1, n_points + 1)])

    def build_curve(name: str) -> Column:
        value = finite(name)
        quantiles = F.slice(
            F.percentile_approx(value, probabilities, math.ceil(1 / rank_error)),
            1,
            n_points - 1,
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(value).alias("n_values"),
            F.array_append(quantiles, F.max(value)).alias("curve"),
        )

    curves_df = df.agg(F.array(*map(build_curve, names)).alias("curves")).select(
        F.inline("curves")
    )
    points_df = curves_df.select(
        "column_name", "n_values", F.posexplode("curve").alias("position", "x")
    )
    return points_df.select(
        "column_name", (F.col("position") + 1).alias("point"), "n_values", "x"
    )
