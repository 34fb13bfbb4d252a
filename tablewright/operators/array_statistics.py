"""Aggregate and bootstrap DataFrames with user-defined statistics on NumPy arrays.

A plain function needs the full resample, which must fit in one task. A :class:`MergeableStatistic` processes rows in
chunks and scales to any size: one scan partially aggregates all resamples, and only partial aggregates are shuffled.
"""

from __future__ import annotations

import math
import pickle
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.draws import bootstrap_sample_counts, random_key
from tablewright.functions.names import as_name_list, columns
from tablewright.operators.bootstrap import REPLICATE
from tablewright.runtime import core_count, repartition_if_small

PART_ROWS = 1 << 17
SUMMARY_SCHEMA = pa.schema(
    {REPLICATE: pa.int32(), "n_drawn": pa.int64(), "summary": pa.binary()}
)
SUMMARY_SCHEMA_DDL = f"{REPLICATE} int, n_drawn long, summary binary"

ArrayFunction = Callable[..., ArrayLike]


@dataclass(frozen=True)
class MergeableStatistic:
    """A vector of statistics computed by merging partial aggregates. Can also be called directly on full arrays.

    Attributes:
        summarise: ``summarise(*arrays, **keywords)`` returns a small, picklable partial aggregate for a chunk of rows.
        merge: ``merge(a, b)`` combines two partial aggregates. Chunk order and size are not guaranteed.
        finish: ``finish(summary, **keywords)`` returns the final statistics. Defaults to the identity function.
        random_parts: Whether each chunk must be a large random sample of the rows, which requires a shuffle.
    """

    summarise: Callable[..., Any]
    merge: Callable[[Any, Any], Any] = np.add
    finish: ArrayFunction = lambda summary, /, **keywords: summary
    random_parts: bool = False

    def __call__(self, /, *arrays: np.ndarray, **keywords: Any) -> ArrayLike:
        return self.finish(self.summarise(*arrays, **keywords), **keywords)


def block_average(function: ArrayFunction) -> MergeableStatistic:
    """Build a statistic that averages ``function`` over random blocks of rows, weighted by block size.

    For a smooth estimator, such as a model fit or a quantile, the result differs from the full-data estimate by
    roughly the estimator's bias at the block size (Zhang, Duchi and Wainwright, 2013). Not valid for sums or extrema.
    """

    def summarise(*arrays: np.ndarray, **keywords: Any) -> np.ndarray:
        return len(arrays[0]) * np.append(
            1, np.asarray(function(*arrays, **keywords), float)
        )

    return MergeableStatistic(
        summarise,
        finish=lambda sums, /, **keywords: sums[1:] / (sums[0] or np.nan),
        random_parts=True,
    )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine small batches into larger chunks, since each chunk costs one call and one merge per resample."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= PART_ROWS:
            yield pa.Table.from_batches(pending)
            pending = []
    if pending:
        yield pa.Table.from_batches(pending)


@dataclass(frozen=True)
class _BootstrapAggregator:
    """Compute a statistic for replicates 0 to ``last`` from a random ``key`` and ``n_arrays`` numeric columns."""

    statistic: MergeableStatistic
    keywords: Mapping[str, Any]
    n_arrays: int
    last: int

    def scan(self, rows: DataFrame) -> DataFrame:
        """Compute a partial aggregate per partition and replicate. Only small inputs are repartitioned."""
        replicate_ids = range(self.last + 1)
        return repartition_if_small(rows).mapInArrow(
            lambda batches: [
                self._summarise(_coalesce_batches(batches), replicate_ids)
            ],
            SUMMARY_SCHEMA_DDL,
        )

    def by_block(self, rows: DataFrame, n_blocks: int) -> DataFrame:
        """Compute a partial aggregate per random block and replicate.

        If there are fewer blocks than cores, each block's replicates are split across tasks.
        """
        tasks_per_block = min(
            math.ceil(core_count(rows.sparkSession) / n_blocks), self.last + 1
        )
        first_task_id = F.pmod("key", F.lit(n_blocks)).cast("int") * tasks_per_block
        assigned_df = rows.withColumn(
            "task",
            F.explode(F.sequence(first_task_id, first_task_id + tasks_per_block - 1)),
        )

        def summarise_block(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
            replicate_ids = range(
                key[0].as_py() % tasks_per_block, self.last + 1, tasks_per_block
            )
            return pa.table(
                self._summarise(
                    [block.drop_columns("task").sort_by("key")], replicate_ids
                )
            )

        return (
            assigned_df.repartitionById(n_blocks * tasks_per_block, "task")
            .groupBy("task")
            .applyInArrow(summarise_block, SUMMARY_SCHEMA_DDL)
        )

    def by_group(self, rows: DataFrame, group_cols: list[str]) -> DataFrame:
        """Compute a partial aggregate per chunk, group and replicate. Skewed groups stay distributed across tasks."""

        def summarise_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in _coalesce_batches(batches):
                indexed = chunk.select(group_cols).append_column(
                    "row", pa.array(np.arange(len(chunk)))
                )
                grouped = indexed.group_by(group_cols, use_threads=False).aggregate(
                    [("row", "list")]
                )
                inputs = chunk.drop_columns(group_cols).combine_chunks()
                for group_index, row_indices in enumerate(grouped["row_list"]):
                    summaries = self._summarise(
                        [inputs.take(row_indices.values)], range(self.last + 1)
                    )
                    group_keys = grouped.select(group_cols).take(
                        np.full(len(summaries), group_index)
                    )
                    yield from pa.table(
                        [*group_keys.columns, *summaries.columns],
                        [*group_cols, *SUMMARY_SCHEMA.names],
                    ).to_batches()

        return repartition_if_small(rows).mapInArrow(
            summarise_partition,
            f"{rows.select(group_cols).schema.toDDL()}, {SUMMARY_SCHEMA_DDL}",
        )

    def with_every_replicate(self, summaries_df: DataFrame) -> DataFrame:
        """Add a placeholder row for each replicate so that empty replicates also appear in the result."""
        replicates_df = summaries_df.sparkSession.range(
            self.last + 1, numPartitions=1
        ).select(F.col("id").cast("int"))
        return summaries_df.unionByName(
            replicates_df.toDF(REPLICATE), allowMissingColumns=True
        )

    def estimates(
        self, summaries_df: DataFrame, group_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Incrementally merge the partial aggregates of each group and replicate, and return one row per statistic."""
        statistic = self.statistic
        key_cols = [*group_cols, REPLICATE]

        def merge_and_finish(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            n_drawn, merged = 0, None
            for row in (
                row for batch in batches for row in batch.to_pylist() if row["n_drawn"]
            ):
                summary = pickle.loads(row["summary"])
                merged = statistic.merge(merged, summary) if n_drawn else summary
                n_drawn += row["n_drawn"]
            if not n_drawn:
                merged = statistic.summarise(
                    *np.empty((self.n_arrays, 0)), **self.keywords
                )
            values = np.asarray(
                statistic.finish(merged, **self.keywords), float
            ).ravel()
            yield pa.record_batch(
                {
                    **{
                        name: pa.repeat(value, len(values))
                        for name, value in zip(key_cols, key)
                    },
                    "position": np.arange(len(values), dtype=np.int32),
                    "n_drawn": np.full(len(values), n_drawn),
                    "estimate": pa.array(values, mask=np.isnan(values)),
                }
            )

        schema = f"{summaries_df.select(key_cols).schema.toDDL()}, position int, n_drawn long, estimate double"
        return summaries_df.groupBy(key_cols).applyInArrow(merge_and_finish, schema)

    def _summarise(
        self, chunks: Iterable[pa.Table], replicates: range
    ) -> pa.RecordBatch:
        sample_sizes, merged = Counter(), {}
        for chunk in chunks:
            keys, *arrays = (col.to_numpy() for col in chunk.columns)
            for replicate in replicates:
                sample_indices = np.repeat(
                    np.arange(len(keys)),
                    bootstrap_sample_counts(keys, replicate) if replicate else 1,
                )
                if len(sample_indices):
                    summary = self.statistic.summarise(
                        *(array[sample_indices] for array in arrays), **self.keywords
                    )
                    merged[replicate] = (
                        self.statistic.merge(merged[replicate], summary)
                        if replicate in merged
                        else summary
                    )
                    sample_sizes[replicate] += len(sample_indices)
        pickled = list(map(pickle.dumps, merged.values()))
        return pa.record_batch(
            [list(merged), list(sample_sizes.values()), pickled], schema=SUMMARY_SCHEMA
        )


def _build_key_and_value_columns(
    id_cols: str | Sequence[str], names: Sequence[str], replicates: int, seed: int
) -> list[Column]:
    if replicates < 0 or not names:
        raise ValueError(
            "Expected at least one column, and no negative number of replicates"
        )
    value_cols = [
        col.cast("double").alias(f"array{i}") for i, col in enumerate(columns(names))
    ]
    return [random_key(seed, *as_name_list(id_cols)).alias("key"), *value_cols]


def bootstrap_arrays(
    df: DataFrame,
    id_cols: str | Sequence[str],
    names: Sequence[str],
    function: ArrayFunction | MergeableStatistic,
    replicates: int,
    seed: int = 0,
    keywords: Mapping[str, Any] | None = None,
    in_parts: MergeableStatistic | None = None,
    max_rows: int = 1_000_000,
) -> DataFrame:
    """Apply ``function(*arrays, **keywords)`` to the ``names`` columns of ``df`` and of its Poisson resamples.

    Returns one row per ``replicate`` and ``position`` in the function's output vector, with the sample size
    ``n_drawn`` and the ``estimate`` (null for NaN or None). Replicate 0 is the original data. The other replicates
    match ``poisson_resamples`` for the same ids and seed. The input arrays are unordered and contain doubles, with
    nulls converted to NaN. A replicate with no rows gets empty arrays.

    A :class:`MergeableStatistic` is always computed in chunks. A plain function receives full resamples if ``df`` has
    at most ``max_rows`` rows. Larger inputs require ``in_parts``: either an equivalent :class:`MergeableStatistic` or,
    as a fallback, the function's :func:`block_average`, which uses blocks of about ``max_rows`` rows.
    """
    keyed_df = df.select(_build_key_and_value_columns(id_cols, names, replicates, seed))
    n_rows, statistic = None, function
    if not isinstance(function, MergeableStatistic):
        n_rows = keyed_df.count()
        statistic = (
            MergeableStatistic(function, random_parts=True)
            if n_rows <= max_rows
            else in_parts
        )
    if statistic is None:
        raise ValueError(
            f"A resample of {n_rows:,} rows is beyond max_rows for one task; "
            "pass in_parts=Mergeable(...) or in_parts=block_average(function)"
        )
    aggregator = _BootstrapAggregator(statistic, keywords or {}, len(names), replicates)
    if statistic.random_parts:
        n_blocks = math.ceil(
            (keyed_df.count() if n_rows is None else n_rows) / max_rows
        )
        summaries_df = aggregator.by_block(keyed_df, max(n_blocks, 1))
    else:
        summaries_df = aggregator.scan(keyed_df)
    return aggregator.estimates(aggregator.with_every_replicate(summaries_df))


def bootstrap_groups(
    df: DataFrame,
    by: str | Sequence[str],
    id_cols: str | Sequence[str],
    names: Sequence[str],
    statistic: MergeableStatistic,
    replicates: int,
    seed: int = 0,
    keywords: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Compute :func:`bootstrap_arrays` per group. The grouping columns ``by`` come first in the result.

    All groups and resamples share one scan and only partial aggregates are shuffled, so groups can be any size. Null
    keys form their own group. If a replicate samples no rows from a small group, it has no result for that group.
    """
    by = as_name_list(by)
    if not by or statistic.random_parts:
        raise ValueError(
            "Expected a column to group by, and a statistic that merges parts of any size"
        )
    group_cols = [f"group{i}" for i in range(len(by))]
    aliased_cols = [col.alias(name) for col, name in zip(columns(by), group_cols)]
    keyed_df = df.select(
        *aliased_cols, *_build_key_and_value_columns(id_cols, names, replicates, seed)
    )
    aggregator = _BootstrapAggregator(statistic, keywords or {}, len(names), replicates)
    estimates_df = aggregator.estimates(
        aggregator.by_group(keyed_df, group_cols), group_cols
    )
    return estimates_df.toDF(*by, *estimates_df.columns[len(by) :])


def confidence_intervals(
    estimates_df: DataFrame, by: str | Sequence[str] = (), level: float = 0.95
) -> DataFrame:
    """Compute the ``estimate``, ``bias``, ``standard_error`` and percentile interval for each group and position.

    ``lower`` and ``upper`` bound the central ``level`` fraction of the ``n_replicates`` non-null bootstrap estimates.
    """
    if not 0 < level < 1:
        raise ValueError(f"level must lie between 0 and 1, not {level}")
    observed, resampled = (
        F.when(condition, F.col("estimate"))
        for condition in (F.col(REPLICATE) == 0, F.col(REPLICATE) > 0)
    )
    return estimates_df.groupBy(*columns(as_name_list(by)), "position").agg(
        F.max(observed).alias("estimate"),
        (F.avg(resampled) - F.max(observed)).alias("bias"),
        F.stddev_samp(resampled).alias("standard_error"),
        F.percentile(resampled, (1 - level) / 2).alias("lower"),
        F.percentile(resampled, (1 + level) / 2).alias("upper"),
        F.count(resampled).alias("n_replicates"),
    )


def aggregate_arrays(
    df: DataFrame,
    names: Sequence[str],
    statistic: MergeableStatistic,
    /,
    **keywords: Any,
) -> DataFrame:
    """Compute ``statistic`` over the ``names`` columns in a single scan, returning ``position`` and ``estimate``."""
    return bootstrap_arrays(df, [], names, statistic, 0, keywords=keywords).select(
        "position", "estimate"
    )


def aggregate_groups(
    df: DataFrame,
    by: str | Sequence[str],
    names: Sequence[str],
    statistic: MergeableStatistic,
    /,
    **keywords: Any,
) -> DataFrame:
    """Compute ``statistic`` for groups of any size, returning ``by``, ``position``, ``n_rows`` and ``estimate``."""
    estimates_df = bootstrap_groups(df, by, [], names, statistic, 0, keywords=keywords)
    return estimates_df.drop(REPLICATE).withColumnRenamed("n_drawn", "n_rows")
