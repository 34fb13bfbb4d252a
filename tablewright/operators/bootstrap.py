"""Resampling with replacement. Samples are deterministic for a given seed, regardless of partitioning or row order."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from tablewright.arrays import sum_over_batches
from tablewright.functions.draws import POISSON_CDF, poisson_sample_count, random_key
from tablewright.functions.names import as_name_list, column, columns
from tablewright.functions.numeric import prevent_inlining
from tablewright.operators.moments import Moments, table_moments
from tablewright.operators.ranking import exact_quantiles
from tablewright.runtime import create_local_dataframe

REPLICATE = "replicate"
ROWS_PER_BLOCK = 1_000_000
MIN_BLOCKS, MAX_BLOCKS = 64, 1 << 20
DRAW_BITS = 16
DRAWS_PER_CHUNK = 1 << 15

# Either an aggregate expression, or a function that maps the resampled rows to (replicate, value) rows.
Statistic = Column | Callable[[DataFrame], DataFrame]


def _make_rng(seed: int, *stream_ids: int) -> np.random.Generator:
    return np.random.default_rng([seed % 2**64, *stream_ids])


def exact_resamples(
    df: DataFrame, id_col: str, replicates: int, seed: int = 0
) -> DataFrame:
    """Generate resamples of exactly n rows, returning ``replicate`` (1-based), the id and its sample count ``copies``.

    Rows are hashed into blocks. The n draws are allocated first across blocks and then, within each
    task, across the block's rows. This is equivalent to one multinomial draw. Only the ids are shuffled, once.
    """
    ids_df = df.select(column(id_col))
    n_rows = ids_df.count()
    n_blocks = min(max(MIN_BLOCKS, math.ceil(n_rows / ROWS_PER_BLOCK)), MAX_BLOCKS)
    assigned_df = ids_df.withColumn(
        "_block", F.pmod(random_key(seed, id_col), n_blocks)
    )
    block_counts = assigned_df.groupBy("_block").count().toArrow().sort_by("_block")
    block_ids = block_counts["_block"].to_numpy()
    block_sizes = block_counts["count"].to_numpy()
    block_probs = block_sizes / n_rows if n_rows else [1.0]
    draws_per_block = _make_rng(seed).multinomial(n_rows, block_probs, size=replicates)

    def sample_block(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        block_id = key[0].as_py()
        row_ids = pa.concat_arrays([batch.column(id_col) for batch in batches]).sort()
        for replicate, n_draws in enumerate(
            draws_per_block[:, np.searchsorted(block_ids, block_id)], start=1
        ):
            sample_indices = _make_rng(seed, replicate, block_id).integers(
                len(row_ids), size=n_draws
            )
            copies = np.bincount(sample_indices).astype(np.int32)
            unique_indices = np.flatnonzero(copies)
            arrays = [
                np.full(len(unique_indices), replicate, np.int32),
                row_ids.take(unique_indices),
                copies[unique_indices],
            ]
            yield pa.record_batch(arrays, names=[REPLICATE, id_col, "copies"])

    schema = (
        StructType()
        .add(REPLICATE, IntegerType())
        .add(id_col, ids_df.schema[0].dataType)
        .add("copies", IntegerType())
    )
    return assigned_df.groupBy("_block").applyInArrow(sample_block, schema)


def poisson_resamples(
    df: DataFrame,
    id_cols: str | Sequence[str],
    replicates: int,
    seed: int = 0,
    with_original: bool = False,
) -> DataFrame:
    """Generate resamples of about n rows without a shuffle, adding ``replicate`` and ``copies`` to the sampled rows.

    Each row's sample count is an independent Poisson draw, which approximates the standard bootstrap for large n.
    Replicates are numbered from 1; ``with_original`` includes the original data as replicate 0.
    """
    replicate_ids = F.explode(
        F.sequence(F.lit(0 if with_original else 1), F.lit(replicates), F.lit(1))
    )
    keyed_df = df.withColumn(REPLICATE, replicate_ids).withColumn(
        "copies", random_key(seed, *as_name_list(id_cols), REPLICATE)
    )
    copies = poisson_sample_count("copies")
    if with_original:
        copies = F.when(F.col(REPLICATE) == 0, 1).otherwise(copies)
    return keyed_df.withColumn("copies", prevent_inlining(copies)).filter(
        F.col("copies") > 0
    )


def expand_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times and drop that column."""
    return df.withColumn(
        "copies", F.explode(F.array_repeat(F.lit(1), F.col("copies")))
    ).drop("copies")


def bootstrap(
    df: DataFrame,
    id_cols: str | Sequence[str],
    statistics: Mapping[str, Statistic],
    replicates: int,
    seed: int = 0,
    with_original: bool = False,
) -> DataFrame:
    """Return one row per Poisson resample with ``replicate``, the sample size ``n_drawn`` and a column per statistic.

    Any Spark aggregate can be used as a statistic. All aggregates share one scan, without materializing the
    resamples. Avoid aggregates that buffer a whole group in memory, such as ``F.median``; :func:`median` is also exact.
    """
    resampled_df = expand_copies(
        poisson_resamples(df, id_cols, replicates, seed, with_original)
    )
    aggregates = [
        stat.alias(name)
        for name, stat in statistics.items()
        if isinstance(stat, Column)
    ]
    stat_dfs = [
        resampled_df.groupBy(REPLICATE).agg(F.count("*").alias("n_drawn"), *aggregates)
    ]
    stat_dfs += [
        stat(resampled_df).toDF(REPLICATE, name)
        for name, stat in statistics.items()
        if not isinstance(stat, Column)
    ]

    replicate_ids = range(0 if with_original else 1, replicates + 1)
    result_df = create_local_dataframe(
        df.sparkSession,
        [(replicate,) for replicate in replicate_ids],
        f"{REPLICATE} int",
    )
    for stat_df in stat_dfs:
        result_df = result_df.join(F.broadcast(stat_df), REPLICATE, "left")
    return result_df.select(
        REPLICATE,
        F.coalesce("n_drawn", F.lit(0)).alias("n_drawn"),
        *columns(statistics),
    )


def bootstrap_moments(
    df: DataFrame,
    id_cols: str | Sequence[str],
    names: Sequence[str],
    replicates: int,
    seed: int = 0,
) -> list[Moments]:
    """Compute the moments of each Poisson resample, e.g. for linear regression. Incomplete rows are ignored.

    Each batch is multiplied by a matrix of sample counts instead of having its rows duplicated, which is
    much cheaper than :func:`bootstrap` for hundreds of replicates.
    """
    center = table_moments(df, names).mean
    n_terms = len(names) + 1
    # Multiplicative hashing: multiply each row key by random odd numbers per replicate and use the high bits as draws.
    multipliers = _make_rng(seed).integers(
        2**64, size=(2, replicates, 1), dtype=np.uint64
    ) | np.uint64(1)
    probabilities = (np.arange(1 << DRAW_BITS) + 0.5) / (1 << DRAW_BITS)
    poisson_lookup = np.searchsorted(POISSON_CDF, probabilities).astype(np.uint8)

    def sum_cross_products(batch: pa.RecordBatch) -> Iterator[tuple[int, tuple]]:
        keys, *values = (
            array.to_numpy(zero_copy_only=False) for array in batch.columns
        )
        terms = np.column_stack([np.ones(len(keys)), np.column_stack(values) - center])
        terms[~np.isfinite(terms).all(axis=1)] = 0
        cross_products = (terms[:, :, None] * terms[:, None, :]).reshape(len(terms), -1)
        for row_indices in np.array_split(
            np.arange(len(keys)), math.ceil(len(keys) * replicates / DRAWS_PER_CHUNK)
        ):
            draws = keys[row_indices].view(np.uint64) * multipliers[0]
            draws ^= draws >> 32
            draws *= multipliers[1]
            draws >>= 64 - DRAW_BITS
            yield 0, (
                poisson_lookup.take(draws.view(np.int64)).astype(float)
                @ cross_products[row_indices],
            )

    keyed_df = df.select(
        random_key(seed, *as_name_list(id_cols)),
        *[col.cast("double") for col in columns(names)],
    )
    (sums,) = sum_over_batches(keyed_df, sum_cross_products).get(
        0, [np.zeros((replicates, n_terms**2))]
    )

    def to_moments(gram: np.ndarray) -> Moments:
        mean_offset = gram[0, 1:] / max(gram[0, 0], 1)
        scatter = gram[1:, 1:] - gram[0, 0] * np.outer(mean_offset, mean_offset)
        has_variance = np.diag(scatter) > 1e-12 * np.diag(gram)[1:]
        return Moments(
            round(gram[0, 0]),
            center + mean_offset,
            scatter * np.outer(has_variance, has_variance),
        )

    return [to_moments(gram) for gram in sums.reshape(replicates, n_terms, n_terms)]


def quantile(name: str, probability: Fraction | float) -> Statistic:
    """Build a :func:`bootstrap` statistic for the exact, interpolated quantile of a column."""

    def compute_per_replicate(resampled_df: DataFrame) -> DataFrame:
        quantiles = exact_quantiles(resampled_df, name, [probability], by=[REPLICATE])
        rows = [(replicate, value) for (replicate,), (value,) in quantiles.items()]
        return create_local_dataframe(
            resampled_df.sparkSession, rows, f"{REPLICATE} int, value double"
        )

    return compute_per_replicate


def median(name: str) -> Statistic:
    """Build a :func:`bootstrap` statistic for the exact median of a column."""
    return quantile(name, Fraction(1, 2))


def correlation(x_col: str, y_col: str) -> Statistic:
    """Return the Pearson correlation, or null if either column is constant (where ``F.corr`` fails in ANSI mode)."""
    x, y = column(x_col), column(y_col)
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
