"""Convert feature vectors between Spark and NumPy in Arrow batches."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Hashable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from tablewright.functions.numeric import complete_or_null, prevent_inlining
from tablewright.runtime import (
    MAX_SUMMARY_ROWS,
    cached,
    repartition_if_small,
    target_task_count,
)

BLOCK_BYTES = 32 << 20
MERGE_FAN_IN = 32
BLOCK_SCHEMA = StructType().add("block", BinaryType())

Block = tuple[np.ndarray, ...]
Summary = tuple[np.ndarray | float, ...]


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Return a matrix with one row per non-null vector. Each vector must have length ``width``."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(-1, width)


def to_list_array(
    matrix: np.ndarray, valid_mask: np.ndarray | None = None
) -> pa.ListArray:
    """Convert matrix rows to an Arrow list array, inserting a null wherever ``valid_mask`` is false."""
    valid_mask = np.ones(len(matrix), bool) if valid_mask is None else valid_mask
    offsets = np.append(0, np.cumsum(valid_mask) * matrix.shape[1]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=pa.array(~valid_mask))


def group_duplicate_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return stable sort indices that make duplicate rows adjacent, and the start offset of each run.

    Rows are sorted by a scalar projection. If distinct rows collide on it, the only effect is that duplicates may be
    split across several runs.
    """
    order = np.argsort(
        (rows * np.sqrt(np.arange(rows.shape[1]) + np.pi)).sum(axis=1), kind="stable"
    )
    sorted_rows = rows.take(order, axis=0)
    return order, np.flatnonzero(
        np.append(True, (sorted_rows[1:] != sorted_rows[:-1]).any(axis=1))[: len(rows)]
    )


def map_vectors(
    vector_col: str, width: int, function: Callable[[np.ndarray], np.ndarray]
) -> Column:
    """Apply a matrix-to-matrix function to a vector column, returning null for null or incomplete vectors."""

    @F.arrow_udf("array<double>")
    def apply(batch: pa.Array) -> pa.Array:
        return to_list_array(
            function(to_matrix(batch, width)),
            batch.is_valid().to_numpy(zero_copy_only=False),
        )

    return prevent_inlining(
        apply(complete_or_null(vector_col, width).cast("array<double>"))
    )


def release_memory() -> None:
    """Release unused memory to the OS. Spark keeps idle workers alive, and they would otherwise stay at peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _serialize_block(value: object) -> pa.RecordBatch:
    return pa.record_batch({"block": [pickle.dumps(value, protocol=5)]})


def deserialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator:
    """Deserialize the blocks from the record batches of a :func:`packed` table."""
    return (
        pickle.loads(payload.as_buffer())
        for batch in batches
        for payload in batch.column("block")
    )


@dataclass(frozen=True)
class CachedBlocks:
    """A cached table with one block per row, in at most ``n_tasks`` partitions."""

    table: DataFrame
    n_tasks: int

    def sum(
        self, function: Callable[[Block], Iterable[tuple[Hashable, Summary]]]
    ) -> dict[Hashable, Summary]:
        """Aggregate the blocks in a single pass with :func:`sum_over_batches`."""

        def summarise_batch(
            batch: pa.RecordBatch,
        ) -> Iterator[tuple[Hashable, Summary]]:
            return (
                item
                for block in deserialize_blocks([batch])
                for item in function(block)
            )

        return sum_over_batches(self.table, summarise_batch, n_tasks=self.n_tasks)


@contextmanager
def packed(
    rows: DataFrame,
    to_block: Callable[[pa.Table], Block],
    tasks: float,
    block_bytes: int = BLOCK_BYTES,
) -> Iterator[CachedBlocks]:
    """Cache rows as blocks of NumPy arrays, so that an iterative fit converts them once rather than per pass.

    ``tasks`` is the estimated workload of one pass, in tasks. Each block is built from about ``block_bytes`` of
    input. The cache spills to disk, and lost blocks are recomputed from lineage.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= block_bytes:
                yield _serialize_block(to_block(pa.Table.from_batches(buffer)))
                buffer, buffered_bytes = [], 0
        if buffer:
            yield _serialize_block(to_block(pa.Table.from_batches(buffer)))

    with cached(
        repartition_if_small(rows, tasks).mapInArrow(pack_partition, BLOCK_SCHEMA)
    ) as blocks:
        # Each task returns a partial result per pass, so bound the task count by cluster size, not data size.
        n_tasks = math.ceil(min(tasks, target_task_count(rows.sparkSession)))
        yield CachedBlocks(blocks.coalesce(n_tasks), n_tasks)


def _merge_summaries(a: Summary, b: Summary) -> Summary:
    return tuple(left + right for left, right in zip(a, b))


def sum_over_batches(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], Iterable[tuple[Hashable, Summary]]],
    add: Callable[[Summary, Summary], Summary] = _merge_summaries,
    n_tasks: int | None = None,
) -> dict[Hashable, Summary]:
    """Sum by key the tuples of numbers and arrays that ``function`` yields for each batch.

    Keys must have low cardinality. Each task returns one partial aggregate. If ``n_tasks`` is unknown or exceeds
    :data:`MERGE_FAN_IN`, the partials are merged into at most that many before they are collected to the driver.
    """

    def reduce_by_key(items: Iterable[tuple[Hashable, Summary]]) -> dict:
        totals = {}
        for key, value in items:
            totals[key] = tuple(add(totals[key], value) if key in totals else value)
            if len(totals) > MAX_SUMMARY_ROWS:
                raise ValueError(
                    f"Too many groups: at most {MAX_SUMMARY_ROWS:,} are supported"
                )
        return totals

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield _serialize_block(
            reduce_by_key(item for batch in batches for item in function(batch))
        )

    def merge_partials(batches: Iterable[pa.RecordBatch]) -> dict:
        return reduce_by_key(
            item for totals in deserialize_blocks(batches) for item in totals.items()
        )

    partials = df.mapInArrow(summarise_partition, BLOCK_SCHEMA)
    if n_tasks is None or n_tasks > MERGE_FAN_IN:
        grouped = partials.withColumn(
            "group", F.spark_partition_id() % MERGE_FAN_IN
        ).repartition("group")
        partials = grouped.mapInArrow(
            lambda batches: [_serialize_block(merge_partials(batches))], BLOCK_SCHEMA
        )
    return merge_partials(partials.toArrow().to_batches())
