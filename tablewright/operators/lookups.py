"""Grouped lookups that stream any number of queries while holding only the current group's members in memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from tablewright.arrays import release_memory
from tablewright.functions.names import columns

CHUNK_BYTES = 8 << 20


def lookup_by_group(
    queries: DataFrame,
    members: DataFrame,
    keys: Sequence[str],
    n_tasks: int,
    build_fn: Callable[[Iterable[pa.RecordBatch]], Any],
    probe_fn: Callable[[Any, pa.Table], pa.Table],
    schema: str | StructType,
    order_col: str,
    result_bytes_per_query: int,
) -> DataFrame:
    """Return the rows of ``probe_fn(build_fn(members), chunk)`` for each chunk of queries in each group.

    A cogroup would materialize all of a group's queries and results in Python at once. Here, queries are buffered
    in Spark's sort, which can spill to disk, and are evaluated against the members in bounded-size chunks.

    Args:
        keys: Non-null integer columns of both DataFrames. The last key modulo ``n_tasks`` is the partition ID.
        build_fn: Builds a group's lookup state. Receives at least one batch, which is empty if there are no members.
        order_col: Column to sort by within each group, for whichever inputs contain it.
        result_bytes_per_query: Estimated size of one query's result, counted toward the chunk size.
    """

    def tag_side(df: DataFrame, side: str) -> DataFrame:
        sort_key = F.col(order_col) if order_col in df.columns else F.lit(None)
        tags = F.lit(int(side == "_asking")).alias("_is_query"), sort_key.alias(
            "_order"
        )
        payloads = {
            "_asking": _placeholder_column(queries.schema),
            "_member": _placeholder_column(members.schema),
        }
        payloads[side] = F.struct(*columns(df.columns))
        return df.select(
            *keys, *tags, *(payload.alias(name) for name, payload in payloads.items())
        )

    def process_group(slices: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        lookup_state = []
        for is_query, side_slices in groupby(slices, itemgetter(1)):
            if not is_query:
                lookup_state.append(
                    build_fn(
                        pa.RecordBatch.from_struct_array(batch["_member"])
                        for *_, batch in side_slices
                    )
                )
                release_memory()
                continue
            for chunk in _rechunk_batches(
                (batch for *_, batch in side_slices), result_bytes_per_query
            ):
                if not lookup_state:
                    lookup_state.append(
                        build_fn(
                            [
                                pa.RecordBatch.from_struct_array(
                                    chunk["_member"].chunk(0)[:0]
                                )
                            ]
                        )
                    )
                yield from probe_fn(
                    lookup_state[0], pa.Table.from_struct_array(chunk["_asking"])
                ).to_batches()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, slices in groupby(_split_batches_by_group(batches, keys), itemgetter(0)):
            yield from process_group(slices)
            release_memory()

    combined_df = tag_side(queries, "_asking").union(tag_side(members, "_member"))
    sorted_df = combined_df.repartitionById(n_tasks, keys[-1]).sortWithinPartitions(
        *keys, "_is_query", "_order"
    )
    return sorted_df.drop("_order").mapInArrow(process_partition, schema)


def _placeholder_column(kind: DataType) -> Column:
    """Build a placeholder column of the given type.

    Arrays and maps are empty rather than null, because Spark is very slow to convert consecutive null lists to Arrow.
    """
    if isinstance(kind, StructType):
        return F.struct(
            *(_placeholder_column(field.dataType).alias(field.name) for field in kind)
        )
    if isinstance(kind, ArrayType):
        return F.array().cast(kind)
    return (F.create_map() if isinstance(kind, MapType) else F.lit(None)).cast(kind)


def _split_batches_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[list, int, pa.RecordBatch]]:
    """Split batches wherever the group key or ``_is_query`` changes, yielding ``(group_key, is_query, slice)``."""
    for batch in filter(len, batches):
        key_matrix = np.column_stack(
            [batch[name].to_numpy() for name in (*keys, "_is_query")]
        )
        boundaries = np.flatnonzero(np.diff(key_matrix, axis=0).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            *group_key, is_query = key_matrix[start].tolist()
            yield group_key, is_query, batch.slice(start, end - start)


def _rechunk_batches(
    batches: Iterable[pa.RecordBatch], result_bytes_per_query: int
) -> Iterator[pa.Table]:
    """Rechunk batches into Arrow tables of about :data:`CHUNK_BYTES` each, including their estimated result size."""
    buffer, remaining_bytes = [], CHUNK_BYTES
    for batch in batches:
        row_bytes = batch.nbytes // len(batch) + result_bytes_per_query
        while len(batch):
            buffer.append(batch[: max(remaining_bytes // row_bytes, 1)])
            batch = batch[len(buffer[-1]) :]
            remaining_bytes = remaining_bytes - len(buffer[-1]) * row_bytes
            if remaining_bytes < row_bytes:
                yield pa.Table.from_batches(buffer)
                buffer, remaining_bytes = [], CHUNK_BYTES
    if buffer:
        yield pa.Table.from_batches(buffer)
