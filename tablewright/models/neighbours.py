"""A k-nearest-neighbour join that scales to query and training tables of any size.

If the training rows fit within the session's broadcast threshold, they are broadcast and searched in each
task. Otherwise the feature space is partitioned into cells with roughly equal row counts. Each query first
searches its own cell, which bounds the distance to its k-th neighbour, and then only the other cells within
that distance. Duplicate vectors are capped at the k lowest ids before the shuffle, since the rest can never
be neighbours. Each task keeps one cell's points in memory and streams the queries in batches.

The neighbours that an approximate search misses depend on the partitioning. It therefore uses cells
regardless of table size, and derives them from the training rows alone.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.arrays import group_duplicate_rows, to_matrix
from tablewright.functions.draws import uniform
from tablewright.functions.names import columns
from tablewright.functions.numeric import complete_or_null, prevent_inlining
from tablewright.models.base import CLASS_INDEX, FEATURES, ID
from tablewright.models.point_index import MAX_COORDINATE, KdTree, PointIndex
from tablewright.operators.joins import row_salt
from tablewright.operators.lookups import lookup_by_group
from tablewright.runtime import (
    get_broadcast_threshold,
    collect_bounded,
    core_count,
    repartition_if_small,
)
from tablewright.sources.workspace import checkpoint

NEIGHBOURS_COL = "neighbours"
NEIGHBOUR_FIELDS = (ID, CLASS_INDEX, "copies")
NEIGHBOURS_TYPE = (
    f"array<struct<distance: double, {ID}: long, {CLASS_INDEX}: int, copies: int>>"
)
NEIGHBOUR_BYTES = 24
# Task memory scales with cell size. Cell size affects the results only for approximate searches.
ROWS_PER_EXACT_CELL = 100_000
ROWS_PER_APPROXIMATE_CELL = 200_000
MIN_APPROXIMATE_CELLS = 16
MAX_LEAVES = 1 << 17
MAX_SAMPLE_ROWS = 1 << 21
SAMPLE_ROWS_PER_LEAF = 256
QUERIES_PER_TRAINING_ROW = 3
MAX_QUERIES_PER_GROUP = 2_000_000
MAX_BUFFERED_BATCHES = 4


@dataclass(frozen=True)
class SearchConfig:
    """Search parameters. The j-th neighbour returned is at most ``1 + slack`` times as far as the true j-th."""

    n_features: int
    k: int
    slack: float = 0.0


def nearest_neighbours(
    df: DataFrame,
    training_df: DataFrame,
    n_rows: int,
    search: SearchConfig,
    n_resamples: int | None = None,
) -> DataFrame:
    """Add a ``neighbours`` column with the k nearest of the ``n_rows`` training rows, ordered by distance and id.

    If ``n_resamples`` is set, both tables must have ``resample`` and ``fold`` columns, and each query searches
    only the other folds of its own resample. Queries with incomplete features get an empty list.
    """
    resample, fold, copies = (
        columns(["resample", "fold", "copies"])
        if n_resamples
        else map(F.lit, [0, 0, 1])
    )
    resampling_cols = [
        resample.alias("_resample"),
        fold.alias("_fold"),
        copies.alias("copies"),
    ]
    points_df = training_df.select(
        F.col(FEATURES).alias("_vector"), ID, CLASS_INDEX, *resampling_cols
    )
    query_df = df.withColumns(
        {
            "_vector": complete_or_null(FEATURES, search.n_features).cast(
                "array<double>"
            ),
            "_resample": resample,
            "_fold": fold if n_resamples else F.lit(-1),
        }
    )
    if not search.slack and n_rows * (
        8 * search.n_features + 24
    ) <= get_broadcast_threshold(df.sparkSession):
        result_df = _broadcast_search(
            repartition_if_small(query_df), points_df.toArrow(), search
        )
    else:
        result_df = _search_by_cell(
            query_df,
            points_df,
            search,
            _build_spatial_partitioner(points_df, n_rows, n_resamples or 1, search),
        )
    return result_df.select(*columns(df.columns), NEIGHBOURS_COL)


def _extract_vectors(rows: pa.Table, width: int) -> np.ndarray:
    return np.clip(to_matrix(rows["_vector"], width), -MAX_COORDINATE, MAX_COORDINATE)


def _cap_duplicate_points(
    points: pa.Table, search: SearchConfig
) -> tuple[pa.Table, np.ndarray]:
    """Keep the k lowest ids for each vector, resample and fold.

    Return the remaining points sorted by id, and a mask of those whose group has reached k duplicates.
    """
    points = points.sort_by(ID)
    fold_keys = [points[name].to_numpy() for name in ("_resample", "_fold")]
    order, starts = group_duplicate_rows(
        np.column_stack([_extract_vectors(points, search.n_features), *fold_keys])
    )
    group_sizes = np.diff(starts, append=len(order))
    inverse_order = np.argsort(order)
    keep_mask = inverse_order - np.repeat(starts, group_sizes)[inverse_order] < search.k
    return (
        points.filter(keep_mask),
        np.repeat(group_sizes >= search.k, group_sizes)[inverse_order[keep_mask]],
    )


class _LocalTrainingPoints:
    """Task-local training rows, indexed lazily for each resample and held-out fold.

    Set ``in_turn`` when queries arrive one fold at a time, so that only the latest index is cached.
    """

    def __init__(
        self, table: pa.Table, search: SearchConfig, in_turn: bool = False
    ) -> None:
        table, _ = _cap_duplicate_points(table, search)
        self.vectors = _extract_vectors(table, search.n_features)
        self.search = search
        self.in_turn = in_turn
        self.fields = {
            name: table[name].to_numpy()
            for name in ("_resample", "_fold", *NEIGHBOUR_FIELDS)
        }
        self.indexes: dict[tuple[int, int], tuple[np.ndarray, PointIndex | None]] = {}

    def _index(self, resample: int, fold: int) -> tuple[np.ndarray, PointIndex | None]:
        if (resample, fold) not in self.indexes:
            if self.in_turn:
                self.indexes.clear()
            rows = np.flatnonzero(
                (self.fields["_resample"] == resample) & (self.fields["_fold"] != fold)
            )
            self.indexes[resample, fold] = rows, (
                PointIndex(self.vectors[rows], self.search.k) if len(rows) else None
            )
        return self.indexes[resample, fold]

    def nearest(self, queries: pa.Table) -> tuple[pa.ListArray, np.ndarray]:
        """Return each query's neighbours, within ``_radius`` if present, and the distance to its k-th neighbour."""
        valid_idx = np.flatnonzero(queries["_vector"].is_valid())
        vectors = _extract_vectors(queries, self.search.n_features)
        resamples, folds = (
            queries[name].to_numpy()[valid_idx] for name in ("_resample", "_fold")
        )
        neighbour_idx = np.full((len(queries), self.search.k), -1)
        distances = np.full(neighbour_idx.shape, np.inf)
        for resample, fold in product(
            np.unique(resamples).tolist(), np.unique(folds).tolist()
        ):
            rows, index = self._index(resample, fold)
            if index is not None:
                in_fold = (resamples == resample) & (folds == fold)
                radius = (
                    queries["_radius"].to_numpy()[valid_idx[in_fold]]
                    if "_radius" in queries.column_names
                    else None
                )
                positions, distances[valid_idx[in_fold]] = index.search(
                    vectors[in_fold], radius, self.search.slack
                )
                neighbour_idx[valid_idx[in_fold]] = np.where(
                    positions < 0, -1, rows[positions]
                )
        return self._as_lists(neighbour_idx, distances), distances[:, -1]

    def _as_lists(
        self, neighbour_idx: np.ndarray, distances: np.ndarray
    ) -> pa.ListArray:
        is_valid = neighbour_idx >= 0
        values = [
            distances[is_valid],
            *(self.fields[name][neighbour_idx[is_valid]] for name in NEIGHBOUR_FIELDS),
        ]
        offsets = np.append(0, np.cumsum(is_valid.sum(axis=1))).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(values, ["distance", *NEIGHBOUR_FIELDS])
        )


def _broadcast_search(
    query_df: DataFrame, points: pa.Table, search: SearchConfig
) -> DataFrame:
    broadcast_points = query_df.sparkSession.sparkContext.broadcast(points)

    @F.arrow_udf(NEIGHBOURS_TYPE)
    def find_neighbours(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        local_points = _LocalTrainingPoints(broadcast_points.value, search)
        for batch in batches:
            yield local_points.nearest(
                pa.table(list(batch), names=["_vector", "_resample", "_fold"])
            )[0]

    return query_df.withColumn(
        NEIGHBOURS_COL,
        prevent_inlining(find_neighbours("_vector", "_resample", "_fold")),
    )


@dataclass(frozen=True)
class _SpatialPartitioner:
    """Partition feature space into one cell per tree leaf and resample, with id ``leaf * n_resamples + resample``."""

    tree: KdTree
    n_resamples: int
    count: int
    rows_per_cell: int

    def own(self, rows: pa.Table) -> pa.Array:
        """Return each row's cell id, or -1 for a null vector."""
        cell_ids = np.full(len(rows), -1, np.int32)
        valid_idx = np.flatnonzero(rows["_vector"].is_valid())
        leaves = self.tree.locate(_extract_vectors(rows, self.tree.low.shape[1]))
        cell_ids[valid_idx] = (
            leaves * self.n_resamples + rows["_resample"].to_numpy()[valid_idx]
        )
        return pa.array(cell_ids)

    def others(self, own_cell: int, rows: pa.Table, radius: np.ndarray) -> pa.ListArray:
        """For each row in ``own_cell``, return the ids of the other cells within its search radius."""
        valid_idx, (own_leaf, resample) = np.flatnonzero(
            rows["_vector"].is_valid()
        ), divmod(own_cell, self.n_resamples)
        pairs = [(np.empty(0, np.int64), np.empty(0, np.int32))]
        for leaf, matches in self.tree.reach(
            _extract_vectors(rows, self.tree.low.shape[1]), radius[valid_idx]
        ):
            if leaf != own_leaf:
                pairs.append(
                    (
                        valid_idx[matches],
                        np.full(
                            len(matches), leaf * self.n_resamples + resample, np.int32
                        ),
                    )
                )
        row_idx, cell_ids = map(np.concatenate, zip(*pairs))
        offsets = np.append(
            0, np.cumsum(np.bincount(row_idx, minlength=len(rows)))
        ).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, cell_ids[np.argsort(row_idx)])


def _build_spatial_partitioner(
    points_df: DataFrame, n_rows: int, n_resamples: int, search: SearchConfig
) -> _SpatialPartitioner:
    """Build a partitioner with roughly equal row counts per cell, using a bounded sample."""
    min_cells = (
        MIN_APPROXIMATE_CELLS
        if search.slack
        else 2 * core_count(points_df.sparkSession)
    )
    target_cells = max(
        min_cells,
        n_rows / (ROWS_PER_APPROXIMATE_CELL if search.slack else ROWS_PER_EXACT_CELL),
    )
    n_leaves = min(math.ceil(target_cells / n_resamples), MAX_LEAVES)
    fraction = min(SAMPLE_ROWS_PER_LEAF * n_leaves, MAX_SAMPLE_ROWS) / n_rows
    sample_df = points_df.where(uniform(0, ID, "_resample") < fraction).select(
        "_vector"
    )
    sample_table = collect_bounded(sample_df, "rows with one id", 2 * MAX_SAMPLE_ROWS)
    unique_vectors = np.unique(
        _extract_vectors(sample_table, search.n_features), axis=0
    )
    # Median splits halve a cell, so set the limit above the target size to get cells of about that size.
    tree = KdTree.build(
        unique_vectors, math.ceil(1.4 * len(unique_vectors) / n_leaves), 1, tight=False
    )
    n_cells = max(int((tree.axis < 0).sum()), n_leaves) * n_resamples
    return _SpatialPartitioner(tree, n_resamples, n_cells, math.ceil(n_rows / n_cells))


def _assign_points_to_cells(
    points_df: DataFrame, search: SearchConfig, cells: _SpatialPartitioner
) -> DataFrame:
    """Add each point's ``_cell``, capping heavily duplicated vectors at k rows per task."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def with_cell_column(rows: pa.Table) -> list[pa.RecordBatch]:
            return rows.append_column("_cell", cells.own(rows)).to_batches()

        buffer: list[pa.Table] = []
        for batch in batches:
            # Buffer vectors that have reached k duplicates so the cap applies across batches. Flush if too many.
            rows, at_cap = _cap_duplicate_points(
                pa.concat_tables([*buffer, pa.table(batch)]), search
            )
            if at_cap.sum() > MAX_BUFFERED_BATCHES * len(batch):
                at_cap[:] = False
            buffer = [rows.filter(at_cap)]
            yield from with_cell_column(rows.filter(~at_cap))
        for rows in buffer:
            yield from with_cell_column(rows)

    return points_df.mapInArrow(
        assign_cells, StructType(list(points_df.schema)).add("_cell", "integer")
    )


def _search_by_cell(
    query_df: DataFrame,
    points_df: DataFrame,
    search: SearchConfig,
    cells: _SpatialPartitioner,
) -> DataFrame:
    """Search each query's own cell, then the other cells within its search radius, and merge the results."""
    query_df = query_df.withColumn("_salt", row_salt(query_df))
    new_fields = StructType.fromDDL(
        f"_cell int, {NEIGHBOURS_COL} {NEIGHBOURS_TYPE}, _radius double, _cells array<int>"
    )
    schema = StructType([*query_df.schema, *new_fields]).toNullable()
    arrow_schema = to_arrow_schema(schema)

    @F.arrow_udf("int")
    def get_cell_id(vectors: pa.Array, resamples: pa.Array) -> pa.Array:
        return cells.own(pa.table({"_vector": vectors, "_resample": resamples}))

    def search_own_cell(
        local_points: _LocalTrainingPoints, queries: pa.Table
    ) -> pa.Table:
        neighbours, radius = local_points.nearest(queries)
        nearby_cells = cells.others(
            queries["_cell"][0].as_py(), queries, radius / (1 + search.slack)
        )
        return pa.table(
            [*queries.columns, neighbours, radius, nearby_cells], schema=arrow_schema
        )

    def search_nearby_cell(
        local_points: _LocalTrainingPoints, queries: pa.Table
    ) -> pa.Table:
        neighbours, _ = local_points.nearest(queries)
        results = pa.table({"_query": queries["_query"], "_more": neighbours})
        return results.filter(neighbours.value_lengths().to_numpy() > 0)

    points_df = checkpoint(_assign_points_to_cells(points_df, search, cells))
    own_cell_df = _cogroup_by_cell(
        query_df,
        get_cell_id("_vector", "_resample"),
        points_df,
        cells,
        search,
        search_own_cell,
        schema,
    )
    own_cell_df = checkpoint(
        own_cell_df.withColumn("_query", F.monotonically_increasing_id())
    )

    exploded_df = own_cell_df.select(
        "_query",
        "_vector",
        "_resample",
        "_fold",
        "_radius",
        F.explode("_cells").alias("_cell"),
    )
    exploded_df = exploded_df.withColumn("_salt", F.hash("_query"))
    nearby_schema = f"_query long, _more {NEIGHBOURS_TYPE}"
    nearby_df = _cogroup_by_cell(
        exploded_df,
        F.col("_cell"),
        points_df,
        cells,
        search,
        search_nearby_cell,
        nearby_schema,
    )
    # Each cell within a query's search radius contributes at most k additional neighbours.
    candidates_df = nearby_df.groupBy("_query").agg(
        F.flatten(F.collect_list("_more")).alias("_more")
    )
    merged = F.coalesce(
        F.slice(F.sort_array(F.concat(NEIGHBOURS_COL, "_more")), 1, search.k),
        NEIGHBOURS_COL,
    )
    return own_cell_df.join(candidates_df, "_query", "left").withColumn(
        NEIGHBOURS_COL, merged
    )


def _cogroup_by_cell(
    query_df: DataFrame,
    cell: Column,
    points_df: DataFrame,
    cells: _SpatialPartitioner,
    search: SearchConfig,
    search_fn: Callable[[_LocalTrainingPoints, pa.Table], pa.Table],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``search_fn`` to each cell's points and queries. Skewed cells are detected by sampling: their
    queries are split into buckets by ``_salt``, and their points are replicated to every bucket.
    """
    spark = query_df.sparkSession
    bucket_size = min(
        QUERIES_PER_TRAINING_ROW * cells.rows_per_cell, MAX_QUERIES_PER_GROUP
    )
    fraction = min(SAMPLE_ROWS_PER_LEAF / bucket_size, 1.0)
    n_buckets = (
        F.ceil(F.count("*") / (bucket_size * fraction)).cast("int").alias("_ways")
    )
    skew_df = (
        query_df.sample(fraction, seed=0)
        .groupBy(cell.alias("_cell"))
        .agg(n_buckets)
        .where(F.col("_ways") > 1)
    )
    skewed_cells = collect_bounded(skew_df, "cells", cells.count + 1)

    def with_bucket_count(df: DataFrame) -> DataFrame:
        if not skewed_cells.num_rows:
            return df.withColumn("_ways", F.lit(1))
        return df.join(
            F.broadcast(spark.createDataFrame(skewed_cells)), "_cell", "left"
        ).fillna(1, ["_ways"])

    def load_points(batches: Iterable[pa.RecordBatch]) -> _LocalTrainingPoints:
        return _LocalTrainingPoints(
            pa.Table.from_batches(batches), search, in_turn=True
        )

    query_df = query_df.withColumn("_cell", cell)
    base_salt = F.col("_cell")
    salted_df = (
        with_bucket_count(query_df)
        .withColumn("_salt", base_salt + F.pmod("_salt", "_ways"))
        .select(columns(query_df.columns))
    )
    replicated_df = with_bucket_count(points_df).withColumn(
        "_salt", F.explode(F.sequence(base_salt, base_salt + F.col("_ways") - 1))
    )
    # Cell ids are nearly consecutive, so this gives each cell its own task. Hash partitioning would cause collisions.
    keys = ["_cell", "_salt"]
    result_bytes = search.k * NEIGHBOUR_BYTES
    return lookup_by_group(
        salted_df,
        replicated_df,
        keys,
        cells.count,
        load_points,
        search_fn,
        schema,
        "_fold",
        result_bytes,
    )
