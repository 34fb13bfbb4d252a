"""Approximate nearest neighbour search for high-dimensional vectors, where axis-aligned partitioning cannot prune.

Centroids are fitted by k-means on a bounded sample, and each row is assigned to the inverted list of its nearest
centroid. A query is compared only with the lists of its nearest centroids. The number of probes needed depends on the
data, so it is tuned against a brute-force search on a sample of the queries rather than configured. An exact search
instead probes every list that distance bounds cannot prune.

Neighbouring lists form a shard, and a query is shuffled once to each shard in which it probes a list. Each such
query-shard pair is a visit. Shards and their queries are co-partitioned into tiles of bounded size, which also handles
skew from large or frequently probed lists. A task keeps one copy of a tile's rows in memory and processes the queries
in chunks.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.arrays import sum_over_batches, to_matrix
from tablewright.functions.draws import uniform
from tablewright.functions.names import columns
from tablewright.functions.numeric import complete_or_null, is_complete
from tablewright.models.base import FEATURES, ID
from tablewright.models.centres import (
    Centroids,
    NearestNeighbourAccumulator,
    chunk_rows,
)
from tablewright.models.neighbours import (
    NEIGHBOUR_FIELDS,
    NEIGHBOUR_BYTES,
    NEIGHBOURS_COL,
    NEIGHBOURS_TYPE,
)
from tablewright.models.point_index import MAX_COORDINATE
from tablewright.operators.lookups import lookup_by_group
from tablewright.operators.tiles import GROUP, SALT, TILE, assign_tiles
from tablewright.runtime import (
    collect_tuples,
    run_concurrently,
    core_count,
    repartition_if_small,
)
from tablewright.sources.workspace import checkpoint
from tablewright.stages import saveable

log = logging.getLogger(__name__)

LIST, N_CANDIDATES = "list_no", "n_candidates"
LISTS_PER_SQRT_ROWS = 4
MIN_SAMPLE_ROWS_PER_LIST = 16
# Number of lists probed in the first pass of an exact search, to get an upper bound on the neighbour distance.
INITIAL_PROBES = 2
# Approximate number of values on each side of a tile.
TILE_CELLS = 1 << 23
MIN_COMPARISONS_PER_TASK = 1 << 20
VISITS_TYPE = f"array<struct<{GROUP}: long, _lists: array<int>, _candidates: long>>"


def _to_clipped_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return np.clip(to_matrix(vectors, width), -MAX_COORDINATE, MAX_COORDINATE)


def _sample_rows(rows: DataFrame, size: int, n_rows: int, seed: int) -> pa.Table:
    """Randomly sample at most ``size`` of the ``n_rows`` rows. The result is independent of partitioning."""
    random_df = rows.select(
        F.col(ID).cast("long"),
        F.col(FEATURES).cast("array<double>"),
        uniform(seed, ID).alias("draw"),
    )
    return (
        random_df.filter(F.col("draw") * n_rows < 1.1 * size + 50)
        .orderBy("draw", ID)
        .limit(size)
        .toArrow()
    )


def fit_centroids(
    rows: DataFrame, sample_cells: int = 1 << 24, seed: int = 0
) -> Centroids:
    """Fit index centroids on a sample of at most ``sample_cells`` values, collected to the driver.

    The centroid count is about ``4 * sqrt(n_rows)``, capped at one sixteenth of the distinct sampled vectors.
    """
    n_rows, width = rows.agg(F.count("*"), F.max(F.size(FEATURES))).first()
    if not n_rows:
        raise ValueError("There are no rows to index")
    sample = _sample_rows(rows, max(sample_cells // width, 1), n_rows, seed)
    distinct_vectors = np.unique(_to_clipped_matrix(sample[FEATURES], width), axis=0)
    n_lists = min(
        LISTS_PER_SQRT_ROWS * math.sqrt(n_rows),
        len(distinct_vectors) / MIN_SAMPLE_ROWS_PER_LIST,
    )
    return Centroids.fit(distinct_vectors, math.ceil(n_lists), seed)


@saveable
@dataclass(frozen=True, eq=False)
class InvertedIndex:
    """Inverted file (IVF) index that groups ``rows`` into one list per centroid. Create one with :meth:`build`.

    A search finds up to ``k`` neighbours in the ``n_probes`` nearest lists. Until it is :meth:`tuned`, an index
    probes all lists and so is exact.
    """

    rows: DataFrame
    centres: np.ndarray
    list_sizes: np.ndarray
    k: int
    n_probes: int

    @classmethod
    def build(
        cls, rows: DataFrame, k: int, centroids: Centroids | None = None
    ) -> InvertedIndex:
        """Build an index from rows with ``id``, complete ``features`` of equal length and an optional ``class_index``.

        ``centroids`` defaults to the result of :func:`fit_centroids`. For duplicate vectors, only the lowest k + 1
        ids are indexed, since no search can return the others even if it excludes one row.
        """
        centroids = centroids or fit_centroids(rows)
        n_lists, width = centroids.points.shape
        defaults = {
            name: F.lit(1 if name == "copies" else 0)
            for name in NEIGHBOUR_FIELDS
            if name not in rows.columns
        }
        rows = rows.withColumns(defaults).select(
            *NEIGHBOUR_FIELDS, F.col(FEATURES).cast("array<double>")
        )

        @F.arrow_udf("int")
        def assign_list(vectors: pa.Array) -> pa.Array:
            return pa.array(
                centroids.nearest(_to_clipped_matrix(vectors, width)), pa.int32()
            )

        # Spark also applies the rank limit before the shuffle, so a heavily duplicated vector does not cause skew.
        duplicate_rank = F.row_number().over(
            Window.partitionBy(F.xxhash64(FEATURES), FEATURES).orderBy(ID)
        )
        capped_df = (
            rows.withColumn("copy_no", duplicate_rank)
            .filter(F.col("copy_no") <= k + 1)
            .drop("copy_no")
        )
        indexed_df = checkpoint(
            capped_df.withColumns(
                {ID: F.col(ID).cast("long"), LIST: assign_list(FEATURES)}
            )
        )
        list_ids, counts = zip(
            *collect_tuples(indexed_df.groupBy(LIST).count(), "lists", n_lists)
        )
        return cls(
            indexed_df,
            centroids.points,
            np.bincount(list_ids, counts, n_lists).astype(np.int64),
            k,
            len(list_ids),
        )

    def extended(self, rows: DataFrame) -> InvertedIndex:
        """Return the index with ``rows`` appended. Their ids must not already be in the index.

        Only the new rows are read and assigned to the existing centroids. Rows with incomplete ``features`` are
        skipped. An exact index stays exact. A tuned one keeps its number of probes, so tune it again if the new
        rows have a different distribution.
        """
        complete_df = rows.filter(is_complete(FEATURES, self.n_features))
        if complete_df.isEmpty():
            return self
        incremental_index = InvertedIndex.build(
            complete_df, self.k, Centroids(self.centres)
        )
        sizes = self.list_sizes + incremental_index.list_sizes
        n_probes = int(np.count_nonzero(sizes)) if self.is_exact else self.n_probes
        return replace(
            self,
            rows=self.rows.unionByName(incremental_index.rows),
            list_sizes=sizes,
            n_probes=n_probes,
        )

    @property
    def n_features(self) -> int:
        """The length of the vectors."""
        return self.centres.shape[1]

    @property
    def is_exact(self) -> bool:
        """Whether :meth:`search` probes all lists."""
        return self.n_probes >= np.count_nonzero(self.list_sizes)

    def recall_curve(
        self, queries: DataFrame, n_queries: int = 1000, seed: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the recall and mean candidate count for 1, 2, ... probed lists.

        Ground truth comes from one full scan of the index for a random sample of ``n_queries`` queries, excluding
        self-matches by ``id``. If there are no true neighbours, recall is 1.
        """
        width = self.n_features
        k = self.k
        centroids = Centroids(self.centres, self.list_sizes > 0)
        complete_df = queries.filter(is_complete(FEATURES, width))
        sample = _sample_rows(complete_df, n_queries, complete_df.count(), seed)
        query_vectors = _to_clipped_matrix(sample[FEATURES], width)
        query_ids = sample[ID].to_numpy()
        n_lists = np.count_nonzero(self.list_sizes)
        if not len(query_vectors):
            return np.ones(n_lists), np.zeros(n_lists)

        def scan_batch(batch: pa.RecordBatch) -> Iterator[tuple[int, tuple]]:
            nearest = NearestNeighbourAccumulator(
                query_vectors,
                _to_clipped_matrix(batch[FEATURES], width),
                batch[ID].to_numpy(),
                k + 1,
            )
            nearest.compare(
                np.arange(len(query_vectors)), np.arange(len(batch)), centroids.middle
            )
            is_self_match = batch[ID].to_numpy()[nearest.rows] == query_ids[:, None]
            yield 0, (
                np.where(is_self_match, np.inf, nearest.distances),
                batch[LIST].to_numpy()[nearest.rows],
            )

        def merge_top_k(*parts: tuple) -> tuple:
            distances, list_ids = map(np.hstack, zip(*parts))
            top_k = np.lexsort((list_ids, distances))[:, :k]
            return np.take_along_axis(distances, top_k, 1), np.take_along_axis(
                list_ids, top_k, 1
            )

        distances, list_ids = merge_top_k(
            sum_over_batches(
                self.rows.select(ID, FEATURES, LIST), scan_batch, merge_top_k
            )[0]
        )
        hits = np.zeros(n_lists)
        candidate_counts = np.zeros(n_lists)
        for chunk in chunk_rows(np.arange(len(query_vectors)), len(self.centres)):
            probe_order = np.argsort(centroids.distances(query_vectors[chunk]), axis=1)
            probe_ranks = np.take_along_axis(
                np.argsort(probe_order, axis=1), list_ids[chunk], 1
            )
            hits += np.bincount(
                probe_ranks[np.isfinite(distances[chunk])], minlength=n_lists
            )
            candidate_counts += self.list_sizes[probe_order[:, :n_lists]].sum(axis=0)
        return (
            hits.cumsum() / hits.sum() if hits.any() else np.ones(n_lists)
        ), candidate_counts.cumsum() / len(query_vectors)

    def tuned(self, queries: DataFrame, recall: float) -> InvertedIndex:
        """Return the index with the fewest probes that reach the target ``recall`` on a sample of ``queries``."""
        recalls, candidate_counts = self.recall_curve(queries)
        target_idx = int(np.searchsorted(recalls, recall))
        log.info(
            "Probing %d of %d lists finds %.3f of the true neighbours among %.0f of %d rows",
            *(
                target_idx + 1,
                len(recalls),
                recalls[target_idx],
                candidate_counts[target_idx],
                self.list_sizes.sum(),
            ),
        )
        return replace(self, n_probes=target_idx + 1)

    def search(self, queries: DataFrame, exclude_self: bool = False) -> DataFrame:
        """Add ``neighbours``, sorted by exact distance and then id, and ``n_candidates``, the number of rows compared.

        A query always probes enough lists to get k neighbours, if the index has that many. With ``exclude_self``,
        the row with the query's ``id`` is excluded. A query with incomplete ``features`` gets an empty array.
        """
        return self._search(queries, exclude_self)

    def search_exactly(
        self, queries: DataFrame, exclude_self: bool = False
    ) -> DataFrame:
        """Like :meth:`search`, but the results are exact, including ties, regardless of how the index is tuned.

        A first pass over a query's nearest lists finds k rows, whose maximum distance bounds the search radius.
        The second pass probes the lists that can contain a row within that radius: few for clustered vectors, and
        all for pure noise. ``n_candidates`` counts the rows compared in both passes.
        """
        first_pass_df = replace(self, n_probes=INITIAL_PROBES).search(
            queries, exclude_self
        )
        radius = F.coalesce(F.array_max(f"{NEIGHBOURS_COL}.distance"), F.lit(0.0))
        bounded_df = first_pass_df.withColumns(
            {"_reach": radius, "_scouted": F.col(N_CANDIDATES)}
        ).drop(NEIGHBOURS_COL)
        result_df = self._search(bounded_df, exclude_self, F.col("_reach"))
        return result_df.withColumn(
            N_CANDIDATES, F.col(N_CANDIDATES) + F.col("_scouted")
        ).drop("_reach", "_scouted")

    def _search(
        self, queries: DataFrame, exclude_self: bool, radius: Column | None = None
    ) -> DataFrame:
        k = self.k + exclude_self
        vector = complete_or_null(FEATURES, self.n_features).cast("array<double>")
        routed_df = self._with_visits(queries.withColumn("_vector", vector), radius)
        routed_df = checkpoint(
            routed_df.withColumn("_query", F.monotonically_increasing_id())
        )
        visits = routed_df.select(
            "_query", "_vector", F.hash("_query").alias(SALT), F.inline("_visits")
        )
        # collect_list stays small: a query gets at most k rows from each tile of the few shards that it probes.
        matches_df = (
            self._compare(visits, k)
            .groupBy("_query")
            .agg(F.flatten(F.collect_list("_found")).alias("_found"))
        )

        nearest = F.sort_array(F.coalesce("_found", F.array()))
        if exclude_self:
            nearest = F.filter(
                nearest, lambda neighbour: ~neighbour[ID].eqNullSafe(F.col(ID))
            )
        n_candidates = F.aggregate(
            "_visits._candidates",
            F.lit(0).cast("long"),
            lambda total, count: total + count,
        )
        passthrough_cols = columns(
            name
            for name in queries.columns
            if name not in (NEIGHBOURS_COL, N_CANDIDATES)
        )
        joined_df = routed_df.withColumn(N_CANDIDATES, n_candidates).join(
            matches_df, "_query", "left"
        )
        return joined_df.select(
            *passthrough_cols,
            F.slice(nearest, 1, self.k).alias(NEIGHBOURS_COL),
            N_CANDIDATES,
        )

    def _shard_of_list(self) -> np.ndarray:
        return (
            (np.cumsum(self.list_sizes) - self.list_sizes)
            * self.n_features
            // TILE_CELLS
        )

    def _with_visits(self, queries: DataFrame, radius: Column | None) -> DataFrame:
        """Add ``_visits``: one entry per shard that a query is routed to, with the lists to probe and their total size.

        A query probes the lists within ``radius``, or its nearest lists if ``radius`` is None.
        """
        width = self.n_features
        sizes = self.list_sizes
        list_to_shard = self._shard_of_list()
        centroids = Centroids(self.centres, sizes > 0)
        sorted_sizes = np.sort(sizes[sizes > 0])
        min_probes = np.searchsorted(sorted_sizes.cumsum(), self.k + 1) + 1
        n_probes = min(max(self.n_probes, min_probes), len(sorted_sizes))

        def route_queries(vectors: pa.Array, *radii: pa.Array) -> pa.Array:
            valid_indices = np.flatnonzero(vectors.is_valid())
            matrix = _to_clipped_matrix(vectors, width)
            if radii:
                rows, list_ids = centroids.within_reach(
                    matrix, radii[0].to_numpy()[valid_indices]
                )
            else:
                rows = np.arange(len(matrix)).repeat(n_probes)
                list_ids = centroids.several_nearest(matrix, n_probes).ravel()
            query_indices = valid_indices[rows]
            shards = list_to_shard[list_ids]
            starts = np.flatnonzero(
                np.diff([query_indices, shards], prepend=-1).any(axis=0)
            )
            list_offsets = np.append(starts, len(list_ids)).astype(np.int32)
            candidate_counts = np.diff(
                np.cumulative_sum(sizes[list_ids], include_initial=True)[list_offsets]
            )
            fields = [
                shards[starts],
                pa.ListArray.from_arrays(list_offsets, list_ids),
                candidate_counts,
            ]
            visits = pa.StructArray.from_arrays(
                fields, [GROUP, "_lists", "_candidates"]
            )
            visit_offsets = np.searchsorted(
                query_indices[starts], np.arange(len(vectors) + 1)
            ).astype(np.int32)
            return pa.ListArray.from_arrays(visit_offsets, visits)

        @F.arrow_udf(VISITS_TYPE)
        def compute_visits(*batch: pa.Array) -> pa.Array:
            # A query may probe every list, so the chunk size shrinks as the number of lists grows.
            chunks = chunk_rows(np.arange(len(batch[0])), len(sizes))
            return pa.concat_arrays(
                [
                    route_queries(*(values.take(chunk) for values in batch))
                    for chunk in chunks
                ]
            )

        visits = (
            compute_visits("_vector")
            if radius is None
            else compute_visits("_vector", radius)
        )
        return repartition_if_small(queries).withColumn("_visits", visits)

    def _compare(self, visits: DataFrame, k: int) -> DataFrame:
        """Return the k nearest rows in the probed lists as ``_found``, for each visit and each tile of its shard."""
        spark = visits.sparkSession
        width = self.n_features
        centroids = self.centres
        list_to_shard = pa.table(
            {
                LIST: np.arange(len(centroids), dtype=np.int32),
                GROUP: self._shard_of_list(),
            }
        )
        rows = self.rows.join(
            F.broadcast(spark.createDataFrame(list_to_shard)), LIST
        ).withColumn(SALT, F.hash(ID))

        shard_loads = visits.groupBy(GROUP).agg(
            F.sum(F.size("_lists") + width), F.sum("_candidates")
        )
        shard_loads = collect_tuples(shard_loads, "shards", len(centroids))
        shard_cells = np.bincount(self._shard_of_list(), self.list_sizes) * width
        comparisons_per_task = max(
            sum(comparisons for *_, comparisons in shard_loads) / core_count(spark),
            MIN_COMPARISONS_PER_TASK,
        )
        splits_by_shard = {}
        for shard, visit_cells, comparisons in shard_loads:
            n_row_splits = max(round(shard_cells[shard] / TILE_CELLS), 1)
            splits_by_shard[shard] = (
                math.ceil(
                    max(
                        visit_cells / TILE_CELLS,
                        comparisons / comparisons_per_task / n_row_splits,
                    )
                ),
                n_row_splits,
            )

        def load_tile(
            batches: Iterable[pa.RecordBatch],
        ) -> tuple[np.ndarray, dict[str, np.ndarray]]:
            # Grow the buffer in place, since concatenating the batches would hold every vector in memory twice.
            vectors, parts = bytearray(), []
            for batch in batches:
                vectors += _to_clipped_matrix(batch[FEATURES], width).tobytes()
                parts.append(
                    [np.array(batch[name]) for name in (LIST, *NEIGHBOUR_FIELDS)]
                )
            fields = dict(
                zip((LIST, *NEIGHBOUR_FIELDS), map(np.concatenate, zip(*parts)))
            )
            return np.frombuffer(vectors).reshape(-1, width), fields

        def search_tile(
            tile: tuple[np.ndarray, dict[str, np.ndarray]], queries: pa.Table
        ) -> pa.Table:
            (vectors, fields), probes = tile, queries["_lists"].combine_chunks()
            nearest = NearestNeighbourAccumulator(
                _to_clipped_matrix(queries["_vector"], width), vectors, fields[ID], k
            )
            sort_order = np.argsort(
                probed_lists := probes.flatten().to_numpy(), kind="stable"
            )
            query_indices = np.repeat(np.arange(len(queries)), probes.value_lengths())[
                sort_order
            ]
            probed_lists = probed_lists[sort_order]
            list_ids, starts = np.unique(fields[LIST], return_index=True)
            for list_id, (start, end) in zip(
                list_ids, pairwise([*starts, len(vectors)])
            ):
                if len(
                    list_queries := query_indices[
                        probed_lists.searchsorted(list_id) : probed_lists.searchsorted(
                            list_id, side="right"
                        )
                    ]
                ):
                    nearest.compare(
                        list_queries, np.arange(start, end), centroids[list_id]
                    )

            is_valid = np.isfinite(nearest.distances)
            values = [
                nearest.distances[is_valid],
                *(fields[name][nearest.rows[is_valid]] for name in NEIGHBOUR_FIELDS),
            ]
            offsets = np.cumulative_sum(
                is_valid.sum(axis=1), include_initial=True, dtype=np.int32
            )
            neighbours = pa.ListArray.from_arrays(
                offsets,
                pa.StructArray.from_arrays(values, ["distance", *NEIGHBOUR_FIELDS]),
            )
            return pa.table({"_query": queries["_query"], "_found": neighbours})

        *tiled_dfs, n_tasks = assign_tiles(
            visits.drop("_candidates"), rows, splits_by_shard
        )
        output_schema = f"_query long, _found {NEIGHBOURS_TYPE}"
        return lookup_by_group(
            *tiled_dfs,
            [TILE],
            n_tasks,
            load_tile,
            search_tile,
            output_schema,
            LIST,
            k * NEIGHBOUR_BYTES,
        )


def search_other_folds(
    rows: DataFrame, n_resamples: int, n_folds: int, k: int, recall: float
) -> DataFrame:
    """Add each row's ``neighbours`` from the other folds of its ``resample``, using one index per held-out ``fold``.

    All indexes share the same centroids, which are fitted without labels. At a ``recall`` of 1 the search is exact.
    """
    centroids = fit_centroids(rows)

    def search_fold(resample: int, fold: int) -> DataFrame:
        resample_df = rows.filter(F.col("resample") == resample)
        queries = resample_df.filter(F.col("fold") == fold)
        train_df = resample_df.filter(F.col("fold") != fold)
        if train_df.isEmpty():
            return queries.withColumn(NEIGHBOURS_COL, F.array().cast(NEIGHBOURS_TYPE))
        index = InvertedIndex.build(train_df, k, centroids)
        result_df = (
            index.tuned(queries, recall).search(queries)
            if recall < 1
            else index.search_exactly(queries)
        )
        return result_df.drop(N_CANDIDATES)

    searches = [
        partial(search_fold, *split) for split in np.ndindex(n_resamples, n_folds)
    ]
    return reduce(DataFrame.unionByName, run_concurrently(rows.sparkSession, *searches))
