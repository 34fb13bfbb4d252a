"""Exact top-k inner product search using the No Random Access (NRA) algorithm (Fagin, Lotem and Naor, 2003).

Vectors are partitioned into shards, each stored as one value-sorted list per dimension. A block of queries scans
these lists sequentially, without row lookups. The entries read so far give lower and upper bounds on each row's
score, and the scan stops once no other row can enter the top k. Shard results are then merged per query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.numeric import is_complete
from tablewright.operators.tiles import GROUP, SALT, cogroup_by_tile
from tablewright.runtime import collect_tuples, run_concurrently, core_count
from tablewright.sources.workspace import checkpoint

# Number of (query, row) pairs whose score bounds are held in memory at once.
PAIRS_PER_BATCH = 1 << 20
HITS_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.int64(),
        "share_read": pa.float64(),
    }
)


class SortedListReader:
    """Sequential reader for a shard's sorted lists, where ``values[i, j]`` is the i-th smallest entry of dimension j.

    Lists are read inwards from both ends, because positive weights need the largest values first and negative weights
    the smallest. ``known`` holds the entries read so far, indexed by row, and the ``unread`` mask is 1 for all others.
    """

    def __init__(self, rows: np.ndarray, values: np.ndarray) -> None:
        self.rows = rows
        self.values = values
        self.depth = 0
        self.known = np.zeros_like(values)
        self.unread = np.ones_like(values)

    @property
    def share_read(self) -> float:
        """The fraction of each list read so far."""
        return min(2 * self.depth / len(self.rows), 1.0)

    def read_on(self) -> None:
        """Read half of the remaining entries in each list."""
        size = len(self.rows)
        step = math.ceil((size - 2 * self.depth) / 4)
        for start in (self.depth, size - self.depth - step):
            rows = self.rows[start : start + step]
            np.put_along_axis(
                self.known, rows, self.values[start : start + step], axis=0
            )
            np.put_along_axis(self.unread, rows, 0, axis=0)
        self.depth += step

    def bounds(
        self, queries: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper score bounds, given that unread entries lie between the last values read."""
        endpoints = (
            queries * self.values[self.depth - 1],
            queries * self.values[-self.depth],
        )
        partial_scores = queries @ self.known[rows].T
        unread = self.unread[rows].T
        return (
            partial_scores + np.minimum(*endpoints) @ unread,
            partial_scores + np.maximum(*endpoints) @ unread,
        )

    def complete(self, row_mask: np.ndarray) -> np.ndarray:
        """Return the full vectors of the selected rows, using one scan of the remaining entries."""
        remaining = slice(self.depth, len(self.rows) - self.depth)
        indices, dimensions = np.nonzero(row_mask[self.rows[remaining]])
        self.known[self.rows[remaining][indices, dimensions], dimensions] = self.values[
            remaining
        ][indices, dimensions]
        return self.known[row_mask]


def find_top_k_rows(
    reader: SortedListReader,
    queries: np.ndarray,
    k: int,
    min_scores: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's top k rows, their scores and the fraction of the lists read. Ties go to the lower index.

    A row remains a candidate while its upper bound is at least the k-th highest lower bound. A query stops when only
    k candidates remain, or when all remaining scores are exact, as happens with ties. Rows that cannot reach the
    query's threshold in ``min_scores`` are also pruned, so results below that score may be missing or suboptimal.
    """
    k = min(k, len(reader.rows))
    active_queries = np.arange(len(queries))
    candidates = np.arange(len(reader.rows))
    is_selected = np.zeros(len(candidates), bool)
    share_read = np.zeros(len(queries))
    while len(active_queries):
        reader.read_on()
        share_read[active_queries] = reader.share_read
        lower, upper = reader.bounds(queries[active_queries], candidates)
        is_candidate = upper >= np.partition(lower, -k, axis=1)[:, [-k]]
        if min_scores is not None:
            is_candidate &= upper >= min_scores[active_queries, None]
        is_active = (is_candidate.sum(axis=1) > k) & (
            is_candidate & (lower < upper)
        ).any(axis=1)
        is_selected[candidates[is_candidate[~is_active].any(axis=0)]] = True
        active_queries = active_queries[is_active]
        candidates = candidates[is_candidate[is_active].any(axis=0)]

    scores = queries @ reader.complete(is_selected).T
    top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    return (
        np.flatnonzero(is_selected)[top_indices],
        np.take_along_axis(scores, top_indices, axis=1),
        share_read,
    )


def _quantize_vectors(
    query_block: pa.Table, shard: pa.Table, scale: float
) -> list[np.ndarray]:
    """Quantize both inputs to ``floor(scale * x)``, using the fastest dtype that keeps all score bounds exact."""
    arrays = [
        table["embedding"].combine_chunks().flatten().to_numpy().astype(float)
        for table in (query_block, shard)
    ]
    width = len(arrays[0]) // len(query_block)
    arrays = [
        np.floor(scale * array).reshape(len(table), width)
        for array, table in zip(arrays, (query_block, shard))
    ]
    max_score = width * math.prod(
        float(np.abs(array).max(initial=1)) for array in arrays
    )
    if max_score < 2**53:
        return arrays
    return [
        array.astype(np.int64) if max_score < 2**62 else np.frompyfunc(int, 1, 1)(array)
        for array in arrays
    ]


def _usable(vectors: DataFrame) -> tuple[DataFrame, dict[int, int]]:
    """Return the finite vectors, deduplicated by id and grouped by length, and the vector count per length."""
    length = F.size("embedding")
    finite = vectors.filter(
        F.isnotnull("vec_id") & (is_complete("embedding", length) | (length == 0))
    )
    deduped = finite.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max("embedding").alias("embedding")
    )
    rows = checkpoint(deduped.withColumns({GROUP: length, SALT: F.xxhash64("vec_id")}))
    return rows, dict(collect_tuples(rows.groupBy(GROUP).count(), "lengths of vectors"))


def _with_score_lower_bounds(
    queries: DataFrame, earlier: DataFrame, k: int
) -> DataFrame:
    """Add a ``floor`` column with each query's k-th score in ``earlier``, or the minimum long if it has fewer hits."""
    kth_hits = earlier.filter(F.col("rank") == k).groupBy(
        F.col("query_id").alias("vec_id")
    )
    joined = queries.join(kth_hits.agg(F.min("score").alias("floor")), "vec_id", "left")
    return joined.withColumn("floor", F.coalesce("floor", F.lit(-(2**63))))


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    scale: float = 256,
    exclude_own: bool = True,
    block_cells: int = 1 << 21,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Return each query's exact top ``k`` vectors by inner product. Both inputs need ``vec_id`` and ``embedding``.

    Each component x is quantized to the integer ``floor(scale * x)``, so floating-point error cannot affect ranks.
    Returns ``query_id``, 1-based ``rank``, ``vec_id``, ``score`` and ``share_read``, the fraction of the hit's shard
    read before the query stopped. ``exclude_own`` excludes the vector with the query's own id. Each shard and query
    block holds about ``block_cells`` values; neither input is broadcast or collected.

    For incremental search, pass as ``earlier`` the result of the same queries and settings on vectors with disjoint
    ids. The output covers both batches, but only the new one is read, and a query stops as soon as no row can reach
    its previous k-th score.

    Ties go to the smaller id, and a query with fewer than k candidates returns them all. Rows with a null id, a null
    vector, or a null or non-finite component are dropped. Vectors may have any length, but are compared only with
    those of the same length. Rows are deduplicated by id, keeping the greatest vector. Other columns are ignored, and
    the result is empty if either input is empty. A score that overflows 64 bits raises an error, as in Spark.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    spark = vectors.sparkSession
    (queries, n_queries), (vectors, n_vectors) = run_concurrently(
        spark, lambda: _usable(queries), lambda: _usable(vectors)
    )

    def plan_tiles(dim: int) -> tuple[int, int]:
        block_rows = max(block_cells // max(dim, 1), 1)
        n_shards = math.ceil(n_vectors[dim] / block_rows)
        min_tiles = min(
            core_count(spark), n_queries[dim] * n_vectors[dim] / PAIRS_PER_BATCH
        )
        return (
            math.ceil(max(n_queries[dim] / block_rows, min_tiles / n_shards)),
            n_shards,
        )

    def search_tile(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        if not (len(query_block) and len(shard)):
            return HITS_SCHEMA.empty_table()
        shard = shard.sort_by("vec_id")
        weights, shard_matrix = _quantize_vectors(query_block, shard, scale)
        rows = np.argsort(shard_matrix, axis=0)
        values = np.take_along_axis(shard_matrix, rows, axis=0)
        query_ids = query_block["vec_id"].to_numpy()
        vec_ids = shard["vec_id"].to_numpy()
        hits = []
        batch_size = math.ceil(PAIRS_PER_BATCH / len(shard))
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(query_block), batch_size)
        ):
            min_scores = (
                query_block["floor"][batch].to_numpy()
                if "floor" in query_block.column_names
                else None
            )
            top_rows, scores, share_read = find_top_k_rows(
                SortedListReader(rows, values),
                weights[batch],
                k + exclude_own,
                min_scores,
            )
            hit_query_ids, share_read = (
                np.repeat(col, top_rows.shape[1])
                for col in (query_ids[batch], share_read)
            )
            hit_cols = [
                hit_query_ids,
                vec_ids[top_rows.ravel()],
                scores.ravel(),
                share_read,
            ]
            keep_mask = (hit_query_ids != hit_cols[1]) | (not exclude_own)
            hits.append(
                pa.table([col[keep_mask] for col in hit_cols], schema=HITS_SCHEMA)
            )
        return pa.concat_tables(hits)

    if earlier is not None:
        queries = _with_score_lower_bounds(queries, earlier, k)
    tiles = cogroup_by_tile(
        queries,
        vectors,
        {dim: plan_tiles(dim) for dim in n_queries.keys() & n_vectors.keys()},
    )
    hits = tiles.applyInArrow(
        search_tile, "query_id long, vec_id long, score long, share_read double"
    )
    if earlier is not None:
        hits = hits.unionByName(earlier.select(hits.columns))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "share_read"
    ).filter(F.col("rank") <= k)


def top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five inner product matches, excluding itself, for each embedding whose id is divisible by 50."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return top_inner_products(
        vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5, scale=256
    ).drop("share_read")


TOP_MATCHES_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS whole
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.whole, other.whole)::BIGINT AS score
    FROM vectors query JOIN vectors other ON len(query.whole) = len(other.whole) AND query.vec_id <> other.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""
