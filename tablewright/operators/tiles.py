"""Pairwise comparison of two DataFrames in bounded-size tiles, so neither has to fit in one task or be broadcast."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F

from tablewright.runtime import create_local_dataframe, target_task_count

GROUP, SALT, TILE = "_group", "_salt", "_tile"
MAX_TASKS_PER_SLOT = 16


def cogroup_by_tile(
    left: DataFrame, right: DataFrame, block_counts: Mapping[int, tuple[int, int]]
) -> PandasCogroupedOps:
    """Cogroup two DataFrames by the tile ids from :func:`assign_tiles`."""
    *tiled_dfs, n_tasks = assign_tiles(left, right, block_counts)
    # Tile ids are consecutive, so partitioning by id balances the tasks, whereas hash partitioning would cause skew.
    left_grouped, right_grouped = (
        df.repartitionById(n_tasks, TILE).groupBy(TILE) for df in tiled_dfs
    )
    return left_grouped.cogroup(right_grouped)


def assign_tiles(
    left: DataFrame, right: DataFrame, block_counts: Mapping[int, tuple[int, int]]
) -> tuple[DataFrame, DataFrame, int]:
    """Add ``_tile`` so that each pair of left and right rows in the same ``_group`` shares exactly one tile.
    Return both DataFrames and the number of tasks to use.

    ``block_counts`` maps each group to its number of left and right blocks. Rows are assigned to blocks by ``_salt``.
    A tile pairs one block from each side, so a row is replicated once per block of the other side rather than once
    per matching row. Groups missing from ``block_counts`` are dropped.
    """
    spark = left.sparkSession
    *offsets, n_tiles = accumulate(
        (n_left * n_right for n_left, n_right in block_counts.values()), initial=0
    )
    rows = [
        (group, offset, *counts)
        for (group, counts), offset in zip(block_counts.items(), offsets)
    ]
    layout_df = F.broadcast(
        create_local_dataframe(
            spark, rows, f"{GROUP} long, _first int, _down int, _across int"
        )
    )
    offset = F.col("_first")
    n_left = F.col("_down")
    n_right = F.col("_across")

    def replicate_to_tiles(
        df: DataFrame, start: Column, count: Column, step: Column
    ) -> DataFrame:
        tile_ids = F.explode(F.sequence(start, start + (count - 1) * step, step))
        return (
            df.join(layout_df, GROUP)
            .withColumn(TILE, tile_ids)
            .drop(SALT, "_first", "_down", "_across")
        )

    left_tiled_df = replicate_to_tiles(
        left, offset + F.pmod(SALT, n_left).cast("int") * n_right, n_right, F.lit(1)
    )
    right_tiled_df = replicate_to_tiles(
        right, offset + F.pmod(SALT, n_right).cast("int"), n_left, n_right
    )
    return (
        left_tiled_df,
        right_tiled_df,
        min(max(n_tiles, 1), MAX_TASKS_PER_SLOT * target_task_count(spark)),
    )
