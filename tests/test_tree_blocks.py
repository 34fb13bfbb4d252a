"""Tests that tree training processes large partitions in row blocks of bounded size."""

import numpy as np
from pyspark.sql import functions as F

from tablewright.models import growth


def test_large_partition_is_fully_counted_in_bounded_blocks(spark, monkeypatch):
    original_count_block = growth._count_block

    def count_block_with_size_check(block, *args):
        assert block[0].size < 1 << 20
        return original_count_block(block, *args)

    monkeypatch.setattr(growth, "_count_block", count_block_with_size_check)
    class_index = (F.col("id") % 2).cast("int")
    training_columns = {
        "class_index": class_index,
        "copies": F.lit(1),
        "resample": F.lit(0),
        "fold": F.lit(0),
    }
    training_df = spark.range(60_000, numPartitions=1).withColumns(
        {"features": F.array_repeat(class_index * 1.0, 32)} | training_columns
    )
    (tree,) = growth.grow_trees(
        training_df,
        60_000,
        np.full((32, 1), 0.5),
        2,
        [growth.TreeSpec(0, -1, "gini", 1, 2)],
    )
    assert tree.counts.tolist() == [[30_000, 30_000], [30_000, 0], [0, 30_000]]
