"""Grouped lookups process queries against their group's members in chunks of bounded size."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tablewright.models import neighbours
from tablewright.models.knn import NearestNeighbours
from tablewright.operators import lookups
from tests import brute_force as plain
from tests.support import assert_rows_equal, make_labelled_df, to_pandas


def test_every_query_sees_all_members_of_its_group_in_order(
    spark, table, configure, monkeypatch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    monkeypatch.setattr(lookups, "CHUNK_BYTES", 300)
    members_df = table(
        "key int, value long", *[(value % 3, value) for value in reversed(range(30))]
    )
    queries_df = table("key int, `query.no` long", *[(i % 3 - 1, i) for i in range(60)])

    def collect_values(batches):
        return pa.Table.from_batches(batches)["value"].to_pylist()

    def lookup_chunk(values, chunk):
        assert len(chunk) <= 3
        return pa.table(
            [chunk["query.no"], pa.array([values] * len(chunk), pa.list_(pa.int64()))],
            ["no", "seen"],
        )

    schema = "no long, seen array<long>"
    result_df = lookups.lookup_by_group(
        queries_df,
        members_df,
        ["key"],
        2,
        collect_values,
        lookup_chunk,
        schema,
        "value",
        60,
    )
    assert_rows_equal(
        result_df,
        [
            (i, [value for value in range(30) if value % 3 == i % 3 - 1])
            for i in range(60)
        ],
    )


def test_cell_processes_queries_in_bounded_chunks(spark, no_broadcast, monkeypatch):
    original_nearest = neighbours._LocalTrainingPoints.nearest

    def nearest_with_size_check(points, probes):
        assert len(probes) <= 100
        return original_nearest(points, probes)

    monkeypatch.setattr(
        neighbours._LocalTrainingPoints, "nearest", nearest_with_size_check
    )
    monkeypatch.setattr(lookups, "CHUNK_BYTES", 100 * 5 * 24)
    points = np.random.default_rng(0).normal(size=(3_000, 3))
    df = make_labelled_df(spark, points, np.zeros(len(points)))
    result_df = (
        NearestNeighbours(k=5)
        .fit(df)
        .with_neighbours(df)
        .select("id", F.col("neighbours.id").alias("ids"))
    )
    assert (
        np.vstack(to_pandas(result_df, "id").ids)
        == plain.neighbours(points, points, 5)[0]
    ).all()


def test_preserves_nested_and_null_query_columns(spark, no_broadcast):
    df = make_labelled_df(spark, np.arange(40.0).reshape(20, 2), np.zeros(20))
    extra_columns = {
        "tags": F.create_map(F.lit("id"), F.array("id")),
        "nested": F.when(
            F.col("id") > 9,
            F.struct(F.col("features").alias("a.b"), F.lit("x").alias("text")),
        ),
        "nothing": F.lit(None),
    }
    queries_df = df.withColumns(extra_columns)
    assert_rows_equal(
        NearestNeighbours(k=2).fit(df).with_neighbours(queries_df).drop("neighbours"),
        queries_df.collect(),
    )


def test_exact_search_bounds_cell_size_for_large_table(spark):
    vector = F.array(F.rand(1), F.rand(2)).alias("_vector")
    points_df = spark.range(3_000_000).select("id", vector, F.lit(0).alias("_resample"))
    assert (
        neighbours._build_spatial_partitioner(
            points_df, 3_000_000, 1, neighbours.SearchConfig(2, 5)
        ).rows_per_cell
        <= 100_000
    )
