"""Test upserts and write amplification for tables with one row per key."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tablewright.sources import keyed, tables
from tablewright.sources.keyed import KeyedTable
from tablewright.streaming.sinks import Destination, finish, upsert_stream_counts
from tests.feeds import delete_commit_marker
from tests.support import assert_rows_equal


def test_small_upsert_into_large_table_writes_only_changed_rows_and_survives_restart(
    spark, feed, to, tmp_path
):
    def run_stream(destination, *key_batches):
        counts = (
            feed.add(*[pa.table({"key": keys}) for keys in key_batches])
            .groupBy("key")
            .count()
        )
        return finish(
            spark, upsert_stream_counts(counts, destination, ["key"]), destination
        )

    run_stream(to, range(1_000_000))
    existing_files = set(tmp_path.glob("out/layers/**/*.parquet"))
    run_stream(to, range(0, 1_000_000, 10_000))
    new_files = set(tmp_path.glob("out/layers/**/*.parquet")) - existing_files
    assert sum(pq.read_metadata(path).num_rows for path in new_files) == 100

    delete_commit_marker(to.folder, 1)
    result_df = run_stream(Destination.named_after(spark, "again", to.folder))
    summary_df = result_df.groupBy("count").agg(F.count_distinct("key"), F.count("*"))
    assert_rows_equal(summary_df, [(1, 999_900, 999_900), (2, 100, 100)])
    assert_rows_equal(
        result_df.filter(F.col("key").between(10_000, 10_001)),
        [(10_000, 2), (10_001, 1)],
    )


def test_upserts_of_varying_size_match_reference_dict_and_compact_layers(
    spark, table, to, monkeypatch
):
    monkeypatch.setattr(keyed, "MIN_LAYER_ROWS", 0)
    schema = table("`a key` string, b int, value long").schema
    keyed_table = KeyedTable(spark, to.table, to.folder, schema, ["a key", "b"])
    expected = {}
    rng = random.Random(0)
    all_keys = [(a, b) for a in ("x", "X", "", None) for b in (*range(40), None)]
    layer_counts = []
    assert_rows_equal(spark.table(to.table), [])
    for batch_id, size in enumerate([150, 20, 2, 0, 1, 9, 30]):
        snapshot_df = tables.read_table(spark, to.table)
        rows_before = list(expected.values())
        updates = {
            key: (*key, batch_id)
            for key in [(None, None), *rng.sample(all_keys, size)][:size]
        }
        keyed_table.update(table(schema, *updates.values()))
        expected |= updates
        assert_rows_equal(snapshot_df, rows_before)
        layer_counts.append(len(keyed_table.layers))
    assert_rows_equal(tables.read_table(spark, to.table), expected.values())
    assert layer_counts == [1, 2, 3, 3, 3, 2, 1]
