"""Tests for replaying stored tables as ordered streams. All posts are synthetic."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablewright.streaming import replay
from tablewright.streaming.capture import capture_via_staging_table
from tablewright.streaming.replay import TableReplay, stream_in_order
from tablewright.streaming.sinks import Destination
from tests.odd_tables import make_post
from tests.support import assert_rows_equal


def collect_batches(stream, destination):
    batches = []
    destination.start(
        stream, lambda df, _: batches.append(sorted(row.key for row in df.collect()))
    ).awaitTermination()
    return batches


def test_batches_are_bounded_and_ordered_across_gaps_tasks_and_restarts(
    spark, to, tmp_path, stop, monkeypatch
):
    monkeypatch.setattr(replay, "MAX_FILE_ROWS", 7000)
    keys = [-(2**62), *range(9), *range(2**62, 2**62 + 15_000)]
    shuffled_df = spark.createDataFrame(
        pa.table({"key": [None, *random.Random(0).sample(keys, len(keys))]})
    )
    folder = f"{tmp_path}/replay [1]"
    assert TableReplay(shuffled_df, "key", folder, batch_rows=4096).release(100) == 100
    initial_batches = collect_batches(
        TableReplay(shuffled_df, "key", folder, batch_rows=4096).stream(), to
    )

    stop("rename", 1)
    with pytest.raises(OSError, match="stopped"):
        stream_in_order(shuffled_df, "key", folder, batch_rows=4096)
    batches = initial_batches + collect_batches(
        stream_in_order(shuffled_df, "key", folder, batch_rows=4096), to
    )
    assert [key for batch in batches for key in batch] == keys
    assert len(initial_batches[0]) == 100 and max(map(len, batches)) <= 4096
    assert (
        collect_batches(
            stream_in_order(shuffled_df, "key", folder, batch_rows=4096), to
        )
        == []
    )


def test_empty_table_produces_empty_stream(table, to, tmp_path):
    assert (
        collect_batches(
            stream_in_order(table("key long"), "key", f"{tmp_path}/replay"), to
        )
        == []
    )
    assert_rows_equal(
        capture_via_staging_table(table("seq long, payload string"), ["solar"]), []
    )


def test_capture_limit_stops_query_early_despite_large_sequence_gap(
    spark, feed, tmp_path, monkeypatch
):
    seqs = [*range(10), *range(10**9, 10**9 + 59_990)]
    records = [
        (seq, make_post("solar" if i % 15 == 0 else "wind"))
        for i, seq in enumerate(seqs)
    ]
    random.Random(1).shuffle(records)
    feed.add(
        *[
            pa.table(list(zip(*records[part::4])), ["seq", "payload"])
            for part in range(4)
        ]
    )
    queries, original_start = [], Destination.start
    monkeypatch.setattr(
        Destination,
        "start",
        lambda *args: queries.append(original_start(*args)) or queries[-1],
    )

    df = capture_via_staging_table(
        feed.stored(),
        ["solar"],
        limit=100,
        folder=f"{tmp_path}/out",
        batch_records=1000,
    )
    assert_rows_equal(df.select("seq"), [(seq,) for seq in seqs[:1500:15]])
    (query,) = queries
    assert (
        not query.isActive
        and (tmp_path / "out/capture-1/checkpoint/offsets/1").exists()
    )
    assert [
        progress.numInputRows
        for progress in query.recentProgress
        if progress.numInputRows
    ] in ([1000], [1000, 1000])
    released_df = spark.read.parquet(f"{tmp_path}/out/capture-1/feed/released/*")
    assert_rows_equal(released_df.agg(F.count("*"), F.max("seq")), [(4096, seqs[4095])])
