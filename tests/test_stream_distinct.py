"""Tests for streaming deduplication across micro-batches and restarts."""

import math
from datetime import datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tablewright.operators.cleaner import TableCleaner
from tablewright.operators.cleaning import drop_duplicates
from tablewright.sources import tables
from tablewright.streaming.distinct import (
    DeduplicationWindow,
    append_cleaned,
    append_deduplicated,
    hash_row,
)
from tablewright.streaming.replay import stream_in_order
from tablewright.streaming.sinks import Destination, finish
from tests.feeds import delete_commit_marker
from tests.support import assert_rows_equal

ROW_SCHEMA = pa.schema({"id": pa.int64(), "price": pa.float64(), "note": pa.string()})
EVENT_SCHEMA = pa.schema(
    {"id": pa.int64(), "at": pa.timestamp("us"), "note": pa.string()}
)


def chunk(*rows, schema=ROW_SCHEMA):
    return pa.table(list(zip(*rows)), schema=schema)


@pytest.mark.parametrize(
    "moment", [("write_text", 2), ("move_parts", 2)], ids=["staged", "recorded"]
)
def test_keeps_lowest_id_across_batches_failure_and_redelivery(
    spark, feed, to, stop, moment
):
    first_batch = chunk(
        (3, 1.0, "a"), (2, 1.0, "a"), (4, math.nan, None), (5, None, ""), (6, 0.0, "a")
    )
    second_batch = chunk(
        (7, 1.0, "a"), (8, math.nan, ""), (9, -0.0, "a"), (10, 1.0, "A"), (10, 1.0, "A")
    )
    stop(*moment)
    with pytest.raises(StreamingQueryException, match="stopped"):
        finish(
            spark,
            append_deduplicated(feed.add(first_batch, second_batch), "id", to),
            to,
        )
    assert tables.read_table(spark, to.table).count() == 3

    to = Destination.named_after(spark, "again", to.folder)
    redelivered_stream = feed.add(
        pa.concat_tables(
            [first_batch, second_batch, chunk((11, 1.0, "A"), (12, 1.0, "a "))]
        )
    )
    expected = [
        (2, 1.0, "a"),
        (5, None, ""),
        (6, 0.0, "a"),
        (10, 1.0, "A"),
        (12, 1.0, "a "),
    ]
    assert_rows_equal(
        finish(spark, append_deduplicated(redelivered_stream, "id", to), to), expected
    )


def test_hot_key_is_partially_deduplicated_before_state_store_and_result_matches_batch(
    spark, to
):
    skewed_value = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 9000)
    df = spark.range(30_000).select("id", skewed_value.alias("value"))
    query = append_deduplicated(
        stream_in_order(df, "id", f"{to.folder}/in", batch_rows=15_000), "id", to
    )
    assert_rows_equal(finish(spark, query, to), drop_duplicates(df, "id").collect())
    (state,) = query.recentProgress[1].stateOperators
    assert (state.numRowsTotal, state.numRowsUpdated) == (6001, 0)
    assert (
        state.customMetrics["numDroppedDuplicateRows"] < 10_100
        and "rocksdbSstFileSize" in state.customMetrics
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_watermark_evicts_expired_state_and_logs_dropped_late_rows(
    spark, feed, to, reports
):
    def process_events(*events):
        rows = [
            (event_id, datetime(2020, 1, 1) + timedelta(day), note)
            for event_id, day, note in events
        ]
        query = append_deduplicated(
            feed.add(chunk(*rows, schema=EVENT_SCHEMA)),
            "id",
            to,
            ["note"],
            DeduplicationWindow("at", "2 days"),
        )
        return (
            sorted(row.id for row in finish(spark, query, to).collect()),
            query.lastProgress,
        )

    stored_ids, progress = process_events((1, 0, "a"), (2, 0, "a"), (3, 1, "b"))
    assert stored_ids == [1, 3]
    delete_commit_marker(to.folder, progress.batchId)
    stored_ids, progress = process_events((4, 1, "a"), (5, 30, "c"))
    assert stored_ids == [1, 3, 5] and progress.stateOperators[0].numRowsTotal == 1
    stored_ids, _ = process_events(
        (6, 30, "a"), (7, 29, "c"), (8, 29, "late but in time"), (9, 5, "too late")
    )
    assert (
        stored_ids == [1, 3, 5, 6, 8] and "dropped at least 1 late rows" in reports.text
    )


def test_stream_cleaning_matches_batch_cleaning(spark, feed, to):
    stream = feed.add(
        chunk((1, 1.0, "a"), (2, 2.0, "b"), (3, None, None)),
        chunk((4, 2.0, "b"), (5, 2.0, "B")),
    )
    rules = TableCleaner("id", "price", one_hot=["note"], normalize_levels=True).fit(
        feed.stored()
    )
    expected = rules.transform(feed.stored()).collect()
    assert len(expected) == 3
    assert_rows_equal(finish(spark, append_cleaned(stream, rules, to), to), expected)


def test_rejects_target_table_with_untracked_rows_or_mismatched_schema(
    spark, table, feed, to
):
    stream = feed.add(chunk((1, 1.0, "a")))
    tables.append_rows(table(stream.schema, (0, 1.0, "a")), to.table, stream.schema)
    with pytest.raises(ValueError, match="has not seen"):
        append_deduplicated(stream, "id", to)
    with pytest.raises(ValueError, match="but the stream has"):
        append_deduplicated(stream.drop("note"), "id", to)


def test_hash_row_distinguishes_rows_that_collide_when_concatenated(table):
    ts = datetime(2020, 1, 1)
    later_ts = ts + timedelta(microseconds=1)
    string_pairs = [
        ("ab", "c"),
        ("a", "bc"),
        (None, "abc"),
        ("abc", None),
        ("", "abc"),
        ("-", "abc"),
        ("1:a", None),
    ]
    rows = [(*pair, ts, [ts]) for pair in string_pairs] + [
        ("ab", "c", later_ts, [ts]),
        ("ab", "c", ts, [later_ts]),
    ]
    df = table(
        "`a.b` string, c string, at timestamp, history array<timestamp_ntz>",
        *rows,
        *rows,
    )
    assert df.select(hash_row(df, df.columns)).distinct().count() == len(rows)


def test_deduplicates_against_target_table_history_across_restart(
    spark, table, feed, to, stop
):
    tables.create_table(
        spark, to.table, "id long, price double, note string", f"{to.folder}/rows"
    )
    tables.insert_rows(
        table("id long, price double, note string", (1, 1.0, "a"), (2, None, "b")),
        to.table,
    )
    stream = feed.add(
        chunk((3, 1.0, "a"), (4, 2.0, "a")),
        chunk((5, math.nan, "b"), (6, 2.0, "a"), (7, 3.0, "c")),
    )
    stop("write_text", 3)
    with pytest.raises(StreamingQueryException, match="stopped"):
        finish(
            spark,
            append_deduplicated(stream, "id", to, history=spark.table(to.table)),
            to,
        )

    resumed_query = append_deduplicated(
        feed.add(chunk((8, 1.0, "a"), (9, 3.0, "c"))), "id", to
    )
    assert_rows_equal(
        finish(spark, resumed_query, to),
        [(1, 1.0, "a"), (2, None, "b"), (4, 2.0, "a"), (7, 3.0, "c")],
    )


@pytest.mark.parametrize(
    ("known", "kept"),
    [([], [1, 2]), ([("a", 1, True)] * 2, [2])],
    ids=["empty", "repeated"],
)
def test_accepts_history_with_different_schema(spark, table, feed, to, known, kept):
    history_df = table("note string, price int, digest boolean", *known)
    query = append_deduplicated(
        feed.add(chunk((1, 1.0, "a"), (2, 1.5, "a"))), "id", to, history=history_df
    )
    assert sorted(row.id for row in finish(spark, query, to).collect()) == kept
