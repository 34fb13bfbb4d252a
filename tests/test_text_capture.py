"""Tests for capturing raw string streams into day-partitioned tables. All posts are synthetic."""

import json
import os
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tablewright.sources import tables
from tablewright.streaming.capture import (
    capture_by_day,
    capture_posts,
    capture_via_staging_table,
)
from tablewright.streaming.posts import FieldMapping
from tablewright.streaming.sinks import Destination
from tests.feeds import delete_commit_marker
from tests.support import assert_rows_equal


def make_post_on_day(day, text="solar", year=2018, **extra_fields):
    """Build a JSON post that falls on the given day of October in UTC, but on the previous day in New York."""
    created_at = f"Mon Oct {day - 1:02d} 23:30:00 -0400 {year:04d}"
    return json.dumps(
        {
            "created_at": created_at,
            "user": {"screen_name": "ann"},
            "text": text,
            **extra_fields,
        }
    )


@pytest.fixture
def lines(spark, tmp_path):
    """Return a helper that adds a text file per list of lines and streams all files, one per micro-batch."""
    (source_dir := tmp_path / "lines").mkdir()

    def write_and_stream(*batches):
        for index, batch in enumerate(batches, start=len(os.listdir(source_dir))):
            (source_dir / f"{index}.txt").write_text("\n".join(batch) + "\n")
            os.utime(source_dir / f"{index}.txt", (1_700_000_000 + index,) * 2)
        return spark.readStream.option("maxFilesPerTrigger", 1).text(str(source_dir))

    return write_and_stream


@pytest.mark.parametrize(
    "moment",
    [("write_text", 2), ("rename", 2, "post_day=2018-10-03")],
    ids=["staged", "some days moved"],
)
def test_mid_commit_failure_preserves_counts_of_identical_payloads(
    spark, lines, to, stop, moment
):
    payloads = [
        make_post_on_day(2),
        make_post_on_day(2),
        make_post_on_day(3),
        make_post_on_day(4),
        "{bad",
        "{bad",
    ]
    stop(*moment)
    with pytest.raises(StreamingQueryException, match="stopped"):
        capture_by_day(lines(payloads, [*payloads, make_post_on_day(9)]), to).wait()
    capture = capture_by_day(lines(payloads), to)
    expected = [
        (date(2018, 10, day), count) for day, count in [(2, 6), (3, 3), (4, 3), (9, 1)]
    ]
    assert_rows_equal(capture.wait().groupBy("post_day").count(), expected)
    assert_rows_equal(
        tables.read_table(spark, capture.rejected_table), [("not_object", "{bad")] * 6
    )


def test_late_post_lands_in_its_day_partition_and_reads_prune_other_partitions(
    spark, lines, to, tmp_path
):
    capture_by_day(
        lines([make_post_on_day(2, "first"), make_post_on_day(3)]), to
    ).wait()
    delete_commit_marker(f"{to.folder}/capture-1", 0)
    renamed_destination = Destination.named_after(spark, "again", to.folder)
    stored_df = capture_by_day(
        lines(
            [
                make_post_on_day(20),
                make_post_on_day(2, "late"),
                make_post_on_day(10, year=1),
            ]
        ),
        renamed_destination,
    ).wait()
    assert stored_df.count() == 5
    assert_rows_equal(stored_df.agg(F.min("post_day")), [(date(1, 10, 10),)])

    for path in tmp_path.glob("out/rows/*/*.parquet"):
        if path.parent.name != "post_day=2018-10-02":
            path.write_text("deliberately corrupted")
    assert_rows_equal(
        stored_df.filter(F.col("post_day") == date(2018, 10, 2)).select("tweet"),
        [("first",), ("late",)],
    )


def test_successive_captures_resume_raw_feed_where_previous_limit_was_reached(
    spark, lines, to, stop
):
    texts = [f"{'solar' if i % 2 else 'wind'} {i}" for i in range(18)]
    feed = lines(
        *[
            [make_post_on_day(2, text) for text in texts[start : start + 6]]
            for start in (0, 6, 12)
        ]
    )
    assert_rows_equal(
        capture_posts(feed, to, ["solar"], limit=2).wait().select("tweet"),
        [("solar 1",), ("solar 3",)],
    )
    stop("write_text", 1)
    with pytest.raises(OSError, match="stopped"):
        capture_posts(feed, to, ["wind"], limit=1).wait()
    assert capture_posts(feed, to, ["wind"], limit=1).wait().count() == 3
    stored_df = capture_posts(feed, to).wait()
    assert_rows_equal(
        stored_df.select("tweet"), [(text,) for text in ["solar 1", *texts[3:]]]
    )


def test_staging_table_capture_returns_first_records_of_unbounded_binary_feed(
    spark, lines
):
    feed = lines([make_post_on_day(2, f"solar {i}") for i in range(9)]).select(
        F.col("value").cast("binary"), F.lit(0)
    )
    captured_df = capture_via_staging_table(
        feed, ["solar"], limit=3, interval="0 seconds"
    )
    assert (
        captured_df.columns == ["posted_at", "username", "tweet"]
        and not spark.streams.active
    )
    assert_rows_equal(captured_df.select("tweet"), [(f"solar {i}",) for i in range(3)])


def test_mapped_partition_columns_handle_special_values_and_enforce_varchar_length(
    spark, lines, to
):
    languages = ["en", None, "a/b=c%20 'd'", "much too long a name"]
    mapping = FieldMapping(
        ["text", "lang", "created_at"],
        "tweet string, lang varchar(12), posted_at timestamp_ntz",
    )
    feed = lines([make_post_on_day(2, lang=lang) for lang in languages])
    capture = capture_posts(
        feed, to, mapping=mapping, partition_by=["post_day", "lang"]
    )
    assert_rows_equal(
        capture.wait().select("lang"), [(lang,) for lang in languages[:3]]
    )
    assert_rows_equal(
        spark.table(capture.rejected_table).select("reason"), [("too_wide",)]
    )


def test_rejects_invalid_feeds_and_partition_columns(spark, lines, table, to):
    with pytest.raises(ValueError, match="as a stream"):
        capture_posts(table("payload string"), to)
    with pytest.raises(ValueError, match="Name the column"):
        capture_posts(
            lines().select(F.col("value").alias("a"), F.col("value").alias("b")), to
        )
    with pytest.raises(ValueError, match="Cannot partition"):
        capture_posts(lines(), to, partition_by="lang")
