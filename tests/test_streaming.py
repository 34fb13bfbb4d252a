"""Tests for multi-batch streams and recovery from injected failures. All posts are synthetic."""

import os
import random
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tablewright.operators.cleaner import TableCleaner
from tablewright.plans import cleaning, storage, streams
from tablewright.sources import tables
from tablewright.streaming import sinks
from tablewright.streaming.capture import capture_posts, capture_via_staging_table
from tablewright.streaming.posts import FieldMapping, parse_posts, project_fields
from tests.feeds import delete_commit_marker
from tests.odd_tables import DEFAULT_CREATED_AT, make_post
from tests.support import assert_rows_equal


@pytest.fixture
def crash(monkeypatch):
    """Simulate a partial write: the n-th write to a table inserts only rows matching a condition, then fails."""

    def inject_failure(target_table, fail_on_write, condition):
        written_tables = []

        def insert_or_fail(df, name):
            written_tables.append(name)
            if (
                name == target_table
                and written_tables.count(target_table) == fail_on_write
            ):
                tables.insert_rows(df.filter(condition), name)
                raise OSError("stopped")
            tables.insert_rows(df, name)

        monkeypatch.setattr(sinks, "insert_rows", insert_or_fail)

    return inject_failure


@pytest.mark.parametrize(
    "moment",
    [("write_text", 2), ("move_parts", 3), ("move_parts", 4)],
    ids=["staged", "recorded", "half moved"],
)
def test_capture_resumes_without_data_loss_or_duplicates(
    spark, feed, to, stop, reports, moment
):
    stop(*moment)
    with pytest.raises(StreamingQueryException, match="stopped"):
        capture_posts(feed.deliver(2), to, ["solar"]).wait()
    capture_posts(feed.deliver(0), to, ["solar"]).wait()
    capture = capture_posts(feed.deliver(1), to, ["solar"])
    assert_rows_equal(capture.wait().select("seq"), feed.seqs(0, 3, 6, 9))
    assert_rows_equal(
        tables.read_table(spark, capture.rejected_table).select("seq"),
        feed.seqs(2, 5, 8),
    )
    assert (
        "'n_seen': 10, 'n_malformed': 3, 'n_kept': 4, 'n_unmatched': 3" in reports.text
    )


def test_capture_starts_and_resumes_with_only_a_table_name(feed, to):
    capture_posts(feed.deliver(1), to.table, ["wind"]).wait()
    assert_rows_equal(
        capture_posts(feed.deliver(1), to.table, ["wind"]).wait().select("seq"),
        feed.seqs(1, 4, 7),
    )


def test_schema_mismatch_is_rejected_before_stream_starts(spark, feed, to):
    tables.create_table(spark, to.table, "username string, tweet string")
    with pytest.raises(ValueError, match="but the stream has"):
        capture_posts(feed.deliver(1), to)
    assert not spark.streams.active


def test_capture_limit_is_enforced_after_failure_and_catalog_loss(
    spark, feed, to, stop
):
    stop("move_parts", 4)
    with pytest.raises(StreamingQueryException):
        capture_posts(feed.deliver(4), to, ["solar"], limit=10).wait()
    renamed = replace(
        sinks.Destination.named_after(spark, "again", to.folder), interval="0 seconds"
    )
    assert_rows_equal(
        capture_posts(feed.deliver(0), renamed, ["solar"], limit=10)
        .wait()
        .select("seq"),
        feed.seqs(0, 3, 6, 9)[:10],
    )


def test_staged_capture_stops_unbounded_stream_and_logs_progress_every_20_percent(
    spark, feed, reports
):
    captured_df = capture_via_staging_table(
        feed.deliver(2), ["solar"], limit=5, interval="0 seconds"
    )
    assert_rows_equal(captured_df.select("seq"), feed.seqs(0, 3, 6, 9)[:5])
    assert not spark.streams.active and all(
        f"Stored {n} of 5 posts" in reports.text for n in range(1, 6)
    )
    assert "0 rows are left" in reports.text


@pytest.mark.parametrize("live", [True, False])
def test_successive_captures_append_to_table_without_seq_column(
    spark, table, feed, to, stop, reports, live
):
    tables.append_rows(
        table(
            "posted_at timestamp_ntz, username string, tweet string", (None, "old", "")
        ),
        to.table,
    )
    stream = feed.deliver(3)
    source_df = stream if live else feed.stored()
    assert capture_posts(source_df, to, ["solar"], limit=3).wait().count() == 4
    # Opening the commit log replays the last batch's two moves, so the third call is the new capture's first.
    stop("move_parts", 3)
    with pytest.raises(StreamingQueryException, match="stopped"):
        capture_posts(source_df, to, ["solar"], limit=3, number=2).wait()
    with pytest.raises(ValueError, match="cannot resume"):
        capture_posts(source_df, to, ["wind"], limit=3, number=2)
    second_capture = capture_posts(source_df, to, ["solar"], limit=3, number=2)
    assert second_capture.wait().count() == 7
    assert_rows_equal(
        tables.read_table(spark, second_capture.rejected_table).select("seq"),
        [(2,), (5,), (8,), (12,)],
    )

    result_df = capture_posts(source_df, to, ["wind"]).wait()
    assert_rows_equal(
        result_df.groupBy("tweet").count(), [("", 1), ("solar", 6), ("wind", 5)]
    )
    assert (
        "records after 13 only" in reports.text
        and "Capture 3 added 5 rows" in reports.text
    )


def test_rewind_reprocesses_source_with_new_phrases(feed, to):
    capture_posts(feed.deliver(1), to, ["solar"]).wait()
    result_df = capture_posts(feed.deliver(0), to, ["wind"], rewind=True).wait()
    assert_rows_equal(result_df.select("seq"), feed.seqs(0, 1, 3, 4, 6, 7, 9))


def test_staged_capture_parses_fraction_of_unordered_backlog_and_empties_staging(
    spark, tmp_path, stop, reports
):
    seqs = random.Random(0).sample(range(600_000), 600_000)
    payloads = [make_post("solar"), "{bad", *[make_post("wind")] * 48]
    for part in range(6):
        records = pa.table(
            {
                "seq": seqs[part::6],
                "payload": [payloads[seq % 50] for seq in seqs[part::6]],
            }
        )
        pq.write_table(records, tmp_path / f"{part}.parquet")
    backlog_df = spark.read.parquet(f"{tmp_path}/*.parquet")
    tables_before = set(spark.sql("SHOW TABLES").collect())

    stop("write_text", 2)
    with pytest.raises(StreamingQueryException, match="stopped"):
        capture_via_staging_table(backlog_df, ["solar"], folder=f"{tmp_path}/out")
    captured_df = capture_via_staging_table(
        backlog_df, ["solar"], folder=f"{tmp_path}/out"
    )
    assert_rows_equal(captured_df.select("seq"), [(50 * n,) for n in range(100)])
    assert sum(
        record.args[-1]["n_seen"]
        for record in reports.records
        if "n_seen" in record.message
    ) < 0.12 * len(seqs)
    assert all(
        tables.read_table(spark, row[1]).isEmpty()
        for row in set(spark.sql("SHOW TABLES").collect()) - tables_before
    )


def test_parser_rejects_malformed_json_and_allows_duplicate_unused_keys(table):
    def make_payload(user):
        return f'{{"created_at": "{DEFAULT_CREATED_AT}", "user": {user}, "text": "hi"}}'

    cases = [
        (make_post() + ",null] junk", "not_object", None),
        (make_post() + ',{"_end_of_payload":"guess"}] junk', "not_object", None),
        (make_payload('{"screen_name": "a", "id": 1, "id": 2}'), None, "a"),
        (make_payload('{"screen_name": "a", "id": tru}'), "not_object", None),
        (make_payload('{]"screen_name": "a"}'), "not_object", None),
        (make_payload('{"screen_name": "a",}'), "not_object", None),
        (make_payload('{"screen_name": "a" "id": 1}'), "not_object", None),
        *[
            (make_payload(user), "missing_field", None)
            for user in ('""', "[1, {}]", '[{"screen_name": "a"}]', "7")
        ],
    ]
    records_df = table(
        "seq long, payload string", *enumerate(case[0] for case in cases)
    )
    assert_rows_equal(
        parse_posts(records_df).select("payload", "reason", "username"), cases
    )
    projected_df = project_fields(
        records_df,
        FieldMapping(["user.screen_name", "text"], "name string, said string"),
    )
    expected = [
        (name, None if reason == "not_object" else "hi") for _, reason, name in cases
    ]
    assert_rows_equal(projected_df.select("name", "said"), expected)


def test_capture_appends_custom_fields_to_existing_table(spark, table, feed, to):
    tables.append_rows(
        table("seq long, n int, who string", (0, 99, "old")),
        to.table,
        "seq long, n int, who varchar(4)",
    )
    capture = capture_posts(
        feed.deliver(1),
        to,
        ["wind", "solar"],
        mapping=FieldMapping(["id", "user.screen_name"], "n int, who string"),
    )
    assert_rows_equal(
        capture.wait(),
        [(0, 99, "old"), (1, None, "ann"), (4, None, "ann"), (7, None, "ann")],
    )
    assert_rows_equal(
        tables.read_table(spark, capture.rejected_table)
        .filter(F.col("reason") == "too_wide")
        .select("seq"),
        feed.seqs(0, 3, 6, 9),
    )


@pytest.mark.parametrize(
    "arguments",
    [
        (["id"], ""),
        ([], "n int"),
        (["id", "lang"], "n int"),
        (["id"], "n int", ["m"]),
        (["id"], "seq int"),
    ],
)
def test_field_mapping_rejects_invalid_arguments(spark, arguments):
    with pytest.raises(ValueError):
        FieldMapping(*arguments)


def test_upsert_keeps_one_row_per_key_across_batch_replay_and_catalog_loss(
    spark, feed, to, stop
):
    def run_upsert(n_files, destination):
        counts_df = parse_posts(feed.deliver(n_files)).groupBy("username").count()
        return sinks.finish(
            spark,
            sinks.upsert_stream_counts(counts_df, destination, ["username"]),
            destination,
        )

    stop("write_text", 2)
    with pytest.raises(StreamingQueryException):
        run_upsert(2, to)
    assert_rows_equal(
        run_upsert(0, to), [("user0", 4), ("user1", 4), ("ann", 6), (None, 6)]
    )
    delete_commit_marker(to.folder, 1)
    current_df = run_upsert(3, sinks.Destination.named_after(spark, "again", to.folder))
    assert_rows_equal(
        current_df, [("user0", 10), ("user1", 10), ("ann", 15), (None, 15)]
    )
    assert spark.read.parquet(*current_df.inputFiles()).count() == 4
    last_run_folder = current_df.inputFiles()[0].rsplit("/", 2)[0]
    assert spark.read.parquet(last_run_folder, recursiveFileLookup=True).count() == 8


def test_clean_batches_reuses_fitted_rules_and_skips_committed_batches(
    spark, tmp_path, stop, reports, monkeypatch
):
    job_args = spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001", str(tmp_path)
    stop("move_parts", 4, "/load/")
    with pytest.raises(OSError, match="stopped"):
        cleaning.clean_batches(*job_args)
    reports.clear()
    monkeypatch.delattr(TableCleaner, "_roles")
    result = cleaning.clean_batches(*job_args)
    assert [line for line in reports.messages if "batch " in line] == ["Stored batch 3"]
    assert len(list(tmp_path.glob("survivors_*"))) == 1

    features, target = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("features", "target")
    )
    assert_rows_equal(target, result.select("row_id", "label").collect())
    dummies = F.concat_ws(
        "|",
        *[
            F.when(features[name] == 1, name)
            for name in features.columns
            if "_dummy_" in name
        ],
    )
    assert_rows_equal(
        features.withColumn("dummies", dummies).select(result.columns[:-1]),
        result.drop("label").collect(),
    )
    assert (
        f"rooms is {100 * result.filter(F.isnull('rooms')).count() / result.count():.2f}% null"
        in reports.text
    )


def test_single_restart_processes_records_that_arrived_during_downtime(
    spark, feed, to, crash
):
    crash(to.table, 1, "seq < 5")
    with pytest.raises(StreamingQueryException):
        sinks.finish(spark, sinks.append_stream(feed.deliver(2), to, "seq"), to)
    assert_rows_equal(
        sinks.finish(spark, sinks.append_stream(feed.deliver(1), to, "seq"), to).select(
            "seq"
        ),
        feed.seqs(*range(10)),
    )


@pytest.mark.parametrize(
    "job",
    [
        cleaning.clean_batches,
        storage.drain_staging_table,
        streams.capture_repeated,
        streams.capture_temporary,
        streams.capture_text_feed,
        streams.stream_drop_duplicates,
        streams.stream_clean_listings,
        streams.stream_confusion_counts,
    ],
)
def test_job_rerun_in_same_folder_is_idempotent(spark, tmp_path, job):
    job_args = spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001", str(tmp_path)
    first_run_rows = job(*job_args).collect()
    assert first_run_rows
    assert_rows_equal(job(*job_args), first_run_rows)
