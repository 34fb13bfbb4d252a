"""Capture posts that match tracked phrases from a feed into a table.

Each micro-batch is staged, recorded in a commit log with its batch ID and progress toward the limit, and only then
moved into the target tables. This gives exactly-once writes without a deduplication key.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from threading import Event

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.functions.names import as_name_list, column, columns
from tablewright.operators.ranking import order_statistics
from tablewright.runtime import cached
from tablewright.sources import files, tables
from tablewright.sources.tables import BatchCommitLog, ParquetTable
from tablewright.sources.workspace import checkpoint, new_folder_path
from tablewright.streaming.posts import (
    PAYLOAD,
    POST_COLUMNS,
    POST_DAY_COL,
    REASON,
    SEQ,
    FieldMapping,
    normalize_feed,
    matches_any_phrase,
    parse_posts,
    project_fields,
)
from tablewright.streaming.replay import TableReplay
from tablewright.streaming.sinks import Destination, finish

log = logging.getLogger(__name__)

KEPT_COL = "_kept"
PROGRESS_STEPS = 5
# With a limit, a static feed is replayed in exponentially growing chunks, so most of it is never copied.
INITIAL_RELEASE_SIZE = 4096
RELEASE_GROWTH_FACTOR = 8


def flag_matching_records(
    parsed_df: DataFrame, phrases: Sequence[str] | None, text_col: str = "tweet"
) -> DataFrame:
    """Flag parsed records that are valid and match a tracked phrase, for use with :func:`build_outcome_counts`."""
    return parsed_df.withColumn(
        KEPT_COL, F.isnull(REASON) & matches_any_phrase(text_col, phrases)
    )


def build_outcome_counts() -> list[Column]:
    """Build count aggregates for flagged records, where ``n_seen = n_malformed + n_kept + n_unmatched``."""
    return [
        F.count("*").alias("n_seen"),
        F.count(REASON).alias("n_malformed"),
        F.count_if(KEPT_COL).alias("n_kept"),
        F.count_if(F.isnull(REASON) & ~F.col(KEPT_COL)).alias("n_unmatched"),
    ]


def _build_capture_schema(
    feed: DataFrame, mapping: FieldMapping | None, requested_cols: Sequence[str] = ()
) -> StructType:
    """Build a capture's output schema. The derived ``post_day`` column is added only if in ``requested_cols``."""
    post_schema = (
        mapping.columns
        if mapping
        else "{} timestamp_ntz, {} string, {} string".format(*POST_COLUMNS)
    )
    schema = StructType(
        [*feed.drop(PAYLOAD).schema, *tables.parse_ddl_schema(post_schema)]
    )
    add_day_col = (
        POST_DAY_COL in requested_cols
        and POST_DAY_COL not in schema.names
        and "posted_at" in schema.names
    )
    return schema.add(POST_DAY_COL, "date") if add_day_col else schema


@dataclass(frozen=True)
class CaptureConfig:
    """Filtering and output options for a capture; see :func:`capture_posts`."""

    phrases: Sequence[str] | None
    limit: int | None
    mapping: FieldMapping | None
    set_aside: bool
    partition_by: Sequence[str]
    batch_records: int | None


@dataclass(frozen=True)
class CaptureProgress:
    """State of capture ``number``: exclusive start offset (``after``), last offset read (``position``), rows ``added``.

    A feed without ``seq`` has no offsets. In that case, a capture resumes an earlier capture's ``stream`` after
    batch ``batch_no``, and first processes the overflow records that capture ``left_by`` received beyond its limit.
    """

    number: int = 0
    settings: str = ""
    after: int | None = None
    position: int | None = None
    added: int = 0
    batch_no: int = -1
    ended: bool = True
    stream: int | None = None
    left_by: int | None = None


class Capture:
    """A capture created by :func:`capture_posts`. Malformed records are written to :attr:`rejected_table`."""

    def __init__(
        self,
        feed: DataFrame,
        destination: Destination,
        config: CaptureConfig,
        number: int | None,
        rewind: bool,
    ) -> None:
        spark = self.spark = feed.sparkSession
        self.feed = feed
        self.to = destination
        self.request = config
        self.numbered = SEQ in feed.columns
        self.journal = BatchCommitLog(spark, f"{destination.folder}/journal")
        self.is_full = Event()
        self.rejected_table = (
            f"{destination.table}_rejected" if config.set_aside else None
        )
        self._create_tables()
        self.schema = spark.table(destination.table).schema
        self.targets = {
            name: ParquetTable.named(spark, name)
            for name in (destination.table, self.rejected_table)
            if name
        }
        self._show_last_batch()

        self.progress = self._resume_or_begin(
            CaptureProgress(**self.journal.last_note), number, rewind
        )
        folder = f"{destination.folder}/capture-{self.progress.stream or self.progress.number}"
        self.own = Destination(
            destination.table,
            folder,
            destination.interval if feed.isStreaming else None,
        )
        self.query = None
        if self.progress.left_by not in (None, self.progress.number):
            self._take_left_records()
        if feed.isStreaming and not self.progress.ended:
            self.query = self.own.start(self._unread(), self._receive)

    def wait(self) -> DataFrame:
        """Block until the feed is exhausted or the limit is reached, then stop the stream and return the table."""
        if self.query:
            finish(self.spark, self.query, self.to, self.is_full)
        elif not self.progress.ended:
            self._replay()
        # An unbounded stream stopped before its limit counts as interrupted, not completed.
        if not self.progress.ended and not self.own.interval:
            self._record({}, ended=True)
        log.info(
            "Capture %d added %d rows to %s",
            self.progress.number,
            self.progress.added,
            self.to.table,
        )
        return tables.read_table(self.spark, self.to.table)

    def _create_tables(self) -> None:
        spark = self.spark
        destination = self.to
        mapping = self.request.mapping
        partition_by = self.request.partition_by
        capture_schema = _build_capture_schema(self.feed, mapping, partition_by)
        if unknown_cols := set(partition_by) - set(capture_schema.names):
            raise ValueError(
                f"Cannot partition by {sorted(unknown_cols)}; the captured columns are {capture_schema.names}"
            )
        tables.create_table(
            spark,
            destination.table,
            capture_schema,
            f"{destination.folder}/rows",
            partition_by,
        )
        table_schema = spark.table(destination.table).schema
        stream_schema = _build_capture_schema(
            self.feed, mapping, [*table_schema.names, *partition_by]
        )
        table_types, stream_types = (
            {f.name: f.dataType for f in schema}
            for schema in (table_schema, stream_schema)
        )
        if not (
            table_types.items() <= stream_types.items()
            and stream_types.keys() - table_types.keys() <= {SEQ}
        ):
            raise ValueError(
                f"{destination.table} has {table_schema.toDDL()}, but the stream has {stream_schema.toDDL()}"
            )
        if self.rejected_table:
            rejected_schema = (
                StructType(list(self.feed.drop(PAYLOAD).schema))
                .add(REASON, "string")
                .add(PAYLOAD, "string")
            )
            tables.create_table(
                spark,
                self.rejected_table,
                rejected_schema,
                f"{destination.folder}/rejected",
            )

    def _resume_or_begin(
        self, previous: CaptureProgress, number: int | None, rewind: bool
    ) -> CaptureProgress:
        phrases = self.request.phrases
        limit = self.request.limit
        mapping = self.request.mapping
        fields = mapping and [
            list(mapping.fields),
            mapping.columns,
            list(mapping.required),
        ]
        feed_type = (
            "bare"
            if not self.numbered
            else "live" if self.feed.isStreaming else "stored"
        )
        settings = f"{feed_type} feed, phrases {phrases and sorted(phrases)}, limit {limit}, fields {fields}"
        if number is None:
            should_resume = previous.settings == settings and (
                not previous.ended or (limit is None and not rewind)
            )
            number = previous.number if should_resume else previous.number + 1
        if number < previous.number:
            log.info("Capture %d into %s was completed earlier", number, self.to.table)
            return CaptureProgress(number)
        if number == previous.number:
            if settings != previous.settings:
                raise ValueError(
                    f"Capture {number} began with {previous.settings}, and cannot resume with {settings}"
                )
            return replace(previous, ended=previous.ended and limit is not None)

        initial = CaptureProgress(number, settings, ended=limit == 0)
        if rewind or not previous.number:
            return initial
        if previous.settings.startswith("bare") == self.numbered:
            raise ValueError(
                f"A {feed_type} feed cannot continue after a {previous.settings}; pass rewind=True"
            )
        if not self.numbered:
            return replace(
                initial,
                stream=previous.stream or previous.number,
                batch_no=previous.batch_no,
                left_by=previous.left_by,
            )
        offset = previous.position
        if offset is not None and settings != previous.settings:
            log.warning(
                "Capture %d has new settings, %s, for the records after %d only",
                number,
                settings,
                offset,
            )
        return replace(initial, after=offset, position=offset)

    def _unread(self) -> DataFrame:
        return (
            self.feed
            if self.progress.after is None
            else self.feed.filter(F.col(SEQ) > self.progress.after)
        )

    def _replay(self) -> None:
        """Replay a static feed in ``seq`` order, releasing the next chunk whenever the stream has caught up."""
        replay = TableReplay(
            self._unread(), SEQ, f"{self.own.folder}/feed", self.request.batch_records
        )
        n_records = self.request.limit and INITIAL_RELEASE_SIZE
        is_resumed = replay.position is not None
        while not self.progress.ended and (
            is_resumed or replay.release(n_records, caught_up=True)
        ):
            finish(
                self.spark,
                self.own.start(replay.stream(), self._receive),
                self.to,
                self.is_full,
            )
            n_records = n_records and n_records * RELEASE_GROWTH_FACTOR
            is_resumed = False

    def _take_left_records(self) -> None:
        files.make_folder(
            self.spark,
            overflow_folder := f"{self.to.folder}/left-by-{self.progress.left_by}",
        )
        self._store(
            self.spark.read.schema(self.feed.schema).parquet(overflow_folder),
            left_by=None,
        )

    def _receive(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch unless it is already committed, or is past the limit and can be reread later by ``seq``."""
        if batch_id > self.progress.batch_no and not (
            self.progress.ended and self.numbered
        ):
            self._store(batch_df, batch_no=batch_id)

    def _classify(self, batch_df: DataFrame) -> DataFrame:
        """Parse each record once. Only matching posts retain their fields, and only rejected records their payload."""
        phrases = self.request.phrases
        mapping = self.request.mapping
        if mapping:
            flagged_df = flag_matching_records(
                project_fields(batch_df, mapping, None if phrases is None else "_text"),
                phrases,
                "_text",
            )
        else:
            flagged_df = flag_matching_records(parse_posts(batch_df), phrases)
        if POST_DAY_COL in self.schema.names and POST_DAY_COL not in flagged_df.columns:
            flagged_df = flagged_df.withColumn(
                POST_DAY_COL, F.col("posted_at").cast("date")
            )
        is_too_long = F.col(KEPT_COL) & tables.exceeds_max_length(self.schema)
        reason = F.when(is_too_long, "too_wide").otherwise(F.col(REASON))
        return flagged_df.select(
            *batch_df.drop(PAYLOAD).columns,
            *[
                F.when(F.col(KEPT_COL), column(name)).alias(name)
                for name in self.schema.names
                if name != SEQ
            ],
            (F.col(KEPT_COL) & ~is_too_long).alias(KEPT_COL),
            reason.alias(REASON),
            F.when(reason.isNotNull(), F.col(PAYLOAD)).alias(PAYLOAD),
        )

    def _store(self, batch_df: DataFrame, **updates: int | bool | None) -> None:
        """Write records up to the one that reaches the limit, and commit them with the given progress updates."""
        previous = self.progress
        limit = self.request.limit
        overflow_folder = f"{self.to.folder}/left-by-{previous.number}"
        if previous.ended:
            self._record(
                {overflow_folder: batch_df}, **updates | {"left_by": previous.number}
            )
            return
        if limit is not None and not self.numbered:
            batch_df = checkpoint(
                batch_df.withColumn(SEQ, F.monotonically_increasing_id())
            )

        with cached(self._classify(batch_df)) as classified_df:
            counts = classified_df.agg(
                *build_outcome_counts(),
                F.max(SEQ if self.numbered else F.lit(None)).alias("last"),
            ).first()
            log.info(
                "%s, capture %d: %s", self.to.table, previous.number, counts.asDict()
            )
            n_remaining, last_seq, consumed_df, outputs = (
                math.inf if limit is None else limit - previous.added,
                counts.last,
                classified_df,
                {},
            )
            if counts.n_kept >= n_remaining:
                last_seq = order_statistics(
                    classified_df.filter(F.col(KEPT_COL)),
                    SEQ,
                    lambda _: {(): [n_remaining - 1]},
                ).value((), n_remaining - 1)
                consumed_df = classified_df.filter(F.col(SEQ) <= last_seq)
                if not self.numbered:
                    outputs[overflow_folder], updates["left_by"] = (
                        batch_df.filter(F.col(SEQ) > last_seq).drop(SEQ),
                        previous.number,
                    )
            if self.numbered and last_seq is not None:
                updates["position"] = (
                    last_seq
                    if previous.position is None
                    else max(last_seq, previous.position)
                )
            if counts.n_kept:
                posts_table = self.targets[self.to.table]
                outputs[posts_table.location] = posts_table.writer(
                    consumed_df.filter(F.col(KEPT_COL)).select(
                        columns(self.schema.names)
                    )
                )
            if counts.n_malformed and (
                rejected_table := self.targets.get(self.rejected_table)
            ):
                rejected_df = consumed_df.filter(F.isnotnull(REASON)).select(
                    *self.feed.drop(PAYLOAD).columns, REASON, PAYLOAD
                )
                outputs[rejected_table.location] = rejected_table.writer(rejected_df)
            self._record(
                outputs,
                added=previous.added + min(counts.n_kept, n_remaining),
                ended=counts.n_kept >= n_remaining,
                **updates,
            )

    def _record(
        self,
        outputs: dict[str, DataFrame | DataFrameWriter],
        **updates: int | bool | None,
    ) -> None:
        previous = self.progress
        progress = replace(self.progress, **updates)
        limit = self.request.limit or 0
        self.journal.append(outputs, asdict(progress))
        self.progress = progress
        self._show_last_batch()
        for milestone in sorted(
            {
                math.ceil(limit * step / PROGRESS_STEPS)
                for step in range(1, PROGRESS_STEPS + 1)
            }
        ):
            if previous.added < milestone <= progress.added:
                log.info("Stored %d of %d posts", milestone, limit)
        if progress.ended:
            self.is_full.set()

    def _show_last_batch(self) -> None:
        for target in self.targets.values() if self.journal.last_folders else ():
            target.refresh(self.journal.last_folders)


def capture_posts(
    feed: DataFrame,
    destination: Destination | str,
    phrases: Sequence[str] | None = None,
    limit: int | None = None,
    mapping: FieldMapping | None = None,
    number: int | None = None,
    rewind: bool = False,
    set_aside: bool = True,
    partition_by: str | Sequence[str] = (),
    batch_records: int | None = None,
) -> Capture:
    """Set up a capture of a feed's matching posts into a table. Call :meth:`Capture.wait` to run it to completion.

    ``feed`` can be any stream of strings (see :func:`normalize_feed`), which starts immediately. It can also be a
    static table with ``seq``, which is replayed in that order in batches of at most ``batch_records``, reading little
    more than ``limit`` requires. The capture ends once ``limit`` rows are written. Records are ordered by ``seq`` if
    present, in which case a stream's batches must arrive in that order, and otherwise by Spark's read order.

    A new table contains ``seq``, if present, and either the post's timestamp, username and text or the columns of
    ``mapping``. It is partitioned by ``partition_by``, where ``post_day`` is derived from ``posted_at``. An existing
    table keeps its partitioning and may omit ``seq``. Records that are malformed or exceed a column's max length are
    counted and, with ``set_aside``, written intact to a dead-letter table. If ``destination`` is just a table name,
    the capture stores its files under that name in the shared folder.

    Calling again with the same arguments resumes a capture that was interrupted or has no limit. Any other call
    starts a new capture with its own limit, after the previous capture's last record or, with ``rewind``, from the
    start of the feed. A job that gives each capture a ``number``, starting at 1, can safely be rerun as a whole:
    completed captures are skipped.
    """
    if limit is not None and limit < 0:
        raise ValueError(f"The limit cannot be negative, as {limit} is")
    if not feed.isStreaming and SEQ not in feed.columns:
        raise ValueError(
            f"A stored feed needs {SEQ!r} to be put in order; read one without it as a stream"
        )
    config = CaptureConfig(
        phrases, limit, mapping, set_aside, as_name_list(partition_by), batch_records
    )
    return Capture(
        normalize_feed(feed),
        Destination.of(feed.sparkSession, destination),
        config,
        number,
        rewind,
    )


def capture_by_day(
    feed: DataFrame,
    destination: Destination | str,
    phrases: Sequence[str] | None = None,
) -> Capture:
    """Capture a stream of strings into a table partitioned by ``post_day``. Late posts are routed by event date."""
    return capture_posts(feed, destination, phrases, partition_by=POST_DAY_COL)


def capture_via_staging_table(
    feed: DataFrame,
    phrases: Sequence[str] | None,
    limit: int = 100,
    folder: str | None = None,
    mapping: FieldMapping | None = None,
    interval: str | None = None,
    batch_records: int | None = None,
) -> DataFrame:
    """Capture the first ``limit`` matching posts into a dedicated staging table, then drain it and return the rows.

    Malformed records are counted and dropped. Passing the ``folder`` of an earlier call resumes that call up to its
    limit or, if it had completed, returns its rows again.
    """
    spark = feed.sparkSession
    folder = folder or new_folder_path(spark, "temporary_posts")
    staging_table = tables.create_staging_table(
        spark, folder, _build_capture_schema(normalize_feed(feed), mapping)
    )
    destination = Destination(staging_table, folder, interval)
    capture_posts(
        feed,
        destination,
        phrases,
        limit,
        mapping,
        number=1,
        set_aside=False,
        batch_records=batch_records,
    ).wait()
    return tables.drain_table(spark, staging_table, f"{folder}/drained").rows
