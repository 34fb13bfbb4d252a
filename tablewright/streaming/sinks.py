"""Streaming sinks that write to regular catalog tables exactly once across restarts.

Spark's built-in file sink hides rows that other writers have added to its folder, so it cannot append to a
table with existing data. These sinks can.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tablewright.sources.keyed import KeyedTable
from tablewright.sources.tables import (
    append_missing,
    create_table,
    insert_rows,
    read_table,
)
from tablewright.sources.workspace import (
    new_folder_path,
    get_shared_folder,
    unique_name,
)

log = logging.getLogger(__name__)

POLL_INTERVAL_SECONDS = 0.25


@dataclass(frozen=True)
class Destination:
    """A target table and the folder for its data files and streaming checkpoint. Reuse it to resume a stream.

    With a trigger ``interval``, such as '10 seconds', the stream runs until stopped. Without one it
    processes all available data and terminates.
    """

    table: str
    folder: str
    interval: str | None = None

    @classmethod
    def named_after(
        cls, spark: SparkSession, prefix: str, folder: str | None = None
    ) -> Destination:
        """Create a destination with a unique table name, in the given folder or a new one."""
        return cls(unique_name(prefix), folder or new_folder_path(spark, prefix))

    @classmethod
    def of(cls, spark: SparkSession, to: Destination | str) -> Destination:
        """Resolve a table name to a destination under the shared folder. Return a destination unchanged."""
        return (
            cls(to, f"{get_shared_folder(spark)}/captures/{to}")
            if isinstance(to, str)
            else to
        )

    def start(
        self,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start the stream, calling ``write_batch`` with each micro-batch and its batch id."""
        writer = stream.writeStream.foreachBatch(write_batch).outputMode(mode)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )


class BatchAppender:
    """Appends the batches of one run to a table, creating it if missing. ``key`` must be unique in the stream.

    Only the first batch of a run can already have been fully or partially written, so only that batch
    is deduplicated against the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        table: str,
        schema: StructType,
        key: str,
        location: str,
    ) -> None:
        self.table, self.key = table, key
        self.may_repeat = create_table(spark, table, schema, location)
        if self.may_repeat and sorted(
            existing_cols := spark.table(table).columns
        ) != sorted(schema.names):
            raise ValueError(
                f"{table} has the columns {existing_cols}, but the stream has {schema.names}"
            )

    def __call__(self, rows: DataFrame, batch_no: int | None = None) -> None:
        if self.may_repeat:
            append_missing(rows, self.table, self.key)
        else:
            insert_rows(rows, self.table)
        self.may_repeat = False


def append_stream(stream: DataFrame, to: Destination, key: str) -> StreamingQuery:
    """Append every row of a stream to the destination table exactly once."""
    return to.start(
        stream,
        BatchAppender(
            stream.sparkSession, to.table, stream.schema, key, f"{to.folder}/rows"
        ),
    )


def upsert_stream_counts(
    counts: DataFrame, to: Destination, keys: Sequence[str]
) -> StreamingQuery:
    """Upsert a streaming aggregation into the destination table, with one row per key.

    Each batch writes only the updated keys and leaves the rest untouched; see :class:`KeyedTable`.
    """
    table = KeyedTable(counts.sparkSession, to.table, to.folder, counts.schema, keys)
    return to.start(
        counts, lambda updates_df, batch_no: table.update(updates_df), mode="update"
    )


def finish(
    spark: SparkSession,
    query: StreamingQuery,
    to: Destination,
    until: Event | None = None,
) -> DataFrame:
    """Wait for the query to terminate, or stop it once ``until`` is set, and return the destination table.

    While waiting, log each batch's row count, observed metrics and number of late rows dropped by a watermark.
    """
    last_logged_id, is_done = -1, False
    try:
        while not is_done:
            is_done = query.awaitTermination(POLL_INTERVAL_SECONDS) or (
                until is not None and until.is_set()
            )
            last_logged_id = _log_progress(query, to.table, last_logged_id)
    finally:
        query.stop()
    return read_table(spark, to.table)


def _log_progress(query: StreamingQuery, table: str, last_logged_id: int) -> int:
    """Log the non-empty batches after ``last_logged_id`` and return its updated value."""
    if (latest := query.lastProgress) is None:
        return last_logged_id
    for progress in (
        [latest] if latest.batchId <= last_logged_id + 1 else query.recentProgress
    ):
        if progress.batchId > last_logged_id and progress.numInputRows:
            metrics = {
                name: row.asDict() for name, row in progress.observedMetrics.items()
            }
            log.info(
                "%s, batch %d: %d records %s",
                table,
                progress.batchId,
                progress.numInputRows,
                metrics,
            )
            if n_late_rows := sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            ):
                log.warning(
                    "%s, batch %d: dropped at least %d late rows",
                    table,
                    progress.batchId,
                    n_late_rows,
                )
            last_logged_id = progress.batchId
    return max(last_logged_id, latest.batchId - 1)
