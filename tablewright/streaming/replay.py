"""Replay a stored table as a stream in key order, regardless of its file layout.

Spark's file source reads files oldest first and can limit the number of files per batch. Rows are therefore
written as sorted files with a bounded row count, whose modification times increase with the key. Spark then handles
offsets, batching and recovery, and gaps between keys have no effect.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.names import column
from tablewright.operators.ranking import order_statistics
from tablewright.runtime import core_count
from tablewright.sources import files
from tablewright.sources.workspace import unique_name

MIN_FILE_ROWS, MAX_FILE_ROWS = 2048, 1_000_000


class TableReplay:
    """Releases the rows of ``table`` to :meth:`stream` ordered by ``key``, a unique integer column.

    Batches have at most ``batch_rows`` rows, by default a million per core. Released rows are stored under
    ``folder``, and a replay in the same folder resumes after them. Rows with a null key are never released.
    """

    def __init__(
        self, table: DataFrame, key: str, folder: str, batch_rows: int | None = None
    ) -> None:
        spark = self.spark = table.sparkSession
        if batch_rows is not None and batch_rows < 1:
            raise ValueError(f"batch_rows must be positive, not {batch_rows}")
        batch_rows = batch_rows or MAX_FILE_ROWS * core_count(spark)
        self.files_per_batch = max(
            min(core_count(spark), batch_rows // MIN_FILE_ROWS), 1
        )
        self.file_rows = batch_rows // self.files_per_batch
        self.table = table
        self.key = key
        self.folder = folder
        self.released = f"{folder}/released"
        files.make_folder(spark, self.released)
        # Each release is a folder named after its maximum key.
        self.position = max(
            map(int, files.list_folder(spark, self.released)), default=None
        )

    def stream(self) -> DataFrame:
        """Return the released rows as a stream. Every key in a batch is greater than all keys in earlier batches."""
        reader = self.spark.readStream.schema(self.table.schema).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return reader.parquet(
            files.escape_glob(self.released), recursiveFileLookup=True
        )

    def release(self, n_rows: int | None = None, caught_up: bool = False) -> int:
        """Release the next ``n_rows`` rows, or all remaining rows, and return the number released.

        The key range is computed from the key column alone, and only rows in that range are sorted and copied. The
        file system must support setting modification times, which object stores do not, unless the stream
        has ``caught_up`` with all earlier rows and this release fits in a single batch.
        """
        key = column(self.key)
        pending_df = (
            self.table
            if self.position is None
            else self.table.filter(key > self.position)
        )
        count, max_key = self._extent(pending_df, n_rows)
        if not count:
            return 0
        partitioned_df = pending_df.filter(key <= max_key).repartitionByRange(
            math.ceil(count / MAX_FILE_ROWS), key
        )
        file_rows = min(
            self.file_rows, max(math.ceil(count / self.files_per_batch), MIN_FILE_ROWS)
        )
        staging_path = f"{self.folder}/{unique_name('staged')}"
        partitioned_df.sortWithinPartitions(key).write.option(
            "maxRecordsPerFile", file_rows
        ).parquet(staging_path)
        n_files = sum(
            name.startswith("part-")
            for name in files.list_folder(self.spark, staging_path)
        )
        if n_files > self.files_per_batch or not caught_up:
            previous_path = (
                None if self.position is None else f"{self.released}/{self.position}"
            )
            files.set_sequential_mtimes(self.spark, staging_path, previous_path)
        files.rename(self.spark, staging_path, f"{self.released}/{max_key}")
        self.position = max_key
        return count

    def _extent(
        self, pending_df: DataFrame, n_rows: int | None
    ) -> tuple[int, int | None]:
        """Return the row count and maximum key of the next release."""
        if n_rows is None:
            return pending_df.agg(
                F.count(column(self.key)), F.max(column(self.key))
            ).first()
        stats = order_statistics(
            pending_df,
            self.key,
            lambda sizes: {g: [min(n, n_rows) - 1] for g, n in sizes.items()},
        )
        count = min(stats.sizes.get((), 0), n_rows)
        return count, stats.value((), count - 1) if count else None


def stream_in_order(
    table: DataFrame, key: str, folder: str, batch_rows: int | None = None
) -> DataFrame:
    """Stream the whole table in ``key`` order; see :class:`TableReplay`. Later calls add rows with higher keys."""
    replay = TableReplay(table, key, folder, batch_rows)
    replay.release()
    return replay.stream()
