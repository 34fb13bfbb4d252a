"""Streaming deduplication into a table.

Spark's built-in deduplication keeps an arbitrary duplicate and shuffles all duplicates of a row to one task. Here it
runs only on row digests, pre-aggregated before the shuffle, to identify the new ones. Each batch then selects the
row with the lowest id per new digest in one partial aggregation. The state is 32 bytes per distinct row, and batches
never read the target table, so their cost does not grow with it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import AtomicType, DoubleType, FloatType, TimestampType

from tablewright.functions.names import column, columns
from tablewright.operators.cleaner import CleaningRules
from tablewright.operators.cleaning import drop_sparse_rows, nan_to_null
from tablewright.operators.joins import semi_join_by_key
from tablewright.runtime import default_settings
from tablewright.sources import files, tables
from tablewright.sources.workspace import checkpoint
from tablewright.streaming.sinks import Destination

# Use RocksDB to keep state on executor disks instead of the heap, and checkpoint only each batch's changes.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
TIMESTAMP_MICROS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": TIMESTAMP_MICROS_FORMAT,
    "timestampNTZFormat": TIMESTAMP_MICROS_FORMAT,
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class DeduplicationWindow:
    """Retention of deduplication state: a ``span`` of event time, such as '2 days', measured on ``time_col``.

    A duplicate within the span of its original is always dropped; a later one may be written again. A row more than
    the span behind the latest event time of earlier batches may be dropped as late even if it is unique, and
    ``sinks.finish`` logs such rows. A row with a null event time is retained in state only for its own batch.
    """

    time_col: str
    span: str


def hash_row(df: DataFrame, col_names: Sequence[str]) -> Column:
    """Return a null-safe SHA-256 digest of the given columns: nulls match each other and no other value."""

    def encode_column(name: str) -> Column:
        value = column(name)
        data_type = df.schema[name].dataType
        if isinstance(data_type, (DoubleType, FloatType)):
            # Normalize -0.0 to 0.0.
            value += 0.0
        elif isinstance(data_type, TimestampType):
            value = F.unix_micros(value)
        text = (
            value.cast("string")
            if isinstance(data_type, AtomicType)
            else F.to_json(value, LOSSLESS_JSON_OPTIONS)
        )
        return F.coalesce(
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")
        )

    return F.unhex(F.sha2(F.concat(*map(encode_column, sorted(col_names))), 256))


def _deduplicate_arrow_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        latest = (
            pa.table(batch)
            .group_by("digest", use_threads=False)
            .aggregate([("time", "max")])
        )
        yield from latest.select(["digest", "time_max"]).rename_columns(
            batch.schema.names
        ).to_batches()


def _deduplicate_digests(
    df: DataFrame, digest: Column, horizon: DeduplicationWindow | None
) -> DataFrame:
    """Emit each digest only in the batch where it first occurs."""
    event_time = column(horizon.time_col) if horizon else F.lit(None)
    digests_df = df.select(digest, event_time.cast("timestamp").alias("time"))
    reduced_df = digests_df.mapInArrow(
        _deduplicate_arrow_batches, "digest binary, time timestamp"
    )
    if horizon is None:
        return reduced_df.select("digest").dropDuplicates()
    return (
        reduced_df.withWatermark("time", horizon.span)
        .dropDuplicatesWithinWatermark(["digest"])
        .select("digest")
    )


def _store_history_digests(
    history: DataFrame | None, keys_df: DataFrame, folder: str
) -> str | None:
    """Write the digests of ``history``, cast to the schema of ``keys_df``, once. Return their path, if any."""
    spark = keys_df.sparkSession
    path = f"{folder}/digests"
    commit_log = tables.BatchCommitLog(spark, f"{folder}/journal")
    if history is not None and not commit_log.n_batches:
        df = history.select(
            [column(field.name).cast(field.dataType) for field in keys_df.schema]
        )
        files.make_folder(spark, path)
        commit_log.append(
            {
                path: nan_to_null(df)
                .select(hash_row(df, df.columns).alias("digest"))
                .distinct()
            }
        )
    return path if commit_log.n_batches else None


def _exclude_known_digests(df: DataFrame, digests_path: str) -> DataFrame:
    """Anti-join against the stored digests. All are scanned, but only those in the batch are shuffled."""
    df = checkpoint(df)
    digests_df = df.sparkSession.read.schema("digest binary").parquet(digests_path)
    return df.join(semi_join_by_key(digests_df, "digest", df), "digest", "left_anti")


def append_deduplicated(
    stream: DataFrame,
    id_col: str,
    to: Destination | str,
    subset: Sequence[str] | None = None,
    horizon: DeduplicationWindow | None = None,
    drop_empty: bool = True,
    derive: Callable[[DataFrame], DataFrame] = lambda df: df,
    history: DataFrame | None = None,
) -> StreamingQuery:
    """Deduplicate a stream and append it to a table, exactly once across restarts.

    Rows are duplicates if they match on the ``subset`` columns, by default all but the id. NaN becomes null, and
    nulls compare equal. The row with the lowest id in the earliest batch is kept, which is the lowest id overall
    if the stream arrives in id order. ``drop_empty`` drops rows that are null in all compared columns. ``derive``
    optionally transforms the deduplicated rows before they are written.

    State is retained indefinitely unless bounded by a ``horizon``. Duplicates of rows in ``history``, a table with
    the compared columns, are also dropped, regardless of the horizon. Its digests are stored by the first run that
    receives it and scanned by every batch from then on. The target table is created if missing. If it contains rows
    from another source, a ``history``, such as the table itself, is required because the state does not cover them.
    """
    spark = stream.sparkSession
    to = Destination.of(spark, to)
    key_cols = (
        [name for name in stream.columns if name != id_col]
        if subset is None
        else subset
    )
    df = nan_to_null(drop_sparse_rows(stream, key_cols) if drop_empty else stream)
    schema = derive(df).schema
    commit_log = tables.BatchCommitLog(spark, f"{to.folder}/journal")
    digests_path = _store_history_digests(
        history, df.select(columns(key_cols)), f"{to.folder}/history"
    )
    if tables.create_table(spark, to.table, schema, f"{to.folder}/rows"):
        existing_df = tables.read_table(spark, to.table)
        if dict(existing_df.dtypes) != dict(derive(df).dtypes):
            raise ValueError(
                f"{to.table} has {existing_df.schema.toDDL()}, but the stream has {schema.toDDL()}"
            )
        if not (commit_log.n_batches or digests_path or existing_df.isEmpty()):
            raise ValueError(
                f"{to.table} holds rows that this stream has not seen; pass them as its history"
            )
    target = tables.ParquetTable.named(spark, to.table)
    target.refresh(commit_log.last_folders)

    def write_batch(batch: DataFrame, batch_no: int) -> None:
        if batch_no <= commit_log.last_note.get("batch_no", -1):
            # This batch is already committed, but it must still run to update the state store.
            batch.write.format("noop").mode("append").save()
            return
        row = F.col("row")
        order = F.when(row.isNotNull(), F.struct(row[id_col].isNull(), row[id_col]))
        deduped_df = batch.groupBy("digest").agg(
            F.min_by(row, order).alias("row"), F.bool_or(row.isNull()).alias("is_new")
        )
        new_df = deduped_df.filter(F.col("is_new"))
        output_df = derive(
            (
                _exclude_known_digests(new_df, digests_path) if digests_path else new_df
            ).select("row.*")
        )
        commit_log.append(
            {target.location: target.writer(output_df)}, {"batch_no": batch_no}
        )
        target.refresh(commit_log.last_folders)

    digest = hash_row(df, key_cols).alias("digest")
    hashed_df = df.select(digest, F.struct(columns(df.columns)).alias("row"))
    with default_settings(spark, LARGE_STATE_CONF):
        return to.start(
            hashed_df.unionByName(
                _deduplicate_digests(df, digest, horizon), allowMissingColumns=True
            ),
            write_batch,
        )


def append_cleaned(
    stream: DataFrame,
    rules: CleaningRules,
    to: Destination | str,
    horizon: DeduplicationWindow | None = None,
) -> StreamingQuery:
    """Clean and deduplicate a stream as ``rules.transform`` does a table, and append it to a feature table."""
    df = rules.reduce_rows(stream)
    return append_deduplicated(
        df,
        rules.id_col,
        to,
        horizon=horizon,
        drop_empty=False,
        derive=rules.derive_features,
    )
