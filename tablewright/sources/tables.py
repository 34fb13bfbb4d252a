"""Table utilities: creation, batch and streaming reads, exactly-once appends, and draining."""

from __future__ import annotations

import hashlib
import json
import logging
import re
from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, VarcharType

from tablewright.functions.names import column, columns, quote
from tablewright.runtime import (
    cached,
    run_concurrently,
    core_count,
    underutilizes_cores,
    target_task_count,
)
from tablewright.sources import files
from tablewright.sources.workspace import (
    new_folder_path,
    resolve_warehouse_folder,
    unique_name,
)

log = logging.getLogger(__name__)

MAX_LENGTH_KEY = "max_length"
# Metadata key under which Spark stores the CHAR or VARCHAR type of a column declared in SQL.
VARCHAR_METADATA_KEY = "__CHAR_VARCHAR_TYPE_STRING"
POST_TABLE_COLUMNS = "posted_at TIMESTAMP_NTZ, username VARCHAR(20), tweet VARCHAR(280)"
# Placeholder for a null value in a partition directory name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

BATCH_BYTES_PER_TASK = 1 << 30


def parse_ddl_schema(table_schema: str | StructType) -> StructType:
    """Parse a schema, converting each VARCHAR to a string column with its max length in the metadata.

    Spark's native VARCHAR would fail an entire load on one oversized value and trim trailing spaces.
    """
    schema = (
        StructType.fromDDL(table_schema)
        if isinstance(table_schema, str)
        else table_schema
    )
    return StructType(
        [
            (
                StructField(
                    field.name,
                    StringType(),
                    metadata={MAX_LENGTH_KEY: field.dataType.length},
                )
                if isinstance(field.dataType, VarcharType)
                else StructField(field.name, field.dataType, metadata=field.metadata)
            )
            for field in schema
        ]
    )


def create_table(
    spark: SparkSession,
    table_name: str,
    table_schema: str | StructType = POST_TABLE_COLUMNS,
    location: str | None = None,
    partition_by: Sequence[str] = (),
) -> bool:
    """Create a Parquet table if it does not exist. Any data already at ``location`` becomes part of the table.

    Returns True if the table or its location already existed and may therefore contain rows.
    """
    if spark.catalog.tableExists(table_name):
        return True
    location_existed = bool(location) and not files.make_folder(spark, location)
    path = location and files.absolute_path(spark, location)
    schema = parse_ddl_schema(table_schema)
    if not partition_by:
        spark.catalog.createTable(table_name, path, source="parquet", schema=schema)
        return location_existed

    # Only SQL can declare partitions without writing to the location, and it needs VARCHAR to express a max length.
    sql_types = [
        (
            f"varchar({length})"
            if (length := _get_max_length(f))
            else f.dataType.simpleString()
        )
        for f in schema
    ]
    columns_sql = ", ".join(
        f"{quote(col_name)} {sql_type}"
        for col_name, sql_type in zip(schema.names, sql_types)
    )
    partition_sql = ", ".join(map(quote, partition_by))
    location_sql = f"LOCATION {path_literal(path)}" if path else ""
    spark.sql(
        f"CREATE TABLE {table_name} ({columns_sql}) USING parquet PARTITIONED BY ({partition_sql}) {location_sql}"
    )
    if location_existed:
        spark.catalog.recoverPartitions(table_name)
    return location_existed


def _describe_table(spark: SparkSession, table_name: str) -> dict:
    return json.loads(
        spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(:name) AS JSON", {"name": table_name}
        ).first()[0]
    )


@dataclass(frozen=True)
class ParquetTable:
    """A catalog table that is appended to by adding Parquet files, with any partitions in Hive-style directories."""

    spark: SparkSession
    name: str
    location: str
    partition_by: list[str]

    @classmethod
    def named(cls, spark: SparkSession, table_name: str) -> ParquetTable:
        """Look up a table in the catalog. Raises ValueError if it is bucketed or not Parquet."""
        details = _describe_table(spark, table_name)
        if details.get("provider", "").lower() != "parquet" or "num_buckets" in details:
            raise ValueError(f"{table_name} is not a Parquet table without buckets")
        return cls(
            spark,
            table_name,
            files.absolute_path(spark, details["location"]),
            details.get("partition_columns", []),
        )

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer partitioned like the table. Small partitions get one file; large ones span several tasks."""
        if not self.partition_by:
            return df.write
        return df.hint("rebalance", *columns(self.partition_by)).write.partitionBy(
            self.partition_by
        )

    def refresh(self, folders: Iterable[str]) -> None:
        """Register this table's new partitions among ``folders`` and refresh it so readers see the new files."""

        def to_partition_spec(folder_name: str) -> str:
            col_name, value = map(unquote, folder_name.split("="))
            return f"{quote(col_name)} = {'NULL' if value == NULL_PARTITION else path_literal(value)}"

        prefix = f"{self.location}/"
        partitions = [
            folder.removeprefix(prefix).split("/")
            for folder in folders
            if folder.startswith(prefix)
        ]
        if partitions:
            specs = " ".join(
                f"PARTITION ({', '.join(map(to_partition_spec, partition))})"
                for partition in partitions
            )
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {specs}")
        self.spark.catalog.refreshTable(self.name)


def path_literal(path: str) -> str:
    """Escape a path as a SQL string literal, for DDL clauses that do not accept parameters."""
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_staging_table(
    spark: SparkSession, job_folder: str, table_schema: str | StructType
) -> str:
    """Create a job-specific managed table in the warehouse and return its name.

    The location is derived from ``job_folder``, so a resumed job finds its rows even with a new catalog.
    A cluster using the default warehouse on the driver's disk stages in the shared folder instead.
    """
    table_name = unique_name("staging")
    spark.catalog.createTable(
        table_name, source="parquet", schema=parse_ddl_schema(table_schema)
    )
    job_hash = hashlib.sha256(
        files.absolute_path(spark, job_folder).encode()
    ).hexdigest()[:32]
    warehouse = resolve_warehouse_folder(
        spark, ParquetTable.named(spark, table_name).location.rsplit("/", 1)[0]
    )
    location = files.absolute_path(spark, f"{warehouse}/staging_of_{job_hash}")
    files.make_folder(spark, location)
    spark.sql(f"ALTER TABLE {table_name} SET LOCATION {path_literal(location)}")
    return table_name


def read_table(
    spark: SparkSession, table_name: str, query: str | None = None
) -> DataFrame:
    """Refresh a table and return it, or the result of a SQL query that references it as ``{table}``."""
    spark.catalog.refreshTable(table_name)
    df = spark.table(table_name)
    return df if query is None else spark.sql(query, table=df)


def _get_max_length(field: StructField) -> int | None:
    type_match = re.fullmatch(
        r"(?:var)?char\((\d+)\)", field.metadata.get(VARCHAR_METADATA_KEY, "")
    )
    return int(type_match[1]) if type_match else field.metadata.get(MAX_LENGTH_KEY)


def exceeds_max_length(schema: StructType) -> Column:
    """Return a predicate that is true if any string exceeds its column's max length, measured in code points."""
    too_long = [
        F.length(column(field.name)) > max_length
        for field in schema
        if (max_length := _get_max_length(field))
    ]
    return F.coalesce(reduce(or_, too_long, F.lit(False)), F.lit(False))


def insert_rows(df: DataFrame, table_name: str) -> None:
    """Append rows unchanged, matching columns to the table by name."""
    df.select(columns(df.sparkSession.table(table_name).columns)).write.insertInto(
        table_name
    )


def append_missing(df: DataFrame, table_name: str, key_col: str) -> None:
    """Append only rows that are not already in the table, making the load idempotent and resumable.

    ``key_col`` must be unique in ``df``. Only existing rows within the key range of ``df`` are read.
    """
    with cached(df):
        min_key, max_key = df.agg(
            F.min(column(key_col)), F.max(column(key_col))
        ).first()
        existing_df = read_table(df.sparkSession, table_name).filter(
            column(key_col).between(min_key, max_key)
        )
        join_conditions = [
            df[quote(name)].eqNullSafe(existing_df[quote(name)])
            for name in existing_df.columns
        ]
        insert_rows(df.join(existing_df, join_conditions, "left_anti"), table_name)


def append_rows(
    df: DataFrame,
    table_name: str,
    table_schema: str | StructType = POST_TABLE_COLUMNS,
    location: str | None = None,
) -> DataFrame:
    """Append rows that satisfy the table's max column lengths, creating the table if it does not exist.

    Returns the rejected rows without truncating their values. Existing rows are not modified.
    """
    create_table(df.sparkSession, table_name, table_schema, location)
    is_too_long = exceeds_max_length(df.sparkSession.table(table_name).schema)
    insert_rows(df.filter(~is_too_long), table_name)
    return df.filter(is_too_long)


@dataclass(frozen=True)
class Drained:
    """The rows drained from a table and the number of rows remaining in it."""

    rows: DataFrame
    rows_left: int


def drain_table(
    spark: SparkSession, table_name: str, folder: str | None = None
) -> Drained:
    """Copy a staging table to a snapshot in ``folder``, verify the copy, then truncate the table.

    The snapshot records each row's source file, so retrying an interrupted drain with the same folder copies only
    the missing files and still returns all rows. Only managed tables are supported, since an external table's files
    are owned by whoever supplied its location. Concurrent writes to the table are not allowed.
    """
    if _describe_table(spark, table_name)["type"] != "MANAGED":
        raise ValueError(
            f"{table_name} is not a managed table; stage rows in one from create_staging_table"
        )
    folder = folder or new_folder_path(spark, "drained")
    commit_log = BatchCommitLog(spark, f"{folder}/journal")
    snapshot_path = f"{folder}/rows"
    files.make_folder(spark, snapshot_path)

    staged_df = read_table(spark, table_name).withColumn(
        "_file", F.col("_metadata.file_path")
    )
    snapshot_df = spark.read.schema(staged_df.schema).parquet(snapshot_path)
    missing_df = (
        staged_df.join(snapshot_df.select("_file").distinct(), "_file", "left_anti")
        if commit_log.n_batches
        else staged_df
    )
    commit_log.append({snapshot_path: missing_df})

    snapshot_df = spark.read.schema(staged_df.schema).parquet(snapshot_path)
    source_counts_df = (
        read_table(spark, table_name).groupBy("_metadata.file_path").count()
    )
    if not source_counts_df.subtract(snapshot_df.groupBy("_file").count()).isEmpty():
        raise RuntimeError(
            f"The snapshot lacks rows of {table_name}, so nothing was deleted; is it being written to?"
        )
    spark.sql("TRUNCATE TABLE IDENTIFIER(:name)", {"name": table_name})

    n_remaining = read_table(spark, table_name).count()
    if n_remaining:
        raise RuntimeError(
            f"{table_name} still holds {n_remaining} rows after draining; is it being written to?"
        )
    log.info("Drained %s into %s; 0 rows are left", table_name, snapshot_path)
    return Drained(snapshot_df.drop("_file"), n_remaining)


def stream_parquet(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
    only: Sequence[str] = (),
) -> DataFrame:
    """Stream a Parquet table from ``data_dir``, oldest file first. Files added later arrive as new micro-batches.

    A backlog is split into batches of ``files_per_batch`` files, or sized for the cluster by default.
    ``only`` selects a subset of columns.
    """
    static_df = spark.read.parquet(f"{data_dir}/{table_name}.parquet").select(
        columns(only) or "*"
    )
    reader = spark.readStream.schema(static_df.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger", BATCH_BYTES_PER_TASK * target_task_count(spark)
        )
    # The file source rejects a path to a single file, but accepts a glob that matches only that file.
    stream_df = reader.parquet(
        f"{files.escape_glob(str(data_dir))}/{{{table_name}.parquet}}"
    )
    return (
        stream_df.repartition(core_count(spark))
        if underutilizes_cores(static_df)
        else stream_df
    )


class BatchCommitLog:
    """A log of a job's committed batches, each with metadata about the job's progress.

    A batch is written to a staging folder, committed to the log, and only then moved into its target tables. An
    uncommitted batch never affects the targets, and reopening the log completes the move of the last committed
    batch. Rows therefore need no deduplication key. Only one job may use a log at a time.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = files.absolute_path(spark, folder)
        upper_bound = 0
        while files.exists(spark, self._entry(upper_bound)):
            upper_bound = 2 * upper_bound + 1
        self.n_batches = bisect_left(
            range(upper_bound),
            True,
            key=lambda n: not files.exists(spark, self._entry(n)),
        )
        self.last_note: dict = {}
        self.last_folders: list[str] = []
        if self.n_batches:
            self._publish(
                json.loads(files.read_text(spark, self._entry(self.n_batches - 1)))
            )

    def append(
        self,
        outputs: Mapping[str, DataFrame | DataFrameWriter],
        metadata: dict | None = None,
    ) -> None:
        """Commit one batch of ``outputs``, keyed by target folder, along with JSON-serializable ``metadata``."""
        moves = {f"{self.folder}/{unique_name('staged')}": folder for folder in outputs}
        writers = [
            output.write if isinstance(output, DataFrame) else output
            for output in outputs.values()
        ]
        run_concurrently(
            self.spark,
            *[partial(writer.parquet, path) for writer, path in zip(writers, moves)],
        )
        entry = {
            "moves": {
                source: files.absolute_path(self.spark, target)
                for source, target in moves.items()
            },
            "note": metadata or {},
        }
        files.write_text(self.spark, self._entry(self.n_batches), json.dumps(entry))
        self.n_batches += 1
        self._publish(entry)

    def _entry(self, batch_id: int) -> str:
        return f"{self.folder}/{batch_id}.json"

    def _publish(self, entry: dict) -> None:
        self.last_folders = [
            path
            for move in entry["moves"].items()
            for path in files.move_parts(self.spark, *move)
        ]
        self.last_note = entry["note"]
