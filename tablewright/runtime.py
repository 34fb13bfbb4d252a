"""Size checks, caching and small-result helpers shared by the operators."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_SUMMARY_ROWS = 100_000
REPARTITION_BYTES_PER_CORE = 32 << 20
UNSPLIT_BYTES = 8 << 20


def collect_bounded(
    df: DataFrame, what: str, max_rows: int = MAX_SUMMARY_ROWS
) -> pa.Table:
    """Collect a summary that is meant to be small, and fail rather than truncate it if it is not."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(f"Too many {what}: at most {max_rows:,} are supported")
    return table


def as_tuples(table: pa.Table) -> list[tuple]:
    """The rows of a small table. All NaNs become one object, so that as keys they are equal, as in Spark."""
    values = [
        [value if value == value else math.nan for value in own.to_pylist()]
        for own in table.columns
    ]
    return list(zip(*values)) if values else [()] * table.num_rows


def collect_tuples(
    df: DataFrame, what: str, max_rows: int = MAX_SUMMARY_ROWS
) -> list[tuple]:
    """:func:`collect_bounded` as plain rows."""
    return as_tuples(collect_bounded(df, what, max_rows))


def materialize_bounded(
    df: DataFrame, what: str, max_rows: int = MAX_SUMMARY_ROWS
) -> DataFrame:
    """Evaluate a small summary now. The result is cheap to reuse and safe to broadcast."""
    return df.sparkSession.createDataFrame(
        collect_bounded(df, what, max_rows), df.schema
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """A DataFrame of a few local rows, such as fitted coefficients, that needs no Python worker to read."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate, the one that Spark compares with its broadcast threshold."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative when broadcasting is turned off."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit)


def core_count(spark: SparkSession) -> int:
    """How many tasks the cluster runs at once."""
    return spark.sparkContext.defaultParallelism


def target_task_count(spark: SparkSession) -> int:
    """How many tasks a stage over a large table should have."""
    return max(core_count(spark), int(spark.conf.get("spark.sql.shuffle.partitions")))


def underutilizes_cores(df: DataFrame) -> bool:
    """Whether the input is a few small files, whose scan would occupy at most half of the cores."""
    spark, size = df.sparkSession, estimated_bytes(df)
    half = core_count(spark) / 2
    if (
        size > 2 * half * REPARTITION_BYTES_PER_CORE
        or not 0 < len(files := df.inputFiles()) <= half
    ):
        return False
    if size < UNSPLIT_BYTES or not all(file.endswith(".parquet") for file in files):
        return True
    # A Parquet file is split only between row groups. Scanning none of its columns shows how many tasks get any.
    tasks = (
        spark.read.schema("_no_column int")
        .parquet(*files)
        .select(F.spark_partition_id())
        .distinct()
    )
    return len(tasks.collect()) <= half


def repartition_if_small(df: DataFrame, max_tasks: float = math.inf) -> DataFrame:
    """Deal a small input over the cores before CPU-heavy work. Large inputs are never shuffled."""
    tasks = math.ceil(min(core_count(df.sparkSession), max_tasks))
    return (
        df.repartition(tasks)
        if tasks > 1 and not df.isStreaming and underutilizes_cores(df)
        else df
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Keep ``df`` cached for the passes inside the block, leaving a caller's own cache alone."""
    level = df.storageLevel
    if level.useMemory or level.useDisk:
        yield df
        return
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply, inside the block, those of the settings that the session leaves unset."""
    unset = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset:
            spark.conf.unset(name)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions side by side, under the caller's job group, and return their results."""
    with ThreadPoolExecutor(max(1, min(len(actions), 12))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def computed_once(method: Callable[[Any], Any]) -> property:
    """A cached property whose Spark job runs once even when several threads ask for it together."""

    def get(owner: Any) -> Any:
        lock, result = vars(owner).setdefault(f"_{method.__name__}", (Lock(), []))
        with lock:
            if not result:
                result.append(method(owner))
        return result[0]

    return property(get, doc=method.__doc__)
