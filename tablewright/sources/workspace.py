"""The shared folder used for checkpoints and for outputs with no explicit location."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"
DEFAULT_WAREHOUSE = "spark-warehouse"


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not _is_local_mode(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_CONF_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablewright-"))
    return sc.getCheckpointDir()


def resolve_warehouse_folder(spark: SparkSession, warehouse: str) -> str:
    """Return ``warehouse``, or the shared folder if a cluster uses Spark's default warehouse on the driver's disk."""
    is_default = warehouse.startswith("file:") and DEFAULT_WAREHOUSE in warehouse.split(
        "/"
    )
    return (
        get_shared_folder(spark).rstrip("/")
        if is_default and not _is_local_mode(spark)
        else warehouse
    )


def unique_name(prefix: str) -> str:
    """Generate a table or folder name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex}"


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Generate an unused path in the shared folder. The path is logged, since the caller did not choose it."""
    folder = f"{get_shared_folder(spark).rstrip('/')}/{unique_name(prefix)}"
    log.info("Files of %s go to %s", prefix, folder)
    return folder


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder so its rows and partitions stay stable even if executors are lost."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to the shared folder as Parquet and read it back.

    Use this to truncate lineage in loops: a checkpoint inherits its plan's size estimate, which every join multiplies.
    """
    folder = f"{get_shared_folder(df.sparkSession).rstrip('/')}/{unique_name(prefix)}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
