"""Spark session setup for the CLI, tests and notebooks."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(
    local_cores: int | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``local_cores`` selects local mode with that many cores and shuffle partitions.

    The library's results do not depend on these settings, so any other session works as well.
    """
    config = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Recording the Python call site of every Column operation dominates planning on wide tables.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    if local_cores:
        config["spark.master"] = f"local[{local_cores}]"
        config["spark.sql.shuffle.partitions"] = str(local_cores)
    return (
        SparkSession.builder.appName("tablewright")
        .config(map=config | (settings or {}))
        .getOrCreate()
    )
