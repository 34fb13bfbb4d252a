"""Utilities for folders and small files on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import time
import uuid
from functools import partial

from pyspark.sql import SparkSession

from tablewright.runtime import run_concurrently

# Spark part file names contain the task's partition ID and a per-task file counter.
PART_FILE_PATTERN = re.compile(r"part-(\d+)-.+[-.]c(\d+)\..+")


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path. The catalog would resolve a relative path against the warehouse folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> bool:
    """Create a folder. Return False if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return not fs.exists(hadoop_path) and fs.mkdirs(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """List the names of the files and subfolders in ``folder``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(hadoop_path, spark._jvm.org.apache.hadoop.fs.Path(target)):
        raise OSError(f"Could not move {source} to {target}")


def move_parts(spark: SparkSession, source: str, target: str) -> list[str]:
    """Concurrently move the part files of a completed write to ``target``, preserving the partition layout.

    Safe to retry: a rerun moves the remaining files and still returns every target folder affected by the write.
    """
    part_paths, target_folders, pending_subfolders = [], [], [""]
    while pending_subfolders:
        subfolder = pending_subfolders.pop()
        names = list_folder(spark, source + subfolder)
        make_folder(spark, target + subfolder)
        if partitions := [f"{subfolder}/{name}" for name in names if "=" in name]:
            pending_subfolders += partitions
        else:
            target_folders.append(target + subfolder)
            part_paths += [
                f"{subfolder}/{name}" for name in names if name.startswith("part-")
            ]
    run_concurrently(
        spark,
        *[partial(rename, spark, source + path, target + path) for path in part_paths],
    )
    return target_folders


def set_sequential_mtimes(
    spark: SparkSession, folder: str, after: str | None = None
) -> None:
    """Set increasing modification times on the part files of a sorted write, later than any in the folder ``after``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)

    def get_mtimes(path: str) -> dict[str, int]:
        statuses = fs.listStatus(_resolve_hadoop_path(spark, path)[1])
        return {
            status.getPath().getName(): status.getModificationTime()
            for status in statuses
        }

    parts = sorted(
        filter(None, map(PART_FILE_PATTERN.fullmatch, get_mtimes(folder))),
        key=lambda part: (int(part[1]), int(part[2])),
    )
    base_mtime = max(
        [time.time_ns() // 1_000_000, *(get_mtimes(after).values() if after else ())]
    )
    target_mtimes = {
        part[0]: mtime for mtime, part in enumerate(parts, start=base_mtime + 1)
    }
    for name, mtime in target_mtimes.items():
        fs.setTimes(hadoop_path.suffix(f"/{name}"), mtime, -1)
    if not target_mtimes.items() <= get_mtimes(folder).items():
        raise OSError(
            f"The file system of {folder} cannot set modification times to the millisecond"
        )


class ManagedFolder:
    """A new, uniquely named folder under ``parent``, whose contents only the owning instance can delete."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self._file_system, self._location = _resolve_hadoop_path(
            spark, f"{absolute_path(spark, parent)}/{uuid.uuid4().hex}"
        )
        self._file_system.mkdirs(self._location)
        self.path = self._location.toString()

    def remove(self, path: str) -> None:
        """Recursively delete ``path`` if it is inside this folder; otherwise do nothing."""
        if path.startswith(f"{self.path}/") and ".." not in (
            relative_path := path.removeprefix(self.path)
        ):
            self._file_system.delete(self._location.suffix(relative_path), True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically by writing to a temporary file and renaming it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Could not write {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()
