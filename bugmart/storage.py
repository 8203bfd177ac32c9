"""Helpers for managing folders and materializing intermediate results on shared storage."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# A function that stores a DataFrame for reuse: ``materialize`` or the one yielded by ``scratch``.
Materializer = Callable[[DataFrame], DataFrame]

_MADE_HERE: set[str] = set()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="bugmart-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared folder."""
    return f"{get_shared_folder(spark)}/bugmart/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and return a DataFrame backed by the files.

    The result survives executor loss and gives Spark accurate size statistics. The files are
    deleted when the application exits.
    """
    folder = new_folder_path(rows.sparkSession, "scratch")
    materialized_df = _materialize_to_parquet(rows, folder)
    filesystem, path = _resolve_hadoop_path(rows.sparkSession, folder)
    filesystem.deleteOnExit(path)
    return materialized_df


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer whose files are deleted when the ``with`` block exits."""
    with scratch_folder(spark) as folder:
        yield lambda rows: _materialize_to_parquet(rows, f"{folder}/{uuid.uuid4().hex}")


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield the path of a temporary folder that is deleted when the ``with`` block exits."""
    folder = new_folder_path(spark, "scratch")
    try:
        yield folder
    finally:
        filesystem, path = _resolve_hadoop_path(spark, folder)
        filesystem.delete(path, True)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a ``with`` block."""
    with scratch(rows.sparkSession) as materializer:
        yield materializer(rows)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted relative paths under ``folder`` that match a glob pattern."""
    filesystem, path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    depth = pattern.count("/") + 1
    matches = (
        status.getPath().toString() for status in filesystem.globStatus(path) or ()
    )
    return sorted("/".join(match.split("/")[-depth:]) for match in matches)


def get_max_sequence_number(spark: SparkSession, folder: str, prefix: str) -> int:
    """Return the highest number among a folder's ``<prefix>-<number>`` entries, or 0 if none."""
    names = find(spark, folder, f"{prefix}-[0-9]*")
    return max((int(name.removeprefix(f"{prefix}-")) for name in names), default=0)


def register_created_path(location: str) -> None:
    """Register ``location`` as newly created, and therefore owned, by this process."""
    _MADE_HERE.add(location)


def remove_if_owned(spark: SparkSession, location: str) -> bool:
    """Delete a folder if this process created it or its parent. Return whether it was deleted."""
    if _MADE_HERE.isdisjoint((location, location.rpartition("/")[0])):
        return False
    _MADE_HERE.discard(location)
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.delete(path, True)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified path, including its filesystem scheme."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.makeQualified(path).toString()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they do not exist."""
    filesystem, path = _resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(path)


def create_if_absent(spark: SparkSession, location: str) -> bool:
    """Atomically create an empty file. Only the caller that creates it gets True."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    if filesystem.getUri().getScheme() == "file":
        # On a local or mounted filesystem, Hadoop uses a non-atomic check-then-create.
        return filesystem.pathToFile(path).createNewFile()
    try:
        filesystem.create(path, False).close()
    except Py4JJavaError:
        if not filesystem.exists(path):
            raise
        return False
    return True


def move(spark: SparkSession, source: str, target: str) -> None:
    """Atomically rename a file or folder to a new path. Raise ``OSError`` on failure."""
    (filesystem, src), (_, dst) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    if filesystem.getUri().getScheme() == "file":
        # On a local or mounted filesystem, Hadoop would fall back to a non-atomic copy.
        os.rename(*(filesystem.pathToFile(path).getPath() for path in (src, dst)))
    elif not filesystem.rename(src, dst):
        raise OSError(f"{source} could not be renamed to {target}.")


def _materialize_to_parquet(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
