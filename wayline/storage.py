"""Storage helpers for writing job outputs to a caller-specified folder and scratch data to shared storage.

Intermediate results are written under ``spark.checkpoint.dir`` so that they survive executor loss.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wayline.execution import run_concurrently

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_COMPLETE = "_SUCCESS"


class ModelVersion(NamedTuple):
    """A saved model version. Version numbers start at 1."""

    number: int
    path: str


def join_path(folder: str, *parts: str) -> str:
    """Join ``parts`` onto ``folder``, which may be a URI for any Hadoop file system."""
    return "/".join([folder.rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without the URI scheme or host."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().getPath()


def is_complete_table(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, join_path(path, _COMPLETE))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def latest_version(spark: SparkSession, folder: str) -> ModelVersion | None:
    """Return the latest committed version in ``folder``, if any."""
    names = (name for name in reversed(list_names(spark, folder)) if name.isdigit())
    versions = (ModelVersion(int(name), join_path(folder, name)) for name in names)
    return next(
        (version for version in versions if is_complete_table(spark, version.path)),
        None,
    )


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a new version path in ``folder`` and commit it on success, so readers never see a partial write.

    Earlier versions are retained.
    """
    next_version = (
        max(map(int, filter(str.isdigit, list_names(spark, folder))), default=0) + 1
    )
    path = join_path(folder, f"{next_version:09}")
    yield path
    file_system, success_marker = _get_fs_and_path(spark, join_path(path, _COMPLETE))
    file_system.create(success_marker).close()


def publish_file(
    spark: SparkSession, staging_path: str, path: str, modified_millis: int
) -> None:
    """Atomically move a staged file to ``path`` with the given modification time."""
    (file_system, source), (_, target) = _get_fs_and_path(
        spark, staging_path
    ), _get_fs_and_path(spark, path)
    file_system.setTimes(source, modified_millis, -1)
    if not file_system.rename(source, target):
        raise OSError(f"{staging_path} could not be moved to {path}")


class ManagedFolders:
    """Track the folders created by this instance so that cleanup deletes only those."""

    def __init__(self) -> None:
        self._made: set[str] = set()

    def make(self, spark: SparkSession, folder: str) -> str:
        """Create and track ``folder``. Pre-existing folders are not tracked."""
        file_system, hadoop_path = _get_fs_and_path(spark, folder)
        if not file_system.exists(hadoop_path) and file_system.mkdirs(hadoop_path):
            self._made.add(folder)
        return folder

    def release(self, spark: SparkSession, folder: str) -> None:
        """Delete ``folder`` if this instance created it."""
        if folder in self._made:
            self._made.remove(folder)
            file_system, hadoop_path = _get_fs_and_path(spark, folder)
            file_system.delete(hadoop_path, True)


def shared_folder(spark: SparkSession) -> str:
    """Return the shared folder, which is accessible to all executors and survives executor loss.

    Falls back to the system temp folder only in local mode, where everything runs on one machine.
    """
    configured = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured:
        return configured
    if spark.sparkContext.master.partition("[")[0] == "local":
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
    )


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create ``folder`` if needed and return its fully qualified URI, which resolves identically on every node."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    return file_system.makeQualified(hadoop_path).toString()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty scratch folder under the shared folder. It is deleted when the application exits."""
    folder = join_path(shared_folder(spark), f"wayline-{label}-{uuid.uuid4().hex}")
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage. Intended for aggregates and iterative algorithm state."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(create_scratch_folder(spark, "checkpoints"))
    return rows.checkpoint()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Like ``checkpoint``, but for input-sized tables: uses Parquet for compression and column pruning."""
    return write_table(rows, create_scratch_folder(rows.sparkSession, label), "rows")


def replace_table(rows: DataFrame, path: str) -> None:
    """Overwrite a Parquet table, writing ``_SUCCESS`` for ``is_complete_table`` even if the cluster disables it."""
    rows.write.mode("overwrite").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    ).parquet(path)


def write_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``rows`` to the Parquet table ``folder/name`` and return a DataFrame that reads it back.

    Overwrites any existing table of that name and leaves the rest of ``folder`` unchanged.
    """
    path = join_path(folder, name)
    replace_table(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write independent tables concurrently, each to ``folder/<name>``."""
    spark = next(iter(tables.values())).sparkSession
    writes = [partial(write_table, rows, folder, name) for name, rows in tables.items()]
    return dict(zip(tables, run_concurrently(spark, writes)))


def _get_fs_and_path(spark: SparkSession, path: str):
    """Get the Hadoop ``FileSystem`` and ``Path`` through the JVM gateway, since PySpark has no API for them."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
