"""Small helpers that control how and when Spark evaluates a DataFrame."""

from __future__ import annotations

import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import SparkFiles, StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

_ship_lock = threading.Lock()
_applications_with_library: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to executors, once per application, so tasks can import it without an installation."""
    sc = spark.sparkContext
    package = Path(__file__).parent
    with _ship_lock:
        # If the package is not a directory, it was imported from an archive that Spark already has.
        if sc.applicationId in _applications_with_library or not package.is_dir():
            return
        folder = Path(SparkFiles.getRootDirectory(), uuid.uuid4().hex)
        folder.mkdir()
        with zipfile.ZipFile(
            folder / f"{package.name}-{folder.name}.zip", "w", strict_timestamps=False
        ) as archive:
            for module in package.rglob("*.py"):
                archive.write(module, module.relative_to(package.parent))
        sc.addPyFile(archive.filename)
        _applications_with_library.add(sc.applicationId)


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the block and unpersist on exit. An already cached DataFrame is left as is."""
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    rows.persist(level)
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` for config keys that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def repartition_if_needed(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to the default parallelism. Inputs that already have more partitions are not shuffled.

    Pass high-cardinality columns as ``keys`` to avoid the sort that precedes round-robin partitioning.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *keys)
        if df.rdd.getNumPartitions() <= parallelism
        else df
    )


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]], max_workers: int = 12
) -> list[T]:
    """Run independent Spark actions concurrently in the caller's job group and return their results in order."""
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def with_struct_fields(rows: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of a struct as columns, evaluating the struct only once per row.

    Predicate pushdown inlines a column's expression into every downstream filter on it, repeating expensive work
    such as parsing or a distance search. Wrapping the struct in a single-row generator prevents this.
    """
    return rows.select("*", inline(array(struct_expr)))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as settings or model parameters, via Arrow so it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
