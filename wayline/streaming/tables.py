"""Parquet sink tables with exactly-once semantics across micro-batch retries."""

from __future__ import annotations

import time
from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import KW_ONLY, dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import StructType

from wayline.execution import create_local_df
from wayline.storage import (
    ManagedFolders,
    join_path,
    is_complete_table,
    list_names,
    replace_table,
)
from wayline.streaming.runner import Batch

# Grace period for in-flight readers before superseded parts can be deleted.
RETENTION_SECONDS = 600.0

# Reduces rows to one per key. Must be associative: merging partial results must equal merging all rows at once.
MergeFunction = Callable[[DataFrame], DataFrame]
AggregateFunction = Callable[[str], Column]


def aggregate_by_key(
    key: Sequence[str], **aggregations: AggregateFunction
) -> MergeFunction:
    """Return a merge function that groups by ``key`` and aggregates each named column."""
    return lambda df: df.groupBy(*key).agg(
        *[agg_func(name).alias(name) for name, agg_func in aggregations.items()]
    )


def keep_latest_by_key(
    key: Sequence[str], version_cols: Sequence[str], **aggregations: AggregateFunction
) -> MergeFunction:
    """Return a merge function that keeps the latest row per key, ordered by ``version_cols``.

    Columns named in ``aggregations`` are instead aggregated over all rows for the key. Unlike a window function,
    this uses partial aggregation, which reduces a hot key to one row per task before the shuffle.
    """

    def merge(df: DataFrame) -> DataFrame:
        value_cols = [
            name
            for name in df.columns
            if name not in (*key, *version_cols, *aggregations)
        ]
        merged_df = aggregate_by_key(key, latest=F.max, **aggregations)(
            df.withColumn("latest", struct(*version_cols, *value_cols))
        )
        return merged_df.select(*key, "latest.*", *aggregations)

    return merge


@dataclass(frozen=True)
class _BatchPartitionedTable:
    """A table that writes each batch to its own directory (a part) to avoid a full rewrite per batch.

    To limit read amplification, each full range of batches whose length is in ``part_sizes`` is compacted into
    a single part. Parts are visible only once committed, so readers never see a partial batch or compaction.
    Superseded parts written by this instance are deleted on its first write after ``retention_seconds`` has elapsed.

    Set ``exclusive`` on tables that mirror streaming state to reject writes from streams with a different checkpoint.
    """

    folder: str
    schema: str
    _: KW_ONLY
    exclusive: bool = False
    part_sizes: tuple[int, ...] = tuple(8**power for power in range(8))
    retention_seconds: float = RETENTION_SECONDS
    _own_parts: ManagedFolders = field(
        default_factory=ManagedFolders, init=False, repr=False
    )
    _replaced: deque[tuple[float, str]] = field(
        default_factory=deque, init=False, repr=False
    )

    def next_batch(self, spark: SparkSession, writer: str) -> Batch:
        """Return the next batch identifier for a writer that has no checkpoint."""
        return Batch(writer, sum(map(len, self._parts(spark, writer))))

    def data_files(self, spark: SparkSession) -> int:
        """Return the number of data files read by a full table scan."""
        return len(self._scan(spark, self._paths(spark)).inputFiles())

    def superseded(self, spark: SparkSession) -> list[str]:
        """Return the paths of remaining superseded parts, such as those from earlier runs. They can be deleted."""
        paths = []
        for writer in _list_writers(spark, self.folder):
            active_parts = self._parts(spark, writer)
            for part in map(
                _parse_batch_range, list_names(spark, self._writer_folder(writer))
            ):
                if any(
                    part.start in active_part and len(part) < len(active_part)
                    for active_part in active_parts
                ):
                    paths.append(self._path(writer, part))
        return paths

    def _add(self, df: DataFrame, batch: Batch, compact: MergeFunction) -> None:
        spark, end = df.sparkSession, batch.number + 1
        if self.exclusive and set(_list_writers(spark, self.folder)) - {batch.writer}:
            raise ValueError(
                f"{self.folder} belongs to a stream with another checkpoint"
            )
        parts = self._parts(spark, batch.writer)
        num_committed = sum(map(len, parts))
        if num_committed < batch.number:
            raise ValueError(
                f"{self.folder} lacks batches that the stream's checkpoint has already handed over"
            )
        if num_committed == batch.number:
            parts.append(range(batch.number, end))
            replace_table(
                df, self._own_parts.make(spark, self._path(batch.writer, parts[-1]))
            )
        else:
            # A stateful query commits its state only when the batch is evaluated, so force a no-op write.
            df.write.format("noop").mode("append").save()

        compaction_range = range(
            end - max(size for size in self.part_sizes if end % size == 0), end
        )
        paths = [
            self._path(batch.writer, part)
            for part in parts
            if part.start in compaction_range
        ]
        if len(paths) > 1:
            replace_table(
                compact(self._scan(spark, paths)),
                self._own_parts.make(spark, self._path(batch.writer, compaction_range)),
            )
            self._replaced.extend((time.monotonic(), path) for path in paths)
        while (
            self._replaced
            and self._replaced[0][0] + self.retention_seconds <= time.monotonic()
        ):
            self._own_parts.release(spark, self._replaced.popleft()[1])

    def _parts(self, spark: SparkSession, writer: str) -> list[range]:
        """Return the minimal set of committed parts covering the writer's batches."""
        candidate_parts = map(
            _parse_batch_range, list_names(spark, self._writer_folder(writer))
        )
        parts, next_start = [], 0
        for part in sorted(candidate_parts, key=lambda part: (part.start, -len(part))):
            if part.start == next_start and is_complete_table(
                spark, self._path(writer, part)
            ):
                parts.append(part)
                next_start = part.stop
        return parts

    def _paths(self, spark: SparkSession) -> list[str]:
        writers = _list_writers(spark, self.folder)
        return [
            self._path(writer, part)
            for writer in writers
            for part in self._parts(spark, writer)
        ]

    def _writer_folder(self, writer: str) -> str:
        return join_path(self.folder, f"writer={writer}")

    def _path(self, writer: str, batch_range: range) -> str:
        return join_path(
            self._writer_folder(writer), f"{batch_range.start:09}-{batch_range.stop:09}"
        )

    def _scan(self, spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        return (
            spark.read.schema(self.schema).parquet(*paths)
            if paths
            else create_local_df(spark, [], self.schema)
        )

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.to(StructType.fromDDL(self.schema))


@dataclass(frozen=True)
class AppendTable(_BatchPartitionedTable):
    """An append-only table that retains every row of every batch."""

    def append(self, df: DataFrame, batch: Batch) -> None:
        """Append a batch unless it has already been committed."""
        self._add(
            self._typed(df), batch, compact=lambda parts_df: parts_df.hint("rebalance")
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all committed rows."""
        return self._scan(spark, self._paths(spark))


@dataclass(frozen=True)
class KeyedTable(_BatchPartitionedTable):
    """A merge-on-read table with one row per key. ``merge`` is applied to each batch, on compaction, and on read."""

    merge: MergeFunction

    def upsert(self, df: DataFrame, batch: Batch) -> None:
        """Upsert a batch unless it has already been committed."""
        self._add(self._merged(df), batch, compact=self._merged)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current snapshot of the table."""
        paths = self._paths(spark)
        return (
            self._merged(self._scan(spark, paths))
            if len(paths) > 1
            else self._scan(spark, paths)
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        return self._typed(self.merge(self._typed(df)))


@dataclass(frozen=True)
class ResultTable:
    """The materialized result of a streaming aggregation that emits a full row for each updated group."""

    folder: str
    schema: str
    key: tuple[str, ...]

    def update(self, updates_df: DataFrame, batch: Batch) -> None:
        """Upsert the groups updated in a batch."""
        self.versions.upsert(updates_df.withColumn("batch", lit(batch.number)), batch)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the latest result for each group."""
        return self.versions.read(spark).drop("batch")

    @cached_property
    def versions(self) -> KeyedTable:
        """The underlying keyed table, with each group versioned by the batch number that emitted it."""
        return KeyedTable(
            self.folder,
            f"{self.schema}, batch bigint",
            keep_latest_by_key(self.key, ["batch"]),
            exclusive=True,
        )


def _list_writers(spark: SparkSession, folder: str) -> list[str]:
    return [
        name.removeprefix("writer=")
        for name in list_names(spark, folder)
        if name.startswith("writer=")
    ]


def _parse_batch_range(part_name: str) -> range:
    return range(*map(int, part_name.split("-")))
