"""Replay archived tables as input to file-based and streaming jobs.

Archived rows are staged unchanged in a scratch directory on shared storage.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date, unix_date

from wayline.operators.centers import Centers
from wayline.sources.files import restore_files, scan_text
from wayline.sources.tables import read_table, table_path
from wayline.storage import join_path, list_names, create_scratch_folder
from wayline.streaming.inputs import BatchedParquetSource, ParquetSource, StreamSource
from wayline.streaming.runner import StopCondition

# Stop conditions that simulate a restart: stop after the first batch, then resume and drain the source.
STOP_AND_RESUME = (StopCondition.FIRST_BATCH, StopCondition.DRAINED)
_FEWEST_ROWS_PER_FILE = 10_000
_MOST_ROWS_PER_FILE = 2_000_000
_MAX_FILES_PER_CORE = 64
_ROWS_PER_ORDERED_FILE = 500_000
_MOST_ROWS_PER_ORDERED_BATCH = 1_000_000_000


class ReplayWorkspace:
    """Scratch directories for a single job run over the tables in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark, self._data_dir = spark, data_dir
        self._cores = spark.sparkContext.defaultParallelism
        self._root = create_scratch_folder(spark, "replay")
        self.model, self.output, self.checkpoint = map(
            self.folder, ["model", "output", "checkpoint"]
        )

    def folder(self, name: str) -> str:
        """Return the path of a subdirectory of the workspace."""
        return join_path(self._root, name)

    def table(self, name: str) -> DataFrame:
        """Read an archived table."""
        return read_table(self._spark, self._data_dir, name)

    def deploy(self, centers_table: str) -> str:
        """Save a table of cluster centers as the model and return the model directory."""
        Centers.from_table(self.table(centers_table)).save(self._spark, self.model)
        return self.model

    def files(self, lines_table: str) -> str:
        """Restore the raw input files from a table of their lines and return their directory."""
        restore_files(self.table(lines_table), self.folder(lines_table))
        return self.folder(lines_table)

    def files_per_batch(self, input_dir: str) -> int:
        """Return the number of files per micro-batch: half of those in ``input_dir``, capped by a per-core limit."""
        num_files = len(scan_text(self._spark.read, input_dir).inputFiles())
        return max(1, min(math.ceil(num_files / 2), _MAX_FILES_PER_CORE * self._cores))

    def source(self, name: str) -> StreamSource:
        """Return a streaming source that replays a whole table in at least two micro-batches.

        A multi-file table is read in place. A single-file table is first split into enough files to use every core.
        """
        df = self.table(name)
        source_path = table_path(self._data_dir, name)
        staging_dir = self.folder(name)
        if len(df.inputFiles()) > 1:
            return ParquetSource(
                source_path, df.schema, self.files_per_batch(source_path)
            )
        half_row_count = max(1, math.ceil(df.count() / 2))
        num_tasks = max(1, min(self._cores, half_row_count // _FEWEST_ROWS_PER_FILE))
        rows_per_file = min(math.ceil(half_row_count / num_tasks), _MOST_ROWS_PER_FILE)
        BatchedParquetSource(staging_dir, None, rows_per_file, df.schema).deliver(df)
        return BatchedParquetSource(
            staging_dir,
            self.files_per_batch(staging_dir) * rows_per_file,
            rows_per_file,
            df.schema,
        )

    def messages_in_order(self, batches: int) -> BatchedParquetSource:
        """Return a source that replays all messages in arrival order.

        Given enough messages, it produces at least ``batches`` micro-batches of equal size. Batch boundaries are
        independent of the archive's file layout and of the Spark cluster.
        """
        messages = self.table("pickup_messages")
        batch_size = min(
            max(messages.count() // batches, 1), _MOST_ROWS_PER_ORDERED_BATCH
        )
        rows_per_file = batch_size // math.ceil(batch_size / _ROWS_PER_ORDERED_FILE)
        source = BatchedParquetSource(self.folder("inbox"), batch_size, rows_per_file)
        source.deliver_in_order(messages)
        return source

    def messages_by_day(self) -> Iterator[DataFrame]:
        """Yield the messages for each arrival date in chronological order, scanning the archive only once."""
        messages = self.table("pickup_messages")
        staging_dir = self.folder("days")
        messages_with_day = messages.withColumn("day", unix_date(to_date("msg_ts")))
        messages_with_day.hint("rebalance", "day").write.partitionBy("day").parquet(
            staging_dir
        )
        days = [
            int(name.removeprefix("day="))
            for name in list_names(self._spark, staging_dir)
            if name.startswith("day=")
        ]
        for day in sorted(days):
            yield self._spark.read.schema(messages.schema).parquet(
                join_path(staging_dir, f"day={day}")
            )

    def empty_inbox(self, keep_deliveries_whole: bool = False) -> BatchedParquetSource:
        """Create an empty message source. Batch size is capped unless ``keep_deliveries_whole`` is set."""
        max_batch_size = _MAX_FILES_PER_CORE * self._cores * _MOST_ROWS_PER_FILE
        return BatchedParquetSource(
            self.folder("inbox"),
            None if keep_deliveries_whole else max_batch_size,
            _MOST_ROWS_PER_FILE,
        )
