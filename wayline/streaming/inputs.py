"""Streaming sources: a Kafka topic, a directory of Parquet files, or a directory of incoming text files."""

from __future__ import annotations

import math
import time
import uuid
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, raise_error, when
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from wayline.functions.clock import timestamp_to_ntz
from wayline.operators.ranking import with_position
from wayline.sources import schemas
from wayline.sources.files import scan_text
from wayline.sources.messages import ARRIVAL_ORDER
from wayline.storage import ManagedFolders, join_path, list_names, publish_file

DEFAULT_BATCH_SIZE = 1000
# The file source tracks the name of every file within this age of the newest file and ignores older files.
MAX_FILE_AGE_SETTING = "spark.wayline.maxFileAge"
_NO_AGE_LIMIT = "36500d"
_MESSAGES_PER_TASK = 250_000


class StreamSource(Protocol):
    """Interface for streaming sources."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the source as a streaming DataFrame."""


@dataclass(frozen=True)
class KafkaSource:
    """Source that reads pickup messages from a Kafka topic, starting at the latest offsets.

    Requires Spark's Kafka connector. Offsets no longer available on the broker are skipped; use ``track_offsets``
    to detect them.
    """

    servers: str
    name: str
    batch_size: int = DEFAULT_BATCH_SIZE

    def options(self) -> dict[str, str]:
        """Return the Kafka source options. Large batches split a hot partition across multiple tasks."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "latest",
            "failOnDataLoss": "false",
            "maxOffsetsPerTrigger": str(self.batch_size),
            "minPartitions": str(math.ceil(self.batch_size / _MESSAGES_PER_TASK)),
        }

    def records(self, spark: SparkSession) -> DataFrame:
        """Stream raw records with the Kafka source schema."""
        return spark.readStream.format("kafka").options(**self.options()).load()

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream records in the message schema, at most ``batch_size`` per batch, with UTC arrival timestamps."""
        return self.records(spark).select(
            col("partition").cast("long").alias("shard"),
            col("offset").alias("msg_offset"),
            timestamp_to_ntz(col("timestamp")).alias("msg_ts"),
            col("value").alias("payload"),
        )


@dataclass(frozen=True)
class ParquetSource:
    """Parquet directory source. Each batch reads up to ``files_per_batch`` files, or all pending files if None."""

    folder: str
    schema: StructType
    files_per_batch: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all files in arrival order."""
        return (
            _file_reader(spark, self.files_per_batch)
            .schema(self.schema)
            .parquet(self.folder)
        )


@dataclass(frozen=True)
class BatchedParquetSource:
    """A ``ParquetSource`` with at most ``file_size`` rows per file. Defaults to the pickup message schema.

    Each batch reads as many whole files as fit in ``batch_size`` rows, or all pending files if it is None.
    """

    folder: str
    batch_size: int | None = DEFAULT_BATCH_SIZE
    file_size: int = DEFAULT_BATCH_SIZE
    schema: StructType = field(default_factory=lambda: schemas.MESSAGE)

    def __post_init__(self) -> None:
        if self.batch_size is not None and self.batch_size < self.file_size:
            raise ValueError(
                f"a file of {self.file_size} rows does not fit a batch of {self.batch_size}"
            )

    def deliver(self, df: DataFrame) -> None:
        """Append rows to the source directory with no ordering guarantee."""
        df.to(self.schema).write.mode("append").option(
            "maxRecordsPerFile", self.file_size
        ).parquet(self.folder)

    def deliver_in_order(self, messages: DataFrame) -> None:
        """Append messages so that the stream reads them in arrival order, regardless of input order.

        Every file except the last is full. Files are published one at a time with increasing modification times,
        which Spark uses to order them.
        """
        spark = messages.sparkSession
        write_id = uuid.uuid4().hex
        managed_folders = ManagedFolders()
        staging_dir = managed_folders.make(
            spark, join_path(self.folder, f"_staging-{write_id}")
        )
        numbered_df = with_position(messages.to(self.schema), ARRIVAL_ORDER)
        partitioned_df = numbered_df.withColumn(
            "file", expr(f"(pos - 1) DIV {self.file_size}")
        ).repartition("file")
        partitioned_df.sortWithinPartitions("file", "pos").drop("pos").write.mode(
            "append"
        ).partitionBy("file").parquet(staging_dir)
        num_files = sum(
            name.startswith("file=") for name in list_names(spark, staging_dir)
        )
        base_mtime_ms = int(1000 * time.time())
        for file_index in range(num_files):
            partition_dir = join_path(staging_dir, f"file={file_index}")
            for name in (
                name
                for name in list_names(spark, partition_dir)
                if name.endswith(".parquet")
            ):
                target_path = join_path(self.folder, f"{file_index:09}-{name}")
                publish_file(
                    spark,
                    join_path(partition_dir, name),
                    target_path,
                    base_mtime_ms + file_index,
                )
        managed_folders.release(spark, staging_dir)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all files in arrival order. If ``batch_size`` is set, an oversized file fails its batch."""
        if self.batch_size is None:
            return ParquetSource(self.folder, self.schema).stream(spark)
        stream_df = ParquetSource(
            self.folder, self.schema, self.batch_size // self.file_size
        ).stream(spark)
        error_suffix = f" has more than {self.file_size} rows; raise the file size, or split such files by delivering them"
        size_error = raise_error(concat("_metadata.file_path", lit(error_suffix)))
        validated_df = stream_df.filter(
            when(col("_metadata.row_index") < self.file_size, True).otherwise(
                size_error
            )
        )
        return validated_df.select(*self.schema.names)


def read_text_stream(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream lines from text files as they arrive in ``folder``."""
    return scan_text(_file_reader(spark, files_per_batch), folder)


def _file_reader(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    """Build a reader that includes files with old modification times, unless the session sets a maximum file age."""
    reader = spark.readStream.option(
        "maxFileAge", spark.conf.get(MAX_FILE_AGE_SETTING, _NO_AGE_LIMIT)
    )
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    )
