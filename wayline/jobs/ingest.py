"""Ingest raw files into typed tables and validate their records, without dropping any rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, when

from wayline.execution import session_defaults
from wayline.functions.numeric import finite
from wayline.sources import schemas
from wayline.sources.feeds import Feed, bad_lines, line_counts
from wayline.sources.files import EVEN_TEXT_TASKS, scan_text, materialize_lines
from wayline.storage import write_tables
from wayline.streaming.inputs import DEFAULT_BATCH_SIZE, BatchedParquetSource

REQUIRED_MEASURES = (
    "crsdeptime",
    "depdelay",
    "crsarrtime",
    "arrdelay",
    "crselapsedtime",
    "dist",
)


def ingest_files(
    spark: SparkSession, feed: Feed, input_folder: str, output_folder: str
) -> dict[str, DataFrame]:
    """Load a folder of one feed's files into a typed table, quarantining malformed lines.

    Writes and returns ``records``, ``quarantine`` and per-file ``line_counts``. A rerun overwrites them.
    """
    with session_defaults(spark, EVEN_TEXT_TASKS):
        lines = materialize_lines(
            scan_text(spark.read, input_folder), input_folder, feed
        )
    outputs = {
        "records": feed.records(lines, "file_name"),
        "quarantine": bad_lines(lines),
        "line_counts": line_counts(lines),
    }
    return write_tables(outputs, output_folder)


def check_flight_records(
    spark: SparkSession, flight_table: str, output_folder: str
) -> dict[str, DataFrame]:
    """Validate a Parquet table against the flight schema and check that the six required measures are finite.

    Raises ``SchemaMismatch`` if a column is missing or has the wrong type. Otherwise writes and returns ``passing``
    and ``failing``; the latter lists each row's ``failed_columns``.
    """
    flights = schemas.conform(
        spark.read.parquet(flight_table), schemas.FLIGHT, "flights"
    )
    failed_columns = concat_ws(
        ",", *[when(finite(name).isNull(), name) for name in REQUIRED_MEASURES]
    )
    outputs = {
        "passing": flights.filter(failed_columns == ""),
        "failing": flights.filter(failed_columns != "").withColumn(
            "failed_columns", failed_columns
        ),
    }
    return write_tables(outputs, output_folder)


def deliver_messages(
    spark: SparkSession,
    message_table: str,
    inbox_folder: str,
    file_size: int = DEFAULT_BATCH_SIZE,
) -> None:
    """Write a Parquet table of messages to a streaming job's input folder, in order and in size-limited files."""
    messages = schemas.conform(
        spark.read.parquet(message_table), schemas.MESSAGE, "messages"
    )
    BatchedParquetSource(
        inbox_folder, batch_size=None, file_size=file_size
    ).deliver_in_order(messages)
