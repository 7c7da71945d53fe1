"""Ingestion and data quality checks for the source feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wayline.domain import delays
from wayline.execution import repartition_if_needed
from wayline.jobs.ingest import check_flight_records, ingest_files
from wayline.operators.categories import unseen_categories
from wayline.plans.replay import ReplayWorkspace
from wayline.sources.feeds import (
    FEEDS,
    FIRE_FEED,
    FLIGHT_FEED,
    PICKUP_FEED,
    Feed,
    line_counts,
)
from wayline.sources.json_lines import discover_json_schema
from wayline.sources.messages import decode_messages, register_decoder
from wayline.sources.tables import read_table, table_path
from wayline.storage import create_scratch_folder


def flight_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw flight files into a typed table, quarantining invalid lines."""
    return _ingest_feed(spark, data_dir, FLIGHT_FEED)


def fire_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw fire files into a typed table, quarantining invalid lines."""
    return _ingest_feed(spark, data_dir, FIRE_FEED)


def pickup_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw pickup files into a typed table, quarantining invalid lines."""
    return _ingest_feed(spark, data_dir, PICKUP_FEED)


def flight_json_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of the raw flight files to reveal new, misspelled or incorrectly typed fields."""
    return discover_json_schema(_lines(spark, data_dir, FLIGHT_FEED))


def flight_unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find carriers, airports and routes in incoming flights that are absent from the delay model's training data."""
    incoming = delays.with_route(
        FLIGHT_FEED.records(_parse_feed_lines(spark, data_dir, FLIGHT_FEED))
    )
    training = delays.filter_usable_flights(read_table(spark, data_dir, "flights"))
    return unseen_categories(
        incoming, training, delays.SCHEDULE_FEATURES.categories
    ).withColumnRenamed("n", "flights")


def delivery_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count skipped, valid and bad lines per source file across the three feeds."""

    def build_report(feed: Feed) -> DataFrame:
        return line_counts(_parse_feed_lines(spark, data_dir, feed)).select(
            lit(feed.name).alias("feed"), "*"
        )

    return reduce(DataFrame.union, map(build_report, FEEDS.values()))


def pickup_message_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all archived pickup messages, flagging those that cannot be parsed.

    Also registers the decoder as the SQL function ``decode_pickup(payload)`` in the session.
    """
    register_decoder(spark)
    decoded = decode_messages(read_table(spark, data_dir, "pickup_messages"))
    return decoded.selectExpr(
        "shard",
        "msg_offset",
        "reason IS NULL AS is_valid",
        "dt",
        "lat",
        "lon",
        "base",
        "rdt",
    )


def flight_record_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flights missing any of the six required numeric values, with the names of the failing columns."""
    results = check_flight_records(
        spark, table_path(data_dir, "flights"), create_scratch_folder(spark, "records")
    )
    return results["failing"].select("_id", "failed_columns")


def _ingest_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    workspace = ReplayWorkspace(spark, data_dir)
    return ingest_files(
        spark, feed, workspace.files(f"{feed.name}_lines"), workspace.output
    )["records"]


def _lines(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return repartition_if_needed(
        read_table(spark, data_dir, f"{feed.name}_lines"), "file_name", "line_no"
    )


def _parse_feed_lines(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return feed.parse(_lines(spark, data_dir, feed)).withColumn("status", feed.status())
