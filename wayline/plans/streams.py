"""Streaming jobs replayed over archived data. Each plan returns its output table after the final micro-batch."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, length, lit

from wayline.jobs.clustering import train_pickup_model
from wayline.jobs.delay_model import train_delay_forest
from wayline.operators.centers import Centers
from wayline.operators.cluster_quality import cluster_statistics
from wayline.plans.replay import STOP_AND_RESUME, ReplayWorkspace
from wayline.sources.tables import table_path
from wayline.streaming import (
    console,
    deliveries,
    demand,
    offsets,
    online_centers,
    pickups,
)
from wayline.streaming.runner import StopCondition

logger = logging.getLogger(__name__)

# Cutoff between older and newer messages for the backfill and model swap plans.
_IS_NEWER = "msg_ts >= TIMESTAMP_NTZ '2025-08-08 00:00:00'"
_PLACED = ("_id", "dt", "lat", "lon", "base", "cid", "clat", "clon")


def pickup_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign messages to the deployed clusters, upsert them and return the latest pickup per key."""
    replay = ReplayWorkspace(spark, data_dir)
    source = replay.source("pickup_messages")
    model_dir = replay.deploy("pickup_centers")
    pickups.upsert_pickups(spark, source, model_dir, replay.output, replay.checkpoint)
    return pickups.pickup_table(replay.output).read(spark).select(*_PLACED)


def pickup_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the pickup stream partway through and return the latest message and message count per key."""
    replay = ReplayWorkspace(spark, data_dir)
    source = replay.source("pickup_messages")
    model_dir = replay.deploy("pickup_centers")
    for stop_condition in STOP_AND_RESUME:
        pickups.upsert_pickups(
            spark, source, model_dir, replay.output, replay.checkpoint, stop_condition
        )
    return (
        pickups.pickup_table(replay.output)
        .read(spark)
        .select("_id", "dt", "shard", "msg_offset", "messages")
    )


def pickup_table_compaction(
    spark: SparkSession, data_dir: str, batches: int = 200
) -> DataFrame:
    """Upsert many small batches and return the keyed table with the batch count and peak number of files per read."""
    replay = ReplayWorkspace(spark, data_dir)
    source = replay.messages_in_order(batches)
    model_dir = replay.deploy("pickup_centers")
    run_stats = pickups.upsert_pickups(
        spark, source, model_dir, replay.output, replay.checkpoint, retention_seconds=0
    )["run"]
    metric_columns = [
        lit(value).cast("long").alias(name)
        for name, value in run_stats.first().asDict().items()
    ]
    return (
        pickups.pickup_table(replay.output)
        .read(spark)
        .select(*_PLACED, *metric_columns)
    )


def stream_console_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print 20 enriched pickups per arrival date and return the rows parsed from the console output."""
    replay = ReplayWorkspace(spark, data_dir)
    previews = []
    source = replay.empty_inbox(keep_deliveries_whole=True)
    model_dir = replay.deploy("pickup_centers")

    def print_and_capture(preview: str) -> None:
        print(preview, flush=True)
        previews.append(preview)

    for messages in replay.messages_by_day():
        source.deliver(messages)
        console.preview_pickups(
            spark,
            source,
            model_dir,
            replay.checkpoint,
            StopCondition.DRAINED,
            print_and_capture,
        )
    return console.read_previews(spark, previews)


def pickup_train_then_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the model in one job, score the stream in another, and return the messages and centers."""
    replay = ReplayWorkspace(spark, data_dir)
    train_pickup_model(spark, table_path(data_dir, "pickups"), replay.model)
    pickups.append_pickups(
        spark,
        replay.source("pickup_messages"),
        replay.model,
        replay.output,
        replay.checkpoint,
    )
    pickup_log = pickups.pickup_log(replay.output).read(spark)
    messages = pickup_log.selectExpr(
        "'message' AS kind", "shard", "msg_offset", "lat", "lon", "cid", "clat", "clon"
    )
    centers = (
        Centers.load(spark, replay.model).table(spark).withColumn("kind", lit("center"))
    )
    return messages.unionByName(centers, allowMissingColumns=True)


def stream_model_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply one k-means update to the model between two stream runs and return each key with its model version."""
    replay = ReplayWorkspace(spark, data_dir)
    source = replay.empty_inbox()
    model_dir = replay.deploy("pickup_centers")
    messages = replay.table("pickup_messages")
    source.deliver(messages.filter(f"NOT {_IS_NEWER}"))
    pickups.upsert_pickups(spark, source, model_dir, replay.output, replay.checkpoint)

    cluster_stats = cluster_statistics(
        replay.table("pickups"), Centers.load(spark, model_dir)
    )
    Centers.from_table(
        cluster_stats.selectExpr("cid", "mean_lat AS clat", "mean_lon AS clon")
    ).save(spark, model_dir)

    source.deliver(messages.filter(_IS_NEWER))
    pickups.upsert_pickups(spark, source, model_dir, replay.output, replay.checkpoint)
    table = pickups.pickup_table(replay.output).read(spark)
    return table.select("_id", "dt", "cid", "clat", "clon", "model_version")


def pickup_store_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the keyed table from newer messages, then backfill older ones without overwriting existing rows."""
    replay = ReplayWorkspace(spark, data_dir)
    messages = replay.table("pickup_messages")
    centers = Centers.from_table(replay.table("pickup_centers"))
    newer_messages = messages.filter(_IS_NEWER)
    older_messages = messages.filter(f"NOT {_IS_NEWER}")
    pickups.upsert_messages(
        newer_messages,
        centers,
        replay.output,
        replay.folder("first_load"),
        is_archive=False,
    )
    pickups.upsert_messages(
        older_messages,
        centers,
        replay.output,
        replay.folder("backfill"),
        is_archive=True,
    )
    table = pickups.pickup_table(replay.output).read(spark)
    return table.select(
        "_id", "dt", "lat", "lon", "base", "cid", "msg_ts", "backfilled"
    )


def stream_enriched_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each streamed pickup with its cluster, center and key, and append it exactly once across a restart."""
    replay = ReplayWorkspace(spark, data_dir)
    source = replay.source("pickup_messages")
    model_dir = replay.deploy("pickup_centers")
    for stop_condition in STOP_AND_RESUME:
        pickups.append_pickups(
            spark, source, model_dir, replay.output, replay.checkpoint, stop_condition
        )
    return (
        pickups.pickup_log(replay.output)
        .read(spark)
        .select("shard", "msg_offset", *_PLACED)
    )


def stream_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed messages quarantined by the stream, with their rejection reasons."""
    replay = ReplayWorkspace(spark, data_dir)
    source = replay.source("pickup_messages")
    for stop_condition in STOP_AND_RESUME:
        pickups.sort_messages(
            spark, source, replay.output, replay.checkpoint, stop_condition
        )
    quarantine = pickups.quarantine(replay.output).read(spark)
    return quarantine.withColumn("payload_bytes", length("payload")).drop("payload")


def stream_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing offset ranges for each shard."""
    replay = ReplayWorkspace(spark, data_dir)
    source = replay.source("pickup_messages")
    for stop_condition in STOP_AND_RESUME:
        offsets.track_offsets(
            spark, source, replay.output, replay.checkpoint, stop_condition
        )
    return offsets.offset_gaps(spark, replay.output)


def stream_cluster_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and distinct pickups per cluster and hourly window, updating the counts as late data arrives."""
    replay = ReplayWorkspace(spark, data_dir)
    source = replay.source("pickup_messages")
    model_dir = replay.deploy("pickup_centers")
    for stop_condition in STOP_AND_RESUME:
        demand.count_hourly(
            spark, source, model_dir, replay.output, replay.checkpoint, stop_condition
        )
    return demand.hourly_counts(replay.output).read(spark)


def stream_live_cluster_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fresh pickups per cluster in 30-minute sliding windows, replaying messages in arrival order."""
    replay = ReplayWorkspace(spark, data_dir)
    source = replay.messages_in_order(batches=4)
    model_dir = replay.deploy("pickup_centers")
    demand.count_live_demand(spark, source, model_dir, replay.output, replay.checkpoint)
    logger.info(
        "%d messages were not fresh", demand.count_stale_messages(spark, replay.output)
    )
    return demand.live_demand(spark, replay.output)


def stream_online_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run online k-means in arrival order and return each center with its distance from the deployed position."""
    replay = ReplayWorkspace(spark, data_dir)
    source = replay.messages_in_order(batches=6)
    model_dir = replay.deploy("pickup_centers")
    online_centers.follow_demand(
        spark, source, model_dir, replay.output, replay.checkpoint
    )
    deployed_centers = replay.table("pickup_centers").selectExpr(
        "cid", "clat AS lat", "clon AS lon"
    )
    latest_centers = online_centers.latest_centers(spark, replay.output).join(
        deployed_centers, "cid"
    )
    return latest_centers.withColumn(
        "moved", expr("hypot(clat - lat, clon - lon)")
    ).drop("lat", "lon")


def stream_fire_file_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals per fire cluster from a watched directory, ingesting each file exactly once across a restart."""
    replay = ReplayWorkspace(spark, data_dir)
    input_dir = replay.files("fire_lines")
    model_dir = replay.deploy("fire_centers")
    max_files = replay.files_per_batch(input_dir)
    for stop_condition in STOP_AND_RESUME:
        deliveries.watch_fires(
            spark,
            input_dir,
            model_dir,
            replay.output,
            replay.checkpoint,
            stop_condition,
            max_files,
        )
    return deliveries.fire_totals(replay.output).read(spark)


def stream_delay_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the random forest, score incoming flight records and return the latest prediction per flight."""
    replay = ReplayWorkspace(spark, data_dir)
    input_dir = replay.files("flight_lines")
    model_dir = replay.model
    train_delay_forest(spark, table_path(data_dir, "flights"), model_dir)
    max_files = replay.files_per_batch(input_dir)
    deliveries.score_arriving_flights(
        spark,
        input_dir,
        model_dir,
        replay.output,
        replay.checkpoint,
        StopCondition.DRAINED,
        max_files,
    )
    return deliveries.forecasts(replay.output).read(spark).drop("file_name", "line_no")


def stream_route_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flight count, delays over 40 minutes, mean delay and maximum distance per route.

    Each flight is counted exactly once across a restart.
    """
    replay = ReplayWorkspace(spark, data_dir)
    source = replay.source("flights")
    for stop_condition in STOP_AND_RESUME:
        deliveries.track_route_delays(
            spark, source, replay.output, replay.checkpoint, stop_condition
        )
    return deliveries.route_delays(replay.output).read(spark)
