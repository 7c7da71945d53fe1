"""Streaming jobs for incoming flight records and fire detections."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from wayline.domain import delays, fires
from wayline.execution import run_concurrently
from wayline.functions.numeric import finite
from wayline.operators.centers import Centers
from wayline.operators.forest import Forest
from wayline.sources.feeds import FIRE_FEED, FLIGHT_FEED, Feed, bad_lines
from wayline.sources.files import EVEN_TEXT_TASKS, checked_lines
from wayline.storage import join_path
from wayline.streaming.inputs import StreamSource, read_text_stream
from wayline.streaming.runner import Batch, StopCondition, BatchWriter, run_stream
from wayline.streaming.tables import (
    AppendTable,
    KeyedTable,
    ResultTable,
    keep_latest_by_key,
    aggregate_by_key,
)

FILES_PER_BATCH = 1000
_LINE_KEY_SCHEMA = "file_name string, line_no bigint"


def line_quarantine(target: str) -> AppendTable:
    """Return the quarantine table for input lines that failed to parse."""
    return AppendTable(
        join_path(target, "quarantine"), f"{_LINE_KEY_SCHEMA}, line string"
    )


def fire_totals(target: str) -> KeyedTable:
    """Return the table of detection count, maximum fire radiative power and latest detection date per cluster."""
    schema = "cid bigint, detections bigint, max_frp double, last_seen timestamp_ntz"
    merge = aggregate_by_key(["cid"], detections=F.sum, max_frp=F.max, last_seen=F.max)
    return KeyedTable(join_path(target, "fire_totals"), schema, merge)


def forecasts(target: str) -> KeyedTable:
    """Return the table of each flight's latest forecast, as determined by file name and line number."""
    schema = f"_id string, crsdeptime double, depdelay double, score double, prediction int, {_LINE_KEY_SCHEMA}"
    return KeyedTable(
        join_path(target, "forecasts"),
        schema,
        keep_latest_by_key(["_id"], ["file_name", "line_no"]),
    )


def incomplete_flights(target: str) -> AppendTable:
    """Return the table of flights that cannot be scored because their ID or a feature is missing."""
    return AppendTable(
        join_path(target, "incomplete_flights"),
        f"{_LINE_KEY_SCHEMA}, {FLIGHT_FEED.schema.toDDL()}",
    )


def route_delays(target: str) -> ResultTable:
    """Return the per-route table of flight count, count of delays over 40 minutes, mean delay and maximum distance."""
    schema = "origin string, dest string, flights bigint, over_40 bigint, avg_delay double, max_dist double"
    return ResultTable(join_path(target, "route_delays"), schema, ("origin", "dest"))


def watch_fires(
    spark: SparkSession,
    input_folder: str,
    model_folder: str,
    target: str,
    checkpoint: str,
    until: StopCondition = StopCondition.DRAINED,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Ingest each new fire CSV file once and add its Pacific Northwest detections to the per-cluster totals."""
    centers = Centers.load(spark, model_folder)
    totals_table = fire_totals(target)

    def upsert_totals(detections: DataFrame, batch: Batch) -> None:
        clustered = centers.assign(
            detections.filter(fires.PACIFIC_NORTHWEST.contains())
        )
        increments = clustered.selectExpr(
            "cid", "1 AS detections", "frp AS max_frp", "fire_date AS last_seen"
        )
        totals_table.upsert(increments, batch)

    writer = _line_writer(FIRE_FEED, input_folder, target, upsert_totals)
    run_stream(
        read_text_stream(spark, input_folder, files_per_batch),
        writer,
        checkpoint,
        until,
        EVEN_TEXT_TASKS,
    )


def score_arriving_flights(
    spark: SparkSession,
    input_folder: str,
    model_folder: str,
    target: str,
    checkpoint: str,
    until: StopCondition = StopCondition.DRAINED,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Score each new JSON Lines file with the saved forest model and upsert the latest forecast per flight."""
    forest = Forest.load(spark, model_folder)
    is_complete = col("_id").isNotNull() & forest.features.are_filled()
    forecast_table = forecasts(target)
    incomplete_table = incomplete_flights(target)

    def upsert_forecasts(flights: DataFrame, batch: Batch) -> None:
        forecast_table.upsert(
            forest.score(delays.with_route(flights).filter(is_complete)), batch
        )

    def quarantine_incomplete(flights: DataFrame, batch: Batch) -> None:
        incomplete_table.append(delays.with_route(flights).filter(~is_complete), batch)

    writer = _line_writer(
        FLIGHT_FEED, input_folder, target, upsert_forecasts, quarantine_incomplete
    )
    run_stream(
        read_text_stream(spark, input_folder, files_per_batch),
        writer,
        checkpoint,
        until,
        EVEN_TEXT_TASKS,
    )


def track_route_delays(
    spark: SparkSession,
    source: StreamSource,
    target: str,
    checkpoint: str,
    until: StopCondition = StopCondition.DRAINED,
) -> None:
    """Maintain per-route aggregates from a stream of typed flight records. The state store has one row per route."""
    route_stats = (
        source.stream(spark)
        .filter(col("origin").isNotNull() & col("dest").isNotNull())
        .groupBy("origin", "dest")
        .agg(
            count("*").alias("flights"),
            count_if(delays.is_heavily_delayed()).alias("over_40"),
            avg(finite("depdelay")).alias("avg_delay"),
            F.max(finite("dist")).alias("max_dist"),
        )
    )
    run_stream(route_stats, route_delays(target).update, checkpoint, until)


def _line_writer(
    feed: Feed, input_folder: str, target: str, *writers: BatchWriter
) -> BatchWriter:
    """Build a writer that parses each batch once, passes its records to all ``writers`` and quarantines bad lines."""
    quarantine_table = line_quarantine(target)

    def write_batch(text: DataFrame, batch: Batch) -> None:
        with checked_lines(text, input_folder, feed) as lines:
            records = feed.records(lines, "file_name", "line_no")
            quarantine_bad_lines = partial(
                quarantine_table.append, bad_lines(lines), batch
            )
            run_concurrently(
                text.sparkSession,
                [
                    quarantine_bad_lines,
                    *[partial(writer, records, batch) for writer in writers],
                ],
            )

    return write_batch
