"""Running counts of pickups per cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from wayline.functions.clock import ntz_to_timestamp, timestamp_to_ntz
from wayline.operators.centers import Centers
from wayline.sources.messages import decode_messages, valid_messages
from wayline.storage import join_path
from wayline.streaming.inputs import StreamSource
from wayline.streaming.runner import (
    ROCKSDB_STATE_STORE_CONFIG,
    Batch,
    StopCondition,
    run_stream,
)
from wayline.streaming.tables import KeyedTable, aggregate_by_key

WINDOW_MINUTES = 30
SLIDE_MINUTES = 10
FRESH_MINUTES = 10
_NUM_SALT_BUCKETS = 1024


def hourly_counts(target: str) -> KeyedTable:
    """Return the table of total ``messages`` and distinct ``pickups`` per cluster and hour."""
    schema = "cid bigint, hour_start timestamp_ntz, messages bigint, pickups bigint"
    merge = aggregate_by_key(["cid", "hour_start"], messages=F.sum, pickups=F.sum)
    return KeyedTable(join_path(target, "hourly_counts"), schema, merge, exclusive=True)


def count_hourly(
    spark: SparkSession,
    source: StreamSource,
    model_folder: str,
    target: str,
    checkpoint: str,
    until: StopCondition = StopCondition.DRAINED,
) -> None:
    """Maintain pickup counts per cluster and hour, handling arbitrarily late messages and duplicates.

    Without a watermark, the state store must retain every pickup. Messages are deduplicated within salt buckets
    first, so a heavily duplicated payload does not skew the load onto a single task.
    """
    messages = _read_clustered_messages(spark, source, model_folder).selectExpr(
        "cid",
        "dt - make_dt_interval(0, 0, minute(dt), second(dt)) AS hour_start",
        # Adding zero normalizes -0.0 to 0.0, so both produce the same deduplication key.
        "struct(dt, lat + 0 AS lat, lon + 0 AS lon, base, rdt) AS pickup",
        f"pmod(msg_offset, {_NUM_SALT_BUCKETS}) AS lane",
    )
    deduplicated = messages.dropDuplicates(["cid", "pickup", "lane"]).dropDuplicates(
        ["cid", "pickup"]
    )
    message_increments = messages.selectExpr(
        "cid", "hour_start", "1 AS messages", "0 AS pickups"
    )
    increments = message_increments.union(
        deduplicated.selectExpr("cid", "hour_start", "0", "1")
    )
    run_stream(
        increments,
        hourly_counts(target).upsert,
        checkpoint,
        until,
        ROCKSDB_STATE_STORE_CONFIG,
    )


def count_live_demand(
    spark: SparkSession,
    source: StreamSource,
    model_folder: str,
    target: str,
    checkpoint: str,
    until: StopCondition = StopCondition.DRAINED,
) -> None:
    """Maintain counts of fresh pickups per cluster over 30-minute sliding windows.

    A message is fresh if its event time is within ten minutes of its arrival time. Other messages count only as
    stale and are windowed by arrival time. Each micro-batch adds its own counts to the table, so the stream needs
    no state or watermark and never drops out-of-order messages.
    """
    is_fresh = expr(f"abs(dt - msg_ts) <= INTERVAL {FRESH_MINUTES} MINUTES")
    table = _window_counts_table(target)
    event_time = ntz_to_timestamp(when(is_fresh, col("dt")).otherwise(col("msg_ts")))
    window = F.window(
        event_time, f"{WINDOW_MINUTES} minutes", f"{SLIDE_MINUTES} minutes"
    )

    def upsert_counts(clustered: DataFrame, batch: Batch) -> None:
        increments = clustered.select(
            "cid", window, is_fresh.cast("int").alias("pickups")
        ).selectExpr("*", "1 - pickups stale")
        table.upsert(
            increments.withColumn(
                "window_start", timestamp_to_ntz(col("window.start"))
            ),
            batch,
        )

    run_stream(
        _read_clustered_messages(spark, source, model_folder),
        upsert_counts,
        checkpoint,
        until,
    )


def live_demand(spark: SparkSession, target: str) -> DataFrame:
    """Return the nonzero counts of fresh ``pickups`` per cluster and window."""
    return (
        _window_counts_table(target)
        .read(spark)
        .filter(col("pickups") > 0)
        .drop("stale")
    )


def count_stale_messages(spark: SparkSession, target: str) -> int:
    """Count the valid messages excluded from live demand as stale."""
    total_across_windows = (
        _window_counts_table(target).read(spark).agg(F.sum("stale")).first()[0] or 0
    )
    return total_across_windows // (WINDOW_MINUTES // SLIDE_MINUTES)


def _window_counts_table(target: str) -> KeyedTable:
    schema = "cid bigint, window_start timestamp_ntz, pickups bigint, stale bigint"
    merge = aggregate_by_key(["cid", "window_start"], pickups=F.sum, stale=F.sum)
    return KeyedTable(join_path(target, "window_counts"), schema, merge, exclusive=True)


def _read_clustered_messages(
    spark: SparkSession, source: StreamSource, model_folder: str
) -> DataFrame:
    return Centers.load(spark, model_folder).assign(
        valid_messages(decode_messages(source.stream(spark)))
    )
