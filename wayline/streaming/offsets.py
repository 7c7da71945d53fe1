"""Track a topic's consumed offsets to detect data loss.

Offsets are stored as contiguous ranges, so the table grows with the number of gaps rather than messages. Ranges are
split at fixed-size block boundaries so that multiple tasks can process a hot shard in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    lit,
    shiftright,
)

from wayline.operators.ranking import with_position
from wayline.storage import join_path
from wayline.streaming.inputs import StreamSource
from wayline.streaming.runner import Batch, StopCondition, run_stream
from wayline.streaming.tables import KeyedTable

_BLOCK_BITS = 20


def track_offsets(
    spark: SparkSession,
    source: StreamSource,
    target: str,
    checkpoint: str,
    until: StopCondition = StopCondition.DRAINED,
) -> None:
    """Record the offset of every message, regardless of payload or arrival order."""

    def upsert_offsets(messages: DataFrame, batch: Batch) -> None:
        _offset_ranges_table(target).upsert(_bitmap_offset_ranges(messages), batch)

    run_stream(
        source.stream(spark).select("shard", "msg_offset"),
        upsert_offsets,
        checkpoint,
        until,
    )


def offset_gaps(spark: SparkSession, target: str) -> DataFrame:
    """Return the offset ranges still missing between consumed offsets in each shard."""
    ranges_df = with_position(
        _offset_ranges_table(target).read(spark), ["shard", "first_seen"]
    )
    previous_df = ranges_df.selectExpr("shard", "pos + 1 AS pos", "last_seen AS before")
    next_df = ranges_df.selectExpr("shard", "pos", "first_seen AS after")
    gap_exprs = [
        "before + 1 AS first_missing",
        "after - 1 AS last_missing",
        "after - before - 1 AS missing",
    ]
    return (
        previous_df.join(next_df, ["shard", "pos"])
        .selectExpr("shard", *gap_exprs)
        .filter("missing > 0")
    )


def _offset_ranges_table(target: str) -> KeyedTable:
    return KeyedTable(
        join_path(target, "seen_offsets"),
        "shard bigint, first_seen bigint, last_seen bigint",
        _merge_offset_ranges,
    )


def _bitmap_offset_ranges(messages: DataFrame) -> DataFrame:
    """Return the contiguous ranges in each group of 64 offsets, packing each group into a bitmap before the shuffle."""
    bitmaps_df = messages.groupBy("shard", expr("msg_offset & -64").alias("start")).agg(
        expr("bit_or(1L << int(msg_offset & 63))").alias("seen")
    )

    def find_boundary_offsets(neighbor_mask: str) -> Column:
        return expr(
            f"filter(sequence(start, start + 63), (_, bit) -> bit_get(seen & ~({neighbor_mask}), bit) = 1)"
        )

    boundary_cols = find_boundary_offsets("seen << 1").alias(
        "first_seen"
    ), find_boundary_offsets("seen >>> 1").alias("last_seen")
    return bitmaps_df.select("shard", inline(arrays_zip(*boundary_cols)))


def _merge_offset_ranges(runs: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping offset ranges within each shard and block."""
    block_window = Window.partitionBy("shard", "block").orderBy("first_seen")
    previous_max_offset = F.max("last_seen").over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_range_start = coalesce(col("first_seen") - previous_max_offset > 1, lit(True))
    return (
        runs.withColumn("block", shiftright("first_seen", _BLOCK_BITS))
        .withColumn("starts_run", is_range_start)
        .withColumn("run", count_if("starts_run").over(block_window))
        .groupBy("shard", "block", "run")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
