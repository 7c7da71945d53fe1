"""Assign pickup messages to clusters using the saved model and persist the results.

Each job loads the model at startup, so a model saved between runs applies from the next message onward.
Invalid messages never fail the stream: they are written to a quarantine table in the same target directory.
"""

from __future__ import annotations

import logging
from collections import Counter
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, concat, expr, lit

from wayline.execution import (
    cached,
    create_local_df,
    run_concurrently,
    repartition_if_needed,
)
from wayline.operators.centers import Centers
from wayline.sources import schemas
from wayline.sources.messages import (
    ARRIVAL_ORDER,
    bad_messages,
    decode_messages,
    valid_messages,
)
from wayline.storage import join_path, write_tables
from wayline.streaming.inputs import StreamSource
from wayline.streaming.runner import Batch, StopCondition, BatchWriter, run_stream
from wayline.streaming.tables import (
    RETENTION_SECONDS,
    AppendTable,
    KeyedTable,
    keep_latest_by_key,
)

logger = logging.getLogger(__name__)

_ARRIVAL_SCHEMA = "shard bigint, msg_offset bigint, msg_ts timestamp_ntz"
_PICKUP_SCHEMA = "dt timestamp_ntz, lat double, lon double, base string"
_ENRICHED_SCHEMA = f"_id string, {_PICKUP_SCHEMA}, cid bigint, clat double, clon double, model_version int, {_ARRIVAL_SCHEMA}"


def quarantine(target: str) -> AppendTable:
    """Return the table of invalid messages, with their rejection reasons and raw payloads."""
    return AppendTable(
        join_path(target, "quarantine"),
        f"{_ARRIVAL_SCHEMA}, reason string, payload binary",
    )


def decoded_messages(target: str) -> AppendTable:
    """Return the table of valid decoded messages written by ``sort_messages``."""
    return AppendTable(
        join_path(target, "messages"),
        f"{_ARRIVAL_SCHEMA}, {_PICKUP_SCHEMA}, rdt string",
    )


def pickup_log(target: str) -> AppendTable:
    """Return the append-only table of enriched pickups written by ``append_pickups``."""
    return AppendTable(join_path(target, "pickup_log"), _ENRICHED_SCHEMA)


def pickup_table(target: str) -> KeyedTable:
    """Return the keyed table holding the latest message for each ``_id``, by arrival order.

    ``messages`` counts the streamed messages per key. ``backfilled`` is true if the key appeared only in archives.
    """
    merge = keep_latest_by_key(
        ["_id"], ARRIVAL_ORDER, messages=F.sum, backfilled=bool_and
    )
    return KeyedTable(
        join_path(target, "pickups"),
        f"{_ENRICHED_SCHEMA}, messages bigint, backfilled boolean",
        merge,
    )


def enrich_pickups(messages: DataFrame, centers: Centers) -> DataFrame:
    """Add the nearest center, the model version, and the ``_id`` key (``<cid>_<rdt>``) to valid messages."""
    key = concat(col("cid").cast("string"), lit("_"), "rdt")
    return centers.assign(messages).withColumns(
        {"_id": key, "model_version": lit(centers.version)}
    )


def read_enriched_stream(
    spark: SparkSession, source: StreamSource, model_folder: str
) -> DataFrame:
    """Decode all messages and assign clusters using the saved model. Assignments for invalid messages are meaningless.

    The nearest-center lookup is part of the streaming query plan, so it is not rebuilt for every batch.
    """
    centers = Centers.load(spark, model_folder)
    return enrich_pickups(
        decode_messages(source.stream(spark)).fillna(0.0, ["lat", "lon"]), centers
    )


def process_messages(
    decoded_df: DataFrame,
    write_batch: BatchWriter,
    target: str,
    checkpoint: str,
    until: StopCondition,
    retention_seconds: float = RETENTION_SECONDS,
) -> None:
    """Cache each batch, pass its valid messages to ``write_batch``, and quarantine the rest in ``target``."""
    quarantine_table = replace(quarantine(target), retention_seconds=retention_seconds)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(
            batch_df.withColumn("payload", expr("nvl2(reason, payload, NULL)"))
        ) as messages:
            write_quarantine = partial(
                quarantine_table.append, bad_messages(messages).hint("rebalance"), batch
            )
            run_concurrently(
                decoded_df.sparkSession,
                [
                    partial(write_batch, valid_messages(messages), batch),
                    write_quarantine,
                ],
            )

    run_stream(decoded_df, process_batch, checkpoint, until)


def sort_messages(
    spark: SparkSession,
    source: StreamSource,
    target: str,
    checkpoint: str,
    until: StopCondition = StopCondition.DRAINED,
) -> None:
    """Write each message exactly once to either the decoded messages table or the quarantine table."""
    process_messages(
        decode_messages(source.stream(spark)),
        decoded_messages(target).append,
        target,
        checkpoint,
        until,
    )


def append_pickups(
    spark: SparkSession,
    source: StreamSource,
    model_folder: str,
    target: str,
    checkpoint: str,
    until: StopCondition = StopCondition.DRAINED,
) -> None:
    """Append every streamed pickup, with its cluster and key, to the pickup log."""
    process_messages(
        read_enriched_stream(spark, source, model_folder),
        pickup_log(target).append,
        target,
        checkpoint,
        until,
    )


def upsert_pickups(
    spark: SparkSession,
    source: StreamSource,
    model_folder: str,
    target: str,
    checkpoint: str,
    until: StopCondition = StopCondition.DRAINED,
    retention_seconds: float = RETENTION_SECONDS,
) -> dict[str, DataFrame]:
    """Upsert every streamed pickup into the keyed pickup table, which is compacted as the stream runs.

    Logs the table's data file count after each batch. Returns a ``run`` report with the number of batches and
    the peak data file count.
    """
    enriched_df = read_enriched_stream(spark, source, model_folder).selectExpr(
        "*", "1 AS messages", "false AS backfilled"
    )
    table = replace(pickup_table(target), retention_seconds=retention_seconds)
    file_count_histogram = Counter()

    def upsert_batch(messages: DataFrame, batch: Batch) -> None:
        table.upsert(messages, batch)
        num_files = table.data_files(spark)
        file_count_histogram[num_files] += 1
        logger.info(
            "after batch %d the pickup table has %d data files", batch.number, num_files
        )

    process_messages(
        enriched_df, upsert_batch, target, checkpoint, until, retention_seconds
    )
    metrics = file_count_histogram.total(), max(file_count_histogram, default=0)
    return {
        "run": create_local_df(spark, [metrics], "batches bigint, peak_files bigint")
    }


def upsert_messages(
    messages: DataFrame,
    centers: Centers,
    target: str,
    report_folder: str,
    is_archive: bool,
) -> dict[str, DataFrame]:
    """Upsert a static DataFrame of messages into the keyed pickup table, keeping the latest arrival per key.

    Loading an archive of older messages therefore only inserts missing keys and is idempotent. The ``bad_messages``
    and ``message_counts`` (by reason) reports are written to ``report_folder`` and returned. A load can run
    concurrently with the stream, but not with another load.
    """
    spark = messages.sparkSession
    table = pickup_table(target)
    with cached(
        decode_messages(repartition_if_needed(messages, "msg_offset"))
    ) as decoded_df:
        enriched_df = enrich_pickups(valid_messages(decoded_df), centers)
        updates_df = enriched_df.withColumns(
            {"messages": lit(0), "backfilled": lit(is_archive)}
        )
        table.upsert(updates_df, table.next_batch(spark, "load"))
        reports = {
            "bad_messages": bad_messages(decoded_df),
            "message_counts": decoded_df.groupBy("reason").count(),
        }
        return write_tables(reports, report_folder)


def backfill_pickups(
    spark: SparkSession,
    message_table: str,
    model_folder: str,
    target: str,
    report_folder: str,
) -> dict[str, DataFrame]:
    """Merge a Parquet archive of messages into the keyed pickup table without overwriting newer rows."""
    messages = schemas.conform(
        spark.read.parquet(message_table), schemas.MESSAGE, "messages"
    )
    return upsert_messages(
        messages,
        Centers.load(spark, model_folder),
        target,
        report_folder,
        is_archive=True,
    )
