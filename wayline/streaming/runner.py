"""Run streaming queries with configurable stop conditions."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import Future
from enum import Enum
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wayline.execution import session_defaults

# For queries whose state grows with the data: store state off-heap and use changelog checkpointing.
ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_POLL_INTERVAL_SECONDS = 0.02


class StopCondition(Enum):
    """Condition that ends a streaming job. The next run with the same checkpoint resumes where it stopped."""

    DRAINED = "drained"
    FIRST_BATCH = "first-batch"
    STOPPED = "stopped"


class Batch(NamedTuple):
    """Idempotency key for a batch: the writer ID and that writer's zero-based batch number.

    A stream uses the query ID in its checkpoint as the writer ID, so a new checkpoint means a new writer.
    """

    writer: str
    number: int


BatchWriter = Callable[[DataFrame, Batch], None]

_TRIGGERS = {
    StopCondition.DRAINED: {"availableNow": True},
    # The first batch starts immediately, and the query is stopped while waiting for the second trigger.
    StopCondition.FIRST_BATCH: {"processingTime": "100000 days"},
    StopCondition.STOPPED: {"processingTime": "1 second"},
}


def run_stream(
    stream_df: DataFrame,
    write_batch: BatchWriter,
    checkpoint: str,
    until: StopCondition,
    spark_conf: Mapping[str, str] | None = None,
) -> None:
    """Run a query in update mode until it stops, passing each batch to ``write_batch``, which must be idempotent.

    If a batch fails, the error propagates and the next run retries that batch.
    ``spark_conf`` applies for the duration of the query and does not override values set on the session.
    """
    query_id_future = Future()
    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: write_batch(
            batch_df, Batch(query_id_future.result(), batch_id)
        )
    )
    default_conf = {
        # Update mode emits changed rows immediately, so no-data batches would have nothing to write.
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
        # Spark cannot adapt the number of state store partitions to the data, and each adds a commit per batch.
        "spark.sql.shuffle.partitions": str(
            max(8, stream_df.sparkSession.sparkContext.defaultParallelism)
        ),
    }
    with session_defaults(
        stream_df.sparkSession, {**default_conf, **(spark_conf or {})}
    ):
        query = (
            writer.option("checkpointLocation", checkpoint)
            .trigger(**_TRIGGERS[until])
            .start()
        )
        query_id_future.set_result(query.id)
        _await_query(query, until)


def _await_query(query: StreamingQuery, until: StopCondition) -> None:
    try:
        if until is StopCondition.FIRST_BATCH:
            while (
                not query.awaitTermination(_POLL_INTERVAL_SECONDS)
                and query.lastProgress is None
            ):
                continue
        else:
            query.awaitTermination()
    finally:
        query.stop()
