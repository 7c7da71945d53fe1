"""Write the pickup stream to an external key-value store such as HBase."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import closing
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_micros

from wayline.execution import ship_library
from wayline.functions.clock import ntz_to_timestamp
from wayline.sources.messages import ARRIVAL_ORDER
from wayline.streaming.inputs import StreamSource
from wayline.streaming.pickups import read_enriched_stream, process_messages
from wayline.streaming.runner import Batch, StopCondition
from wayline.streaming.tables import keep_latest_by_key

# Column family and qualifier of the cell that stores the pickup timestamp.
TIME_CELL = "cf:dt"
_ARRIVAL_CELL = b"cf:arrival"
_CELLS_PER_CALL = 1000


class CellStore(Protocol):
    """A connection to a store that retains the latest value per key and cell, by broker arrival order."""

    def put(self, cells: list[dict]) -> None:
        """Write cells, each with a ``key``, ``cell`` and ``value``.

        Values are ordered by ``arrival_micros``, with ``shard`` and ``msg_offset`` as tiebreakers.
        """

    def close(self) -> None:
        """Flush pending writes and close the connection."""


class HBaseStore:
    """An HBase table accessed through the Thrift gateway. Requires ``happybase`` on the executors.

    HBase orders cell versions only by millisecond timestamp, which can produce ties. Each row therefore also
    stores its message's arrival sort key and is overwritten only by a later message.
    """

    def __init__(self, host: str, table: str) -> None:
        try:
            import happybase
        except ImportError as error:
            raise ImportError(
                "writing to HBase needs happybase: install wayline[hbase]"
            ) from error
        self._connection = happybase.Connection(host)
        self._table = self._connection.table(table)

    def put(self, cells: list[dict]) -> None:
        """Upsert cells that are newer than the stored values, using two RPCs per 1,000 cells."""
        for start in range(0, len(cells), _CELLS_PER_CALL):
            sorted_cells = sorted(
                cells[start : start + _CELLS_PER_CALL], key=_arrival_sort_key
            )
            latest_by_key = {cell["key"].encode(): cell for cell in sorted_cells}
            existing_rows = dict(
                self._table.rows(list(latest_by_key), columns=[_ARRIVAL_CELL])
            )
            with self._table.batch() as batch:
                for key, cell in latest_by_key.items():
                    if _arrival_sort_key(cell) > existing_rows.get(key, {}).get(
                        _ARRIVAL_CELL, b""
                    ):
                        batch.put(
                            key,
                            {
                                cell["cell"].encode(): cell["value"].encode(),
                                _ARRIVAL_CELL: _arrival_sort_key(cell),
                            },
                        )

    def close(self) -> None:
        """Close the connection."""
        self._connection.close()


def put_pickups(
    spark: SparkSession,
    source: StreamSource,
    model_folder: str,
    connect: Callable[[], CellStore],
    target: str,
    checkpoint: str,
    until: StopCondition = StopCondition.STOPPED,
) -> None:
    """Stream pickup timestamps to the store, keyed by ``_id``, and quarantine bad messages in ``target``.

    Cells are versioned by message arrival, so a retried task or replayed batch cannot overwrite a newer value.
    """

    def write_batch(messages: DataFrame, _batch: Batch) -> None:
        put_cells(time_cells(messages), connect)

    process_messages(
        read_enriched_stream(spark, source, model_folder),
        write_batch,
        target,
        checkpoint,
        until,
    )


def time_cells(messages: DataFrame) -> DataFrame:
    """Build a timestamp cell from each key's latest message, in the format ``CellStore`` expects."""
    pickup_times = messages.select("_id", "dt", *ARRIVAL_ORDER)
    return keep_latest_by_key(["_id"], ARRIVAL_ORDER)(pickup_times).select(
        col("_id").alias("key"),
        lit(TIME_CELL).alias("cell"),
        col("dt").cast("string").alias("value"),
        unix_micros(ntz_to_timestamp(col("msg_ts"))).alias("arrival_micros"),
        "shard",
        "msg_offset",
    )


def put_cells(cells: DataFrame, connect: Callable[[], CellStore]) -> None:
    """Bulk-write cells from the executors. Each task opens one connection and closes it even on failure."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(connect()) as store:
            for batch in batches:
                store.put(batch.to_pylist())
        yield from ()

    ship_library(cells.sparkSession)
    cells.mapInArrow(write_partition, cells.schema).write.format("noop").mode(
        "append"
    ).save()


def _arrival_sort_key(cell: dict) -> bytes:
    """Return a binary key that sorts cells in message arrival order."""
    return b"".join(
        (cell[name] + 2**63).to_bytes(8)
        for name in ("arrival_micros", "shard", "msg_offset")
    )
