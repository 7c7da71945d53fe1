"""Route the columns of integer arrays to any number of addresses, in payloads large enough to compress well.

Partitioning a block directly across millions of addresses would need nearly one payload per entry, so each task
writes to at most ``fan_out`` addresses. Beyond that, relay stages merge payloads from many blocks and repartition them.
An entry's destination depends only on its values, so routing is deterministic across task retries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from wayline.llm import parcels

# A message with a ``note`` already has its final address and is passed through without being unpacked.
MESSAGE_SCHEMA = "address long, parcel binary, note binary"
# Splitting a block into this many payloads adds about 50% to the shuffled bytes, whereas a relay would double them.
FAN_OUT = 16_000
_MAX_BATCH_ENTRIES = 500_000
_ARROW_MESSAGE_SCHEMA = pa.schema(
    {"address": pa.int64(), "parcel": pa.binary(), "note": pa.binary()}
)

ReplyHandler = Callable[[int, Iterator[np.ndarray]], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class Router:
    """Multi-hop router for about ``size`` addresses. ``address_of`` maps each column of a table to its address."""

    address_of: Callable[[np.ndarray], np.ndarray]
    size: int
    fan_out: int = FAN_OUT

    def __post_init__(self) -> None:
        if self.fan_out < 2:
            raise ValueError(f"the fan-out must be at least 2, not {self.fan_out}")

    def dispatch(self, table: np.ndarray, hop: int = 1) -> pa.RecordBatch:
        """Partition the table's columns into messages for one hop. Runs inside a task."""
        addresses = self.address_of(table)
        n_buckets = self.fan_out**hop
        return messages(
            *parcels.partition_by_address(
                table, addresses % n_buckets if n_buckets < self.size else addresses
            )
        )

    def relay(self, dispatched: DataFrame) -> DataFrame:
        """Route entries to their final addresses. No shuffle is needed if the first hop covers every address."""

        def forward(
            address: int, tables: Iterator[np.ndarray], hop: int
        ) -> Iterator[pa.RecordBatch]:
            return (self.dispatch(table, hop) for table in tables)

        hop = 1
        while self.fan_out**hop < self.size:
            hop += 1
            dispatched = exchange(dispatched, partial(forward, hop=hop))
        return dispatched


def messages(
    addresses: Sequence[int], payloads: Sequence[bytes], note: bytes | None = None
) -> pa.RecordBatch:
    """Build a record batch with one message per payload."""
    return pa.record_batch(
        [np.asarray(addresses, np.int64), payloads, [note] * len(payloads)],
        _ARROW_MESSAGE_SCHEMA,
    )


def exchange(messages_df: DataFrame, handler: ReplyHandler) -> DataFrame:
    """Shuffle by address, merge the payloads into tables of bounded size, and return the messages ``handler`` emits.

    A skewed address is split across several tasks, each of which calls the handler on its own part.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        incoming = (message for batch in batches for message in batch.to_pylist())
        for (address, note), group in groupby(incoming, itemgetter("address", "note")):
            payloads = map(itemgetter("parcel"), group)
            if note is None:
                yield from handler(address, _merged(payloads))
            else:
                yield from (
                    messages([address], [payload], note) for payload in payloads
                )

    sorted_df = messages_df.hint("rebalance", "address").sortWithinPartitions(
        "address", isnull("note")
    )
    return sorted_df.mapInArrow(process_partition, MESSAGE_SCHEMA)


def _merged(payloads: Iterable[bytes]) -> Iterator[np.ndarray]:
    """Unpack payloads in batches limited by entry count, not bytes, since duplicates compress to almost nothing."""
    buffer, n_entries = [], 0
    for payload in payloads:
        if buffer and n_entries + parcels.count_entries(payload) > _MAX_BATCH_ENTRIES:
            yield parcels.unpack(*buffer)
            buffer, n_entries = [], 0
        buffer.append(payload)
        n_entries += parcels.count_entries(payload)
    yield parcels.unpack(*buffer)
