"""Tests for partitioning serialized tables and routing them to destination addresses."""

from __future__ import annotations

from operator import itemgetter
from time import thread_time
from timeit import repeat

import numpy as np
import pyarrow as pa
import pytest

from tests.support import get_physical_plan, records
from wayline.execution import ship_library
from wayline.llm import parcels, routing

NUM_ADDRESSES = 100
TABLE = np.array(
    [np.random.default_rng(1).integers(0, NUM_ADDRESSES, 20_000), np.arange(20_000)]
)


def create_messages_df(spark, batches):
    ship_library(spark)
    return spark.createDataFrame(pa.Table.from_batches(batches), routing.MESSAGE_SCHEMA)


@pytest.mark.parametrize(("fan_out", "relays"), [(100, 0), (10, 1), (5, 2)])
def test_routes_each_entry_to_its_address_exactly_once(spark, fan_out, relays):
    router = routing.Router(itemgetter(0), NUM_ADDRESSES, fan_out)
    batches = [router.dispatch(block) for block in np.hsplit(TABLE, 40)]
    routed_df = router.relay(create_messages_df(spark, batches))
    assert (
        max(map(len, batches)) <= fan_out
        and get_physical_plan(routed_df).count("- Exchange") == relays
    )
    tables = [
        (row["address"], parcels.unpack(row["parcel"])) for row in records(routed_df)
    ]
    assert all((table[0] == address).all() for address, table in tables)
    received = np.hstack([table for _, table in tables])
    assert np.array_equal(received[:, received[1].argsort()], TABLE)
    assert len(tables) == NUM_ADDRESSES or not relays


def test_message_with_note_is_forwarded_without_deserialization(spark):
    router = routing.Router(itemgetter(0), NUM_ADDRESSES, fan_out=5)
    routed_df = router.relay(
        create_messages_df(
            spark,
            [router.dispatch(TABLE), routing.messages([3], [b"no parcel"], b"note")],
        )
    )
    assert records(routed_df.dropna()) == [
        {"address": 3, "parcel": b"no parcel", "note": b"note"}
    ]


def test_skewed_address_is_processed_in_bounded_batches(spark):
    def emit_batch_sizes(address, tables):
        return (routing.messages([table.shape[1]], [b""]) for table in tables)

    messages = routing.messages(
        [7] * 12, [parcels.pack(np.zeros((1, 200_000), np.int64))] * 12
    )
    sizes = [
        row["address"]
        for row in records(
            routing.exchange(create_messages_df(spark, [messages]), emit_batch_sizes)
        )
    ]
    assert sum(sizes) == 12 * 200_000 and max(sizes) <= 500_000


def test_router_skips_empty_table_and_rejects_fan_out_of_one():
    assert len(routing.Router(itemgetter(0), NUM_ADDRESSES).dispatch(TABLE[:, :0])) == 0
    with pytest.raises(ValueError, match="fan-out"):
        routing.Router(itemgetter(0), NUM_ADDRESSES, fan_out=1)


def test_column_major_table_is_not_copied_per_partition():
    table = np.random.default_rng(1).integers(0, 500, (7, 100_000))

    def time_partitioning(array):
        return min(
            repeat(
                lambda: parcels.partition_by_address(array, table[0]),
                timer=thread_time,
                repeat=3,
                number=1,
            )
        )

    assert (
        parcels.partition_by_address(np.asfortranarray(table), table[0])[1]
        == parcels.partition_by_address(table, table[0])[1]
    )
    assert time_partitioning(np.asfortranarray(table)) < 5 * time_partitioning(table)


def test_unpacks_multiple_payloads_with_64_bit_values():
    table = np.vstack([TABLE, TABLE[1] << 20, 2**32 - 5 + TABLE[0], -TABLE[0]])
    _, payloads = parcels.partition_by_address(table, table[0])
    assert np.array_equal(
        parcels.unpack(*payloads), table[:, np.argsort(table[0], kind="stable")]
    )


def test_sums_counts_for_duplicate_keys():
    totals = parcels.sum_counts_by_key(
        np.array([[1, 2**62, 1, 2, 2**62], [2, 0, 2, 1, 0]]), np.array([1, 2, 3, 4, 5])
    )
    assert sorted(totals.T.tolist()) == [[1, 2, 4], [2, 1, 4], [2**62, 0, 7]]
