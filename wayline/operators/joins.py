"""Helpers for joining a large, possibly skewed table to a table whose size is not known in advance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from wayline.operators.summaries import frequent_candidate_filter
from wayline.storage import checkpoint

MAX_BROADCAST_BYTES = 32 * 2**20
MAX_LANES = 2_000
# Estimated hash table overhead, added to the size of each row's string representation.
_BYTES_PER_ROW, _BYTES_PER_VALUE = 48, 8


def fits_broadcast(df: DataFrame, max_bytes: int | None = None) -> bool:
    """Return whether a materialized DataFrame fits within ``max_bytes`` (default ``MAX_BROADCAST_BYTES``).

    The size is estimated on the executors.
    """
    row_overhead = _BYTES_PER_ROW + _BYTES_PER_VALUE * len(df.columns)
    size_bytes = df.selectExpr(
        f"nvl(sum(octet_length(string(struct(*))) + {row_overhead}), 0)"
    ).first()[0]
    return size_bytes <= (max_bytes or MAX_BROADCAST_BYTES)


def prepare_lookup_table(summary: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Checkpoint ``summary`` for use as the right side of an equi-join.

    If it is small enough it is broadcast, which avoids shuffling the large side. Otherwise both sides are
    shuffled, and adaptive query execution splits the skewed partitions.
    """
    checkpointed = checkpoint(summary)
    return (
        broadcast(checkpointed)
        if fits_broadcast(checkpointed, max_bytes)
        else checkpointed
    )


def salted_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner-join two large tables, where the join key is unique in ``lookup`` and may be skewed in ``rows``.

    Keys with more than one task's share of the rows are salted, and the matching lookup row is replicated for each
    salt value. All other keys use a single salt value, so ``lookup`` grows only slightly.
    """
    num_salts = min(2 * rows.sparkSession.sparkContext.defaultParallelism, MAX_LANES)
    salts_per_key = when(
        frequent_candidate_filter(rows, [key], 1 / num_salts), num_salts
    ).otherwise(1)
    # Include the partition ID in the hash so that duplicate rows are also spread across salt values.
    salted = rows.withColumn(
        "_lane", pmod(F.hash(spark_partition_id(), *rows.columns), salts_per_key)
    )
    replicas = lookup.withColumn("_lane", explode(sequence(lit(0), salts_per_key - 1)))
    return salted.join(replicas, [key, "_lane"]).drop("_lane")
