"""Top-k, row numbering and running sums that avoid shuffling a large group to a single task.

A window function processes each group in one task. Range partitioning on the sort order instead splits a large
group across consecutive partitions, each of which needs only the totals of the preceding ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from wayline.storage import checkpoint

SortOrder = Sequence[Column | str]


def top_rows(df: DataFrame, order: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows with a 1-based row number ``pos``. Each task emits only its local top ``k``."""
    return (
        df.orderBy(*order)
        .limit(k)
        .select(row_number().over(Window.orderBy(*order)).alias("pos"), "*")
    )


def top_rows_per_group(
    df: DataFrame, by: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based row number ``pos``.

    For ``k`` up to 1000, Spark also applies the limit before the shuffle, which limits skew from hot keys.
    """
    ranked = df.withColumn(
        "pos", row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked.filter(col("pos") <= k)


def with_position(df: DataFrame, order: SortOrder, by: Sequence[str] = ()) -> DataFrame:
    """Add a 1-based row number ``pos`` within each ``by`` group. ``order`` should have no ties."""
    counted = with_running_sums(df.withColumn("rows", lit(1)), ["rows"], order, by)
    return counted.select(*df.columns, col("running_rows").alias("pos"))


def with_running_sums(
    df: DataFrame, sum_cols: Sequence[str], order: SortOrder, by: Sequence[str] = ()
) -> DataFrame:
    """Add the cumulative sum ``running_x`` and the group total ``total_x`` for each column ``x`` in ``sum_cols``."""
    # Range boundaries are sampled, so checkpoint to keep the partitioning stable across both reads.
    partitioned = checkpoint(
        df.repartitionByRange(*by, *order).withColumn("_slice", spark_partition_id())
    )
    window = Window.partitionBy("_slice", *by).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_sums = {
        f"running_{name}": F.sum(name).over(running_window) for name in sum_cols
    }
    totals = {f"total_{name}": F.sum(name).over(total_window) for name in sum_cols}
    if partitioned.rdd.getNumPartitions() == 1:
        # Spark found the data small enough for one partition, so no cross-partition offsets are needed.
        return partitioned.coalesce(1).withColumns(running_sums | totals).drop("_slice")
    keyed = partitioned.withColumn("_part", struct(*by, "_slice"))
    return keyed.join(
        broadcast(_cross_partition_sums(partitioned, sum_cols, by)), "_part", "left"
    ).select(
        *df.columns,
        *[
            (zeroifnull(f"_{name}") + local_sum).alias(name)
            for name, local_sum in running_sums.items()
        ],
        *[
            coalesce(f"_{name}", local_sum).alias(name)
            for name, local_sum in totals.items()
        ],
    )


def _cross_partition_sums(
    partitioned: DataFrame, sum_cols: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return per-partition running-sum offsets and group totals for groups that span multiple partitions.

    Only a partition's first and last groups can cross its boundaries, so there are at most two rows per partition.
    """
    window = Window.partitionBy(*by)
    partial_sums = partitioned.groupBy(*by, "_slice").agg(
        *[F.sum(name).alias(name) for name in sum_cols]
    )
    offsets = partial_sums.select(
        struct(*by, "_slice").alias("_part"),
        count("*").over(window).alias("_parts"),
        *[
            (F.sum(name).over(window.orderBy("_slice")) - col(name)).alias(
                f"_running_{name}"
            )
            for name in sum_cols
        ],
        *[F.sum(name).over(window).alias(f"_total_{name}") for name in sum_cols],
    )
    return offsets.filter("_parts > 1")
