"""Descriptive statistics, computed exactly where cheap and approximated with mergeable sketches otherwise."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    count,
    count_if,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    stddev_samp,
    struct,
    when,
    xxhash64,
)

from wayline.functions.numeric import finite, is_finite

# 2^14 HyperLogLog registers keep the standard error of a distinct count below 1%.
_SKETCH_SIZE_LOG2 = 14


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min and max of each column's finite values in one pass."""

    def build_stats(name: str) -> Column:
        return struct(
            lit(name).alias("column_name"),
            count(name).alias("n"),
            avg(name).alias("mean_value"),
            stddev_samp(name).alias("stddev_value"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
        )

    finite_values = df.select(
        *[finite(name).cast("double").alias(name) for name in columns]
    )
    return finite_values.agg(array(*map(build_stats, columns)).alias("summary")).select(
        inline("summary")
    )


def approximate_percentiles(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    percentiles: Sequence[int],
    rank_error: float,
) -> DataFrame:
    """Return the approximate ``value`` and exact count ``n`` of finite values per group and percentile ``pct``."""
    quantiles = [percentile / 100 for percentile in percentiles]
    aggregated = (
        df.filter(is_finite(column))
        .groupBy(*by)
        .agg(
            count("*").alias("n"),
            percentile_approx(column, quantiles, math.ceil(1 / rank_error)).alias(
                "value"
            ),
        )
    )
    return aggregated.select(
        *by, "n", inline(arrays_zip(lit(list(percentiles)).alias("pct"), "value"))
    )


def approximate_distinct(
    df: DataFrame, by: Sequence[str], period_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return the exact row count ``n`` and approximate ``distinct`` count of ``columns`` per group and period.

    Each group also gets a rollup row across all periods, flagged ``overall``. The rollup merges the per-period
    sketches, so the input is scanned only once.
    """
    sketch = hll_sketch_agg(xxhash64(*columns), _SKETCH_SIZE_LOG2)
    period_sketches = df.groupBy(*by, period_col).agg(
        count("*").alias("n"), sketch.alias("sketch")
    )
    return period_sketches.groupingSets(
        [[*by, period_col], list(by)], *by, period_col
    ).agg(
        (grouping(period_col) == 1).alias("overall"),
        F.sum("n").alias("n"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct"),
    )


def filter_counts(df: DataFrame, condition: Column) -> DataFrame:
    """Return a single row counting the rows that match ``condition`` (``used``) and all others (``left_out``)."""
    return df.agg(
        count_if(condition).alias("used"),
        (count("*") - count_if(condition)).alias("left_out"),
    )


def frequent_candidate_filter(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> Column:
    """Build a predicate matching every value of ``columns`` that occurs in more than ``min_share`` of the rows.

    Uses a single-pass sketch, so it may include false positives but matches at most ``1 / min_share`` values.
    """
    hash_sql = f"xxhash64({', '.join(f'`{name}`' for name in columns)})"
    candidates = (
        df.selectExpr(f"{hash_sql} AS hash")
        .freqItems(["hash"], support=min_share)
        .first()[0]
    )
    return expr(
        f"{hash_sql} IN ({', '.join(f'{value}L' for value in candidates)})"
        if candidates
        else "false"
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return the values of ``columns`` that occur in at least ``min_share`` of the rows, with exact counts ``n``.

    The first pass finds candidates and the second counts only those, so neither shuffles all distinct values.
    """
    candidate = when(
        frequent_candidate_filter(df, columns, min_share / 2), struct(*columns)
    )
    counts = df.groupBy(candidate.alias("value")).agg(count("*").alias("n"))
    # The unpartitioned window stays small: one row per candidate plus one for all other values.
    return (
        counts.withColumn("total", F.sum("n").over(Window.partitionBy()))
        .filter(col("value").isNotNull() & (col("n") >= min_share * col("total")))
        .select("value.*", "n")
    )
