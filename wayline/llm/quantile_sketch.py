"""Mergeable relative-error quantile sketches (DDSketch; Masson, Rim and Lee, 2019), stored as DataFrame rows.

A sketch counts values in geometrically growing buckets, so it has a few hundred rows regardless of input size.
Merging sums the counts and gives exactly the sketch of the combined values, however they were partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, lit, log, when

RELATIVE_ERROR, SMALLEST = 0.01, 1e-6
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def sketch(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Sketch finite values per group as rows of ``bucket`` and ``n``. Values up to ``SMALLEST`` count as 0."""
    bucket = ceil(
        log(greatest(col(value_col) / SMALLEST, lit(1.0)))
        / math.log(_BUCKET_GROWTH_FACTOR)
    )
    return (
        df.dropna(subset=value_col)
        .groupBy(*group_cols, bucket.alias("bucket"))
        .agg(count("*").alias("n"))
    )


def merge(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge any number of sketches into one per group."""
    return sketches.groupBy(*group_cols, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, group_cols: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's count ``n`` and, per named probability, the smallest value whose CDF reaches it."""
    window = Window.partitionBy(*group_cols)
    cdf = sketches.withColumn(
        "reached", F.sum("n").over(window.orderBy("bucket")) / F.sum("n").over(window)
    )
    bucket_value = when(
        col("bucket") > 0,
        SMALLEST * F.pow(_BUCKET_GROWTH_FACTOR, "bucket") * (1 - RELATIVE_ERROR),
    ).otherwise(0.0)
    quantiles = [
        F.min(when(col("reached") >= p, bucket_value)).alias(name)
        for name, p in probabilities.items()
    ]
    return cdf.groupBy(*group_cols).agg(F.sum("n").alias("n"), *quantiles)
