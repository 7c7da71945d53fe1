"""Frequency counts and index encoding for categorical columns, counting all columns in a single pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, expr, lit

from wayline.execution import create_local_df
from wayline.operators.joins import prepare_lookup_table
from wayline.operators.ranking import SortOrder, top_rows_per_group, with_position


def category_counts(
    df: DataFrame, columns: Sequence[str], weight: Column | int = 1
) -> DataFrame:
    """Return the row count ``n`` for each column (``feature``) and non-null value, cast to string (``category``).

    ``weight`` is the number of rows that each input row represents.
    """
    combinations = df.groupBy(*columns).agg(F.sum(lit(weight)).alias("n"))
    as_strings = combinations.select(
        "n", *[col(name).cast("string") for name in columns]
    )
    return (
        as_strings.unpivot("n", list(columns), "feature", "category")
        .filter("category IS NOT NULL")
        .groupBy("feature", "category")
        .agg(F.sum("n").alias("n"))
    )


def category_index(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``category_counts`` with a 0-based ``idx`` per feature, ordered by descending count, then category."""
    ranked = with_position(
        category_counts(df, columns), _frequency_order(), by=["feature"]
    )
    return ranked.withColumn("idx", col("pos") - 1).drop("pos")


def encode_categories(
    df: DataFrame, index: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Replace each value with its ``idx`` from a ``category_index`` of any size. Unknown values become null."""
    lookup = prepare_lookup_table(
        index.selectExpr("feature AS _feature", "category AS _category", "idx AS _idx")
    )
    encoded = df
    for name in columns:
        joined = encoded.join(
            lookup,
            expr(f"_feature = '{name}' AND _category = string(`{name}`)"),
            "left",
        )
        encoded = joined.withColumn(name, col("_idx")).drop(*lookup.columns)
    return encoded


def top_categories(counts: DataFrame, k: int) -> DataFrame:
    """Return each feature's ``k`` most frequent values from ``category_counts``, with a 1-based rank in ``pos``."""
    return top_rows_per_group(counts, ["feature"], _frequency_order(), k)


def unseen_categories(
    df: DataFrame, known: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return ``category_counts`` for the values that occur in ``df`` but not in ``known``."""
    return category_counts(df, columns).join(
        category_counts(known, columns), ["feature", "category"], "left_anti"
    )


def bin_overflow(
    df: DataFrame, columns: Sequence[str], bin_limits: Sequence[int]
) -> DataFrame:
    """Check each column's cardinality against each bin limit, and count rows outside the top ``max_bins`` values."""
    counts = category_counts(df, columns)
    totals = counts.groupBy("feature").agg(
        count("*").alias("categories"), F.sum("n").alias("total")
    )
    covered = (
        top_categories(counts, max(bin_limits))
        .withColumn("max_bins", explode(lit(list(bin_limits))))
        .filter("pos <= max_bins")
        .groupBy("feature", "max_bins")
        .agg(F.sum("n").alias("covered"))
    )
    checks = [(name, limit) for name in columns for limit in bin_limits]
    return (
        create_local_df(df.sparkSession, checks, "feature string, max_bins int")
        .join(totals.join(covered, "feature"), ["feature", "max_bins"], "left")
        .fillna(0)
        .withColumns(
            {
                "fits": expr("categories <= max_bins"),
                "overflow_rows": expr("total - covered"),
            }
        )
        .drop("total", "covered")
    )


def _frequency_order() -> SortOrder:
    return [desc("n"), "category"]
