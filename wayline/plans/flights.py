"""Flight data profiling and feature preparation for delay classification."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from wayline.domain import delays
from wayline.operators.categories import bin_overflow, category_index
from wayline.operators.summaries import approximate_percentiles
from wayline.sources.tables import read_table

logger = logging.getLogger(__name__)


def top_delayed_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five routes with the most departures delayed by more than 40 minutes."""
    return delays.get_most_delayed_routes(read_table(spark, data_dir, "flights"))


def flight_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min and max of distance, delays and scheduled duration."""
    return delays.summarize_measures(read_table(spark, data_dir, "flights"))


def delay_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights per class at the 15- and 40-minute delay thresholds to show class imbalance."""
    flights = delays.with_delay_classes(read_table(spark, data_dir, "flights"))
    class_counts = flights.groupBy("delayed", "label").agg(count("*").alias("flights"))
    # The unpartitioned window is safe because it covers at most four rows.
    return class_counts.withColumn(
        "share", col("flights") / F.sum("flights").over(Window.partitionBy())
    )


def delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 departure delay per origin, with a rank error of at most 0.1%."""
    flights = read_table(spark, data_dir, "flights").filter(col("origin").isNotNull())
    quantiles = approximate_percentiles(
        flights, ["origin"], "depdelay", [50, 90, 99], rank_error=0.0005
    )
    return quantiles.select("origin", "pct", "n", col("value").alias("delay"))


def stratified_delay_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all delayed flights plus a reproducible 13% sample of the rest, and log the class counts."""
    sample, class_counts = delays.sample_balanced_classes(
        read_table(spark, data_dir, "flights")
    )
    for delayed, count_before, count_after in sorted(class_counts.collect()):
        logger.info(
            "delayed = %d: %d flights before sampling, %d after",
            delayed,
            count_before,
            count_after,
        )
    return sample


def flight_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all flights with a reproducible 70% 'train' / 30% 'test' split in the ``side`` column."""
    return delays.split_flights(read_table(spark, data_dir, "flights"))


def flight_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the values of the five categorical features by descending frequency."""
    flights = delays.with_route(read_table(spark, data_dir, "flights"))
    return category_index(
        flights, delays.SCHEDULE_FEATURES.categories
    ).withColumnRenamed("n", "flights")


def flight_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the label and ten-feature vector for each complete flight record, and log how many are dropped."""
    flights = read_table(spark, data_dir, "flights")
    logger.info(
        "%d flights are complete and %d are left out",
        *delays.summarize_completeness(flights).first(),
    )
    usable_flights = delays.filter_usable_flights(flights)
    return delays.feature_vectors(
        usable_flights,
        category_index(usable_flights, delays.SCHEDULE_FEATURES.categories),
    )


def forest_grid_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check categorical feature cardinality against the grid's ``maxBins`` values and count the affected flights."""
    flights = delays.with_route(read_table(spark, data_dir, "flights"))
    return bin_overflow(
        flights, delays.SCHEDULE_FEATURES.categories, delays.MAX_BINS_VALUES
    )
