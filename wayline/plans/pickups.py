"""Pickup demand by location and time. Plans use the deployed cluster centers unless they fit their own model."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wayline.domain import demand
from wayline.functions.numeric import is_finite
from wayline.jobs.clustering import CLUSTERED_PICKUPS_VIEW, cluster_pickups
from wayline.operators import kmeans
from wayline.operators.centers import Centers
from wayline.operators.cluster_quality import (
    cluster_statistics,
    cluster_drift,
    farthest_points,
    silhouette_scores,
)
from wayline.operators.grouped_kmeans import fit_kmeans_per_group
from wayline.operators.summaries import frequent_values
from wayline.plans.replay import ReplayWorkspace
from wayline.sources.messages import decode_messages, valid_messages
from wayline.sources.tables import read_table
from wayline.storage import create_scratch_folder


def pickup_cluster_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the clustering job end to end on the raw pickup files and return each pickup with its new center."""
    replay = ReplayWorkspace(spark, data_dir)
    return cluster_pickups(
        spark, replay.files("pickup_lines"), replay.model, replay.output
    )["clustered_pickups"]


def pickup_nearest_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each pickup with finite coordinates to its nearest center."""
    return _load_clustered_pickups(spark, data_dir).drop("sq_dist")


def pickups_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank clusters by pickup count."""
    return demand.by_cluster(_load_clustered_pickups(spark, data_dir))


def pickups_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups with finite coordinates by hour of day, using the ``located_pickups`` temp view."""
    read_table(spark, data_dir, "pickups").filter(
        is_finite("lat", "lon")
    ).createOrReplaceTempView("located_pickups")
    return demand.by_hour(spark, "located_pickups")


def top_hour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five (hour of day, cluster) pairs by pickup count."""
    return demand.busiest_hours(_load_clustered_pickups(spark, data_dir))


def rush_hour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count morning and evening rush-hour pickups in monitored clusters, using the ``clustered_pickups`` temp view."""
    _load_clustered_pickups(spark, data_dir).createOrReplaceTempView(
        CLUSTERED_PICKUPS_VIEW
    )
    return demand.rush_hours(spark, CLUSTERED_PICKUPS_VIEW)


def cluster_leading_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three dispatch bases per cluster by pickup count, with their share of the cluster's pickups."""
    return demand.get_top_bases(_load_clustered_pickups(spark, data_dir))


def pickup_remote_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's ten farthest points to identify outliers that skew its center."""
    outliers = farthest_points(
        read_table(spark, data_dir, "pickups"),
        _load_deployed_centers(spark, data_dir),
        k=10,
    )
    return outliers.withColumnRenamed("n", "pickups")


def cluster_demand_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cluster's share and fit between historical pickups and recent messages to decide when to retrain."""
    recent_pickups = valid_messages(
        decode_messages(read_table(spark, data_dir, "pickup_messages"))
    )
    return cluster_drift(
        read_table(spark, data_dir, "pickups"),
        recent_pickups,
        _load_deployed_centers(spark, data_dir),
    )


def pickup_distinct_spots_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct pickup locations per cluster, by month and overall."""
    return demand.count_monthly_locations(_load_clustered_pickups(spark, data_dir))


def pickup_hot_spots_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find individual locations, such as taxi ranks, that account for at least 0.15% of all pickups."""
    located_pickups = read_table(spark, data_dir, "pickups").filter(
        is_finite("lat", "lon")
    )
    return frequent_values(
        located_pickups, ["lat", "lon"], min_share=0.0015
    ).withColumnRenamed("n", "pickups")


def pickup_kmeans_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deployed cluster's current cost and its updated center after one k-means iteration."""
    cluster_stats = cluster_statistics(
        read_table(spark, data_dir, "pickups"), _load_deployed_centers(spark, data_dir)
    )
    return cluster_stats.selectExpr(
        "cid", "n AS pickups", "cost", "mean_lat AS new_clat", "mean_lon AS new_clon"
    )


def pickup_kmeans_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain and save the model, warm-starting from the deployed centers to keep cluster IDs stable."""
    pickups = read_table(spark, data_dir, "pickups")
    fit = kmeans.refine_centers(
        pickups,
        _load_deployed_centers(spark, data_dir),
        demand.MAX_ITERATIONS,
        demand.TOLERANCE,
    )
    fit.centers.save(spark, create_scratch_folder(spark, "model"))
    return (
        fit.table(spark)
        .withColumnRenamed("n", "pickups")
        .withColumn("rounds", lit(fit.iterations))
    )


def pickup_kmeans_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit models for k = 5, 10, 20 and 40 and return their clusters and costs to help choose k."""
    pickups = read_table(spark, data_dir, "pickups")
    fits = kmeans.fit_kmeans_sizes(
        pickups, [5, 10, 20, 40], demand.MAX_ITERATIONS, demand.SEED
    )
    tables = [
        fit.table(spark).select(lit(k).alias("k"), "*") for k, fit in fits.items()
    ]
    return reduce(DataFrame.union, tables).withColumnRenamed("n", "pickups")


def pickup_kmeans_per_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a 20-cluster model for each dispatch base, regardless of its size."""
    pickups = read_table(spark, data_dir, "pickups")
    models = fit_kmeans_per_group(
        pickups, "base", demand.CLUSTERS, demand.MAX_ITERATIONS, demand.SEED
    )
    return models.withColumnRenamed("n", "pickups")


def pickup_cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deployed cluster's silhouette score over all pickups to measure cluster separation."""
    scores = silhouette_scores(
        read_table(spark, data_dir, "pickups"), _load_deployed_centers(spark, data_dir)
    )
    return scores.withColumnRenamed("n", "pickups")


def _load_deployed_centers(spark: SparkSession, data_dir: str) -> Centers:
    return Centers.from_table(read_table(spark, data_dir, "pickup_centers"))


def _load_clustered_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_deployed_centers(spark, data_dir).assign(
        read_table(spark, data_dir, "pickups")
    )
