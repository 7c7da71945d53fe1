"""Analyses of Pacific Northwest fire detections, grouped into 400 spatial clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from wayline.domain import fires
from wayline.jobs.clustering import cluster_fires
from wayline.jobs.fire_outbreaks import catalogue_outbreaks
from wayline.operators import kmeans
from wayline.operators.centers import Centers
from wayline.operators.sampling import TEST, TRAIN
from wayline.plans.replay import ReplayWorkspace
from wayline.sources.tables import read_table, table_path
from wayline.storage import create_scratch_folder

LOOKUP_POINT = (42.3, -112.2)


def fire_cluster_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fire job on the raw files and return cluster assignments for usable detections and the lookup point."""
    workspace = ReplayWorkspace(spark, data_dir)
    tables = cluster_fires(
        spark,
        workspace.files("fire_lines"),
        workspace.model,
        workspace.output,
        [LOOKUP_POINT],
    )
    lookups = tables["lookups"].withColumn("side", lit("lookup"))
    return (
        tables["detections"]
        .unionByName(lookups, allowMissingColumns=True)
        .drop("sq_dist")
    )


def fire_outbreak_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the region's detections into outbreaks by spatiotemporal adjacency and return the outbreak table."""
    output_dir = create_scratch_folder(spark, "outbreaks")
    return catalogue_outbreaks(
        spark, table_path(data_dir, "fire_detections"), output_dir
    )["outbreaks"]


def fire_region_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detections strictly inside the region's bounding box."""
    return read_table(spark, data_dir, "fire_detections").filter(
        fires.PACIFIC_NORTHWEST.contains()
    )


def fire_nearest_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each detection in the region to the nearest deployed cluster center."""
    return _load_deployed_centers(spark, data_dir).assign(
        fire_region_filter(spark, data_dir).select("fire_id", "lat", "lon")
    )


def fire_cluster_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate detections, fires, active days and radiative power by cluster and year to guide crew allocation."""
    return fires.summarize_fire_seasons(
        fire_region_filter(spark, data_dir), _load_deployed_centers(spark, data_dir)
    )


def fire_kmeans_five_iterations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five k-means iterations starting from the deployed centers and save the updated model."""
    result = kmeans.refine_centers(
        fire_region_filter(spark, data_dir),
        _load_deployed_centers(spark, data_dir),
        fires.MAX_ITERATIONS,
    )
    result.centers.save(spark, create_scratch_folder(spark, "model"))
    return result.table(spark).selectExpr("cid", "clat", "clon", "n AS detections")


def fire_kmeans_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means with a 70/30 train/test split and return each cluster's detection count and cost per split."""
    centers, detections = fires.fit_fire_areas(
        fire_region_filter(spark, data_dir).select("lat", "lon")
    )
    by_split = detections.groupBy("cid").pivot("side", [TRAIN, TEST])
    totals = by_split.agg(count("sq_dist").alias("n"), F.sum("sq_dist").alias("cost"))
    return centers.table(spark).join(totals, "cid", "left").fillna(0)


def _load_deployed_centers(spark: SparkSession, data_dir: str) -> Centers:
    return Centers.from_table(read_table(spark, data_dir, "fire_centers"))
