"""From delivered pickups and fire detections to saved cluster models and reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hour

from wayline.domain import demand, fires
from wayline.execution import create_local_df
from wayline.functions.geo import Region
from wayline.jobs.ingest import ingest_files
from wayline.operators.centers import Centers
from wayline.operators.kmeans import refine_centers
from wayline.operators.mllib_models import load_kmeans
from wayline.sources.feeds import FIRE_FEED, PICKUP_FEED
from wayline.storage import checkpoint, write_table, write_tables

CLUSTERED_PICKUPS_VIEW = "clustered_pickups"
_HOURLY_VIEW = "clustered_pickup_hours"


def cluster_pickups(
    spark: SparkSession,
    input_folder: str,
    model_folder: str,
    report_folder: str,
    rush_clusters: Sequence[int] = demand.RUSH_HOUR_CLUSTERS,
) -> dict[str, DataFrame]:
    """Cluster the pickups in a folder of CSV files, save the model for the streaming job, and report demand.

    Registers the pickups and their assigned centers as the temp view ``clustered_pickups``. Writes them and the
    reports to ``report_folder`` and returns them keyed by name.
    """
    tables = ingest_files(spark, PICKUP_FEED, input_folder, report_folder)
    records = tables["records"]
    centers = demand.fit_pickup_clusters(records)
    centers.save(spark, model_folder)

    assigned = centers.assign(records).drop("file_name", "sq_dist")
    clustered = tables["clustered_pickups"] = write_table(
        assigned, report_folder, "clustered_pickups"
    )
    clustered.createOrReplaceTempView(CLUSTERED_PICKUPS_VIEW)
    # Pre-aggregate by cluster and hour of day, keeping a representative timestamp, so demand reports share one scan.
    agg_exprs = F.min("dt").alias("dt"), count("*").alias("n")
    hourly = checkpoint(
        clustered.groupBy("cid", hour("dt")).agg(*agg_exprs).select("cid", "dt", "n")
    )
    hourly.createOrReplaceTempView(_HOURLY_VIEW)
    has_coordinates = col("lat").isNotNull() & col("lon").isNotNull()
    reports = {
        "pickups_without_place": records.filter(~has_coordinates),
        "pickup_counts": records.groupBy(has_coordinates.alias("has_place")).count(),
        "cluster_centers": centers.table(spark).coalesce(1),
        "by_cluster": demand.by_cluster(hourly, weight="n"),
        "by_hour": demand.by_hour(spark, _HOURLY_VIEW, weight="n").orderBy("hr"),
        "busiest_hours": demand.busiest_hours(hourly, weight="n"),
        "rush_hours": demand.rush_hours(
            spark, _HOURLY_VIEW, rush_clusters, weight="n"
        ).orderBy("hr", "cid"),
    }
    return tables | write_tables(reports, report_folder)


def train_pickup_model(
    spark: SparkSession, pickup_table: str, model_folder: str
) -> dict[str, DataFrame]:
    """Fit the pickup clusters to a Parquet table and save the model for a streaming job to load."""
    centers = demand.fit_pickup_clusters(spark.read.parquet(pickup_table))
    centers.save(spark, model_folder)
    return {"cluster_centers": centers.table(spark)}


def cluster_fires(
    spark: SparkSession,
    input_folder: str,
    model_folder: str,
    report_folder: str,
    lookups: Sequence[tuple[float, float]] = (),
    region: Region = fires.PACIFIC_NORTHWEST,
) -> dict[str, DataFrame]:
    """Cluster a region's detections from a folder of CSV files into fire areas, save the model, and look up points.

    Writes the ``areas``, the ``detections`` with their train/test split and area, and the nearest area for each
    ``(lat, lon)`` in ``lookups`` to ``report_folder``, and returns them keyed by name.
    """
    tables = ingest_files(spark, FIRE_FEED, input_folder, report_folder)
    region_detections = (
        tables["records"].filter(region.contains()).select("fire_id", "lat", "lon")
    )
    areas, detections = fires.fit_fire_areas(region_detections)
    areas.save(spark, model_folder)
    reports = {
        "areas": areas.table(spark).coalesce(1),
        "detections": detections,
        "lookups": areas.assign(
            create_local_df(spark, lookups, "lat double, lon double")
        ),
    }
    return tables | write_tables(reports, report_folder)


def deploy_centers(
    spark: SparkSession, center_table: str, model_folder: str
) -> dict[str, DataFrame]:
    """Save a Parquet table of ``cid``, ``clat`` and ``clon`` as a cluster model, overwriting any existing model."""
    centers = Centers.from_table(spark.read.parquet(center_table))
    centers.save(spark, model_folder)
    return {"cluster_centers": centers.table(spark)}


def refine_model(
    spark: SparkSession,
    point_table: str,
    model_folder: str,
    max_iterations: int = demand.MAX_ITERATIONS,
    tolerance: float = demand.TOLERANCE,
) -> dict[str, DataFrame]:
    """Retrain a saved model on a Parquet table of points and overwrite it, preserving cluster ids."""
    fit = refine_centers(
        spark.read.parquet(point_table),
        Centers.load(spark, model_folder),
        max_iterations,
        tolerance,
    )
    fit.centers.save(spark, model_folder)
    return {"clusters": fit.table(spark)}


def assign_points(
    spark: SparkSession, point_table: str, model_folder: str, output_folder: str
) -> dict[str, DataFrame]:
    """Assign each point in a Parquet table to the nearest saved center. Writes and returns the ``assigned`` table."""
    assigned = Centers.load(spark, model_folder).assign(spark.read.parquet(point_table))
    return write_tables({"assigned": assigned}, output_folder)


def score_with_mllib_centers(
    spark: SparkSession, model_folder: str, point_table: str, output_folder: str
) -> dict[str, DataFrame]:
    """Score the points in a Parquet table with a saved MLlib ``KMeansModel``, preserving its cluster ids.

    Writes and returns the ``assigned`` points and the imported ``cluster_centers``. The model is not modified.
    """
    centers = Centers.from_mllib(load_kmeans(spark, model_folder))
    outputs = {
        "assigned": centers.assign(spark.read.parquet(point_table)),
        "cluster_centers": centers.table(spark),
    }
    return write_tables(outputs, output_folder)
