"""Clustering of fire detections in the monitored region into fire areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    row_number,
    to_date,
    year,
)

from wayline.functions.geo import Region
from wayline.functions.numeric import finite
from wayline.operators.centers import Centers
from wayline.operators.kmeans import fit_kmeans
from wayline.operators.sampling import TRAIN, number_copies, with_side
from wayline.storage import materialize

# The monitored region and the k-means parameters for its fire area model.
PACIFIC_NORTHWEST = Region(south=42, north=50, west=-124, east=-110)
AREAS, MAX_ITERATIONS, SEED = 400, 5, 1


def fit_fire_areas(detections: DataFrame) -> tuple[Centers, DataFrame]:
    """Split the detections 70/30 and fit k-means to the training set.

    Returns the area centers, and all detections with their split (``side``) and nearest area.
    """
    split = materialize(with_side(number_copies(detections)).drop("copy"), "split")
    areas = fit_kmeans(
        split.filter(col("side") == TRAIN), AREAS, MAX_ITERATIONS, SEED
    ).centers
    return areas, areas.assign(split)


def summarize_fire_seasons(detections: DataFrame, areas: Centers) -> DataFrame:
    """Aggregate detections, distinct fires, active days and fire radiative power per area and year.

    Areas are ranked by detection count within each year.
    """
    fire_days = (
        areas.assign(detections.filter(col("fire_date").isNotNull()))
        .groupBy(
            "cid", to_date("fire_date").alias("day"), finite("firenum").alias("fire")
        )
        .agg(count("*").alias("detections"), F.sum(finite("frp")).alias("frp"))
    )
    totals = fire_days.groupBy("cid", year("day").alias("season")).agg(
        F.sum("detections").alias("detections"),
        count_distinct("fire").alias("fires"),
        count_distinct("day").alias("active_days"),
        F.sum("frp").alias("total_frp"),
    )
    # Window partitions stay small because each year has at most one row per area.
    season_window = Window.partitionBy("season").orderBy(desc("detections"), "cid")
    return totals.withColumn("pos", row_number().over(season_window))
