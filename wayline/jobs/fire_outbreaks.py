"""Batch job that groups spatially and temporally adjacent fire detections into outbreaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, struct, to_date

from wayline.domain import fires
from wayline.functions.geo import Region
from wayline.operators.grid_clusters import cluster_adjacent_cells
from wayline.operators.joins import salted_join
from wayline.operators.summaries import filter_counts
from wayline.sources.schemas import require_columns
from wayline.storage import materialize, write_tables

CELLS_PER_DEGREE = 50.0


def catalogue_outbreaks(
    spark: SparkSession,
    detection_table: str,
    output_folder: str,
    region: Region = fires.PACIFIC_NORTHWEST,
    cells_per_degree: float = CELLS_PER_DEGREE,
) -> dict[str, DataFrame]:
    """Find outbreaks in a Parquet table of detections, using the rows inside ``region`` that have a date.

    Detections are binned into (day, latitude, longitude) grid cells. An outbreak is a connected component of
    adjacent cells, identified by its minimum cell. Writes and returns the ``outbreaks`` summary, the ``detections``
    with their ``outbreak``, and the ``detection_counts`` of included and excluded rows.
    """
    if not 0 < cells_per_degree <= 1e7:
        raise ValueError(
            f"there must be over 0 and at most 10 million cells per degree, not {cells_per_degree}"
        )
    detections = spark.read.parquet(detection_table)
    require_columns(detections, "fire_date", "lat", "lon", table="detections")
    is_valid = region.contains() & col("fire_date").isNotNull()
    geo_bins = [
        floor(col(name) * cells_per_degree).cast("int").alias(f"{name}_cell")
        for name in ("lat", "lon")
    ]
    binned = detections.filter(is_valid).withColumn(
        "cell", struct(to_date("fire_date").alias("day"), *geo_bins)
    )

    agg_exprs = (
        count("*").alias("detections"),
        F.sum("lat").alias("lat_sum"),
        F.sum("lon").alias("lon_sum"),
    )
    cells = materialize(binned.groupBy("cell").agg(*agg_exprs), "fire-cells")
    cell_to_outbreak = materialize(
        cluster_adjacent_cells(cells.select("cell")).toDF("cell", "outbreak"),
        "outbreaks",
    )
    outputs = {
        "outbreaks": _summarize_outbreaks(cells.join(cell_to_outbreak, "cell")),
        "detections": salted_join(binned, cell_to_outbreak, "cell").drop("cell"),
        "detection_counts": filter_counts(detections, is_valid),
    }
    return write_tables(outputs, output_folder)


def _summarize_outbreaks(cells: DataFrame) -> DataFrame:
    totals = cells.groupBy("outbreak").agg(
        expr("CAST(max(cell.day) AS timestamp_ntz) AS last_day"),
        expr("sum(detections) AS detections"),
        expr("count(*) AS cells"),
        expr("sum(lat_sum) / sum(detections) AS clat"),
        expr("sum(lon_sum) / sum(detections) AS clon"),
    )
    first_day = col("outbreak.day").cast("timestamp_ntz").alias("first_day")
    return totals.select(
        first_day, "outbreak.lat_cell", "outbreak.lon_cell", *totals.columns[1:]
    )
