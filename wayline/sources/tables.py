"""Read the Parquet tables in a data folder, each stored as a file or folder named ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayline.sources import schemas
from wayline.storage import join_path, exists

TABLES = {
    "flights": schemas.FLIGHT,
    "airports": schemas.AIRPORT,
    "delay_scores": schemas.DELAY_SCORE,
    "pickups": schemas.PICKUP,
    "pickup_centers": schemas.CENTER,
    "pickup_messages": schemas.MESSAGE,
    "fire_detections": schemas.FIRE_DETECTION,
    "fire_centers": schemas.CENTER,
    "flight_lines": schemas.LINE,
    "pickup_lines": schemas.LINE,
    "fire_lines": schemas.LINE,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register each table present in ``data_dir`` as a temporary view of the same name."""
    for name in TABLES:
        if exists(spark, table_path(data_dir, name)):
            read_table(spark, data_dir, name).createOrReplaceTempView(name)
