"""Clustering of flights and fire detections by numeric features rather than location."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wayline.execution import run_concurrently
from wayline.jobs.feature_clusters import cluster_by_columns
from wayline.plans.replay import ReplayWorkspace
from wayline.sources.tables import table_path

MEASURES = {
    "flights": ("depdelay", "arrdelay", "crselapsedtime"),
    "fire_detections": ("julian", "temp_k", "frp", "conf"),
}


def feature_cluster_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each table on its own feature columns and return every clustered row with its cluster ID and center."""

    def cluster_table(table: str) -> DataFrame:
        workspace = ReplayWorkspace(spark, data_dir)
        tables = cluster_by_columns(
            spark,
            table_path(data_dir, table),
            workspace.model,
            workspace.output,
            MEASURES[table],
        )
        return tables["labelled"].select(
            lit(table).alias("source"), "features", "cid", "center"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, [partial(cluster_table, table) for table in MEASURES]),
    )
