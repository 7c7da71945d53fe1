"""Ride demand by cluster and hour of day. The hourly reports run SQL against a view that users can also query.

A report's ``weight`` is a SQL expression for the number of pickups each row represents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    grouping,
    hour,
    row_number,
    trunc,
)

from wayline.operators.centers import Centers
from wayline.operators.kmeans import fit_kmeans
from wayline.operators.ranking import top_rows, top_rows_per_group
from wayline.operators.summaries import approximate_distinct

# K-means parameters for the pickup model. Refinement stops once no center moves more than TOLERANCE degrees.
CLUSTERS = 20
MAX_ITERATIONS = 20
SEED = 1
TOLERANCE = 1e-4
# Default clusters and hours for the rush-hour report.
RUSH_HOUR_CLUSTERS = (0, 1, 4, 9, 10, 11, 15, 16)
MORNING_HOURS = (6, 7, 8, 9)
EVENING_HOURS = (16, 17, 18, 19)

_HOURLY_COUNTS_SQL = (
    "SELECT hour(dt) AS hr, sum({weight}) AS ct FROM IDENTIFIER(:view) GROUP BY ALL"
)
_RUSH_HOURS_SQL = """
    SELECT IF(arrays_overlap(array(hr), :morning), 'morning', 'evening') AS rush, hr, cid, sum(n) AS ct
    FROM (SELECT hour(dt) AS hr, cid, {weight} AS n FROM IDENTIFIER(:view))
    WHERE arrays_overlap(array(hr), :morning || :evening) AND arrays_overlap(array(cid), :clusters)
    GROUP BY hr, cid
"""


def fit_pickup_clusters(pickups: DataFrame) -> Centers:
    """Fit k-means to the pickup locations and return the 20 cluster centers."""
    return fit_kmeans(pickups, CLUSTERS, MAX_ITERATIONS, SEED).centers


def by_cluster(clustered: DataFrame, weight: str = "1") -> DataFrame:
    """Rank all non-empty clusters by pickup count."""
    counts = clustered.groupBy("cid").agg(expr(f"sum({weight}) AS pickups"))
    # The unpartitioned window is safe because there is only one row per cluster.
    return counts.withColumn(
        "pos", row_number().over(Window.orderBy(desc("pickups"), "cid"))
    )


def by_hour(spark: SparkSession, view: str, weight: str = "1") -> DataFrame:
    """Count the view's pickups (``ct``) per hour of day (``hr``)."""
    return spark.sql(_HOURLY_COUNTS_SQL.format(weight=weight), args={"view": view})


def busiest_hours(clustered: DataFrame, k: int = 5, weight: str = "1") -> DataFrame:
    """Return the top ``k`` (hour of day, cluster) pairs by pickup count."""
    timestamped = clustered.filter(col("dt").isNotNull())
    counts = timestamped.groupBy(hour("dt").alias("hr"), "cid").agg(
        expr(f"sum({weight}) AS pickups")
    )
    return top_rows(counts, [desc("pickups"), "hr", "cid"], k)


def rush_hours(
    spark: SparkSession,
    view: str,
    clusters: Sequence[int] = RUSH_HOUR_CLUSTERS,
    morning: Sequence[int] = MORNING_HOURS,
    evening: Sequence[int] = EVENING_HOURS,
    weight: str = "1",
) -> DataFrame:
    """Count the view's pickups for each selected cluster and rush hour."""
    filter_args = {
        "clusters": list(clusters),
        "morning": list(morning),
        "evening": list(evening),
    }
    return spark.sql(
        _RUSH_HOURS_SQL.format(weight=weight), args={"view": view, **filter_args}
    )


def get_top_bases(clustered: DataFrame, k: int = 3) -> DataFrame:
    """Return each cluster's top ``k`` dispatch bases by pickup count, with their ``share`` of the cluster total."""
    counts = clustered.groupBy("cid", "base").agg(count("*").alias("pickups"))
    # Use grouping sets to add a total row per cluster, so the pickups are scanned only once.
    with_totals = counts.groupingSets([["cid", "base"], ["cid"]], "cid", "base").agg(
        F.sum("pickups").alias("pickups"), (grouping("base") == 1).alias("is_total")
    )
    candidates = with_totals.filter("is_total OR base IS NOT NULL")
    top_k = top_rows_per_group(
        candidates, ["cid", "is_total"], [desc("pickups"), "base"], k
    )
    with_share = top_k.withColumn(
        "share", col("pickups") / F.max("pickups").over(Window.partitionBy("cid"))
    )
    return with_share.filter(~col("is_total")).select(
        "cid", "pos", "base", "pickups", "share"
    )


def count_monthly_locations(clustered: DataFrame) -> DataFrame:
    """Count pickups and approximate distinct locations (``spots``) per cluster and ``span`` (a month or 'all')."""
    with_month = clustered.filter(col("dt").isNotNull()).withColumn(
        "month", trunc("dt", "month")
    )
    return approximate_distinct(
        with_month, ["cid"], "month", ["lat", "lon"]
    ).selectExpr(
        "cid",
        "IF(overall, 'all', format_string('%04d-%02d', year(month), month(month))) AS span",
        "n AS pickups",
        "distinct AS spots",
    )
