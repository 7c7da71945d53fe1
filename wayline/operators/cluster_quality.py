"""Cluster quality metrics for points with ``lat`` and ``lon`` columns. All distances are squared."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    pmod,
    var_pop,
    when,
    xxhash64,
)

from wayline.operators.centers import Centers
from wayline.operators.ranking import top_rows_per_group

# With 2 * k buckets, about 1.4 * k points per cluster meet the distance threshold.
_BUCKETS_PER_FARTHEST_POINT = 2


def cluster_statistics(points: DataFrame, centers: Centers) -> DataFrame:
    """Return each center with the count ``n``, total ``cost`` and mean coordinates of its assigned points.

    An empty cluster uses its center as the mean.
    """
    by_cluster = centers.assign(points).groupBy("cid")
    stats = by_cluster.agg(
        count("*").alias("n"),
        F.sum("sq_dist").alias("cost"),
        avg("lat").alias("mean_lat"),
        avg("lon").alias("mean_lon"),
    )
    return (
        centers.table(points.sparkSession)
        .join(stats, "cid", "left")
        .fillna(0, ["n", "cost"])
        .withColumns(
            {
                "mean_lat": coalesce("mean_lat", "clat"),
                "mean_lon": coalesce("mean_lon", "clon"),
            }
        )
    )


def farthest_points(points: DataFrame, centers: Centers, k: int) -> DataFrame:
    """Return the top ``k`` distinct points per cluster by ``sq_dist``, each with its row count ``n``.

    The input is scanned twice so that only points meeting their cluster's distance threshold are counted and shuffled.
    """
    assigned = centers.assign(points.select("lat", "lon"))
    # Safe to broadcast: there is at most one row per center.
    with_thresholds = assigned.join(
        broadcast(_distance_thresholds(assigned, k)), "cid", "left"
    )
    candidates = with_thresholds.filter("rim IS NULL OR sq_dist >= rim")
    point_counts = candidates.groupBy("cid", "lat", "lon", "sq_dist").agg(
        count("*").alias("n")
    )
    farthest = top_rows_per_group(
        point_counts, ["cid"], [desc("sq_dist"), "lat", "lon"], k
    )
    return farthest.select("cid", "pos", "lat", "lon", "sq_dist", "n")


def cluster_drift(
    old_points: DataFrame, new_points: DataFrame, centers: Centers
) -> DataFrame:
    """Return each cluster's point count, share and mean squared distance in the old and new datasets."""
    datasets = {"old": old_points, "new": new_points}
    tagged_dfs = [
        points.select("lat", "lon", lit(tag).alias("age"))
        for tag, points in datasets.items()
    ]
    assigned = centers.assign(DataFrame.union(*tagged_dfs))
    # Union in the centers with a null age so that empty clusters also appear in the result.
    stats = (
        assigned.unionByName(
            centers.table(old_points.sparkSession), allowMissingColumns=True
        )
        .groupBy("cid")
        .agg(
            *[count_if(col("age") == tag).alias(f"{tag}_n") for tag in datasets],
            *[
                avg(when(col("age") == tag, col("sq_dist"))).alias(f"{tag}_sq_dist")
                for tag in datasets
            ],
        )
    )
    # The unpartitioned window is safe because there is only one row per center.
    shares = [
        expr(f"try_divide({tag}_n, sum({tag}_n) OVER ()) AS {tag}_share")
        for tag in datasets
    ]
    return stats.select("cid", "old_n", "new_n", *shares, "old_sq_dist", "new_sq_dist")


def silhouette_scores(points: DataFrame, centers: Centers) -> DataFrame:
    """Return the size ``n`` and mean ``silhouette`` of each non-empty cluster. The score is null if there is only one.

    A point's mean squared distance to the points of a cluster equals its squared distance to their mean plus their
    variance. This gives the exact score in two passes, without computing pairwise distances.
    """
    assigned = centers.assign(points.select("lat", "lon"))
    cluster_stats = assigned.groupBy("cid").agg(
        count("*").alias("n"),
        avg("lat").alias("lat"),
        avg("lon").alias("lon"),
        (var_pop("lat") + var_pop("lon")).alias("variance"),
    )
    scores = assigned.select(
        "cid", _point_silhouette(cluster_stats.collect()).alias("value")
    )
    return scores.groupBy("cid").agg(
        count("*").alias("n"), avg("value").alias("silhouette")
    )


def _distance_thresholds(assigned: DataFrame, k: int) -> DataFrame:
    """Compute a squared distance threshold ``rim`` per cluster, met by at least ``k`` distinct points.

    Distances are hashed into buckets and the threshold is the ``k``-th largest bucket maximum, so it rarely admits
    many more than ``k`` points. Duplicate points share a bucket and count once. Clusters with fewer than ``k``
    non-empty buckets are omitted.
    """
    bucket = pmod(xxhash64("sq_dist"), _BUCKETS_PER_FARTHEST_POINT * max(k, 1)).alias(
        "bucket"
    )
    maxima = assigned.groupBy("cid", bucket).agg(F.max("sq_dist").alias("rim"))
    return (
        top_rows_per_group(maxima, ["cid"], [desc("rim")], k)
        .filter(col("pos") == k)
        .select("cid", "rim")
    )


def _point_silhouette(cluster_stats: list[Row]) -> Column:
    """Build the per-point silhouette, ``(inter_dist - intra_dist) / max(inter_dist, intra_dist)``.

    The score is 0 for singleton clusters and when both distances are 0.
    """
    if len(cluster_stats) < 2:
        return lit(None).cast("double")

    @arrow_udf("double")
    def silhouette(cids: pa.Array, lats: pa.Array, lons: pa.Array) -> pa.Array:
        cid, lat, lon = map(np.asarray, (cids, lats, lons))
        intra_dist = np.full(len(cid), np.nan)
        inter_dist = np.full(len(cid), np.inf)
        for cluster in cluster_stats:
            is_member = cid == cluster.cid
            distance = (
                np.square(lat - cluster.lat)
                + np.square(lon - cluster.lon)
                + cluster.variance
            )
            inter_dist = np.where(
                is_member, inter_dist, np.minimum(inter_dist, distance)
            )
            if cluster.n > 1:
                intra_dist = np.where(
                    is_member, distance * (cluster.n / (cluster.n - 1)), intra_dist
                )
        max_dist = np.maximum(inter_dist, intra_dist)
        return pa.array(
            np.divide(
                inter_dist - intra_dist,
                max_dist,
                out=np.zeros(len(cid)),
                where=max_dist > 0,
            )
        )

    return silhouette("cid", "lat", "lon")
