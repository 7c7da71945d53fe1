"""Fit one k-means model per group of points, for any number of groups of any size.

Each group's distinct points are hash-partitioned into task-sized blocks, and the centers stay in a DataFrame. Each
pass of ``kmeans`` becomes a single join of blocks and centers across all groups. Converged groups are excluded from
later passes.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    ceil,
    col,
    count,
    explode,
    expr,
    inline,
    posexplode,
)

from wayline.execution import cached, ship_library
from wayline.operators import point_math
from wayline.operators.joins import prepare_lookup_table
from wayline.operators.kmeans import (
    CANDIDATES_PER_CENTER,
    COORDINATE_COLUMNS,
    CONVERGENCE_TOLERANCE,
    START_PASSES,
    deduplicate_points,
    require_valid_k,
)
from wayline.operators.ranking import top_rows_per_group
from wayline.storage import checkpoint

POINTS_PER_BLOCK = 32_768
_VECTOR_LIST_TYPE = pa.list_(pa.list_(pa.float64()))


def fit_kmeans_per_group(
    points: DataFrame,
    group_col: str,
    k: int,
    max_iterations: int,
    seed: int,
    block_size: int = POINTS_PER_BLOCK,
) -> DataFrame:
    """Fit k-means per non-null group and return the center, point count ``n`` and ``cost`` for each ``cid``.

    The result is equivalent to running ``fit_kmeans`` on each group separately.
    """
    require_valid_k(k)
    ship_library(points.sparkSession)
    deduped = deduplicate_points(
        points.filter(col(group_col).isNotNull()),
        COORDINATE_COLUMNS,
        col(group_col).alias("group"),
    )
    block_counts = deduped.groupBy("group").agg(
        ceil(count("*") / block_size).alias("parts")
    )
    with cached(
        _pack_blocks(deduped.join(prepare_lookup_table(block_counts), "group"))
    ) as blocks:
        models = _run_lloyd_iterations(
            blocks, _init_centers(blocks, block_counts, k, seed), max_iterations
        )
    clusters = models.select("group", inline("clusters"))
    result = clusters.selectExpr(
        "group",
        "bigint(cid)",
        "center[0] AS clat",
        "center[1] AS clon",
        "bigint(n)",
        "cost",
    )
    return result.withColumnRenamed("group", group_col)


def _pack_blocks(points: DataFrame) -> DataFrame:
    """Pack the points into one binary ``block`` per ``group`` and ``part``."""

    def pack(table: pa.Table) -> pa.Table:
        return table.select([0, 1])[:1].append_column(
            "block", [[point_math.pack(table.select([2, 3, 4]))]]
        )

    bucketed = points.selectExpr(
        "group", "pmod(xxhash64(x0, x1), parts) AS part", "x0", "x1", "weight"
    )
    return bucketed.groupBy("group", "part").applyInArrow(
        pack, bucketed.schema[:2].add("block", "binary")
    )


def _init_centers(blocks: DataFrame, groups: DataFrame, k: int, seed: int) -> DataFrame:
    """Select each group's initial ``centers`` from candidates sampled across all of its blocks."""
    models = groups.withColumn("centers", array().cast("array<array<double>>"))
    sample_size = CANDIDATES_PER_CENTER * k
    for step in range(START_PASSES):
        sample_fn = partial(point_math.race, winners=sample_size, seed=(seed, step))
        block_samples = _summarize_blocks(blocks, models, sample_fn).select(
            "group", "parts", "values"
        )
        group_samples = top_rows_per_group(
            block_samples, ["group"], ["values"], sample_size
        )
        new_centers = group_samples.selectExpr(
            "group", "parts", "slice(values, 2, 2) AS center"
        )
        candidates = new_centers.union(
            models.select("group", "parts", explode("centers"))
        ).groupBy("group", "parts")
        models = checkpoint(
            candidates.agg(expr("sort_array(collect_list(center)) AS centers"))
        )

    @arrow_udf("array<array<double>>")
    def select_centers(candidate_lists: pa.Array) -> pa.Array:
        centers = [
            point_math.init_kmeans_plus_plus(
                _to_column_matrix(vectors, 3), k, seed
            ).T.tolist()
            for vectors in candidate_lists
        ]
        return pa.array(centers, _VECTOR_LIST_TYPE)

    weighted = expr(
        "transform(clusters, cluster -> cluster.center || array(cluster.n))"
    )
    return _compute_cluster_stats(blocks, models).select(
        "group", "parts", select_centers(weighted).alias("centers")
    )


def _run_lloyd_iterations(
    blocks: DataFrame, models: DataFrame, max_iterations: int
) -> DataFrame:
    """Update each group's centers to their cluster means until convergence or ``max_iterations``."""
    stats = checkpoint(_compute_cluster_stats(blocks, models))
    converged = []
    is_active = array_max("clusters.move") > CONVERGENCE_TOLERANCE
    for _ in range(max_iterations):
        if stats.filter(is_active).isEmpty():
            break
        converged.append(stats.filter(~is_active))
        stats = checkpoint(
            _compute_cluster_stats(
                blocks,
                stats.filter(is_active).selectExpr(
                    "group", "parts", "clusters.mean centers"
                ),
            )
        )
    return reduce(DataFrame.union, converged, stats)


def _compute_cluster_stats(blocks: DataFrame, models: DataFrame) -> DataFrame:
    """Return each group's ``clusters`` sorted by cid, each with its ``mean`` and center-to-mean distance ``move``."""
    partial_sums = _summarize_blocks(blocks, models, point_math.cluster_sums)
    clusters = partial_sums.groupBy(
        "group", "parts", expr("number AS cid"), expr("centers[number] AS center")
    ).agg(
        expr("sum(values[0]) AS n"),
        expr("sum(values[1]) AS cost"),
        expr("sum(values[2]) / greatest(sum(values[0]), 1) AS north"),
        expr("sum(values[3]) / greatest(sum(values[0]), 1) AS east"),
    )
    mean_sql = "array(center[0] + north, center[1] + east)"
    cluster_sql = (
        f"struct(cid, center, n, cost, {mean_sql} AS mean, hypot(north, east) AS move)"
    )
    return clusters.groupBy("group", "parts").agg(
        expr(f"sort_array(collect_list({cluster_sql})) AS clusters")
    )


def _summarize_blocks(
    blocks: DataFrame,
    models: DataFrame,
    summarize: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> DataFrame:
    """Apply ``summarize`` to each block and its group's centers.

    Each column of the resulting matrix becomes a row with its index (``number``) and ``values``.
    """

    @arrow_udf("array<array<double>>")
    def summarize_batch(packed: pa.Array, centers: pa.Array) -> pa.Array:
        summaries = [
            summarize(point_math.unpack(block, 2), _to_column_matrix(vectors, 2))
            for block, vectors in zip(packed, centers)
        ]
        return pa.array(
            [summary.T.tolist() for summary in summaries], _VECTOR_LIST_TYPE
        )

    # Replicate the centers to each part so that the blocks are not shuffled and large groups stay distributed.
    replicas = models.withColumn("part", expr("explode(sequence(0, parts - 1))"))
    summary = posexplode(summarize_batch("block", "centers")).alias("number", "values")
    return blocks.join(replicas.hint("shuffle_hash"), ["group", "part"]).select(
        "group", "parts", "centers", summary
    )


def _to_column_matrix(vectors: pa.ListScalar, dimensions: int) -> np.ndarray:
    return vectors.values.flatten().to_numpy().reshape(-1, dimensions).T
