"""Clustering of adjacent cells in an n-dimensional grid, with no limit on the number of clusters."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, struct

from wayline.operators.connectivity import connected_components
from wayline.operators.graph import Graph


def cluster_adjacent_cells(cells: DataFrame) -> DataFrame:
    """Assign each ``cell`` a ``cluster``, identified by the smallest cell in its connected component.

    ``cells`` must be materialized and deduplicated. A cell is a struct of integers or dates, and two cells are
    adjacent if no field differs by more than 1. Each cell looks up only its lexicographically greater neighbors by
    key, so the cost is linear rather than quadratic in the number of cells.
    """
    axes = cells.schema["cell"].dataType.names
    deltas = [
        list(delta)
        for delta in product((-1, 0, 1), repeat=len(axes))
        if delta > (0,) * len(axes)
    ]
    neighbor = struct(
        *[
            (col("cell")[name] + col("step")[axis]).alias(name)
            for axis, name in enumerate(axes)
        ]
    )
    edges = cells.withColumn("step", explode(lit(deltas))).select(
        col("cell").alias("src"), neighbor.alias("dst")
    )
    components = connected_components(Graph(cells.selectExpr("cell AS id"), edges))
    return components.selectExpr("id AS cell", "component AS cluster")
