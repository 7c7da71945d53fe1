"""A property graph backed by two DataFrames and queried with joins and aggregations."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    inline,
    lit,
    posexplode,
    struct,
)

from wayline.sources.schemas import require_columns


@dataclass(frozen=True)
class Graph:
    """Vertices with a unique ``id`` and directed edges from ``src`` to ``dst``. Both may have additional columns.

    Parallel and dangling edges are allowed. Joins use no broadcast hints: Spark broadcasts the vertices when they
    are small, and otherwise shuffles and splits the partitions skewed by high-degree vertices.
    """

    vertices: DataFrame
    edges: DataFrame

    def __post_init__(self) -> None:
        require_columns(self.vertices, "id", table="vertices")
        require_columns(self.edges, "src", "dst", table="edges")

    def sizes(self) -> DataFrame:
        """Return a single row with the ``vertices`` and ``edges`` counts."""
        flags = self.vertices.select(lit(True).alias("is_vertex")).union(
            self.edges.select(lit(False))
        )
        return flags.agg(
            count_if("is_vertex").alias("vertices"),
            count_if(~col("is_vertex")).alias("edges"),
        )

    def filter_edges(self, condition: Column | str) -> Graph:
        """Filter the edges by ``condition``, keeping all vertices."""
        return Graph(self.vertices, self.edges.filter(condition))

    def without_loose_edges(self) -> Graph:
        """Drop dangling edges, whose ``src`` or ``dst`` is missing from the vertices."""
        edges = self.edges
        for endpoint in ("src", "dst"):
            edges = edges.join(
                self.vertices.select(col("id").alias(endpoint)), endpoint, "left_semi"
            )
        return Graph(self.vertices, edges.select(*self.edges.columns))

    def triplets(self) -> DataFrame:
        """Inner-join each edge to its vertices, returning ``src``, ``edge`` and ``dst`` structs."""
        triplets = self.edges.select(struct("*").alias("edge"))
        for endpoint in ("src", "dst"):
            vertices = self.vertices.select(struct("*").alias(endpoint))
            triplets = triplets.join(
                vertices, col("edge")[endpoint] == col(endpoint)["id"]
            )
        return triplets.select("src", "edge", "dst")

    def degrees(self, weight: Column | int = 1) -> DataFrame:
        """Compute ``in_degree``, ``out_degree`` and total ``degree`` for each ``id`` that appears in an edge.

        ``weight`` is the number of edges each row represents.
        """
        endpoints = self.edges.select(
            lit(weight).alias("n"), posexplode(array("src", "dst")).alias("end", "id")
        )
        return endpoints.groupBy("id").agg(
            expr("sum(IF(end = 1, n, 0)) AS in_degree"),
            expr("sum(IF(end = 0, n, 0)) AS out_degree"),
            F.sum("n").alias("degree"),
        )

    def aggregate_messages(
        self,
        *agg_exprs: Column,
        to_src: Column | None = None,
        to_dst: Column | None = None,
    ) -> DataFrame:
        """Send messages along the edges and aggregate them per receiving vertex ``id``.

        ``to_src`` and ``to_dst`` are expressions over a triplet, and ``agg_exprs`` read the ``msg`` column.
        Null messages are dropped, and vertices that receive no messages are omitted.
        """
        outgoing = {
            side: msg
            for side, msg in (("src", to_src), ("dst", to_dst))
            if msg is not None
        }
        if not outgoing:
            raise ValueError("give a message for at least one of to_src and to_dst")
        msg_structs = [
            struct(col(side)["id"].alias("id"), msg.alias("msg"))
            for side, msg in outgoing.items()
        ]
        messages = self.triplets().select(inline(array(*msg_structs)))
        return messages.filter(col("msg").isNotNull()).groupBy("id").agg(*agg_exprs)
