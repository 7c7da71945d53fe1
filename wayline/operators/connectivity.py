"""Graph reachability: shortest paths and connected components, with no limit on path length.

Dangling edges (those with an endpoint missing from the vertices) are ignored.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, expr, min_by, when

from wayline.operators.graph import Graph
from wayline.operators.joins import fits_broadcast, prepare_lookup_table
from wayline.operators.supersteps import sending_along
from wayline.storage import checkpoint, materialize

PATHS_PER_SALT_BUCKET = 1_000_000


def shortest_paths(
    graph: Graph, source: object, weights: Mapping[str, Column]
) -> DataFrame:
    """Return each ``id`` with its distance from ``source`` for each named edge weight, or null if unreachable.

    Weights must be non-negative. An edge with a null weight is skipped for that metric. In each superstep, only
    vertices whose distance just improved send messages to their neighbors.
    """
    edge_weights = [weight.alias(f"edge_{name}") for name, weight in weights.items()]
    is_source = col("id").eqNullSafe(source)
    initial_distances = [when(is_source, 0).alias(name) for name in weights]
    state = graph.vertices.select(
        "id", *initial_distances, is_source.alias("is_nearer")
    )
    has_improved = " OR ".join(
        f"min({name}) IS DISTINCT FROM min({name}) FILTER (WHERE is_own)"
        for name in weights
    )
    agg_exprs = [
        *[F.min(name).alias(name) for name in weights],
        expr(has_improved).alias("is_nearer"),
    ]
    with sending_along(
        graph.without_loose_edges().edges.select("src", "dst", *edge_weights)
    ) as send:
        while True:
            candidate_distances = [
                f"{name} + edge_{name} AS {name}" for name in weights
            ]
            messages = send(state.filter("is_nearer")).selectExpr(
                "id", *candidate_distances, "false AS is_own"
            )
            state = checkpoint(
                messages.union(state.selectExpr("id", *weights, "true"))
                .groupBy("id")
                .agg(*agg_exprs)
            )
            if state.filter("is_nearer").isEmpty():
                return state.drop("is_nearer")


def two_step_paths(graph: Graph, weight: Column) -> DataFrame:
    """Find pairs of distinct vertices ``src`` and ``dst`` connected by a two-hop path but no direct edge.

    Parallel edges are deduplicated, keeping the shortest. ``middles`` counts the intermediate vertices. ``middle``
    and ``length`` describe the shortest path with two non-null weights, with ties broken by lowest intermediate ID.
    The join is salted to spread paths through high-degree vertices across tasks.
    """
    non_loop_edges = graph.without_loose_edges().edges.filter("src != dst")
    edges = checkpoint(
        non_loop_edges.groupBy("src", "dst").agg(F.min(weight).alias("length"))
    )
    num_salts = f"least(ceil(double(in_degree) * out_degree / {PATHS_PER_SALT_BUCKET}), in_degree) AS lanes"
    salts = prepare_lookup_table(
        Graph(graph.vertices, edges)
        .degrees()
        .selectExpr("id AS middle", num_salts)
        .filter("lanes > 0")
    )
    hop1 = (
        edges.toDF("src", "middle", "first")
        .join(salts, "middle")
        .selectExpr("*", "pmod(hash(src), lanes) lane")
    )
    hop2 = edges.toDF("middle", "dst", "second").join(salts, "middle")
    replicas = hop2.selectExpr(
        "middle", "dst", "second", "explode(sequence(0, lanes - 1)) AS lane"
    )
    # Repartition explicitly, or Spark would coalesce these small inputs into a few tasks despite the join's fan-out.
    salted = hop1.repartition(
        graph.edges.sparkSession.sparkContext.defaultParallelism, "middle", "lane"
    )
    paths = (
        salted.join(replicas, ["middle", "lane"])
        .filter("src != dst")
        .withColumn("length", expr("first + second"))
    )
    shortest = expr(
        "min(struct(length, middle)) FILTER (WHERE length IS NOT NULL) AS shortest"
    )
    pairs = paths.groupBy("src", "dst").agg(count("*").alias("middles"), shortest)
    indirect_pairs = pairs.join(edges, ["src", "dst"], "left_anti")
    return indirect_pairs.select(
        "src", "dst", "middles", "shortest.middle", "shortest.length"
    )


def connected_components(graph: Graph) -> DataFrame:
    """Return each ``id`` with its ``component`` (lowest member ID) and ``component_size``, ignoring edge direction."""
    labels = component_labels(graph.without_loose_edges().edges)
    labeled_vertices = graph.vertices.select("id").join(labels, "id", "left")
    members = checkpoint(labeled_vertices.selectExpr("id", "nvl(label, id) AS label"))
    components = members.groupBy("label").agg(
        F.min("id").alias("component"), count("*").alias("component_size")
    )
    return members.join(prepare_lookup_table(components), "label").drop("label")


def component_labels(edges: DataFrame) -> DataFrame:
    """Return each ``id`` connected to another vertex, with its component's representative ID as ``label``.

    Uses randomized contraction: in each phase, every vertex follows minimum-hash pointers for a few hops, and
    vertices that reach the same target are merged. The hash is reseeded every phase, so a chain shrinks by a constant
    factor regardless of its IDs. The number of phases is therefore logarithmic in the chain length, and each phase
    has fewer edges than the last.
    """
    # Materialize the edges as tables so that Spark uses their actual size. A checkpoint would keep the join size
    # estimate, a product whose digit count multiplies every phase until query planning runs out of memory.
    active_edges = materialize(_to_undirected(edges), "links")
    phases = []
    storage = _StorageStrategy(is_small=False)
    while not active_edges.isEmpty():
        # A phase's mapping has at most two rows per edge, and the edge count only decreases.
        storage = _StorageStrategy(
            storage.is_small or fits_broadcast(active_edges.union(active_edges))
        )
        parents = checkpoint(
            storage.packed(_map_to_min_hash_neighbor(active_edges, seed=len(phases)))
        )
        parent_lookup = storage.as_lookup(parents)
        mapping = checkpoint(
            _relabel_vertices(
                _relabel_vertices(parents, "new", parent_lookup), "new", parent_lookup
            )
        )
        lookup = storage.as_lookup(mapping)
        contracted = _to_undirected(
            _relabel_vertices(
                _relabel_vertices(active_edges, "src", lookup), "dst", lookup
            )
        )
        active_edges = materialize(storage.packed(contracted), "links")
        phases.append((mapping, storage))
    labels = label_lookup = active_edges.selectExpr("src AS old", "src AS new").limit(0)
    for mapping, storage in reversed(phases):
        labels = _relabel_vertices(mapping, "new", label_lookup)
        label_lookup = storage.as_lookup(labels)
    return labels.selectExpr("old AS id", "new AS label")


class _StorageStrategy(NamedTuple):
    """Partitioning and join strategy for a phase. Broadcast-sized tables need at most one task per core."""

    is_small: bool

    def packed(self, df: DataFrame) -> DataFrame:
        return (
            df.coalesce(df.sparkSession.sparkContext.defaultParallelism)
            if self.is_small
            else df
        )

    def as_lookup(self, df: DataFrame) -> DataFrame:
        return broadcast(df) if self.is_small else df


def _to_undirected(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("src != dst")
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )


def _map_to_min_hash_neighbor(edges: DataFrame, seed: int) -> DataFrame:
    """Map each endpoint (``old``) to the vertex with the lowest hash among itself and its neighbors (``new``)."""
    min_endpoint = f"least(struct(xxhash64({seed}, src) hash, src id), struct(xxhash64({seed}, dst) hash, dst id))"
    endpoints = edges.selectExpr(
        "explode(array(src, dst)) AS old", f"{min_endpoint} AS lower"
    )
    return endpoints.groupBy("old").agg(min_by("lower.id", "lower.hash").alias("new"))


def _relabel_vertices(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = df.join(mapping.toDF("_old", "_new"), col(column) == col("_old"), "left")
    return joined.withColumn(column, coalesce("_new", column)).drop("_old", "_new")
