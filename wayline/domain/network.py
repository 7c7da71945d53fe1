"""Flight network analysis, with airports as vertices and flights as edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    desc,
    desc_nulls_last,
    expr,
    lit,
    struct,
    try_divide,
    when,
)

from wayline.functions.numeric import finite, is_finite
from wayline.operators.graph import Graph
from wayline.operators.ranking import top_rows, with_position

EDGE_COLUMN_MAPPING = {"_id": "id", "origin": "src", "dest": "dst", "depdelay": "delay"}
EDGE_COLUMNS = ("id", "src", "dst", "dist", "delay")
LONG_FLIGHT_MILES = 1000


def as_edges(flights: DataFrame) -> DataFrame:
    """Rename flight columns to match the edge schema."""
    return flights.withColumnsRenamed(EDGE_COLUMN_MAPPING)


def has_both_ends() -> Column:
    """Return a predicate for edges with non-null ``src`` and ``dst``, which need not be known airports."""
    return col("src").isNotNull() & col("dst").isNotNull()


def is_long_flight() -> Column:
    """Return a predicate for edges with a finite distance over 1000 miles."""
    return (col("dist") > LONG_FLIGHT_MILES) & is_finite("dist")


def aggregate_routes(edges: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate flights into one edge per route and ``extra_keys``, with metrics that can be rolled up further.

    There are far fewer routes than flights, so graph queries start here: flights are scanned once and partially
    aggregated before the shuffle, and joins avoid the skew of flights at hubs. Spark prunes unused aggregates.
    """
    delay, dist = finite("delay"), finite("dist")
    return (
        edges.filter(has_both_ends())
        .groupBy("src", "dst", *extra_keys)
        .agg(
            count("*").alias("flights"),
            count(delay).alias("delays"),
            F.sum(delay).alias("delay_sum"),
            F.max(dist).alias("max_dist"),
            F.min(when(dist >= 0, dist)).alias("min_dist"),
        )
    )


def mean_delay(prefix: str = "") -> Column:
    """Return an aggregate expression for the mean flight delay from route totals; null if there are no delay values."""
    return try_divide(F.sum(f"{prefix}delay_sum"), F.sum(f"{prefix}delays"))


def longest(routes: DataFrame, k: int = 4) -> DataFrame:
    """Return the top ``k`` routes by ``max_dist``."""
    distances = routes.groupBy("src", "dst").agg(F.max("max_dist").alias("max_dist"))
    return top_rows(
        distances.filter(col("max_dist").isNotNull()),
        [desc("max_dist"), "src", "dst"],
        k,
    )


def aggregate_departure_delays(route_graph: Graph) -> DataFrame:
    """Compute the count (``messages``) and mean (``avgdelay``) of departure delay values per airport ``id``."""
    delays = when(col("edge.delays") > 0, struct("edge.delays", "edge.delay_sum"))
    return route_graph.aggregate_messages(
        F.sum("msg.delays").alias("messages"),
        mean_delay("msg.").alias("avgdelay"),
        to_src=delays,
    )


def rank_routes_by_delay(routes: DataFrame) -> DataFrame:
    """Return ``flights`` and ``avg_delay`` per route, ranked by descending average delay."""
    means = routes.select(
        "src", "dst", "flights", try_divide("delay_sum", "delays").alias("avg_delay")
    )
    return with_position(means, [desc_nulls_last("avg_delay"), "src", "dst"])


def rank_hours_by_delay(edges: DataFrame) -> DataFrame:
    """Return ``flights`` and ``avg_delay`` per scheduled departure hour, ranked by descending average delay."""
    hours = edges.groupBy("crsdephour").agg(
        count("*").alias("flights"), avg(finite("delay")).alias("avg_delay")
    )
    return with_position(
        hours, [desc_nulls_last("avg_delay"), asc_nulls_last("crsdephour")]
    )


def rank_airports_by_degree(route_graph: Graph) -> DataFrame:
    """Rank airports by flight-weighted in-degree, out-degree and total degree, using one sort for all three."""
    rank_cols = {"in_degree": "in_pos", "out_degree": "out_pos", "degree": "degree_pos"}
    degrees = route_graph.degrees(col("flights")).unpivot(
        "id", list(rank_cols), "kind", "n"
    )
    ranked = with_position(degrees, [desc("n"), "id"], by=["kind"])
    return ranked.groupBy("id").agg(
        *[F.max(when(col("kind") == kind, col("n"))).alias(kind) for kind in rank_cols],
        *[
            F.max(when(col("kind") == kind, col("pos"))).alias(name)
            for kind, name in rank_cols.items()
        ],
    )


def aggregate_neighbor_delays(route_graph: Graph) -> DataFrame:
    """Compute each airport's mean departure delay (``own_delay``) and average it over inbound and outbound neighbors.

    ``upstream_delay`` and ``downstream_delay`` are weighted by flight count, so busy routes contribute more.
    """
    airport_delays = aggregate_departure_delays(route_graph).selectExpr(
        "id", "avgdelay AS own_delay"
    )
    delay_graph = Graph(
        route_graph.vertices.select("id").join(airport_delays, "id", "left"),
        route_graph.edges,
    )

    def build_message(sender: str) -> Column:
        delay = col(f"{sender}.own_delay")
        return when(
            delay.isNotNull(),
            struct(lit(sender).alias("sender"), "edge.flights", delay.alias("delay")),
        )

    def weighted_mean(sender: str) -> Column:
        flights = when(col("msg.sender") == sender, col("msg.flights"))
        return F.sum(flights * col("msg.delay")) / F.sum(flights)

    means = weighted_mean("src").alias("upstream_delay"), weighted_mean("dst").alias(
        "downstream_delay"
    )
    neighbor_delays = delay_graph.aggregate_messages(
        *means, to_dst=build_message("src"), to_src=build_message("dst")
    )
    return delay_graph.vertices.join(neighbor_delays, "id", "left")


def aggregate_state_traffic(route_graph: Graph) -> DataFrame:
    """Compute flight count, route count, mean delay and maximum distance per origin and destination state."""
    states = col("src.state").alias("src_state"), col("dst.state").alias("dst_state")
    return (
        route_graph.triplets()
        .groupBy(*states)
        .agg(
            F.sum("edge.flights").alias("flights"),
            count("*").alias("routes"),
            mean_delay("edge.").alias("avg_delay"),
            F.max("edge.max_dist").alias("max_dist"),
        )
    )


def find_busiest_origin(route_graph: Graph) -> str | None:
    """Return the airport with the most departures, breaking ties by lowest id, or None if there are no airports."""
    departures = route_graph.edges.selectExpr("src AS id", "flights").union(
        route_graph.vertices.selectExpr("id", "0")
    )
    busiest = (
        departures.groupBy("id")
        .agg(F.sum("flights").alias("n"))
        .orderBy(desc("n"), "id")
        .first()
    )
    return busiest.id if busiest else None


def find_integrity_issues(graph: Graph) -> DataFrame:
    """Return each integrity ``problem`` in a flight graph, with its ``subject`` and the number of affected ``edges``.

    Checks for null or unknown endpoints, self-loops, duplicate flight ids and airports without flights.
    """
    routes = graph.edges.groupBy("src", "dst").agg(count("*").alias("n"))
    endpoints = routes.selectExpr(
        "stack(2, src, n, 0L, IF(src = dst, n, 0), dst, 0L, n, 0L) AS (code, leaving, arriving, loops)"
    )
    codes = endpoints.unionByName(
        graph.vertices.selectExpr("id AS code", "1 AS listed"), allowMissingColumns=True
    )
    totals = [
        expr(f"nvl(sum({name}), 0) AS {name}")
        for name in ("leaving", "arriving", "loops", "listed")
    ]
    airport_issues = codes.groupBy("code").agg(*totals).selectExpr("""stack(6,
            'null_end',        'origin', leaving,  code IS NULL AND leaving > 0,
            'null_end',        'dest',   arriving, code IS NULL AND arriving > 0,
            'unlisted_origin', code,     leaving,  code IS NOT NULL AND listed = 0 AND leaving > 0,
            'unlisted_dest',   code,     arriving, code IS NOT NULL AND listed = 0 AND arriving > 0,
            'self_loop',       code,     loops,    loops > 0,
            'isolated',        code,     0L,       leaving + arriving = 0
        ) AS (problem, subject, edges, occurs)""")
    id_counts = graph.edges.filter(col("id").isNotNull()).groupBy("id").count()
    id_issues = id_counts.selectExpr("'repeated_id'", "id", "count", "count > 1")
    return airport_issues.union(id_issues).filter("occurs").drop("occurs")
