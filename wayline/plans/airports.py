"""Analyses of the airport and flight graph. Flights are not deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from wayline.domain import network
from wayline.jobs.flight_graph import describe_graph, report_flight_graph
from wayline.operators.connectivity import (
    connected_components,
    shortest_paths,
    two_step_paths,
)
from wayline.operators.graph import Graph
from wayline.operators.pagerank import pagerank, pagerank_steps
from wayline.operators.ranking import with_position
from wayline.plans.replay import ReplayWorkspace
from wayline.sources.tables import read_table, table_path
from wayline.storage import checkpoint, create_scratch_folder


def flight_graph_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the graph job end to end on raw flight and airport JSON files and return its ranked report."""
    workspace = ReplayWorkspace(spark, data_dir)
    airports_dir = workspace.folder("airports")
    workspace.table("airports").write.json(airports_dir)
    return report_flight_graph(
        spark, workspace.files("flight_lines"), airports_dir, workspace.output
    )["report"]


def graph_overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the overview job on the airport and flight tables and return all routes ranked by distance."""
    airports_path = table_path(data_dir, "airports")
    flights_path = table_path(data_dir, "flights")
    return describe_graph(
        spark, airports_path, flights_path, create_scratch_folder(spark, "overview")
    )["routes"]


def graph_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null or unknown endpoints, self-loops, duplicate IDs and isolated airports."""
    return network.find_integrity_issues(_load_flight_graph(spark, data_dir))


def long_flight_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges for flights longer than 1000 miles."""
    return (
        _load_flight_graph(spark, data_dir).filter_edges(network.is_long_flight()).edges
    )


def flight_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight between known airports with its origin and destination airport records."""
    return _load_flight_graph(spark, data_dir).triplets()


def longest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four longest routes with their origin and destination cities."""
    graph = _load_route_graph(spark, data_dir)
    routes = network.longest(graph.edges)
    for endpoint in ("src", "dst"):
        routes = routes.join(
            graph.vertices.selectExpr(f"id AS {endpoint}", f"city AS {endpoint}_city"),
            endpoint,
            "left",
        )
    return routes.select("pos", "src", "dst", "max_dist", "src_city", "dst_city")


def route_avg_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all routes by mean departure delay."""
    return network.rank_routes_by_delay(_load_route_graph(spark, data_dir).edges)


def hourly_avg_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank scheduled departure hours by mean delay."""
    hours = network.rank_hours_by_delay(
        network.as_edges(read_table(spark, data_dir, "flights"))
    )
    return hours.withColumn("pos", col("pos").cast("int"))


def airport_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-degree, out-degree and total degree per airport code, with a rank for each."""
    return network.rank_airports_by_degree(_load_route_graph(spark, data_dir))


def airport_avg_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airports by the mean departure delay of their flights to known airports."""
    return with_position(
        network.aggregate_departure_delays(_load_route_graph(spark, data_dir)),
        [desc("avgdelay"), "id"],
    )


def neighbor_delay_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean delay of each airport and of its upstream and downstream neighbors."""
    return network.aggregate_neighbor_delays(
        _materialize_route_graph(spark, data_dir, "flights", "delays", "delay_sum")
    )


def state_pair_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flight count, route count, mean delay and maximum distance by origin and destination state."""
    return network.aggregate_state_traffic(_load_route_graph(spark, data_dir))


def airport_pagerank_one_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank after one iteration, with a reset probability of 0.15."""
    graph = _load_route_graph(spark, data_dir)
    return pagerank_steps(graph, col("flights"), steps=1).select(
        "id", "city", "pagerank"
    )


def airport_pagerank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank centrality to within 0.01% relative error."""
    return pagerank(
        _load_route_graph(spark, data_dir), col("flights"), relative_error=1e-4
    )


def airport_hops_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest path lengths, in legs and in miles, from the airport with the most departures to all others."""
    graph = _materialize_route_graph(spark, data_dir, "flights", "min_dist")
    return shortest_paths(
        graph,
        network.find_busiest_origin(graph),
        {"legs": lit(1), "miles": col("min_dist")},
    )


def airport_one_stop_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return airport pairs connected by one stop but no direct flight, with the shortest connection for each."""
    connections = two_step_paths(_load_route_graph(spark, data_dir), col("min_dist"))
    return connections.toDF("src", "dst", "stops", "best_stop", "miles")


def airport_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each airport with the minimum ID and size of its connected component."""
    return connected_components(_load_route_graph(spark, data_dir))


def _load_flight_graph(spark: SparkSession, data_dir: str) -> Graph:
    edges = network.as_edges(read_table(spark, data_dir, "flights")).select(
        *network.EDGE_COLUMNS
    )
    return Graph(read_table(spark, data_dir, "airports"), edges)


def _load_route_graph(spark: SparkSession, data_dir: str) -> Graph:
    graph = _load_flight_graph(spark, data_dir)
    return Graph(graph.vertices, network.aggregate_routes(graph.edges))


def _materialize_route_graph(spark: SparkSession, data_dir: str, *totals: str) -> Graph:
    """Build the graph of routes between known airports, checkpointing the edges to avoid rescanning flights."""
    graph = _load_route_graph(spark, data_dir).without_loose_edges()
    return Graph(graph.vertices, checkpoint(graph.edges.select("src", "dst", *totals)))
