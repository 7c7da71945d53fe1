"""Reports on the graph of airports and flights."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    expr,
    from_json,
    trim,
    when,
)
from pyspark.sql.types import StructType

from wayline.domain import network
from wayline.execution import create_local_df
from wayline.functions.numeric import finite
from wayline.jobs.ingest import ingest_files
from wayline.operators.graph import Graph
from wayline.operators.ranking import top_rows, with_position
from wayline.sources.feeds import BAD, FLIGHT_FEED, SKIPPED, VALID
from wayline.sources.files import scan_text
from wayline.sources.json_lines import parse_json
from wayline.sources.schemas import require_columns
from wayline.storage import checkpoint, write_tables

NUM_BUSIEST_AIRPORTS = 3


def report_flight_graph(
    spark: SparkSession, flight_folder: str, airport_folder: str, output_folder: str
) -> dict[str, DataFrame]:
    """Report graph size, longest routes, mean delays and degrees from JSON Lines files of flights and airports.

    Airports are read with an inferred schema and registered as the temp view ``airports``. The ``report`` and the
    rejected records are written to ``output_folder`` and returned, keyed by table name.
    """
    tables = ingest_files(spark, FLIGHT_FEED, flight_folder, output_folder)
    edges = network.as_edges(tables["records"])
    airports, airport_lines = _read_airports(spark, airport_folder)
    airports.createOrReplaceTempView("airports")
    graph = Graph(airports, checkpoint(network.aggregate_routes(edges, "crsdephour")))
    entries = reduce(DataFrame.union, _build_report_sections(graph)).filter(
        col("amount").isNotNull()
    )
    ranked = with_position(
        entries, [desc("amount"), "hour", "key1", "key2"], by=["section"]
    )
    reports = {
        "bad_airport_lines": airport_lines.filter(col("status") == BAD).select(
            "path", "line"
        ),
        "airport_line_counts": airport_lines.groupBy("status").count(),
        "edges_without_end": edges.filter(~network.has_both_ends()),
        "edge_counts": edges.groupBy(
            network.has_both_ends().alias("has_both_ends")
        ).count(),
        "report": ranked.select("section", "pos", "key1", "key2", "amount"),
    }
    return tables | write_tables(reports, output_folder)


def describe_graph(
    spark: SparkSession, vertex_table: str, edge_table: str, output_folder: str
) -> dict[str, DataFrame]:
    """Summarise a graph stored as Parquet vertex and edge tables. The edge table may also be a flight table.

    Writes and returns ``sizes``, ``long_edges``, ``triplets``, ``triplet_schema`` and ranked ``routes``.
    """
    vertices = _select_existing_columns(spark.read.parquet(vertex_table), "id", "city")
    edges = _select_existing_columns(
        network.as_edges(spark.read.parquet(edge_table)), *network.EDGE_COLUMNS
    )
    require_columns(edges, "src", "dst", "dist", table="edges")
    graph = Graph(vertices, edges).filter_edges(network.has_both_ends())
    triplets = graph.triplets()
    outputs = {
        "sizes": graph.sizes(),
        "long_edges": graph.filter_edges(network.is_long_flight()).edges,
        "triplets": triplets,
        "triplet_schema": create_local_df(
            spark, triplets.dtypes, "column_name string, data_type string"
        ),
        "routes": _rank_routes_by_distance(graph),
    }
    return write_tables(outputs, output_folder)


def _read_airports(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Return the airports with all inferred fields, and each line's ``status``. Lines without an ``id`` are bad."""
    key_schema = StructType.fromDDL("id string")
    inferred = spark.read.json(
        folder, columnNameOfCorruptRecord="_damage", recursiveFileLookup=True
    ).schema
    schema = StructType(
        [
            *key_schema,
            *[
                field
                for field in inferred
                if field.name.lower() not in ("id", "_damage")
            ],
        ]
    )
    status = (
        when(expr("is_record AND id IS NOT NULL"), VALID)
        .when(trim("line") == "", SKIPPED)
        .otherwise(BAD)
    )
    lines = checkpoint(
        parse_json(scan_text(spark.read, folder), key_schema).select(
            "path", "line", status.alias("status")
        )
    )
    airports = lines.filter(col("status") == VALID).select(
        from_json("line", schema).alias("airport")
    )
    return airports.select("airport.*"), lines


def _build_report_sections(graph: Graph) -> list[DataFrame]:
    """Build one DataFrame per report section from a graph whose edges are aggregated by route and hour."""
    routes = graph.edges
    degrees = graph.degrees(col("flights"))
    delay = network.mean_delay().alias("delay")
    return [
        _build_section("airports", graph.vertices, "count(*)"),
        _build_section("flights", routes, "nvl(sum(flights), 0)"),
        _build_section("longest", network.longest(routes), "max_dist", "src", "dst"),
        _build_section(
            "hour_delay",
            routes.filter(col("crsdephour").isNotNull())
            .groupBy("crsdephour")
            .agg(delay),
            "delay",
            "crsdephour",
            hour="crsdephour",
        ),
        _build_section(
            "route_delay",
            routes.groupBy("src", "dst").agg(delay),
            "delay",
            "src",
            "dst",
        ),
        *[
            _build_section(
                name,
                top_rows(
                    degrees.filter(col(name) > 0),
                    [desc(name), "id"],
                    NUM_BUSIEST_AIRPORTS,
                ),
                name,
                "id",
            )
            for name in ("in_degree", "out_degree")
        ],
        _build_section("degree", degrees, "degree", "id"),
        _build_section(
            "airport_delay", network.aggregate_departure_delays(graph), "avgdelay", "id"
        ),
    ]


def _build_section(
    name: str,
    df: DataFrame,
    amount: str,
    key1: str = "NULL",
    key2: str = "NULL",
    hour: str = "NULL",
) -> DataFrame:
    return df.selectExpr(
        f"'{name}' AS section",
        f"string({key1}) AS key1",
        f"string({key2}) AS key2",
        f"int({hour}) AS hour",
        f"double({amount}) AS amount",
    )


def _rank_routes_by_distance(graph: Graph) -> DataFrame:
    routes = graph.edges.groupBy("src", "dst").agg(
        count("*").alias("edges"),
        count_if(network.is_long_flight()).alias("long_edges"),
        F.max(finite("dist")).alias("max_dist"),
    )
    for endpoint in ("src", "dst"):
        routes = routes.join(
            graph.vertices.selectExpr(f"id AS {endpoint}", f"true AS has_{endpoint}"),
            endpoint,
            "left",
        )
    route_stats = routes.selectExpr(
        "src",
        "dst",
        "edges",
        "long_edges",
        "IF(has_src AND has_dst, edges, 0) AS triplets",
        "max_dist",
    )
    return with_position(route_stats, [desc_nulls_last("max_dist"), "src", "dst"])


def _select_existing_columns(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(*[name for name in columns if name in df.columns])
