"""End-to-end tests for the batch jobs' return values and written output."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from tests import brute_force
from tests.brute_force import (
    extract_centers,
    group_rows_by,
    has_converged,
    is_within_sampling_error,
    extract_points,
)
from tests.odd_tables import TABLES
from tests.support import (
    assert_same_rows,
    records,
    run_sql,
    write_parquet_tables,
    write_text_files,
)
from wayline.jobs import clustering, flight_delay, flight_graph, ingest
from wayline.operators.centers import Centers
from wayline.plans import deliveries, fires, pickups, shared_sql
from wayline.sources.feeds import FIRE_FEED
from wayline.sources.schemas import SchemaMismatch
from wayline.sources.tables import table_path

BOM = "\ufeff"
COMPLETE_FLIGHTS_SQL = shared_sql.USABLE_FLIGHTS.replace(
    "FROM flights", f"FROM {shared_sql.VALID_FLIGHT_LINES}"
)


def assert_nearest_centers(rows: list[dict]) -> None:
    centers = extract_centers(rows)
    assert all(
        row["cid"] == brute_force.find_nearest_center((row["lat"], row["lon"]), centers)
        for row in rows
    )


def test_ingest_accounts_for_every_line_and_is_idempotent(spark, odd_dir, tmp_path):
    input_dir = write_text_files(tmp_path / "in", TABLES["fire_lines"])
    output_dir = f"{tmp_path}/out"
    for _ in range(2):
        ingest.ingest_files(spark, FIRE_FEED, input_dir, output_dir)
    valid_sql = f"SELECT * EXCLUDE (line_no) FROM {shared_sql.VALID_FIRE_LINES}"
    quarantine_sql = f"SELECT file_name, line_no, line FROM fire_lines NATURAL JOIN {shared_sql.FIRE_LINES} WHERE status = 'bad'"
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/records"), run_sql(odd_dir, valid_sql)
    )
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/quarantine"), run_sql(odd_dir, quarantine_sql)
    )
    counts_df = spark.read.parquet(f"{output_dir}/line_counts").select(
        "file_name", "total_lines"
    )
    assert_same_rows(
        counts_df, Counter(row["file_name"] for row in TABLES["fire_lines"]).items()
    )


def test_ingest_and_quality_report_handle_bom_consistently(spark, tmp_path):
    line = "2025-07-01 10:00:00,40.7,-73.9,B1"
    lines = [
        {"file_name": "a.csv", "line_no": line_no, "line": text}
        for line_no, text in [(1, BOM + line), (2, line)]
    ]
    data_dir = write_parquet_tables(
        tmp_path, {"pickup_lines": lines, "flight_lines": [], "fire_lines": []}
    )
    report = deliveries.delivery_quality_report(spark, data_dir).first()
    assert (
        deliveries.pickup_csv_ingest(spark, data_dir).count()
        == report.valid_lines
        == report.bad_lines
        == 1
    )


def test_record_check_splits_all_rows_into_passing_and_failing(
    spark, odd_dir, tmp_path
):
    tables = ingest.check_flight_records(
        spark, table_path(odd_dir, "flights"), str(tmp_path)
    )
    assert_same_rows(
        tables["passing"].union(tables["failing"].drop("failed_columns")),
        TABLES["flights"],
    )
    with pytest.raises(SchemaMismatch, match="carrier is missing"):
        ingest.check_flight_records(
            spark, table_path(odd_dir, "delay_scores"), str(tmp_path)
        )


def test_preprocessing_jobs_report_dropped_row_counts(spark, odd_dir, tmp_path):
    flights_path = table_path(odd_dir, "flights")
    feature_tables = flight_delay.build_feature_vectors(
        spark, flights_path, str(tmp_path)
    )
    complete_count = feature_tables["vectors"].count()
    assert feature_tables["flight_counts"].collect() == [
        (complete_count, len(TABLES["flights"]) - complete_count)
    ]

    balanced_tables = flight_delay.balance_classes(spark, flights_path, str(tmp_path))
    input_counts = Counter(
        row["depdelay"] >= 15
        for row in TABLES["flights"]
        if brute_force.is_finite(row["depdelay"])
    )
    sample_counts = Counter(row.delayed for row in balanced_tables["sample"].collect())
    assert_same_rows(
        balanced_tables["class_counts"],
        [
            (delayed, input_counts[delayed], sample_counts[delayed])
            for delayed in (0, 1)
        ],
    )


def test_pickup_job_clusters_all_pickups_with_coordinates(spark, odd_dir):
    result_df = pickups.pickup_cluster_job(spark, odd_dir)
    expected_sql = f"SELECT dt, lat, lon, base FROM {shared_sql.VALID_PICKUP_LINES} WHERE lat + lon IS NOT NULL"
    assert_same_rows(
        result_df.select("dt", "lat", "lon", "base"), run_sql(odd_dir, expected_sql)
    )
    rows = records(result_df)
    assert sorted(extract_centers(rows)) == list(range(20)) and has_converged(
        extract_points(rows), extract_centers(rows)
    )
    assert_nearest_centers(rows)


def test_pickup_job_reports_and_saved_model_match_clustered_rows(spark, tmp_path):
    input_dir = write_text_files(tmp_path / "in", TABLES["pickup_lines"])
    model_dir = f"{tmp_path}/model"
    tables = clustering.cluster_pickups(
        spark, input_dir, model_dir, f"{tmp_path}/out", rush_clusters=[0, 2]
    )
    rows = records(spark.table("clustered_pickups"))
    hourly_counts = Counter((row["dt"].hour, row["cid"]) for row in rows if row["dt"])
    rush_hour_counts = [
        (hr, cid, n)
        for (hr, cid), n in hourly_counts.items()
        if cid in (0, 2) and (6 <= hr <= 9 or 16 <= hr <= 19)
    ]
    assert_same_rows(
        tables["by_cluster"].drop("pos"), Counter(row["cid"] for row in rows).items()
    )
    assert_same_rows(
        tables["by_hour"], Counter(row["dt"] and row["dt"].hour for row in rows).items()
    )
    assert_same_rows(
        tables["busiest_hours"].select("pickups"),
        [n for _, n in hourly_counts.most_common(5)],
    )
    assert_same_rows(tables["rush_hours"].drop("rush"), rush_hour_counts)
    assert_same_rows(
        tables["pickup_counts"],
        [(True, len(rows)), (False, tables["pickups_without_place"].count())],
    )
    assert_same_rows(tables["cluster_centers"], extract_centers(rows).items())
    assert_same_rows(Centers.load(spark, model_dir).rows, extract_centers(rows).items())


def test_fire_job_assigns_clusters_to_in_region_detections_and_lookup_point(
    spark, odd_dir
):
    result_df = fires.fire_cluster_job(spark, odd_dir)
    in_region_sql = f"SELECT fire_id, lat, lon FROM {shared_sql.VALID_FIRE_LINES} WHERE {shared_sql.IN_REGION}"
    assert_same_rows(
        result_df.select("fire_id", "lat", "lon"),
        [*run_sql(odd_dir, in_region_sql), (None, 42.3, -112.2)],
    )
    rows = records(result_df)
    train_rows, lookup_rows = map(group_rows_by(rows, "side").get, ["train", "lookup"])
    assert len(lookup_rows) == 1 and is_within_sampling_error(
        len(train_rows), len(rows), 0.7
    )
    assert len(extract_centers(train_rows)) == 400 and has_converged(
        extract_points(train_rows), extract_centers(train_rows)
    )
    assert_nearest_centers(rows)


@pytest.mark.parametrize(
    "plan",
    [
        fires.fire_cluster_job,
        pickups.pickup_cluster_job,
        pickups.pickup_kmeans_per_base,
    ],
)
def test_empty_input_produces_no_clusters(spark, empty_dir, plan):
    assert plan(spark, empty_dir).isEmpty()


def test_graph_job_infers_airport_schema(spark, tmp_path):
    airports = [{"id": code, "City": f"{code} town"} for code in ("X", "Y")]
    flight = {"origin": "X", "dest": "Y", "dist": 5, "depdelay": 7}
    (tmp_path / "airports.json").write_text("\n".join(map(json.dumps, airports)))
    (tmp_path / "flights.json").write_text(
        "\n".join([json.dumps(flight), '{"origin": "X"}'])
    )
    input_paths = f"{tmp_path}/flights.json", f"{tmp_path}/airports.json"
    tables = flight_graph.report_flight_graph(spark, *input_paths, f"{tmp_path}/out")
    assert spark.sql("SELECT City FROM airports WHERE id = 'Y'").collect() == [
        ("Y town",)
    ]
    assert tables["report"].filter("section = 'airport_delay'").collect() == [
        ("airport_delay", 1, "X", None, 7.0)
    ]
    assert_same_rows(tables["edge_counts"], [(True, 1), (False, 1)])


@pytest.mark.parametrize(
    ("lines", "airports", "bad"),
    [
        (
            [
                '{"id": "X"}',
                '{"id": "Y"}',
                "",
                '{"id": "Z", "City": "cut o',
                '{"City": "no id"}',
                "[]",
            ],
            2,
            3,
        ),
        ([], 0, 0),
    ],
)
def test_graph_job_quarantines_malformed_airport_records(
    spark, tmp_path, lines, airports, bad
):
    (tmp_path / "airports.json").write_text("\n".join(lines))
    (tmp_path / "flights.json").write_text('{"origin": "X", "dest": "Y"}')
    input_paths = f"{tmp_path}/flights.json", f"{tmp_path}/airports.json"
    tables = flight_graph.report_flight_graph(spark, *input_paths, f"{tmp_path}/out")
    assert tables["report"].filter("section = 'airports'").first().amount == airports
    assert (
        tables["bad_airport_lines"].count()
        == dict(tables["airport_line_counts"].collect()).get("bad", 0)
        == bad
    )


def test_graph_overview_table_counts_match_route_totals(spark, odd_dir, tmp_path):
    vertices_path = table_path(odd_dir, "airports")
    edges_path = table_path(odd_dir, "flights")
    tables = flight_graph.describe_graph(
        spark, vertices_path, edges_path, str(tmp_path)
    )
    output_counts = (
        tables["sizes"].first().edges,
        tables["long_edges"].count(),
        tables["triplets"].count(),
    )
    assert (
        tables["routes"].groupBy().sum("edges", "long_edges", "triplets").first()
        == output_counts
    )
    assert sorted(row.column_name for row in tables["triplet_schema"].collect()) == [
        "dst",
        "edge",
        "src",
    ]
    with pytest.raises(SchemaMismatch, match="vertices: id is missing"):
        flight_graph.describe_graph(spark, edges_path, edges_path, str(tmp_path))
