"""Tests for fire outbreak detection and clustering on selected feature columns."""

from __future__ import annotations

import math
from datetime import datetime
from itertools import product
from random import Random
from statistics import fmean

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tests.brute_force import group_rows_by, is_finite
from tests.odd_tables import TABLES
from tests.support import assert_same_rows, records, write_parquet_tables
from wayline.jobs.feature_clusters import cluster_by_columns
from wayline.jobs.fire_outbreaks import catalogue_outbreaks
from wayline.plans import features, fires
from wayline.sources.schemas import SchemaMismatch
from wayline.sources.tables import table_path


def find_outbreaks_by_flood_fill(detections: list[dict]) -> list[tuple]:
    cells, outbreaks = {}, []
    for row in detections:
        if (
            row["fire_date"]
            and is_finite(row["lat"], row["lon"])
            and 42 < row["lat"] < 50
            and -124 < row["lon"] < -110
        ):
            cell = (
                row["fire_date"].toordinal(),
                math.floor(row["lat"] * 50),
                math.floor(row["lon"] * 50),
            )
            cells.setdefault(cell, []).append((row["lat"], row["lon"]))
    while cells:
        component = [min(cells)]
        points = cells.pop(component[0])
        for cell in component:
            for neighbor in cells.keys() & product(
                *[range(coord - 1, coord + 2) for coord in cell]
            ):
                component.append(neighbor)
                points += cells.pop(neighbor)
        start_date, end_date = (
            datetime.fromordinal(cell[0]) for cell in (component[0], max(component))
        )
        outbreaks.append(
            (
                start_date,
                *component[0][1:],
                end_date,
                len(points),
                len(component),
                *map(fmean, zip(*points)),
            )
        )
    return outbreaks


def test_outbreaks_are_connected_components_of_adjacent_cells(spark, tmp_path):
    rng = Random(1)
    dense_detections = [
        {
            "fire_date": datetime(2024, 3, rng.randint(1, 20), 2, 30),
            "lat": 45 + lat_offset,
            "lon": -115 - lon_offset,
        }
        for lat_offset, lon_offset in [
            (rng.random() / 2, rng.random() / 2) for _ in range(1200)
        ]
        + [(0.0, 0.0)] * 900
    ]
    detections = TABLES["fire_detections"] + dense_detections
    input_path = table_path(
        write_parquet_tables(tmp_path, {"fire_detections": detections}),
        "fire_detections",
    )
    tables = catalogue_outbreaks(spark, input_path, f"{tmp_path}/out")
    expected = find_outbreaks_by_flood_fill(detections)
    assert_same_rows(tables["outbreaks"], expected)
    sizes = [outbreak[4] for outbreak in expected]
    assert_same_rows(
        tables["detections"].groupBy("outbreak").count().select("count"), sizes
    )
    assert tables["detection_counts"].first() == (
        sum(sizes),
        len(detections) - sum(sizes),
    )


def test_assigns_nearest_converged_center_for_any_feature_count(spark, odd_dir):
    rows_by_source = group_rows_by(
        records(features.feature_cluster_job(spark, odd_dir)), "source"
    )
    for source, columns in features.MEASURES.items():
        rows, vectors = rows_by_source[source], [
            [row[name] for name in columns] for row in TABLES[source]
        ]
        assert sorted(row["features"] for row in rows) == sorted(
            vector for vector in vectors if is_finite(*vector)
        )
        points, assigned_centers = (
            np.array([row[name] for row in rows]) for name in ("features", "center")
        )
        centers, labels = np.unique(assigned_centers, axis=0, return_inverse=True)
        costs = np.square(points - assigned_centers).sum(axis=1)
        assert (
            len(centers)
            == len({row["cid"] for row in rows})
            == min(20, len(np.unique(points, axis=0)))
        )
        assert costs == pytest.approx(
            np.square(points[:, None] - centers).sum(axis=2).min(axis=1)
        )
        within_cluster_sse = sum(
            points[labels == cid].var(axis=0).sum() * (labels == cid).sum()
            for cid in set(labels)
        )
        assert within_cluster_sse >= 0.95 * costs.sum()


def test_saved_model_loads_as_mllib_pipeline_with_feature_columns(
    spark, odd_dir, tmp_path
):
    for columns in (["dist", "dofw"], ["depdelay"]):
        paths = table_path(odd_dir, "flights"), f"{tmp_path}/model", f"{tmp_path}/out"
        tables = cluster_by_columns(spark, *paths, columns, k=3, max_iterations=1)
    labelled_df = (
        tables["labelled"].drop("features").withColumnRenamed("cid", "expected")
    )
    matched_count = (
        PipelineModel.load(f"{tmp_path}/model/pipeline")
        .transform(labelled_df)
        .filter("cid = expected")
        .count()
    )
    assert tables["row_counts"].first() == (
        matched_count,
        len(TABLES["flights"]) - matched_count,
    )
    assert tables["centers"].select("center.depdelay").count() == 3


def test_schema_error_lists_missing_and_non_numeric_columns(spark, odd_dir, tmp_path):
    with pytest.raises(SchemaMismatch, match="speed is missing; carrier is string"):
        cluster_by_columns(
            spark,
            table_path(odd_dir, "flights"),
            str(tmp_path),
            str(tmp_path),
            ["speed", "carrier"],
        )


@pytest.mark.parametrize(
    "plan", [fires.fire_outbreak_job, features.feature_cluster_job]
)
def test_empty_input_produces_no_clusters(spark, empty_dir, plan):
    assert plan(spark, empty_dir).isEmpty()
