"""Tests for cluster assignment, training, evaluation and model persistence."""

from __future__ import annotations

import math
import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler

from tests import brute_force
from tests.brute_force import (
    extract_centers,
    summarize_clusters,
    group_rows_by,
    has_converged,
    extract_points,
)
from tests.odd_tables import TABLES
from tests.support import assert_same_rows, records
from wayline.execution import create_local_df
from wayline.functions.numeric import is_finite
from wayline.operators import point_math
from wayline.operators.centers import MAX_CENTERS, MAX_COMPILED_CENTERS, Centers
from wayline.operators.cluster_quality import farthest_points, silhouette_scores
from wayline.operators.grouped_kmeans import fit_kmeans_per_group
from wayline.operators.kmeans import fit_kmeans, fit_kmeans_sizes
from wayline.plans import fires, pickups
from wayline.sources.tables import read_table
from wayline.storage import new_version

PICKUPS = extract_points(TABLES["pickups"])
DEPLOYED = extract_centers(TABLES["pickup_centers"])
POINT_SCHEMA = "lat double, lon double"


def make_centers_model(centers: dict) -> Centers:
    return Centers((cid, *coords) for cid, coords in centers.items())


@pytest.mark.parametrize("k", [1, MAX_COMPILED_CENTERS, MAX_COMPILED_CENTERS + 1, 300])
def test_nearest_center_breaks_ties_by_lowest_id(spark, k):
    rng = Random(k)
    centers = {
        3 * i: (rng.randrange(12) * 1.0, rng.randrange(12) * -1.0) for i in range(k)
    }
    points = [(lat / 2, lon / -2) for lat in range(25) for lon in range(25)] + [
        (1e6, -1e6)
    ]
    points_df = create_local_df(
        spark, [*points, (None, 1.0), (math.nan, 1.0), (1.0, math.inf)], POINT_SCHEMA
    )
    actual_df = (
        make_centers_model(centers).assign(points_df).select("lat", "lon", "cid")
    )
    assert_same_rows(
        actual_df,
        [(point, brute_force.find_nearest_center(point, centers)) for point in points],
    )


@pytest.mark.parametrize("decimals", [0, 1, 4])
def test_tile_pruning_matches_brute_force_search(decimals):
    rng = np.random.default_rng(decimals)
    (lat, lon), centers = (
        rng.standard_cauchy((2, count)).round(decimals) for count in (9000, 500)
    )
    distances = np.square(lat[:, None] - centers[0]) + np.square(
        lon[:, None] - centers[1]
    )
    assert np.array_equal(
        point_math.nearest_center_indices(np.array([lat, lon]), centers),
        distances.argmin(axis=1),
    )


@pytest.mark.parametrize(
    ("centers", "complaint"),
    [
        ([(1, 0, 0), (1, 2, 2)], "unique"),
        ([(1, math.nan, 0)], "finite"),
        ([(cid, 0, 0) for cid in range(MAX_CENTERS + 1)], "at most"),
    ],
)
def test_rejects_invalid_centers(centers, complaint):
    with pytest.raises(ValueError, match=complaint):
        Centers(centers)


def test_save_replaces_model_and_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    with pytest.raises(FileNotFoundError):
        Centers.load(spark, str(tmp_path))
    make_centers_model(DEPLOYED).save(spark, str(tmp_path))
    Centers([(5, 0.1, 1 / 3)]).save(spark, str(tmp_path))
    loaded = Centers.load(spark, str(tmp_path))
    assert (loaded.rows, loaded.version) == ([(5, 0.1, 1 / 3)], 2)
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_load_returns_previous_version_during_save_and_after_failed_save(
    spark, tmp_path
):
    Centers([(1, 0.0, 0.0)]).save(spark, str(tmp_path))
    with pytest.raises(OSError), new_version(spark, f"{tmp_path}/centers") as path:
        Centers([(2, 0.0, 0.0)]).table(spark).write.parquet(f"{path}/centers")
        assert Centers.load(spark, str(tmp_path)).rows == [(1, 0.0, 0.0)]
        raise OSError("a made-up crash")
    assert Centers.load(spark, str(tmp_path)).rows == [(1, 0.0, 0.0)]
    Centers([(3, 0.0, 0.0)]).save(spark, str(tmp_path))
    assert Centers.load(spark, str(tmp_path)).rows == [(3, 0.0, 0.0)]


def test_loaded_mllib_model_matches_mllib_predictions(spark, odd_dir, tmp_path):
    valid_df = read_table(spark, odd_dir, "pickups").filter(is_finite("lat", "lon"))
    features_df = VectorAssembler(
        inputCols=["lat", "lon"], outputCol="features"
    ).transform(valid_df)
    model = KMeans(k=4, maxIter=2, seed=1).fit(features_df)
    model.save(f"{tmp_path}/model")
    predictions_df = Centers.load(spark, f"{tmp_path}/model").assign(
        model.transform(features_df)
    )
    assert predictions_df.filter("cid = prediction").count() == len(PICKUPS)


def test_refinement_matches_lloyds_algorithm(spark, odd_dir):
    centers, iterations, max_shift = DEPLOYED, 0, math.inf
    while max_shift > 1e-4 and iterations < 20:
        prev_centers, centers, iterations = (
            centers,
            brute_force.moved(PICKUPS, centers),
            iterations + 1,
        )
        max_shift = max(math.dist(prev_centers[cid], centers[cid]) for cid in centers)
    expected = [(*row, iterations) for row in summarize_clusters(PICKUPS, centers)]
    assert_same_rows(pickups.pickup_kmeans_refine(spark, odd_dir), expected)


def test_k_sweep_converges_and_cost_decreases_with_k(spark, odd_dir):
    costs = {}
    for k, rows in sorted(
        group_rows_by(
            records(pickups.pickup_kmeans_k_sweep(spark, odd_dir)), "k"
        ).items()
    ):
        centers, costs[k] = extract_centers(rows), sum(row["cost"] for row in rows)
        assert sorted(centers) == list(range(k)) and has_converged(PICKUPS, centers)
        assert_same_rows(
            rows, [(k, *row) for row in summarize_clusters(PICKUPS, centers)]
        )
    assert sorted(costs, key=costs.get) == [40, 20, 10, 5]


def test_fit_counts_all_points_and_is_independent_of_partitioning(
    spark, many_partitions
):
    fit_df = fit_kmeans(
        create_local_df(spark, PICKUPS, POINT_SCHEMA).coalesce(1), 8, 20, seed=1
    ).table(spark)
    refit_df = fit_kmeans(
        create_local_df(spark, PICKUPS[::-1], POINT_SCHEMA).repartition(5),
        8,
        20,
        seed=1,
    ).table(spark)
    assert_same_rows(fit_df, refit_df)
    assert_same_rows(
        fit_df, summarize_clusters(PICKUPS, extract_centers(records(fit_df)))
    )
    assert has_converged(PICKUPS, extract_centers(records(fit_df)))


def test_fit_initializes_from_input_points_and_respects_max_iterations(spark):
    points_df = create_local_df(spark, PICKUPS, POINT_SCHEMA)
    initial_fit, fit = (
        fit_kmeans(points_df, 20, iterations, seed=1) for iterations in (0, 2)
    )
    centers = extract_centers(records(initial_fit.table(spark)))
    assert set(centers.values()) <= set(PICKUPS) and (
        initial_fit.iterations,
        fit.iterations,
    ) == (0, 2)
    expected_centers = brute_force.moved(PICKUPS, brute_force.moved(PICKUPS, centers))
    assert_same_rows(fit.table(spark), summarize_clusters(PICKUPS, expected_centers))


def test_standalone_sweep_and_grouped_fits_produce_same_centers(spark):
    points_df = create_local_df(spark, PICKUPS, POINT_SCHEMA)
    standalone_df = fit_kmeans(points_df, 20, 3, seed=1).table(spark)
    assert_same_rows(
        fit_kmeans_sizes(points_df, [5, 20, 40], 3, seed=1)[20].table(spark),
        standalone_df,
    )
    grouped_df = fit_kmeans_per_group(
        points_df.selectExpr("*", "'all' AS base"),
        "base",
        20,
        3,
        seed=1,
        block_size=100,
    )
    assert_same_rows(grouped_df.drop("base"), standalone_df)


@pytest.mark.parametrize("places", [[], [(1.0, 2.0)], [(1.0, 2.0), (3.0, 4.0)]])
def test_fewer_than_k_distinct_points_get_one_center_each(spark, places):
    fit = fit_kmeans(
        create_local_df(spark, places * 30 + [(None, None)], POINT_SCHEMA),
        20,
        20,
        seed=1,
    )
    assert_same_rows(
        fit.table(spark).drop("cid"), [(point, 30, 0.0) for point in places]
    )


def assert_converged_per_base(models_df, k: int) -> None:
    points_by_base = {
        base: extract_points(rows)
        for base, rows in group_rows_by(TABLES["pickups"], "base").items()
        if base is not None
    }
    actual = group_rows_by(records(models_df), "base")
    assert actual.keys() == points_by_base.keys()
    for base, points in points_by_base.items():
        centers = extract_centers(actual[base])
        assert sorted(centers) == list(
            range(min(k, len(set(points))))
        ) and has_converged(points, centers)
        assert_same_rows(
            actual[base], [(base, *row) for row in summarize_clusters(points, centers)]
        )


def test_fits_one_model_per_base(spark, odd_dir):
    assert_converged_per_base(pickups.pickup_kmeans_per_base(spark, odd_dir), k=20)


def test_grouped_fit_handles_groups_spanning_multiple_blocks(spark, odd_dir):
    models_df = fit_kmeans_per_group(
        read_table(spark, odd_dir, "pickups"), "base", 4, 20, seed=1, block_size=50
    )
    assert_converged_per_base(models_df, k=4)


def test_fire_holdout_evaluates_train_and_test_splits(spark, odd_dir):
    in_region = [
        (lat, lon)
        for lat, lon in extract_points(TABLES["fire_detections"])
        if 42 < lat < 50 and -124 < lon < -110
    ]
    clusters_df = fires.fire_kmeans_holdout(spark, odd_dir)
    totals_df = clusters_df.selectExpr(
        "cid", "clat", "clon", "train_n + test_n", "train_cost + test_cost"
    )
    assert_same_rows(
        totals_df, summarize_clusters(in_region, extract_centers(records(clusters_df)))
    )
    cluster_count, train_count, mean_train_cost, mean_test_cost = (
        clusters_df.selectExpr(
            "count_if(train_n > 0)",
            "sum(train_n)",
            "sum(train_cost) / sum(train_n)",
            "sum(test_cost) / sum(test_n)",
        ).first()
    )
    assert cluster_count == 400 and brute_force.is_within_sampling_error(
        train_count, len(in_region), 0.7
    )
    assert mean_train_cost < mean_test_cost < 0.2


@pytest.mark.parametrize(
    ("k", "size"),
    [(0, 3), (1, 3), (10, 3), (10, MAX_COMPILED_CENTERS + 1), (500, 3), (10, 0)],
)
def test_farthest_points_counts_duplicates_and_breaks_ties(spark, k, size):
    centers = Centers((cid, 100.0 * cid, 0.0) for cid in range(size))
    grid = [(float(lat), float(lon)) for lat in range(-6, 7) for lon in range(-6, 7)]
    edge_cases = [
        (None, 1.0),
        (1.0, None),
        (math.nan, 1.0),
        (math.inf, 1.0),
        (1e200, 0.0),
        (-1e200, 0.0),
    ]
    duplicates = [(0.0, 30.0), (-0.0, 30.0), (101.0, 0.0)] * 50
    points_df = create_local_df(
        spark, [*grid, *grid[:20], *edge_cases, *duplicates, (100.0, 0.0)], POINT_SCHEMA
    ).repartition(5)
    counts = Counter(
        centers.assign(points_df).select("cid", "lat", "lon", "sq_dist").collect()
    )
    sorted_points = sorted(
        counts, key=lambda point: (-point.sq_dist, point.lat, point.lon)
    )
    expected = [
        (cid, pos, *point[1:], counts[point])
        for cid in range(size)
        for pos, point in enumerate(
            [point for point in sorted_points if point.cid == cid][:k], 1
        )
    ]
    assert_same_rows(farthest_points(points_df, centers, k), expected)
    assert farthest_points(points_df.limit(0), centers, k).isEmpty()


def test_farthest_points_prunes_and_deduplicates_before_shuffle(spark, capsys):
    points_df = spark.range(0, 50_000, 1, 4).selectExpr(
        "IF(id % 5 = 0, 90D, id / 50000) AS lat", "0D AS lon"
    )
    farthest_df = farthest_points(points_df, Centers([(0, 0, 0), (1, 1, 0)]), k=10)
    assert (1, 1, 90.0, 0.0, 89.0**2, 10_000) in farthest_df.collect()
    farthest_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert 0 < sum(map(float, shuffle_row_counts)) < 1_000


def test_silhouette_scores_match_pairwise_computation(spark, odd_dir):
    clusters = {
        cid: np.array(members)
        for cid, members in brute_force.assign_points_to_centers(
            PICKUPS, DEPLOYED
        ).items()
        if members
    }

    def sum_sq_distances(cid: int, other_cid: int) -> np.ndarray:
        return np.square(clusters[cid][:, None] - clusters[other_cid]).sum(axis=(1, 2))

    def compute_silhouette(cid: int) -> float:
        intra_dist = sum_sq_distances(cid, cid) / (len(clusters[cid]) - 1)
        inter_dist = np.min(
            [
                sum_sq_distances(cid, other_cid) / len(clusters[other_cid])
                for other_cid in clusters
                if other_cid != cid
            ],
            axis=0,
        )
        return float(
            np.mean((inter_dist - intra_dist) / np.maximum(inter_dist, intra_dist))
        )

    expected = [
        (cid, len(points), compute_silhouette(cid)) for cid, points in clusters.items()
    ]
    assert_same_rows(pickups.pickup_cluster_silhouette(spark, odd_dir), expected)


def test_silhouette_is_zero_for_singleton_and_null_for_single_cluster(spark):
    centers = Centers([(0, 0, 0), (1, 9, 9)])
    pair = [(0.0, 0.0)] * 2
    assert_same_rows(
        silhouette_scores(
            create_local_df(spark, [*pair, (9.0, 8.0)], POINT_SCHEMA), centers
        ),
        [(0, 2, 1.0), (1, 1, 0.0)],
    )
    assert_same_rows(
        silhouette_scores(create_local_df(spark, pair, POINT_SCHEMA), centers),
        [(0, 2, None)],
    )
