"""Tests that sketch-based estimates stay within their error bounds and exact metrics match brute-force counts."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import pytest

from tests import brute_force
from tests.odd_tables import TABLES
from tests.support import assert_same_rows, write_parquet_tables
from wayline.operators.summaries import approximate_distinct
from wayline.plans import flights, pickups, scores


def test_approx_delay_quantiles_are_within_rank_error(spark, tmp_path):
    rng = Random(2)
    rows = TABLES["flights"] + [
        {"origin": "HUB", "depdelay": rng.expovariate(0.02)} for _ in range(60_000)
    ]
    valid_rows = [
        row
        for row in rows
        if row["origin"] is not None and brute_force.is_finite(row["depdelay"])
    ]
    rows_by_origin = brute_force.group_rows_by(valid_rows, "origin")
    actual = flights.delay_quantiles_approx(
        spark, write_parquet_tables(tmp_path, {"flights": rows})
    ).collect()
    assert sorted(row[:2] for row in actual) == [
        (origin, pct) for origin in sorted(rows_by_origin) for pct in (50, 90, 99)
    ]
    for origin, pct, n, quantile in actual:
        delays = [row["depdelay"] for row in rows_by_origin[origin]]
        assert n == len(delays) and quantile in delays
        assert sum(delay < quantile for delay in delays) <= (pct / 100 + 0.001) * n + 1
        assert sum(delay <= quantile for delay in delays) >= (pct / 100 - 0.001) * n - 1


def test_approx_auc_is_within_tolerance_across_score_distributions(spark, odd_dir):
    valid_rows = [
        row
        for row in TABLES["delay_scores"]
        if brute_force.is_finite(row["score"], row["depdelay"])
    ]
    rows_by_model = brute_force.group_rows_by(valid_rows, "model")
    actual = scores.delay_auc_approx(spark, odd_dir).collect()
    assert {model: n for model, n, _ in actual} == {
        model: len(rows) for model, rows in rows_by_model.items()
    }
    for model, _, auc in actual:
        exact_auc = brute_force.roc_area(
            (row["depdelay"] >= 40, row["score"]) for row in rows_by_model[model]
        )
        assert auc == pytest.approx(exact_auc, abs=0.005)


def test_approx_distinct_spots_per_month_and_overall(spark, odd_dir):
    centers = brute_force.extract_centers(TABLES["pickup_centers"])
    grouped_points = defaultdict(list)
    for row in TABLES["pickups"]:
        if row["dt"] and brute_force.is_finite(row["lat"], row["lon"]):
            for period in ("all", f"{row['dt']:%Y-%m}"):
                grouped_points[
                    brute_force.find_nearest_center((row["lat"], row["lon"]), centers),
                    period,
                ].append((row["lat"], row["lon"]))
    actual = pickups.pickup_distinct_spots_approx(spark, odd_dir).collect()
    assert {(cid, period): n for cid, period, n, _ in actual} == {
        key: len(points) for key, points in grouped_points.items()
    }
    assert all(
        estimate
        == pytest.approx(len(set(grouped_points[cid, period])), rel=0.05, abs=3)
        for cid, period, _, estimate in actual
    )


def test_overall_distinct_count_deduplicates_across_periods(spark):
    df = spark.range(300_000).selectExpr(
        "0 AS group", "id % 3 AS period", "id % 100000 AS value"
    )
    for estimate in approximate_distinct(df, ["group"], "period", ["value"]).collect():
        assert estimate["distinct"] == pytest.approx(100_000, rel=0.03)


def test_hot_spots_are_exactly_the_points_meeting_frequency_threshold(spark, tmp_path):
    unique_rows = [{"lat": i / 1000, "lon": 1.0} for i in range(8000)]
    duplicate_rows = [
        {"lat": -float(count), "lon": 2.0}
        for count in (5, 14, 15, 40)
        for _ in range(count)
    ]
    rows = TABLES["pickups"] + Random(4).sample(
        unique_rows + duplicate_rows, len(unique_rows + duplicate_rows)
    )
    counts = Counter(brute_force.extract_points(rows))
    expected = [
        (point, n) for point, n in counts.items() if n >= 0.0015 * counts.total()
    ]
    assert len(expected) == 3
    assert_same_rows(
        pickups.pickup_hot_spots_approx(
            spark, write_parquet_tables(tmp_path, {"pickups": rows})
        ),
        expected,
    )
