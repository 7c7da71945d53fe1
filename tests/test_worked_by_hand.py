"""Tests that compare plan output on a small dataset with hand-computed results."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.support import assert_same_rows, write_parquet_tables
from wayline.plans.catalog import PLANS

MORNING = datetime(2025, 8, 1, 7, 5)
TRIANGLE_ROUTES = [
    ("SFO", "ORD", 1800.0, 40.0),
    ("ORD", "DFW", 800.0, 0.0),
    ("DFW", "SFO", 1400.0, 10.0),
]
# The last two payloads are deliberately malformed.
PAYLOADS = [
    f"{MORNING},40.729,-73.9422,B1,123",
    f"{MORNING},40.7476,-73.9871,B1,321",
    "too,few",
    f"{MORNING},N,1,B1,5",
]
FORECASTS = [(0.95, 60.0), (0.55, 40.0), (0.55, 0.0), (0.15, 39.0), (0.15, -5.0)]
TABLES = {
    "airports": [
        {"id": code, "state": state}
        for code, state in (("SFO", "CA"), ("ORD", "IL"), ("DFW", "TX"))
    ],
    "flights": [
        dict(zip(("origin", "dest", "dist", "depdelay"), flight))
        for flight in TRIANGLE_ROUTES
    ],
    "pickup_centers": [
        {"cid": 0, "clat": 40.729, "clon": -73.9422},
        {"cid": 1, "clat": 40.7476, "clon": -73.9871},
    ],
    "pickups": [
        {"dt": MORNING, "lat": 40.75, "lon": lon}
        for lon in (-73.9, -73.99, -74.0, None)
    ],
    "pickup_messages": [
        {
            "shard": 0,
            "msg_offset": offset,
            "msg_ts": MORNING,
            "payload": payload.encode(),
        }
        for offset, payload in zip((0, 1, 2, 7), PAYLOADS)
    ],
    "delay_scores": [
        {"model": "m", "score": score, "depdelay": delay} for score, delay in FORECASTS
    ],
}
WINDOW_STARTS = [datetime(2025, 8, 1, *time) for time in ((6, 40), (6, 50), (7, 0))]
EXPECTED_RESULTS = {
    "top_delayed_routes": ("orig_dest", []),
    "long_flight_edges": ("src dst", [("SFO", "ORD"), ("DFW", "SFO")]),
    "longest_routes": (
        "pos src max_dist",
        [(1, "SFO", 1800), (2, "DFW", 1400), (3, "ORD", 800)],
    ),
    "airport_degrees": ("in_degree out_degree degree", [(1, 1, 2)] * 3),
    "airport_avg_delay": ("id avgdelay", [("SFO", 40), ("DFW", 10), ("ORD", 0)]),
    "airport_pagerank_one_step": ("pagerank", [1.0] * 3),
    "airport_hops_from_hub": (
        "id legs miles",
        [("DFW", 0, 0), ("SFO", 1, 1400), ("ORD", 2, 3200)],
    ),
    "airport_one_stop_connections": (
        "src best_stop dst miles",
        [
            ("SFO", "ORD", "DFW", 2600),
            ("ORD", "DFW", "SFO", 2200),
            ("DFW", "SFO", "ORD", 3200),
        ],
    ),
    "pickups_by_cluster": ("pos cid pickups", [(1, 1, 2), (2, 0, 1)]),
    "rush_hour_clusters": (
        "rush hr cid ct",
        [("morning", 7, 0, 1), ("morning", 7, 1, 2)],
    ),
    "pickup_stream_job": (
        "_id cid clat",
        [("0_123", 0, 40.729), ("1_321", 1, 40.7476)],
    ),
    "stream_message_quarantine": (
        "msg_offset reason",
        [(2, "too_few_fields"), (7, "bad_number")],
    ),
    "stream_offset_gaps": ("first_missing last_missing missing", [(3, 6, 4)]),
    "stream_live_cluster_demand": (
        "cid window_start pickups",
        [(cid, start, 1) for cid in (0, 1) for start in WINDOW_STARTS],
    ),
    "stream_console_preview": (
        "batch_no lon has_more",
        [(0, -73.9422, False), (0, -73.9871, False)],
    ),
    "delay_auc_exact": ("auc", [5.5 / 6]),
    "delay_alert_thresholds": ("threshold tpr fpr", [(0.55, 1.0, 1 / 3)]),
    "delay_score_calibration": ("band mean_score", [(1, 0.15), (5, 0.55), (9, 0.95)]),
}


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory) -> str:
    return write_parquet_tables(tmp_path_factory.mktemp("tiny"), TABLES)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_plan_matches_hand_computed_result(spark, tiny_dir, name):
    columns, expected_rows = EXPECTED_RESULTS[name]
    assert_same_rows(
        PLANS[name](spark, tiny_dir).select(*columns.split()), expected_rows
    )
