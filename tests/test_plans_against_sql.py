"""Tests that each plan with a reference SQL query returns the same rows as that query in DuckDB."""

from __future__ import annotations

from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.support import assert_same_rows, get_physical_plan, run_sql
from wayline.plans.catalog import PLANS


def get_reference_sql(name: str) -> str | None:
    module_name = f"{PLANS[name].__module__}_sql"
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir", "empty_dir"])
@pytest.mark.parametrize("name", [name for name in PLANS if get_reference_sql(name)])
def test_plan_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    actual_df = PLANS[name](spark, data_dir)
    assert actual_df.columns == [
        column
        for column, *_ in run_sql(data_dir, f"DESCRIBE {get_reference_sql(name)}")
    ]
    assert_same_rows(actual_df, run_sql(data_dir, get_reference_sql(name)))


@pytest.mark.parametrize(
    ("name", "pushed_filter", "columns_read"),
    [
        (
            "top_delayed_routes",
            "GreaterThan(depdelay,40.0)",
            "origin:string,dest:string,depdelay:double>",
        ),
        (
            "long_flight_edges",
            "GreaterThan(dist,1000.0)",
            "_id:string,origin:string,dest:string,depdelay:double,",
        ),
        (
            "fire_nearest_center",
            "LessThan(lon,-110.0)",
            "fire_id:double,lat:double,lon:double>",
        ),
        ("pickups_by_cluster", "LessThan(lat,Infinity)", "lat:double,lon:double>"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, odd_dir, name, pushed_filter, columns_read
):
    plan = get_physical_plan(PLANS[name](spark, odd_dir))
    assert pushed_filter in plan
    assert f"ReadSchema: struct<{columns_read}" in plan


@pytest.mark.parametrize(
    "name", ["pickup_nearest_center", "fire_region_filter", "pickup_message_parse"]
)
def test_row_wise_plans_avoid_shuffles_joins_and_python_udfs(spark, odd_dir, name):
    plan = get_physical_plan(PLANS[name](spark, odd_dir))
    assert not any(operator in plan for operator in ("Exchange", "Join", "Python"))


def test_schema_discovery_parses_each_line_once(spark, odd_dir):
    assert (
        get_physical_plan(PLANS["flight_json_schema_discovery"](spark, odd_dir)).count(
            "from_json"
        )
        == 1
    )
