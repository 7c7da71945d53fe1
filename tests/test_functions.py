"""Tests for column expressions."""

from __future__ import annotations

from datetime import UTC
from math import inf, nan

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml.feature import Bucketizer
from pyspark.sql.functions import col, unix_millis

from tests.odd_tables import DST_GAP_TIME
from wayline.execution import create_local_df
from wayline.functions.clock import ntz_to_timestamp, timestamp_to_ntz
from wayline.functions.geo import Region
from wayline.functions.numeric import bucketize, finite


def evaluate(spark, values, column) -> list:
    return [
        row[0]
        for row in create_local_df(spark, zip(values), "x double")
        .select(column)
        .collect()
    ]


def test_finite_replaces_nan_and_infinity_with_null(spark):
    assert evaluate(spark, [1.5, -0.0, None, nan, inf, -inf], finite("x")) == [
        1.5,
        0.0,
        None,
        None,
        None,
        None,
    ]


def test_bucketize_matches_mllib_bucketizer(spark):
    splits = [0.0, 15.0, 40.0, 60.0]
    df = create_local_df(spark, zip([0.0, 14.9, 15.0, 39.9, 40.0, 60.0]), "x double")
    bucketized_df = Bucketizer(
        splits=splits, inputCol="x", outputCol="theirs"
    ).transform(df)
    assert all(
        actual == expected
        for actual, expected in bucketized_df.select(
            bucketize("x", splits), "theirs"
        ).collect()
    )


def test_bucketize_handles_out_of_range_values(spark):
    values = [-1.0, 41.0, None, nan]
    splits = [0, 15, 40]
    assert evaluate(spark, values, bucketize("x", splits, outside="clamp")) == [
        0,
        1,
        None,
        None,
    ]
    assert evaluate(spark, values, bucketize("x", splits, outside="null")) == [None] * 4
    with pytest.raises(SparkRuntimeException, match="outside the splits"):
        evaluate(spark, values, bucketize("x", splits))


@pytest.mark.parametrize("splits", [[], [1], [2, 1], [1, 1]])
def test_bucketize_requires_strictly_increasing_splits(splits):
    with pytest.raises(ValueError, match="increasing"):
        bucketize("x", splits)


def test_region_excludes_boundary_points(spark):
    points = [
        (1.0, 1.0),
        (0.0, 1.0),
        (2.0, 1.0),
        (1.0, 0.0),
        (1.0, 3.0),
        (nan, 1.0),
        (1.0, None),
    ]
    in_region_df = create_local_df(spark, points, "lat double, lon double").filter(
        Region(0, 2, 0, 3).contains()
    )
    assert in_region_df.collect() == [(1.0, 1.0)]


def test_ntz_timestamp_in_session_dst_gap_round_trips(spark):
    local_time = DST_GAP_TIME.replace(microsecond=250_000)
    timestamp_col = ntz_to_timestamp(col("dt"))
    df = create_local_df(spark, [(local_time,)], "dt timestamp_ntz").select(
        unix_millis(timestamp_col), timestamp_to_ntz(timestamp_col)
    )
    assert df.first() == (local_time.replace(tzinfo=UTC).timestamp() * 1000, local_time)
