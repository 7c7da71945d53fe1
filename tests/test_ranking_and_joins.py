"""Tests for row numbering, running sums and skewed joins."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc, row_number, spark_partition_id

from tests.support import assert_same_rows, get_physical_plan
from wayline.execution import create_local_df
from wayline.operators import joins
from wayline.operators.categories import category_index, encode_categories
from wayline.operators.ranking import (
    top_rows,
    top_rows_per_group,
    with_position,
    with_running_sums,
)


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame: a third of the rows in one group, a quarter with a null key, the rest in small groups."""
    rng = Random(1)
    groups = ["hot"] * 200 + [None] * 150 + [f"g{i // 3}" for i in range(250)]
    values = [
        (group, row_id, rng.randrange(5))
        for group, row_id in zip(groups, rng.sample(range(600), 600))
    ]
    return create_local_df(spark, values, "group string, id int, n int")


@pytest.mark.parametrize("is_sliced", [False, True])
@pytest.mark.parametrize("by", [[], ["group"]])
def test_running_sums_match_window_function(rows, configure, by, is_sliced):
    configure("spark.sql.adaptive.coalescePartitions.enabled", not is_sliced)
    window = Window.partitionBy(*by)
    expected_df = rows.select(
        "*", F.sum("n").over(window.orderBy(desc("id"))), F.sum("n").over(window)
    )
    assert_same_rows(with_running_sums(rows, ["n"], [desc("id")], by), expected_df)


def test_positions_match_row_number_with_mixed_sort_directions(rows, many_partitions):
    order_by = [desc("n"), asc_nulls_last("group"), "id"]
    assert_same_rows(
        with_position(rows, order_by),
        rows.select("*", row_number().over(Window.orderBy(*order_by))),
    )


def test_top_rows_applies_limit_before_shuffle(rows):
    assert "TakeOrderedAndProject" in get_physical_plan(top_rows(rows, ["id"], 3))
    assert "row_number(), 3, Partial" in get_physical_plan(
        top_rows_per_group(rows, ["group"], ["id"], 3)
    )


def test_salted_join_distributes_hot_key_across_partitions(
    spark, configure, many_partitions
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    skewed_df = spark.range(0, 3000, 1, 40).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(2000).selectExpr("id AS key", "-id AS value")
    joined_df = joins.salted_join(skewed_df, lookup_df, "key")
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key"))
    assert (
        len(
            {
                partition_id
                for key, partition_id in joined_df.select(
                    "key", spark_partition_id()
                ).collect()
                if key == 7
            }
        )
        > 1
    )


def test_lookup_table_is_broadcast_only_within_size_limit(rows, configure, monkeypatch):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    index = category_index(rows, ["group"])
    within_limit_df = encode_categories(rows, index, ["group"])
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 20)
    over_limit_df = encode_categories(rows, index, ["group"])
    assert "Broadcast" in get_physical_plan(within_limit_df)
    assert "Broadcast" not in get_physical_plan(over_limit_df)
    assert_same_rows(over_limit_df, within_limit_df)
