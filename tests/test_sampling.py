"""Tests for stratified sampling and train/test splits."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.brute_force import group_rows_by, is_finite, is_within_sampling_error
from tests.odd_tables import TABLES
from tests.support import assert_same_rows, records, write_parquet_tables
from wayline.plans.flights import flight_train_test_split, stratified_delay_sample

FLIGHTS = TABLES["flights"]


def test_split_preserves_all_rows_and_train_ratio_per_carrier(spark, odd_dir):
    split_df = flight_train_test_split(spark, odd_dir)
    assert_same_rows(split_df.drop("side"), FLIGHTS)
    for flights in group_rows_by(records(split_df), "carrier").values():
        assert is_within_sampling_error(
            sum(flight["side"] == "train" for flight in flights), len(flights), 0.7
        )


def test_sample_keeps_all_delayed_flights_and_downsamples_on_time_flights(
    spark, odd_dir
):
    sample_df = stratified_delay_sample(spark, odd_dir)
    valid_flights = [flight for flight in FLIGHTS if is_finite(flight["depdelay"])]
    on_time_counts = Counter(
        repr(flight) for flight in valid_flights if flight["depdelay"] < 15
    )
    sampled_counts = Counter(
        map(repr, records(sample_df.filter("delayed = 0").drop("delayed")))
    )
    expected_delayed = [
        (flight, 1) for flight in valid_flights if flight["depdelay"] >= 15
    ]
    assert_same_rows(sample_df.filter("delayed IS DISTINCT FROM 0"), expected_delayed)
    assert sampled_counts <= on_time_counts
    assert is_within_sampling_error(
        sampled_counts.total(), on_time_counts.total(), 0.13
    )


@pytest.mark.parametrize("plan", [flight_train_test_split, stratified_delay_sample])
def test_sampling_is_independent_of_row_order_and_partitioning(
    spark, odd_dir, tmp_path, plan
):
    reversed_dir = write_parquet_tables(
        tmp_path / "reversed", {"flights": FLIGHTS[::-1]}
    )
    spark.read.parquet(f"{reversed_dir}/flights.parquet").repartition(5).write.parquet(
        f"{tmp_path}/flights.parquet"
    )
    assert_same_rows(plan(spark, str(tmp_path)), plan(spark, odd_dir))


def test_sampling_ratios_hold_for_heavily_duplicated_row(spark, tmp_path):
    flights = FLIGHTS + [FLIGHTS[0] | {"_id": "copied", "depdelay": 0.0}] * (
        len(FLIGHTS) // 2
    )
    data_dir = write_parquet_tables(tmp_path, {"flights": flights})
    split_df = flight_train_test_split(spark, data_dir)
    sample_df = stratified_delay_sample(spark, data_dir)
    assert_same_rows(split_df.drop("side"), flights)
    assert is_within_sampling_error(
        split_df.filter("_id = 'copied' AND side = 'train'").count(),
        len(FLIGHTS) // 2,
        0.7,
    )
    assert is_within_sampling_error(
        sample_df.filter("_id = 'copied'").count(), len(FLIGHTS) // 2, 0.13
    )


@pytest.mark.parametrize("plan", [flight_train_test_split, stratified_delay_sample])
def test_duplicates_do_not_affect_sampling_of_other_rows(
    spark, odd_dir, tmp_path, plan
):
    duplicates = [FLIGHTS[0] | {"_id": "copied", "depdelay": 0.0}] * 600
    with_duplicates_df = plan(
        spark, write_parquet_tables(tmp_path, {"flights": FLIGHTS + duplicates})
    )
    assert_same_rows(
        with_duplicates_df.filter("_id IS DISTINCT FROM 'copied'"), plan(spark, odd_dir)
    )
