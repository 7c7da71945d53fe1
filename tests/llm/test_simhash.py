"""Tests for SimHash fingerprints, vantage-point tree search and near-duplicate grouping."""

from __future__ import annotations

from itertools import combinations, count
from random import Random

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    sort_by_id,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, records
from wayline.execution import create_local_df
from wayline.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    with_simhash,
)
from wayline.llm.vantage import (
    route_to_leaves,
    build_vp_tree,
    find_near_pairs,
    find_spanning_edges,
)
from wayline.operators.connectivity import component_labels
from wayline.storage import materialize


def materialize_fingerprints(spark, fingerprints):
    df = create_local_df(
        spark, zip(map(brute_force.signed, fingerprints)), "simhash long"
    )
    return materialize(df.coalesce(2), "fingerprints")


def generate_fingerprint_chains(num_chains: int, chain_length: int) -> list[int]:
    """Generate fingerprint chains by flipping up to three bits at each step."""
    rng, fingerprints = Random(1), {0, 2**64 - 1}
    for _ in range(num_chains):
        bits = rng.getrandbits(64)
        for _ in range(chain_length):
            fingerprints.add(
                bits := bits
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
            )
    return sorted(fingerprints)


def test_simhash_matches_brute_force_on_edge_cases(odd_docs):
    for row in records(with_simhash(with_conflicting_columns(odd_docs, "simhash"))):
        assert row["simhash"] == brute_force.signed(brute_force.simhash(row["text"]))


def test_bit_is_unset_when_shingle_votes_tie(spark):
    rows = sort_by_id(
        with_simhash(documents(spark, ["Ka", "to", "ka TO"]), shingle_words=1)
    )
    assert rows[2]["simhash"] == rows[0]["simhash"] & rows[1]["simhash"]


@pytest.mark.parametrize(
    ("max_distance", "shard_size"), [(0, 500), (2, 200), (5, 400), (3, None)]
)
def test_vp_trees_find_each_near_pair_exactly_once(spark, max_distance, shard_size):
    fingerprints = generate_fingerprint_chains(150, 20)
    points = np.array(fingerprints, np.uint64)
    expected_indices = np.argwhere(
        np.triu(np.bitwise_count(points[:, None] ^ points) <= max_distance, 1)
    )
    actual = find_near_pairs(
        materialize_fingerprints(spark, fingerprints), max_distance, shard_size
    ).collect()
    assert sorted(map(sorted, actual)) == sorted(
        map(sorted, points.view(np.int64)[expected_indices].tolist())
    )


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_near_pairs_share_one_leaf_regardless_of_differing_bands(max_distance):
    masks = [
        sum(bits)
        for size in range(4)
        for bits in combinations([1 << bit for bit in range(0, 64, 5)], size)
    ]
    points = np.array([0x0123456789ABCDEF ^ mask for mask in masks], np.uint64)
    candidate_pairs = []
    for _, leaf_points, probes in route_to_leaves(
        build_vp_tree(points, 1, count()),
        points,
        np.zeros((0, 2), np.uint64),
        max_distance,
    ):
        candidate_pairs += [
            (int(leaf_points[0]), probe) for probe in probes[:, 0].tolist()
        ]
    actual, expected = (
        sorted(
            sorted([left, right])
            for left, right in pairs
            if (left ^ right).bit_count() <= max_distance
        )
        for pairs in (candidate_pairs, combinations(points.tolist(), 2))
    )
    assert actual == expected


def test_fingerprints_probe_few_leaves_in_large_tree():
    sample, points = np.split(
        np.random.default_rng(1).integers(0, 2**64, 200_500, np.uint64), [200_000]
    )
    leaf_ids = count()
    leaves = route_to_leaves(
        build_vp_tree(sample, 16, leaf_ids), points, np.zeros((0, 2), np.uint64), 2
    )
    assert (
        sum(len(probes) for _, _, probes in leaves) < 30 * len(points)
        and next(leaf_ids) > 16_000
    )


def test_dense_fingerprint_cluster_is_connected_by_few_edges(spark):
    edges_df = materialize(
        find_spanning_edges(
            materialize_fingerprints(spark, range(4096)), 2, shard_size=1024
        ),
        "links",
    )
    assert edges_df.count() < 4 * 4096
    assert (
        component_labels(edges_df).groupBy("label").count().collect()[0]["count"]
        == 4096
    )


def test_near_duplicate_groups_match_connected_components(spark):
    originals = [prose(seed, 1500) for seed in range(12)]
    near_duplicates = [
        f"{text} {prose(extra_words, extra_words)}"
        for text in originals
        for extra_words in (1, 3, 6, 12)
    ]
    texts = [*near_duplicates, *originals, *[originals[0].upper()] * 30, None, ""]
    fingerprints = dict(enumerate(map(brute_force.simhash, texts)))
    expected = brute_force.find_connected_components(fingerprints, 2)
    assert 13 <= len(set(expected.values())) < len(set(fingerprints.values()))
    docs = documents(spark, texts)
    assert_same_rows(find_near_duplicate_groups(docs).drop("simhash"), expected.items())
    assert_same_rows(
        drop_near_duplicates(docs).select("doc_id"), set(expected.values())
    )


def test_null_and_duplicate_ids_do_not_merge_groups(odd_docs):
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(odd_docs, "simhash", "member", "component_id")
    )
    expected = [
        (doc_id, doc_id if brute_force.words(text) else 0)
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert_same_rows(groups_df.drop("simhash"), expected)


def test_deduplication_keeps_one_row_per_edge_case_group(odd_docs):
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(odd_docs, "exception", "row", "key")
    )
    expected = {
        row for row in make_edge_case_rows() if brute_force.words(row[1]) or row[0] == 0
    }
    assert_same_rows(
        deduplicated_df, [(row, "clash", "clash", "clash") for row in expected]
    )


def test_empty_input_produces_no_groups(no_docs):
    assert (
        find_near_duplicate_groups(no_docs).isEmpty()
        and drop_near_duplicates(no_docs).isEmpty()
    )
