"""Tests for closed-syncmer fingerprints."""

from __future__ import annotations

from itertools import pairwise
from os.path import commonprefix

import pytest
from pyspark.sql.functions import col

from tests.llm import brute_force
from tests.llm.corpora import (
    sort_by_id,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, records
from wayline.execution import create_local_df
from wayline.llm import syncmers


def compare_pairs(spark, pairs, compare_fn):
    pairs_df = create_local_df(spark, pairs, "one string, other string")
    anchors_df = pairs_df.select(
        *[syncmers.anchors(name).alias(name) for name in pairs_df.columns]
    )
    return [
        row[0]
        for row in anchors_df.select(compare_fn(col("one"), col("other"))).collect()
    ]


def test_anchors_match_brute_force_on_edge_cases(odd_docs):
    rows = records(
        syncmers.with_fingerprints(
            with_conflicting_columns(odd_docs, "anchors", "fingerprint", "x", "hash")
        )
    )
    assert len(rows) == len(make_edge_case_rows()) and {row["x"] for row in rows} == {
        "clash"
    }
    for row in rows:
        assert [
            tuple(anchor.values()) for anchor in row["anchors"]
        ] == brute_force.find_syncmers(row["text"])
    pairs = {
        (frozenset(anchor["hash"] for anchor in row["anchors"]), row["fingerprint"])
        for row in rows
    }
    assert (
        len(pairs)
        == len({hashes for hashes, _ in pairs})
        == len({digest for _, digest in pairs})
    )


@pytest.mark.parametrize(
    ("k", "s"), [(3, 1), (7, 2), (9, 3), (16, 4), (17, 4), (31, 5)]
)
def test_anchors_match_brute_force_across_lengths_and_ties(spark, k, s):
    texts = [
        None,
        *[
            text[:length]
            for text in (prose(1, lang="bb"), "a" * 90, "aab" * 30)
            for length in range(90)
        ],
    ]
    for row in records(
        syncmers.with_fingerprints(documents(spark, [*texts, prose(2, 900)]), k=k, s=s)
    ):
        assert [
            tuple(anchor.values()) for anchor in row["anchors"]
        ] == brute_force.find_syncmers(row["text"], k, s)


def test_syncmer_filter_avoids_null_compaction(odd_docs):
    plan = get_physical_plan(syncmers.with_fingerprints(odd_docs))
    assert (
        plan.count("crc32(") == plan.count("filter(") == 1
        and "isnotnull(lambda" not in plan
    )


def test_anchor_fields_are_not_nullable(odd_docs):
    anchor_type = (
        syncmers.with_fingerprints(odd_docs).schema["anchors"].dataType.elementType
    )
    assert not any(field.nullable for field in anchor_type)


def test_anchors_have_expected_density_and_bounded_gaps(spark):
    (row,) = sort_by_id(
        syncmers.with_fingerprints(documents(spark, [prose(1, 4000)]), k=10, s=3)
    )
    positions = [anchor["position"] for anchor in row["anchors"]]
    assert len(positions) / len(row["text"]) == pytest.approx(2 / 8, abs=0.03)
    assert (
        max(current - previous for previous, current in pairwise(positions)) <= 10 - 3
    )


def test_similarity_reflects_text_overlap(spark):
    first, second, third = (prose(seed, 600) for seed in range(3))
    pairs = [
        (first, first),
        (f"{first} {second}", f"{third} {first}"),
        (first, second),
        (None, ""),
        (first, None),
    ]
    assert compare_pairs(spark, pairs, syncmers.likeness) == pytest.approx(
        [1, 1 / 3, 0, 1, 0], abs=0.04
    )


def test_half_edited_short_and_unspaced_texts_remain_partially_similar(spark):
    # Synthetic test data: pair each text with a copy whose second half has its case swapped.
    short = [prose(length)[:length].strip() for length in range(2, 120)]
    unspaced = [",".join(prose(1, 600, lang).split()) for lang in ("aa", "cc")]
    pairs = [
        (text, text[: -(len(text) // 2)] + text[-(len(text) // 2) :].swapcase())
        for text in short + unspaced
    ]
    similarities = compare_pairs(spark, pairs, syncmers.likeness)
    assert all(0 < similarity < 1 for similarity in similarities)
    assert similarities[-2:] == pytest.approx([1 / 3, 1 / 3], abs=0.04)


def test_appending_one_character_keeps_similarity_high_at_any_length(spark):
    text = "".join(prose(1).split())
    assert (
        min(
            compare_pairs(
                spark,
                [(text[:n], text[: n + 1]) for n in range(8, 100)],
                syncmers.likeness,
            )
        )
        > 0.7
    )


def test_alignment_finds_moved_passage_and_its_shift(spark):
    passage = prose(1, 200)
    short_passage = prose(2, 60)
    left = f"{prose(3, 30)} {passage} {short_passage}"
    right = f"{short_passage} {prose(4, 40)} {passage}"
    alignment, unrelated, empty = compare_pairs(
        spark,
        [(left, right), (passage, short_passage), (None, None)],
        syncmers.alignment,
    )
    left_start = left.index(passage) - 1
    right_start = right.index(passage) - 1
    shared = (
        commonprefix([left[left_start::-1], right[right_start::-1]])[::-1] + passage
    )
    positions = [
        left.index(shared) + position
        for position, *_ in brute_force.find_syncmers(shared)
    ]
    assert alignment.asDict() == {
        "anchors": len(positions),
        "shift": right_start - left_start,
        "first": positions[0],
        "last": positions[-1],
    }
    assert unrelated is empty is None


def test_fingerprints_require_no_python_udf_or_shuffle(odd_docs, no_docs):
    assert not any(
        node in get_physical_plan(syncmers.with_fingerprints(odd_docs))
        for node in ("Python", "Arrow", "Exchange")
    )
    assert syncmers.with_fingerprints(no_docs).isEmpty()
    with pytest.raises(ValueError, match="inner runs"):
        syncmers.anchors("text", k=3, s=2)
