"""Tests for temperature-based source mixing."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from tests.brute_force import group_rows_by
from tests.llm.corpora import (
    LONG_TEXT,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan, records
from wayline.execution import create_local_df
from wayline.llm.mixing import MixingTarget, mix_sources, compute_source_weights
from wayline.operators import joins

SOURCE_TOKEN_COUNTS = {"web": 9_000, "books": 900, "rare": 100}
# Each document has nine words, which count as ten tokens.
SKEWED_DOCS = [
    (f"{name}{n}", prose(n, 9), name)
    for name, tokens in SOURCE_TOKEN_COUNTS.items()
    for n in range(tokens // 10)
]
DOCUMENT_SCHEMA = "doc_id string, text string, source string"


def collect_source_weights(spark, target, token_counts=SOURCE_TOKEN_COUNTS):
    weights_df = compute_source_weights(
        create_local_df(spark, token_counts.items(), "source string, tokens long"),
        target,
    )
    return {row.source: row for row in weights_df.collect()}


def test_exponent_achieves_target_entropy(spark):
    weights = collect_source_weights(spark, MixingTarget(entropy=0.8, max_epochs=100))
    scaled_counts = {
        source: tokens ** weights["web"].exponent
        for source, tokens in SOURCE_TOKEN_COUNTS.items()
    }
    assert all(
        weights[source].weight
        == pytest.approx(scaled_counts[source] / sum(scaled_counts.values()))
        for source in SOURCE_TOKEN_COUNTS
    )
    assert -sum(
        row.weight * math.log(row.weight, 3) for row in weights.values()
    ) == pytest.approx(0.8, abs=1e-5)


def test_max_epochs_takes_precedence_over_entropy_and_budget(spark):
    weights = collect_source_weights(
        spark, MixingTarget(budget_share=1, entropy=1, max_epochs=4)
    )
    assert weights["rare"].epochs == pytest.approx(4) and sum(
        row.quota for row in weights.values()
    ) in (9_999, 10_000)
    assert {
        row.epochs
        for row in collect_source_weights(
            spark, MixingTarget(budget_share=9, max_epochs=2)
        ).values()
    } == {2}


def test_balanced_sources_are_not_reweighted(spark):
    assert (
        collect_source_weights(spark, MixingTarget(), {"a": 50, "b": 50, "c": 52})[
            "a"
        ].exponent
        == 1
    )


def test_sources_fill_quotas_evenly_regardless_of_partitioning(
    spark, monkeypatch, configure
):
    target = MixingTarget(1.0, entropy=0.7, max_epochs=50)
    docs = create_local_df(spark, SKEWED_DOCS, DOCUMENT_SCHEMA)
    mixed_df = mix_sources(docs, target, block_tokens=200)
    weights = collect_source_weights(spark, target)
    rows = records(mixed_df)
    for source, samples in group_rows_by(rows, "source").items():
        assert 10 * len(samples) == weights[source].quota // 10 * 10
        assert set(Counter(row["doc_id"] for row in samples).values()) <= {
            int(weights[source].epochs) + n for n in (0, 1)
        }
        assert len({(row["doc_id"], row["epoch"]) for row in samples}) == len(samples)
        assert sum(row["progress"] < 0.5 for row in samples) / len(
            samples
        ) == pytest.approx(0.5, abs=0.15)
    assert not any(
        operator in get_physical_plan(mixed_df) for operator in ("Python", "Arrow")
    )

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert_same_rows(mix_sources(docs.repartition(5), target, block_tokens=200), rows)


def test_different_seeds_sample_different_documents(spark):
    docs = create_local_df(spark, SKEWED_DOCS, DOCUMENT_SCHEMA)
    first_ids, second_ids = (
        {row.doc_id for row in mix_sources(docs, seed=seed).collect()}
        for seed in (1, 2)
    )
    assert len(first_ids) == len(second_ids) and first_ids != second_ids


def test_full_epochs_repeat_every_edge_case_document(odd_docs):
    docs = with_conflicting_columns(
        odd_docs,
        "epoch",
        "progress",
        "weight",
        "visit",
        "of_source",
        "block",
        "tokens",
        "draw",
    )
    mixed_df = mix_sources(docs, MixingTarget(budget_share=2, entropy=0, max_epochs=2))
    expected = [
        (row, "clash", epoch) for row in make_edge_case_rows() for epoch in (0, 1)
    ]
    assert mixed_df.columns == docs.columns
    assert_same_rows(mixed_df.select(*odd_docs.columns, "visit", "epoch"), expected)


def test_skips_over_quota_document_and_samples_duplicates_together(odd_docs):
    rows = records(
        mix_sources(odd_docs, MixingTarget(budget_share=0.5, max_epochs=2.5))
    )
    assert LONG_TEXT not in [row["text"] for row in rows]
    assert set(
        Counter(row["epoch"] for row in rows if row["doc_id"] == 50).values()
    ) == {3}


def test_handles_empty_input_and_rejects_invalid_target(no_docs):
    assert mix_sources(no_docs).isEmpty()
    with pytest.raises(ValueError, match="positive"):
        MixingTarget(budget_share=0)
