"""Tests for text statistics, quantile sketches, adaptive quality rules and the positive-unlabelled classifier."""

from __future__ import annotations

import tracemalloc
from dataclasses import astuple
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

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
from wayline.llm import quality_classifier, quantile_sketch, text_statistics
from wayline.llm.blocks import split_words
from wayline.llm.descent import minimise
from wayline.llm.quality_classifier import fit_quality_model, with_quality_score
from wayline.llm.quality_rules import apply_quality_rules, sketch_ratios
from wayline.llm.text_statistics import STATISTIC_COLUMNS, with_text_statistics
from wayline.storage import materialize

# Word-level corruptions used to generate low-quality test documents.
WORD_CORRUPTIONS = [
    lambda word: f"{word}###",
    lambda word: f"{word.upper()}!!",
    lambda word: f"{word} " * 8,
]


def corrupt_text(text: str, corruption_index: int) -> str:
    return " ".join(map(WORD_CORRUPTIONS[corruption_index], text.split()))


def measured(docs):
    return materialize(with_text_statistics(docs), "measured")


@pytest.fixture(scope="module")
def odd_measured(odd_docs):
    return measured(
        with_conflicting_columns(
            odd_docs, "n_words", "kept", "score", "norms", "group", "trusted", "value"
        )
    )


@pytest.fixture(scope="module")
def sources(spark):
    """Build a corpus where symbols are common in source 'code' but not 'web'. The last four rows are the test cases."""
    baseline = [(prose(n), "web") for n in range(150)] + [
        (corrupt_text(prose(n), 0), "code") for n in range(35)
    ]
    cases = [
        (corrupt_text(prose(200), 0), source) for source in ("web", "code", "tiny")
    ] + [(prose(201), "tiny")]
    rows = [
        (doc_id, text, "aa", source)
        for doc_id, (text, source) in enumerate(baseline + cases)
    ]
    return measured(
        create_local_df(
            spark, rows, "doc_id long, text string, lang string, source string"
        ).coalesce(2)
    )


def test_statistics_match_hand_computed_values(spark):
    (row,) = sort_by_id(
        with_text_statistics(
            documents(spark, ["Ab ab ab, 12#\n \nAb ab ab, 12#\nÄöü! Äöü!"])
        )
    )
    assert [row[name] for name in STATISTIC_COLUMNS] == [
        10,
        28,
        2,
        2,
        2,
        2,
        4,
        3,
        1,
        0,
        1,
        8,
    ]


def test_statistics_match_brute_force(spark, odd_measured):
    repetitive_texts = [
        "".join(Random(seed).choices(["a ", "b ", "a\n", "é|\r\n", "\n"], k=seed))
        for seed in range(200)
    ]
    for row in records(odd_measured) + records(
        with_text_statistics(documents(spark, repetitive_texts))
    ):
        assert brute_force.compute_text_stats(row["text"]).items() <= row.items()


@pytest.mark.parametrize("vocabulary", [3, 2**10, 2**13, 2**16])
def test_repeated_ngrams_are_exact_per_document_for_any_vocabulary_size(
    spark, vocabulary
):
    # Words are synthetic hex numbers. N-grams that differ in a single word would collide if their keys overflowed.
    words = [f"{number:x}" for number in range(vocabulary)]
    rng = Random(vocabulary)
    ngram = rng.choices(words, k=5)
    near_duplicates = [
        [*ngram, *ngram[:i], replacement, *ngram[i + 1 :]]
        for i in range(5)
        for replacement in words[:3]
    ]
    texts = [
        None,
        "",
        *map(
            " ".join,
            [
                words,
                ngram,
                ngram,
                ngram * 2,
                ngram[:4] * 2,
                *near_duplicates,
                words[-9:] * 2,
            ],
        ),
    ]
    for row in records(with_text_statistics(documents(spark, texts).coalesce(1))):
        assert brute_force.compute_text_stats(row["text"]).items() <= row.items()


def test_repeated_ngram_mask_uses_bounded_memory_per_word():
    words = split_words(pa.array([prose(seed, 500) for seed in range(200)]))
    (_, word_ids), default_pool = words.distinct(), pa.default_memory_pool()
    proxy_pool = pa.proxy_memory_pool(default_pool)
    pa.set_memory_pool(proxy_pool)
    tracemalloc.start()
    try:
        text_statistics._repeated_ngram_mask(words, word_ids)
        peak_bytes = tracemalloc.get_traced_memory()[1] + proxy_pool.max_memory()
    finally:
        tracemalloc.stop()
        pa.set_memory_pool(default_pool)
    assert peak_bytes < 128 * len(word_ids)


def test_merged_sketches_match_global_sketch_and_meet_error_bound(spark):
    values = np.append(np.random.default_rng(1).lognormal(0, 3, 3000), [0.0] * 500)
    df = create_local_df(
        spark,
        [(n % 7, value) for n, value in enumerate([*values, None])],
        "part int, value double",
    )
    merged_df = quantile_sketch.merge(quantile_sketch.sketch(df, ["part"], "value"), [])
    assert_same_rows(merged_df, quantile_sketch.sketch(df, [], "value"))
    count, *estimates = quantile_sketch.estimate_quantiles(
        merged_df, [], {"a": 0.1, "b": 0.5, "c": 0.99}
    ).first()
    exact = np.quantile(values, [0.1, 0.5, 0.99], method="inverted_cdf")
    assert count == 3500 and estimates == pytest.approx(
        exact, rel=quantile_sketch.RELATIVE_ERROR
    )


def test_rules_use_source_thresholds_with_language_fallback(sources):
    rows = sort_by_id(apply_quality_rules(sources))
    assert all(row["kept"] for row in rows[:-4])
    assert [row["kept"] for row in rows[-4:]] == [False, True, False, True]
    assert "symbols" in rows[-4]["failed_rules"] and not rows[-4]["base_failed"]


def test_small_batch_is_evaluated_against_combined_sketches(sources):
    history_df = sources.filter("doc_id < 185")
    batch_df = sources.filter("doc_id >= 185")
    result_df = apply_quality_rules(
        batch_df, sketches=sketch_ratios(history_df).union(sketch_ratios(batch_df))
    )
    assert [row["kept"] for row in sort_by_id(result_df)] == [False, True, False, True]


def test_rules_evaluate_all_edge_case_documents(odd_measured):
    rows = records(apply_quality_rules(odd_measured))
    assert len(rows) == len(make_edge_case_rows()) and {
        row["norms"] for row in rows
    } == {"clash"}
    for row in rows:
        assert row["base_failed"] == (
            row["n_words"] < 10 or 5 * row["n_repeat_words"] > row["n_words"]
        )
        assert row["kept"] == (not row["base_failed"] and not row["failed_rules"])
    assert [row["kept"] for row in rows if row["doc_id"] == 50] == [True] * 3


def test_max_examples_does_not_downsample_unlabelled_corpus(sources):
    capped_model, full_model = (
        fit_quality_model(sources, col("doc_id") < 20, max_examples=limit)
        for limit in (20, 1_000)
    )
    assert np.hstack(astuple(capped_model)) == pytest.approx(
        np.hstack(astuple(full_model))
    )


def test_distributed_training_matches_local_training(sources, monkeypatch):
    monkeypatch.setattr(
        quality_classifier,
        "minimise",
        lambda *args, steps, **kwargs: minimise(*args, 6, **kwargs),
    )
    local_model = fit_quality_model(sources, col("doc_id") < 20)
    monkeypatch.setattr(quality_classifier, "MAX_FETCHED_ROWS", 10)
    distributed_model = fit_quality_model(sources, col("doc_id") < 20)
    assert np.hstack(astuple(distributed_model)) == pytest.approx(
        np.hstack(astuple(local_model))
    )


def test_distributed_loss_evaluations_reuse_generated_code(spark, sources):
    ones = np.ones(len(quality_classifier.FEATURES))
    loss_fn = quality_classifier._make_acceptance_loss(
        quality_classifier._select_features(sources),
        ones / 4,
        ones / 2,
        np.tile(ones, 2),
    )
    compilations = getattr(
        spark._jvm, "org.apache.spark.metrics.source.CodegenMetrics"
    ).METRIC_COMPILATION_TIME()
    first_params, second_params = np.random.default_rng(1).random(
        (2, 1 + 2 * len(ones))
    )
    (first_loss, _), count_before = loss_fn(first_params), compilations.getCount()
    assert (
        loss_fn(second_params)[0] != first_loss
        and compilations.getCount() == count_before
    )


def test_classifier_estimates_prior_and_detects_low_quality_without_negative_labels(
    spark,
):
    texts = [prose(n, 20 + n % 150) for n in range(800)]
    corpus = measured(
        documents(
            spark,
            [
                text if n % 4 else corrupt_text(text, n % 3)
                for n, text in enumerate(texts)
            ],
        )
    )
    model = fit_quality_model(
        corpus.filter("doc_id < 600"), trusted=col("doc_id") % 4 == 1, max_examples=500
    )
    held_out = sort_by_id(with_quality_score(corpus.filter("doc_id >= 600"), model))
    assert model.prior == pytest.approx(0.75, abs=0.05)
    assert sum(row["predicted"] == (row["doc_id"] % 4 > 0) for row in held_out) >= 198


def test_classifier_scores_all_edge_case_documents(odd_measured):
    model = fit_quality_model(odd_measured, trusted=col("doc_id") >= 10)
    rows = records(with_quality_score(odd_measured, model, threshold=0.3))
    assert len(rows) == len(make_edge_case_rows())
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in rows
    )
    assert (
        len({row["score"] for row in rows if not brute_force.words(row["text"])}) == 1
    )


def test_scores_default_to_half_without_trusted_documents(odd_measured, no_docs):
    empty_df = with_text_statistics(no_docs)
    model = fit_quality_model(empty_df, trusted=lit(True))
    assert with_quality_score(odd_measured, model).select(
        "score", "predicted"
    ).distinct().collect() == [(0.5, 1)]
    assert (
        with_quality_score(empty_df, model).isEmpty()
        and apply_quality_rules(empty_df).isEmpty()
    )
