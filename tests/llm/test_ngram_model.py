"""Tests for Elias-Fano sequences, packed arrays (``parcels``) and the trigram model built on them."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from tests.llm.brute_force import TrigramModel
from tests.llm.corpora import (
    sort_by_id,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, records
from wayline.llm import ngram_trie, parcels
from wayline.llm.elias_fano import EliasFano, PackedInts
from wayline.llm.ngram_model import NgramModel, fit_ngram_model, score_texts
from wayline.llm.routing import FAN_OUT

INTEGER_LISTS = st.lists(
    st.integers(0, 300) | st.integers(0, 2**62 - 1), max_size=200
) | st.lists(st.integers(0, 40))
TRAINING_TEXTS = [prose(seed, 300) for seed in range(40)] + [
    f"{prose(seed, 1)} ka to" for seed in range(600)
]
SCORING_TEXTS = [
    *TRAINING_TEXTS[:5],
    *[prose(seed, 300) for seed in range(50, 60)],
    prose(1, lang="bb"),
    "ka to",
    "",
]


def assert_scores_match(rows: list[dict], reference_model: TrigramModel) -> None:
    for row in rows:
        expected = reference_model.scores(row["text"])
        assert (row["n_tokens"], row["n_known"]) == (
            expected["n_tokens"],
            expected["n_known"],
        )
        assert row["base_score"] == pytest.approx(expected["base_score"], rel=1e-9)
        assert row["score"] == pytest.approx(
            expected["score"], abs=row["n_tokens"] / (2 * ngram_trie.QUANTISATION_STEPS)
        )


@settings(deadline=None, database=None)
@given(INTEGER_LISTS, INTEGER_LISTS)
def test_elias_fano_round_trips_and_finds_successors(numbers, others):
    values = np.array(sorted(numbers), np.int64)
    queries = np.array(numbers + others, np.int64)
    sequence = EliasFano(EliasFano.encode(values))
    indices, is_exact_match = sequence.successor(queries)
    assert np.array_equal(sequence[np.arange(len(sequence))], values)
    assert np.array_equal(indices, np.searchsorted(values, queries))
    assert np.array_equal(is_exact_match, np.isin(queries, values))


@settings(deadline=None, database=None)
@given(INTEGER_LISTS, INTEGER_LISTS)
def test_decoded_sequence_matches_encoded_sequence(numbers, others):
    values = np.array(sorted(numbers), np.int64)
    queries = np.array(numbers + others, np.int64)
    sequence = EliasFano(EliasFano.encode(values))
    decoded = sequence.decoded()
    assert np.array_equal(decoded[np.arange(len(decoded))], values)
    assert np.array_equal(decoded.successor(queries), sequence.successor(queries))


@settings(deadline=None, database=None)
@given(INTEGER_LISTS)
def test_packed_integers_and_arrays_round_trip(numbers):
    values = np.array([*numbers, 2**32 + 6], np.int64) - 7
    assert np.array_equal(
        PackedInts(PackedInts.encode(values))[np.arange(len(values))], values
    )
    packed = parcels.pack(np.array([values, -values]))
    assert np.array_equal(
        parcels.unpack(packed), [values, -values]
    ) and parcels.count_entries(packed) == len(values)


def test_elias_fano_overhead_is_about_two_bits_per_value():
    values = np.sort(np.random.default_rng(1).integers(0, 2**26, 2**16))
    assert 64 * len(EliasFano.encode(values)) / len(values) < 10 + 2.1


def test_smoothed_probabilities_sum_to_one_per_context():
    model = TrigramModel(["a b a b c", "b a", ""])
    for context in [(None, None), (None, "a"), ("a", "b"), ("c", "a"), ("new", "new")]:
        assert sum(
            model.chance(*context, word) for word in ("a", "b", "c", None, "new")
        ) == pytest.approx(1)


def test_scores_match_reference_regardless_of_sharding(spark, tmp_path, configure):
    train_docs = documents(spark, TRAINING_TEXTS)
    docs = documents(spark, SCORING_TEXTS)
    unsharded_rows = sort_by_id(
        score_texts(docs, fit_ngram_model(train_docs), keep=("doc_id", "text"))
    )
    assert_scores_match(unsharded_rows, TrigramModel(TRAINING_TEXTS))
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    for max_frequent in (0, 400):
        model_dir = tmp_path / f"model of {max_frequent}%"
        fit_ngram_model(
            train_docs,
            folder=str(model_dir),
            tokens_per_shard=2_000,
            max_frequent=max_frequent,
        )
        sharded_model = NgramModel.load(spark, str(model_dir))
        assert sharded_model.shards == len(list(model_dir.rglob("*.trie"))) == 8
        assert_same_rows(
            score_texts(docs, sharded_model, keep=("doc_id", "text")), unsharded_rows
        )


@pytest.mark.parametrize("is_adaptive", [True, False])
def test_multi_hop_routing_does_not_change_scores(
    spark, configure, many_partitions, is_adaptive
):
    train_docs = documents(spark, TRAINING_TEXTS)
    docs = documents(spark, SCORING_TEXTS)
    direct_df = score_texts(docs, fit_ngram_model(train_docs))
    configure("spark.sql.adaptive.enabled", is_adaptive)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    multi_hop_df = score_texts(
        docs, fit_ngram_model(train_docs, tokens_per_shard=3_000, fan_out=2), fan_out=2
    )
    assert sort_by_id(multi_hop_df) == sort_by_id(direct_df)


@pytest.mark.parametrize(
    ("tokens_per_shard", "fan_out"), [(8_000, FAN_OUT), (5_000, 2)]
)
def test_task_retries_do_not_change_scores(
    spark, monkeypatch, tokens_per_shard, fan_out
):
    train_docs = documents(spark, TRAINING_TEXTS)
    docs = documents(spark, SCORING_TEXTS)
    original_map_in_arrow = type(docs).mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("a made-up loss of the executor")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(type(docs), "mapInArrow", flaky_map_in_arrow)
    model = fit_ngram_model(
        train_docs, tokens_per_shard=tokens_per_shard, fan_out=fan_out
    )
    rows = sort_by_id(
        score_texts(docs, model, keep=("doc_id", "text"), fan_out=fan_out)
    )
    assert len(rows) == len(SCORING_TEXTS)
    assert_scores_match(rows, TrigramModel(TRAINING_TEXTS))


def test_word_order_affects_trigram_score_but_not_unigram_score(spark):
    phrases = [prose(seed, 5).lower().rstrip(".") for seed in range(30)]
    texts = [
        " ".join(np.random.default_rng(seed).choice(phrases, 20)) for seed in range(101)
    ]
    held_out_docs = documents(spark, [texts[0], " ".join(reversed(texts[0].split()))])
    original_row, reversed_row = sort_by_id(
        score_texts(held_out_docs, fit_ngram_model(documents(spark, texts[1:])))
    )
    assert (
        original_row["score"]
        > original_row["base_score"]
        == reversed_row["base_score"]
        > reversed_row["score"]
    )


def test_scores_all_highly_compressible_duplicates(spark, configure):
    text = "ka to " * 25_000
    model = fit_ngram_model(documents(spark, TRAINING_TEXTS))
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 12)
    rows = sort_by_id(
        score_texts(documents(spark, [text] * 36), model, keep=("doc_id", "text"))
    )
    assert [row | {"doc_id": 0} for row in rows] == [rows[0]] * 36
    assert_scores_match(rows[:1], TrigramModel(TRAINING_TEXTS))


def test_fits_and_scores_edge_case_documents(odd_docs):
    docs = with_conflicting_columns(odd_docs, "score", "carried", "shard", "tokens")
    model = fit_ngram_model(docs, tokens_per_shard=80_000)
    reference_model = TrigramModel(row[1] for row in make_edge_case_rows())
    rows = records(score_texts(docs, model, keep=docs.columns))
    assert model.train_tokens == reference_model.tokens
    assert_same_rows(
        [list(row.values())[:8] for row in rows],
        [(row, ["clash"] * 3) for row in make_edge_case_rows()],
    )
    assert_scores_match(rows, reference_model)


def test_model_fit_on_empty_corpus_returns_zero_log_probability(spark, no_docs):
    model = fit_ngram_model(no_docs)
    assert score_texts(documents(spark, ["ka to"]), model).collect() == [
        (0, 3, 0, 0.0, 0.0)
    ]
    assert score_texts(no_docs, model).isEmpty()
