"""Toxicity severity grading with cumulative-link ordinal regression (McCullagh, 1980).

The probability that a text exceeds grade ``k`` is ``sigmoid(weights . features - thresholds[k])``. Weights are shared
across grades and thresholds are ordered, so these probabilities never cross. Grade 0 is non-toxic. Features are
sparse: each is the square root of a term's frequency in the text, as a percentage. A term is either a word or a stem
with a trailing hyphen that matches by prefix, so the model generalizes to unlabelled variants of an insult.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, expr, lit, log, when

from wayline.execution import ship_library
from wayline.llm.blocks import (
    Fields,
    iter_block_slices,
    letter_words,
    sanitize_text,
    with_block_fields,
)
from wayline.llm.columns import bounded_sample
from wayline.llm.descent import minimise, sigmoid
from wayline.storage import materialize

MAX_EXAMPLES = 30_000
MAX_TERMS = 5_000
MAX_GRADE = 100
STEM_LENGTHS = range(3, 9)
# G-test critical values for p = 0.01 and p = 0.001.
_SUGGESTIVE, _CLEAR = 6.63, 10.83
# Even weak associations are significant in large samples, so also require a minimum effect size.
_MIN_ODDS_RATIO = 3
# Pseudo-count of neutral words added to every text, so that a single word cannot dominate a very short one.
_PADDING_WORDS = 50
_RIDGE_PENALTY = 0.05


@dataclass(frozen=True)
class SeverityModel:
    """Model terms (most predictive first), their weights, and the increasing thresholds between adjacent grades."""

    terms: list[str]
    weights: np.ndarray
    thresholds: np.ndarray


def labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    grade: str,
    max_examples: int = MAX_EXAMPLES,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Return ``text`` and ``grade`` for at most ``max_examples`` labelled documents, without shuffling the corpus.

    Labels with a null id or a null or negative grade are dropped. Texts are deduplicated, keeping the highest grade.
    """
    graded = labels.select(
        col(doc_id).alias("id"), col(grade).cast("int").alias("grade")
    ).filter("grade >= 0")
    sampled_labels = broadcast(
        bounded_sample(graded.dropna(), max_examples, "id", "grade")
    )
    texts = docs.select(
        col(doc_id).alias("id"), sanitize_text(text).alias("text")
    ).join(sampled_labels, "id")
    return materialize(
        texts.groupBy("text").agg(F.max("grade").alias("grade")), "toxicity-examples"
    )


def grade_by_intensity(
    examples: DataFrame, cuts: Sequence[float] = (2.5, 3.5)
) -> DataFrame:
    """Convert binary labels (grades 0 and 1) into ``len(cuts) + 2`` severity grades.

    Abusive terms are those that occur almost exclusively in toxic texts. A text's intensity is the sum of their
    features, so it increases with both their frequency and variety. A toxic text gains one grade per cut it reaches.
    """
    abusive_terms = _select_predictive_terms(examples, _CLEAR, min_precision=0.9)

    def compute_intensity(texts: pa.Array) -> Fields:
        rows, _, values = _extract_sparse_features(texts, abusive_terms)
        return {"intensity": np.bincount(rows, values, len(texts))}

    scored = with_block_fields(
        examples, sanitize_text("text"), compute_intensity, "intensity double"
    )
    toxic_grade = sum([(col("intensity") >= cut).cast("int") for cut in cuts], lit(1))
    return scored.select(
        "text",
        when(col("grade") > 0, toxic_grade).otherwise(col("grade")).alias("grade"),
    )


def fit_severity(
    examples: DataFrame, max_examples: int = MAX_EXAMPLES
) -> SeverityModel:
    """Fit the model on at most ``max_examples`` rows of ``text`` and ``grade``, ignoring ungraded rows.

    The vocabulary is the top ``MAX_TERMS`` terms most significantly overrepresented in toxic texts. Weights are
    non-negative, so no word can offset abuse. With no toxic examples, the model always predicts grade 0.
    """
    graded = materialize(
        examples.select("text", "grade").filter("grade >= 0"), "graded-examples"
    )
    if graded.count() > max_examples:
        graded = materialize(
            bounded_sample(graded, max_examples, "text", "grade"), "graded-examples"
        )
    terms = _select_predictive_terms(graded, _SUGGESTIVE)

    def featurize(texts: pa.Array) -> Fields:
        rows, columns, values = _extract_sparse_features(texts, terms)
        return {
            "terms": _group_by_text(texts, rows, columns),
            "values": _group_by_text(texts, rows, values),
        }

    features = with_block_fields(
        graded,
        sanitize_text("text"),
        featurize,
        "terms array<int>, values array<double>",
    )
    table = features.drop("text").toArrow().combine_chunks()
    rows = pc.list_parent_indices(table["terms"]).to_numpy()
    grades = table["grade"].to_numpy()
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("terms", "values")
    )
    if grades.max(initial=0) > MAX_GRADE:
        raise ValueError(f"grades must be whole numbers from 0 to {MAX_GRADE}")
    return SeverityModel(
        terms, *_maximise_likelihood(rows, columns, values, grades, len(terms))
    )


def with_severity(
    docs: DataFrame, model: SeverityModel, text: str = "text"
) -> DataFrame:
    """Score each full text, adding expected ``severity``, median ``grade`` and ``toxic_chance``, or P(grade > 0).

    A probability of exactly 0.5 resolves to the lower grade. Null and empty texts score the same as any text with no
    model terms. Every row, including duplicates, is kept and scored independently, so empty input produces empty
    output. Existing columns with the same names are replaced.
    """

    def predict(texts: pa.Array) -> Fields:
        rows, columns, values = _extract_sparse_features(texts, model.terms)
        scores = np.bincount(rows, values * model.weights[columns], len(texts))
        exceedance_probs = sigmoid(scores[:, None] - model.thresholds)
        return {
            "severity": exceedance_probs.sum(axis=1),
            "grade": (exceedance_probs > 0.5).sum(axis=1),
            "toxic_chance": exceedance_probs.max(axis=1, initial=0.0),
        }

    return with_block_fields(
        docs,
        sanitize_text(text),
        predict,
        "severity double, grade int, toxic_chance double",
    )


def _select_predictive_terms(
    examples: DataFrame, min_statistic: float, min_precision: float = 0.0
) -> list[str]:
    """Select the terms most predictive of a grade above 0, ranked by G statistic with longer terms first on ties."""
    total, n_toxic = examples.agg(count("*"), count_if(col("grade") > 0)).first()
    if not 0 < n_toxic < total:
        return []

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _term_counts(batch[part])
            for batch in batches
            for part in iter_block_slices(batch["text"])
        )

    ship_library(examples.sparkSession)
    labelled = examples.select(
        sanitize_text("text").alias("text"), expr("(grade > 0) IS TRUE AS is_toxic")
    )
    by_term = labelled.mapInArrow(
        count_terms, "term string, texts long, hits long"
    ).groupBy("term")
    counts = by_term.agg(F.sum("texts").alias("texts"), F.sum("hits").alias("hits"))
    doc_freq = col("texts")
    toxic_freq = col("hits")
    base_rate = n_toxic / total
    observed_and_expected = [
        (toxic_freq, doc_freq * base_rate),
        (doc_freq - toxic_freq, doc_freq * (1 - base_rate)),
        (n_toxic - toxic_freq, (total - doc_freq) * base_rate),
        (total - n_toxic - doc_freq + toxic_freq, (total - doc_freq) * (1 - base_rate)),
    ]
    statistic = 2 * sum(
        when(obs > 0, obs * log(obs / exp)).otherwise(0)
        for obs, exp in observed_and_expected
    )
    raises_odds = (
        toxic_freq * (1 - base_rate)
        > _MIN_ODDS_RATIO * (doc_freq - toxic_freq) * base_rate
    )
    predictive = counts.filter(
        raises_odds
        & (toxic_freq > doc_freq * min_precision)
        & (statistic >= min_statistic)
    )
    ranked = predictive.orderBy(statistic.desc(), F.length("term").desc(), "term")
    return [row.term for row in ranked.limit(MAX_TERMS).collect()]


def _term_counts(block: pa.RecordBatch) -> pa.RecordBatch:
    """Count the documents (``texts``) and toxic documents (``hits``) that contain each ``term`` in a block."""
    words = letter_words(block["text"])
    unique_words, word_ids = words.distinct()
    rows, doc_word_ids, _ = _count_index_pairs(words.rows, word_ids)
    is_toxic = block["is_toxic"].to_numpy(zero_copy_only=False)
    batches = []
    for terms in map(pc.dictionary_encode, _extract_terms(unique_words)):
        term_ids, n_terms = terms.indices.fill_null(-1).to_numpy()[doc_word_ids], len(
            terms.dictionary
        )
        doc_rows, doc_term_ids, _ = _count_index_pairs(
            rows[term_ids >= 0], term_ids[term_ids >= 0]
        )
        counts = [
            np.bincount(ids, minlength=n_terms)
            for ids in (doc_term_ids, doc_term_ids[is_toxic[doc_rows]])
        ]
        batches.append(
            pa.record_batch([terms.dictionary, *counts], ["term", "texts", "hits"])
        )
    return pa.concat_batches(batches)


def _extract_terms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their stems for each stem length, with nulls where a word is too short."""
    words = words.cast(pa.string())
    lengths = pc.utf8_length(words)
    yield words
    for length in STEM_LENGTHS:
        stems = pc.utf8_replace_slice(words, length, 2**31 - 1, "-")
        yield pc.if_else(pc.greater_equal(lengths, length), stems, None)


def _group_by_text(
    texts: pa.Array, rows: np.ndarray, values: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(len(texts) + 1)), values
    )


def _count_index_pairs(
    rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, counts = np.unique(rows << 32 | columns, return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, counts


def _extract_sparse_features(
    texts: pa.Array, vocabulary: Sequence[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document-term features in COO format. Each word counts only towards its first vocabulary match."""
    words = letter_words(texts)
    vocab_array = pa.array(vocabulary, pa.string())
    unique_words, word_ids = words.distinct()
    first_matches = pc.min_element_wise(
        *[pc.index_in(terms, vocab_array) for terms in _extract_terms(unique_words)]
    )
    term_ids = first_matches.fill_null(-1).to_numpy()[word_ids]
    rows, columns, counts = _count_index_pairs(
        words.rows[term_ids >= 0], term_ids[term_ids >= 0]
    )
    return rows, columns, np.sqrt(100 * counts / (words.counts[rows] + _PADDING_WORDS))


def _maximise_likelihood(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    grades: np.ndarray,
    n_terms: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and thresholds, parameterized as the weights, the first threshold and the threshold gaps."""
    n_cuts = int(grades.max(initial=0))
    if not n_cuts:
        return np.zeros(n_terms), np.zeros(0)

    def gradient(params: np.ndarray) -> np.ndarray:
        scores = np.bincount(rows, values * params[columns], len(grades))
        edges = np.concatenate([[-np.inf], params[n_terms:].cumsum(), [np.inf]])
        cdf_lo = sigmoid(edges[grades] - scores)
        cdf_hi = sigmoid(edges[grades + 1] - scores)
        # P(grade) = cdf_hi * (1 - cdf_lo) * (1 - exp(-gap)), which is numerically stable where cdf_hi - cdf_lo is not.
        d_gap = 1 / np.expm1(np.diff(edges))[grades]
        d_edges = np.bincount(grades, cdf_lo + d_gap, n_cuts + 2) + np.bincount(
            grades + 1, cdf_hi - 1 - d_gap, n_cuts + 2
        )
        d_weights = np.bincount(columns, values * (1 - cdf_lo - cdf_hi)[rows], n_terms)
        return np.concatenate(
            [
                d_weights + _RIDGE_PENALTY * params[:n_terms],
                d_edges[1:-1][::-1].cumsum()[::-1],
            ]
        )

    lower_bounds = np.concatenate(
        [np.zeros(n_terms), [-np.inf], np.full(n_cuts - 1, 1e-3)]
    )
    solution = minimise(
        gradient,
        np.concatenate([np.zeros(n_terms), np.ones(n_cuts)]),
        steps=400,
        rate=0.2,
        lowest=lower_bounds,
    )
    return solution[:n_terms], solution[n_terms:].cumsum()
