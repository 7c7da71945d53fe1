"""Language identification with support for multilingual documents (based on Lui, Lau and Baldwin, 2014).

Each word is assumed to come from one language, with a likelihood given by its byte n-grams. Expectation-maximisation
(EM) estimates a document's language proportions, and a language is kept only if its log-likelihood gain exceeds a
penalty.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wayline.llm.blocks import Fields, letter_words, lengths_to_offsets
from wayline.llm.markov import CharacterModels, fit_character_models, with_model_fields

UNDETERMINED = "und"
_OUTPUT_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"
_EM_STEPS = 15
# Caps how much log-likelihood a single word, such as a name or a code, can count against a language.
_MAX_WORD_EVIDENCE = 10.0
_UNKNOWN_LANGUAGE_PRIOR = 1e-3


def fit_language_models(
    docs: DataFrame, lang: str = "lang", text: str = "text"
) -> CharacterModels:
    """Fit a byte 4-gram model per language on all documents with a non-null language.

    Duplicate rows are each counted, null texts contribute nothing, and empty input gives an empty set of models.
    """
    return fit_character_models(docs, col(lang), text, letter_words, order=4)


def identify_languages(
    docs: DataFrame, models: CharacterModels, penalty: float = 12.0, text: str = "text"
) -> DataFrame:
    """Add the ``languages`` detected in each full text, the dominant language ``lang_pred``, and its ``score``.

    ``languages`` lists each language's share of the words, largest first; words that match no trained language count
    as ``und``. Each additional language must raise the log-likelihood by ``penalty`` plus half the log of the word
    count; there is no other limit on the number of languages.
    ``lang_pred`` is always a trained language, with ties broken by name. ``score`` is its share times the confidence
    in the selected set, so it is low for mixed, very short and unknown-language texts.

    A text that is null or has no letters gets ``und``, a score of 0 and no languages, as does every text if
    ``models`` is empty. All rows, including duplicates, are preserved and processed independently, so empty input
    gives empty output. Existing columns with the same names are replaced.
    """
    return with_model_fields(
        docs,
        text,
        models,
        letter_words,
        partial(_identify_block, penalty=penalty),
        _OUTPUT_SCHEMA,
    )


def _identify_block(texts: pa.Array, models: CharacterModels, penalty: float) -> Fields:
    labels = np.array([*models.labels, UNDETERMINED], object)
    shares = np.zeros((len(texts), len(labels)))
    scores = np.zeros(len(texts))
    predictions = np.full(len(texts), len(models.labels))
    has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    if models.labels and has_letters.any():
        words = letter_words(texts.filter(has_letters))
        distinct_words, word_indices = words.distinct()
        log_likelihoods = _word_log_likelihoods(distinct_words, models).take(
            word_indices, axis=1
        )
        training_bytes = models.trained_bytes() + 1.0
        log_prior = np.log(
            np.append(training_bytes / training_bytes.sum(), _UNKNOWN_LANGUAGE_PRIOR)
        )
        monolingual_scores = (
            _sum_per_document(log_likelihoods, words.counts) + log_prior[:, None]
        )
        mixtures = _select_mixtures(
            np.exp(log_likelihoods), words.counts, monolingual_scores, penalty
        )
        posterior = np.exp(monolingual_scores - monolingual_scores.max(axis=0))
        confidence = (posterior * (mixtures > 0)).sum(axis=0) / posterior.sum(axis=0)
        known_shares = mixtures[:-1]
        predictions[has_letters] = np.where(
            known_shares.any(axis=0),
            known_shares.argmax(axis=0),
            monolingual_scores[:-1].argmax(axis=0),
        )
        shares[has_letters], scores[has_letters] = mixtures.T, np.minimum(
            known_shares.max(axis=0) * confidence, 1.0
        )
    return {
        "lang_pred": labels[predictions],
        "score": scores,
        "languages": _to_language_lists(shares, labels),
    }


def _word_log_likelihoods(words: pa.Array, models: CharacterModels) -> np.ndarray:
    """Return log-likelihoods relative to each word's maximum, with a final row for a uniform byte model."""
    uniform_baseline = -np.log(256) * (pc.binary_length(words).to_numpy() + 1)
    log_likelihoods = np.vstack(
        [models.log_likelihoods(words), uniform_baseline.astype(np.float32)]
    )
    return np.maximum(
        log_likelihoods - log_likelihoods.max(axis=0), -_MAX_WORD_EVIDENCE
    )


def _select_mixtures(
    likelihoods: np.ndarray,
    counts: np.ndarray,
    monolingual_scores: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Return the proportions (languages x documents) of the language set with the best penalised likelihood."""
    top_language = monolingual_scores.argmax(axis=0)
    mixtures = np.eye(len(monolingual_scores))[:, top_language]
    top_likelihoods = likelihoods[
        np.repeat(top_language, counts), np.arange(counts.sum())
    ]
    # The log-likelihood is concave, so if a small share of any other language lowers it, EM converges to the top one.
    may_be_mixed = (
        _sum_per_document(likelihoods / top_likelihoods, counts) > counts
    ).any(axis=0)
    if not may_be_mixed.any():
        return mixtures
    best_score = _sum_per_document(np.log(top_likelihoods), counts)[may_be_mixed]
    likelihoods = likelihoods[:, np.repeat(may_be_mixed, counts)]
    counts = counts[may_be_mixed]
    best_mixtures = mixtures[:, may_be_mixed]
    full_mixtures, full_score = _run_em(
        likelihoods, counts, np.ones_like(best_mixtures)
    )
    ranks = np.argsort(-full_mixtures, axis=0, kind="stable").argsort(axis=0)
    # Jensen's inequality bounds the log-likelihood, so we can stop once no larger set can offset its penalty.
    marginals = (
        np.repeat(full_mixtures.astype(np.float32), counts, axis=1) * likelihoods
    ).sum(axis=0)
    upper_bound = full_score + counts * np.log(
        _sum_per_document(likelihoods / marginals, counts).max(axis=0) / counts
    )
    for num_languages in range(2, len(monolingual_scores) + 1):
        total_penalty = (num_languages - 1) * (penalty + np.log(counts) / 2)
        can_improve = upper_bound - total_penalty > best_score
        if not can_improve.any():
            break
        initial = (full_mixtures * (ranks < num_languages))[:, can_improve]
        proportions, score = _run_em(
            likelihoods[:, np.repeat(can_improve, counts)], counts[can_improve], initial
        )
        score -= total_penalty[can_improve]
        best_mixtures[:, can_improve] = np.where(
            score > best_score[can_improve], proportions, best_mixtures[:, can_improve]
        )
        best_score[can_improve] = np.maximum(score, best_score[can_improve])
    mixtures[:, may_be_mixed] = best_mixtures
    return mixtures


def _run_em(
    likelihoods: np.ndarray, counts: np.ndarray, initial: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM and return each document's proportions and log-likelihood. A language initialised to 0 stays at 0."""
    likelihoods = np.ascontiguousarray(likelihoods)
    proportions = initial
    for _ in range(_EM_STEPS):
        responsibilities = (
            np.repeat(proportions.astype(np.float32), counts, axis=1) * likelihoods
        )
        responsibilities /= responsibilities.sum(axis=0)
        expected_counts = np.add.reduceat(
            responsibilities, lengths_to_offsets(counts)[:-1], axis=1
        ).astype(float)
        # Flush tiny values to zero to avoid subnormal floats, which are very slow.
        expected_counts[expected_counts < 1e-9] = 0
        proportions = expected_counts / expected_counts.sum(axis=0)
    marginals = (
        np.repeat(proportions.astype(np.float32), counts, axis=1) * likelihoods
    ).sum(axis=0)
    return proportions, _sum_per_document(np.log(marginals), counts)


def _sum_per_document(word_values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(
        word_values, lengths_to_offsets(counts)[:-1], axis=-1, dtype=float
    )


def _to_language_lists(shares: np.ndarray, labels: np.ndarray) -> pa.ListArray:
    order = np.argsort(-shares, axis=1, kind="stable")
    sorted_shares = np.take_along_axis(shares, order, axis=1)
    is_present = sorted_shares > 0
    entries = [
        pa.array(labels[order[is_present]], pa.string()),
        sorted_shares[is_present],
    ]
    offsets = lengths_to_offsets(is_present.sum(axis=1))
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(entries, ["lang", "share"])
    )
