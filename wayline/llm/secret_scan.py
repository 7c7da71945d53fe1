"""Detect credentials in text using known patterns and a randomness score.

One character-level Markov model is trained on random strings and another on ordinary identifiers. A token, or a
segment of one, is reported if the summed log-likelihood ratio strongly favours the random model.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    base64,
    coalesce,
    col,
    concat,
    concat_ws,
    initcap,
    lit,
    lower,
    pmod,
    posexplode,
    reverse,
    sha1,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from wayline.execution import create_local_df
from wayline.llm.blocks import Fields, Words, make_translation_table, split_words
from wayline.llm.columns import bounded_sample, coalesce_empty
from wayline.llm.markov import CharacterModels, fit_character_models, with_model_fields

PLACEHOLDER = "[REDACTED]"
RANDOM_KIND = "random"
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
_TOKEN_CHARACTERS_TABLE = make_translation_table(
    bytes(byte for byte in range(256) if not re.match(_TOKEN_CHARACTER, chr(byte)))
)
_SEPARATORS = "/_-"
_TOKEN_PART_PATTERN = re.compile(f"[^{_SEPARATORS}]+|[{_SEPARATORS}]+")
_SPANS_SCHEMA = (
    "secrets array<struct<kind: string, start: int, end: int, value_start: int>>"
)
# Fraction of characters modelled as noise, so that a single unusual letter pair has little effect on the score.
_NOISE = 0.25
# Shorter runs of letters may be out-of-vocabulary words, so they need a proportionally higher score.
_LONG_WORD_LENGTH = 16
_PLAIN_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Common words in identifiers and config keys.
_PROGRAMMING_WORDS = """
    abstract access account adapter address application array attribute authentication buffer builder cache callback
    check class client column command component configuration connection container content context controller count
    create current data database default delete description development directory display document download element
    environment error event exception execute export factory field file filter format function generate get global
    group handler header helper identifier image implementation import index information initialize input instance
    interface international item java json key layout length library list load local manager maximum message method
    minimum model module name network node null number object operation option output package parameter path pointer
    policy process project property provider public query queue read reference request resource response result
    schema search security server service session set size source start state status stream string system table
    target test text thread time type update user utility value version view window with work write
"""


class SecretPattern(NamedTuple):
    """Regex for a known secret format. Its last group captures the value, which must be at least ``min_length`` long."""

    kind: str
    pattern: str
    min_length: int


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    SecretPattern("access", r"(AKIA[A-Z0-9]+)", 20),
    SecretPattern("hex", r"([0-9a-f]{24,})", 24),
)


class Span(NamedTuple):
    """A finding as code point offsets, with ``end`` exclusive. The secret value begins at ``value_start``."""

    kind: str
    start: int
    end: int
    value_start: int


def generate_labelled_tokens(
    docs: DataFrame,
    max_documents: int = 300,
    draws_per_document: int = 100,
    text_col: str = "text",
) -> DataFrame:
    """Generate synthetic ``token`` and ``is_secret`` training samples for callers without labelled data.

    Ordinary tokens combine sampled document words and programming terms in common identifier styles. Secret tokens
    are digests encoded in typical key alphabets. Takes ``draws_per_document`` draws from each of at most
    ``max_documents`` documents, and each draw produces five tokens per class.
    """
    sample = bounded_sample(
        docs.select(coalesce_empty(text_col).alias("text")), max_documents, "text"
    )
    builtin_words = create_local_df(
        docs.sparkSession, [(_PROGRAMMING_WORDS, 5_000)], "text string, draws int"
    )
    sources = sample.withColumn("draws", lit(draws_per_document)).union(builtin_words)
    tokenized = sources.selectExpr(
        "regexp_extract_all(lower(text), '[a-z]+', 0) AS words",
        "draws",
        "hash(text) AS seed",
    )
    draw_expr = "transform(sequence(0, 2), part -> words[pmod(hash(seed, draw, part), size(words))])"
    draws = tokenized.filter("size(words) > 0").selectExpr(
        f"explode(transform(sequence(1, draws), draw -> {draw_expr})) parts"
    )

    parts = col("parts")
    suffix = when(
        pmod(F.hash(parts), 8) == 0, pmod(xxhash64(parts), 100).cast("string")
    ).otherwise("")
    identifier_exprs = [
        concat(concat_ws("_", parts), suffix),
        concat_ws("", transform(parts, lambda part: initcap(part))),
        upper(concat(parts[0], lit("_"), parts[1], parts[2])),
        concat(parts[0], lit("/"), parts[1], lit("-"), parts[2]),
        concat_ws("", parts),
    ]
    hex_digest = sha1(concat_ws(" ", parts))
    base64_digest = translate(base64(unhex(hex_digest)), "=", "")
    secret_exprs = [
        base64_digest,
        translate(reverse(base64_digest), "+/", "-_"),
        upper(translate(base64_digest, "+/", "")),
        lower(translate(base64_digest, "+/", "")),
        when(F.hash(parts) > 0, hex_digest).otherwise(upper(hex_digest)),
    ]
    tokens = draws.select(
        posexplode(array(*identifier_exprs, *secret_exprs)).alias("style", "token")
    )
    return tokens.select(
        "token", (col("style") >= len(identifier_exprs)).alias("is_secret")
    )


def fit_secret_models(
    samples: DataFrame, token_col: str = "token", label_col: str = "is_secret"
) -> CharacterModels:
    """Fit character trigram models on all samples with a non-null boolean label. Both classes must be present."""
    models = fit_character_models(
        samples, col(label_col).cast("boolean"), token_col, split_words, order=3
    )
    if models.labels != ["false", "true"]:
        raise ValueError("the samples must include both secrets and ordinary tokens")
    return models


def find_secrets(
    docs: DataFrame,
    models: CharacterModels,
    min_score: float = 12.8,
    text_col: str = "text",
) -> DataFrame:
    """Scan each text in full and add ``secrets``, an array of ``Span`` structs, and ``redacted_text``.

    Each of the ``SECRET_PATTERNS`` yields leftmost, non-overlapping matches, but different patterns may overlap. The
    models score tokens of any length. They add each segment, other than a plain number, that no pattern match covers
    and whose summed log-likelihood ratio reaches ``min_score``; short word-like segments need a higher score. Spans
    are sorted by start offset, with ties broken by pattern order.

    In ``redacted_text`` each value, or set of overlapping values, is replaced by one placeholder. Null and empty texts
    have no secrets and are unchanged. All rows, including duplicates, are preserved and scanned independently, so
    empty input gives empty output. Existing columns with the output names are replaced.
    """

    def scan_batch(texts: pa.Array, batch_models: CharacterModels) -> Fields:
        spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
        for row, span in _find_known_secrets(texts):
            spans_by_row[row].append(span)
        random_spans_by_row: list[list[Span]] = [[] for _ in spans_by_row]
        for row, span in _find_random_tokens(texts, batch_models, min_score):
            random_spans_by_row[row].append(span)
        spans_by_row = list(map(_merge_spans, spans_by_row, random_spans_by_row))
        return {
            "secrets": spans_by_row,
            "redacted_text": [
                _redact(texts[row].as_py(), spans) if spans else None
                for row, spans in enumerate(spans_by_row)
            ],
        }

    scanned = with_model_fields(
        docs,
        text_col,
        models,
        _tokenize,
        scan_batch,
        f"{_SPANS_SCHEMA}, redacted_text string",
    )
    return scanned.withColumn("redacted_text", coalesce("redacted_text", text_col))


def format_spans(spans: Column) -> Column:
    """Format the spans as comma-separated ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def _iter_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield ``(row, match)`` pairs. Arrow's fast regex prefilters the texts, so ``re`` only runs on those that match."""
    compiled = re.compile(pattern, re.ASCII)
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        for match in compiled.finditer(texts[row].as_py()):
            yield row, match


def _find_known_secrets(texts: pa.Array) -> Iterator[tuple[int, Span]]:
    for secret_pattern in SECRET_PATTERNS:
        for row, match in _iter_matches(texts, secret_pattern.pattern):
            if len(match[1]) >= secret_pattern.min_length:
                yield row, Span(secret_pattern.kind, *match.span(), match.start(1))


def _tokenize(texts: pa.Array) -> Words:
    return split_words(texts, _TOKEN_CHARACTERS_TABLE)


def _find_random_tokens(
    texts: pa.Array, models: CharacterModels, min_score: float
) -> Iterator[tuple[int, Span]]:
    tokens = _tokenize(texts)
    distinct_tokens, token_ids = tokens.distinct()
    (identifier_log_probs, secret_log_probs), offsets = models.byte_log_likelihoods(
        distinct_tokens, _NOISE
    )
    log_ratios = secret_log_probs - identifier_log_probs
    # The sum of a token's positive log ratios is an upper bound on the score of any of its segments.
    candidate_ids = np.flatnonzero(
        np.add.reduceat(np.maximum(log_ratios, 0), offsets[:-1]) >= min_score
    )
    segments_by_token = {}
    for token_id in candidate_ids.tolist():
        token = distinct_tokens[token_id].as_py().decode()
        token_log_ratios = log_ratios[offsets[token_id] : offsets[token_id + 1]]
        if segments := list(_find_random_segments(token, token_log_ratios, min_score)):
            segments_by_token[token_id] = segments
    for row in np.unique(
        tokens.rows[np.isin(token_ids, list(segments_by_token))]
    ).tolist():
        row_token_ids = token_ids[
            tokens.offsets[row] : tokens.offsets[row + 1]
        ].tolist()
        for token_id, match in zip(
            row_token_ids, re.finditer(f"{_TOKEN_CHARACTER}+", texts[row].as_py())
        ):
            for start, end in segments_by_token.get(token_id, ()):
                yield row, Span(
                    RANDOM_KIND,
                    match.start() + start,
                    match.start() + end,
                    match.start() + start,
                )


def _find_random_segments(
    token: str, log_ratios: np.ndarray, min_score: float
) -> Iterator[tuple[int, int]]:
    """Yield the highest-scoring segments of a token, extended to avoid leaving the ends of a key unredacted.

    A segment extends to the token boundary, or else to the next separator, unless the added text is clearly non-random.
    """
    prefix_sums = [0.0, *np.cumsum(log_ratios).tolist()]
    # Attribute the end-of-token score to the last character.
    del prefix_sums[-2]
    boundaries = [0, *(part.end() for part in _TOKEN_PART_PATTERN.finditer(token))]
    intervals = list(_find_rising_intervals(prefix_sums, min_score))
    for i, (start, end) in enumerate(intervals):
        starts = [0] * (i == 0) + [
            boundaries[bisect_right(boundaries, start) - 1],
            start,
        ]
        ends = [len(token)] * (i == len(intervals) - 1) + [
            boundaries[bisect_left(boundaries, end)],
            end,
        ]
        extended_start = next(
            pos
            for pos in starts
            if prefix_sums[start] - prefix_sums[pos] >= -min_score / 2
        )
        extended_end = next(
            pos for pos in ends if prefix_sums[pos] - prefix_sums[end] >= -min_score / 2
        )
        segment = token[start:end].strip(_SEPARATORS)
        threshold = min_score * (
            max(_LONG_WORD_LENGTH / len(segment), 1)
            if _PLAIN_WORD_PATTERN.fullmatch(segment)
            else 1
        )
        if (
            segment.strip(string.digits + string.punctuation)
            and prefix_sums[end] - prefix_sums[start] >= threshold
        ):
            yield extended_start, extended_end


def _find_rising_intervals(
    prefix_sums: list[float], min_rise: float
) -> Iterator[tuple[int, int]]:
    """Yield ``(trough, peak)`` indices for each rise of at least ``min_rise``. A drop of ``min_rise`` or more ends it."""
    trough = peak = 0
    for i, value in enumerate([*prefix_sums, -np.inf]):
        if prefix_sums[peak] - prefix_sums[trough] >= min_rise:
            if prefix_sums[peak] - value >= min_rise:
                yield trough, peak
                trough = peak = i
                continue
        elif value <= prefix_sums[trough]:
            trough = peak = i
            continue
        if value > prefix_sums[peak]:
            peak = i


def _merge_spans(known: list[Span], looks_random: list[Span]) -> list[Span]:
    """Return all pattern matches, plus the model-detected spans that are not contained in one."""
    merged, max_end = [], 0
    for span in sorted(known + looks_random, key=lambda span: span.start):
        if span.kind != RANDOM_KIND or span.end > max_end:
            merged.append(span)
            max_end = max(max_end, span.end)
    return merged


def _redact(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for start, end in sorted((span.value_start, span.end) for span in spans):
        if start >= cursor:
            parts += [text[cursor:start], PLACEHOLDER]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
