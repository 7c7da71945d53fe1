"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import base64
import math
import os
import re
import zlib
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import tiktoken
import xxhash

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def words(text: str | None, lower: bool = False) -> list[str]:
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def sliding_windows(items: list, length: int) -> list[tuple]:
    return [
        tuple(items[start : start + length]) for start in range(len(items) - length + 1)
    ]


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def find_syncmers(
    text: str | None, k: int = 16, s: int = 4
) -> list[tuple[int, int, bool]]:
    normalized = " ".join(words(text))
    data, anchors = normalized.encode(), []
    if len(normalized) < 2 * (2 * k - s - 1):
        anchors = [
            (max(end - 4, 0), data[:end][-4:], True) for end in range(1, len(data) + 1)
        ]
    hashes = [zlib.crc32(bytes(smer)) for smer in sliding_windows(data, s)]
    for position, window in enumerate(sliding_windows(hashes, k - s + 1)):
        if min(window) in (window[0], window[-1]):
            anchors.append((position, data[position : position + k], False))
    return [
        (position, signed(xxhash.xxh64_intdigest(ngram, 42)), is_fine)
        for position, ngram, is_fine in anchors
    ]


def simhash(text: str | None, length: int = 3) -> int:
    tokens = words(text, lower=True)
    shingles = sliding_windows(tokens, length) or [tokens] * bool(tokens)
    hashes = Counter(
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(n for h, n in hashes.items() if h >> bit & 1) > len(shingles)
    )


def find_connected_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    """Map each ID to the lowest ID in its component, linking fingerprints within Hamming distance ``max_distance``."""
    component_ids: dict[int, int] = {}
    for root in sorted(fingerprints):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node], node_bits = root, fingerprints[node]
                stack += [
                    other
                    for other, bits in fingerprints.items()
                    if (node_bits ^ bits).bit_count() <= max_distance
                ]
    return component_ids


def load_reference_encoding() -> tiktoken.Encoding:
    lines = (
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def find_known_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_text_stats(text: str | None) -> dict[str, int]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_counts = Counter(sliding_windows(tokens, 5))
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(sliding_windows(tokens, 5))
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


class TrigramModel:
    """Reference implementation of the interpolated trigram model. ``None`` marks the start and end of a text."""

    def __init__(self, texts: Iterable[str | None], strength: float = 16.0) -> None:
        self.strength = strength
        self.grams = Counter()
        self.contexts = Counter()
        for trigram in (trigram for text in texts for trigram in self.trigrams(text)):
            for start in range(3):
                self.grams[trigram[start:]] += 1
                self.contexts[trigram[start:2]] += 1
        self.tokens, self.distinct = self.contexts[()], sum(
            len(ngram) == 1 for ngram in self.grams
        )

    @staticmethod
    def trigrams(text: str | None) -> list[tuple]:
        return sliding_windows([None, None, *words(text, lower=True), None], 3)

    def unigram_chance(self, w: str | None) -> float:
        return (self.grams[(w,)] + 1) / (self.tokens + self.distinct + 1)

    def chance(self, u: str | None, v: str | None, w: str | None) -> float:
        a, b = (
            self.strength * (self.contexts[(v,)] + 1) ** exponent
            for exponent in (0.75, 0.5)
        )
        bigram_prob = (self.grams[v, w] + a * self.unigram_chance(w)) / (
            self.contexts[(v,)] + a
        )
        return (self.grams[u, v, w] + b * bigram_prob) / (self.contexts[u, v] + b)

    def scores(self, text: str | None) -> dict[str, float]:
        trigrams = self.trigrams(text)
        return {
            "n_tokens": len(trigrams),
            "n_known": sum((w,) in self.grams for _, _, w in trigrams),
            "base_score": sum(
                math.log10(self.unigram_chance(w)) for _, _, w in trigrams
            ),
            "score": sum(math.log10(self.chance(*trigram)) for trigram in trigrams),
        }
