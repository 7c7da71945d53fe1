"""Surface-level text statistics used by both the quality rules and the quality classifier."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wayline.llm.blocks import (
    WHITESPACE,
    Fields,
    Words,
    byte_view,
    count_per_segment,
    split_words,
    sanitize_text,
    translate,
    with_block_fields,
)

REPEAT_WINDOW, SHORT_WORD_BYTES = 5, 3
# Byte classes to count. Each byte is assigned to the first class that contains it.
_BYTE_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_stops": b".,",
    "n_other_signs": string.punctuation.encode(),
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "uncounted": WHITESPACE + bytes(range(0x80, 0xC0)),
}
_BYTE_CLASS_LOOKUP = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES.values())
            if byte in members
        ),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)
STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_stops",
    "n_other_signs",
    "n_capitals",
    "n_digits",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_echo_words",
    "n_short_words",
)


def with_text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add or replace columns of exact counts over the full text. All counts are 0 for null or blank text.

    - ``n_words``: tokens delimited by ASCII whitespace; ``word_chars``: code points in those tokens.
    - ``n_symbols`` (``#*$%&|<>``), ``n_stops`` (``.,``), ``n_other_signs``, ``n_capitals``, ``n_digits``: ASCII only.
    - ``n_lines``: non-blank lines; ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once in the text.
    - ``n_echo_words``: words equal to the previous word; ``n_short_words``: words of at most three bytes.
    """
    return with_block_fields(
        docs,
        sanitize_text(text),
        _compute_statistics,
        ", ".join(f"{name} long" for name in STATISTIC_COLUMNS),
    )


def _compute_statistics(texts: pa.Array) -> Fields:
    data, offsets = byte_view(texts)
    class_ids = translate(data, _BYTE_CLASS_LOOKUP)
    words = split_words(texts)
    class_counts = {
        name: count_per_segment(class_ids == i, offsets)
        for i, name in enumerate(_BYTE_CLASSES)
    }
    _, word_ids = words.distinct()
    equals_previous = (np.diff(word_ids, prepend=-1) == 0) & (
        np.diff(words.rows, prepend=-1) == 0
    )
    return {
        **class_counts,
        **_line_counts(texts),
        "n_words": words.counts,
        "word_chars": np.diff(offsets) - class_counts["uncounted"],
        "n_repeat_words": count_per_segment(
            _repeated_ngram_mask(words, word_ids), words.offsets
        ),
        "n_echo_words": count_per_segment(equals_previous, words.offsets),
        "n_short_words": count_per_segment(
            np.diff(byte_view(words.values)[1]) <= SHORT_WORD_BYTES, words.offsets
        ),
    }


def _line_counts(texts: pa.Array) -> Fields:
    doc_lines = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return {
        "n_lines": list(map(len, doc_lines)),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in doc_lines],
    }


def _repeated_ngram_mask(words: Words, word_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within its text.

    Each n-gram key encodes the row index and word ids as digits, which avoids hash collisions. Keys are extended one
    word at a time. Before they would overflow, n-grams with a unique prefix (the majority in prose) are dropped and
    the remaining keys are replaced by their ranks.
    """
    starts = np.flatnonzero(
        np.arange(len(word_ids)) + REPEAT_WINDOW <= words.offsets[1:][words.rows]
    )
    keys = words.rows[starts]
    base = int(word_ids.max(initial=0)) + 1
    for offset in range(REPEAT_WINDOW):
        if keys.max(initial=0) >= np.iinfo(keys.dtype).max // base:
            starts, keys = _filter_duplicate_keys(starts, keys)
        keys = keys * base + word_ids[starts + offset]
    (repeated_starts, _), mask = _filter_duplicate_keys(starts, keys), np.zeros(
        len(word_ids), bool
    )
    for offset in range(REPEAT_WINDOW):
        mask[repeated_starts + offset] = True
    return mask


def _filter_duplicate_keys(
    starts: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets whose key occurs more than once, and the dense ranks of those keys."""
    _, ranks, counts = np.unique(keys, return_inverse=True, return_counts=True)
    is_repeated = counts[ranks] > 1
    return starts[is_repeated], ranks[is_repeated]
