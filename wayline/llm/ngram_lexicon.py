"""Tokenization, token keys and trigram sharding for the n-gram model.

Tokens are ASCII-lowercased words, plus a boundary token at the end of each text. Frequent words get small keys that
are broadcast to every task and pack efficiently; all other words are keyed by a 62-bit hash. The frequency cutoff
affects shuffle and file sizes but never probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from xxhash import xxh3_64_intdigest

from wayline.llm.blocks import LOWERCASE_TABLE, iter_block_slices, split_words

BOUNDARY, RARE = 0, 1 << 62
# Only a bigram of two very frequent words can be skewed enough for its trigrams to overload a shard.
NUM_HOT_WORDS = 256
BLOCK_BYTES = 6 * 2**20
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
)


@dataclass(frozen=True)
class Lexicon:
    """Training totals, the sorted ``hashes`` of frequent words with their ``keys``, and ``counts`` indexed by key."""

    tokens: int
    distinct_tokens: int
    hashes: np.ndarray
    keys: np.ndarray
    counts: np.ndarray

    def chance(self, counts: np.ndarray | int) -> np.ndarray | float:
        """Return add-one smoothed unigram probabilities. Out-of-vocabulary words share one entry with count 0."""
        return (counts + 1) / (self.tokens + self.distinct_tokens + 1)

    def frequent_counts(self, keys: np.ndarray) -> np.ndarray:
        """Return the training count of each frequent word, or 0 for any other word."""
        return self.counts.take(keys, mode="clip") * (keys < RARE)

    def trigrams(self, texts: pa.Array) -> np.ndarray:
        """Return a (4, num_tokens) array of each token's key, the two preceding keys, and its text index."""
        words = split_words(texts, LOWERCASE_TABLE)
        distinct_words, word_indices = words.distinct()
        hashes = _hash_words(distinct_words)
        order = np.argsort(hashes)
        nearest = np.searchsorted(self.hashes, hashes[order], "right") - 1
        is_frequent = self.hashes[nearest] == hashes[order]
        hashes[order[is_frequent]] = self.keys[nearest[is_frequent]]

        result = np.full((4, len(word_indices) + len(texts)), BOUNDARY)
        word, prev_word, prev2_word, row_indices = result
        word[np.arange(len(word_indices)) + words.rows] = hashes[word_indices]
        prev_word[1:], prev2_word[2:] = word[:-1], word[:-2]
        prev2_word[prev_word == BOUNDARY] = BOUNDARY
        row_indices[:] = np.repeat(np.arange(len(texts)), words.counts + 1)
        return result


def count_tokens(texts_df: DataFrame) -> DataFrame:
    """Return the ``hash`` and ``count`` of each distinct token in the ``text`` column."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            distinct_words, word_indices = split_words(
                block["text"], LOWERCASE_TABLE
            ).distinct()
            hashes = np.append(_hash_words(distinct_words), BOUNDARY)
            counts = np.append(np.bincount(word_indices), len(block))
            yield pa.record_batch({"hash": hashes, "count": counts})

    return (
        texts_df.mapInArrow(count_partition, "hash long, count long")
        .groupBy("hash")
        .agg(F.sum("count").alias("count"))
    )


def collect_lexicon(vocab_df: DataFrame, max_frequent: int) -> Lexicon:
    """Collect the boundary token and up to ``max_frequent`` words from materialized ``count_tokens`` output."""
    # The histogram is safe to collect: counts that sum to n have fewer than sqrt(2n) distinct values.
    histogram = (
        vocab_df.groupBy("count")
        .agg(count("*").alias("words"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    counts = histogram["count"].to_numpy()
    num_words = histogram["words"].to_numpy()
    count_cutoff = int(counts[num_words.cumsum() > max_frequent].max(initial=0))
    frequent = (
        vocab_df.filter((col("count") > count_cutoff) | (col("hash") == BOUNDARY))
        .toArrow()
        .sort_by("hash")
    )
    hashes, word_counts = (
        column.to_numpy() if len(frequent) else np.zeros(1, np.int64)
        for column in frequent.columns
    )
    key_order = np.lexsort([-word_counts, hashes != BOUNDARY])
    return Lexicon(
        int(counts @ num_words),
        int(num_words.sum()),
        hashes,
        key_order.argsort().astype(np.int32),
        word_counts[key_order],
    )


def is_split_pair(trigrams: np.ndarray) -> np.ndarray:
    """Return whether each trigram ends in a hot bigram, whose trigrams are spread across all shards."""
    return (trigrams[0] < NUM_HOT_WORDS) & (trigrams[1] < NUM_HOT_WORDS)


def shards_of(trigrams: np.ndarray, shards: int) -> np.ndarray:
    """Return each trigram's shard id, co-locating trigrams that end in the same rare word or non-hot bigram."""
    word_hash, prev_hash, prev2_hash = (
        trigrams[:3].view(np.uint64) * _HASH_MULTIPLIERS[:, None]
    )
    hashes = (
        word_hash
        + prev_hash * (trigrams[0] < RARE)
        + prev2_hash * is_split_pair(trigrams)
    )
    return (
        (((hashes ^ hashes >> 32) * _HASH_MULTIPLIERS[0]) >> 32) * shards >> 32
    ).astype(np.min_scalar_type(shards))


def iter_text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of bounded ``text`` size."""
    for batch in batches:
        for block_slice in iter_block_slices(batch["text"], BLOCK_BYTES):
            yield batch[block_slice]
            # Arrow's pool would otherwise retain the freed memory, making it unavailable to NumPy.
            pa.default_memory_pool().release_unused()


def _hash_words(words: pa.Array) -> np.ndarray:
    hashes = np.fromiter(
        map(xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(words),
    )
    return (hashes >> 2).view(np.int64) | RARE
