"""Byte-level Markov models of words, with one model per label.

Each n-gram is counted under a unique key. Small count tables are broadcast; large ones are joined to the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wayline.execution import ship_library
from wayline.llm.blocks import (
    BLOCK_BYTES,
    Fields,
    Words,
    iter_block_slices,
    append_spaces,
    sanitize_text,
    with_block_fields,
)
from wayline.llm.columns import unique_column_name
from wayline.storage import materialize

MAX_LABELS = 256
# Each (cell, count) entry takes 16 bytes, which caps the broadcast at 32 MB.
MAX_BROADCAST_COUNTS = 2_000_000
# A key packs up to four bytes, plus four high bits for the length and type (n-gram or context).
# A cell is a key prefixed with its label index.
_KEY_BITS = 36
# Smoothing weight of the next lower-order model, as a pseudo-count.
_PRIOR_STRENGTH = 8.0


@dataclass(frozen=True)
class Counts:
    """Lookup table of sorted ``cells`` and their occurrence counts ``n``."""

    cells: np.ndarray
    n: np.ndarray

    @classmethod
    def from_table(cls, table: pa.Table) -> Counts:
        """Build the lookup from a table with ``cell`` and ``n`` columns."""
        sorted_table = table.sort_by("cell")
        return cls(sorted_table["cell"].to_numpy(), sorted_table["n"].to_numpy())

    def of(self, label: int | np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Return the count of each key for the given label index, or 0 for unseen keys."""
        query_cells = label << _KEY_BITS | keys
        if not len(self.cells):
            return np.zeros(len(query_cells))
        indices = np.minimum(
            np.searchsorted(self.cells, query_cells), len(self.cells) - 1
        )
        return np.where(self.cells[indices] == query_cells, self.n[indices], 0.0)


@dataclass(frozen=True)
class CharacterModels:
    """Per-label ``counts`` of n-grams of 1 to ``order`` bytes and of their contexts.

    Counts too large to broadcast remain a materialized DataFrame. Use such models through ``with_model_fields``.
    """

    labels: list[str]
    counts: Counts | DataFrame
    order: int

    def trained_bytes(self) -> np.ndarray:
        """Return the number of training bytes for each label."""
        return self.counts.of(np.arange(len(self.labels)), _empty_context_key())

    def log_likelihoods(self, words: pa.Array, noise: float = 0.0) -> np.ndarray:
        """Return each word's natural log-probability, including its terminator, with one row per label.

        ``noise`` is the probability that a byte is uniformly random, which caps the penalty for a single outlier.
        """
        log_probs_by_label, offsets = self.byte_log_likelihoods(words, noise)
        sums = [
            np.add.reduceat(log_probs, offsets[:-1]) for log_probs in log_probs_by_label
        ]
        return np.array(sums, np.float32).reshape(len(self.labels), len(words))

    def byte_log_likelihoods(
        self, words: pa.Array, noise: float = 0.0
    ) -> tuple[Iterator[np.ndarray], np.ndarray]:
        """Return per-label log-probabilities of each byte and word terminator, along with the word offsets."""
        ngrams, ngram_indices, offsets = _distinct_ngrams(words)
        lengths = range(1, self.order + 1)
        lookups = [
            [
                np.unique(keys, return_inverse=True)
                for keys in _ngram_and_context_keys(ngrams, length)
            ]
            for length in lengths
        ]

        def score_label(label: int) -> np.ndarray:
            probs = np.full(len(ngrams), 1 / 256)
            for lookup in lookups:
                ngram_counts, context_counts = (
                    self.counts.of(label, keys)[inverse] for keys, inverse in lookup
                )
                probs = (ngram_counts + _PRIOR_STRENGTH * probs) / (
                    context_counts + _PRIOR_STRENGTH
                )
            return np.log((1 - noise) * probs + noise / 256).take(ngram_indices)

        return map(score_label, range(len(self.labels))), offsets


def fit_character_models(
    rows: DataFrame,
    label: Column,
    text: str,
    tokenize: Callable[[pa.Array], Words],
    order: int,
) -> CharacterModels:
    """Count within-word n-grams of up to ``order`` (1 to 4) bytes per label, skipping rows with a null label."""
    if not 1 <= order <= 4:
        raise ValueError(f"the order must be 1 to 4, not {order}")
    train_df = rows.select(
        label.cast("string").alias("label"), sanitize_text(text).alias("text")
    ).dropna(subset="label")
    labels = sorted(
        row.label
        for row in train_df.select("label").distinct().limit(MAX_LABELS + 1).collect()
    )
    if len(labels) > MAX_LABELS:
        raise ValueError(f"there are more than {MAX_LABELS} different labels")

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label_name in batch["label"].unique():
                texts = batch["text"].filter(pc.equal(batch["label"], label_name))
                for block_slice in iter_block_slices(texts, 4 * BLOCK_BYTES):
                    for keys, n in _count_keys(tokenize(texts[block_slice]), order):
                        yield pa.record_batch(
                            {
                                "cell": labels.index(label_name.as_py()) << _KEY_BITS
                                | keys,
                                "n": n,
                            }
                        )

    ship_library(rows.sparkSession)
    totals_df = (
        train_df.mapInArrow(count_partition, "cell long, n double")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
    )
    counts_df = materialize(totals_df, "gram-counts")
    can_broadcast = counts_df.count() <= MAX_BROADCAST_COUNTS
    return CharacterModels(
        labels,
        Counts.from_table(counts_df.toArrow()) if can_broadcast else counts_df,
        order,
    )


def with_model_fields(
    rows: DataFrame,
    text: str,
    models: CharacterModels,
    tokenize: Callable[[pa.Array], Words],
    compute: Callable[[pa.Array, CharacterModels], Fields],
    fields: str,
) -> DataFrame:
    """Add columns like ``with_block_fields``, also passing ``compute`` models that cover the block's tokenized words.

    Materialized counts are joined to the blocks that need them. This shuffles the rows but gives the same results
    as broadcasting.
    """
    if isinstance(models.counts, Counts):
        models_bc = rows.sparkSession.sparkContext.broadcast(models)
        return with_block_fields(
            rows,
            sanitize_text(text),
            lambda texts: compute(texts, models_bc.value),
            fields,
        )

    id_col = unique_column_name(rows, "row_id")
    result_col = unique_column_name(rows, "computed")
    schema = to_arrow_schema(StructType.fromDDL(fields))
    model_template = replace(models, counts=None)

    def get_required_keys(block: pa.Table) -> pa.Table:
        key_counts = _count_keys(
            tokenize(block["text"].combine_chunks()), model_template.order
        )
        keys = np.union1d(
            np.concatenate([keys for keys, _ in key_counts]), _empty_context_key()
        )
        return pa.table(
            {"asker": np.full(len(keys), block["block"][0].as_py()), "key": keys}
        )

    def compute_block(block: pa.Table, counts: pa.Table) -> pa.Table:
        texts = block["text"].combine_chunks()
        block_models = replace(model_template, counts=Counts.from_table(counts))
        results = pa.concat_tables(
            pa.table(compute(texts[block_slice], block_models), schema)
            for block_slice in iter_block_slices(texts)
        )
        return results.append_column("row", block["row"])

    ship_library(rows.sparkSession)
    indexed_df = materialize(
        rows.withColumn(id_col, monotonically_increasing_id()), "numbered-texts"
    )
    texts_df = indexed_df.select(
        col(id_col).alias("row"), sanitize_text(text).alias("text")
    )
    total_bytes = texts_df.agg(F.sum(octet_length("text") + 16)).first()[0] or 0
    blocks = texts_df.withColumn(
        "block", pmod(xxhash64("row"), lit(total_bytes // (4 * BLOCK_BYTES) + 1))
    ).groupBy("block")
    counts_df = models.counts.withColumn("key", col("cell") % 2**_KEY_BITS)
    block_counts_df = (
        blocks.applyInArrow(get_required_keys, "asker long, key long")
        .join(counts_df, "key")
        .drop("key")
    )
    results_df = blocks.cogroup(block_counts_df.groupBy("asker")).applyInArrow(
        compute_block, f"{fields}, row long"
    )
    joined_df = indexed_df.join(
        results_df.select(
            col("row").alias(id_col), struct(*schema.names).alias(result_col)
        ),
        id_col,
    )
    return joined_df.withColumns(
        {name: col(result_col)[name] for name in schema.names}
    ).drop(id_col, result_col)


def _count_keys(words: Words, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct keys and their counts for each length and key type (n-gram or context)."""
    distinct_words, word_indices = words.distinct()
    ngrams, ngram_indices, offsets = _distinct_ngrams(distinct_words)
    ngram_counts = np.bincount(
        ngram_indices, np.repeat(np.bincount(word_indices), np.diff(offsets))
    )
    for length in range(1, order + 1):
        for keys in _ngram_and_context_keys(ngrams, length):
            distinct_keys, inverse = np.unique(keys, return_inverse=True)
            yield distinct_keys, np.bincount(inverse, ngram_counts).astype(float)


def _distinct_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack each byte and the three preceding bytes of its word into an integer 4-gram.

    Return the distinct 4-grams, each byte's index into them, and the word offsets.
    """
    data, offsets = append_spaces(words)
    ngrams, prev_bytes = data.astype(np.uint32), data
    for shift in (8, 16, 24):
        prev_bytes = np.roll(prev_bytes, 1)
        prev_bytes[offsets[:-1]] = 0
        ngrams |= prev_bytes.astype(np.uint32) << shift
    encoded = pa.array(ngrams).dictionary_encode()
    return (
        encoded.dictionary.to_numpy(),
        encoded.indices.to_numpy().astype(np.intp),
        offsets,
    )


def _ngram_and_context_keys(
    ngrams: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return keys for each n-gram's ``length``-byte suffix and its context (the suffix without its last byte)."""
    suffixes = ngrams.astype(np.int64) & (256**length - 1)
    return suffixes | (2 * length) << 32, suffixes >> 8 | (2 * length + 1) << 32


def _empty_context_key() -> np.ndarray:
    """Return the key of the empty context, whose count is the total number of bytes."""
    return _ngram_and_context_keys(np.zeros(1, np.uint32), 1)[1]
