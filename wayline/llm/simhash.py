"""Near-duplicate detection using SimHash (Charikar, 2002).

Groups are the connected components of the graph that links similar fingerprints. Fingerprints are deduplicated
before the search, so a large group of copies costs no more to search than a single document.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, min_by, struct, xxhash64
from xxhash import xxh64_intdigest

from wayline.llm.blocks import (
    LOWERCASE_TABLE,
    Fields,
    count_per_segment,
    append_spaces,
    split_words,
    sanitize_text,
    with_block_fields,
)
from wayline.llm.columns import unique_column_name
from wayline.llm.vantage import find_spanning_edges
from wayline.operators.connectivity import component_labels
from wayline.operators.joins import prepare_lookup_table, salted_join
from wayline.storage import checkpoint, materialize

HASH_SEED = 42


def with_simhash(
    docs: DataFrame, shingle_words: int = 3, text: str = "text"
) -> DataFrame:
    """Add or replace ``simhash``, the strict bitwise majority of the XXH64 hashes of the text's shingles.

    Shingles are space-joined word n-grams over the full text, with A-Z lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle. Null, empty and blank texts have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")
    return with_block_fields(
        docs,
        sanitize_text(text),
        partial(_compute_simhashes, shingle_words=shingle_words),
        "simhash long",
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Return ``doc_id``, ``simhash`` and ``component_id`` (the group's minimum id) for each row of ``docs``.

    Texts with no words are grouped like any others. Rows are linked only by fingerprint, not by duplicate ids. The
    minimum ignores nulls, so ``component_id`` is null only if every id in the group is null. Other columns are not
    read, and empty input produces no groups.
    """
    members = _assign_group_leaders(docs, shingle_words, max_distance, text, doc_id)
    return members.selectExpr(
        "member.id AS doc_id", "simhash", "leader.id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Keep only the row with the minimum id in each group from ``find_near_duplicate_groups``.

    Ties on id are broken by a hash of the row's values. Exact duplicate rows collapse to one row, as do all texts
    with no words. All columns are preserved, none are added or replaced, and empty input produces empty output.
    """
    members = _assign_group_leaders(docs, shingle_words, max_distance, text, doc_id)
    member_counts = members.groupBy("member", expr("member = leader AS leads")).count()
    duplicates = prepare_lookup_table(
        member_counts.filter("NOT leads OR count > 1").drop("count")
    )
    member = _member_struct(doc_id, text)
    dup_col = unique_column_name(docs, "exception")
    joined = docs.join(
        duplicates.select(struct("*").alias(dup_col)),
        member == col(dup_col).member,
        "left",
    )
    unique_leaders = joined.filter(col(dup_col).isNull()).drop(dup_col)
    if duplicates.filter("leads").isEmpty():
        return unique_leaders
    tied = (
        joined.filter(col(dup_col).leads)
        .drop(dup_col)
        .select(member.alias("key"), struct("*").alias("row"))
    )
    deduped = tied.groupBy("key").agg(
        min_by("row", xxhash64(col("row").cast("string"))).alias("row")
    )
    return unique_leaders.union(deduped.select("row.*"))


def _member_struct(doc_id: str, text: str) -> Column:
    """Build a struct that identifies a document and serves as the sort key for choosing a group's leader."""
    return struct(
        isnull(doc_id).alias("lacks_id"),
        col(doc_id).alias("id"),
        xxhash64(text).alias("text_hash"),
    )


def _assign_group_leaders(
    docs: DataFrame, shingle_words: int, max_distance: int, text: str, doc_id: str
) -> DataFrame:
    """Return each row's ``member`` key, its ``simhash`` and its group's ``leader`` (the minimum member key)."""
    keyed = docs.select(
        _member_struct(doc_id, text).alias("member"), col(text).alias("text")
    )
    members = materialize(with_simhash(keyed, shingle_words).drop("text"), "simhashes")
    hash_groups = materialize(
        members.groupBy("simhash").agg(F.min("member").alias("first")),
        "simhash-classes",
    )
    labels = component_labels(
        find_spanning_edges(hash_groups.select("simhash"), max_distance)
    ).toDF("simhash", "label")
    labelled = checkpoint(hash_groups.join(labels, "simhash"))
    leaders = labelled.groupBy("label").agg(F.min("first").alias("leader"))
    lookup = prepare_lookup_table(
        labelled.join(prepare_lookup_table(leaders), "label").select(
            "simhash", "leader"
        )
    )
    hash_leaders = hash_groups.join(lookup, "simhash", "left").selectExpr(
        "simhash", "nvl(leader, first) AS leader"
    )
    return salted_join(members, hash_leaders, "simhash")


def _compute_simhashes(texts: pa.Array, shingle_words: int) -> Fields:
    words = split_words(texts, LOWERCASE_TABLE)
    data, offsets = append_spaces(words.values)
    word_idx = np.arange(len(words.values))
    text_end = words.offsets[1:][words.rows]
    starts_shingle = (word_idx + shingle_words <= text_end) | (
        word_idx == words.offsets[words.rows]
    )
    starts = offsets[:-1]
    stops = offsets[np.minimum(word_idx + shingle_words, text_end)] - 1
    spans = zip(starts[starts_shingle].tolist(), stops[starts_shingle].tolist())
    buffer = data.tobytes()
    hashes = np.array(
        [xxh64_intdigest(buffer[start:stop], HASH_SEED) for start, stop in spans],
        np.uint64,
    )
    counts = count_per_segment(starts_shingle, words.offsets)
    fingerprints = np.zeros(len(texts), np.uint64)
    fingerprints[counts > 0] = _majority_bits(hashes, counts[counts > 0])
    return {"simhash": fingerprints.view(np.int64)}


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute each segment's bitwise majority, counting two bits per pass, one in each half of a 64-bit sum."""
    starts = counts.cumsum() - counts
    half = (counts // 2).astype(np.uint64)
    majority = np.zeros(len(counts), np.uint64)
    for bit in range(32):
        bit_counts = np.add.reduceat(hashes >> bit & (1 << 32 | 1), starts)
        majority |= ((bit_counts & 0xFFFFFFFF) > half).astype(np.uint64) << bit
        majority |= ((bit_counts >> 32) > half).astype(np.uint64) << (bit + 32)
    return majority
