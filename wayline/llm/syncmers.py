"""Document fingerprinting with closed syncmers (Edgar, 2021), implemented as built-in column expressions.

A k-mer is a substring of ``k`` bytes. It is a closed syncmer if its first or last s-mer (substring of ``s`` bytes)
has the minimum hash of all its s-mers. Selection depends only on the k-mer, so a passage yields the same anchors at
any position. About ``2 / (k - s + 1)`` of the k-mers are selected, with at least one in any ``2k - s - 1`` bytes.

Texts are encoded as UTF-8 after collapsing each run of whitespace to a single space and trimming both ends.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_max,
    array_repeat,
    array_union,
    coalesce,
    col,
    concat,
    crc32,
    get,
    greatest,
    least,
    lit,
    regexp_replace,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    transform,
    trim,
    try_divide,
    when,
    xxhash64,
)

from wayline.llm.columns import let, coalesce_empty

_FINE_BYTES = 4


def with_fingerprints(
    docs: DataFrame, text: str = "text", k: int = 16, s: int = 4
) -> DataFrame:
    """Add or replace the text's ``anchors`` and their digest, ``fingerprint``.

    Every row is kept and processed independently, so duplicate rows and equal texts get equal results, other columns
    may be null, and empty input produces empty output. See ``anchors`` for ties and for null, short and long texts.
    """
    return docs.withColumn("anchors", anchors(text, k, s)).withColumn(
        "fingerprint", anchor_digest(col("anchors"))
    )


def anchors(text: Column | str, k: int = 16, s: int = 4) -> Column:
    """Return the full text's closed syncmers as structs of ``position``, ``hash`` and ``is_fine``.

    Positions are 0-based byte offsets. A first or last s-mer that ties with an interior one counts as the minimum.
    If a text is so short that one half might contain no syncmer, a fine anchor is prepended for each byte, covering
    up to four bytes ending at that byte. Null, empty and blank texts have no anchors.
    """
    if not 0 < s < k - 1:
        raise ValueError(f"inner runs must have 1 to k - 2 bytes, not {s} with k = {k}")

    def extract_anchors(data: Column) -> Column:
        def make_anchor(start: Column, length: Column | int, is_fine: bool) -> Column:
            chunk = substring(data, start + 1, length)
            return struct(
                start.alias("position"),
                xxhash64(chunk).alias("hash"),
                lit(is_fine).alias("is_fine"),
            )

        def make_fine_anchor(end: Column) -> Column:
            return make_anchor(
                greatest(end - (_FINE_BYTES - 1), lit(0)),
                least(end + 1, lit(_FINE_BYTES)),
                True,
            )

        is_short = F.length(data.cast("string")) < 2 * (2 * k - s - 1)
        fine = transform(_index_range(when(is_short, F.length(data))), make_fine_anchor)
        return concat(
            fine,
            transform(
                _syncmer_starts(data, k, s), lambda start: make_anchor(start, k, False)
            ),
        )

    return let(
        trim(regexp_replace(coalesce_empty(text), r"\s+", " ")).cast("binary"),
        extract_anchors,
    )


def anchor_digest(anchor_array: Column) -> Column:
    """Return the SHA-256 hex digest of the sorted, distinct anchor hashes."""
    return sha2(sort_array(array_distinct(anchor_array["hash"])).cast("string"), 256)


def likeness(one: Column, other: Column) -> Column:
    """Return the Jaccard similarity of two texts' anchors, ignoring position, or 1.0 if neither has anchors.

    Fine anchors are excluded when comparing a short text with a longer one, since only short texts have them.
    """

    def jaccard(left: Column, right: Column) -> Column:
        n_shared = size(array_intersect(left["hash"], right["hash"]))
        return coalesce(
            try_divide(n_shared, size(array_union(left["hash"], right["hash"]))),
            lit(1.0),
        )

    coarse = [
        F.filter(anchor_array, lambda anchor: ~anchor.is_fine)
        for anchor_array in (one, other)
    ]
    return when(
        get(one, 0).is_fine != get(other, 0).is_fine, jaccard(*coarse)
    ).otherwise(jaccard(one, other))


def alignment(one: Column, other: Column) -> Column:
    """Return the best alignment of two texts, or null if they share no anchors.

    The struct holds the most common ``shift`` in bytes from ``one`` to ``other`` (ties go to the smallest magnitude),
    the number of ``anchors`` with that shift, and their ``first`` and ``last`` positions in ``one``. A repeated
    anchor votes once, using its last position in ``one`` and its first in ``other``.
    """

    def tag_side(items: Column, side: int) -> Column:
        tag = lit(side).alias("side")
        return transform(
            items,
            lambda anchor: struct(
                anchor.hash.alias("hash"), tag, anchor.position.alias("at")
            ),
        )

    def compute_votes(merged: Column) -> Column:
        def is_match(i: Column) -> Column:
            return (merged[i].hash == merged[i + 1].hash) & (
                merged[i].side != merged[i + 1].side
            )

        def make_vote(i: Column) -> Column:
            return struct(
                (merged[i + 1].at - merged[i].at).alias("shift"),
                merged[i].at.alias("at"),
            )

        return sort_array(
            transform(F.filter(_index_range(size(merged) - 1), is_match), make_vote)
        )

    return let(
        let(sort_array(concat(tag_side(one, 0), tag_side(other, 1))), compute_votes),
        _most_common_shift,
    )


def _syncmer_starts(data: Column, k: int, s: int) -> Column:
    """Return the start offsets of the closed syncmers in ``data``.

    Spark interprets lambdas, so hash lookups per byte dominate the cost. A group of adjacent k-mers shares most of
    its s-mers, so their minimum hash is computed once per group. Only the few k-mers whose first or last s-mer hash
    is at most that minimum are checked against their remaining s-mers.
    """
    last = k - s
    group_bits = max(last // 3, 1).bit_length() - 1
    group_size = 2**group_bits
    n_kmers = F.length(data) - (k - 1)
    shared = range(group_size, last)
    unshared = [*range(1, group_size), *range(last - group_size + 1, last)]

    def find_closed_starts(hashes: Column) -> Column:
        def min_hash_at(start: Column, offsets: Sequence[int]) -> Column:
            values = [
                hashes[start + offset] if offset else hashes[start]
                for offset in offsets
            ]
            return least(*values) if len(values) > 1 else values[0]

        def is_closed(start: Column, minima: Column) -> Column:
            edge_min = min_hash_at(start, [0, last])
            is_candidate = edge_min <= minima[shiftright(start, group_bits)]
            return (
                is_candidate & (edge_min <= min_hash_at(start, unshared))
                if unshared
                else is_candidate
            )

        group_minima = transform(
            _index_range(n_kmers, step=group_size),
            lambda start: min_hash_at(start, shared),
        )
        return let(
            group_minima,
            lambda minima: F.filter(
                _index_range(n_kmers), lambda start: is_closed(start, minima)
            ),
        )

    def hash_smer(first_byte: Column) -> Column:
        return crc32(substring(data, first_byte, s))

    return let(
        transform(_index_range(F.length(data) - (s - 1), first=1), hash_smer),
        find_closed_starts,
    )


def _most_common_shift(votes: Column) -> Column:
    def is_boundary(i: Column) -> Column:
        return ~get(votes, i).shift.eqNullSafe(get(votes, i - 1).shift)

    def find_longest_run(boundaries: Column) -> Column:
        def summarize_run(i: Column) -> Column:
            start, stop = boundaries[i], boundaries[i + 1]
            return struct(
                (stop - start).alias("anchors"),
                (-F.abs(votes[start].shift)).alias("nearness"),
                votes[start].shift.alias("shift"),
                votes[start].at.alias("first"),
                votes[stop - 1].at.alias("last"),
            )

        return let(
            array_max(transform(_index_range(size(boundaries) - 1), summarize_run)),
            lambda r: r.dropFields("nearness"),
        )

    return let(F.filter(_index_range(size(votes) + 1), is_boundary), find_longest_run)


def _index_range(count: Column, first: int = 0, step: int = 1) -> Column:
    """Return ``range(first, first + count, step)`` as an array column, empty unless ``count`` is positive."""
    indices = sequence(lit(first), count + (first - 1), lit(step))
    return when(count > 0, indices).otherwise(array_repeat(lit(0), 0))
