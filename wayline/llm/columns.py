"""Column expressions and small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, crc32, lit, transform, xxhash64

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def coalesce_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def in_fold(doc_id: str, num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id as a string, modulo ``num_folds``, equals ``fold``. False for null ids."""
    return (crc32(col(doc_id).cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def bounded_sample(df: DataFrame, max_rows: int, *key_cols: Column | str) -> DataFrame:
    """Sample up to ``max_rows`` rows by hashing ``key_cols``, so the result is independent of partitioning."""
    sample_key = xxhash64(*key_cols) / 2.0**64 + 0.5
    # Pre-filter so that, with many tasks, each does not send ``max_rows`` rows to the final limit.
    oversample_fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(sample_key < oversample_fraction).orderBy(sample_key).limit(max_rows)
    )
