"""Numeric column expressions that handle nulls, NaN and infinities."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    raise_error,
    shiftrightunsigned,
    when,
    xxhash64,
)


def is_finite(*col_names: str) -> Column:
    """Return a predicate for rows where no given column is null, NaN or infinite. Supports Parquet filter pushdown."""
    return expr(
        " AND ".join(
            f"`{name}` > double('-inf') AND `{name}` < double('inf')"
            for name in col_names
        )
    )


def finite(col_name: str) -> Column:
    """Replace NaN and infinities with null so that aggregates skip them."""
    return when(is_finite(col_name), col(col_name))


def bucketize(
    col_name: str,
    splits: Sequence[float],
    outside: Literal["raise", "null", "clamp"] = "raise",
) -> Column:
    """Return the zero-based index of the bucket ``[splits[i], splits[i + 1])`` containing the value.

    The last bucket includes its upper bound, and non-finite values map to null. ``outside`` controls how
    out-of-range values are handled: raise an error, return null, or clamp to the nearest bucket.
    """
    if len(splits) < 2 or any(low >= high for low, high in pairwise(splits)):
        raise ValueError(
            f"splits must be two or more increasing numbers, not {list(splits)}"
        )
    value = col(col_name)
    bucket = sum(((value >= split).cast("int") for split in splits[1:-1]), lit(0))
    error_message = concat(
        lit(f"{col_name} lies outside the splits {list(splits)}: "),
        value.cast("string"),
    )
    fallback = {
        "raise": raise_error(error_message),
        "null": lit(None),
        "clamp": bucket,
    }[outside]
    return when(
        is_finite(col_name),
        when(value.between(splits[0], splits[-1]), bucket).otherwise(fallback),
    )


def uniform_hash(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and column values to a deterministic, uniformly distributed number in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(2**53)
