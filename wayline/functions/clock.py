"""Conversions between ``timestamp_ntz`` and ``timestamp`` that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, timestamp_seconds, unix_micros

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def epoch_seconds(timestamp_ntz: Column) -> Column:
    """Return fractional seconds since the Unix epoch, interpreting a ``timestamp_ntz`` as UTC."""
    return (timestamp_ntz - expr(_EPOCH)).cast("decimal(18,6)")


def ntz_to_timestamp(timestamp_ntz: Column) -> Column:
    """Convert a ``timestamp_ntz`` in UTC to a ``timestamp``, the only type that watermarks accept."""
    return timestamp_seconds(epoch_seconds(timestamp_ntz))


def timestamp_to_ntz(timestamp: Column) -> Column:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return expr(_EPOCH) + expr("INTERVAL '0.000001' SECOND") * unix_micros(timestamp)
