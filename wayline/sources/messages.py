"""Pickup messages: binary payloads that hold the UTF-8 text ``dt,lat,lon,base,rdt``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wayline.execution import with_struct_fields
from wayline.functions.written import parse_sql

ARRIVAL_ORDER = ("msg_ts", "shard", "msg_offset")

# Each step is a SQL expression that can reference the payload column and earlier steps.
_DECODE_STEPS = {
    "_fields": "split(try_validate_utf8(string(payload)), ',', 6)",
    "_read": f"""struct(
        {parse_sql("get(_fields, 0)", "timestamp_ntz")} AS dt,
        {parse_sql("get(_fields, 1)", "double")} AS lat,
        {parse_sql("get(_fields, 2)", "double")} AS lon,
        get(_fields, 3) AS base,
        get(_fields, 4) AS rdt)""",
    "_reason": """CASE
        WHEN payload IS NULL THEN 'null_payload'
        WHEN _fields IS NULL THEN 'not_utf8'
        WHEN size(_fields) < 5 THEN 'too_few_fields'
        WHEN _read.dt IS NULL THEN 'bad_time'
        WHEN _read.lat IS NULL OR _read.lon IS NULL THEN 'bad_number'
        WHEN _read.rdt = '' THEN 'empty_key' END""",
    "_valid": "IF(_reason IS NULL, _read, NULL)",
}
_DECODED_STRUCT = "struct(_reason AS reason, _valid.dt, _valid.lat, _valid.lon, _valid.base, _valid.rdt)"


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add the five payload fields and an error ``reason``, which is null unless decoding fails.

    Fields are not unquoted or trimmed, and extra fields are ignored. All five fields are null for a bad message.
    """
    df = messages
    for name, sql in _DECODE_STEPS.items():
        df = df.withColumn(name, expr(sql))
    return with_struct_fields(df, expr(_DECODED_STRUCT)).drop(*_DECODE_STEPS)


def register_decoder(spark: SparkSession) -> None:
    """Register the SQL function ``decode_pickup(payload)``, which returns the decoded columns as a struct."""
    body = _DECODED_STRUCT
    # The function body is a single expression, so bind each step to its name with a lambda over a one-element array.
    for name, sql in reversed(_DECODE_STEPS.items()):
        body = f"transform(array({sql}), {name} -> {body})[0]"
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION decode_pickup(payload BINARY) RETURN {body}"
    )


def valid_messages(decoded: DataFrame) -> DataFrame:
    """Return the successfully decoded messages, without the raw payload."""
    return decoded.filter("reason IS NULL").drop("reason", "payload")


def bad_messages(decoded: DataFrame) -> DataFrame:
    """Return the messages that failed to decode, with the error reason and raw payload."""
    return decoded.filter("reason IS NOT NULL").select(
        "shard", "msg_offset", "msg_ts", "reason", "payload"
    )
