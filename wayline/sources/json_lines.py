"""Strict JSON Lines parsing: each line must contain exactly one JSON object.

Parsing uses ``from_json`` with two workarounds. It ignores trailing content after the first value, so each line is
wrapped in an envelope that is valid only around a single complete value. It also cannot distinguish ``"1"`` from
``1`` when reading values as strings, so JSON strings are first marked with a leading space.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    collect_set,
    concat,
    expr,
    from_json,
    get,
    lit,
    map_keys,
    size,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from wayline.execution import with_struct_fields

_END, _DAMAGE = "__end_of_line", "__damage"
# The sentinel that terminates the envelope. It is random so that input lines cannot spoof it.
_END_SENTINEL = secrets.token_hex(8)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _DAMAGE,
}

# Insert a space after every double quote: it prefixes each string and is harmless whitespace after a closing quote.
# Escape sequences are normalized first, so an embedded quote gets its space regardless of how it was escaped.
_MARKED_LINE = r"""replace(replace(replace(line, r'\\', r'\u005c'), r'\u0022', r'\"'), '"', '" ')"""
_TYPE_OF_MARKED_VALUE = """CASE
    WHEN startswith(value, ' ') THEN 'string'
    WHEN startswith(value, '{') THEN 'struct'
    WHEN startswith(value, '[') THEN 'array'
    WHEN value IN ('true', 'false') THEN 'boolean'
    WHEN NOT contains(value, '.') AND try_cast(value AS bigint) IS NOT NULL THEN 'bigint'
    WHEN value IS NOT NULL THEN 'double' END"""


def parse_json(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse the ``line`` column into the schema's columns, which are meaningful only where ``is_record`` is true.

    Supports string, int and double fields. A record is exactly one object whose numeric fields are missing, null
    or finite numbers of the declared type. Unknown fields are ignored, and duplicate keys use the last value.
    """
    typed = _with_parsed_json(lines, "_typed", "line", schema)
    # A duplicate key may override a value of the wrong type, so rejected lines go through a slower fallback parse.
    marked_schema = StructType(
        [StructField(f" {name}", StringType()) for name in schema.names]
    )
    parsed = _with_parsed_json(
        typed, "_marked", f"IF(_typed IS NULL, {_MARKED_LINE}, NULL)", marked_schema
    )

    value_exprs = []
    checks = ["(_typed IS NOT NULL OR _marked IS NOT NULL)"]
    for field in schema:
        name, type_name, marked_sql = (
            f"`{field.name}`",
            field.dataType.simpleString(),
            f"_marked.` {field.name}`",
        )
        if type_name == "string":
            value_exprs.append(
                f"coalesce(_typed.{name}, {_strip_markers(marked_sql)}) AS {name}"
            )
        else:
            cast_sql = f"try_cast(replace({marked_sql}, ' ', '?') AS {type_name})"
            value_exprs.append(f"coalesce(_typed.{name}, {cast_sql}) AS {name}")
            checks.append(
                f"nvl(abs(double(_values.{name})) < double('inf'), {marked_sql} IS NULL)"
            )
    parsed = parsed.withColumn("_values", expr(f"struct({', '.join(value_exprs)})"))
    record = expr(f"struct({' AND '.join(checks)} AS is_record, _values.*)")
    return with_struct_fields(parsed, record).drop("_typed", "_marked", "_values")


def discover_json_schema(lines: DataFrame) -> DataFrame:
    """Return the inferred type and non-null count of each top-level field in the lines that are JSON objects.

    Mixed integers and floats widen to double; any other mix of types falls back to string. The result is a DataFrame
    rather than a Spark schema, so it supports any number of fields, including names that differ only in case.
    """
    objects = _with_parsed_json(
        lines, "fields", _MARKED_LINE, MapType(StringType(), StringType())
    )
    # Most lines share a few schemas, so aggregate first and explode each distinct schema only once.
    schema_counts = objects.groupBy(
        map_keys("fields").alias("names"),
        expr(f"transform(map_values(fields), value -> {_TYPE_OF_MARKED_VALUE})").alias(
            "types"
        ),
    ).count()
    is_last_occurrence = "(field, place) -> NOT array_contains(slice(names, place + 2, size(names)), field.names)"
    deduplicated_fields = expr(
        f"inline(filter(arrays_zip(names, types), {is_last_occurrence})) AS (name, type)"
    )
    fields = schema_counts.select("count", deduplicated_fields).withColumn(
        "field_name", expr(_strip_markers("name"))
    )
    types = array_sort(collect_set("type"))
    is_mixed_numeric = types == lit(["bigint", "double"])
    common_type = (
        when(size(types) == 1, get(types, 0))
        .when(is_mixed_numeric, "double")
        .otherwise("string")
    )
    return fields.groupBy("field_name").agg(
        common_type.alias("inferred_type"),
        expr("sum(nvl2(type, count, 0))").alias("filled"),
    )


def _with_parsed_json(
    lines: DataFrame, output_col: str, text_sql: str, data_type: StructType | MapType
) -> DataFrame:
    """Parse ``text_sql`` as ``data_type`` into ``output_col``, which is null on failure or trailing content."""
    element_type = (
        data_type
        if isinstance(data_type, MapType)
        else StructType([*data_type, StructField(_END, StringType())])
    )
    envelope_schema = StructType(
        [
            StructField("objects", ArrayType(element_type)),
            StructField(_DAMAGE, StringType()),
        ]
    )
    wrapped = concat(
        lit('{"objects":['), expr(text_sql), lit(f',{{"{_END}":"{_END_SENTINEL}"}}]}}')
    )
    ends_with_sentinel = f"size({output_col}.objects) = 2 AND get({output_col}.objects, 1).{_END} = '{_END_SENTINEL}'"
    is_well_formed = f"{output_col}.{_DAMAGE} IS NULL AND {ends_with_sentinel}"
    parsed = lines.withColumn(
        output_col, from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS)
    )
    return parsed.withColumn(
        output_col, expr(f"IF({is_well_formed}, {output_col}.objects[0], NULL)")
    )


def _strip_markers(text_sql: str) -> str:
    return f"""replace(IF(startswith({text_sql}, ' '), substr({text_sql}, 2), {text_sql}), '" ', '"')"""
