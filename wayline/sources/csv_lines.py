"""Strict parsing of CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from wayline.execution import with_struct_fields
from wayline.functions.written import LITERAL_PATTERNS, cast_sql

# Matches the next field and its trailing comma. Group 1 captures the value without any enclosing quotes.
_NEXT_FIELD_PATTERN = r'\G"?+((?<=")[^"]*+|[^,]*+)"?+,'


def parse_csv(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse the ``line`` column into the schema's columns. Parsed values are valid only where ``is_record`` is true.

    A valid record has exactly the schema's fields, each either empty (null) or a valid literal of its type. Fields
    may be enclosed in double quotes, which allows strings to contain commas.
    """
    types = {field.name: field.dataType.simpleString() for field in schema}
    line_pattern = ",".join(map(_field_pattern, types.values()))
    fields_expr = f"""CASE
        WHEN line NOT RLIKE r'\\A{line_pattern}\\z' THEN NULL
        WHEN contains(line, '"') THEN regexp_extract_all(line || ',', r'{_NEXT_FIELD_PATTERN}', 1)
        ELSE split(line, ',') END"""
    raw_exprs = {name: f"_fields[{index}]" for index, name in enumerate(types)}
    cast_exprs = [
        cast_sql(f"nullif({raw_exprs[name]}, '')", types[name]) + f" AS `{name}`"
        for name in types
    ]
    is_record = " AND ".join(
        f"(_values.`{name}` IS NOT NULL OR {raw_exprs[name]} <=> '')" for name in types
    )
    parsed = lines.withColumn("_fields", expr(fields_expr)).withColumn(
        "_values", expr(f"struct({', '.join(cast_exprs)})")
    )
    return with_struct_fields(
        parsed, expr(f"struct({is_record} AS is_record, _values.*)")
    ).drop("_fields", "_values")


def _field_pattern(type_name: str) -> str:
    if type_name == "string":
        return '(?:"[^"]*+"|[^",]*+)'
    value_or_empty = f"(?:{LITERAL_PATTERNS[type_name]})?+"
    return f'(?:"{value_or_empty}"|{value_or_empty})'
