"""Strict parsing of numbers and timestamps from strings.

Spark's casts and file readers are lenient: they trim whitespace and accept ``NaN``, ``1d`` or partial dates.
Here a value must match its type's format exactly, so malformed records are detected instead of silently coerced.
The functions take and return SQL expression strings, so they work in both DataFrames and SQL functions.
"""

from __future__ import annotations

# Regex for the accepted format of each type.
LITERAL_PATTERNS = {
    "int": "-?[0-9]++",
    "double": "-?[0-9]++(?:[.][0-9]++)?+(?:[eE][-+]?[0-9]++)?+",
    "timestamp_ntz": "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def cast_sql(expr: str, type_name: str) -> str:
    """Build SQL that casts a well-formed string, returning null on overflow or an invalid date or time."""
    cast_expr = f"try_cast({expr} AS {type_name})"
    if type_name == "double":
        return f"nullif(nullif({cast_expr}, double('inf')), double('-inf'))"
    return cast_expr


def parse_sql(expr: str, type_name: str) -> str:
    """Build SQL that parses any string, returning null unless it is a valid value in the type's exact format."""
    return cast_sql(
        f"IF({expr} RLIKE r'\\A{LITERAL_PATTERNS[type_name]}\\z', {expr}, NULL)",
        type_name,
    )
