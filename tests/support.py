"""Test helpers for writing small tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from wayline.sources.tables import TABLES, table_path


def write_parquet_tables(output_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write each list of rows to a Parquet file named after its table, filling missing columns with null."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(TABLES[name])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_text_files(output_dir: Path, lines: list[dict]) -> str:
    """Append each row's line to the text file given by `file_name`, in `line_no` order."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for row in sorted(lines, key=lambda row: row["line_no"]):
        with open(output_dir / row["file_name"], "a", encoding="utf-8") as file:
            file.write(row["line"] + "\n")
    return str(output_dir)


def records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dictionaries."""
    return df.toArrow().to_pylist()


def run_sql(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query against the tables in `data_dir` and return its rows."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        return connection.sql(query).fetchall()


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including per-operator details."""
    return df.sparkSession.sql(
        "EXPLAIN FORMATTED SELECT * FROM {rows}", rows=df
    ).first()[0]


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match, ignoring order. Floats are compared with a tolerance, and NaN equals NaN."""
    actual = _sorted_values(actual)
    expected = _sorted_values(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows are not {len(expected)}"


def _sorted_values(rows: DataFrame | Iterable) -> list[list]:
    flat_rows = map(_flatten, records(rows) if isinstance(rows, DataFrame) else rows)
    return sorted(flat_rows, key=lambda values: list(map(_sort_key, values)))


def _flatten(value: object) -> list:
    if isinstance(value, dict):
        return _flatten(list(value.values()))
    return (
        [leaf for item in value for leaf in _flatten(item)]
        if isinstance(value, list | tuple)
        else [value]
    )


def _sort_key(value: object) -> tuple:
    if value is None or _is_nan(value):
        return 0, value is None
    return 1, float(f"{value:.7g}") if isinstance(value, float) else value


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float | int):
        return math.isclose(one, other, rel_tol=1e-8, abs_tol=1e-12) or (
            _is_nan(one) and _is_nan(other)
        )
    return one == other


def _is_nan(value: object) -> bool:
    return isinstance(value, float) and math.isnan(value)
