"""Named analyses. Each takes a SparkSession and a directory of Parquet tables and returns a DataFrame.

Each ``x_sql`` module holds the DuckDB reference queries for module ``x``. The tests compare their results.
"""
