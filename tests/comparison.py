"""Helpers for comparing DataFrames with expected rows and DuckDB query results."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, optionally selecting only ``columns``."""
    arrow_columns = df.select(*(columns or df.columns)).toArrow().columns
    return list(zip(*(column.to_pylist() for column in arrow_columns)))


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that ``df`` has exactly the expected rows, including duplicates, in any order."""
    assert Counter(collect_rows(df)) == Counter(expected)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_pattern)).create_view(path.stem)
    return connection


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` matches the query's schema and rows, with a tolerance for floats."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        assert df.dtypes == list(zip(result.columns, types))
        expected = Counter(result.fetchall())
    actual = Counter(collect_rows(df))
    extra = sorted((actual - expected).elements(), key=_non_float_key)
    missing = sorted((expected - actual).elements(), key=_non_float_key)
    assert len(extra) == len(
        missing
    ), f"unexpected: {extra[:3]}, missing: {missing[:3]}"
    for actual_row, expected_row in zip(extra, missing):
        assert all(
            map(_approx_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"


def _non_float_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _approx_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-6, abs_tol=1e-6)
    return actual == expected
