"""Helpers for comparing Spark results with DuckDB and with each other."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same schema and rows as the DuckDB query result."""
    with connect(data_dir) as connection:
        expected = connection.sql(query)
        spark_types = [
            SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, spark_types))
        assert (
            actual_df.dtypes == expected_dtypes
        ), f"{actual_df.dtypes} != {expected_dtypes}"
        assert_same_rows(actual_df.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, including duplicates, with a tolerance for floats."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first."""

    def sort_key(row: tuple) -> list:
        rounded = (
            round(value, 6) if isinstance(value, float) else value for value in row
        )
        return [(value is not None, value) for value in rounded]

    return sorted(map(tuple, rows), key=sort_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
