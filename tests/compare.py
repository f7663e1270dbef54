"""Helpers for comparing job output with reference SQL, ignoring row order and allowing floating-point error."""

import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from flagfall.catalog import prepend_shared_sql


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a self-contained SQL statement in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(statement).to_arrow_table()


def fetch_sql_rows(data_dir: str, statement: str) -> list[tuple]:
    """Run a statement with the shared SQL definitions, such as ``kept_trips``, prepended and return its rows."""
    return to_rows(run_sql(data_dir, prepend_shared_sql(statement)))


def to_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as plain tuples, preserving order."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def column_values(df: DataFrame, column_name: str) -> list:
    """Collect the values of one column in row order."""
    return df.toArrow()[column_name].to_pylist()


def assert_matches_sql(
    result: DataFrame, data_dir: str, statement: str, *, slack: float = 1e-9
) -> None:
    """Assert that column names, types and rows match the SQL result. ``slack`` is the absolute float tolerance."""
    actual = result.toArrow()
    expected = run_sql(data_dir, statement)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(to_rows(actual), to_rows(expected), slack=slack)


def assert_same_table(actual: DataFrame, expected: DataFrame) -> None:
    assert actual.dtypes == expected.dtypes
    assert_same_rows(to_rows(actual), to_rows(expected))


def assert_same_rows(
    actual: Sequence[tuple], expected: Sequence[tuple], *, slack: float = 1e-9
) -> None:
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        if actual_row != expected_row:
            approx_row = [
                (
                    pytest.approx(v, rel=1e-9, abs=slack, nan_ok=True)
                    if isinstance(v, float)
                    else v
                )
                for v in expected_row
            ]
            assert list(actual_row) == approx_row


def _sort_key(row: tuple) -> list:
    """Sort by non-float values first so that floating-point error cannot change which rows are compared."""

    def value_key(value) -> tuple:
        if value is None:
            return (0, 0)
        return (2, 0) if isinstance(value, float) and math.isnan(value) else (1, value)

    exact_keys = [
        (0, 0) if isinstance(value, float) else value_key(value) for value in row
    ]
    return exact_keys + [value_key(value) for value in row]
