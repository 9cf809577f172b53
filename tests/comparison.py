"""Helpers for comparing query results with DuckDB output or explicit expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from millwright.duckdb_sql import build_statement
from millwright.schemas import LOGS
from millwright.sources.logs import ASSIGNMENTS_TABLE, UPDATES_TABLE


def run_duckdb_query(query_name: str, source: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in [
            UPDATES_TABLE,
            ASSIGNMENTS_TABLE,
            *(log.raw_name for log in LOGS),
        ]:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{Path(source) / table}.parquet'"
            )
        return pa.table(connection.sql(build_statement(query_name)))


def table_to_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_matches_sql(result: DataFrame, query_name: str, source: str) -> None:
    actual = result.toArrow()
    expected = run_duckdb_query(query_name, source)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows_equal(actual, table_to_tuples(expected))


def assert_rows_equal(
    result: pa.Table | DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order, tolerating floating-point error caused by summation order."""
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key)
        for rows in (table_to_tuples(result), expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row)
        assert all(
            _values_match(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so floating-point error cannot reorder rows that differ in other columns."""
    exact_key = ["" if isinstance(value, float) else repr(value) for value in row]
    return exact_key, [value for value in row if isinstance(value, float)]
