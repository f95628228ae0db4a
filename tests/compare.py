"""Helpers for comparing DataFrames with the results of reference SQL run in DuckDB."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from hooplake.statements import load_statement

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def run_sql(sql: str, feed_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a query over the tables in `feed_dir` and return its schema (as Spark dtypes) and rows."""
    with duckdb.connect() as connection:
        for path in Path(feed_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        result = connection.sql(sql)
        dtypes = (
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        )
        return list(zip(result.columns, dtypes)), result.fetchall()


def run_named_statement(name: str, feed_dir: str) -> list[dict]:
    """Run the named reference statement and return its rows as dicts."""
    columns, rows = run_sql(load_statement(name), feed_dir)
    return [dict(zip(dict(columns), row)) for row in rows]


def assert_matches_sql(actual: DataFrame, sql: str, feed_dir: str) -> None:
    """Assert that `actual` matches the SQL result in column names, order and types, and in rows (in any order)."""
    expected_dtypes, expected_rows = run_sql(sql, feed_dir)
    assert actual.dtypes == expected_dtypes, f"{actual.dtypes} != {expected_dtypes}"
    assert_same_rows(actual.collect(), expected_rows)


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows are equal as multisets, allowing floats to differ by `tolerance`."""
    actual = sorted(map(tuple, actual), key=_row_sort_key)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _is_close(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return exact_values, [
        f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
