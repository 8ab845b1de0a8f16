"""Helpers for comparing tables regardless of row order and querying Parquet tables with DuckDB."""

import math
from datetime import datetime
from pathlib import Path

import duckdb

from crosstide.sources.tables import SCHEMAS


def collect_sorted_rows(df):
    """Collect the rows as sorted tuples, converting timestamps to naive UTC datetimes."""
    table = df.toArrow()
    columns = (
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    )
    return _sort_rows(zip(*columns))


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two DataFrames or lists of tuples contain the same rows, in any order.

    Floats may differ by ``tolerance``, relative or absolute.
    """
    actual, expected = (
        _sort_rows(rows) if isinstance(rows, list) else collect_sorted_rows(rows)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected)


def run_duckdb_query(query, data_dir, tables=tuple(SCHEMAS)):
    """Run a DuckDB query over the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in tables:
            path = Path(data_dir, f"{table}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.replace(tzinfo=None) - value.utcoffset()
    return value


def _sort_rows(rows):
    """Sort rows by their non-float values first, so that floating-point error can't change the order."""

    def sort_key(row):
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def _is_close(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
