"""Helpers for comparing query results across engines, ignoring row order but not duplicates."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from captionmill.schemas import TABLE_SCHEMAS
from captionmill.sources.catalog import table_path


def _normalize_value(value):
    if isinstance(value, datetime):
        return (
            value.astimezone(timezone.utc)
            if value.tzinfo
            else value.replace(tzinfo=timezone.utc)
        )
    return value


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return _sort_rows(tuple(map(_normalize_value, row)) for row in zip(*values))


def _sort_rows(rows) -> list[tuple]:
    def non_floats_first_key(row: tuple) -> tuple:
        return [repr(value) for value in row if not isinstance(value, float)], repr(row)

    return sorted(rows, key=non_floats_first_key)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows(result: DataFrame, expected) -> None:
    actual = collect_sorted_rows(result)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
            )
        return pa.table(connection.sql(statement))


def assert_matches_sql(result: DataFrame, data_dir: str, statement: str) -> None:
    expected = run_sql(data_dir, statement)
    assert (
        result.columns == expected.column_names
    ), f"{result.columns} != {expected.column_names}"
    assert_rows(result, collect_sorted_rows(expected))
