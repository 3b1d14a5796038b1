"""Helpers for comparing results regardless of row order."""

from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from deskwatch.schemas import INPUT_SCHEMAS


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Sort rows with nulls first. Floats are ignored because their last digits may differ."""

    def sort_key(row: tuple) -> list:
        return [
            (0,) if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(df.select(*columns or "*").collect())


def collect_column(df: DataFrame, column: str) -> list:
    return [value for (value,) in values(df, column)]


def assert_rows_close(actual: Iterable[Iterable], expected: Iterable[Iterable]) -> None:
    """Assert that the rows are equal, comparing floats to nine significant digits."""

    def approx_if_float(value: object) -> object:
        return (
            pytest.approx(value, rel=1e-9, abs=1e-6)
            if isinstance(value, float)
            else value
        )

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == tuple(
            map(approx_if_float, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(sql: str, data_dir: Path) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in INPUT_SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir / name}.parquet'")
        return conn.sql(sql).to_arrow_table()


def fetch_sql_rows(sql: str, data_dir: Path) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def assert_matches_sql(df: DataFrame, sql: str, data_dir: Path) -> None:
    """Assert that ``df`` has the same column names, types and rows as the query result."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names, (
        actual.schema,
        expected.schema,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert_rows_close(
        *([row.values() for row in table.to_pylist()] for table in (actual, expected))
    )
