"""Helpers for comparing a job's result with its SQL definition executed in DuckDB."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from duebook.definitions import get_sql_definition
from duebook.sources.schemas import SCHEMAS

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def open_database(source: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with the ledger tables registered as views."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(source) / f"{table}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def query_sql_definition(source: str, name: str) -> list[dict]:
    """Run the named SQL definition and return its rows as dicts."""
    result = open_database(source).sql(get_sql_definition(name))
    return [dict(zip(result.columns, row, strict=True)) for row in result.fetchall()]


def assert_matches_sql(actual_df: DataFrame, source: str, sql: str) -> int:
    """Assert that the schema and rows match the SQL result, ignoring row order, and return the row count."""
    expected = open_database(source).sql(sql)
    types = (str(data_type).lower() for data_type in expected.types)
    assert actual_df.dtypes == list(
        zip(
            expected.columns,
            (_SPARK_TYPES.get(name, name) for name in types),
            strict=True,
        )
    )
    expected_rows = expected.fetchall()
    assert_same_rows(actual_df.collect(), expected_rows)
    return len(expected_rows)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that two multisets of rows are equal, allowing a small relative tolerance for doubles only."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-12) if isinstance(v, float) else v
                for v in expected_row
            )
    assert len(actual) == len(expected)


def _sort_key(row: tuple) -> list[tuple]:
    return [(value is None, value) for value in row]
