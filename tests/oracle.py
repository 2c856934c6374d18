"""Helpers for comparing Spark results with DuckDB reference results on the same dataset."""

from __future__ import annotations

import os
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

_TESTS_STARTED = datetime.now(UTC)


def get_data_dir(name: str) -> str:
    """Return the path of the named dataset under ``TEST_DATA_DIR``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run a query in DuckDB with each Parquet extract in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def query_rows(data_dir: str, sql: str) -> list[tuple]:
    """Return the result of ``query_duckdb`` as tuples."""
    return as_tuples(query_duckdb(data_dir, sql))


def as_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Convert rows to tuples, with timestamps as timezone-aware datetimes."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_matches(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match DuckDB's. Write timestamps need only fall within this test run."""
    actual = result_df.toArrow()
    expected = query_duckdb(data_dir, sql)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _normalize_rows(actual), _normalize_rows(expected)
    ):
        assert actual_row == tuple(
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for v in expected_row
        )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _normalize_rows(table: pa.Table) -> list[tuple]:
    rows = [
        tuple(min(v, _TESTS_STARTED) if isinstance(v, datetime) else v for v in row)
        for row in as_tuples(table)
    ]
    return sorted(
        rows,
        key=lambda row: [
            (value is not None, value) for value in row if not isinstance(value, float)
        ],
    )
