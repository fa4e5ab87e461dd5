"""Helpers for running the SQL specifications and comparing results."""

from __future__ import annotations

import io
from collections.abc import Iterable
from contextlib import redirect_stdout

import duckdb
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from feedwright.sources.schemas import INPUT_SCHEMAS
from feedwright.specs import expand_dependencies

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def sql_frame(data_dir: str, spec_names: str, sql: str | None = None) -> pd.DataFrame:
    """Run ``sql`` against the specifications in ``spec_names`` and return a pandas DataFrame.

    If ``sql`` is omitted, return the result of the single specification named.
    """
    with connect(data_dir) as connection:
        return connection.sql(
            expand_dependencies(f"-- uses: {spec_names}\n{sql or 'FROM ' + spec_names}")
        ).df()


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``result`` has the same columns, types and rows as the output of ``sql``."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, expected_types))
        assert_rows(result, expected.fetchall())


def assert_rows(result: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that ``result`` has exactly the expected rows, ignoring order and float rounding."""
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_row_sort_key)
        for rows in (result.collect(), expected)
    )
    assert actual_rows == [tuple(map(_approx_value, row)) for row in expected_rows]


def executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


def _row_sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, repr(row)


def _approx_value(value: object) -> object:
    if isinstance(value, float):
        return pytest.approx(value, rel=1e-9, abs=1e-12, nan_ok=True)
    return value
