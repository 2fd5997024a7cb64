"""Helpers for querying Parquet tables with DuckDB and comparing the results with Spark's."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: Path | str, sql: str) -> pa.Table:
    """Run a DuckDB query with each table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'").fetchall()
        return connection.sql(sql).to_arrow_table()


def rows_of(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, in a sort order that tolerates small floating-point differences."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> tuple[str, str]:
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(non_floats), repr(
            [round(v, 6) + 0.0 for v in row if isinstance(v, float)]
        )

    return sorted(map(tuple, rows), key=sort_key)


def _values_equal(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= tolerance or (math.isnan(a) and math.isnan(b))
    return a == b


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected, tolerance: float = 1e-9
) -> None:
    """Assert that the rows match, ignoring order and comparing floats within `tolerance`."""
    actual_rows = rows_of(actual)
    is_table = isinstance(expected, (DataFrame, pa.Table))
    expected_rows = rows_of(expected) if is_table else sort_rows(expected)
    for a, b in zip(actual_rows, expected_rows):
        assert len(a) == len(b) and all(
            _values_equal(x, y, tolerance) for x, y in zip(a, b)
        ), f"{a} != {b}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _get_column_types(table: pa.Table) -> list[tuple]:
    return [
        (
            field.name,
            [field.type.value_type] if pa.types.is_list(field.type) else field.type,
        )
        for field in table.schema
    ]


def assert_matches_sql(
    actual: DataFrame | pa.Table, data_dir: Path | str, sql: str
) -> None:
    """Assert that column names, types and rows match the result of the DuckDB query."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected_table = run_sql(data_dir, sql)
    assert _get_column_types(actual_table) == _get_column_types(
        expected_table
    ), f"{_get_column_types(actual_table)} != {_get_column_types(expected_table)}"
    assert_rows_equal(actual_table, expected_table)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain`."""
    return df._jdf.queryExecution().executedPlan().toString()
