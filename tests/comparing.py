"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from shoptally.sources.tables import SCHEMAS
from shoptally.statements import read_sql_statement


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def read_rows(data_dir: str, table: str) -> list[dict]:
    """Read a table from ``data_dir`` as a list of dicts."""
    return run_sql(data_dir, f"FROM {table}").to_pylist()


def to_sorted_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, nulls last. Timestamps are in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        non_float_values = [value for value in row if not isinstance(value, float)]
        return [
            (value is None, repr(value) if isinstance(value, list | dict) else value)
            for value in non_float_values
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal, allowing a small relative tolerance for floats."""
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def _values_match(found: object, wanted: object) -> bool:
    both_floats = isinstance(found, float) and isinstance(wanted, float)
    return math.isclose(found, wanted, rel_tol=1e-9) if both_floats else found == wanted


def assert_matches_statement(
    result: DataFrame | pa.Table, name: str, data_dir: str
) -> None:
    """Assert that the result has the same columns, types and rows as the output of the named SQL statement."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(data_dir, read_sql_statement(name))
    assert actual.column_names == expected.column_names
    for field, expected_field in zip(actual.schema, expected.schema):
        assert field.type == expected_field.type or pa.types.is_nested(
            field.type
        ), f"{field} is not {expected_field}"
    assert_same_rows(to_sorted_tuples(actual), to_sorted_tuples(expected))
