"""Helpers for comparing results with each other and with DuckDB, ignoring row order."""

import math
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from airledger.plans import sql
from airledger.schemas import INPUT_TABLES

Rows = DataFrame | pa.Table | Iterable[dict]


def run_sql(data_dir, name: str, query: str = "SELECT * FROM result") -> pa.Table:
    """Run one of the library's SQL files in DuckDB, exposing its output to ``query`` as ``result``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        statement = f"WITH result AS ({sql.build_statement(name)}) {query}"
        for table in INPUT_TABLES:
            if table in statement:
                connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(
                    table
                )
        return connection.sql(statement).to_arrow_table()


def collect_records(rows: Rows) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC regardless of the local time zone."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return rows.to_pylist() if isinstance(rows, pa.Table) else list(rows)


def values(rows: Rows, *columns: str) -> list:
    """Return sorted values for one column, or sorted tuples for multiple columns."""
    projected = sorted(
        (tuple(row[name] for name in columns) for row in collect_records(rows)),
        key=_order,
    )
    return [row[0] for row in projected] if len(columns) == 1 else projected


def assert_same_rows(actual: Rows, expected: Rows, tolerance: float = 1e-9) -> None:
    """Assert that the rows are equal as multisets, comparing floats within ``tolerance``."""
    actual, expected = collect_records(actual), collect_records(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not expected:
        return
    assert actual[0].keys() == expected[0].keys()
    float_columns = {
        name
        for row in expected
        for name, value in row.items()
        if isinstance(value, float)
    }
    columns = sorted(expected[0], key=float_columns.__contains__)

    def sort_rows(rows: list[dict]) -> list[dict]:
        return sorted(rows, key=lambda row: _order([row[name] for name in columns]))

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        mismatches = [
            name
            for name in columns
            if not _values_match(actual_row[name], expected_row[name], tolerance)
        ]
        assert not mismatches, f"{mismatches} differ:\n{actual_row}\n{expected_row}"


def _order(value) -> tuple:
    if value is None or value != value:
        return (0, value is None)
    if isinstance(value, list | tuple):
        return (1, [_order(item) for item in value])
    return (1, value)


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    if (
        isinstance(actual, list)
        and isinstance(expected, list)
        and len(actual) == len(expected)
    ):
        return all(
            _values_match(left, right, tolerance)
            for left, right in zip(actual, expected)
        )
    return actual == expected
