"""Compares tables regardless of row order, allowing only for floating-point noise."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from spendloom.schemas import INPUT_SCHEMAS

_DUCKDB_TYPES = {
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
    "BOOLEAN[]": "array<boolean>",
}


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that both hold the same rows, each as often."""
    actual = [
        tuple(row)
        for row in (actual.collect() if isinstance(actual, DataFrame) else actual)
    ]
    expected = [tuple(row) for row in expected]
    inexact = {
        i
        for row in actual + expected
        for i, v in enumerate(row)
        if isinstance(v, float)
    }

    def order(row: tuple) -> tuple:
        exact = [repr(value) for i, value in enumerate(row) if i not in inexact]
        return exact, [(row[i] is None, round(row[i] or 0, 5)) for i in sorted(inexact)]

    for left, right in zip(sorted(actual, key=order), sorted(expected, key=order)):
        assert _is_close(left, right), f"{left} != {right}"
    assert len(actual) == len(expected)


def query(sql: str, data_dir: str) -> duckdb.DuckDBPyConnection:
    """Run DuckDB SQL over the input tables in a data folder."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection.execute(sql)


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert equal column names, column types and rows."""
    expected = query(sql, data_dir)
    types = [(name, str(kind)) for name, kind, *_ in expected.description]
    assert actual.dtypes == [
        (name, _DUCKDB_TYPES.get(kind, kind.lower())) for name, kind in types
    ]
    assert_same_rows(actual, expected.fetchall())


def records_by_customer(sql: str, data_dir: str) -> dict[int, list[dict]]:
    """The rows of a monthly table as dictionaries, in month order for each customer."""
    result = query(f"FROM ({sql}) ORDER BY invoice_month", data_dir)
    names = [name for name, *_ in result.description]
    customers = {}
    for record in (dict(zip(names, row)) for row in result.fetchall()):
        customers.setdefault(record["customer_id"], []).append(record)
    return customers
