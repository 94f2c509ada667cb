"""Helpers for order-independent row comparison and for computing expected results with DuckDB."""

from collections import Counter
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from registry_lake.dataset import SCHEMAS
from registry_lake.expected import expected_sql


def parametrize_jobs(*jobs: str, on=("sf0.01", "awkward", "empty")):
    """Parametrize a test over the ``result`` of each job on each dataset."""
    return pytest.mark.parametrize(
        ("job", "tables"), [(job, name) for job in jobs for name in on]
    )


def query_expected(query_name: str, data_dir: str) -> pa.Table:
    """Run the named reference query in DuckDB and return its result."""
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for table in SCHEMAS:
            connection.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
        return pa.table(connection.sql(expected_sql(query_name)))


def to_records(rows) -> list[dict]:
    """Convert rows to dictionaries, normalising all timestamps to UTC."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = rows.to_pylist()
    return [{name: _to_utc(value) for name, value in row.items()} for row in rows]


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns of a small DataFrame as tuples in a deterministic order."""
    return sorted(
        (tuple(row.values()) for row in to_records(df.select(*columns or "*"))),
        key=repr,
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, comparing floats to nine significant digits."""
    actual_rows, expected_rows = (
        sorted(map(_split, to_records(rows))) for rows in (actual, expected)
    )
    assert Counter(exact for exact, _ in actual_rows) == Counter(
        exact for exact, _ in expected_rows
    )
    for (exact, actual_floats), (_, expected_floats) in zip(
        actual_rows, expected_rows, strict=True
    ):
        if actual_floats:
            assert actual_floats == pytest.approx(
                expected_floats, rel=1e-9, abs=1e-12
            ), exact


def _split(row: dict) -> tuple[str, list[float]]:
    items = sorted(row.items())
    exact = [
        (name, float if isinstance(value, float) else value) for name, value in items
    ]
    return repr(exact), [value for _, value in items if isinstance(value, float)]


def _to_utc(value):
    if not isinstance(value, datetime):
        return value
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
