"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.queries.specification import load_statement

TABLES = (
    "inventory_daily",
    "inventory_feed",
    "export_lines",
    "forecast_log",
    "oos_manifests",
    "score_requests",
    "model_runs",
)


def load_duckdb_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{file_pattern}'")
    return connection


def _sort_key(value):
    if isinstance(value, list | tuple):
        return (1, [_sort_key(item) for item in value])
    return (
        (0, 0)
        if value is None
        else (1, round(value, 6) if isinstance(value, float) else value)
    )


def _values_match(left, right) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def to_sorted_rows(table: DataFrame | pa.Table | list) -> list[tuple]:
    """Return the rows as a sorted list of tuples, with nulls first."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(map(tuple, table), key=_sort_key)


def compute_ground_truth(data_dir: str, query_name: str) -> pa.Table:
    """Run the named ground truth query in DuckDB against the tables in ``data_dir``."""
    return pa.table(
        load_duckdb_tables(data_dir).sql(load_statement(f"ground_truth/{query_name}"))
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs have the same rows in any order, within floating-point tolerance."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert _values_match(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, query_name: str) -> None:
    """Assert that the result matches the reference SQL query's columns, types and rows."""
    actual = result_df.toArrow()
    expected = pa.table(load_duckdb_tables(data_dir).sql(load_statement(query_name)))
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(
        actual.schema, expected.schema, strict=True
    ):
        value_types = [
            getattr(field.type, "value_type", field.type)
            for field in (actual_field, expected_field)
        ]
        assert (
            value_types[0] == value_types[1]
        ), f"{actual_field.name} is {actual_field.type} instead of {expected_field.type}"
    assert_same_rows(actual, expected)
