"""Helpers for comparing a query result against its SQL definition or expected Python rows."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from thermotide.plans.catalog import prepend_view_definitions
from thermotide.sources.datasets import TABLE_SCHEMAS, get_table_path

TOLERANCE = 1e-9


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(get_table_path(data_dir, name))
            if path.exists():
                files = f"{path}/*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def read_view_rows(view: str, data_dir: str) -> list[dict]:
    """Return the rows of a view shared by the SQL definitions."""
    return run_sql(
        prepend_view_definitions(f"SELECT * FROM {view}"), data_dir
    ).to_pylist()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with timestamps as UTC datetimes regardless of the host time zone."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _sort_key(row: tuple) -> tuple:
    exact_key = [
        repr(value)
        for value in row
        if not isinstance(value, float) and value is not None
    ]
    approx_key = [
        f"{value + 0.0:.5f}" if isinstance(value, float) else str(value is None)
        for value in row
    ]
    return exact_key, approx_key


def _normalize_row(row: Iterable) -> tuple:
    return tuple(
        value.isoformat() if hasattr(value, "isoformat") else value for value in row
    )


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-11, abs_tol=tolerance
        )
    return actual == expected


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: Iterable, tolerance: float = TOLERANCE
) -> None:
    """Assert that the rows match in any order, comparing floats within `tolerance`."""
    if isinstance(actual, DataFrame):
        actual = collect_rows(actual)
    actual, expected = (
        sorted(map(_normalize_row, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            _values_match(*pair, tolerance) for pair in zip(actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, casting temporal types to ints so any year is printable."""
    for index, field in enumerate(table.schema):
        if pa.types.is_temporal(field.type):
            int_type = pa.int64() if pa.types.is_timestamp(field.type) else pa.int32()
            table = table.set_column(index, field.name, table[index].cast(int_type))
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that `result` has the same columns, types and rows as the output of `sql`."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(sql, data_dir)

    def get_column_types(table: pa.Table) -> list[tuple[str, int]]:
        return [(field.name, field.type.id) for field in table.schema]

    assert get_column_types(actual) == get_column_types(
        expected
    ), f"got {actual.schema}, expected {expected.schema}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for actual_column, expected_column in zip(actual.columns, expected.columns):
        if not actual_column.equals(expected_column):
            for row, pair in enumerate(
                zip(actual_column.to_pylist(), expected_column.to_pylist())
            ):
                assert _values_match(*pair, TOLERANCE), [
                    t.slice(row, 1).to_pylist() for t in (actual, expected)
                ]
