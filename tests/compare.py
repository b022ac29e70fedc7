"""Helpers for comparing Spark results with DuckDB results or plain Python rows."""

from __future__ import annotations

import datetime
import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from citytraits import duckdb_sql
from citytraits.sources.tables import SCHEMAS


def run_duckdb(data_dir: str | Path, sql: str) -> pa.Table:
    """Run SQL in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                file_pattern = path / "**" / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{file_pattern}')"
                )
        return connection.sql(sql).to_arrow_table()


def query_duckdb_rows(data_dir: str | Path, cte_names: str, query: str) -> list[tuple]:
    """Run a DuckDB query that uses the shared CTEs and return its sorted rows."""
    return to_sorted_rows(
        run_duckdb(
            data_dir, duckdb_sql.prepend_shared_ctes(f"-- uses: {cte_names}\n{query}")
        )
    )


def to_sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples, with timestamps converted to naive UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    column_values = [
        (
            list(map(_normalize_value, column.to_pylist()))
            if _needs_conversion(column.type)
            else column.to_pylist()
        )
        for column in (table.select(columns) if columns else table).columns
    ]
    return sorted(zip(*column_values, strict=True), key=_sort_key)


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, tolerating float differences caused by summation order."""
    actual = (
        to_sorted_rows(actual)
        if isinstance(actual, DataFrame)
        else sorted(map(_normalize_value, actual), key=_sort_key)
    )
    _assert_close(actual, sorted(map(_normalize_value, expected), key=_sort_key))


def assert_matches_sql(
    result: DataFrame | pa.Table, job_name: str, data_dir: str | Path
) -> None:
    """Assert that the result has the same schema and rows as the job's reference SQL."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_duckdb(data_dir, duckdb_sql.build_job_sql(job_name))
    assert [(field.name, _normalize_type(field.type)) for field in actual.schema] == [
        (field.name, _normalize_type(field.type)) for field in expected.schema
    ]
    _assert_close(to_sorted_rows(actual), to_sorted_rows(expected))


def _assert_close(actual: list[tuple], expected: list[tuple]) -> None:
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(actual, expected, strict=False)
        if not _close(actual_row, expected_row)
    ]
    assert not mismatches[:3]
    assert len(actual) == len(expected)


def _needs_conversion(arrow_type: pa.DataType) -> bool:
    return pa.types.is_nested(arrow_type) or pa.types.is_timestamp(arrow_type)


def _normalize_type(arrow_type: pa.DataType) -> object:
    if pa.types.is_list(arrow_type):
        return [_normalize_type(arrow_type.value_type)]
    if pa.types.is_struct(arrow_type):
        return [(field.name, _normalize_type(field.type)) for field in arrow_type]
    return "timestamp" if pa.types.is_timestamp(arrow_type) else str(arrow_type)


def _normalize_value(value: object) -> object:
    if isinstance(value, dict | list | tuple):
        return tuple(
            map(_normalize_value, value.values() if isinstance(value, dict) else value)
        )
    if isinstance(value, datetime.datetime) and value.tzinfo:
        return value.astimezone(datetime.UTC).replace(tzinfo=None)
    return value


def _sort_key(value: object) -> tuple:
    """Return a null-safe sort key that compares a row's floats last, since they may differ slightly."""
    if isinstance(value, tuple):
        non_float_keys = [
            (0,) if isinstance(item, float) else _sort_key(item) for item in value
        ]
        return (1, non_float_keys, [item for item in value if isinstance(item, float)])
    return (0,) if value is None else (1, value)


def _close(ours: object, theirs: object) -> bool:
    if ours == theirs:
        return True
    if isinstance(ours, tuple) and isinstance(theirs, tuple):
        return len(ours) == len(theirs) and all(map(_close, ours, theirs))
    both_floats = isinstance(ours, float) and isinstance(theirs, float)
    return both_floats and math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=2e-9)
