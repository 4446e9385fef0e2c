"""Helpers for comparing results regardless of row order and detecting file modifications."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from duebook.sources import tables


def _sort_key(row: tuple) -> list[tuple]:
    """Return a key that sorts nulls first and NaN last, giving floats a total order."""
    return [
        (0,) if value is None else (2,) if value != value else (1, _round_float(value))
        for value in row
    ]


def _round_float(value: object) -> object:
    return float(f"{value:.9g}") if isinstance(value, float) else value


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by all columns, nulls first."""
    return sorted(rows, key=_sort_key)


def collect_sorted(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    selected = result.select(columns) if columns else result
    return sort_rows(
        zip(*(column.to_pylist() for column in selected.columns), strict=True)
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    assert actual.column_names == expected.column_names, actual.column_names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema}\n\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for actual_row, expected_row in zip(
        collect_sorted(actual), collect_sorted(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the tables in a data directory."""
    with duckdb.connect() as conn:
        for name in tables.DECLARED_COLUMNS:
            conn.read_parquet(tables.table_path(data_dir, name)).create_view(name)
        return conn.sql(statement).to_arrow_table()


def get_file_mtimes(*directories: str) -> dict[Path, int]:
    """Return the modification time of every file under the directories. None may be empty."""
    mtimes = {}
    for directory in directories:
        files = [path for path in Path(directory).rglob("*") if path.is_file()]
        assert files, f"nothing is stored in {directory}"
        mtimes.update({path: path.stat().st_mtime_ns for path in files})
    return mtimes
