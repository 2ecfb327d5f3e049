"""Test helpers for comparing tables and inspecting query plans."""

from __future__ import annotations

import contextlib
import io
import math
from collections.abc import Iterator
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB SQL statement against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}{'/*.parquet' if path.is_dir() else ''}')"
            )
        return connection.sql(statement).to_arrow_table()


def _flatten_row(row: dict) -> list:
    cells = []
    for value in row.values():
        cells += [len(value), *value] if isinstance(value, list) else [value]
    return [cell.timestamp() if isinstance(cell, datetime) else cell for cell in cells]


def _sort_key(cells: list) -> list:
    non_float_keys = [repr(cell) for cell in cells if not isinstance(cell, float)]
    return [
        non_float_keys,
        [
            float(f"{cell:.6g}")
            for cell in cells
            if isinstance(cell, float) and not math.isnan(cell)
        ],
    ]


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within `tolerance`."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual_rows, expected_rows = (
        sorted(map(_flatten_row, table.to_pylist()), key=_sort_key)
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            _is_close(*cells, tolerance) for cells in zip(actual_row, expected_row)
        ), (actual_row, expected_row)


def rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=repr)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, or the final executed plan if the DataFrame has been collected."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().split("== Initial Plan ==")[0]


@contextlib.contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override the Spark session configuration within a `with` block."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
