"""Operators for CSV files stored as a table with one row per line and a one-based `line_no`."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions import csv_fields
from emberline.operators.imputation import fill_missing

# Large files are joined and written in chunks of this many lines so that no single task processes the whole file.
LINES_PER_CHUNK = 2**18


def chunk_number(lines_per_chunk: int = LINES_PER_CHUNK) -> Column:
    """Return each line's chunk index within its file."""
    return F.expr(f"line_no DIV {lines_per_chunk}")


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Drop header and blank lines."""
    return lines.filter(f"line_no > 1 AND NOT {csv_fields.is_blank('line')}")


def with_fields(lines: DataFrame) -> DataFrame:
    """Split each CSV line into a `fields` array column."""
    return lines.withColumn("fields", F.expr(csv_fields.split_line("line")))


def with_numeric_columns(df: DataFrame, field_exprs: Mapping[str, str]) -> DataFrame:
    """Set each named column to its SQL expression parsed as a double; invalid or non-finite values become null."""
    # Using two steps parses each field only once and keeps the generated code small enough for the JIT compiler.
    parsed = df.withColumns(
        {
            name: F.expr(csv_fields.number(expression))
            for name, expression in field_exprs.items()
        }
    )
    return fill_missing(parsed, dict.fromkeys(field_exprs))
