"""Read and write folders of CSV files with known columns, such as raw weather and predictions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberline.functions import csv_fields, sql
from emberline.operators.deliveries import parse_deliveries
from emberline.schema import FEATURES, FIRE_ID
from emberline.support.workspace import get_overwrite_writer

# UTF-8 with a header. Quotes inside quoted fields are escaped as "", and whitespace is preserved.
DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_raw_weather(
    spark: SparkSession, path: str, check_headers: bool = False
) -> DataFrame:
    """Read raw weather files by column position: the features, then the id.

    Line 1 of each file is treated as its header, even if blank, and is validated only if `check_headers` is set.
    Each remaining non-blank line produces a row: empty or invalid fields become null, short lines are padded
    and long lines are truncated.
    """
    raw_lines = spark.read.text(path, recursiveFileLookup=True).selectExpr(
        "value AS line",
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS block",
    )
    lines = raw_lines.withColumn("line_no", F.when(_is_first_line(), 1).otherwise(2))
    if check_headers:
        names_sql = (
            f"transform({csv_fields.split_line('lower(line)')}, name -> trim(name))"
        )
        is_valid = F.expr(
            f"line_no > 1 OR {names_sql} = {sql.array(map(sql.text, (*FEATURES, FIRE_ID)))}"
        )
        header_error = F.raise_error(F.concat(F.lit("unexpected header in "), "path"))
        lines = lines.withColumn(
            "line_no", F.when(is_valid, F.col("line_no")).otherwise(header_error)
        )
    return parse_deliveries(lines).select(*FEATURES, FIRE_ID)


def _is_first_line() -> Column:
    """Flag the first line of each file's first block. Must be applied directly to the scan output.

    Spark's CSV reader cannot do this because it treats the first non-blank line as the header.
    """

    @F.arrow_udf("boolean")
    def is_file_start(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_hash = 0
        for batch in batches:
            path_hashes = np.concatenate([[previous_hash], batch.to_numpy()])
            yield pa.array(
                (path_hashes[1:] != path_hashes[:-1]) & (path_hashes[1:] != 0)
            )
            previous_hash = path_hashes[-1]

    return is_file_start.asNondeterministic()(
        F.expr("IF(block = 0, xxhash64(path) | 1, 0)")
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    **options: object,
) -> DataFrame:
    """Read CSV files, failing on malformed rows. Headers must match `schema`; without one, types are inferred."""
    reader = spark.read.options(
        **DIALECT, enforceSchema=False, mode="FAILFAST", **options
    )
    return reader.csv(path, schema=schema, inferSchema=schema is None)


def write_csv(df: DataFrame, path: str, max_files: int | None = None) -> None:
    """Overwrite `path` with `df` as CSV. `max_files` uses coalesce, so it also limits upstream parallelism."""
    get_overwrite_writer(df.coalesce(max_files) if max_files else df).options(
        **DIALECT
    ).csv(path)
