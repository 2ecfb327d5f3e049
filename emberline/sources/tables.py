"""Batch and streaming readers for the Parquet tables in a data folder."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from emberline.schema import TABLE_SCHEMAS

# Process a backlog in micro-batches of this size to limit reprocessing after an interruption.
MAX_BYTES_PER_TRIGGER = 64 * 2**30


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, applying its schema from `TABLE_SCHEMAS` if one is declared."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    step_bytes: int = MAX_BYTES_PER_TRIGGER,
) -> DataFrame:
    """Read a table as a stream, processing each existing or new file once regardless of its age."""
    # The file stream source requires a folder or a glob pattern; a glob also matches a single file.
    pattern = re.sub(r".$", r"[\g<0>]", table_path(data_dir, name))
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    return reader.options(maxBytesPerTrigger=step_bytes, maxFileAge="36500d").parquet(
        pattern
    )
