"""Shared Spark utilities for the corpus operators: document keys, work tables and size-aware joins."""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import count
from operator import and_
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberline.llm.words import CHUNK_BYTES, split_batches
from emberline.support.workspace import scratch_folder, write_and_read

# Composite document key: the id and a hash of the text.
KEY = ("doc_id", "digest")
KEY_COLUMNS = "doc_id long, digest long"

# Broadcast threshold in rows: tens of megabytes for a table of keys and a few numeric columns.
BROADCAST_ROWS = 250_000

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20

# Writes a DataFrame to a work table and returns that table.
Store = Callable[[DataFrame], DataFrame]


def limit_arrow_batches(spark: SparkSession) -> None:
    """Set the session's byte limit per Arrow batch, unless already configured. Operators never call this.

    10,000 texts are far larger than 10,000 typical rows, and the JVM and Python each hold two copies of a batch.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def select_keyed_texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select the document key, the text normalized to non-null valid UTF-8, and `extra_columns`."""
    text = F.make_valid_utf8(F.coalesce(docs["text"].cast("string"), F.lit("")))
    doc_id, digest = get_key_columns(docs)
    return docs.select(
        doc_id.alias("doc_id"),
        digest.alias("digest"),
        text.alias("text"),
        *extra_columns,
    )


def get_key_columns(docs: DataFrame) -> tuple[Column, Column]:
    """Return the document key as column expressions, without adding columns to `docs`."""
    return docs["doc_id"].cast("long"), F.xxhash64(
        F.coalesce(docs["text"].cast("string"), F.lit(""))
    )


def map_texts(
    texts: DataFrame,
    kernel: Callable[[pa.RecordBatch], dict],
    columns: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `kernel` to size-bounded chunks of a DataFrame with a `text` column.

    `kernel` must return a dict of column name to array that matches the output schema `columns`.
    """

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, size=chunk_bytes):
            yield pa.record_batch(kernel(chunk))

    return map_batches(texts, apply_kernel, columns)


def map_batches(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    columns: StructType | str,
) -> DataFrame:
    """Run `mapInArrow` on large rows, then release unused Arrow memory because workers are reused across tasks."""

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from kernel(batches)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(apply_kernel, columns)


def get_key_arrays(chunk: pa.RecordBatch) -> dict:
    """Return the key columns of a chunk, for kernels that emit one row per document."""
    return {name: chunk[name] for name in KEY}


class WorkerCachedModel:
    """A size-bounded model that each Python worker deserializes once and caches across tasks.

    Unlike a plain broadcast, it also serializes the model's class, so executors do not need this package installed.
    """

    def __init__(self, spark: SparkSession, value: Any):
        self._shared = spark.sparkContext.broadcast(
            {"pickled": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> Any:
        """This worker's copy of the model, deserialized on first access."""
        cache = self._shared.value
        if "loaded" not in cache:
            cache["loaded"] = pickle.loads(cache["pickled"])
        return cache["loaded"]


@contextmanager
def work_tables(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a `Store` whose tables are deleted when the context exits."""
    table_ids = count()
    with scratch_folder(spark, purpose) as folder:
        yield lambda df: write_and_read(df, f"{folder}/{next(table_ids)}")


def broadcast_if_small(stored: DataFrame, weight: Column | None = None) -> DataFrame:
    """Add a broadcast hint to a materialized table of at most `BROADCAST_ROWS` rows; return larger ones unchanged.

    For rows that contain arrays, `weight` gives the number of rows each one counts as.
    """
    size = (
        stored.count() if weight is None else stored.agg(F.sum(weight)).first()[0] or 0
    )
    return F.broadcast(stored) if size <= BROADCAST_ROWS else stored


def unique_column_name(prefix: str) -> str:
    """Generate a column name that does not collide with the caller's columns."""
    return f"{prefix}_{uuid.uuid4().hex}"


def join_by_key(
    docs: DataFrame, keyed_df: DataFrame, how: str, key: Sequence[Column] | None = None
) -> DataFrame:
    """Null-safe join documents to a table with `KEY` columns, dropping the right side's key columns."""
    temp_names = [unique_column_name(name) for name in KEY]
    renamed = keyed_df.withColumnsRenamed(dict(zip(KEY, temp_names)))
    conditions = (
        column.eqNullSafe(renamed[name])
        for column, name in zip(key or get_key_columns(docs), temp_names)
    )
    return docs.join(renamed, reduce(and_, conditions), how).drop(*temp_names)


def null_safe_join(
    left: DataFrame, right: DataFrame, columns: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `columns` with null-safe equality, keeping only the left side's join keys."""
    temp_names = [unique_column_name(column) for column in columns]
    renamed = right.withColumnsRenamed(dict(zip(columns, temp_names)))
    conditions = (
        F.col(column).eqNullSafe(F.col(name))
        for column, name in zip(columns, temp_names)
    )
    return left.join(renamed, reduce(and_, conditions), how).drop(*temp_names)


def deterministic_sample(
    df: DataFrame, n_rows: int, seed: int, *key: Column | str
) -> DataFrame:
    """Sample up to `n_rows` rows with the lowest `key` hashes, independent of partitioning.

    Rows whose hash is too high to be selected are filtered out first. Otherwise every task would send its own
    lowest `n_rows` rows to a single task.
    """
    unit_hash = F.pmod(F.xxhash64(F.lit(seed), *key), F.lit(2**53)) / 2**53
    return (
        df.filter(unit_hash < (2 * n_rows + 100) / max(df.count(), 1))
        .orderBy(unit_hash, *key)
        .limit(n_rows)
    )
