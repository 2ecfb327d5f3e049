"""Work folders under `spark.checkpoint.dir`, which every executor can reach and none takes along when lost."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from emberline.support import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_job_folder: ContextVar[str | None] = ContextVar("job_folder", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="emberline-"))
    return sc.getCheckpointDir()


def new_work_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path for a new work directory."""
    return f"{_job_folder.get() or _get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield the path of a temporary work directory that is deleted on exit."""
    temp_dir = new_work_folder_path(spark, purpose)
    try:
        yield temp_dir
    finally:
        files.remove_temp_folder(spark, temp_dir)


@contextmanager
def job_scope(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Like `scratch_folder`, but also delete the intermediate tables that operators create inside the block.

    Operators return DataFrames backed by these tables, so a job must write its results before the block exits.
    """
    with scratch_folder(spark, purpose) as job_dir:
        token = _job_folder.set(job_dir)
        try:
            yield job_dir
        finally:
            _job_folder.reset(token)


def get_overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites the entire output, even if the session uses dynamic partition overwrite."""
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def write_and_read(
    df: DataFrame, path: str, spark: SparkSession | None = None
) -> DataFrame:
    """Overwrite `path` with `df` as Parquet and read it back.

    Streaming micro-batches belong to a separate session; pass `spark` to choose the session used for reading.
    """
    get_overwrite_writer(df).parquet(path)
    return (spark or df.sparkSession).read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to a work directory and read it back, so it is computed once and its lineage is truncated."""
    return write_and_read(df, new_work_folder_path(df.sparkSession, purpose))


@contextmanager
def materialized(
    df: DataFrame, purpose: str, spark: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the stored copy when the `with` block exits."""
    with scratch_folder(spark or df.sparkSession, purpose) as temp_dir:
        yield write_and_read(df, f"{temp_dir}/rows", spark)
