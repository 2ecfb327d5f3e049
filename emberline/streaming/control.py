"""Streaming query startup and shared sinks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from emberline.sources.keyed_table import KeyedTable
from emberline.support.workspace import is_local

# State grows with the stream, so use RocksDB to keep it on executor disks and in the checkpoint, not on the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _start(
    spark: SparkSession, writer: DataStreamWriter, output_dir: str, interval: str | None
) -> StreamingQuery:
    writer = writer.option("checkpointLocation", f"{output_dir}/checkpoint")
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    defaults = dict(_STATE_DEFAULTS)
    if is_local(spark):
        # Each shuffle partition has its own state store, and the default of 200 is far too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    # A query copies the session config when it starts, so the original config can be restored right afterwards.
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        return writer.start()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def append_to_table(
    stream: DataFrame, output_dir: str, interval: str | None
) -> StreamingQuery:
    """Append the stream to the Parquet table `table` in `output_dir` with exactly-once semantics."""
    writer = stream.writeStream.format("parquet").option(
        "path", get_table_path(output_dir)
    )
    return _start(stream.sparkSession, writer, output_dir, interval)


def for_each_batch(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    output_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Pass each micro-batch's new or updated rows to `batch_handler`, which must be idempotent."""
    writer = stream.writeStream.outputMode("update").foreachBatch(batch_handler)
    return _start(stream.sparkSession, writer, output_dir, interval)


def get_table_path(output_dir: str) -> str:
    """Return the path of a streaming job's output table."""
    return f"{output_dir}/table"


def read_appended_table(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all committed batches of an append-only job."""
    return spark.read.parquet(get_table_path(output_dir))


def read_keyed_table(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current snapshot of an upsert job's table."""
    return KeyedTable(spark, get_table_path(output_dir)).read()
