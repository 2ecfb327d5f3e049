"""Score uploaded files incrementally as their lines arrive.

An upload may span several micro-batches, and its header may arrive out of order. Lines that arrive before
their header are buffered and carried forward from batch to batch. Headers are bucketed by upload ID range.
Each batch therefore reads only its own lines, the pending lines and the matching header buckets, and
replaying a batch rewrites the same rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from emberline.functions.classes import decode
from emberline.operators.layout import repartition_if_small
from emberline.operators.scoring import Classifier
from emberline.operators.text_lines import filter_data_lines
from emberline.operators.uploads import classify_lines, join_headers, read_headers
from emberline.sources.keyed_table import KeyedTable
from emberline.sources.snapshots import Snapshots
from emberline.streaming.control import for_each_batch
from emberline.support.small_tables import create_small_table
from emberline.support.threads import run_concurrently
from emberline.support.workspace import write_and_read

# Bucket by ID range, since uploads that arrive together usually have adjacent IDs.
_HEADER_BUCKET_EXPR = "pmod(upload_id DIV 65536, 1024)"

_TABLE_SCHEMAS = {
    "parked": "upload_id bigint, line_no bigint, line string",
    "lines": "upload_id bigint, line_no bigint, line string, outcome string, probabilities array<double>",
    "tallies": "upload_id bigint, outcome string, row_count bigint",
}


class UploadResults:
    """Output tables of the upload scoring job, as of its last committed batch."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._spark, self._output_dir = spark, output_dir
        self._finished = Snapshots(spark, f"{output_dir}/finished")
        self._headers = KeyedTable(spark, f"{output_dir}/headers", _HEADER_BUCKET_EXPR)

    def lines(self) -> DataFrame:
        """Return every data line with its `outcome`: a class letter, "unscored" or "refused"."""
        return self._read_finished("lines")

    def refusals(self) -> DataFrame:
        """Return the rejected uploads with their missing feature columns."""
        return (
            self._headers.read()
            .filter("NOT accepted")
            .select("upload_id", "missing_columns")
        )

    def tally(self) -> DataFrame:
        """Return line counts per upload and outcome."""
        return (
            self._read_finished("tallies")
            .groupBy("upload_id", "outcome")
            .agg(F.sum("row_count").alias("row_count"))
        )

    def add_batch(self, batch: DataFrame, batch_id: int, model: Classifier) -> None:
        """Score or reject the lines whose header has arrived, and buffer the rest."""
        if batch_id < self._batches_finished():
            return
        pending = self._read_before("parked", batch_id, only_last=True)
        data_lines = repartition_if_small(filter_data_lines(batch)).unionByName(pending)
        uploads = (
            filter_data_lines(batch)
            .select("upload_id")
            .union(pending.select("upload_id"))
            .distinct()
        )
        new_headers = read_headers(batch, model.scaler.features)
        self._headers.replace_keys(
            new_headers.select("upload_id", "accepted", "missing_columns", "places"),
            ["upload_id"],
        )
        known_headers = self._headers.read(self._headers.partitions_of(uploads))
        headers = known_headers.join(uploads, "upload_id", "left_semi").select(
            "upload_id", "accepted", "places"
        )

        def score_lines() -> None:
            joined = join_headers(data_lines, headers)
            rejected = joined.filter("NOT accepted").withColumn(
                "outcome", F.lit("refused")
            )
            outcome = F.coalesce(decode("predicted_index"), F.lit("unscored"))
            scored = classify_lines(joined.filter("accepted"), model).withColumn(
                "outcome", outcome
            )
            lines = self._write(
                "lines",
                scored.unionByName(rejected, allowMissingColumns=True),
                batch_id,
            )
            self._write(
                "tallies",
                lines.groupBy("upload_id", "outcome").agg(
                    F.count("*").alias("row_count")
                ),
                batch_id,
            )

        def buffer_pending_lines() -> None:
            self._write(
                "parked",
                join_headers(
                    data_lines, uploads.join(known_headers, "upload_id", "left_anti")
                ),
                batch_id,
            )

        run_concurrently(self._spark, [score_lines, buffer_pending_lines])
        self._finished.publish({"batches": batch_id + 1})

    def _batches_finished(self) -> int:
        return (self._finished.latest() or {}).get("batches", 0)

    def _read_finished(self, table: str) -> DataFrame:
        return self._read_before(table, self._batches_finished())

    def _read_before(
        self, table: str, batch_id: int, only_last: bool = False
    ) -> DataFrame:
        path = f"{self._output_dir}/{table}"
        if not batch_id:
            return create_small_table(self._spark, [], _TABLE_SCHEMAS[table])
        if only_last:
            return self._spark.read.schema(_TABLE_SCHEMAS[table]).parquet(
                f"{path}/batch={batch_id - 1}"
            )
        batches = self._spark.read.schema(
            f"{_TABLE_SCHEMAS[table]}, batch bigint"
        ).parquet(path)
        return batches.filter(F.col("batch") < batch_id).drop("batch")

    def _write(self, table: str, df: DataFrame, batch_id: int) -> DataFrame:
        columns = StructType.fromDDL(_TABLE_SCHEMAS[table]).names
        return write_and_read(
            df.select(columns),
            f"{self._output_dir}/{table}/batch={batch_id}",
            self._spark,
        )


def start_upload_scoring(
    lines: DataFrame, model: Classifier, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Score or reject each upload as it arrives. Use `UploadResults` to read the output."""
    results = UploadResults(lines.sparkSession, output_dir)
    return for_each_batch(
        lines, partial(results.add_batch, model=model), output_dir, interval
    )
