"""Read and write directories of text files as DataFrames of numbered lines, splitting large files across tasks."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.functions import code_pages, csv_fields, sql
from emberline.operators.text_lines import LINES_PER_CHUNK, chunk_number
from emberline.support import files
from emberline.support.small_tables import create_small_table
from emberline.support.workspace import materialize, get_overwrite_writer

# Hadoop's line reader skips or truncates lines above this length, which bounds its memory use per line.
_MAX_LINE_LENGTH_KEY = "mapreduce.input.linerecordreader.line.maxlength"
_BOM_LENGTH = 3

# By default Spark runs one listing task per subdirectory, so task startup far outweighs the listing itself.
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_TASKS_PER_CORE = 4

# Spark packs small files into tasks by count rather than size and groups the largest together, so each materialization
# would skew more lines into the first task. To avoid this, lines are rebalanced in runs of consecutive rows.
_SMALL_FILE_BYTES, _LINES_PER_RUN = 4 * 2**20, 256

# Per-file flags and their predicates. A flag is set if any line in the file matches.
_LINE_CHECKS = {
    "has_text": f"NOT {csv_fields.is_blank('line')}",
    "has_zero_byte": "contains(line, chr(0))",
    "not_utf8": "as_bytes",
    "opens_quotes": csv_fields.has_unclosed_quote("line"),
}


class TextFiles(NamedTuple):
    """Read result: `files` has one row per file, and `lines` has the lines of the readable, non-blank files."""

    files: DataFrame
    lines: DataFrame


def read_line_files(spark: SparkSession, path: str, id_col: str) -> DataFrame:
    """Read the text files under `path` as (`id_col`, `path`, `line_no`, `line`) rows, with IDs in path order.

    Lines may be terminated by LF, CR or CRLF.
    """
    text_df = spark.read.text(path, recursiveFileLookup=True)
    lines = _materialize_lines(
        _select_file_metadata(text_df).withColumnRenamed("value", "line")
    )
    blocks = _aggregate_blocks(lines).join(
        _list_files_with_ids(text_df, id_col), "path"
    )
    return _assign_line_numbers(lines, blocks).select(id_col, "path", "line_no", "line")


def read_whole_files(
    spark: SparkSession, path: str, id_col: str, max_line_bytes: int
) -> TextFiles:
    """Like `read_line_files`, but preserve each line's raw bytes and `ending`, and verify that no bytes are lost.

    A file is not `readable`, and yields no lines, if it is compressed or has a line of `max_line_bytes` or more.
    Every file, including empty ones, also gets the flags `has_text`, `has_zero_byte`, `not_utf8` and `opens_quotes`
    (a line has an unclosed quote). These flags are copied to each of its lines.

    Spark strips the line separator, so files are split on LF first and each segment is then split on CR. Only files
    whose segments exceed the length limit are read a second time, splitting on CR first.
    """

    def read_text(line_sep: str) -> DataFrame:
        options = {_MAX_LINE_LENGTH_KEY: max_line_bytes + 1, "ignoreCorruptFiles": True}
        with _limit_listing_parallelism(spark):
            return spark.read.options(**options).text(
                path, recursiveFileLookup=True, lineSep=line_sep
            )

    with _limit_listing_parallelism(spark):
        binary_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    sizes = binary_df.selectExpr("_metadata.file_path AS path", "length AS size")
    lf_df = read_text("\n")
    listing = materialize(
        _list_files_with_ids(lf_df, id_col).join(sizes, "path", "left").fillna(0),
        "file-list",
    )
    file_count, mean_size = listing.agg(F.count("*"), F.avg("size")).first()
    rebalance = (
        file_count > spark.sparkContext.defaultParallelism
        and mean_size < _SMALL_FILE_BYTES
    )
    lines, blocks = _read_lines_and_complete_blocks(
        _select_file_metadata(lf_df), "\n", listing, max_line_bytes, rebalance
    )

    # Safe to collect: these are only the very large files among the paths Spark has already listed for the scan.
    to_retry = (
        listing.filter(F.col("size") >= max_line_bytes)
        .join(blocks, "path", "left_anti")
        .select("path")
        .collect()
    )
    if to_retry:
        cr_df = _select_file_metadata(
            read_text("\r").filter(
                F.col("_metadata.file_path").isin([row.path for row in to_retry])
            )
        )
        cr_lines, cr_blocks = _read_lines_and_complete_blocks(
            cr_df, "\r", listing, max_line_bytes
        )
        lines = lines.union(cr_lines)
        blocks = blocks.union(cr_blocks)

    file_flags = blocks.groupBy("path").agg(
        *(F.bool_or(name).alias(name) for name in _LINE_CHECKS)
    )
    files_df = listing.join(file_flags, "path", "left").selectExpr(
        id_col,
        "path",
        f"has_text IS NOT NULL OR size <= {_BOM_LENGTH} AS readable",
        *_LINE_CHECKS,
    )
    files_df = materialize(files_df.fillna(False), "text-files")
    text_blocks = blocks.drop(*_LINE_CHECKS).join(files_df.filter("has_text"), "path")
    line_expr = f"IF(as_bytes, {code_pages.text_as_bytes('line')}, line) AS line"
    return TextFiles(
        files_df,
        _assign_line_numbers(lines, text_blocks).selectExpr(
            id_col, "line_no", line_expr, "ending", *_LINE_CHECKS
        ),
    )


@contextmanager
def _limit_listing_parallelism(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit file listing to a few tasks per core, unless the session already configures a limit."""
    if spark.conf.get(_LISTING_TASKS, None) is not None:
        yield
        return
    spark.conf.set(
        _LISTING_TASKS, _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    try:
        yield
    finally:
        spark.conf.unset(_LISTING_TASKS)


def _list_files_with_ids(text_df: DataFrame, id_col: str) -> DataFrame:
    """Assign IDs to a scan's input files using Spark's existing file index, which alone includes empty files."""
    paths = sorted(
        re.sub(r"^([^:/]+):///", r"\1:/", path) for path in text_df.inputFiles()
    )
    return create_small_table(
        text_df.sparkSession, enumerate(paths, start=1), f"{id_col} bigint, path string"
    )


def _select_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(
        "_metadata.file_path AS path", "_metadata.file_block_start AS block", "value"
    )


def _materialize_lines(
    lines: DataFrame, line_sep: str = "", rebalance: bool = False
) -> DataFrame:
    """Materialize lines directly from a scan, adding a `serial` that is consecutive within each file block."""
    indexed = lines.withColumns(
        {"cut_at": F.lit(line_sep), "serial": F.monotonically_increasing_id()}
    )
    if rebalance:
        indexed = (
            indexed.withColumn("run", F.expr(f"serial DIV {_LINES_PER_RUN}"))
            .hint("rebalance", "run")
            .drop("run")
        )
    return materialize(indexed, "file-lines")


def _aggregate_blocks(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    base_aggs = F.count("*").alias("rows"), F.min("serial").alias("first_serial")
    return lines.groupBy("path", "cut_at", "block").agg(*base_aggs, *extra_aggs)


def _assign_line_numbers(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the lines in `blocks` with `line_no`, using a cumulative row count per file as each block's offset."""
    preceding_rows = F.sum("rows").over(
        Window.partitionBy("path").orderBy("block")
    ) - F.col("rows")
    offsets = blocks.withColumn("shift", preceding_rows - F.col("first_serial") + 1)
    return lines.join(offsets, ["path", "cut_at", "block"]).withColumn(
        "line_no", F.col("serial") + F.col("shift")
    )


def _read_lines_and_complete_blocks(
    segments: DataFrame,
    line_sep: str,
    listing: DataFrame,
    max_bytes: int,
    rebalance: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Split `line_sep`-delimited segments into lines, and return them with the blocks of the fully read files."""
    is_crlf = r"endswith(value, '\r')"
    sep, other_sep = (
        sql.text(char) for char in (line_sep, "\r\n".replace(line_sep, ""))
    )
    sized = segments.selectExpr(
        "*", "octet_length(value) + 1 AS bytes", "NOT is_valid_utf8(value) AS as_bytes"
    )
    # Encode invalid UTF-8 bytes first, since splitting would replace them.
    encoded = sized.withColumn(
        "value", F.expr(f"IF(as_bytes, {code_pages.bytes_as_text('value')}, value)")
    )
    split_df = encoded.selectExpr(
        "path",
        "block",
        "bytes",
        "as_bytes",
        rf"IF({is_crlf}, '\r\n', {sep}) AS last_ending",
        f"split(IF({is_crlf}, left(value, length(value) - 1), value), {other_sep}) AS parts",
    )
    exploded = split_df.selectExpr("*", "size(parts) - 1 AS last").selectExpr(
        "*", "posexplode(parts) AS (place, line)"
    )
    columns = (
        f"IF(place = last, last_ending, {other_sep}) AS ending",
        "IF(place = 0, bytes, 0) AS bytes",
    )
    lines = _materialize_lines(
        exploded.selectExpr("path", "block", "line", "as_bytes", *columns),
        line_sep,
        rebalance,
    )
    flag_aggs = (
        F.expr(f"bool_or({condition}) AS {name}")
        for name, condition in _LINE_CHECKS.items()
    )
    blocks = _aggregate_blocks(
        lines, F.expr("sum(bytes) AS seen"), F.expr("max(bytes) AS longest"), *flag_aggs
    )
    # Allow for a missing final line terminator and for the BOM, which the reader strips.
    window = Window.partitionBy("path")
    size_matches = (F.col("size") - F.sum("seen").over(window)).between(-1, _BOM_LENGTH)
    checked = blocks.join(listing, "path").withColumn(
        "whole", size_matches & (F.max("longest").over(window) <= max_bytes)
    )
    return lines, materialize(
        checked.filter("whole").select(blocks.columns), "file-blocks"
    )


def write_line_files(
    lines: DataFrame, id_col: str, path: str, lines_per_chunk: int = LINES_PER_CHUNK
) -> None:
    """Overwrite `path` with (`id_col`, `line_no`, `line`) rows as ordered CSV files, one subdirectory per file ID.

    Large files are split into chunks that are written in parallel. Each chunk starts with the header (line 1).
    """
    numbered = lines.select(
        id_col, chunk_number(lines_per_chunk).alias("piece"), "line_no", "line"
    )
    later_chunks = numbered.filter("piece > 0").select(id_col, "piece").distinct()
    repeated_headers = (
        numbered.filter("line_no = 1").drop("piece").join(later_chunks, id_col)
    )
    name_expr = F.format_string(
        f"{id_col}=%d/piece=%d/part-%05d.csv", id_col, "piece", "piece"
    )
    chunks = numbered.unionByName(repeated_headers).withColumn(
        "text", F.concat("line", F.lit("\n"))
    )
    write_named_files(chunks, [id_col, "piece"], name_expr, "line_no", path)


def write_named_files(
    df: DataFrame, keys: list[str], name_expr: Column, order_col: str, path: str
) -> None:
    """Overwrite `path` with one UTF-8 file per `keys` group, containing only its `text` sorted by `order_col`.

    `name_expr` is the file's path relative to `path`. Spark's built-in writers choose their own file names and
    extensions, so each task instead writes hidden temporary files and renames them. Task retries are therefore
    idempotent. The job's own output, `_manifest-*.json`, lists each file with its size, and `_SUCCESS` marks the
    directory as complete. The file system must be accessible to PyArrow on the executors.
    """
    output_uri = re.sub(r"^s3[an]:", "s3:", files.resolve_uri(df.sparkSession, path))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, output_dir = FileSystem.from_uri(output_uri)
        for file_name, chunks in groupby(_concat_text_by_name(batches), itemgetter(0)):
            if {"", ".", ".."} & set(file_name.split("/")):
                raise ValueError(f"{file_name!r} is not a plain path within the folder")
            size = _write_file_atomically(
                fs, f"{output_dir}/{file_name}", map(itemgetter(1), chunks)
            )
            yield pa.record_batch({"name": [file_name], "bytes": [size]})

    sorted_df = (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, order_col)
        .select(name_expr.alias("name"), "text")
    )
    manifest = sorted_df.mapInArrow(write_partition, "name string, bytes bigint")
    get_overwrite_writer(manifest).option(
        "mapreduce.output.basename", "_manifest"
    ).json(path)


def _concat_text_by_name(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, bytes]]:
    """Yield (name, concatenated text) for each run of consecutive rows with the same name in a batch."""
    for batch in batches:
        names, start = pc.run_end_encode(batch["name"]), 0
        for name, end in zip(names.values.to_pylist(), names.run_ends.to_pylist()):
            yield name, b"".join(
                batch["text"][start:end].cast(pa.large_binary()).to_pylist()
            )
            start = end


def _write_file_atomically(fs: FileSystem, path: str, chunks: Iterable[bytes]) -> int:
    """Write a file atomically and return its size in bytes."""
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
    fs.create_dir(parent_dir)
    stream = fs.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            size = sum(map(stream.write, chunks))
    except BaseException:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, path)
    return size
