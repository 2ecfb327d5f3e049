"""Helpers for small files, such as commit records, on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves `path` to, including the scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetch the listing as one "{path,path}" string to avoid several JVM calls per entry in large directories.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
    entries = listing.split(fs.makeQualified(hadoop_path).toString() + "/")[1:]
    return sorted(entry[:-1] for entry in entries)


def list_partition_folders(
    spark: SparkSession, table: str, column: str
) -> dict[str, str]:
    """Map each partition value of `column` to its subdirectory name in `table`."""
    return {
        name.removeprefix(f"{column}="): name
        for name in list_names(spark, table)
        if name.startswith(f"{column}=")
    }


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(
            getattr(spark._jvm, "org.apache.commons.io.IOUtils").toByteArray(stream)
        )
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting it if it exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict:
    """Read and parse a small JSON file."""
    return json.loads(read_bytes(spark, path))


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    """Write a small JSON file, overwriting it if it exists."""
    write_bytes(spark, path, json.dumps(document, indent=1).encode())


def create_json(spark: SparkSession, path: str, document: dict) -> None:
    """Create a JSON file atomically; raise FileExistsError if `path` already exists."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_json(spark, temp_path, document)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _get_filesystem_and_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory; raise FileExistsError if `target` already exists."""
    fs, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(_get_filesystem_and_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def remove_temp_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only for randomly named ones that the caller created in this run."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)
