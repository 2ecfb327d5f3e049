"""Read and atomically replace the train, val and test folders of a prepared table.

A single partitioned write stages all splits in a new version under `_versions`, and one commit record publishes it.
The staged folders are then moved to their final paths. Readers use the commit to resolve each folder, whether staged
or moved, so an interrupted write leaves either all old splits or all new splits readable. Replaced folders are kept
in `_versions`.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberline.operators.splitting import union_splits
from emberline.schema import FEATURES, FIRE_ID, LABEL, PREPARED_SCHEMA, SPLIT, SPLITS
from emberline.sources.csv_files import DIALECT, read_csv
from emberline.sources.snapshots import Snapshots
from emberline.support import files
from emberline.support.threads import run_concurrently

FORMATS = ("csv", "parquet", "orc")


def write_splits(
    prepared: DataFrame,
    path: str,
    max_files: int | None = None,
    splits: Sequence[str] = SPLITS,
    format: str = "csv",
) -> None:
    """Overwrite the split folders under `path` in one scan of `prepared`. Column order is features, label, id.

    An empty split is written as a file with no rows. `max_files` caps the files per folder and also limits
    upstream parallelism.
    """
    if format not in FORMATS:
        raise ValueError(f"the format must be one of {', '.join(FORMATS)}")
    spark = prepared.sparkSession
    options = DIALECT if format == "csv" else {}
    store = _versions(spark, path)
    version = store.new_name()
    staging_dir = f"{store.path}/{version}"

    df = prepared.filter(F.col(SPLIT).isin(*splits)).select(
        *FEATURES, LABEL, FIRE_ID, SPLIT
    )
    (df.coalesce(max_files) if max_files else df).write.save(
        staging_dir, format, partitionBy=SPLIT, **options
    )
    for split in set(splits) - set(
        files.list_partition_folders(spark, staging_dir, SPLIT)
    ):
        df.drop(SPLIT).limit(0).write.save(
            f"{staging_dir}/{SPLIT}={split}", format, **options
        )
    store.publish({"folder": version, "format": format, "splits": list(splits)})

    existing_names = files.list_names(spark, path)
    for split in splits:
        if split in existing_names:
            files.move(spark, f"{path}/{split}", f"{staging_dir}/replaced-{split}")
        files.move(spark, f"{staging_dir}/{SPLIT}={split}", f"{path}/{split}")


def read_splits(
    spark: SparkSession,
    path: str,
    splits: Sequence[str] = SPLITS,
    infer_types: bool = False,
) -> DataFrame:
    """Read the split folders' data files into one DataFrame, with the folder name in the `split` column.

    Folders not created by `write_splits` are read as CSV. With `infer_types`, each CSV folder's schema is inferred
    from its files, at the cost of an extra scan. Columns in `PREPARED_SCHEMA` are then cast to their declared types,
    and any others are kept.

    Raises ValueError for a split that the latest run did not write, as its rows could overlap with the other splits.
    """
    store = _versions(spark, path)
    commit = store.latest() or {"format": "csv", "splits": splits}
    if not set(splits) <= set(commit["splits"]):
        raise ValueError(
            f"the split folders in {path} are missing or come from different runs; prepare them again"
        )
    folders = {split: f"{path}/{split}" for split in splits}
    if "folder" in commit:
        staging_dir = f"{store.path}/{commit['folder']}"
        folders |= {
            split: f"{staging_dir}/{name}"
            for split, name in files.list_partition_folders(
                spark, staging_dir, SPLIT
            ).items()
        }
    readers = (
        partial(_read_folder, spark, folders[split], commit["format"], infer_types)
        for split in splits
    )
    return union_splits(dict(zip(splits, run_concurrently(spark, readers))))


def _versions(spark: SparkSession, path: str) -> Snapshots:
    return Snapshots(spark, f"{path}/_versions")


def _read_folder(
    spark: SparkSession, folder: str, format: str, infer_types: bool
) -> DataFrame:
    read_options = {"pathGlobFilter": f"part-*.{format}"}
    if format != "csv":
        return spark.read.load(folder, format, **read_options)
    if not infer_types:
        return read_csv(spark, folder, PREPARED_SCHEMA, **read_options)
    df = read_csv(spark, folder, **read_options)
    # Match column names case-insensitively, since files may use headers such as OBJECTID.
    column_names = set(map(str.lower, df.columns))
    known_fields = [
        field
        for field in StructType.fromDDL(PREPARED_SCHEMA)
        if field.name in column_names
    ]
    return df.withColumns(
        {field.name: F.col(field.name).cast(field.dataType) for field in known_fields}
    )
