"""Deduplication, duplicate numbering and joins for skewed data, where one key or row may dominate a table."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions import sql

COPY_NO = "copy_no"
_COPIES_PER_TASK = 65_536


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to `order_by`, preserving its null values.

    Rows that tie on `order_by` must be exact duplicates. Rows are reduced map-side, so a hot key
    shuffles only one row per task.
    """
    if len(order_by) > 1:
        newest_first = Window.partitionBy(*keys).orderBy(*map(F.desc, order_by))
        return (
            df.withColumn("_place", F.row_number().over(newest_first))
            .filter("_place = 1")
            .drop("_place")
        )
    # One aggregate per column lets Spark use hash aggregation for fixed-width rows, avoiding a sort.
    order_column = sql.identifier(order_by[0])
    value_columns = [
        sql.identifier(column) for column in df.columns if column not in keys
    ]
    latest_df = df.groupBy(*keys).agg(
        *(
            F.expr(f"max_by({column}, {order_column}) AS {column}")
            for column in value_columns
        )
    )
    return latest_df.select(df.columns)


def _count_duplicates(df: DataFrame, tasks: int) -> DataFrame:
    """Return distinct rows with their counts in `_copies`, holding at most one Arrow batch at a time map-side."""
    aliases = [f"_{i}" for i in range(len(df.columns))]

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(aliases, use_threads=False).aggregate(
                [([], "count_all")]
            ).to_batches()

    aliased_df = df.toDF(*aliases)
    partial_counts = aliased_df.mapInArrow(
        count_per_batch, aliased_df.selectExpr("*", "0L AS count_all").schema
    )
    partitioned_df = partial_counts.withColumn(
        "task", F.pmod(F.hash(*aliases), F.lit(tasks))
    ).repartitionById(tasks, "task")
    return (
        partitioned_df.groupBy("task", *aliases)
        .agg(F.sum("count_all"))
        .drop("task")
        .toDF(*df.columns, "_copies")
    )


def number_duplicates(
    df: DataFrame, copies_per_task: int = _COPIES_PER_TASK, tasks: int | None = None
) -> DataFrame:
    """Add `copy_no`, a zero-based index among identical rows that makes each row unique.

    Duplicates are collapsed to counts before the shuffle and expanded again after it. Heavily
    duplicated rows are expanded across multiple tasks.

    Spark sizes tasks by compressed bytes, so a large table of mostly distinct rows may spill. If no columns
    are nested, set `tasks` to distribute the distinct rows evenly across that many partitions instead.
    """
    columns = list(map(sql.identifier, df.columns))
    counts_df = (
        _count_duplicates(df, tasks)
        if tasks
        else df.groupBy(*columns).agg(F.count("*").alias("_copies"))
    )
    unskewed_df = counts_df.filter(f"_copies <= {copies_per_task}").withColumn(
        "_first", F.lit(0).cast("bigint")
    )
    skewed_df = (
        counts_df.filter(f"_copies > {copies_per_task}")
        .withColumn(
            "_first", F.expr(f"explode(sequence(0L, _copies - 1, {copies_per_task}L))")
        )
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, "_first", *columns
        )
    )
    copy_no_sql = f"explode(sequence(_first, least(_first + {copies_per_task}, _copies) - 1)) AS {COPY_NO}"
    return unskewed_df.unionByName(skewed_df).selectExpr(*columns, copy_no_sql)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], salt: Column
) -> DataFrame:
    """Inner join to `lookup_df`, which must have unique keys, salting to spread hot keys across tasks.

    Each lookup row is replicated once per `salt` value that occurs with its key, so rare keys
    add no overhead.
    """
    salted_df = df.withColumn("_salt", salt)
    salted_lookup_df = (
        salted_df.select(*join_keys, "_salt")
        .distinct()
        .join(lookup_df, list(join_keys))
    )
    return salted_df.join(salted_lookup_df.hint("merge"), [*join_keys, "_salt"]).drop(
        "_salt"
    )
