"""Reshaping and repartitioning helpers shared by other operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions import sql
from emberline.support.small_tables import create_small_table


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` to long format: the `id_columns`, `column_no` and `value` (null where missing)."""
    values_sql = sql.array(f"double({sql.identifier(column)})" for column in columns)
    quoted_ids = list(map(sql.identifier, id_columns))
    exploded_df = df.selectExpr(
        *quoted_ids, f"posexplode({values_sql}) AS (column_no, value)"
    )
    return exploded_df.selectExpr(
        *quoted_ids, "column_no", f"{sql.finite_or_default('value')} AS value"
    )


def fill_missing_groups(
    df: DataFrame, dimensions: Mapping[str, Sequence], zero: Sequence[str] = ()
) -> DataFrame:
    """Return a row per combination of dimension values. Missing groups get 0 in `zero` columns and null elsewhere."""
    grid = create_small_table(
        df.sparkSession, product(*dimensions.values()), df.select(*dimensions).schema
    )
    # With plain equality, Catalyst would push null checks on the join keys down to the scan, computing them twice.
    joined_df = grid.join(
        df, [grid[key].eqNullSafe(df[key]) for key in dimensions], "left"
    )
    metric_columns = [column for column in df.columns if column not in dimensions]
    dense_df = joined_df.select(*(grid[key] for key in dimensions), *metric_columns)
    return dense_df.withColumns(
        {column: F.coalesce(column, F.lit(0)) for column in zero}
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few partitions across all cores, ahead of expensive per-row work.

    A scan with enough partitions is returned unchanged, so this never shuffles large tables.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )
