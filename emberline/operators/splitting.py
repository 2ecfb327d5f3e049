"""Seeded dataset splits and random orderings that are independent of partitioning and input row order."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.draws import DRAW_BITS, draw, uniform
from emberline.operators.keys import COPY_NO, number_duplicates
from emberline.schema import SEED, SPLIT, SPLIT_PERCENT

FOLD = "fold_no"

_ROWS_PER_RANGE = 2**18
_MIN_RANGE_BITS, _MAX_RANGE_BITS = 6, 22


def split_for_fraction(
    fraction: Column, percent: Mapping[str, int] = SPLIT_PERCENT
) -> Column:
    """Map a `fraction` between 0 and 1 to a split name using the cumulative split percentages."""
    if sum(percent.values()) != 100:
        raise ValueError(f"the splits must add up to 100 percent, not {dict(percent)}")
    *split_bounds, (last_split, _) = zip(percent, accumulate(percent.values()))
    split_expr = F.lit(last_split)
    for name, upper_bound in reversed(split_bounds):
        split_expr = F.when(fraction < upper_bound / 100, name).otherwise(split_expr)
    return split_expr


def split_by_key(
    df: DataFrame,
    key: str,
    seed: int = SEED,
    percent: Mapping[str, int] = SPLIT_PERCENT,
) -> DataFrame:
    """Assign a random `split` per key, consistent across tables and runs. Does not require a shuffle."""
    return df.withColumn(
        SPLIT, split_for_fraction(uniform([key], seed, "split"), percent)
    )


def fold_by_key(df: DataFrame, key: str, num_folds: int, seed: int = SEED) -> DataFrame:
    """Assign a random zero-based `fold_no` per key. Does not require a shuffle."""
    if num_folds < 2:
        raise ValueError("expected at least two folds")
    return df.withColumn(FOLD, (draw([key], seed, "fold") % num_folds).cast("int"))


def split_by_row(
    df: DataFrame, seed: int = SEED, percent: Mapping[str, int] = SPLIT_PERCENT
) -> DataFrame:
    """Assign a random `split` to each row independently, for files without reliable keys.

    The assignment is derived from the row's values and a copy number that distinguishes duplicate rows.
    """
    numbered = number_duplicates(df)
    return numbered.withColumn(
        SPLIT, split_for_fraction(uniform(numbered.columns, seed, "split"), percent)
    ).drop(COPY_NO)


def split_stratified(
    df: DataFrame,
    label: str,
    output_column: str = SPLIT,
    seed: int = SEED,
    percent: Mapping[str, int] = SPLIT_PERCENT,
) -> DataFrame:
    """Assign a random split stratified by `label`, matching the percentages to within one row per class."""
    fraction = (F.col("position") + 0.5) / F.col("group_rows")
    return assign_shuffled_positions(df, label, seed).select(
        *df.columns, split_for_fraction(fraction, percent).alias(output_column)
    )


def assign_shuffled_batches(
    df: DataFrame,
    group_key: str,
    batch_sizes: Mapping[str, int],
    seed: int = SEED,
    epoch: int = 1,
) -> DataFrame:
    """Assign each group's rows to fixed-size batches in random order; only the last batch may be partial.

    Adds `batch_no`, `slot` (the index within the batch) and `batch_rows` (the size of the row's batch). Each `epoch`
    uses a different ordering.
    """
    size_map = F.create_map(
        *(F.lit(item) for pair in batch_sizes.items() for item in pair)
    )
    return (
        assign_shuffled_positions(df, group_key, seed, epoch)
        .withColumn("_size", size_map[F.col(group_key)])
        .select(
            *df.columns,
            F.expr("position DIV _size AS batch_no"),
            F.expr("int(position % _size) AS slot"),
            F.expr(
                "int(least(_size, group_rows - position DIV _size * _size)) AS batch_rows"
            ),
        )
    )


def assign_shuffled_positions(
    df: DataFrame, group_key: str, seed: int = SEED, epoch: int = 1
) -> DataFrame:
    """Add each row's zero-based `position` in a random ordering of its group, and the group size as `group_rows`.

    To avoid sorting a whole group in one task, the random sort keys are split into equal-width buckets. Rows are
    numbered within each bucket, then offset by the cumulative size of the preceding buckets.
    """
    bucket_bits = min(
        max((df.count() // _ROWS_PER_RANGE).bit_length(), _MIN_RANGE_BITS),
        _MAX_RANGE_BITS,
    )
    numbered = number_duplicates(df)
    bucketed = numbered.withColumn(
        "_draw", draw(numbered.columns, seed, f"order {epoch} within {group_key}")
    ).withColumn("_range", F.shiftright("_draw", DRAW_BITS - bucket_bits))
    cumulative_window = Window.partitionBy("_group").orderBy("_range_no")
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_offsets = (
        bucketed.groupBy(
            F.col(group_key).alias("_group"), F.col("_range").alias("_range_no")
        )
        .agg(F.count("*").alias("_rows"))
        .withColumn("_start", F.sum("_rows").over(cumulative_window) - F.col("_rows"))
        .withColumn("group_rows", F.sum("_rows").over(group_window))
    )
    bucket_window = Window.partitionBy(group_key, "_range").orderBy(
        "_draw", *numbered.columns
    )
    return (
        bucketed.withColumn("_place", F.row_number().over(bucket_window))
        .join(
            bucket_offsets,
            F.col(group_key).eqNullSafe(F.col("_group"))
            & (F.col("_range") == F.col("_range_no")),
        )
        .select(*df.columns, F.expr("_start + _place - 1 AS position"), "group_rows")
    )


def union_splits(splits: Mapping[str, DataFrame]) -> DataFrame:
    """Union the splits by column name, adding a `split` column and preserving duplicates."""
    tagged_dfs = [df.withColumn(SPLIT, F.lit(name)) for name, df in splits.items()]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows in the given split."""
    return df.filter(F.col(SPLIT) == split)


def select_fit_rows(df: DataFrame, fit_on: str) -> DataFrame:
    """Select the rows used to fit statistics: "all", or "train" to prevent leakage from held-out data."""
    if fit_on not in ("all", "train"):
        raise ValueError("fit_on must be 'all' or 'train'")
    return df if fit_on == "all" else filter_split(df, "train")
