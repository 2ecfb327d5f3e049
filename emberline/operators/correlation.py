"""Pearson correlations for all column pairs, using pairwise-complete observations."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions import sql
from emberline.functions.classes import decode
from emberline.operators.layout import fill_missing_groups

HIGH_CORRELATION = 0.85

# Statistics per column pair (x, y): row count, means, and centred sums of squares and cross products.
_MOMENTS = ("n", "mean_x", "mean_y", "xx", "yy", "xy")


def _compute_pair_moments(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    if not len(x):
        return (0.0,) * len(_MOMENTS)
    # Shift by the first value so that a constant column has exactly zero variance.
    dx, dy = x - x[0], y - y[0]
    shift_x, shift_y = dx.mean(), dy.mean()
    dx -= shift_x
    dy -= shift_y
    return len(x), x[0] + shift_x, y[0] + shift_y, dx @ dx, dy @ dy, dx @ dy


def _merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sets of moments using the Chan-Golub-LeVeque update, vectorized over all pairs."""
    row_counts = left[0] + right[0]
    right_fraction = right[0] / np.maximum(row_counts, 1)
    dx, dy = right[1:3] - left[1:3]
    centred_sums = (
        left[3:]
        + right[3:]
        + left[0] * right_fraction * np.stack([dx * dx, dy * dy, dx * dy])
    )
    return np.stack(
        [
            row_counts,
            left[1] + dx * right_fraction,
            left[2] + dy * right_fraction,
            *centred_sums,
        ]
    )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    moments = None
    for batch in batches:
        values = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        is_finite = [np.isfinite(column) for column in values]
        batch_moments = []
        for a, b in zip(*np.tril_indices(len(values))):
            both_finite = is_finite[a] & is_finite[b]
            valid_rows = (
                slice(None) if both_finite.all() else np.flatnonzero(both_finite)
            )
            batch_moments.append(
                _compute_pair_moments(values[a][valid_rows], values[b][valid_rows])
            )
        moments = (
            np.transpose(batch_moments)
            if moments is None
            else _merge_moments(moments, np.transpose(batch_moments))
        )
    if moments is not None:
        yield pa.record_batch(
            [np.arange(moments.shape[1], dtype=np.int32), *moments],
            names=["pair", *_MOMENTS],
        )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the lower triangle of the correlation matrix as `feature_a`, `feature_b`, `pair_count` and `r`.

    The diagonal is included, and `r` is null if either column is constant. Each partition is pre-aggregated to one
    row of moments per pair, because a hundred `corr` aggregates would be too wide for Spark's code generation.
    """
    partial_moments_df = (
        df.selectExpr(*(f"double({sql.identifier(column)})" for column in columns))
        .mapInArrow(
            _compute_partition_moments,
            "pair int, " + ", ".join(f"{name} double" for name in _MOMENTS),
        )
        .filter("n > 0")
    )
    # Shift the partition means by their maximum so that equal means have an offset of exactly zero.
    pair_window = Window.partitionBy("pair")
    offsets = {
        f"d{axis}": F.col(f"mean_{axis}") - F.max(f"mean_{axis}").over(pair_window)
        for axis in "xy"
    }
    centred_sums = [
        F.expr(
            f"sum({a}{b}) + sum(n * d{a} * d{b}) - sum(n * d{a}) * sum(n * d{b}) / sum(n) AS {a}{b}"
        )
        for a, b in ("xx", "yy", "xy")
    ]
    moments_df = (
        partial_moments_df.withColumns(offsets)
        .groupBy("pair")
        .agg(F.expr("bigint(sum(n)) AS pair_count"), *centred_sums)
    )
    r_expr = "IF(xx = xy AND yy = xy, 1D, greatest(-1D, least(1D, xy / (sqrt(xx) * sqrt(yy)))))"
    a_indices, b_indices = np.tril_indices(len(columns))
    return fill_missing_groups(
        moments_df, {"pair": range(len(a_indices))}, zero=["pair_count"]
    ).select(
        decode("pair", [columns[a] for a in a_indices]).alias("feature_a"),
        decode("pair", [columns[b] for b in b_indices]).alias("feature_b"),
        "pair_count",
        F.expr(
            f"IF({sql.finite_or_default('xx')} > 0 AND {sql.finite_or_default('yy')} > 0, {r_expr}, NULL) AS r"
        ),
    )


def to_symmetric_matrix(correlations_df: DataFrame) -> DataFrame:
    """Expand the output of `correlations` to the full matrix by mirroring each off-diagonal pair."""
    a, b = F.col("feature_a"), F.col("feature_b")
    both_orders = F.array(
        F.struct(a, b), F.struct(b.alias("feature_a"), a.alias("feature_b"))
    )
    return correlations_df.select(F.inline(F.array_distinct(both_orders)), "r")


def strong_pairs(
    correlations_df: DataFrame, threshold: float = HIGH_CORRELATION
) -> DataFrame:
    """Return off-diagonal pairs with |r| above `threshold`, in both orders, ranked by descending r."""
    strong_pairs_df = to_symmetric_matrix(correlations_df).filter(
        (F.col("feature_a") != F.col("feature_b")) & (F.abs("r") > threshold)
    )
    sort_no = F.row_number().over(Window.orderBy(F.desc("r"), "feature_a", "feature_b"))
    return strong_pairs_df.select(
        sort_no.alias("sort_no"), "feature_a", "feature_b", "r"
    )
