"""Order statistics for tables of any size, either exact or within a guaranteed rank error.

Spark's exact percentiles collect a column's distinct values in one task, and its approximate ones
depend on partitioning. This module uses histogram-based selection instead. Each scan counts values
in narrow buckets to locate the bucket containing each target rank. If that bucket has multiple
distinct values, the next scan subdivides only that bucket. Low-precision readings need one scan and
computed values two or three. Only bucket counts are shuffled, regardless of data skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from emberline.functions import sql
from emberline.operators.layout import unpivot_columns

# The first scan buckets values by their most significant bits, which needs no known range and gives
# outliers their own buckets. Later scans split a bucket into equal-width sub-buckets.
_LEADING_BITS = 14
_REFINEMENT_BUCKETS = 2**16


class Rank(NamedTuple):
    """A one-based rank among n sorted values: max((times * n + plus) // over, 1)."""

    times: int
    plus: int
    over: int

    @classmethod
    def quantile(cls, numerator: int, denominator: int) -> Rank:
        """Return the rank of the lower quantile, ceil(n * numerator / denominator)."""
        return cls(numerator, denominator - 1, denominator)


@dataclass(frozen=True)
class RankedValues:
    """A column's value count, plus the value and cumulative row count at each requested rank.

    Both tuples are empty for a column without values. `rows_up_to` is exact when the values are exact.
    """

    count: int = 0
    values: tuple[float, ...] = ()
    rows_up_to: tuple[int, ...] = ()


class _Bracket(NamedTuple):
    """A range of one column's values that is known to contain target ranks."""

    column_no: int
    low: float
    high: float
    rows_below: int


def order_statistics(
    df: DataFrame,
    columns: Sequence[str],
    ranks: Sequence[Rank],
    relative_error: float = 0.0,
) -> dict[str, RankedValues]:
    """Find each column's values at the given ranks, ignoring missing values.

    Each result is an observed value with a rank error of at most `relative_error` times the value
    count, and is independent of row order and partitioning. `df` is scanned more than once, so it
    must return the same rows each time.
    """
    counts: dict[int, int] = {}
    resolved: dict[tuple[int, int], tuple[float, int]] = {}
    target_buckets = _scan_columns(df, columns, ranks)
    while target_buckets:
        unresolved: dict[_Bracket, dict[int, Rank]] = {}
        for column_no, rows_below, bucket in target_buckets:
            count = counts.setdefault(column_no, bucket.total)
            from_start = bucket.place - bucket.below - 1
            from_end = bucket.below + bucket.rows - bucket.place
            if bucket.low == bucket.high or (
                relative_error and min(from_start, from_end) <= relative_error * count
            ):
                value = bucket.low if from_start <= from_end else bucket.high
                resolved[column_no, bucket.target] = (
                    value,
                    rows_below + bucket.below + bucket.rows,
                )
            else:
                bracket = _Bracket(
                    column_no, bucket.low, bucket.high, rows_below + bucket.below
                )
                unresolved.setdefault(bracket, {})[bucket.target] = Rank(
                    0, from_start + 1, 1
                )
        target_buckets = _scan_brackets(df, columns, unresolved) if unresolved else []

    results = dict.fromkeys(columns, RankedValues())
    for column_no, count in counts.items():
        results[columns[column_no]] = RankedValues(
            count, *zip(*(resolved[column_no, target] for target in range(len(ranks))))
        )
    return results


def _scan_columns(
    df: DataFrame, columns: Sequence[str], ranks: Sequence[Rank]
) -> list[tuple[int, int, Row]]:
    # Veltkamp splitting extracts a double's leading bits using only arithmetic, and preserves order.
    clipped = "least(greatest(value, -1e290D), 1e290D)"
    scaled = f"{clipped} * {sql.double(2 ** (53 - _LEADING_BITS) + 1)}"
    buckets = (
        unpivot_columns(df, columns)
        .filter("value IS NOT NULL")
        .selectExpr(
            "column_no AS series",
            f"{scaled} - ({scaled} - {clipped}) AS bucket",
            "value",
        )
    )
    return [
        (row.series, 0, row)
        for row in _find_target_buckets(
            buckets, [dict(enumerate(ranks))] * len(columns)
        )
    ]


def _scan_brackets(
    df: DataFrame, columns: Sequence[str], unresolved: dict[_Bracket, dict[int, Rank]]
) -> list[tuple[int, int, Row]]:
    brackets = list(unresolved)
    column_indices = sorted({bracket.column_no for bracket in brackets})
    when_clauses = " ".join(
        f"WHEN column_no = {column_indices.index(bracket.column_no)} AND value >= {sql.double(bracket.low)} "
        f"AND value <= {sql.double(bracket.high)} THEN {series}"
        for series, bracket in enumerate(brackets)
    )
    lows = sql.array(sql.double(bracket.low) for bracket in brackets)
    widths = sql.array(sql.double(bracket.high - bracket.low) for bracket in brackets)
    buckets = (
        unpivot_columns(df, [columns[column_no] for column_no in column_indices])
        .selectExpr(f"CASE {when_clauses} END AS series", "value")
        .filter("series IS NOT NULL")
        .selectExpr(
            "series",
            f"floor((value - {lows}[series]) / {widths}[series] * {_REFINEMENT_BUCKETS}) AS bucket",
            "value",
        )
    )
    target_buckets = _find_target_buckets(buckets, list(unresolved.values()))
    if len(target_buckets) != sum(map(len, unresolved.values())):
        raise RuntimeError("the table changed between two scans")
    return [
        (brackets[row.series].column_no, brackets[row.series].rows_below, row)
        for row in target_buckets
    ]


def _find_target_buckets(
    buckets: DataFrame, targets: Sequence[dict[int, Rank]]
) -> list[Row]:
    """Collect the bucket containing each target rank of each series."""
    targets_sql = sql.array(
        sql.array(
            f"struct({target}, {rank.times}L, {rank.plus}L, {rank.over}L)"
            for target, rank in ranks.items()
        )
        for ranks in targets
    )
    window_prefix = (
        "PARTITION BY series ORDER BY bucket ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    return buckets.sparkSession.sql(
        f"""
        WITH counted AS (
            SELECT series, bucket, count(*) AS rows, min(value) AS low, max(value) AS high
            FROM {{buckets}} GROUP BY series, bucket
        ), summed AS (
            SELECT series, rows, low, high,
                   sum(rows) OVER ({window_prefix} CURRENT ROW) - rows AS below,
                   sum(rows) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS total
            FROM counted
        ), placed AS (
            SELECT summed.*, target, greatest((times * total + plus) DIV divisor, 1) AS place
            FROM summed LATERAL VIEW inline({targets_sql}[series]) AS target, times, plus, divisor
        )
        SELECT * FROM placed WHERE place > below AND place <= below + rows
        """,
        buckets=buckets,
    ).collect()
