"""Detection and imputation of missing values (null, NaN or infinite)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions import sql
from emberline.operators.quantiles import Rank, order_statistics

# Relative rank error allowed for approximate medians.
MEDIAN_RELATIVE_ERROR = 1e-4


def fill_missing(df: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Replace missing values in each given column with its fill value, which may be null."""
    return df.withColumns(
        {
            column: F.expr(
                sql.finite_or_default(
                    sql.identifier(column),
                    "NULL" if value is None else sql.double(value),
                )
            )
            for column, value in fill_values.items()
        }
    )


def with_missing_count(
    df: DataFrame, columns: Sequence[str], output_column: str
) -> DataFrame:
    """Add a column that counts each row's missing values across `columns`."""
    return df.withColumn(output_column, F.expr(sql.missing_count(columns)))


def require_no_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a lazy assertion that fails the consuming job on a missing value, without an extra scan."""
    # Zero times a value is zero only if the value is finite.
    zero_sum_sql = " + ".join(f"0D * {sql.identifier(column)}" for column in columns)
    return df.filter(f"assert_true({zero_sum_sql} = 0, 'a feature is missing') IS NULL")


@dataclass(frozen=True)
class MedianImputer:
    """Imputes each column with its lower median (always an observed value), or 0 if it has no values."""

    medians: dict[str, float]
    value_counts: dict[str, int]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], relative_error: float = 0.0
    ) -> MedianImputer:
        """Compute the median of each column, sharing scans across columns."""
        column_stats = order_statistics(
            df, columns, [Rank.quantile(1, 2)], relative_error
        )
        return cls(
            {
                column: stats.values[0] if stats.count else 0.0
                for column, stats in column_stats.items()
            },
            {column: stats.count for column, stats in column_stats.items()},
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute the fitted columns. Supports streaming DataFrames."""
        return fill_missing(df, self.medians)


def missing_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count cells, nulls and non-finite values per column, with totals in an "all" row."""
    count_exprs = [F.count("*").alias("cells")]
    quoted_columns = list(map(sql.identifier, columns))
    for i, name in enumerate(quoted_columns):
        count_exprs.append(F.expr(f"count_if({name} IS NULL) AS nulls_{i}"))
        count_exprs.append(F.expr(f"count_if({sql.is_missing(name)}) AS missing_{i}"))
    indices = range(len(columns))
    rows = [
        f"{sql.text(column)}, cells, nulls_{i}, missing_{i}"
        for i, column in enumerate(columns)
    ]
    total_nulls, total_missing = (
        " + ".join(f"{prefix}_{i}" for i in indices) for prefix in ("nulls", "missing")
    )
    rows.append(f"'all', cells * {len(columns)}, {total_nulls}, {total_missing}")
    return (
        df.agg(*count_exprs)
        .selectExpr(
            f"stack({len(rows)}, {', '.join(rows)}) AS (feature, cell_count, null_count, missing)"
        )
        .selectExpr(
            "feature",
            "cell_count",
            "null_count",
            "missing - null_count AS nonfinite_count",
            "try_divide(missing, cell_count) AS missing_share",
        )
    )
