"""Summary statistics, histograms and class profiles. Missing values are ignored per column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions import sql
from emberline.functions.classes import decode
from emberline.operators.imputation import fill_missing
from emberline.operators.layout import unpivot_columns, fill_missing_groups
from emberline.operators.quantiles import Rank, RankedValues, order_statistics
from emberline.schema import CLASS_NAMES, LABEL, SPLIT, SPLITS
from emberline.support.small_tables import create_small_table

HISTOGRAM_BINS = 80
TOTAL = "all"
SUMMARY_COLUMNS = (
    "value_count",
    "mean",
    "std",
    "min_value",
    "p25",
    "p50",
    "p75",
    "max_value",
)

_QUARTILES = (1, 2, 3)


def _key_or_total(key: str, alias: str) -> Column:
    """Return a rollup or cube grouping key, replaced with "all" in its subtotal rows."""
    return F.when(F.grouping(key) == 1, TOTAL).otherwise(F.col(key)).alias(alias)


def _moment_expressions(column: str) -> dict[str, str]:
    # Detect constant columns by min = max, because summing many equal doubles accumulates rounding error.
    is_constant = f"min({column}) = max({column})"
    return {
        "value_count": f"count({column})",
        "mean": f"IF({is_constant}, min({column}), avg({column}))",
        "std": f"IF(count({column}) < 2, NULL, IF({is_constant}, 0D, stddev_samp({column})))",
        "min_value": f"min({column})",
        "max_value": f"max({column})",
    }


def compute_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min and max per `column_no` in one scan."""
    agg_exprs = (
        F.expr(expression).alias(name)
        for name, expression in _moment_expressions("value").items()
    )
    return unpivot_columns(df, columns).groupBy("column_no").agg(*agg_exprs)


def observed_values(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per non-missing value, with the `id_columns`, `column_no`, `feature` and `value`."""
    return (
        unpivot_columns(df, columns, id_columns)
        .filter("value IS NOT NULL")
        .withColumn("feature", decode("column_no", columns))
    )


def _interpolated_quartiles(stats: RankedValues) -> list[float | None]:
    if not stats.count:
        return [None] * len(_QUARTILES)
    weights = [(stats.count - 1) * quartile % 4 / 4 for quartile in _QUARTILES]
    intervals = zip(stats.values[0::2], stats.values[1::2], weights)
    return [
        lower if lower == upper else lower * (1 - weight) + upper * weight
        for lower, upper, weight in intervals
    ]


def summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact, linearly interpolated quartiles per column."""
    # Quartile q has fractional rank (n - 1) * q / 4 + 1, so request the floor and ceiling of that rank.
    ranks = [
        Rank(quartile, 4 - quartile + offset, 4)
        for quartile in _QUARTILES
        for offset in (0, 3)
    ]
    column_stats = order_statistics(df, columns, ranks)
    quartiles = create_small_table(
        df.sparkSession,
        [
            (column_no, column, *_interpolated_quartiles(column_stats[column]))
            for column_no, column in enumerate(columns)
        ],
        "column_no int, feature string, p25 double, p50 double, p75 double",
    )
    return (
        quartiles.join(compute_moments(df, columns), "column_no", "left")
        .fillna({"value_count": 0})
        .select("feature", *SUMMARY_COLUMNS)
    )


def approximate_summary(
    df: DataFrame, columns: Sequence[str], group_by: str, relative_error: float = 0.001
) -> DataFrame:
    """Compute `summary` statistics per `group_by` value and overall ("all") in one scan, with approximate quartiles."""
    probabilities = sql.array(sql.double(quartile / 4) for quartile in _QUARTILES)
    summaries = []
    for column in columns:
        quoted_column = sql.identifier(column)
        quartiles_sql = f"percentile_approx({quoted_column}, {probabilities}, {int(2 / relative_error)})"
        agg_exprs = _moment_expressions(quoted_column) | {
            f"p{25 * q}": f"{quartiles_sql}[{q - 1}]" for q in _QUARTILES
        }
        fields = ", ".join(f"{agg_exprs[name]} AS {name}" for name in SUMMARY_COLUMNS)
        summaries.append(f"struct({sql.text(column)} AS feature, {fields})")
    return (
        fill_missing(df.select(group_by, *columns), dict.fromkeys(columns))
        .rollup(group_by)
        .agg(
            _key_or_total(group_by, "group_name"),
            F.expr(sql.array(summaries)).alias("summaries"),
        )
        .select(F.col("group_name").alias(group_by), F.inline("summaries"))
    )


def histograms(
    df: DataFrame,
    columns: Sequence[str],
    bins: int = HISTOGRAM_BINS,
    summarized: DataFrame | None = None,
) -> DataFrame:
    """Count values in equal-width bins between each column's min and max, including empty bins.

    Each bin includes its lower edge, and the last also includes its upper edge. A constant column's
    range is widened by 0.5 on each side, and a column without values has no bins. Pass the `summary`
    of the same columns as `summarized` to skip the min/max scan.
    """
    lows = [0.0] * len(columns)
    widths = [0.0] * len(columns)
    bin_rows = []
    if summarized is None:
        bounds_df = (
            unpivot_columns(df, columns)
            .groupBy("column_no")
            .agg(F.min("value"), F.max("value"))
        )
    else:
        bounds_df = summarized.select(
            F.array_position(F.lit(list(columns)), F.col("feature")) - 1,
            "min_value",
            "max_value",
        )
    for column_no, low, high in bounds_df.dropna().collect():
        if low == high:
            low, high = low - 0.5, high + 0.5
        lows[column_no], widths[column_no] = low, (high - low) / bins
        edges = [low + bin_no * widths[column_no] for bin_no in range(bins)] + [high]
        bin_rows += [
            (column_no, columns[column_no], bin_no, edges[bin_no], edges[bin_no + 1])
            for bin_no in range(bins)
        ]

    binned_df = (
        unpivot_columns(df, columns)
        .filter("value IS NOT NULL")
        .selectExpr(
            "*",
            f"{sql.array(map(sql.double, lows))}[column_no] AS low",
            f"{sql.array(map(sql.double, widths))}[column_no] AS width",
            "0 AS bin_no",
        )
    )
    # Binary search the bin edges, because dividing by the width can put a value on an edge in the wrong bin.
    for bit in reversed(range((bins - 1).bit_length())):
        candidate = f"(bin_no + {2**bit})"
        binned_df = binned_df.withColumn(
            "bin_no",
            F.expr(
                f"IF({candidate} < {bins} AND low + {candidate} * width <= value, {candidate}, bin_no)"
            ),
        )
    bin_counts = binned_df.groupBy("column_no", "bin_no").agg(
        F.count("*").alias("value_count")
    )
    grid = create_small_table(
        df.sparkSession,
        bin_rows,
        "column_no int, feature string, bin_no int, lower_edge double, upper_edge double",
    )
    return (
        grid.join(bin_counts, ["column_no", "bin_no"], "left")
        .fillna({"value_count": 0})
        .select("feature", "bin_no", "lower_edge", "upper_edge", "value_count")
    )


def class_means(
    df: DataFrame,
    columns: Sequence[str],
    label: str = LABEL,
    names: Sequence[str] = CLASS_NAMES,
) -> DataFrame:
    """Compute the `mean` of each `feature` per `class_name`; the mean is null for empty classes."""
    mean_exprs = (
        F.expr(f"avg({sql.finite_or_default(name)}) AS {name}")
        for name in map(sql.identifier, columns)
    )
    means_df = fill_missing_groups(
        df.groupBy(label).agg(*mean_exprs), {label: range(len(names))}
    )
    return unpivot_columns(means_df, columns, [label]).select(
        decode("column_no", columns).alias("feature"),
        decode(label, names).alias("class_name"),
        F.col("value").alias("mean"),
    )


def pivot_by_class(
    means_df: DataFrame, names: Sequence[str] = CLASS_NAMES
) -> DataFrame:
    """Pivot the output of `class_means` to one row per feature and one column per class."""
    return means_df.groupBy("feature").pivot("class_name", list(names)).max("mean")


def split_class_counts(
    df: DataFrame, label: str = LABEL, names: Sequence[str] = CLASS_NAMES
) -> DataFrame:
    """Count rows by split and class, with "all" subtotals and each count's share of its split and class."""
    # Aggregate before the cube so that it expands the counts rather than every input row.
    counts_df = (
        df.groupBy(SPLIT, label)
        .count()
        .select(
            F.col(SPLIT).alias("in_split"),
            decode(label, names).alias("in_class"),
            "count",
        )
        .cube("in_split", "in_class")
        .agg(
            _key_or_total("in_split", SPLIT),
            _key_or_total("in_class", "class_name"),
            F.sum("count").alias("row_count"),
        )
        .drop("in_split", "in_class")
    )
    grid = fill_missing_groups(
        counts_df,
        {SPLIT: (*SPLITS, TOTAL), "class_name": (*names, TOTAL)},
        zero=["row_count"],
    )

    def share_within(dimension: str) -> Column:
        return F.try_divide(
            "row_count", F.max("row_count").over(Window.partitionBy(dimension))
        )

    return grid.withColumns(
        {
            "share_of_split": share_within(SPLIT),
            "share_of_class": share_within("class_name"),
        }
    )
