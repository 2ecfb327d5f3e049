"""Data profiling job: compute the statistics needed to visualize the prepared splits."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators.correlation import (
    correlations,
    to_symmetric_matrix,
    strong_pairs,
)
from emberline.operators.imputation import require_no_missing
from emberline.operators.profiling import (
    SUMMARY_COLUMNS,
    TOTAL,
    class_means,
    histograms,
    split_class_counts,
    summary,
)
from emberline.schema import FEATURES, SPLIT
from emberline.sources.splits import read_splits
from emberline.support import files
from emberline.support.threads import run_concurrently
from emberline.support.workspace import materialized, write_and_read

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Profile:
    """Profiling output tables, each stored in a subdirectory of the same name."""

    counts: DataFrame
    summary: DataFrame
    correlations: DataFrame
    class_means: DataFrame
    histograms: DataFrame
    strong_pairs: DataFrame

    def classes_present(self) -> list[str]:
        """Return the sorted names of classes with at least one row."""
        non_empty_classes = self.counts.filter(
            f"{SPLIT} = '{TOTAL}' AND class_name != '{TOTAL}' AND row_count > 0"
        )
        return sorted(row.class_name for row in non_empty_classes.collect())

    def summary_for_display(self, decimals: int = 2) -> DataFrame:
        """Return the summary rounded to `decimals` places using half-even rounding."""
        rounded_columns = (
            F.bround(name, decimals).alias(name) for name in SUMMARY_COLUMNS
        )
        return self.summary.select("feature", *rounded_columns).orderBy("feature")

    def as_one_table(self) -> DataFrame:
        """Return all statistics in long format, as (section, item, detail, value) rows."""
        stat_columns = {
            "count": "value_count",
            "mean": "mean",
            "std": "std",
            "min": "min_value",
        }
        stat_columns |= {"p25": "p25", "p50": "p50", "p75": "p75", "max": "max_value"}
        stack_args = ", ".join(
            f"'{detail}', double({column})" for detail, column in stat_columns.items()
        )
        split_totals = self.counts.filter(F.col("class_name") == TOTAL)
        class_totals = self.counts.filter(
            (F.col(SPLIT) == TOTAL) & (F.col("class_name") != TOTAL)
        )
        sections = [
            split_totals.selectExpr("'rows'", SPLIT, "'count'", "double(row_count)"),
            class_totals.selectExpr(
                "'class'", "class_name", "'count'", "double(row_count)"
            ),
            class_totals.selectExpr(
                "'class'", "class_name", "'share'", "share_of_split"
            ),
            self.summary.selectExpr(
                "'summary'", "feature", f"stack({len(stat_columns)}, {stack_args})"
            ),
            to_symmetric_matrix(self.correlations).selectExpr(
                "'correlation'", "feature_a", "feature_b", "r"
            ),
            self.class_means.selectExpr(
                "'class_mean'", "feature", "class_name", "mean"
            ),
            self.histograms.selectExpr(
                "'histogram'", "feature", "string(bin_no)", "double(value_count)"
            ),
        ]
        return reduce(DataFrame.union, sections).toDF(
            "section", "item", "detail", "value"
        )


def profile_splits(spark: SparkSession, splits_dir: str, output_dir: str) -> Profile:
    """Profile the train, val and test CSV splits as one table; fail if any feature value is missing.

    The input is parsed once into a staging table, from which the sections are computed concurrently.
    """
    with materialized(
        require_no_missing(read_splits(spark, splits_dir), FEATURES), "splits"
    ) as splits:
        tables: dict[str, DataFrame] = {}

        def write_section(
            name: str, compute_fn: Callable[..., DataFrame], *args: object
        ) -> None:
            tables[name] = write_and_read(
                compute_fn(splits, *args), f"{output_dir}/{name}"
            )

        def write_distributions() -> None:
            write_section("summary", summary, FEATURES)
            write_section(
                "histograms",
                partial(histograms, summarized=tables["summary"]),
                FEATURES,
            )

        other_sections = [
            ("counts", split_class_counts),
            ("correlations", correlations, FEATURES),
            ("class_means", class_means, FEATURES),
        ]
        run_concurrently(
            spark,
            [
                write_distributions,
                *(partial(write_section, *spec) for spec in other_sections),
            ],
        )
    pairs = write_and_read(
        strong_pairs(tables["correlations"]), f"{output_dir}/strong_pairs"
    )
    profile = Profile(**tables, strong_pairs=pairs)
    classes = profile.classes_present()
    files.write_json(spark, f"{output_dir}/report.json", {"classes_present": classes})
    log.info("no feature is missing; classes present: %s", ", ".join(classes))
    return profile
