"""Label generation for unlabelled data: impute missing values, score each row and bin the scores into classes."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions import sql
from emberline.functions.severity import SCORE_FORMULA, SCORE_INPUTS
from emberline.operators.imputation import MedianImputer
from emberline.operators.layout import fill_missing_groups
from emberline.operators.quantiles import Rank, RankedValues, order_statistics
from emberline.schema import CLASS_NAMES, FEATURES, LABEL, SCORE

# Relative rank error allowed for approximate class boundaries.
BOUNDARY_RELATIVE_ERROR = 0.01


@dataclass(frozen=True)
class Recipe:
    """Labelling settings: the columns to impute, the SQL scoring formula and the number of classes."""

    inputs: tuple[str, ...]
    formula: str
    classes: int
    score_column: str = SCORE
    label_column: str = LABEL

    def with_score(self, imputed_df: DataFrame) -> DataFrame:
        """Add the score column, which is null where the formula overflows or is undefined."""
        return imputed_df.withColumn(
            self.score_column, F.expr(sql.finite_or_default(f"({self.formula})"))
        )


# The first config imputes only the score inputs; the second imputes all classifier features.
SEVERITY_CONFIG = Recipe(SCORE_INPUTS, SCORE_FORMULA, len(CLASS_NAMES))
SEVERITY_CONFIG_ALL_FEATURES = replace(SEVERITY_CONFIG, inputs=FEATURES)


@dataclass(frozen=True)
class Labeller:
    """A label config with its fitted medians and boundaries (minimum score, class thresholds, maximum score)."""

    recipe: Recipe
    imputer: MedianImputer
    boundaries: RankedValues

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        config: Recipe = SEVERITY_CONFIG,
        median_error: float = 0.0,
        boundary_error: float = 0.0,
    ) -> Labeller:
        """Fit equal-frequency classes, using exact quantiles unless a rank error is given."""
        imputer = MedianImputer.fit(df, config.inputs, median_error)
        ranks = [Rank.quantile(i, config.classes) for i in range(config.classes + 1)]
        scored_df = config.with_score(imputer.transform(df))
        boundaries = order_statistics(
            scored_df, [config.score_column], ranks, boundary_error
        )
        return cls(config, imputer, boundaries[config.score_column])

    @property
    def cuts(self) -> tuple[float, ...]:
        """The thresholds between classes; empty if no row had a score."""
        return self.boundaries.values[1:-1]

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute the inputs and add the score and label columns. Supports streaming DataFrames.

        The label is the number of thresholds strictly below the score. Equal scores therefore share a class,
        a score equal to a threshold falls in the lower class, and duplicate thresholds leave a class empty.
        """
        score_column = sql.identifier(self.recipe.score_column)
        label_sql = (
            " + ".join(
                f"int({score_column} > {sql.double(threshold)})"
                for threshold in self.cuts
            )
            or "int(NULL)"
        )
        return self.recipe.with_score(self.imputer.transform(df)).withColumn(
            self.recipe.label_column, F.expr(label_sql)
        )

    def class_ranges(self, df: DataFrame) -> DataFrame:
        """Return the row count, share, score range and weight of each class, including empty classes."""
        label = self.recipe.label_column
        score = self.recipe.score_column
        num_classes = self.recipe.classes
        class_stats = (
            self.transform(df)
            .groupBy(label)
            .agg(
                F.count("*").alias("row_count"),
                F.min(score).alias("min_score"),
                F.max(score).alias("max_score"),
            )
        )
        return with_class_balance(
            fill_missing_groups(
                class_stats, {label: range(num_classes)}, zero=["row_count"]
            ),
            num_classes,
        )

    def to_document(self) -> dict:
        """Serialize the labeller to a JSON-compatible dict."""
        return asdict(self)

    @classmethod
    def from_document(cls, document: dict) -> Labeller:
        """Deserialize a labeller from the output of `to_document`."""
        config = document["recipe"]
        boundaries = document["boundaries"]
        return cls(
            Recipe(**config | {"inputs": tuple(config["inputs"])}),
            MedianImputer(**document["imputer"]),
            RankedValues(
                boundaries["count"],
                tuple(boundaries["values"]),
                tuple(boundaries["rows_up_to"]),
            ),
        )


def with_class_balance(class_counts: DataFrame, num_classes: int) -> DataFrame:
    """Add `share` and `weight` to a table with one `row_count` per class.

    The weight is `total / (num_classes * row_count)`, so every class contributes equally.
    """
    total = F.sum("row_count").over(Window.partitionBy())
    return class_counts.withColumns(
        {
            "share": F.try_divide("row_count", total),
            "weight": F.try_divide(total, F.col("row_count") * num_classes),
        }
    )


def class_balance(
    df: DataFrame, label: str = LABEL, num_classes: int = len(CLASS_NAMES)
) -> DataFrame:
    """Return the row count, share and weight of each class present in `df`."""
    class_counts = (
        df.filter(F.col(label).isNotNull())
        .groupBy(label)
        .agg(F.count("*").alias("row_count"))
    )
    return with_class_balance(class_counts, num_classes)
