"""Profiling queries for the raw and prepared weather data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions import sql
from emberline.functions.classes import decode
from emberline.operators import profiling
from emberline.operators.correlation import correlations, strong_pairs
from emberline.operators.layout import repartition_if_small
from emberline.schema import (
    CLASS_NAMES,
    FAMILY_BY_FEATURE,
    FEATURES,
    FIRE_ID,
    SPLIT,
    WINDOW_BY_FEATURE,
    family_features,
)
from emberline.sources.tables import read_table


def _window_days(feature_index: str, features: tuple[str, ...]) -> Column:
    return F.expr(
        f"{sql.array(WINDOW_BY_FEATURE[feature] for feature in features)}[{feature_index}] AS window_days"
    )


def observed_family_values(
    spark: SparkSession, data_dir: str, family: str = "wspd"
) -> DataFrame:
    """Return the non-missing raw values of one feature family in long format, for plotting."""
    features = family_features(family)
    values = profiling.observed_values(
        read_table(spark, data_dir, "fire_weather"), features, [FIRE_ID]
    )
    return values.select(
        FIRE_ID, "feature", _window_days("column_no", features), "value"
    )


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each raw feature with 80 equal-width bins."""
    return profiling.histograms(read_table(spark, data_dir, "fire_weather"), FEATURES)


def summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each raw feature."""
    return profiling.summary(read_table(spark, data_dir, "fire_weather"), FEATURES)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson's r for all pairs of raw features, using pairwise-complete rows."""
    return correlations(read_table(spark, data_dir, "fire_weather"), FEATURES)


def high_correlation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return highly correlated pairs of prepared features, ranked by descending r."""
    return strong_pairs(
        correlations(read_table(spark, data_dir, "fire_splits"), FEATURES)
    )


def class_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prepared feature's mean per class in long format, for plotting a bar chart per family."""
    return profiling.class_means(read_table(spark, data_dir, "fire_splits"), FEATURES)


def class_profile_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean temperature, precipitation and wind speed to one row per feature and one column per class."""
    profile = profiling.pivot_by_class(class_feature_means(spark, data_dir))
    feature_index = (
        f"int(array_position({sql.array(map(sql.text, FEATURES))}, feature)) - 1"
    )
    return profile.select(
        "feature",
        decode(F.expr(feature_index), list(FAMILY_BY_FEATURE.values())).alias("family"),
        _window_days(feature_index, FEATURES),
        *(F.col(name).alias(f"class_{name.lower()}") for name in CLASS_NAMES),
    )


def split_summaries_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate feature statistics per split, as a cheap check that the distributions are similar."""
    return profiling.approximate_summary(
        repartition_if_small(read_table(spark, data_dir, "fire_splits")),
        FEATURES,
        SPLIT,
    )


def split_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per split and class, with totals and shares along both dimensions."""
    return profiling.split_class_counts(read_table(spark, data_dir, "fire_splits"))
