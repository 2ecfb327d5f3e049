"""Risk queries built on scores and predictions: fire ranking, resource allocation and climate monitoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.functions import sql
from emberline.functions.calendar import month_number
from emberline.functions.classes import decode, argmax_class
from emberline.operators.evaluation import class_transitions
from emberline.operators.imputation import MedianImputer
from emberline.operators.keys import latest_per_key
from emberline.operators.labelling import SEVERITY_CONFIG, Labeller
from emberline.operators.layout import repartition_if_small
from emberline.operators.requests import classify_requests
from emberline.operators.trailing import Trailing, trailing_by_day
from emberline.schema import (
    CLASS_NAMES,
    FEATURES,
    FIRE_ID,
    FIRST_SEVERE_CLASS,
    LABEL,
    SCORE,
    WINDOWS,
    family_features,
)
from emberline.sources.models import load_model
from emberline.sources.tables import read_table


def highest_risk_fires_by_region(
    spark: SparkSession, data_dir: str, per_region: int = 10
) -> DataFrame:
    """Return the fires with the highest severity scores in each region, breaking ties by lowest id."""
    weather = read_table(spark, data_dir, "fire_weather")
    scored = SEVERITY_CONFIG.with_score(
        MedianImputer.fit(weather, SEVERITY_CONFIG.inputs).transform(weather)
    )
    max_scores = (
        scored.groupBy(FIRE_ID)
        .agg(F.max(SCORE).alias(SCORE))
        .filter(F.col(SCORE).isNotNull())
    )
    fires = read_table(spark, data_dir, "fires").filter(F.col("region").isNotNull())
    # Spark applies the rank limit within each task before the shuffle, so a large region does not cause skew.
    risk_rank = F.row_number().over(
        Window.partitionBy("region").orderBy(F.desc(SCORE), FIRE_ID)
    )
    return (
        max_scores.join(fires, FIRE_ID)
        .select("region", risk_rank.alias("risk_rank"), FIRE_ID, "fire_day", SCORE)
        .filter(F.col("risk_rank") <= per_region)
    )


def severity_trend_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean class and share of severe rows per region and month, with the previous calendar month's mean."""
    weather = read_table(spark, data_dir, "fire_weather")
    labelled = Labeller.fit(weather).transform(weather)
    # Pre-aggregate per fire so the join key is unique, however many duplicates an id has.
    per_fire = labelled.groupBy(FIRE_ID).agg(
        F.count(LABEL).alias("rows"),
        F.sum(LABEL).alias("classes"),
        F.count_if(F.col(LABEL) >= FIRST_SEVERE_CLASS).alias("severe"),
    )
    fires = read_table(spark, data_dir, "fires").filter(F.col("fire_day").isNotNull())
    monthly_stats = (
        per_fire.filter("rows > 0")
        .join(fires, FIRE_ID)
        .groupBy("region", F.trunc("fire_day", "month").alias("fire_month"))
        .agg(
            F.sum("rows").alias("row_count"),
            F.expr("sum(classes) / sum(rows) AS mean_class"),
            F.expr("sum(severe) / sum(rows) AS severe_share"),
        )
    )
    prev_month_window = (
        Window.partitionBy("region")
        .orderBy(F.expr(month_number("fire_month")))
        .rangeBetween(-1, -1)
    )
    return monthly_stats.withColumn(
        "previous_mean_class", F.max("mean_class").over(prev_month_window)
    )


def resource_allocation_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's daily share of crews and aircraft.

    Each site's latest prediction for the day contributes 1 to 7 points for classes A to G.
    """
    keys = ["site_id", "forecast_day"]
    requests = read_table(spark, data_dir, "score_requests").dropna(subset=keys)
    region_stats = (
        classify_requests(
            latest_per_key(requests, keys, ["requested_at", "request_id"]),
            load_model(spark, data_dir),
        )
        .groupBy("forecast_day", "region")
        .agg(
            F.count("*").alias("site_count"),
            F.sum(F.col("predicted_index") + 1).alias("points"),
            decode(F.max("predicted_index")).alias("worst_class"),
        )
    )
    return region_stats.withColumn(
        "share",
        F.col("points") / F.sum("points").over(Window.partitionBy("forecast_day")),
    )


def climate_shift_transitions(
    spark: SparkSession,
    data_dir: str,
    warming: float = 2.0,
    rain_factor: float = 0.8,
    wind_factor: float = 1.1,
) -> DataFrame:
    """Count predicted class transitions for a hotter, windier day with less precipitation in every window."""
    model = load_model(spark, data_dir)
    shift_exprs = {
        feature: f"{feature} * {sql.double(rain_factor)}"
        for feature in family_features("prcp")
    }
    shift_exprs["temp_mean_0"] = f"temp_mean_0 + {sql.double(warming)}"
    shift_exprs["wspd_mean_0"] = f"wspd_mean_0 * {sql.double(wind_factor)}"
    probabilities = repartition_if_small(
        read_table(spark, data_dir, "fire_splits").select(*FEATURES)
    ).select(
        model.probabilities().alias("base"),
        model.probabilities(
            [shift_exprs.get(feature, feature) for feature in model.scaler.features]
        ).alias("shifted"),
    )
    predictions = probabilities.select(
        argmax_class("base").alias("base"), argmax_class("shifted").alias("shifted")
    )
    return class_transitions(predictions, "base", "shifted", len(CLASS_NAMES)).select(
        decode("base").alias("base_class"),
        decode("shifted").alias("shifted_class"),
        "row_count",
        F.col("row_share").alias("share_of_base"),
    )


def regional_fire_activity(
    spark: SparkSession, data_dir: str, windows: Sequence[int] = WINDOWS
) -> DataFrame:
    """Compute same-day and trailing-window fire counts for each region and day with a fire."""
    fires = read_table(spark, data_dir, "fires").filter("fire_day IS NOT NULL")
    aggregations = {
        f"fires_{days}": Trailing("count", FIRE_ID, days) for days in windows
    }
    return trailing_by_day(fires, ["region"], "fire_day", aggregations)
