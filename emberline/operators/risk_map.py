"""Daily station risk scoring, severe spell detection and backtesting against observed fires."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.classes import decode
from emberline.functions.geo import has_valid_coordinates
from emberline.operators.layout import fill_missing_groups, repartition_if_small
from emberline.operators.lookback import STATION_DAY
from emberline.operators.neighbours import with_nearest_stations
from emberline.operators.scoring import Classifier
from emberline.schema import CLASS_NAMES, FIRE_ID, FIRST_SEVERE_CLASS

LEAD_DAYS = (0, 1, 3, 7)
NO_CLASS = "none"


def daily_risk(
    features: DataFrame, model: Classifier, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Return `predicted_class`, `confidence` and `severe_probability` per station-day; null if a feature is missing."""
    severe_sql = " + ".join(
        f"probabilities[{index}]"
        for index in range(FIRST_SEVERE_CLASS, len(CLASS_NAMES))
    )
    return model.transform(features).select(
        *STATION_DAY,
        decode("predicted_index").alias("predicted_class"),
        "confidence",
        F.expr(severe_sql).alias("severe_probability"),
        *passthrough_columns,
    )


def find_severe_spells(features: DataFrame, model: Classifier) -> DataFrame:
    """Return one row per spell: a maximal run of consecutive days on which a station is classified as severe.

    A non-severe, unclassified or missing day ends a spell. A spell is `ongoing` if its station has no later report.
    Window partitions are bounded by one row per station and calendar day, and only severe days are shuffled again.
    """
    station_window = Window.partitionBy("station_id")
    flagged = features.withColumn(
        "is_latest", F.col("report_day") == F.max("report_day").over(station_window)
    )
    is_severe = F.col("predicted_class").isin(*CLASS_NAMES[FIRST_SEVERE_CLASS:])
    severe_days = daily_risk(flagged, model, ["is_latest"]).filter(is_severe)
    # Gaps and islands: the date minus the row number is constant within a spell, so it serves as the group key.
    spell_id = F.unix_date("report_day") - F.row_number().over(
        station_window.orderBy("report_day")
    )
    return (
        severe_days.withColumn("spell", spell_id)
        .groupBy("station_id", "spell")
        .agg(
            F.min("report_day").alias("first_day"),
            F.max("report_day").alias("last_day"),
            F.count("*").cast("int").alias("day_count"),
            F.max("predicted_class").alias("worst_class"),
            F.max("severe_probability").alias("peak_probability"),
            F.bool_or("is_latest").alias("ongoing"),
        )
        .drop("spell")
    )


def backtest(
    risk: DataFrame,
    fires: DataFrame,
    stations: DataFrame,
    lead_days: Sequence[int] = LEAD_DAYS,
) -> DataFrame:
    """Backtest `daily_risk` predictions against observed fires, per lead time and class.

    Each fire with a date and valid coordinates is assigned to the nearest station with valid coordinates.
    `hit_rate` is the fraction of a class's station-days with a fire exactly `lead_days` later, and `lift` is its
    ratio to the rate across all classes. Fires whose station had no class on the prediction day are counted under
    `NO_CLASS`, so each fire is counted once per lead time.
    """
    leads = sorted(set(lead_days))
    if not leads or leads[0] < 0:
        raise ValueError("lead_days must hold at least one lead, and none below 0")
    predictions = (
        risk.filter(F.col("predicted_class").isNotNull())
        .select(*STATION_DAY, "predicted_class")
        .join(stations.filter(has_valid_coordinates()), "station_id", "left_semi")
    )
    # The join key is unique on both sides, so there is no skew. The risk map is computed once for all lead times.
    totals = (
        predictions.join(
            _count_fires_by_lead(fires, stations, leads), list(STATION_DAY), "full"
        )
        .fillna(NO_CLASS, ["predicted_class"])
        .groupBy("predicted_class")
        .agg(
            F.count("*").alias("days"),
            *(F.sum(f"fires_{lead}").alias(f"fires_{lead}") for lead in leads),
            *(F.count(f"fires_{lead}").alias(f"hits_{lead}") for lead in leads),
        )
    )
    all_classes = fill_missing_groups(
        totals, {"predicted_class": (*CLASS_NAMES, NO_CLASS)}, zero=totals.columns[1:]
    )
    stack_args = ", ".join(f"{lead}, fires_{lead}, hits_{lead}" for lead in leads)
    has_class = F.col("predicted_class") != NO_CLASS
    counts = all_classes.selectExpr(
        "*", f"stack({len(leads)}, {stack_args}) AS (lead_days, fire_count, hits)"
    ).select(
        "lead_days",
        "predicted_class",
        F.when(has_class, F.col("days")).alias("station_days"),
        "fire_count",
        F.when(has_class, F.col("hits")).alias("hit_days"),
    )
    lead_window = Window.partitionBy("lead_days")
    hit_rate = F.try_divide("hit_days", "station_days")
    pooled_rate = F.try_divide(
        F.sum("hit_days").over(lead_window), F.sum("station_days").over(lead_window)
    )
    return counts.withColumns(
        {"hit_rate": hit_rate, "lift": F.try_divide(hit_rate, pooled_rate)}
    )


def _count_fires_by_lead(
    fires: DataFrame, stations: DataFrame, leads: Sequence[int]
) -> DataFrame:
    """Count fires at each lead time after a station-day, with one column per lead time (null if there are none)."""
    valid = fires.filter(
        has_valid_coordinates() & F.col("fire_day").isNotNull()
    ).select(FIRE_ID, "fire_day", "lat", "lon")
    matched = with_nearest_stations(
        repartition_if_small(valid), FIRE_ID, stations, count=1
    )
    return (
        matched.select(F.get("nearest.station_id", 0).alias("station_id"), "fire_day")
        .withColumn("lead", F.explode(F.lit(list(leads))))
        .groupBy("station_id", F.date_sub("fire_day", "lead").alias("report_day"))
        .agg(
            *(
                F.sum(F.when(F.col("lead") == lead, 1)).alias(f"fires_{lead}")
                for lead in leads
            )
        )
    )
