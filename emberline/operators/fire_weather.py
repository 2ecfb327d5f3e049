"""Weather features for each fire's location and date, estimated from its nearest stations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.geo import z_order
from emberline.operators.keys import salted_join
from emberline.operators.layout import repartition_if_small
from emberline.operators.lookback import LONGEST_WINDOW, current_reports
from emberline.operators.neighbours import mean_distance, with_nearest_stations
from emberline.schema import (
    FAMILIES,
    FEATURE_SCHEMA,
    FEATURES,
    FIRE_ID,
    MEASURE_BY_FEATURE,
    MEASURES,
    SUMMED_MEASURES,
    WINDOW_BY_FEATURE,
    WINDOWS,
)
from emberline.support.workspace import materialize

# Maximum fires per neighbourhood. With the era (a fixed time bucket), this bounds each group's stations and days.
FIRES_PER_NEIGHBOURHOOD = 4096
_ERA_DAYS = 730
_FIRES_PER_RANGE = 2**21
_FIRES_PER_STEP = 64

# Station reports are shuffled in blocks of days. Salting caps the neighbourhoods joined to each replica of a block.
_BLOCK_DAYS = 64
_NEIGHBOURHOODS_PER_COPY = 1024


def same_day_weather(
    fires: DataFrame, stations: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return each measure's same-day mean and reporting station count over each fire's nearest stations."""
    fire_stations = with_nearest_stations(
        repartition_if_small(fires.select(FIRE_ID, "fire_day", "lat", "lon")),
        FIRE_ID,
        stations,
    )
    pairs = fire_stations.select(
        FIRE_ID, F.unix_date("fire_day").alias("day"), F.inline_outer("nearest")
    )
    # Joining on the epoch day forces a dedicated shuffle on both sides. Adaptive query execution needs
    # that to split skewed partitions, where many fires share a station and day or have a null join key.
    daily_reports = current_reports(reports).select(
        "station_id", F.unix_date("report_day").alias("day"), *MEASURES
    )
    return (
        pairs.join(daily_reports, ["station_id", "day"], "left")
        .groupBy(FIRE_ID)
        .agg(
            F.count("station_id").cast("int").alias("station_count"),
            F.avg("distance_km").alias("mean_distance_km"),
            *(F.avg(measure).alias(f"{measure}_0") for measure in MEASURES),
            *(
                F.count(measure).cast("int").alias(f"{family}_stations")
                for family, measure in zip(FAMILIES, MEASURES)
            ),
        )
    )


def compute_lookback_features(
    fires: DataFrame,
    stations: DataFrame,
    reports: DataFrame,
    fires_per_neighbourhood: int = FIRES_PER_NEIGHBOURHOOD,
) -> DataFrame:
    """Compute each fire's lookback features from its nearest stations' daily means, plus `mean_distance_km`.

    Joining each fire to its stations' daily reports would produce a thousand rows per fire. Nearby
    fires share most of their stations, so fires are grouped into neighbourhoods, and the required
    reports are shuffled once per neighbourhood.
    """
    fire_stations = _assign_neighbourhoods(fires, stations, fires_per_neighbourhood)
    has_weather = F.expr("day IS NOT NULL AND size(station_ids) > 0")
    report_blocks = _reports_for_neighbourhoods(
        fire_stations.filter(has_weather), reports
    )
    cogrouped = (
        fire_stations.filter(has_weather)
        .groupBy("neighbourhood", "era")
        .cogroup(report_blocks.groupBy("needed_by", "needed_in"))
    )
    with_weather = cogrouped.applyInArrow(
        _compute_neighbourhood_features,
        f"{FIRE_ID} bigint, {FEATURE_SCHEMA}, mean_distance_km double",
    )
    without_weather = fire_stations.filter(~has_weather).select(
        FIRE_ID, "mean_distance_km"
    )
    return with_weather.unionByName(without_weather, allowMissingColumns=True)


def _assign_neighbourhoods(
    fires: DataFrame, stations: DataFrame, size: int
) -> DataFrame:
    """Sort fires in Z-order and split them into equal-sized neighbourhoods, so dense areas get more of them."""
    num_partitions = max(
        fires.sparkSession.sparkContext.defaultParallelism,
        fires.count() // _FIRES_PER_RANGE,
    )
    sorted_fires = (
        fires.select(FIRE_ID, "lat", "lon", F.unix_date("fire_day").alias("day"))
        .withColumns({"era": F.floor(F.col("day") / _ERA_DAYS), "curve": z_order()})
        .repartitionByRange(num_partitions, "era", "curve", FIRE_ID)
        .sortWithinPartitions("era", "curve", FIRE_ID)
        .withColumn(
            "neighbourhood", F.expr(f"monotonically_increasing_id() DIV {size}")
        )
    )
    fire_stations = with_nearest_stations(sorted_fires, FIRE_ID, stations).withColumns(
        {
            "station_ids": F.col("nearest.station_id"),
            "mean_distance_km": mean_distance("nearest"),
        }
    )
    # Materialize so that both sides of the cogroup see the same neighbourhoods, even after a task retry.
    return materialize(
        fire_stations.drop("lat", "lon", "curve", "nearest"), "fire-stations"
    )


def _reports_for_neighbourhoods(
    fire_stations: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return one row per neighbourhood and block of station `reports` in its fires' lookback range."""
    first_block = F.floor((F.min("day") - LONGEST_WINDOW) / _BLOCK_DAYS)
    required_blocks = (
        fire_stations.selectExpr(
            "neighbourhood AS needed_by",
            "era AS needed_in",
            "day",
            "explode(station_ids) AS station_id",
        )
        .groupBy("needed_by", "needed_in", "station_id")
        .agg(
            F.sequence(first_block, F.floor(F.max("day") / _BLOCK_DAYS)).alias("blocks")
        )
        .select(
            "needed_by", "needed_in", "station_id", F.explode("blocks").alias("block")
        )
    )
    blocks = (
        current_reports(reports)
        .withColumn("day", F.unix_date("report_day"))
        .groupBy("station_id", F.floor(F.col("day") / _BLOCK_DAYS).alias("block"))
        .agg(F.collect_list(F.struct("day", *MEASURES)).alias("reports"))
    )
    return salted_join(
        required_blocks,
        blocks,
        ["station_id", "block"],
        F.expr(f"needed_by DIV {_NEIGHBOURHOODS_PER_COPY}"),
    )


def _build_daily_readings(
    blocks: pa.Table, station_ids: np.ndarray, first_day: int, last_day: int
) -> np.ndarray:
    """Build a dense (station, measure, day) array of readings, with NaN for missing values."""
    reports = pc.list_flatten(blocks["reports"])
    lengths = pc.list_value_length(blocks["reports"]).to_numpy()
    station_indices = np.searchsorted(
        station_ids, blocks["station_id"].to_numpy()
    ).repeat(lengths)
    days = pc.struct_field(reports, "day").to_numpy()
    in_range = (days >= first_day) & (days <= last_day)
    daily_readings = np.full(
        (len(station_ids), len(MEASURES), last_day - first_day + 1), np.nan
    )
    for measure_idx, measure in enumerate(MEASURES):
        readings = pc.struct_field(reports, measure).to_numpy()
        daily_readings[
            station_indices[in_range], measure_idx, days[in_range] - first_day
        ] = readings[in_range]
    return daily_readings


def _compute_neighbourhood_features(fires: pa.Table, blocks: pa.Table) -> pa.Table:
    """Compute lookback features for the fires in one neighbourhood."""
    days = fires["day"].to_numpy()
    station_ids, station_indices = np.unique(
        pc.list_flatten(fires["station_ids"]).to_numpy(), return_inverse=True
    )
    station_indices = station_indices.reshape(len(days), -1)
    daily_readings = _build_daily_readings(
        blocks, station_ids, days.min() - LONGEST_WINDOW, days.max()
    )
    is_present = ~np.isnan(daily_readings)
    # Zero-copy views of the lookback window for every station, measure and day.
    value_windows = sliding_window_view(
        np.where(is_present, daily_readings, 0), LONGEST_WINDOW + 1, axis=2
    )
    presence_windows = sliding_window_view(
        is_present.view(np.uint8), LONGEST_WINDOW + 1, axis=2
    )

    totals, counts = np.empty((2, len(WINDOWS), len(days), len(MEASURES)))
    for start in range(0, len(days), _FIRES_PER_STEP):
        batch = slice(start, start + _FIRES_PER_STEP)
        batch_idx = station_indices[batch].T, slice(None), days[batch] - days.min()
        station_counts = presence_windows[batch_idx].sum(axis=0, dtype=np.uint8)
        daily_means = value_windows[batch_idx].sum(axis=0) / np.maximum(
            station_counts, 1
        )
        for window_idx, window in enumerate(WINDOWS):
            totals[window_idx, batch] = daily_means[..., -window - 1 :].sum(axis=2)
            counts[window_idx, batch] = np.count_nonzero(
                station_counts[..., -window - 1 :], axis=2
            )

    features = {}
    for feature in FEATURES:
        feature_idx = (
            WINDOWS.index(WINDOW_BY_FEATURE[feature]),
            slice(None),
            MEASURES.index(MEASURE_BY_FEATURE[feature]),
        )
        divisor = (
            1
            if MEASURE_BY_FEATURE[feature] in SUMMED_MEASURES
            else np.maximum(counts[feature_idx], 1)
        )
        features[feature] = pa.array(
            totals[feature_idx] / divisor, mask=counts[feature_idx] == 0
        )
    return pa.table(
        {
            FIRE_ID: fires[FIRE_ID],
            **features,
            "mean_distance_km": fires["mean_distance_km"],
        }
    )
