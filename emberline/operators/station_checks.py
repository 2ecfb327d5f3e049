"""Weather data checks on station reports: record-breaking readings and leave-one-out interpolation error."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions import sql
from emberline.functions.geo import has_valid_coordinates
from emberline.operators.keys import salted_join
from emberline.operators.lookback import STATION_DAY, current_reports
from emberline.operators.neighbours import (
    NEAREST_COUNT,
    mean_distance,
    with_nearest_stations,
)
from emberline.operators.trailing import every_window, with_trailing
from emberline.schema import MEASURES, WINDOWS
from emberline.support.workspace import materialize

RECORD_WINDOWS = tuple(days for days in WINDOWS if days)

# Target number of held-out stations joined to each salted replica of a neighbour's reports.
_STATIONS_PER_COPY = 256


def find_record_readings(
    reports: DataFrame, windows: Sequence[int] = RECORD_WINDOWS
) -> DataFrame:
    """Find readings strictly above or below all of the station's prior readings in any of the trailing `windows`.

    Returns one row per station, day and `measure`, with the `reading` and its `direction` ("high" or "low").
    `window_days` is the longest window whose record was broken, `previous_extreme` is that record, `previous_day` is
    its latest date, and `days_compared` is the window's value count. Ties and readings with no history are excluded.
    """
    if not windows:
        raise ValueError("expected at least one window")
    aggs = [
        (measure, function)
        for measure in MEASURES
        for function in ("highest", "lowest", "count")
    ]
    window_aggs = every_window(aggs, windows, with_today=False)

    def build_when_clause(
        measure: str, days: int, direction: str, operator: str
    ) -> str:
        extreme = f"{measure}_{direction}est_{days}"
        return (
            f"WHEN {measure} {operator} {extreme}.value THEN named_struct('direction', '{direction}',"
            f" 'window_days', {days}, 'previous_extreme', {extreme}.value, 'previous_day', {extreme}.day,"
            f" 'days_compared', int({measure}_count_{days}))"
        )

    def build_record_struct(measure: str) -> str:
        checks = ("high", ">"), ("low", "<")
        cases = (
            build_when_clause(measure, days, *check)
            for days in sorted(windows, reverse=True)
            for check in checks
        )
        return f"struct('{measure}' AS measure, {measure} AS reading, CASE {' '.join(cases)} END AS record)"

    with_stats = with_trailing(
        current_reports(reports),
        ["station_id"],
        "report_day",
        window_aggs,
        vectorized=True,
    )
    readings = with_stats.selectExpr(
        *STATION_DAY, f"inline({sql.array(map(build_record_struct, MEASURES))})"
    )
    return readings.filter("record IS NOT NULL").select(
        *STATION_DAY, "measure", "reading", "record.*"
    )


def find_nearest_other_stations(
    stations: DataFrame, count: int = NEAREST_COUNT
) -> DataFrame:
    """Find the `nearest` other stations, even co-located ones, for each `held_out` station with valid coordinates."""
    queries = stations.filter(has_valid_coordinates()).selectExpr(
        "station_id AS held_out", "lat", "lon"
    )
    other_stations = F.filter(
        "nearest", lambda station: station["station_id"] != F.col("held_out")
    )
    matched = with_nearest_stations(queries, "held_out", stations, count + 1)
    return matched.select(
        "held_out", F.slice(other_stations, 1, count).alias("nearest")
    )


def holdout_errors(
    stations: DataFrame, reports: DataFrame, count: int = NEAREST_COUNT
) -> DataFrame:
    """Compute leave-one-out errors per `measure` for each station with valid coordinates.

    The error is the mean of the `count` nearest neighbours minus the station's own reading. Weather at a fire is
    estimated the same way, but has no ground truth to validate against. `compared_days` counts the `observed_days`
    on which a neighbour also has a value; there is no fallback to more distant stations. All three error metrics
    are null if there are no days to compare.
    """
    neighbours = materialize(
        find_nearest_other_stations(stations, count), "station-neighbours"
    )
    pairs = neighbours.selectExpr(
        "held_out", "explode(array_append(nearest.station_id, held_out)) AS station_id"
    )
    # Salt the join to handle skew: when many stations are co-located, a few are the neighbours of all the others.
    salt_counts = pairs.groupBy("station_id").agg(
        F.ceil(F.count("*") / _STATIONS_PER_COPY).alias("copies")
    )
    daily_readings = F.collect_list(F.struct("report_day", *MEASURES)).alias("days")
    series = current_reports(reports).groupBy("station_id").agg(daily_readings)
    joined = salted_join(
        pairs.join(salt_counts, "station_id"),
        series,
        ["station_id"],
        F.pmod(F.hash("held_out"), "copies"),
    )

    def build_metrics_struct(measure: str) -> str:
        error = f"({measure}_nearby - {measure})"
        return (
            f"struct('{measure}' AS measure, count({measure}) AS observed_days, count({error}) AS compared_days,"
            f" avg({error}) AS mean_error, avg(abs({error})) AS mean_abs_error,"
            f" sqrt(avg({error} * {error})) AS rms_error)"
        )

    daily = (
        neighbours.select(
            "held_out", mean_distance("nearest").alias("mean_distance_km")
        )
        .join(joined.hint("merge"), "held_out", "left")
        .selectExpr(
            "held_out",
            "mean_distance_km",
            "station_id = held_out AS is_own",
            "inline_outer(days)",
        )
        .groupBy("held_out", "mean_distance_km", "report_day")
        .agg(
            *(
                F.expr(f"max({measure}) FILTER (WHERE is_own) AS {measure}")
                for measure in MEASURES
            ),
            *(
                F.expr(f"avg({measure}) FILTER (WHERE NOT is_own) AS {measure}_nearby")
                for measure in MEASURES
            ),
        )
    )
    metrics_expr = F.expr(
        f"array({', '.join(map(build_metrics_struct, MEASURES))}) AS measures"
    )
    errors = (
        daily.groupBy("held_out", "mean_distance_km")
        .agg(metrics_expr)
        .selectExpr("*", "inline(measures)")
    )
    metric_columns = errors.columns[errors.columns.index("measure") + 1 :]
    return errors.selectExpr(
        "held_out AS station_id", "measure", "mean_distance_km", *metric_columns
    )
