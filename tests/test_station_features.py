"""Tests for fire lookback features and same-day weather computed from station reports."""

from datetime import date, timedelta
from functools import partial

from emberline.operators import fire_weather
from emberline.operators.fire_weather import compute_lookback_features
from emberline.operators.neighbours import with_nearest_stations
from emberline.queries.stations_sql import FIRE_FEATURES, WEATHER_ON_THE_DAY
from emberline.schema import FEATURES
from emberline.sources.tables import read_table
from tests.support import assert_same_rows, rows, run_sql

FIRST_DAY = date(2020, 1, 1)


def reports(spark, readings):
    """Build one station's reports from (report ID, day offset, value) tuples, using the value for every measure."""
    return spark.createDataFrame(
        [
            (report_id, 1, FIRST_DAY + timedelta(day_offset), value, value, value)
            for report_id, day_offset, value in readings
        ],
        "report_id bigint, station_id bigint, report_day date, temp_mean double, prcp_sum double, wspd_mean double",
    )


def test_fire_features_are_independent_of_neighbourhood_size(spark, odd_dir):
    tables = [
        read_table(spark, odd_dir, name)
        for name in ("fires", "stations", "station_reports")
    ]
    assert_same_rows(
        compute_lookback_features(*tables, fires_per_neighbourhood=7),
        run_sql(FIRE_FEATURES, odd_dir),
    )


def test_fire_weather_matches_sql_when_stations_exceed_broadcast_limit(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(
        fire_weather,
        "with_nearest_stations",
        partial(with_nearest_stations, broadcast_stations=12),
    )
    tables = [
        read_table(spark, odd_dir, name)
        for name in ("fires", "stations", "station_reports")
    ]
    assert_same_rows(
        compute_lookback_features(*tables), run_sql(FIRE_FEATURES, odd_dir)
    )
    assert_same_rows(
        fire_weather.same_day_weather(*tables), run_sql(WEATHER_ON_THE_DAY, odd_dir)
    )


def test_fires_without_stations_or_reports_are_kept_with_null_features(
    spark, small_dir
):
    fires_df, stations_df, reports_df = (
        read_table(spark, small_dir, name)
        for name in ("fires", "stations", "station_reports")
    )
    for sources in (
        (stations_df.limit(0), reports_df),
        (stations_df, reports_df.limit(0)),
    ):
        assert rows(
            compute_lookback_features(fires_df, *sources).groupBy(*FEATURES).count()
        ) == [(*[None] * 15, fires_df.count())]
