"""Tests for station checks, plus a reference for trailing aggregates that uses Spark's sliding window frames."""

from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from emberline.operators import station_checks
from emberline.operators.station_checks import holdout_errors, find_record_readings
from emberline.queries.stations_sql import HOLDOUT_ERRORS
from emberline.sources.tables import read_table
from emberline.support.small_tables import create_small_table
from tests.support import assert_same_rows, get_physical_plan, rows, run_sql, settings
from tests.test_station_features import FIRST_DAY, reports

AGGS = [
    ("x", "sum"),
    ("x", "count"),
    ("x", "mean"),
    ("x", "min"),
    ("n", "sum"),
    ("a.word", "max"),
]


@pytest.fixture(scope="module")
def events(spark):
    """Return random events with null keys, dates and values, pre-1970 dates, long gaps and multiple rows per day."""
    rng = Random(1)

    def make_event():
        day = date(1970, 1, 1) + timedelta(
            rng.choice([-90, 0, 700]) + rng.randrange(90)
        )
        values = (
            rng.choice("ab"),
            rng.randrange(2),
            day,
            rng.gauss(),
            rng.randrange(9),
            rng.choice("pqr"),
        )
        return [None if rng.random() < 0.1 else value for value in values]

    schema = "shop string, till int, day date, x double, n int, `a.word` string"
    return create_small_table(
        spark, [make_event() for _ in range(900)], schema
    ).repartition(3)


def add_sliding_aggregates(events_df, keys, aggregates):
    window = Window.partitionBy(*keys).orderBy(F.unix_date("day"))
    columns = {
        name: getattr(F, spec.function)(f"`{spec.column}`").over(
            window.rangeBetween(-spec.days, 0 if spec.with_today else -1)
        )
        for name, spec in aggregates.items()
    }
    return events_df.withColumns(columns)


def test_record_highs_and_lows_report_longest_applicable_window(spark):
    readings = [
        (1, 0, 9.0),
        (2, 38, 5.0),
        (3, 39, 5.0),
        (4, 40, 7.0),
        (5, 41, 99.0),
        (6, 41, 8.0),
        (7, 200, 50.0),
    ]
    result_df = (
        find_record_readings(reports(spark, readings), windows=(2, 40))
        .filter("measure = 'prcp_sum'")
        .orderBy("report_day")
    )
    day = lambda offset: FIRST_DAY + timedelta(offset)
    assert [
        tuple(row) for row in result_df.drop("station_id", "measure").collect()
    ] == [
        (day(38), 5.0, "low", 40, 9.0, day(0), 1),
        (day(40), 7.0, "high", 2, 5.0, day(39), 2),
        (day(41), 8.0, "high", 40, 7.0, day(40), 3),
    ]


def test_record_readings_plan_has_one_sort_and_no_range_frame(spark):
    plan = get_physical_plan(
        find_record_readings(reports(spark, [(1, 0, 9.0), (2, 1, 5.0)]))
    )
    assert plan.count("Sort [") == 1 and "RangeFrame" not in plan


def test_holdout_errors_are_null_for_station_without_neighbours(spark):
    stations_df = create_small_table(
        spark,
        [(1, 0.0, 0.0), (2, 999.0, 0.0)],
        "station_id bigint, lat double, lon double",
    )
    result_df = holdout_errors(stations_df, reports(spark, [(1, 0, 2.0), (2, 1, None)]))
    assert rows(result_df.drop("measure")) == [(1, None, 1, 0, None, None, None)] * 3


def test_holdout_errors_match_sql_when_every_neighbour_is_replicated(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(station_checks, "_STATIONS_PER_COPY", 2)
    tables = (
        read_table(spark, odd_dir, name) for name in ("stations", "station_reports")
    )
    assert_same_rows(holdout_errors(*tables), run_sql(HOLDOUT_ERRORS, odd_dir))
