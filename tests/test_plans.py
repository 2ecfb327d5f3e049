"""Tests that physical plans use the optimizations needed to scale on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F
from emberline.operators.fire_weather import same_day_weather
from emberline.operators.imputation import MedianImputer
from emberline.operators.layout import repartition_if_small
from emberline.queries import risk, scoring
from emberline.schema import FEATURES
from emberline.sources.tables import read_table
from tests.support import get_physical_plan, settings

PYTHON_OPERATOR_PATTERN = r"ArrowEvalPython|MapInArrow|InArrow|InPandas|BatchEvalPython"


def test_scoring_pushes_down_filter_and_does_not_shuffle(spark, small_dir):
    plan = get_physical_plan(scoring.predict_test_split(spark, small_dir))
    assert "EqualTo(split,test)" in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "query",
    [risk.highest_risk_fires_by_region, scoring.prediction_preview],
    ids=lambda query: query.__name__,
)
def test_top_n_applies_partial_limit_before_shuffle(spark, small_dir, query):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_physical_plan(query(spark, small_dir))
    )


def test_skips_repartition_when_input_has_enough_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    assert "Exchange" not in get_physical_plan(
        repartition_if_small(spark.range(100, numPartitions=cores))
    )


def test_imputer_job_count_is_independent_of_column_count(spark, small_dir):
    def count_jobs(columns):
        job_group = f"medians of {len(columns)}"
        spark.sparkContext.setJobGroup(job_group, job_group)
        MedianImputer.fit(read_table(spark, small_dir, "fire_weather"), columns)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert count_jobs(FEATURES) == count_jobs(FEATURES[:1])


def test_hot_station_day_key_triggers_skew_join(spark, medium_dir):
    fires, *sources = (
        read_table(spark, medium_dir, name)
        for name in ("fires", "stations", "station_reports")
    )
    hot_key = {
        "lat": F.lit(40.0),
        "lon": F.lit(-100.0),
        "fire_day": F.lit("2024-07-04").cast("date"),
    }
    skewed_fires = fires.withColumns(
        {
            name: F.when(F.col("objectid") % 3 == 0, value).otherwise(F.col(name))
            for name, value in hot_key.items()
        }
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": 200,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 4096,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 4096,
        # At this data volume, header overhead dominates shuffle block sizes and masks partition skew.
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    }
    with settings(spark, skew_join_conf):
        weather = same_day_weather(skewed_fires.repartition(8), *sources)
        weather.collect()
    assert "skew=true" in get_physical_plan(weather)
