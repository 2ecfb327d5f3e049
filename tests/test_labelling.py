"""Tests for imputation, scoring and binning, using inputs whose results can be verified by hand."""

import json

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from emberline.functions.severity import SCORE_INPUTS
from emberline.operators.imputation import (
    MedianImputer,
    missing_value_counts,
    require_no_missing,
)
from emberline.operators.labelling import (
    SEVERITY_CONFIG,
    Labeller,
    Recipe,
    class_balance,
)
from emberline.operators.quantiles import RankedValues
from emberline.schema import LABEL, SCORE
from emberline.sources.tables import read_table
from tests.support import rows, settings

NAN, INF = float("nan"), float("inf")
BASIC_RECIPE = Recipe(("x",), "x", classes=7)


def test_imputes_null_nan_and_infinity_with_lower_median(spark):
    df = spark.createDataFrame(
        [(x, None) for x in (1.0, 2.0, 3.0, 4.0, None, NAN, -INF)],
        "x double, empty double",
    )
    imputer = MedianImputer.fit(df, ["x", "empty"])
    assert imputer == MedianImputer({"x": 2.0, "empty": 0.0}, {"x": 4, "empty": 0})
    imputed = imputer.transform(df)
    assert rows(imputed) == [(x, 0.0) for x in (1.0, 2.0, 2.0, 2.0, 2.0, 3.0, 4.0)]
    assert rows(MedianImputer.fit(imputed, ["x", "empty"]).transform(imputed)) == rows(
        imputed
    )


@pytest.mark.parametrize("gap", [None, NAN, INF])
def test_require_no_missing_raises_on_missing_value(spark, gap):
    df = spark.createDataFrame([(1e308, 1e308), (1.0, gap)], "x double, y double")
    assert require_no_missing(df.filter("x > 1"), ["x", "y"]).count() == 1
    with pytest.raises(SparkRuntimeException, match="a feature is missing"):
        require_no_missing(df, ["x", "y"]).collect()


def test_missing_ratio_is_null_for_empty_table(spark):
    counts = missing_value_counts(spark.createDataFrame([], "x double"), ["x"])
    assert rows(counts) == [("all", 0, 0, 0, None), ("x", 0, 0, 0, None)]


@pytest.mark.parametrize("ansi", [True, False])
def test_severity_score_is_computed_or_null_when_undefined(spark, ansi):
    weather = [
        (30.0, 0.0, 0.0, 20.0, 0.0, 10.0),
        (30.0, 1.0, 0.0, 20.0, -1e-6, 10.0),
        (30.0, 0.0, 1e308, 20.0, 0.0, 0.0),
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        scored = SEVERITY_CONFIG.with_score(
            spark.createDataFrame(weather, SCORE_INPUTS)
        )
        assert [row[SCORE] for row in scored.collect()] == [
            pytest.approx(4.35),
            None,
            None,
        ]


def test_score_on_boundary_is_assigned_lower_class(spark):
    boundaries = RankedValues(9, (0.0, 1.0, 2.0, 2.0, 3.0, 4.0, 5.0, 9.0), ())
    labeller = Labeller(BASIC_RECIPE, MedianImputer({}, {}), boundaries)
    labelled = labeller.transform(
        spark.createDataFrame([(1.0,), (2.0,), (2.5,), (6.0,), (None,)], "x double")
    )
    assert [row[LABEL] for row in labelled.collect()] == [0, 1, 3, 6, None]


def test_identical_scores_map_to_single_class(spark):
    df = spark.createDataFrame([(3.0,)] * 10, "x double")
    expected = [(0, 10, 3.0, 3.0, 1.0, 1 / 7)] + [
        (label, 0, None, None, 0.0, None) for label in range(1, 7)
    ]
    assert rows(Labeller.fit(df, BASIC_RECIPE).class_ranges(df)) == expected


def test_labels_are_null_when_fitted_without_valid_scores(spark):
    df = spark.createDataFrame([(0.0,)], "x double")
    labeller = Labeller.fit(df, Recipe(("x",), "try_divide(1, x)", classes=2))
    assert labeller.transform(df.selectExpr("1D AS x")).first()[LABEL] is None
    assert rows(labeller.class_ranges(df)) == [
        (label, 0, None, None, None, None) for label in (0, 1)
    ]


def test_class_weights_account_for_absent_classes(spark):
    balance = class_balance(
        spark.createDataFrame([(0,), (0,), (0,), (1,), (None,)], f"{LABEL} int")
    )
    assert rows(balance) == [(0, 3, 0.75, 4 / 21), (1, 1, 0.25, 4 / 7)]


def test_labeller_round_trips_through_json(spark, small_dir):
    labeller = Labeller.fit(read_table(spark, small_dir, "fire_weather"))
    assert (
        Labeller.from_document(json.loads(json.dumps(labeller.to_document())))
        == labeller
    )


def distance_from_rank(values, value, target_rank):
    sorted_values = np.sort(values[np.isfinite(values)])
    min_rank = np.searchsorted(sorted_values, value, "left") + 1
    max_rank = np.searchsorted(sorted_values, value, "right")
    assert min_rank <= max_rank, "the answer must be an observed value"
    return max(min_rank - target_rank, target_rank - max_rank, 0)
