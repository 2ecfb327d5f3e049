"""Tests for order statistics, using sorted NumPy arrays as the reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from emberline.operators.quantiles import Rank, RankedValues, order_statistics

SEPTILE_RANKS = [Rank.quantile(k, 7) for k in range(8)]
ROW_COUNT = 30_000


@pytest.fixture(scope="module")
def columns():
    rng = np.random.default_rng(1)
    normal = rng.normal(size=ROW_COUNT)
    return {
        "continuous": normal,
        "two_decimals": np.floor(normal * 1000) / 100,
        "hot_value": np.where(rng.random(ROW_COUNT) < 1 / 3, 0.25, normal),
        "all_magnitudes": rng.choice([-1.0, 1.0], ROW_COUNT)
        * 10 ** rng.uniform(-323, 308, ROW_COUNT),
        "near_the_largest": 1.7e308 * rng.uniform(-1, 1, ROW_COUNT),
        "subnormal": rng.integers(-40_000, 40_000, ROW_COUNT) * 5e-324,
        "adjacent_doubles": 1 + rng.integers(0, 2**17, ROW_COUNT) * 2.0**-52,
        "both_zeros": rng.choice([0.0, -0.0], ROW_COUNT),
        "with gaps.`odd name`": np.where(
            normal > 0, normal, rng.choice([np.nan, np.inf, -np.inf], ROW_COUNT)
        ),
    }


def places(count):
    return [max(math.ceil(count * k / 7), 1) for k in range(8)]


def test_exact_values_and_counts(spark, columns):
    actual = order_statistics(
        spark.createDataFrame(pa.table(columns)), list(columns), SEPTILE_RANKS
    )
    for name, values in columns.items():
        sorted_values = np.sort(values[np.isfinite(values)])
        expected = sorted_values[np.array(places(len(sorted_values))) - 1]
        cumulative_counts = np.searchsorted(sorted_values, expected, side="right")
        assert actual[name] == RankedValues(
            len(sorted_values), tuple(expected), tuple(cumulative_counts)
        ), name


@pytest.mark.parametrize("error", [1e-4, 0.01])
def test_approximate_quantiles_stay_within_rank_error_under_any_partitioning(
    spark, columns, error
):
    df = spark.createDataFrame(pa.table(columns))
    actual = order_statistics(df, list(columns), SEPTILE_RANKS, error)
    assert actual == order_statistics(
        df.repartition(13), list(columns), SEPTILE_RANKS, error
    )
    for name, values in columns.items():
        sorted_values = np.sort(values[np.isfinite(values)])
        assert (actual[name].values[0], actual[name].values[-1]) == (
            sorted_values[0],
            sorted_values[-1],
        )
        assert list(actual[name].values) == sorted(actual[name].values)
        for value, target_rank in zip(actual[name].values, places(len(sorted_values))):
            min_rank = np.searchsorted(sorted_values, value, "left") + 1
            max_rank = np.searchsorted(sorted_values, value, "right")
            assert min_rank <= max_rank, "the answer must be an observed value"
            assert (
                min_rank - error * len(sorted_values)
                <= target_rank
                <= max_rank + error * len(sorted_values)
            ), name


def test_single_value_and_empty_inputs(spark):
    df = spark.createDataFrame([(4, None), (None, None)], "single int, empty double")
    actual = order_statistics(df, ["single", "empty"], SEPTILE_RANKS)
    assert actual == {
        "single": RankedValues(1, (4.0,) * 8, (1,) * 8),
        "empty": RankedValues(),
    }
    assert order_statistics(df.limit(0), ["single"], SEPTILE_RANKS) == {
        "single": RankedValues()
    }
