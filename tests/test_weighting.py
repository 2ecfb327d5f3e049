"""Tests for stratum weights against hand-computed values, and weighted metrics against replicated rows."""

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F
from emberline.ml import ClassifierEvaluator
from emberline.operators.evaluation import (
    class_weighted_loss,
    loss_and_accuracy,
    weighted_loss_and_accuracy,
)
from emberline.operators.weighting import StratumWeights
from emberline.schema import LABEL
from emberline.sources.tables import read_table
from emberline.support.small_tables import create_small_table
from tests.support import assert_same_rows


def make_kinds_df(spark, kinds):
    return create_small_table(
        spark, [(kind, "own") for kind in kinds], "kind string, sample_rows string"
    )


@pytest.fixture
def scored(spark):
    predictions = [
        (0, 0, [0.9, 0.1], 3),
        (0, 1, [0.2, 0.8], 1),
        (0, 0, [0.6, 0.4], 0),
        (1, 1, [0.3, 0.7], 2),
    ]
    return create_small_table(
        spark,
        predictions,
        f"{LABEL} int, predicted_index int, probabilities array<double>, w int",
    )


@pytest.mark.parametrize("broadcast_strata", [100, 2])
def test_weighted_sample_matches_population_distribution(spark, broadcast_strata):
    sample = [*"aaaaaabc", None, None]
    stratum_weights = StratumWeights.fit(
        make_kinds_df(spark, sample),
        make_kinds_df(spark, [*"aaabzzz", None]),
        [F.col("kind")],
    )
    assert (
        stratum_weights.n_strata,
        stratum_weights.sample_rows,
        stratum_weights.covered_share,
    ) == (4, 10, 5 / 8)
    expected_weights = {"a": 1.0, "b": 2.0, "c": 0.0, None: 1.0, "z": 0.0}
    result_df = stratum_weights.transform(
        make_kinds_df(spark, [*sample, "z"]), broadcast_strata=broadcast_strata
    )
    assert_same_rows(
        result_df,
        create_small_table(
            spark,
            [(kind, "own", expected_weights[kind]) for kind in [*sample, "z"]],
            result_df.schema,
        ),
    )


@pytest.mark.parametrize(
    ("sample", "population", "covered_share"), [("", "", None), ("a", "b", 0)]
)
def test_weights_are_zero_without_common_strata(
    spark, sample, population, covered_share
):
    stratum_weights = StratumWeights.fit(
        make_kinds_df(spark, sample), make_kinds_df(spark, population), [F.col("kind")]
    )
    assert (
        stratum_weights.covered_share == covered_share
        and stratum_weights.transform(make_kinds_df(spark, "a")).first().weight == 0
    )


def test_integer_weights_are_equivalent_to_replicated_rows(scored):
    df = scored.union(scored.limit(1).selectExpr(LABEL, "NULL", "NULL", "2"))
    replicated_metrics = loss_and_accuracy(
        df.withColumn("copy", F.expr("explode(array_repeat(0, w))"))
    ).first()
    weighted_metrics = weighted_loss_and_accuracy(df, "w").first()
    assert tuple(weighted_metrics) == pytest.approx(
        (5, 8, 64 / 18, replicated_metrics.accuracy, replicated_metrics.log_loss)
    )


def test_weighted_loss_multiplies_row_and_class_weights(scored):
    overall_metrics = (
        class_weighted_loss(scored, names="AB", row_weight="w")
        .filter("class_name = 'all'")
        .first()
    )
    losses = -np.log([0.9, 0.2, 0.6, 0.7])
    assert overall_metrics.weighted_loss == pytest.approx(
        np.mean(losses * [3, 1, 0, 2] * [2 / 3, 2 / 3, 2 / 3, 2])
    )
    assert overall_metrics.mean_loss == pytest.approx(losses.mean())


def test_weighted_accuracy_matches_spark_ml_evaluator(scored):
    df = scored.withColumn("prediction", F.col("predicted_index").cast("double"))
    params = {"labelCol": LABEL, "weightCol": "w", "metricName": "accuracy"}
    assert ClassifierEvaluator(**params).evaluate(
        df
    ) == MulticlassClassificationEvaluator(**params).evaluate(df)
