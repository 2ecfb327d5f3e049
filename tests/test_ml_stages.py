"""Tests for the library's Spark ML pipeline stages."""

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from emberline.ml import NeuralClassifier, SeverityLabeller, build_severity_pipeline
from emberline.operators.labelling import SEVERITY_CONFIG_ALL_FEATURES, Labeller
from emberline.operators.splitting import filter_split, split_by_key
from emberline.schema import FIRE_ID, LABEL, SPLIT
from emberline.sources.tables import read_table
from tests.support import assert_same_rows


def test_pipeline_and_fitted_model_can_be_saved_and_loaded(spark, small_dir, tmp_path):
    weather = read_table(spark, small_dir, "fire_weather")
    selector = SQLTransformer(
        statement=f"SELECT {FIRE_ID}, {LABEL}, predicted_index, confidence FROM __THIS__"
    )
    Pipeline(
        stages=[SeverityLabeller(), NeuralClassifier(hidden_units=[8], max_epochs=2)]
    ).save(str(tmp_path / "plan"))
    stages = Pipeline.load(str(tmp_path / "plan")).getStages()
    model = Pipeline(stages=[*stages, selector]).fit(
        split_by_key(weather, FIRE_ID), {stages[1].hidden_units: [5, 4]}
    )
    assert [layer.units for layer in model.stages[1].fitted.layers] == [5, 4, 7]

    model.save(str(tmp_path / "model"))
    scored = PipelineModel.load(str(tmp_path / "model")).transform(weather)
    assert_same_rows(scored, model.transform(weather), tolerance=0)
    assert_same_rows(
        scored.select(FIRE_ID, LABEL),
        Labeller.fit(weather).transform(weather).select(FIRE_ID, LABEL),
    )
    assert scored.filter("predicted_index IS NULL").isEmpty()


def test_saved_severity_pipeline_fits_model_from_raw_rows(spark, small_dir, tmp_path):
    weather = read_table(spark, small_dir, "fire_weather")
    build_severity_pipeline(hidden_units=[8], max_epochs=2, predictionCol="guess").save(
        str(tmp_path / "plan")
    )
    Pipeline.load(str(tmp_path / "plan")).fit(weather).save(str(tmp_path / "model"))
    model = PipelineModel.load(str(tmp_path / "model"))
    splits = split_by_key(weather, FIRE_ID)

    assert model.stages[1].fitted == Labeller.fit(
        filter_split(splits, "train"), SEVERITY_CONFIG_ALL_FEATURES
    )
    assert (
        model.stages[2].fitted.scaler.row_count == filter_split(splits, "train").count()
    )
    scored = model.transform(weather).filter("guess = predicted_index")
    assert_same_rows(scored.select(FIRE_ID, SPLIT), splits.select(FIRE_ID, SPLIT))
    with pytest.raises(ValueError, match="fit_on"):
        build_severity_pipeline(fit_on="test").fit(weather)


def test_training_applies_sample_weights_and_excludes_validation_rows(spark):
    # Each x appears with both labels, and the label matching its sign is weighted higher. Validation rows are outliers.
    df = spark.range(1200).selectExpr(
        "id >= 1000 AS held", "IF(held, 99, id % 2 * 2D - 1) AS x", "id DIV 2 % 2 AS y"
    )
    weighted = df.withColumn("w", F.expr("IF(held, NULL, IF((x > 0) = (y = 1), 9, 1))"))
    col_params = {
        "inputCols": ["x"],
        "labelCol": "y",
        "classes": 2,
        "weightCol": "w",
        "validationIndicatorCol": "held",
    }
    hyperparams = {
        "hidden_units": [8],
        "dropout": 0.0,
        "workers": 2,
        "batch_size": 16,
        "learning_rate": 0.05,
    }
    model = NeuralClassifier(**col_params, **hyperparams, max_epochs=2).fit(weighted)
    assert model.fitted.scaler.row_count == 1000
    for row in model.transform(df.filter("id < 2")).collect():
        assert row.probabilities[row.x > 0] == pytest.approx(0.9, abs=0.07)
