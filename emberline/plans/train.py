"""Scaler fitting and training jobs, plus the end-to-end pipeline from raw weather data to a saved model."""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.learning.settings import DEFAULT_SETTINGS, TrainingSettings
from emberline.learning.trainer import TrainedNetwork, fit_classifier
from emberline.operators.evaluation import classification_report, confusion_matrix
from emberline.operators.labelling import SEVERITY_CONFIG_ALL_FEATURES, Labeller
from emberline.operators.scaling import Scaler
from emberline.operators.splitting import filter_split, split_by_key
from emberline.schema import (
    CLASS_NAMES,
    FEATURES,
    FIRE_ID,
    LABEL,
    PREPARED_SCHEMA,
    SPLIT,
)
from emberline.sources.models import (
    load_labeller,
    load_model,
    load_scaler,
    save_and_reload,
    save_labeller,
    save_scaler,
)
from emberline.sources.snapshots import Snapshots
from emberline.sources.splits import read_splits
from emberline.support.small_tables import create_small_table
from emberline.support.threads import run_concurrently
from emberline.support.workspace import (
    materialized,
    get_overwrite_writer,
    write_and_read,
)

log = logging.getLogger(__name__)


def fit_scaler(spark: SparkSession, splits_dir: str, scaler_dir: str) -> Scaler:
    """Fit the scaler on the train CSV split only, overwrite any saved scaler, and reload it."""
    save_scaler(
        spark, Scaler.fit(read_splits(spark, splits_dir, ["train"])), scaler_dir
    )
    return load_scaler(spark, scaler_dir)


def train_and_export(
    spark: SparkSession,
    splits_dir: str,
    output_dir: str,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train on the CSV splits, save the model, and return its predictions for the test split.

    Writes `model`, `class_weights`, `history`, `test_predictions`, `classification_report` and
    `confusion_matrix` to `output_dir`. If interrupted, a rerun resumes from the last completed epoch.
    """
    with materialized(
        read_splits(spark, splits_dir, ["train", "val"]), "splits"
    ) as splits:
        trained = fit_classifier(splits, settings, f"{output_dir}/training_state")
    _write_training_tables(spark, trained, output_dir)
    model = save_and_reload(spark, trained.model, f"{output_dir}/model")
    scored = model.transform(read_splits(spark, splits_dir, ["test"]))
    predictions = write_and_read(
        scored.select(FIRE_ID, LABEL, "predicted_index", "probabilities"),
        f"{output_dir}/test_predictions",
    )
    _write_test_reports(predictions, output_dir)
    return predictions


def raw_weather_to_model(
    weather: DataFrame, output_dir: str, settings: TrainingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Label and split raw weather, train and save a model with its medians and class boundaries, and score all rows.

    Completed stages are checkpointed in `output_dir` with the input checksum and the settings. A rerun skips them
    and resumes training from the last completed epoch. Changing the input or settings restarts the pipeline.
    """
    spark = weather.sparkSession
    split_weather = split_by_key(weather, FIRE_ID, settings.seed)

    def prepare() -> None:
        labeller = Labeller.fit(weather, SEVERITY_CONFIG_ALL_FEATURES)
        save_labeller(spark, labeller, f"{output_dir}/labeller")
        prepared = labeller.transform(split_weather).select(
            *FEATURES, LABEL, FIRE_ID, SPLIT
        )
        get_overwrite_writer(prepared).partitionBy(SPLIT).parquet(
            f"{output_dir}/splits"
        )

    def train() -> None:
        splits = spark.read.schema(f"{PREPARED_SCHEMA}, {SPLIT} string").parquet(
            f"{output_dir}/splits"
        )
        trained = fit_classifier(splits, settings, f"{output_dir}/training_state")
        _write_training_tables(spark, trained, output_dir)
        model = replace(
            trained.model, labeller=load_labeller(spark, f"{output_dir}/labeller")
        )
        save_and_reload(spark, model, f"{output_dir}/model")

    def score() -> None:
        model = load_model(spark, f"{output_dir}/model")
        scored = model.labeller.transform(
            model.transform(split_weather, fill_gaps=True)
        )
        write_and_read(
            scored.select(FIRE_ID, LABEL, SPLIT, "predicted_index"),
            f"{output_dir}/predictions",
        )

    def evaluate() -> None:
        test_rows = filter_split(
            spark.read.parquet(f"{output_dir}/predictions"), "test"
        )
        _write_test_reports(test_rows.filter(F.col(LABEL).isNotNull()), output_dir)

    stage_store = Snapshots(spark, f"{output_dir}/stages")
    fingerprint = {"weather": _checksum(weather), "settings": repr(settings)}
    checkpoint = stage_store.latest() or {}
    completed_stages = (
        checkpoint["finished"] if checkpoint.get("identity") == fingerprint else []
    )
    if not completed_stages:
        # Reset the checkpoint before overwriting the previous run's tables.
        stage_store.publish({"identity": fingerprint, "finished": completed_stages})
    for stage in (prepare, train, score, evaluate):
        if stage.__name__ not in completed_stages:
            stage()
            completed_stages.append(stage.__name__)
            stage_store.publish({"identity": fingerprint, "finished": completed_stages})
            log.info("finished stage %s", stage.__name__)
    return spark.read.parquet(f"{output_dir}/predictions")


def _checksum(weather: DataFrame) -> str:
    """Compute a checksum independent of row order. `xxhash64` skips nulls, so null flags are hashed too."""
    null_flags = (F.col(column).isNull() for column in (FIRE_ID, *FEATURES))
    return str(
        weather.agg(
            F.sum(F.xxhash64(FIRE_ID, *FEATURES, *null_flags).cast("decimal(38)"))
        ).first()[0]
    )


def _write_tables(spark: SparkSession, output_dir: str, **tables: DataFrame) -> None:
    run_concurrently(
        spark,
        (
            partial(write_and_read, table, f"{output_dir}/{name}")
            for name, table in tables.items()
        ),
    )


def _write_training_tables(
    spark: SparkSession, trained: TrainedNetwork, output_dir: str
) -> None:
    class_stats = list(zip(CLASS_NAMES, trained.class_counts, trained.class_weights))
    for name, row_count, weight in class_stats:
        log.info("class %s: %d train rows, weight %.4f", name, row_count, weight or 0)
    weights = create_small_table(
        spark, class_stats, "class_name string, row_count bigint, weight double"
    )
    history = trained.history_table(spark)
    _write_tables(
        spark,
        output_dir,
        class_weights=weights.coalesce(1),
        history=history.coalesce(1),
    )


def _write_test_reports(predictions: DataFrame, output_dir: str) -> None:
    _write_tables(
        predictions.sparkSession,
        output_dir,
        classification_report=classification_report(predictions),
        confusion_matrix=confusion_matrix(predictions),
    )
