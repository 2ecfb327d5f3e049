"""Model persistence. A model is stored as two Parquet tables, `model_scaler` and `model_layers`, in one folder.

Saving publishes a new snapshot, so a scoring job that starts during a save loads either the old model or the
new one. Loading also accepts an unversioned folder that contains the two tables.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from emberline.operators.labelling import Labeller
from emberline.operators.network import FROZEN_TENSORS, TRAINABLE_TENSORS, Layer
from emberline.operators.scaling import Scaler
from emberline.operators.scoring import Classifier
from emberline.schema import CLASS_NAMES, TABLE_SCHEMAS
from emberline.sources.snapshots import Snapshots
from emberline.sources.tables import read_table, table_path
from emberline.support.small_tables import collect_small, create_small_table
from emberline.support.threads import run_concurrently

_MAX_FEATURES, _MAX_LAYERS = 10_000, 100
_TENSORS = TRAINABLE_TENSORS + FROZEN_TENSORS


def scaler_table(spark: SparkSession, scaler: Scaler) -> DataFrame:
    """Return one row per feature with its input index, mean and scale."""
    rows = zip(
        scaler.features, range(len(scaler.features)), scaler.means, scaler.scales
    )
    return create_small_table(spark, rows, TABLE_SCHEMAS["model_scaler"])


def layer_table(spark: SparkSession, layers: tuple[Layer, ...]) -> DataFrame:
    """Return one row per layer. Kernels are flattened row-major: entry i * units + j connects input i to unit j."""
    rows = []
    for layer_no, layer in enumerate(layers, start=1):
        tensors = {name: tensor.ravel() for name, tensor in layer.tensors().items()}
        rows.append(
            (
                layer.name,
                layer_no,
                layer.inputs,
                layer.units,
                *map(tensors.get, _TENSORS),
            )
        )
    return create_small_table(spark, rows, TABLE_SCHEMAS["model_layers"])


def _publish_snapshot(
    spark: SparkSession, path: str, tables: dict[str, DataFrame], commit: dict
) -> None:
    store = Snapshots(spark, path)
    name = store.new_name()
    writers = {
        table_path(f"{path}/{name}", table): df.coalesce(1).write
        for table, df in tables.items()
    }
    run_concurrently(
        spark, (partial(writer.parquet, target) for target, writer in writers.items())
    )
    store.publish(commit | {"folder": name})


def _resolve_latest_snapshot(spark: SparkSession, path: str) -> tuple[str, dict]:
    commit = Snapshots(spark, path).latest()
    return (f"{path}/{commit['folder']}", commit) if commit else (path, {})


def _read_scaler(spark: SparkSession, folder: str, commit: dict) -> Scaler:
    rows = collect_small(
        read_table(spark, folder, "model_scaler"), _MAX_FEATURES, "features"
    ).sort_by("feature_no")
    return Scaler(
        *(tuple(rows[name].to_pylist()) for name in ("feature", "mean", "scale")),
        commit.get("row_count"),
    )


def _read_layers(spark: SparkSession, folder: str) -> tuple[Layer, ...]:
    rows = collect_small(
        read_table(spark, folder, "model_layers"), _MAX_LAYERS, "layers"
    ).sort_by("layer_no")

    def to_tensor(scalar: pa.ListScalar) -> np.ndarray | None:
        return scalar.values.to_numpy() if scalar.is_valid else None

    layers = []
    for index in range(rows.num_rows):
        name, inputs, units = (
            rows[column][index].as_py() for column in ("layer_name", "inputs", "units")
        )
        kernel, *vectors = (to_tensor(rows[column][index]) for column in _TENSORS)
        layers.append(Layer(name, kernel.reshape(inputs, units), *vectors))
    return tuple(layers)


def save_scaler(spark: SparkSession, scaler: Scaler, path: str) -> None:
    """Save a standalone scaler, replacing any previous one."""
    _publish_snapshot(
        spark,
        path,
        {"model_scaler": scaler_table(spark, scaler)},
        {"row_count": scaler.row_count},
    )


def load_scaler(spark: SparkSession, path: str) -> Scaler:
    """Load a scaler saved on its own or as part of a model."""
    return _read_scaler(spark, *_resolve_latest_snapshot(spark, path))


def save_model(spark: SparkSession, model: Classifier, path: str) -> None:
    """Save the scaler, feature order, network and optional labeller as one snapshot, replacing any previous model."""
    tables = {
        "model_scaler": scaler_table(spark, model.scaler),
        "model_layers": layer_table(spark, model.layers),
    }
    labeller = model.labeller.to_document() if model.labeller else None
    _publish_snapshot(
        spark, path, tables, {"row_count": model.scaler.row_count, "labeller": labeller}
    )


def load_model(spark: SparkSession, path: str) -> Classifier:
    """Load the latest model saved at `path`."""
    folder, commit = _resolve_latest_snapshot(spark, path)
    scaler, layers = run_concurrently(
        spark,
        [
            lambda: _read_scaler(spark, folder, commit),
            lambda: _read_layers(spark, folder),
        ],
    )
    return Classifier(
        scaler,
        layers,
        Labeller.from_document(commit["labeller"]) if commit.get("labeller") else None,
    )


def save_and_reload(spark: SparkSession, model: Classifier, path: str) -> Classifier:
    """Save a model and return the reloaded copy, after verifying that all parameters round-trip exactly."""
    save_model(spark, model, path)
    loaded = load_model(spark, path)

    def to_bytes(classifier: Classifier) -> list[dict[str, bytes]]:
        return [
            {name: tensor.tobytes() for name, tensor in layer.tensors().items()}
            for layer in classifier.layers
        ]

    if (loaded.scaler, loaded.labeller, to_bytes(loaded)) != (
        model.scaler,
        model.labeller,
        to_bytes(model),
    ):
        raise RuntimeError(f"the model at {path} differs from the one that was saved")
    return loaded


def model_summary(spark: SparkSession, model: Classifier) -> DataFrame:
    """Summarize the scaler and each layer: shape, trainable and frozen parameter counts, and sum of absolute values."""
    num_features = len(model.scaler.features)
    statistics = np.array(model.scaler.means + model.scaler.scales)
    rows = [
        (
            "scaler",
            0,
            num_features,
            num_features,
            0,
            statistics.size,
            np.abs(statistics).sum(),
        )
    ]
    for layer_no, layer in enumerate(model.layers, start=1):
        counts = [
            sum(map(np.size, layer.tensors(names).values()))
            for names in (TRAINABLE_TENSORS, FROZEN_TENSORS)
        ]
        abs_sum = sum(
            np.abs(tensor).sum(dtype=np.float64) for tensor in layer.tensors().values()
        )
        rows.append((layer.name, layer_no, layer.inputs, layer.units, *counts, abs_sum))
    base_schema = "layer_name string, layer_no int, inputs int, units int, trainable_count bigint, frozen_count bigint"
    return create_small_table(spark, rows, f"{base_schema}, abs_sum double")


def save_labeller(spark: SparkSession, labeller: Labeller, path: str) -> None:
    """Save a standalone labeller (medians and class thresholds), replacing any previous one."""
    Snapshots(spark, path).publish({"labeller": labeller.to_document()})


def load_labeller(spark: SparkSession, path: str) -> Labeller | None:
    """Load a labeller saved on its own or as part of a model, or return None if there is none."""
    document = (Snapshots(spark, path).latest() or {}).get("labeller")
    return Labeller.from_document(document) if document else None


def load_class_descriptions(spark: SparkSession, data_dir: str) -> tuple[str, ...]:
    """Load the descriptions from the `severity_classes` table, ordered by class index."""
    rows = collect_small(
        read_table(spark, data_dir, "severity_classes"), len(CLASS_NAMES), "classes"
    )
    descriptions = dict(
        zip(rows["class_index"].to_pylist(), rows["class_description"].to_pylist())
    )
    return tuple(descriptions[index] for index in range(len(CLASS_NAMES)))
