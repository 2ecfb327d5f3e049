"""Shuffle-free model scoring for batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions import sql
from emberline.functions.classes import (
    confidence,
    decode,
    argmax_class,
    probability_columns,
)
from emberline.operators.labelling import Labeller
from emberline.operators.network import Layer, class_probabilities
from emberline.operators.scaling import Scaler
from emberline.schema import CLASS_NAMES, FEATURES

# The weights are sent to every scoring task, so cap their size at 64 MB.
MAX_WEIGHTS = 2**24


class MissingColumnsError(ValueError):
    """Raised when a DataFrame lacks features required for scoring; `columns` lists all of the missing ones."""

    def __init__(self, columns: Sequence[str]):
        super().__init__(f"missing columns: {', '.join(columns)}")
        self.columns = list(columns)


def require_columns(df: DataFrame, columns: Sequence[str] = FEATURES) -> None:
    """Raise MissingColumnsError if `df` lacks any of `columns`. Column order and extra columns are ignored."""
    present = set(df.columns)
    if missing := [column for column in columns if column not in present]:
        raise MissingColumnsError(missing)


@dataclass(frozen=True, eq=False)
class Classifier:
    """A scaler and neural network, optionally with the medians and thresholds used to generate the labels."""

    scaler: Scaler
    layers: tuple[Layer, ...]
    labeller: Labeller | None = None

    def __post_init__(self) -> None:
        output_dims = [
            len(self.scaler.features),
            *(layer.units for layer in self.layers),
        ]
        if (
            not self.layers
            or [layer.inputs for layer in self.layers] != output_dims[:-1]
        ):
            raise ValueError(
                "each layer must have as many inputs as the scaler or layer before it has outputs"
            )
        if sum(layer.kernel.size for layer in self.layers) > MAX_WEIGHTS:
            raise ValueError(
                f"a network of more than {MAX_WEIGHTS} weights is too large to send to every task"
            )

    def probabilities(self, input_exprs: Sequence[str] | None = None) -> Column:
        """Return an array of class probabilities computed in double precision, or null if any input is missing.

        `input_exprs` are optional SQL expressions to use instead of the feature columns.
        """
        layers = self.layers
        means = np.array(self.scaler.means)
        scales = np.array(self.scaler.scales)

        @F.arrow_udf("array<double>")
        def classify(batch: pa.Array) -> pa.Array:
            values = (
                batch.flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(batch), len(means))
            )
            is_valid = np.isfinite(values).all(axis=1)
            probs = class_probabilities(layers, (values[is_valid] - means) / scales)
            offsets = np.concatenate([[0], np.cumsum(is_valid)]) * probs.shape[1]
            return pa.ListArray.from_arrays(
                offsets.astype(np.int32), probs.ravel(), mask=pa.array(~is_valid)
            )

        expressions = input_exprs or map(sql.identifier, self.scaler.features)
        # Marked nondeterministic only to stop Catalyst from inlining the UDF into filters and running inference twice.
        return classify.asNondeterministic()(
            F.expr(sql.array(f"double({expression})" for expression in expressions))
        )

    def transform(self, df: DataFrame, fill_gaps: bool = False) -> DataFrame:
        """Add `probabilities`, `predicted_index` and `confidence`, resolving features by column name.

        Rows with missing features are kept with null predictions. With `fill_gaps`, missing values are imputed with
        the model's medians. This suits raw weather data, but not user files, where they may indicate malformed input.
        """
        require_columns(df, self.scaler.features)
        input_exprs = None
        if fill_gaps:
            if self.labeller is None:
                raise ValueError("this model holds no medians to fill gaps with")
            medians = self.labeller.imputer.medians
            input_exprs = [
                sql.finite_or_default(
                    sql.identifier(feature),
                    sql.double(medians[feature]) if feature in medians else "NULL",
                )
                for feature in self.scaler.features
            ]
        return df.withColumn(
            "probabilities", self.probabilities(input_exprs)
        ).withColumns(
            {
                "predicted_index": argmax_class("probabilities"),
                "confidence": confidence("probabilities"),
            }
        )


def prediction_columns(
    descriptions: Sequence[str], class_names: Sequence[str] = CLASS_NAMES
) -> list[Column]:
    """Return the user-facing columns: `predicted_class`, `class_description` and one probability per class."""
    return [
        decode("predicted_index", class_names).alias("predicted_class"),
        decode("predicted_index", descriptions).alias("class_description"),
        *probability_columns("probabilities", class_names),
    ]


def score_table(
    df: DataFrame,
    model: Classifier,
    descriptions: Sequence[str],
    input_exprs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Score `df` and append the `prediction_columns`, leaving the input columns unchanged.

    `input_exprs` maps feature names to SQL expressions that the model reads instead of the raw columns.
    """
    require_columns(df, model.scaler.features)
    feature_exprs = [
        f"{(input_exprs or {}).get(feature, sql.identifier(feature))} AS {sql.identifier(feature)}"
        for feature in model.scaler.features
    ]
    # Nest the input in a struct to avoid name collisions with model output columns such as "confidence".
    nested = df.selectExpr("struct(*) AS _input", *feature_exprs)
    return model.transform(nested).select("_input.*", *prediction_columns(descriptions))


def probabilities_by_class(
    scored: DataFrame, passthrough_columns: Sequence[str], descriptions: Sequence[str]
) -> DataFrame:
    """Explode each scored row into one row per class, with display labels and a flag for the predicted class."""
    exploded = scored.select(
        *passthrough_columns,
        "predicted_index",
        F.posexplode("probabilities").alias("class_index", "probability"),
    )
    return exploded.select(
        *passthrough_columns,
        "class_index",
        decode("class_index").alias("class_name"),
        decode("class_index", descriptions).alias("class_description"),
        "probability",
        (F.col("class_index") == F.col("predicted_index")).alias("is_predicted"),
    )
