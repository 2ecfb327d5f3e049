"""Spark MLlib baseline classifiers to compare with the neural network."""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions import sql
from emberline.functions.classes import confidence, argmax_class
from emberline.functions.draws import draw
from emberline.operators.keys import number_duplicates
from emberline.operators.network import Layer
from emberline.operators.scaling import Scaler
from emberline.operators.scoring import Classifier
from emberline.schema import CLASS_NAMES, FEATURES, LABEL, SEED
from emberline.support.small_tables import collect_small
from emberline.support.threads import run_concurrently

# A logit low enough to give its class a probability of 0.
_LOG_ZERO = -1e30

# Minimum partition count and target rows per partition for random forest training.
_FOREST_PARTITIONS = 8
_FOREST_PARTITION_ROWS = 2**21


def _label_with_metadata(index: Column, n_classes: int) -> Column:
    """Return a label column with the class count in its metadata, which saves MLlib a scan."""
    return index.cast("double").alias(
        "label", metadata={"ml_attr": {"type": "nominal", "num_vals": n_classes}}
    )


def fit_logistic(train_df: DataFrame, l2_reg: float = 0.0005) -> Classifier:
    """Fit multinomial logistic regression on standardized features and return it as a network with no hidden layers.

    Minimizes the mean cross-entropy plus `l2_reg` times the sum of squared coefficients. Classes absent from
    `train_df` are excluded from the fit because their intercepts would diverge to negative infinity.
    """
    scaler, labels = run_concurrently(
        train_df.sparkSession,
        [
            lambda: Scaler.fit(train_df),
            lambda: collect_small(
                train_df.select(LABEL).distinct(), len(CLASS_NAMES), "classes"
            ),
        ],
    )
    seen_classes = sorted(labels[LABEL].to_pylist())
    kernel = np.zeros((len(scaler.features), len(CLASS_NAMES)), np.float32)
    bias = np.full(len(CLASS_NAMES), _LOG_ZERO, np.float32)
    bias[seen_classes] = 0
    if len(seen_classes) > 1:
        examples_df = train_df.select(
            array_to_vector(scaler.packed("double")).alias("features"),
            _label_with_metadata(
                F.expr(f"array_position({sql.array(seen_classes)}, {LABEL}) - 1"),
                len(seen_classes),
            ),
        )
        # Double regParam because MLlib halves its L2 penalty term.
        estimator = LogisticRegression(
            family="multinomial",
            regParam=2 * l2_reg,
            standardization=False,
            maxIter=1000,
        )
        model = estimator.fit(examples_df)
        kernel[:, seen_classes] = model.coefficientMatrix.toArray().T
        bias[seen_classes] = model.interceptVector.toArray()
    return Classifier(scaler, (Layer("output", kernel, bias),))


def fit_forest(
    train_df: DataFrame, n_trees: int = 10, depth: int = 10, seed: int = SEED
) -> PipelineModel:
    """Fit a random forest on the unscaled features.

    Class boundaries depend on differences between features, which trees need many splits to approximate, so
    features are binned finely and every split considers all of them. MLlib samples per partition, so rows are
    first repartitioned and sorted by a hash of their values to make training deterministic.
    """
    forest = RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=depth,
        maxBins=64,
        featureSubsetStrategy="all",
        minInstancesPerNode=2,
        seed=seed,
    )
    numbered_df = number_duplicates(train_df.select(*FEATURES, LABEL))
    n_partitions = max(_FOREST_PARTITIONS, train_df.count() // _FOREST_PARTITION_ROWS)
    shuffle_key = draw(numbered_df.columns, seed, "forest")
    shuffled_df = numbered_df.repartition(
        n_partitions, shuffle_key
    ).sortWithinPartitions(shuffle_key)
    examples_df = shuffled_df.select(
        *FEATURES, _label_with_metadata(F.col(LABEL), len(CLASS_NAMES))
    )
    return Pipeline(
        stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), forest]
    ).fit(examples_df)


def predict_with_forest(forest: PipelineModel, df: DataFrame) -> DataFrame:
    """Score `df` with the forest, adding the same three columns as `Classifier.transform`."""
    scored_df = forest.transform(df).select(
        *df.columns, vector_to_array("probability").alias("probabilities")
    )
    return scored_df.withColumns(
        {
            "predicted_index": argmax_class("probabilities"),
            "confidence": confidence("probabilities"),
        }
    )
