"""Baseline model tests: logistic regression against Newton's method, random forest against held-out data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberline.learning.baselines import fit_logistic
from emberline.operators.network import softmax
from emberline.schema import FEATURES, LABEL, SPLIT
from emberline.sources.tables import read_table
from tests.support import rows


def compute_optimal_probabilities(splits):
    """Fit L2-regularized logistic regression with Newton's method and return class probabilities for all rows."""
    is_train = (splits[SPLIT] == "train").to_numpy()
    values = splits[list(FEATURES)].to_numpy()
    scales = np.where(
        np.ptp(values[is_train], axis=0) > 0, values[is_train].std(axis=0), 1
    )
    inputs = np.column_stack(
        [(values - values[is_train].mean(axis=0)) / scales, np.ones(len(values))]
    )
    train_classes = np.unique(splits[LABEL][is_train])
    x = inputs[is_train]
    y_one_hot = splits[LABEL].to_numpy()[is_train, None] == train_classes
    penalty = np.repeat([0.001] * len(FEATURES) + [0], len(train_classes))
    weights = np.zeros((inputs.shape[1], len(train_classes)))
    for _ in range(30):
        p = softmax(x @ weights)
        gradient = (x.T @ (p - y_one_hot) / len(x)).ravel() + penalty * weights.ravel()
        curvature = p[:, :, None] * (np.eye(len(train_classes)) - p[:, None, :])
        hessian = np.einsum("ni,nj,nab->iajb", x, x, curvature, optimize=True).reshape(
            weights.size, -1
        ) / len(x)
        weights -= np.linalg.lstsq(hessian + np.diag(penalty), gradient)[0].reshape(
            weights.shape
        )
    probabilities = np.zeros((len(inputs), 7))
    probabilities[:, train_classes] = softmax(inputs @ weights)
    return probabilities


def test_single_class_logistic_model_predicts_with_full_confidence(spark, small_dir):
    splits = read_table(spark, small_dir, "fire_splits")
    model = fit_logistic(splits.filter(F.col(LABEL) == 4))
    assert rows(
        model.transform(splits).select("predicted_index", "confidence").distinct()
    ) == [(4, 1.0)]
