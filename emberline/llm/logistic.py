"""Logistic regression for samples that fit in memory."""

from __future__ import annotations

import numpy as np

NEWTON_STEPS = 40


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflowing on large magnitudes."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float = 1.0
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression by Newton's method, with an L2 `penalty` on standardized features.

    Returns the weights and intercept on the original feature scale, or zeros for empty input.
    """
    if not len(features):
        return np.zeros(features.shape[1]), 0.0
    means = features.mean(axis=0)
    scales = features.std(axis=0)
    scales[scales < 1e-9] = 1
    design = np.column_stack([(features - means) / scales, np.ones(len(features))])
    weights = np.zeros(design.shape[1])

    def loss(weights: np.ndarray) -> float:
        log_odds = design @ weights
        return (
            np.logaddexp(0, log_odds) - labels * log_odds
        ).sum() + penalty * weights @ weights / 2

    for _ in range(NEWTON_STEPS):
        probabilities = sigmoid(design @ weights)
        gradient = design.T @ (probabilities - labels) + penalty * weights
        hessian = (
            design.T * (probabilities * (1 - probabilities))
        ) @ design + penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights) and np.abs(step).max() > 1e-8:
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights[:-1] / scales, float(
        weights[-1] - (weights[:-1] * means / scales).sum()
    )
