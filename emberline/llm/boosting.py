"""Gradient-boosted trees (Friedman, 2001) for binary classification on integer features from 0 to 255."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from emberline.llm.logistic import sigmoid

N_VALUES = 256


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees in heap order. A row goes to the right child if its feature exceeds the split threshold."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 60,
        depth: int = 5,
        learning_rate: float = 0.3,
        l2_reg: float = 1.0,
    ) -> BoostedTrees:
        """Fit trees sequentially, growing each level-wise from gradient and Hessian histograms of the log loss."""
        n_features = samples.shape[1]
        n_bins = int(samples.max(initial=0)) + 1
        features = np.zeros((n_trees, 2**depth - 1), np.intp)
        thresholds = np.zeros(features.shape, np.intp)
        leaves = np.zeros((n_trees, 2**depth))
        feature_bins = samples + n_bins * np.arange(n_features)
        log_odds = np.zeros(len(samples))
        row_indices = np.arange(len(samples))
        leaf_gain = lambda neg_gradient, hessian: neg_gradient**2 / (hessian + l2_reg)
        for tree in range(n_trees):
            probabilities = sigmoid(log_odds)
            derivatives = (labels - probabilities, probabilities * (1 - probabilities))
            nodes = np.zeros(len(samples), np.intp)
            for level in range(depth):
                shape = (2**level, n_features, n_bins)
                histogram_indices = (
                    nodes[:, None] * n_features * n_bins + feature_bins
                ).ravel()
                left_sums = [
                    np.bincount(
                        histogram_indices, np.repeat(d, n_features), np.prod(shape)
                    )
                    .reshape(shape)
                    .cumsum(2)
                    for d in derivatives
                ]
                gains = leaf_gain(*left_sums) + leaf_gain(
                    *(sums[:, :, -1:] - sums for sums in left_sums)
                )
                feature, threshold = np.divmod(
                    gains.reshape(2**level, -1).argmax(axis=1), n_bins
                )
                level_slice = slice(2**level - 1, 2 ** (level + 1) - 1)
                features[tree, level_slice], thresholds[tree, level_slice] = (
                    feature,
                    threshold,
                )
                nodes = 2 * nodes + (
                    samples[row_indices, feature[nodes]] > threshold[nodes]
                )
            neg_gradient, hessian = (
                np.bincount(nodes, d, 2**depth) for d in derivatives
            )
            leaves[tree] = learning_rate * neg_gradient / (hessian + l2_reg)
            log_odds += leaves[tree, nodes]
        return cls(features, thresholds, leaves)

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each sample."""
        n_internal_nodes = self.cuts.shape[1]
        log_odds = np.zeros(len(samples))
        row_indices = np.arange(len(samples))
        for features, thresholds, leaves in zip(self.features, self.cuts, self.leaves):
            nodes = np.zeros(len(samples), np.intp)
            for _ in range(n_internal_nodes.bit_length()):
                nodes = (
                    2 * nodes
                    + 1
                    + (samples[row_indices, features[nodes]] > thresholds[nodes])
                )
            log_odds += leaves[nodes - n_internal_nodes]
        return sigmoid(log_odds)
