"""Isolation forest (Liu, Ting and Zhou, 2008): rows isolated by few random splits are scored as anomalies."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


def expected_depth(n_rows: int) -> float:
    """Return the expected number of random splits needed to isolate one of `n_rows` rows."""
    return 2 * sum(1 / k for k in range(2, n_rows + 1))


@dataclass(frozen=True)
class IsolationForest:
    """An ensemble of complete binary trees stored in heap order: node `i` has children `2i + 1` and `2i + 2`.

    A node that does not split has an infinite threshold, routing all its rows to one leaf that holds their path length.
    """

    features: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray
    typical_length: float

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        is_inlier: np.ndarray,
        n_trees: int,
        sample_size: int,
        seed: int,
    ) -> IsolationForest:
        """Fit each tree on a subsample of up to `sample_size` of the rows selected by `is_inlier`.

        Split thresholds are drawn from the range of all rows. This allows splits on features that are constant
        among the inliers, and prevents a dense cluster of anomalies from being scored as normal.
        """
        rng = np.random.default_rng(seed)
        inliers = rows[is_inlier]
        sample_size = min(sample_size, len(inliers))
        depth = math.ceil(math.log2(max(sample_size, 1)))
        features = np.zeros((n_trees, 2**depth - 1), np.intp)
        thresholds = np.full(features.shape, np.inf)
        path_lengths = np.zeros((n_trees, 2**depth))

        def grow_tree(
            tree: int,
            node: int,
            level: int,
            samples: np.ndarray,
            low: np.ndarray,
            high: np.ndarray,
        ) -> None:
            splittable_features = np.flatnonzero(low < high)
            if level == depth or len(samples) <= 1 or not len(splittable_features):
                path_lengths[tree, (node + 1) * 2 ** (depth - level) - 2**depth] = (
                    level + expected_depth(len(samples))
                )
                return
            feature = features[tree, node] = rng.choice(splittable_features)
            threshold = thresholds[tree, node] = rng.uniform(
                low[feature], high[feature]
            )
            feature_mask = np.arange(len(low)) == feature
            is_above = samples[:, feature] > threshold
            grow_tree(
                tree,
                2 * node + 1,
                level + 1,
                samples[~is_above],
                low,
                np.where(feature_mask, threshold, high),
            )
            grow_tree(
                tree,
                2 * node + 2,
                level + 1,
                samples[is_above],
                np.where(feature_mask, threshold, low),
                high,
            )

        for tree in range(n_trees if depth else 0):
            samples = inliers[rng.choice(len(inliers), sample_size, replace=False)]
            grow_tree(tree, 0, 0, samples, rows.min(axis=0), rows.max(axis=0))
        return cls(features, thresholds, path_lengths, expected_depth(sample_size))

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1, higher for shorter paths; all 0.5 if fitted on fewer than two rows."""
        if not self.typical_length:
            return np.full(len(rows), 0.5)
        n_internal_nodes = self.cuts.shape[1]
        total_path_length = np.zeros(len(rows))
        row_indices = np.arange(len(rows))
        for features, thresholds, path_lengths in zip(
            self.features, self.cuts, self.path_lengths
        ):
            nodes = np.zeros(len(rows), np.intp)
            for _ in range(n_internal_nodes.bit_length()):
                nodes = (
                    2 * nodes
                    + 1
                    + (rows[row_indices, features[nodes]] > thresholds[nodes])
                )
            total_path_length += path_lengths[nodes - n_internal_nodes]
        return 2 ** (-total_path_length / len(self.cuts) / self.typical_length)
