"""Resolve manual document labels and use them to calibrate decision thresholds."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCORE_BINS = 1000


def resolve_labels(labels: DataFrame, is_good: Column) -> DataFrame:
    """Return one (doc_id, good) row per labelled id, ignoring nulls; a document is good only if all its labels are."""
    typed_labels = labels.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        is_good.cast("boolean").alias("good"),
    )
    return typed_labels.dropna().groupBy("doc_id").agg(F.bool_and("good").alias("good"))


def score_histogram(
    scored_df: DataFrame, score: Column, is_positive: Column
) -> tuple[np.ndarray, np.ndarray]:
    """Return score histograms for the negative and positive rows, each with `SCORE_BINS` bins from 0 to 1."""
    score_bin = F.least(F.floor(score * SCORE_BINS), F.lit(SCORE_BINS - 1))
    counts = np.zeros((2, SCORE_BINS))
    for label, bin_index, n in (
        scored_df.groupBy(is_positive.alias("positive"), score_bin.alias("slot"))
        .count()
        .collect()
    ):
        counts[int(label), bin_index] = n
    return counts[0], counts[1]


def find_min_cost_threshold(
    negatives: np.ndarray, positives: np.ndarray, false_positive_cost: float = 1.0
) -> float | None:
    """Return the score threshold that minimizes misclassification cost, where a false negative costs 1.

    Scores at or above the threshold are classified as positive. If several thresholds tie, the middle one is used.
    Returns None unless the histograms contain both classes.
    """
    if not negatives.any() or not positives.any():
        return None
    count_below = lambda counts: np.concatenate([[0], np.cumsum(counts)])
    cost = count_below(positives) + false_positive_cost * (
        negatives.sum() - count_below(negatives)
    )
    min_cost_indices = np.flatnonzero(cost == cost.min())
    return float(min_cost_indices[len(min_cost_indices) // 2]) / SCORE_BINS
