"""Filter low-quality documents using two fixed rules and an isolation forest over text statistics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.llm.frames import (
    KEY,
    KEY_COLUMNS,
    join_by_key,
    broadcast_if_small,
    select_keyed_texts,
    get_key_arrays,
    map_texts,
    deterministic_sample,
)
from emberline.llm.isolation_forest import IsolationForest
from emberline.llm.labels import find_min_cost_threshold, score_histogram
from emberline.llm.text_statistics import (
    STATISTICS,
    compute_text_statistics,
    normalize_counts,
)
from emberline.llm.words import TokenizedTexts
from emberline.support.workspace import materialize


@dataclass(frozen=True)
class RuleSettings:
    """Quality filter settings.

    `sample_rows` caps the labelled rows used to train the forest. Threshold calibration uses all of them.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    n_trees: int = 100
    tree_rows: int = 256
    sample_rows: int = 20_000
    seed: int = 42

    def base_failed(self) -> Column:
        """Return a predicate that is true for texts that are too short or too repetitive."""
        is_repetitive = 100 * F.col("n_repeat_words") > self.max_repeat_percent * F.col(
            "n_words"
        )
        return (F.col("n_words") < self.min_words) | is_repetitive


@dataclass(frozen=True)
class QualityRules:
    """A fitted isolation forest and its anomaly threshold.

    Documents scoring at or above `threshold` are rejected. None disables score-based rejection.
    """

    settings: RuleSettings
    forest: IsolationForest
    threshold: float | None

    @classmethod
    def fit(
        cls,
        stats_df: DataFrame,
        labels: DataFrame,
        settings: RuleSettings = RuleSettings(),
    ) -> QualityRules:
        """Fit on the `rule_statistics` of documents that pass the fixed rules and have a row in `labels`.

        `labels` has one row (doc_id, good) per id. The threshold minimizes misclassifications on those documents.
        """
        labelled_df = stats_df.filter(~settings.base_failed()).join(
            labels.select("doc_id", "good"), "doc_id"
        )
        sample = deterministic_sample(
            labelled_df, settings.sample_rows, settings.seed, *KEY
        ).toArrow()
        features = _extract_features(
            {name: sample[name].to_numpy() for name in STATISTICS}
        )
        is_good = sample["good"].to_numpy()
        forest = IsolationForest.fit(
            features, is_good, settings.n_trees, settings.tree_rows, settings.seed
        )
        histogram = score_histogram(labelled_df, _anomaly_score(forest), ~F.col("good"))
        return cls(settings, forest, find_min_cost_threshold(*histogram))

    def transform(self, stats_df: DataFrame) -> DataFrame:
        """Add the base_failed, anomaly_score and kept columns to the output of `rule_statistics`."""
        scored_df = stats_df.withColumns(
            {
                "base_failed": self.settings.base_failed(),
                "anomaly_score": _anomaly_score(self.forest),
            }
        )
        is_inlier = (
            F.lit(True)
            if self.threshold is None
            else F.col("anomaly_score") < self.threshold
        )
        return scored_df.withColumn("kept", ~F.col("base_failed") & is_inlier)


def rule_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's key and its `compute_text_statistics` counts. All counts are 0 for null or empty text."""

    def compute_batch_statistics(batch: pa.RecordBatch) -> dict:
        return get_key_arrays(batch) | compute_text_statistics(
            TokenizedTexts(batch["text"])
        )

    return map_texts(
        select_keyed_texts(docs),
        compute_batch_statistics,
        ", ".join([KEY_COLUMNS, *(f"{name} long" for name in STATISTICS)]),
    )


def evaluate_documents(
    docs: DataFrame, labels: DataFrame, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Return the key, statistics, base_failed, anomaly_score and kept for each row of `docs`.

    Texts are read once and never shuffled. Null and empty texts fail the minimum word count. Unless the labels
    include both good and bad documents, no threshold is set and only the fixed rules apply. A score equal to the
    threshold is rejected. Duplicate rows get the same result, and each one counts toward calibration.
    """
    stats_df = materialize(rule_statistics(docs), "rule-statistics")
    return QualityRules.fit(stats_df, labels, settings).transform(stats_df)


def drop_rejected(
    docs: DataFrame, labels: DataFrame, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Return the rows of `docs` that `evaluate_documents` keeps, preserving all columns."""
    rejected_keys = (
        evaluate_documents(docs, labels, settings)
        .filter(~F.col("kept"))
        .select(*KEY)
        .distinct()
    )
    return join_by_key(
        docs, broadcast_if_small(materialize(rejected_keys, "rejected")), "left_anti"
    )


def _extract_features(counts: dict[str, np.ndarray]) -> np.ndarray:
    # The square root compresses extreme outliers, which would otherwise stretch the feature ranges
    # and make moderately low-quality text hard to separate from clean text.
    return np.sqrt(normalize_counts(counts))


def _anomaly_score(forest: IsolationForest) -> Column:
    @F.arrow_udf("double")
    def anomaly_score(*columns: pa.Array) -> pa.Array:
        counts = {name: np.asarray(column) for name, column in zip(STATISTICS, columns)}
        return pa.array(forest.scores(_extract_features(counts)))

    return anomaly_score(*STATISTICS)
