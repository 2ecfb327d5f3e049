"""Detect and redact PII, using fixed rules for unambiguous cases and boosted trees for the rest.

High-recall patterns generate candidate spans, which often overlap. The trees score each candidate from its format
and surrounding words. A candidate is accepted if it exceeds the threshold for its kind, calibrated on held-out
examples, and does not overlap a higher-scoring accepted candidate.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.boosting import BoostedTrees
from emberline.llm.frames import select_keyed_texts, map_texts
from emberline.llm.labels import SCORE_BINS, find_min_cost_threshold
from emberline.llm.pii_candidates import KINDS, find_candidates, build_feature_matrix
from emberline.llm.pii_rules import find_rule_spans
from emberline.llm.spans import (
    Span,
    clean_examples,
    build_coverage_mask,
    scan_texts,
    collect_training_sample,
)

HOLDOUT_MODULUS = 3
DEFAULT_THRESHOLD = 0.5


@dataclass(frozen=True)
class PiiDetector:
    """A trained candidate classifier with a probability threshold for each kind of PII."""

    trees: BoostedTrees
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        sample_rows: int = 6000,
        false_positive_cost: float = 2.0,
        seed: int = 42,
    ) -> PiiDetector:
        """Train a detector on short passages with `text` and `spans` columns. Span kinds must be in `KINDS`.

        A third of the examples are held out, and all of those are used to calibrate the thresholds, with a false
        negative costing 1. The trees are fitted on at most `sample_rows` of the rest. The threshold defaults to 0.5
        for any kind that lacks either positive or negative candidates.
        """
        examples = clean_examples(examples)
        is_holdout = (
            F.pmod(F.xxhash64(F.lit(seed + 1), "text"), F.lit(HOLDOUT_MODULUS)) == 0
        )
        _, features, labels = _label_candidates(
            collect_training_sample(examples.filter(~is_holdout), sample_rows, seed)
        )
        trees = BoostedTrees.fit(features, labels)

        def score_batch(batch: pa.RecordBatch) -> dict:
            kinds, features, labels = _label_candidates(batch)
            score_bins = np.minimum(
                trees.probabilities(features) * SCORE_BINS, SCORE_BINS - 1
            ).astype(np.int64)
            return {"kind": kinds, "right": labels, "slot": score_bins}

        histograms = np.zeros((len(KINDS), 2, SCORE_BINS))
        scored = map_texts(
            examples.filter(is_holdout),
            score_batch,
            "kind long, right boolean, slot long",
        )
        for kind, label, score_bin, count in (
            scored.groupBy("kind", "right", "slot").count().collect()
        ):
            histograms[kind, int(label), score_bin] = count
        thresholds = (
            find_min_cost_threshold(*histogram, false_positive_cost)
            for histogram in histograms
        )
        return cls(
            trees,
            {
                kind: DEFAULT_THRESHOLD if threshold is None else threshold
                for kind, threshold in zip(KINDS, thresholds)
            },
        )

    def detect(self, texts: list[str]) -> list[list[Span]]:
        """Return the PII spans of each text, sorted by kind (in `KINDS` order) and then by start."""
        spans_by_text = [find_rule_spans(text) for text in texts]
        candidates = [
            (text_index, span)
            for text_index, text in enumerate(texts)
            for span in find_candidates(text)
        ]
        probabilities = self.trees.probabilities(
            build_feature_matrix(
                (texts[text_index], span) for text_index, span in candidates
            )
        )
        coverage_masks: dict[int, tuple[bytearray, bytearray]] = {}
        for index in np.argsort(-probabilities, kind="stable"):
            text_index, span = candidates[index]
            if probabilities[index] <= self.thresholds[span.kind]:
                continue
            if text_index not in coverage_masks:
                coverage_masks[text_index] = build_coverage_mask(
                    len(texts[text_index]), spans_by_text[text_index]
                ), bytearray(len(texts[text_index]))
            (rule_mask, accepted_mask), span_slice = coverage_masks[text_index], slice(
                span.start, span.end
            )
            if not any(accepted_mask[span_slice]):
                accepted_mask[span_slice] = b"\1" * (span.end - span.start)
                if not all(rule_mask[span_slice]):
                    spans_by_text[text_index].append(span)
        return [
            sorted(spans, key=lambda span: (KINDS.index(span.kind), span.start))
            for spans in spans_by_text
        ]


def detect_pii(
    docs: DataFrame, detector: PiiDetector, redact: bool = False
) -> DataFrame:
    """Return each row's key and `spans` (kind, start, end, by_rule), plus the `redacted` text if `redact` is set.

    Offsets are in code points, end exclusive. The result includes all rule matches and any accepted candidates they
    do not fully cover. Ties between overlapping candidates are broken by kind name, then start.
    Null and empty texts have no spans. Rows are processed independently, with no shuffle.
    """
    return scan_texts(
        select_keyed_texts(docs),
        lambda batch: detector.detect(batch["text"].to_pylist()),
        redact,
    )


def _label_candidates(
    examples: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each candidate's kind, features and label. The label is true if it exactly matches an annotated span."""
    candidates, labels = [], []
    for text, spans in zip(examples["text"].to_pylist(), examples["spans"].to_pylist()):
        true_spans = {(span["kind"], span["start"], span["end"]) for span in spans}
        for span in find_candidates(text):
            candidates.append((text, span))
            labels.append(span[:3] in true_spans)
    kinds = np.array([KINDS.index(span.kind) for _, span in candidates], np.int64)
    return kinds, build_feature_matrix(candidates), np.array(labels, bool)
