"""Word-level log-odds features for text classification, with no cap on the number of informative words.

Every word and stem is hashed to a bucket of one wide vector. A bucket's weight is the log odds ratio of the label among
the labelled documents that contain it, shrunk by its standard error (Breiman's non-negative garrote, 1995). The many
buckets that differ only by chance get zero weight, while every statistically significant bucket contributes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.frames import map_texts
from emberline.llm.words import ALPHANUMERIC, TokenizedTexts, hash_spans, run_starts

# Longer words are also hashed by prefixes of these byte lengths, so rare forms of a word share statistics.
STEM_BYTES = (6, 8)

_BAD, _GOOD, _UNSEEN = range(3)


@dataclass(frozen=True)
class WordEvidence:
    """Hash bucket weights for negative (bad) training texts, positive (good) training texts and unseen texts.

    Training texts use leave-one-out counts; otherwise their rarest words would leak the label.
    """

    weights: np.ndarray

    @classmethod
    def fit(
        cls, sample_df: DataFrame, n_buckets: int, z_threshold: float
    ) -> WordEvidence:
        """Fit on `text` and `good`. Log odds ratios within `z_threshold` standard errors of zero get zero weight."""

        def count_documents(batch: pa.RecordBatch) -> dict:
            text_indices, buckets = _deduplicate_slots(
                *_hash_to_slots(batch["text"], n_buckets)
            )
            labels = batch["good"].to_numpy(zero_copy_only=False)[text_indices]
            cells, counts = np.unique(labels * n_buckets + buckets, return_counts=True)
            return {"cell": cells, "n": counts}

        partial_counts_df = map_texts(
            sample_df.select("text", "good"),
            count_documents,
            "cell long, n long",
            2 * 2**20,
        )
        totals = partial_counts_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        doc_freqs = np.bincount(
            totals["cell"].to_numpy(), totals["n"].to_numpy(), 2 * n_buckets
        ).reshape(2, n_buckets)
        class_sizes = np.array(
            sample_df.agg(F.count_if(~F.col("good")), F.count_if("good")).first()
        )[:, None]
        leave_one_out_freqs = (
            np.maximum(doc_freqs - held_out[:, None], 0) for held_out in np.eye(3, 2)
        )
        return cls(
            np.array(
                [
                    _shrunken_log_odds(freqs, class_sizes, z_threshold)
                    for freqs in leave_one_out_freqs
                ]
            )
        )

    def features(self, texts: pa.Array, labels: np.ndarray | None = None) -> np.ndarray:
        """Aggregate each text's positive and negative weights into features. Pass `labels` for texts used in `fit`."""
        text_indices, buckets = _hash_to_slots(texts, self.weights.shape[1])
        weight_rows = (
            np.full(len(texts), _UNSEEN)
            if labels is None
            else np.where(labels, _GOOD, _BAD)
        )
        is_nonzero = self.weights[weight_rows[text_indices], buckets] != 0
        text_indices, buckets = _deduplicate_slots(
            text_indices[is_nonzero], buckets[is_nonzero]
        )
        weights = self.weights[weight_rows[text_indices], buckets].astype(np.float64)
        # Sums of squares distinguish a few strongly weighted words from many weakly weighted ones.
        sums = [
            np.bincount(text_indices, magnitudes**power, len(texts))
            for magnitudes in _split_by_sign(weights)
            for power in (1, 2)
        ]
        return np.log1p(np.column_stack(sums))


def _hash_to_slots(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every word and stem."""
    words = TokenizedTexts(texts, ALPHANUMERIC, lower=True)
    text_indices = [words.text_of]
    hashes = [words.hashes]
    for stem_length in STEM_BYTES:
        long_words = np.flatnonzero(words.ends - words.starts > stem_length)
        text_indices.append(words.text_of[long_words])
        hashes.append(
            hash_spans(
                words.content,
                words.starts[long_words],
                words.starts[long_words] + stem_length,
            )
        )
    return np.concatenate(text_indices), (np.concatenate(hashes) % n_buckets).astype(
        np.int64
    )


def _deduplicate_slots(
    text_indices: np.ndarray, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(text_indices << 32 | buckets)
    return np.divmod(pairs[run_starts(pairs)], 2**32)


def _split_by_sign(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.maximum(weights, 0), np.maximum(-weights, 0)


def _shrunken_log_odds(
    doc_freqs: np.ndarray, class_sizes: np.ndarray, z_threshold: float
) -> np.ndarray:
    """Compute each bucket's shrunken log odds ratio from per-class document frequencies and class sizes."""
    present = doc_freqs + 0.5
    absent = class_sizes - doc_freqs + 0.5
    log_odds = np.log(present / absent)
    log_odds_ratio = log_odds[_GOOD] - log_odds[_BAD]
    variance = (1 / present + 1 / absent).sum(axis=0)
    shrinkage_factor = np.maximum(
        1 - z_threshold**2 * variance / np.maximum(log_odds_ratio**2, 1e-12), 0
    )
    return (log_odds_ratio * shrinkage_factor * doc_freqs.any(axis=0)).astype(
        np.float32
    )
