"""Score document quality from text and source site using hierarchical empirical Bayes.

A logistic classifier scores each text. Its probabilities, or the labels where available, are summed by path and
by host. Each host's rate of good documents is shrunk toward the corpus rate, and each path's toward its host rate,
using beta priors whose strengths are estimated from the between-group variance. A document's prior is the
leave-one-out rate of its path, which is updated with the classifier's likelihood ratio to give the posterior.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.llm.frames import (
    KEY,
    KEY_COLUMNS,
    Store,
    WorkerCachedModel,
    null_safe_join,
    select_keyed_texts,
    get_key_arrays,
    map_texts,
    deterministic_sample,
    work_tables,
)
from emberline.llm.logistic import fit_logistic
from emberline.llm.text_statistics import compute_text_statistics, normalize_counts
from emberline.llm.word_evidence import WordEvidence
from emberline.llm.words import TokenizedTexts
from emberline.support.workspace import materialize

# Clipping bounds for prior strengths (in documents) and rates.
PRIOR_STRENGTH_BOUNDS = (1.0, 1e6)
RATE_EPSILON = 1e-6


@dataclass(frozen=True)
class SiteSettings:
    """Scoring settings. The classifier trains on at most `sample_rows` labelled documents; priors use all documents.

    Classifier features are the text statistics and the `WordEvidence` of all words, hashed into `word_slots` buckets.
    """

    sample_rows: int = 20_000
    word_slots: int = 2**20
    standard_errors: float = 1.5
    min_posterior: float = 0.5
    seed: int = 42


@dataclass(frozen=True)
class DocumentClassifier:
    """Logistic regression on text statistics and word evidence; `base_rate` is the fraction of good training rows."""

    words: WordEvidence
    weights: np.ndarray
    intercept: float
    base_rate: float

    @classmethod
    def fit(cls, sample: DataFrame, settings: SiteSettings) -> DocumentClassifier:
        """Train on a materialized sample of bounded size containing the key columns, `text` and `good`."""
        word_evidence = WordEvidence.fit(
            sample, settings.word_slots, settings.standard_errors
        )

        def featurize_batch(batch: pa.RecordBatch) -> dict:
            features = _extract_features(
                batch["text"],
                word_evidence,
                batch["good"].to_numpy(zero_copy_only=False),
            )
            vectors = pa.FixedSizeListArray.from_arrays(
                features.ravel(), features.shape[1]
            ).cast(pa.list_(pa.float64()))
            return get_key_arrays(batch) | {"good": batch["good"], "features": vectors}

        rows = map_texts(
            sample,
            featurize_batch,
            f"{KEY_COLUMNS}, good boolean, features array<double>",
        ).toArrow()
        rows = rows.sort_by([(name, "ascending") for name in KEY])
        n_features = _extract_features(pa.array([""]), word_evidence).shape[1]
        features = (
            rows["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, n_features)
        )
        labels = rows["good"].to_numpy()
        return cls(
            word_evidence,
            *fit_logistic(features, labels),
            float(labels.sum() + 0.5) / (len(labels) + 1),
        )

    def log_odds(self, texts: pa.Array) -> np.ndarray:
        """Return the predicted log-odds that each text is good."""
        return (_extract_features(texts, self.words) * self.weights).sum(
            axis=1
        ) + self.intercept


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return a URL's lowercase host without "www." and its top-level directory, or nulls if it is malformed."""
    host = F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")
    return host, F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def site_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    settings: SiteSettings = SiteSettings(),
) -> DataFrame:
    """Score each row of `docs`, returning its key, host, path, p_document, p_host, p_path, p_good and kept.

    `labels` has one row (doc_id, good) per ID. p_document is the classifier probability, p_host and p_path are
    the smoothed leave-one-out rates, and p_good is the posterior. A document's own label is used for training and
    for the priors of other documents on its site, but does not override its posterior.

    A null host falls back to the corpus rate and a null path to the host rate. Null and blank texts are never kept
    and are excluded from training and priors. Without labels, all other texts get p_good 0.5 and are kept.
    Duplicate rows get identical scores and contribute to each other's priors.
    """
    texts = select_keyed_texts(
        docs, host.cast("string").alias("host"), path.cast("string").alias("path")
    )
    labels = labels.select("doc_id", "good")
    with work_tables(docs.sparkSession, "site-quality") as store:
        matched_labels = labels.join(texts.select("doc_id"), "doc_id", "left_semi")
        sampled_labels = F.broadcast(
            store(
                deterministic_sample(
                    matched_labels, settings.sample_rows, settings.seed, "doc_id"
                )
            )
        )
        non_blank = texts.join(sampled_labels, "doc_id").filter(
            F.col("text").rlike(r"\S")
        )
        # Deduplicate by ID so that duplicate IDs cannot push the sample over its size limit.
        deduplicated = non_blank.groupBy("doc_id", "good").agg(
            F.min(F.struct("digest", "text")).alias("row")
        )
        classifier = DocumentClassifier.fit(
            store(deduplicated.select("doc_id", "good", "row.*")), settings
        )
        scored = _score_documents(texts, classifier).join(labels, "doc_id", "left")
        outcome = F.when(
            F.col("has_words"),
            F.coalesce(F.col("good").cast("double"), _sigmoid(F.col("log_odds"))),
        )
        evidence = store(scored.withColumn("outcome", outcome))
        return materialize(
            _compute_posteriors(evidence, classifier.base_rate, settings, store),
            "site-quality",
        )


def estimate_prior_strength(groups: DataFrame, variance: float) -> float:
    """Estimate the beta prior strength, in documents, from rows (n, total, expected) by the method of moments.

    A group's squared residual is modelled as sampling variance, `variance / n`, plus between-group variance.
    """
    residual = F.col("total") / F.col("n") - F.col("expected")
    excess, weight = (
        groups.filter("n > 1")
        .agg(F.sum(F.col("n") * residual * residual - variance), F.sum(F.col("n") - 1))
        .first()
    )
    between_variance = excess / weight if weight else 0.0
    strength = variance / between_variance - 1 if between_variance > 0 else math.inf
    return min(max(strength, PRIOR_STRENGTH_BOUNDS[0]), PRIOR_STRENGTH_BOUNDS[1])


def _extract_features(
    texts: pa.Array, word_evidence: WordEvidence, labels: np.ndarray | None = None
) -> np.ndarray:
    counts = compute_text_statistics(TokenizedTexts(texts))
    ratios = normalize_counts(counts)
    n_words = counts["n_words"]
    return np.column_stack(
        [
            ratios,
            np.sqrt(ratios),
            np.log1p(n_words),
            1 / (1 + n_words),
            word_evidence.features(texts, labels),
        ]
    )


def _score_documents(texts: DataFrame, classifier: DocumentClassifier) -> DataFrame:
    cached_classifier = WorkerCachedModel(texts.sparkSession, classifier)

    def score_batch(batch: pa.RecordBatch) -> dict:
        passthrough = {
            name: batch[name] for name in (*KEY, "host", "path", "has_words")
        }
        return passthrough | {
            "log_odds": cached_classifier.value.log_odds(batch["text"])
        }

    schema = (
        f"{KEY_COLUMNS}, host string, path string, has_words boolean, log_odds double"
    )
    return map_texts(
        texts.withColumn("has_words", F.col("text").rlike(r"\S")), score_batch, schema
    )


def _compute_posteriors(
    evidence: DataFrame, base_rate: float, settings: SiteSettings, store: Store
) -> DataFrame:
    mean, variance = evidence.agg(F.avg("outcome"), F.var_pop("outcome")).first()
    mean, variance = (base_rate, 0.0) if mean is None else (mean, variance)
    aggregates = [
        F.count("outcome").alias("n"),
        F.coalesce(F.sum("outcome"), F.lit(0.0)).alias("total"),
    ]
    path_totals = store(
        evidence.filter(F.col("host").isNotNull())
        .groupBy("host", "path")
        .agg(*aggregates)
    )
    host_totals = store(
        path_totals.groupBy("host").agg(
            F.sum("n").alias("n_host"), F.sum("total").alias("total_host")
        )
    )

    host_groups = host_totals.select(
        F.col("n_host").alias("n"),
        F.col("total_host").alias("total"),
        F.lit(mean).alias("expected"),
    )
    host_strength = estimate_prior_strength(host_groups, variance)
    site_totals = path_totals.join(host_totals, "host")
    # Exclude each path from its host's rate; otherwise a host's only path would appear to match it perfectly.
    expected_rate = _smoothed_rate(
        F.col("total_host") - F.col("total"),
        F.col("n_host") - F.col("n"),
        F.lit(mean),
        host_strength,
    )
    eligible_paths = site_totals.filter(
        F.col("path").isNotNull() & (F.col("n") < F.col("n_host"))
    )
    path_strength = estimate_prior_strength(
        eligible_paths.withColumn("expected", expected_rate), variance
    )

    doc_outcome = F.coalesce("outcome", F.lit(0.0))
    doc_count = F.col("outcome").isNotNull().cast("int")
    p_host = F.coalesce(
        _smoothed_rate(
            F.col("total_host") - doc_outcome,
            F.col("n_host") - doc_count,
            F.lit(mean),
            host_strength,
        ),
        F.lit(mean),
    )
    path_rate = F.when(
        F.col("path").isNotNull(),
        _smoothed_rate(
            F.col("total") - doc_outcome, F.col("n") - doc_count, p_host, path_strength
        ),
    )
    p_path = F.coalesce(path_rate, p_host)
    p_good = _sigmoid(F.col("log_odds") - _logit(F.lit(base_rate)) + _logit(p_path))
    return null_safe_join(evidence, site_totals, ["host", "path"], "left").select(
        *KEY,
        "host",
        "path",
        _sigmoid(F.col("log_odds")).alias("p_document"),
        p_host.alias("p_host"),
        p_path.alias("p_path"),
        p_good.alias("p_good"),
        (F.col("has_words") & (p_good >= settings.min_posterior)).alias("kept"),
    )


def _smoothed_rate(
    total: Column, n: Column, prior_mean: Column, strength: float
) -> Column:
    return (total + strength * prior_mean) / (n + strength)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _logit(rate: Column) -> Column:
    clipped = F.least(F.greatest(rate, F.lit(RATE_EPSILON)), F.lit(1 - RATE_EPSILON))
    return F.log(clipped / (1 - clipped))
