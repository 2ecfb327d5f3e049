"""Test cross-entropy difference scoring against pure-Python reference n-gram models."""

import math
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from emberline.llm import lm_scoring
from emberline.llm.lm_scoring import ModelSettings, cross_entropy_difference
from tests.llm.corpus import (
    documents,
    generate_words,
    make_edge_case_rows,
    plain_words,
    generate_text,
)
from tests.support import rows


def compute_expected_scores(texts, is_target, settings):
    frequencies = Counter(word for _, text in texts for word in plain_words(text))
    vocabulary = {
        word for word, count in frequencies.items() if count >= settings.min_count
    }
    vocab_size = len(vocabulary) + 2
    padding = ["<start>"] * (settings.order - 1)

    def extract_ngrams(text):
        words = [
            word if word in vocabulary else "<unknown>" for word in plain_words(text)
        ]
        tokens = [*padding, *words, "<end>"] if words else []
        return [
            [tuple(tokens[i - lookback : i + 1]) for lookback in range(settings.order)]
            for i in range(len(padding), len(tokens))
        ]

    def count_ngrams(records):
        all_ngrams = [
            ngram
            for _, text in records
            for token_ngrams in extract_ngrams(text)
            for ngram in token_ngrams
        ]
        return Counter(all_ngrams), Counter(ngram[:-1] for ngram in all_ngrams)

    models = [
        count_ngrams([row for row in texts if is_target(row[0])]),
        count_ngrams(texts),
    ]
    for doc_id, text in texts:
        doc_ngram_counts, doc_history_counts = count_ngrams([(doc_id, text)])
        losses = []
        for (ngram_counts, history_counts), in_training_set in zip(
            models, (is_target(doc_id), True)
        ):
            scale = models[0][1][()] / max(history_counts[()], 1)
            token_losses = []
            for token_ngrams in extract_ngrams(text):
                probability = 1 / vocab_size
                for ngram, weight in zip(
                    token_ngrams, [vocab_size, *[settings.prior] * settings.order]
                ):
                    ngram_count = (
                        ngram_counts[ngram] - in_training_set * doc_ngram_counts[ngram]
                    )
                    history_count = (
                        history_counts[ngram[:-1]]
                        - in_training_set * doc_history_counts[ngram[:-1]]
                    )
                    probability = (scale * ngram_count + weight * probability) / (
                        scale * history_count + weight
                    )
                token_losses.append(-math.log2(probability))
            losses.append(
                sum(token_losses) / len(token_losses) if token_losses else None
            )
        yield doc_id, len(extract_ngrams(text)), *losses


def assert_scores(docs_df, texts, settings):
    scored_df = cross_entropy_difference(docs_df, F.col("doc_id") % 3 == 0, settings)
    expected_rows = compute_expected_scores(
        texts, lambda doc_id: doc_id is not None and doc_id % 3 == 0, settings
    )
    sort_key = lambda row: (repr(row[0]), row[1])
    actual_rows = rows(
        scored_df.select("doc_id", "n_tokens", "target_bits", "background_bits")
    )
    for actual, expected in zip(
        sorted(actual_rows, key=sort_key),
        sorted(expected_rows, key=sort_key),
        strict=True,
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == (
            pytest.approx(expected[2:], rel=1e-9) if expected[1] else (None, None)
        )


@pytest.mark.parametrize("order", [1, 2, 3])
def test_losses_match_reference_models(spark, order, monkeypatch):
    monkeypatch.setattr(lm_scoring, "BLOCK_BYTES", 1500)
    monkeypatch.setattr(lm_scoring, "SHARD_NGRAMS", 700)
    rng = Random(order)
    words = generate_words(rng, 40)
    texts = [
        (doc_id, " ".join(rng.choices(words[doc_id % 3 * 8 :], k=rng.randint(1, 60))))
        for doc_id in range(90)
    ]
    assert_scores(documents(spark, texts), texts, ModelSettings(order=order, prior=5))


def test_large_vocabulary_is_not_truncated(spark):
    words = [f"w{i}" for i in range(70_000)]
    texts = [(0, " ".join(words)), (3, " ".join(words)), (1, " ".join(words[::7]))]
    assert_scores(documents(spark, texts), texts, ModelSettings())


@pytest.mark.parametrize("min_count", [1, 2, 3])
def test_min_count_uses_corpus_wide_frequencies(spark, min_count):
    texts = [
        (0, "a b a c once"),
        (3, "b a d"),
        (1, "c x y x"),
        (2, "y x d lone"),
        (4, ""),
    ]
    assert_scores(
        documents(spark, texts, 5), texts, ModelSettings(order=5, min_count=min_count)
    )


def test_handles_edge_case_rows(spark):
    texts = make_edge_case_rows()
    assert_scores(documents(spark, texts), texts, ModelSettings())


def test_unlabelled_in_domain_documents_score_lowest(spark):
    rng = Random(9)
    vocabularies = [generate_words(rng, 300) for _ in range(2)]
    texts = [
        (doc_id, " ".join(rng.choices(vocabularies[doc_id % 2], k=80)))
        for doc_id in range(200)
    ]
    scored_df = cross_entropy_difference(
        documents(spark, texts), F.col("doc_id") % 4 == 0
    )
    scores = dict(rows(scored_df.filter("NOT in_target").select("doc_id", "score")))
    assert (
        max(score for doc_id, score in scores.items() if doc_id % 2 == 0)
        < 0
        < min(scores[doc_id] for doc_id in range(1, 200, 2))
    )


def test_handles_empty_input_and_empty_target(spark):
    assert cross_entropy_difference(documents(spark, []), F.lit(True)).count() == 0
    scored_df = cross_entropy_difference(
        documents(spark, [(1, generate_text(Random(1), 30)), (2, None)]),
        F.lit(None).cast("boolean"),
    )
    assert rows(scored_df.select("doc_id", "score")) == [(1, 0.0), (2, None)]
