"""Tests that the sparse source divergences match a dense reference computed with exact Python integers."""

import re
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from emberline.llm import source_divergence as operator
from emberline.llm.source_divergence import (
    DivergenceSettings,
    deduplicate_texts,
    source_divergence,
)
from emberline.support.small_tables import create_small_table
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    lowercase_ascii,
    make_edge_case_rows,
    sort_rows,
    generate_text,
)
from tests.support import rows

DOCUMENT_SCHEMA = "lang string, source string, text string"


def compute_expected_divergences(docs, settings=DivergenceSettings()):
    def compute_scaled_frequencies(counts, vocab):
        total = sum(counts[term] + settings.smoothing for term in vocab)
        return {
            term: 1 + settings.scale * (counts[term] + settings.smoothing) // total
            for term in vocab
        }

    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    expected = []
    for lang, source, text in docs:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowercase_ascii(text))
        term_counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))
    for lang, source_counts in term_counts.items():
        vocab = [
            term for term, n in doc_freqs[lang].items() if n >= settings.min_documents
        ]
        source_freqs = {
            name: compute_scaled_frequencies(source_counts[name], vocab)
            for name in source_counts
        }
        lang_freqs = compute_scaled_frequencies(
            sum(source_counts.values(), Counter()), vocab
        )
        for source, p in source_freqs.items():
            pairs = {
                name: sum((p[t] - q[t]) ** 2 // q[t] for t in vocab)
                for name, q in source_freqs.items()
                if name != source
            }
            terms = {
                t: (p[t] - lang_freqs[t]) ** 2 // lang_freqs[t]
                for t in vocab
                if source_counts[source][t] and p[t] > lang_freqs[t]
            }
            for part, scores, limit in (
                ("pair", pairs, None),
                ("term", terms, settings.top_terms),
            ):
                ranked_items = sorted(
                    scores, key=lambda item: (-scores[item], item.encode())
                )[:limit]
                expected += [
                    (lang, source, part, item, scores[item], rank)
                    for rank, item in enumerate(ranked_items, 1)
                ]
    return sort_rows(expected)


def corpus(spark, docs, n_partitions=3):
    extra_columns = dict.fromkeys(
        (
            *CONFLICTING_COLUMN_NAMES,
            "n",
            "term",
            "item",
            "value",
            "rank",
            "copies",
            "uses",
        ),
        F.lit("own"),
    )
    return (
        create_small_table(spark, docs, DOCUMENT_SCHEMA)
        .repartition(n_partitions)
        .withColumns(extra_columns)
    )


@pytest.mark.parametrize(
    ("settings", "held_counts"),
    [(DivergenceSettings(), 10**6), (DivergenceSettings(2, 3, 10**5, top_terms=7), 1)],
)
def test_divergences_match_reference_with_edge_cases_duplicates_and_ties(
    spark, monkeypatch, settings, held_counts
):
    monkeypatch.setattr(operator, "_HELD_COUNTS", held_counts)
    rng = Random(11)
    texts = [generate_text(rng, rng.randint(1, 90)) for _ in range(40)] + [
        text for _, text in make_edge_case_rows()
    ]
    langs = ["en", "de", "", None]
    sources = ["a", "b", "Z", "", None]
    docs = [(rng.choice(langs), rng.choice(sources), text) for text in texts * 3]
    docs += [("en", "hot", texts[0])] * 500 + [
        ("en", "wordless", "12 34"),
        ("rare", "a", "x"),
        ("rare", "b", None),
    ]
    # These terms tie on score; the last two would sort in the opposite order in UTF-16.
    docs += (
        [("ties", "a", "b É é A1a ～ \U0001f525")] * 3
        + [("ties", "b", "z")] * 3
        + [("alone", "a", "x")] * 3
    )
    assert rows(
        source_divergence(corpus(spark, docs), settings)
    ) == compute_expected_divergences(docs, settings)


def test_deduplicates_texts_per_language_and_counts_copies_per_source(spark):
    docs = [("en", "a", "x")] * 5 + [
        ("en", "b", "x"),
        ("de", "a", "x"),
        ("en", "a", "X"),
    ]
    deduplicated = deduplicate_texts(
        create_small_table(spark, docs, DOCUMENT_SCHEMA).repartition(3)
    ).collect()
    assert sorted((row.lang, row.text, sorted(row.copies)) for row in deduplicated) == [
        ("de", "x", [("a", 1)]),
        ("en", "X", [("a", 1)]),
        ("en", "x", [("a", 5), ("b", 1)]),
    ]


def test_share_is_exact_when_scaled_count_overflows_int64(spark):
    counts = [0, 9_223_372_033, 9_223_372_034, 9_223_372_036, 7 * 10**13 + 1]
    total = 10**14 + 7
    counts_df = create_small_table(
        spark, [(count, total) for count in counts], "n long, total long"
    )
    result_df = counts_df.selectExpr("n", DivergenceSettings().share("n", "total"))
    assert dict(rows(result_df)) == {
        count: 1 + 10**9 * (count + 1) // total for count in counts
    }


def test_handles_empty_input(spark):
    result_df = source_divergence(corpus(spark, []))
    assert result_df.count() == 0
    assert result_df.dtypes == [
        *((name, "string") for name in ("lang", "source", "part", "item")),
        ("value", "bigint"),
        ("rank", "int"),
    ]
