"""Test decontamination against a brute-force sliding-window search."""

from random import Random

import pytest

from emberline.llm import decontamination, frames
from emberline.llm.decontamination import (
    MatchSettings,
    drop_contaminated,
    find_contamination,
)
from emberline.support.small_tables import create_small_table
from tests.llm.corpus import (
    documents,
    generate_words,
    make_edge_case_rows,
    sort_rows,
    plain_words,
    generate_text,
)
from tests.support import rows


def compute_expected_contamination(text, items, settings):
    words = plain_words(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = plain_words(item_text)
        window_size = min(len(item_words), settings.window_words)
        shingle_size = min(window_size, settings.shingle_words)
        for item_start in range(
            len(item_words) - window_size + 1 if window_size else 0
        ):
            window, n_shingles = (
                item_words[item_start : item_start + window_size],
                window_size - shingle_size + 1,
            )
            for start in range(len(words) - window_size + 1):
                n_matches = sum(
                    words[start + i : start + i + shingle_size]
                    == window[i : i + shingle_size]
                    for i in range(n_shingles)
                )
                if 100 * n_matches >= settings.percent * n_shingles:
                    matched_positions |= set(range(start, start + window_size))
                    item_ids |= {str(item_id)} if item_id is not None else set()
    return len(words), sorted(matched_positions), sorted(item_ids)


def collect_contamination(docs_df, items, settings=MatchSettings()):
    benchmark_df = create_small_table(
        docs_df.sparkSession,
        [(*item, 0) for item in items],
        "item_id long, text string, words int",
    )
    report = find_contamination(docs_df, benchmark_df, settings).collect()
    assert all(
        left.end < right.start
        for row in report
        for left, right in zip(row.spans, row.spans[1:])
    )
    expand_spans = lambda row: [
        position for span in row.spans for position in range(span.start, span.end)
    ]
    return sort_rows(
        (row.doc_id, row.n_words, expand_spans(row), row.item_ids) for row in report
    )


@pytest.fixture(scope="module")
def leaky_corpus():
    rng = Random(1)
    long_item = generate_words(rng, 16)
    other_item = generate_words(rng, 12)
    items = [
        (10, " ".join(long_item)),
        (9, " ".join(long_item[3:14])),
        (2, " ".join(other_item)),
        (2, " ".join(other_item)),
        (None, "no id here at all"),
    ]
    items += [
        (3, "Solo"),
        (4, "two words"),
        (5, "la la la la la la la la la la la"),
        (6, None),
        (7, " ?! "),
    ]
    leaks = [
        " ".join(long_item),
        ", ".join(long_item[:10])
        .upper()
        .replace("É", "é")
        .replace("Ñ", "ñ")
        .replace("Ü", "ü"),
        " ".join(long_item[:9]),
        " ".join(long_item[:5] + ["changed"] + long_item[6:]),
        " ".join(other_item[:10] + long_item[6:]),
        "SOLO solos two, words two",
        "la " * 25,
        "no id here at all",
    ]
    texts = (
        [f"{generate_text(rng, 20)}\n{leak} {generate_text(rng, 5)}" for leak in leaks]
        + leaks
        + [generate_text(rng, 40)]
    )
    return list(enumerate(texts)), items


@pytest.mark.parametrize("settings", [MatchSettings(), MatchSettings(12, 2, 70)])
def test_contamination_matches_brute_force(spark, leaky_corpus, settings):
    texts, items = leaky_corpus
    expected = sort_rows(
        (doc_id, *compute_expected_contamination(text, items, settings))
        for doc_id, text in texts
    )
    assert collect_contamination(documents(spark, texts), items, settings) == expected
    assert sum(bool(matched_positions) for _, _, matched_positions, _ in expected) > 10


def test_saturated_bit_filter_does_not_affect_results(spark, leaky_corpus, monkeypatch):
    monkeypatch.setattr(decontamination, "FILTER_BITS", (64, 64))
    texts, items = leaky_corpus
    expected = sort_rows(
        (doc_id, *compute_expected_contamination(text, items, MatchSettings()))
        for doc_id, text in texts
    )
    assert collect_contamination(documents(spark, texts, 1), items) == expected


def test_handles_edge_case_rows(spark):
    texts = make_edge_case_rows()
    items = [
        (1, " ".join(plain_words(texts[6][1])[-10:])),
        (2, " ".join(plain_words(texts[8][1])[:4])),
        (3, texts[13][1][:40] + "zzz"),
    ]
    items.append((4, " ".join(plain_words(texts[13][1])[:3])))
    expected = sort_rows(
        (doc_id, *compute_expected_contamination(text, items, MatchSettings()))
        for doc_id, text in texts
    )
    assert collect_contamination(documents(spark, texts), items) == expected


@pytest.mark.parametrize("broadcast_rows", [frames.BROADCAST_ROWS, -1])
def test_drop_contaminated_preserves_clean_rows(spark, broadcast_rows, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    docs_df = documents(
        spark,
        [
            (1, "a leak here"),
            (1, "clean"),
            (None, "leak here too"),
            (None, None),
            (2, "ok"),
            (2, "ok"),
        ],
    )
    clean_df = drop_contaminated(
        docs_df,
        create_small_table(spark, [(1, "Leak here")], "item_id long, text string"),
    )
    assert clean_df.columns == docs_df.columns
    assert rows(clean_df) == rows(
        docs_df.filter("text IS NULL OR text NOT LIKE '%leak%'")
    )


def test_handles_empty_inputs(spark):
    assert collect_contamination(documents(spark, []), [(1, "some words")]) == []
    assert collect_contamination(documents(spark, [(1, "some words")]), []) == [
        (1, 2, [], [])
    ]
