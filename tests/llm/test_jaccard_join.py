"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from emberline.llm import jaccard_join
from emberline.llm.components import connected_components
from emberline.llm.frames import work_tables
from emberline.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_groups
from emberline.llm.parity_sketch import EMPTY_FLAG, JaccardSettings, ShingleSets
from emberline.support.small_tables import create_small_table
from tests.llm.corpus import (
    documents,
    lowercase_ascii,
    generate_words,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    spaced_words,
)
from tests.support import rows

STRICT_SETTINGS = JaccardSettings(shingle_words=4, percent=85)


def build_shingle_set(text, shingle_size):
    words = spaced_words(lowercase_ascii(text))
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, 1) if words else 0)
    }


def compute_expected_groups(texts, settings):
    shingle_sets = [
        build_shingle_set(text, settings.shingle_words) for _, text in texts
    ]
    groups = [{i} for i in range(len(texts))]
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if (
            left
            and groups[a] is not groups[b]
            and 100 * len(left & right) >= settings.percent * len(left | right)
        ):
            groups[a] |= groups[b]
            groups = [groups[a] if group is groups[b] else group for group in groups]
    get_min_doc_id = lambda group: min(
        (texts[i][0] for i in group if texts[i][0] is not None), default=None
    )
    return sort_rows(
        (doc_id, len(shingles), get_min_doc_id(group))
        for (doc_id, _), shingles, group in zip(texts, shingle_sets, groups)
    )


def collect_duplicate_groups(docs_df, settings):
    return rows(
        find_near_duplicate_groups(docs_df, settings).select(
            "doc_id", "n_shingles", "component_id"
        )
    )


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = generate_words(
            rng, rng.randint(0, 1)
        )
    return words


@pytest.fixture(scope="module")
def tangled_corpus():
    """Build a corpus with near-threshold groups, transitive chains, sizes across bands and boilerplate-heavy texts."""
    rng, texts = Random(7), []
    for size in (5, 9, 30, 62, 70, 126, 140, 260, 600):
        original = generate_words(rng, size)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 1 + size // 35))
            for _ in range(22)
        ]
        texts += [
            original[: size - size * trim_percent // 100]
            for trim_percent in (7, 14, 16, 21)
        ]
    chain = generate_words(rng, 400)
    texts += [chain[start : start + 100] for start in range(0, 300, 6)]
    boilerplate = generate_words(rng, 90)
    texts += [boilerplate + generate_words(rng, rng.randint(3, 30)) for _ in range(60)]
    texts += [
        ["one"],
        ["ONE"],
        ["one", "two"],
        ["two", "one"],
        ["one"] * 3,
        ["one"] * 4,
        ["one"] * 9,
    ]
    ids = rng.sample(range(10**6), len(texts))
    return [(doc_id, " ".join(words)) for doc_id, words in zip(ids, texts)]


def test_components_match_brute_force(spark, tangled_corpus):
    assert collect_duplicate_groups(
        documents(spark, tangled_corpus), STRICT_SETTINGS
    ) == compute_expected_groups(tangled_corpus, STRICT_SETTINGS)


@pytest.mark.parametrize(
    "limits",
    [
        {"HUBS_PER_NODE": 0, "PIECE_NODES": 7},
        {"PAIRS_PER_ENTRY": 5, "HUBS_PER_NODE": 1},
    ],
)
def test_partitioning_limits_do_not_affect_components(
    spark, tangled_corpus, limits, monkeypatch
):
    for name, value in (limits | {"SHARD_CELLS": 500, "PARCEL_BYTES": 5000}).items():
        monkeypatch.setattr(jaccard_join, name, value)
    assert collect_duplicate_groups(
        documents(spark, tangled_corpus, 5), JaccardSettings()
    ) == compute_expected_groups(tangled_corpus, JaccardSettings())


def test_link_counts_match_brute_force(spark, tangled_corpus, monkeypatch):
    monkeypatch.setattr(jaccard_join, "PIECE_NODES", 7)
    texts = [
        *tangled_corpus,
        *tangled_corpus[::9],
        (None, tangled_corpus[60][1]),
        (-1, ""),
        (-2, None),
    ]
    shingle_sets = [
        build_shingle_set(text, STRICT_SETTINGS.shingle_words) for _, text in texts
    ]
    count_neighbors = (
        lambda shingles: sum(
            100 * len(shingles & other)
            >= STRICT_SETTINGS.percent * len(shingles | other)
            for other in shingle_sets
        )
        - 1
    )
    expected = sort_rows(
        (doc_id, count_neighbors(shingles) if shingles else 0)
        for (doc_id, _), shingles in zip(texts, shingle_sets)
    )
    groups_df = find_near_duplicate_groups(
        documents(spark, texts), STRICT_SETTINGS, count_links=True
    )
    assert rows(groups_df.select("doc_id", "n_links")) == expected
    assert rows(
        groups_df.select("doc_id", "n_shingles", "component_id")
    ) == compute_expected_groups(texts, STRICT_SETTINGS)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(103)]
    texts = [(3, " ".join(words)), (2, " ".join(words[:88])), (1, " ".join(words[16:]))]
    assert collect_duplicate_groups(documents(spark, texts), STRICT_SETTINGS) == [
        (1, 84, 1),
        (2, 85, 2),
        (3, 100, 2),
    ]


def test_finds_links_when_only_one_side_emits_empty_cells(spark):
    make_text = lambda prefix, count: " ".join(f"{prefix}{i}" for i in range(count))
    texts = [(size, make_text(f"s{size}x", size)) for size in range(30, 70)]
    texts += [
        (100 + size, f"{text} {make_text(f'r{size}x', size - 3)}")
        for size, text in texts
    ]
    assert collect_duplicate_groups(
        documents(spark, texts), JaccardSettings(1, 50)
    ) == compute_expected_groups(texts, JaccardSettings(1, 50))


def test_handles_edge_case_rows(spark):
    texts = make_edge_case_rows()
    texts += [(None, texts[8][1] + " more"), (1, texts[6][1] + " more")]
    assert collect_duplicate_groups(
        documents(spark, texts), STRICT_SETTINGS
    ) == compute_expected_groups(texts, STRICT_SETTINGS)


def test_keeps_one_row_per_duplicate_group(spark):
    rng = Random(2)
    text = generate_text(rng, 200)
    other_text = generate_text(rng, 200)
    texts = [
        (5, text),
        (3, text + " more"),
        (3, text + " more"),
        (None, text),
        (4, other_text),
        (6, ""),
        (7, ""),
        (None, None),
    ]
    docs_df = documents(spark, texts)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert rows(deduped_df) == rows(
        docs_df.filter("doc_id IN (3, 4, 6, 7) OR text IS NULL").distinct()
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


@given(
    st.integers(1, 300), st.integers(0, 60), st.integers(0, 60), st.integers(50, 100)
)
def test_similar_sets_share_a_cell_and_have_bounded_differences(
    n_shared, n_left, n_right, percent
):
    make_words = lambda prefix, count: [f"{prefix}{i}" for i in range(count)]
    texts = [
        " ".join(make_words("s", n_shared) + make_words(prefix, count))
        for prefix, count in (("l", n_left), ("r", n_right))
    ]
    shingle_sets = ShingleSets.of(pa.array(texts), 1)
    assert (
        np.bitwise_count(
            np.bitwise_xor(*shingle_sets.parity_bits().view(np.uint64).reshape(2, -1))
        ).sum()
        <= n_left + n_right
    )
    if 100 * n_shared >= percent * (n_shared + n_left + n_right):
        sketches = shingle_sets.sketches(JaccardSettings(1, percent))
        band = min(sketches.bands[sketches.set_of == i].max() for i in (0, 1))
        left, right = np.flatnonzero(sketches.bands == band)
        cells = [
            set(sketches.signatures[sketches.bounds[s] : sketches.bounds[s + 1]])
            for s in (left, right)
        ]
        assert cells[0] & cells[1]
        for signatures, other_signatures in (cells, cells[::-1]):
            assert sum(
                not signature & EMPTY_FLAG
                for signature in signatures - other_signatures
            ) <= min(sketches.differences[[left, right]])


def test_connected_components_of_long_path_and_star_graphs(spark):
    edges = (
        [(node, node + 1) for node in range(200)]
        + [(1000, node) for node in range(1001, 1200)]
        + [(5000, 5001)] * 2
    )
    with work_tables(spark, "test") as store:
        components = dict(
            rows(
                connected_components(
                    create_small_table(spark, edges, "a long, b long"), store
                )
            )
        )
    assert len(components) == 403 and len(set(components.values())) == 3
    assert all(components[a] == components[b] for a, b in edges)


def test_templated_pages_are_compared_about_once_per_pair(spark, monkeypatch):
    rng = Random(8)
    comparison_counts = []
    original_join_sides = jaccard_join._meetings
    slot_values = np.array([rng.choices(range(8), k=12) for _ in range(4000)])
    render_page = lambda values: " ".join(
        f"s{i}v{values[i // 20]}" if i % 20 == 10 else f"w{i}" for i in range(240)
    )

    def join_sides_spy(entries_df):
        left_counts_df, right_counts_df = (
            side_df.groupBy("signature", "piece").count()
            for side_df in original_join_sides(entries_df)
        )
        joined_df = left_counts_df.join(
            right_counts_df.withColumnRenamed("count", "others"), ["signature", "piece"]
        )
        comparison_counts.append(joined_df.selectExpr("sum(count * others)").first()[0])
        return original_join_sides(entries_df)

    monkeypatch.setattr(jaccard_join, "_meetings", join_sides_spy)
    groups = collect_duplicate_groups(
        documents(spark, enumerate(map(render_page, slot_values))), STRICT_SETTINGS
    )
    # Each slot is in four of a page's 237 shingles, so pages link if at most four slots differ.
    adjacency = sum(column[:, None] != column for column in slot_values.T) <= 4
    components, previous = np.arange(len(slot_values)), None
    while not np.array_equal(components, previous):
        components, previous = (
            np.where(adjacency, components, len(slot_values)).min(axis=1),
            components,
        )
    assert groups == sort_rows(
        (doc_id, 237, component) for doc_id, component in enumerate(components.tolist())
    )
    assert (
        len(set(components)) < len(slot_values)
        and sum(comparison_counts) < 1.3 * len(slot_values) ** 2 / 2
    )
