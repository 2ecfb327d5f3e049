"""Test cap filters against exhaustive direction enumeration, and the join against all-pairs cosine similarity."""

import math
from functools import reduce

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberline.llm import embedding_dedup, frames
from emberline.llm.embedding_dedup import (
    drop_vector_duplicates,
    link_recall,
    find_near_duplicate_vectors,
)
from emberline.llm.spherical_caps import CapFilters, CapSettings
from emberline.support.small_tables import create_small_table
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, sort_rows
from tests.support import rows

RESULT_SCHEMA = "vec_id long, n_links long, component_id long, kept boolean"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_vectors(rng, vectors, cosine):
    """Rotate each unit vector in a random direction to the given cosine similarity with the original."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def compute_expected_components(records, min_cosine=0.98):
    """Compute the expected result by brute force. All (vec_id, vector, label) rows must be eligible for linking."""
    ids, vectors, labels = (np.array(column) for column in zip(*records))
    adjacency = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= min_cosine
    ) & (labels[:, None] == labels)
    components, previous = ids, None
    while not np.array_equal(components, previous):
        components, previous = (
            np.where(adjacency, components, ids.max()).min(axis=1),
            components,
        )
    columns = ids, adjacency.sum(axis=1) - 1, components, ids == components
    return sort_rows(zip(*(column.tolist() for column in columns)))


def embeddings(spark, records, n_partitions=3):
    vectors_df = create_small_table(
        spark, records, "vec_id long, embedding array<double>, label int"
    ).repartition(n_partitions)
    return vectors_df.withColumns(
        dict.fromkeys(
            (*CONFLICTING_COLUMN_NAMES, "vector", "space", "copies", "n_links"),
            F.lit("own"),
        )
    )


def test_decode_finds_exactly_the_directions_above_cap_height():
    filters = CapFilters(64, CapSettings(codes=1, filters_per_code=4, sharpness=0.42))
    codewords = filters.words[0]
    unit_vectors = normalize_vectors(
        np.random.default_rng(1).normal(size=(60, 64))
    ).astype(np.float32)
    directions = reduce(
        lambda acc, block: (acc[:, None] + block).reshape(-1, 64), codewords
    )
    dot_products = unit_vectors @ directions.T
    expected = (dot_products >= filters.height) | (
        dot_products == dot_products.max(axis=1, keepdims=True)
    )
    assert (
        filters.n_blocks == 3
        and 2 < (dot_products >= filters.height).sum() / len(unit_vectors) < 8
    )
    assert sorted(zip(*filters.decode_one(unit_vectors, codewords))) == sorted(
        zip(*np.nonzero(expected))
    )


@pytest.mark.parametrize(
    ("dimensions", "cosine"),
    [(2, 0.98), (64, 0.98), (384, 0.98), (64, 0.9), (64, 0.999)],
)
def test_pairs_at_cosine_threshold_share_a_filter(dimensions, cosine):
    rng = np.random.default_rng(2)
    filters = CapFilters(dimensions, CapSettings(cosine))
    vectors = normalize_vectors(rng.normal(size=(2000, dimensions)))
    original_hits, rotated_hits = (
        set(zip(*filters.decode(batch)))
        for batch in (vectors, rotate_vectors(rng, vectors, cosine))
    )
    assert len({row for row, _ in original_hits & rotated_hits}) >= 0.995 * len(vectors)


def test_unrelated_vectors_rarely_share_a_filter():
    _, filter_ids = CapFilters(64, CapSettings()).decode(
        normalize_vectors(np.random.default_rng(3).normal(size=(4000, 64)))
    )
    assert len(filter_ids) - len(set(filter_ids)) < 40


@pytest.mark.parametrize(
    ("block_rows", "n_partitions", "broadcast_rows"), [(1024, 1, 10**5), (16, 5, -1)]
)
def test_links_and_components_match_brute_force(
    spark, monkeypatch, block_rows, n_partitions, broadcast_rows
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    rng = np.random.default_rng(4)
    centres = normalize_vectors(rng.normal(size=(200, 64)))
    chain = [centres[3]]
    for _ in range(40):
        chain.append(rotate_vectors(rng, chain[-1], 0.985))
    clusters = [
        rotate_vectors(rng, np.tile(centres[i], (150, 1)), cosine)
        for i, cosine in enumerate((0.9999, 0.99, 0.987))
    ]
    above_threshold, below_threshold = (
        rotate_vectors(rng, centres[i : i + 40], 0.98 + delta)
        for i, delta in ((10, 1e-9), (50, -1e-9))
    )
    vectors = np.concatenate(
        [
            centres,
            chain,
            *clusters,
            above_threshold,
            below_threshold,
            clusters[1][:20],
            3 * clusters[1][:30],
        ]
    )
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    records = list(
        zip(rng.permutation(len(vectors)).tolist(), vectors.tolist(), labels.tolist())
    )
    result_df = find_near_duplicate_vectors(
        embeddings(spark, records, n_partitions), block_rows=block_rows
    )
    assert rows(result_df) == compute_expected_components(records)


def test_counts_links_in_large_tight_cluster_without_all_pairs_comparison(
    spark, monkeypatch
):
    comparison_counts = []
    original_compare = embedding_dedup._compare

    def compare_spy(tiles, settings):
        comparison_counts.append(
            tiles.agg(F.sum(F.size("a") * F.size(F.coalesce("b", "a")))).first()[0]
        )
        return original_compare(tiles, settings)

    monkeypatch.setattr(embedding_dedup, "_compare", compare_spy)
    noisy_embedding_expr = "transform(sequence(1, 64), i -> float(sin(i * i) + hash(id, i) / 4e12)) AS embedding"
    result_df = find_near_duplicate_vectors(
        spark.range(20_000).selectExpr(
            "id AS vec_id", noisy_embedding_expr, "'one' AS label"
        )
    )
    assert rows(result_df.groupBy("n_links", "component_id").count()) == [
        (19_999, 0, 20_000)
    ]
    assert (comparison_counts[0] or 0) < 20_000**2 / 100


def test_recall_accounts_for_missing_links(spark):
    rng = np.random.default_rng(5)
    cluster = rotate_vectors(
        rng, np.tile(normalize_vectors(rng.normal(size=64)), (120, 1)), 0.99
    )
    records = [
        (vec_id, vector, vec_id % 2)
        for vec_id, vector in enumerate([*cluster.tolist(), *cluster[:30].tolist()])
    ]
    exact_rows = compute_expected_components(records)
    lossy_rows = [
        (vec_id, n_links // 2, *rest) for vec_id, n_links, *rest in exact_rows
    ] + [(300, 0, 300, True)]
    n_found, n_true = (
        sum(row[1] for row in result if row[0] % 3 == 0)
        for result in (lossy_rows, exact_rows)
    )
    vectors_df = embeddings(spark, [*records, (300, None, 0)])
    result = create_small_table(spark, lossy_rows, RESULT_SCHEMA)
    recall_df = link_recall(vectors_df, result, F.col("vec_id") % 3 == 0, block_rows=8)
    assert rows(recall_df) == [(51, n_found, n_true, n_found / n_true)]
    assert rows(link_recall(vectors_df, result, F.lit(False))) == [(0, 0, 0, None)]


def test_drops_only_ids_whose_vectors_are_all_duplicates(spark):
    dedup_rows = [
        (1, 3, 1, True),
        (2, 3, 1, False),
        (3, 3, 1, False),
        (3, 0, 3, True),
        (None, 3, 1, False),
    ]
    docs_df = create_small_table(
        spark,
        [(doc_id, "own") for doc_id in (1, 1, 2, 3, 4, None)],
        "doc_id int, kept string",
    )
    deduped_df = drop_vector_duplicates(
        docs_df, create_small_table(spark, dedup_rows, RESULT_SCHEMA), "doc_id"
    )
    assert rows(deduped_df) == [(1, "own"), (1, "own"), (3, "own"), (4, "own")]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    isolated_rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)
    ]
    isolated_rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
        (23, [1.0, 0.0, 0.0], 1),
    ]
    isolated_rows += [(24, [-1.0, 0.0], 1), (None, [0.0, 1.0], 1), (None, None, None)]
    linked_rows = [(31, [1.0, 0.0], 1)] * 2 + [
        (30, [1e300, 1e298], 1),
        (None, [1e-310, 0.0], 1),
    ]
    high_dim_rows = [(40, [1.0] * 1500, 1), (41, [1.1, *[1.0] * 1499], 1)]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in isolated_rows] + [
        (40, 1, 40, True),
        (41, 1, 40, False),
    ]
    expected += [(vec_id, 3, 30, vec_id == 30) for vec_id, _, _ in linked_rows]
    assert rows(
        find_near_duplicate_vectors(
            embeddings(spark, isolated_rows + linked_rows + high_dim_rows)
        )
    ) == sort_rows(expected)


def test_handles_empty_input(spark):
    result_df = find_near_duplicate_vectors(embeddings(spark, []))
    assert result_df.count() == 0 and [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
