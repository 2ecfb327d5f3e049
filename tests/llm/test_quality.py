"""Tests for the quality rules and the site-aware classifier, using held-out labels and synthetic low-quality text."""

from collections import defaultdict
from random import Random
from statistics import fmean, pvariance

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberline.llm.isolation_forest import IsolationForest
from emberline.llm.labels import find_min_cost_threshold, resolve_labels
from emberline.llm.quality_rules import (
    QualityRules,
    drop_rejected,
    evaluate_documents,
    rule_statistics,
)
from emberline.llm.queries import (
    load_training_quality_labels,
    quality_rule_results,
    load_format_labels,
)
from emberline.llm.site_quality import (
    estimate_prior_strength,
    parse_host_and_path,
    site_quality,
)
from emberline.llm.text_statistics import normalize_counts
from emberline.sources.tables import read_table
from emberline.support.small_tables import create_small_table
from tests.llm.corpus import documents, make_edge_case_rows, sort_rows, generate_text
from tests.llm.test_words import compute_expected_statistics
from tests.support import assert_same_rows, rows


def make_labels_df(spark, records):
    return create_small_table(spark, records, "doc_id long, good boolean")


def compute_holdout_keep_rates(scored_df, labels_df):
    """Return the fraction of documents kept for each label in the holdout set (odd doc_ids)."""
    keep_rates_df = (
        scored_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id")
        .groupBy("good")
        .agg(F.avg(F.col("kept").cast("int")))
    )
    return dict(rows(keep_rates_df))


def test_isolation_forest_detects_outliers_even_in_constant_feature():
    inliers = np.column_stack(
        [np.random.default_rng(1).normal(size=(500, 2)), np.zeros(500)]
    )
    outliers = np.array([[9.0, 0, 0], [0, -9, 0], [0, 0, 5]])
    forest = IsolationForest.fit(
        np.vstack([inliers, outliers]), np.arange(503) < 500, 100, 128, seed=1
    )
    assert forest.scores(outliers).min() > np.quantile(forest.scores(inliers), 0.98)


def find_leaf(row, features, thresholds, node=0):
    """Return the index of the leaf that a row reaches in a tree stored in heap order."""
    if node >= len(thresholds):
        return node - len(thresholds)
    return find_leaf(
        row,
        features,
        thresholds,
        2 * node + (2 if row[features[node]] > thresholds[node] else 1),
    )


def test_rule_results_match_reference_tree_traversal_and_threshold_search(
    spark, medium_dir
):
    labels_df = load_format_labels(spark, medium_dir)
    stats_df = rule_statistics(read_table(spark, medium_dir, "documents"))
    forest = QualityRules.fit(stats_df, labels_df).forest
    counts = stats_df.toPandas()
    trees = list(
        zip(forest.features.tolist(), forest.cuts.tolist(), forest.path_lengths)
    )
    mean_path_length = lambda row: fmean(
        path_lengths[find_leaf(row, *tree)] for *tree, path_lengths in trees
    )
    mean_lengths = map(mean_path_length, np.sqrt(normalize_counts(counts)).tolist())
    scores = {
        doc_id: 2 ** (-length / forest.typical_length)
        for doc_id, length in zip(counts.doc_id, mean_lengths)
    }

    scored_rows = quality_rule_results(spark, medium_dir).collect()
    labels_by_id = dict(rows(labels_df))
    assert {row.doc_id: row.anomaly_score for row in scored_rows} == pytest.approx(
        scores
    )
    eligible_rows = [
        row for row in scored_rows if row.doc_id in labels_by_id and not row.base_failed
    ]
    count_errors = lambda predict: sum(
        predict(row) != labels_by_id[row.doc_id] for row in eligible_rows
    )
    min_errors = min(
        count_errors(lambda row: scores[row.doc_id] < step / 1000)
        for step in range(1001)
    )
    assert count_errors(lambda row: row.kept) == min_errors


def test_threshold_is_midpoint_between_classes():
    negatives, positives = np.zeros((2, 1000))
    negatives[[100, 399]], positives[[600, 900]] = 5, 2
    assert find_min_cost_threshold(negatives, positives) == 0.5
    assert find_min_cost_threshold(negatives, 0 * positives) is None


def test_resolve_labels_handles_nulls_and_conflicts(spark):
    labels_df = create_small_table(
        spark,
        [(1, 1), (1, 0), (2, 1), (2, None), (3, None), (None, 1)],
        "doc_id long, quality int",
    )
    assert rows(resolve_labels(labels_df, F.col("quality") == 1)) == [
        (1, False),
        (2, True),
    ]


def test_isolation_forest_separates_low_quality_from_clean_text_on_holdout(
    spark, large_dir
):
    labels_df = load_format_labels(spark, large_dir)
    scored_df = evaluate_documents(
        read_table(spark, large_dir, "documents"), labels_df.where("doc_id % 2 = 0")
    )
    keep_rates = compute_holdout_keep_rates(
        scored_df.where("NOT base_failed"), labels_df
    )
    assert keep_rates[True] > 0.99 and keep_rates[False] < 0.03


def test_rule_statistics_handle_unlabeled_edge_cases(spark):
    texts = [
        *make_edge_case_rows(),
        (1, "a b c " * 25),
        (2, " ".join(f"w{i}" for i in range(50))),
    ]
    scored_df = evaluate_documents(documents(spark, texts), make_labels_df(spark, []))
    statistics = [compute_expected_statistics(text) for _, text in texts]
    passes_rules = (
        lambda counts: counts["n_words"] >= 50
        and 2 * counts["n_repeat_words"] <= counts["n_words"]
    )
    expected = [
        (doc_id, *counts.values(), not passes_rules(counts), passes_rules(counts))
        for (doc_id, _), counts in zip(texts, statistics)
    ]
    assert rows(
        scored_df.select("doc_id", *statistics[0], "base_failed", "kept")
    ) == sort_rows(expected)


def test_drop_rejected_preserves_valid_rows_regardless_of_partitioning(spark):
    rng = Random(1)
    # Every tenth text is deliberately corrupted.
    texts = [
        (doc_id, generate_text(rng, 90).replace(" ", " " if doc_id % 10 else " | "))
        for doc_id in range(200)
    ]
    texts.append((7, None))
    labels_df = make_labels_df(
        spark, [(doc_id, doc_id % 10 > 0) for doc_id in range(100)]
    )
    for n_partitions in (1, 4):
        docs_df = documents(spark, texts, n_partitions)
        assert rows(drop_rejected(docs_df, labels_df)) == rows(
            docs_df.where("doc_id % 10 > 0 AND text IS NOT NULL")
        )


def test_classifier_rejects_low_quality_and_toxic_text_on_holdout(spark, large_dir):
    docs_df = read_table(spark, large_dir, "documents")
    labels_df = load_training_quality_labels(spark, large_dir)
    keep_rates = compute_holdout_keep_rates(
        site_quality(
            docs_df,
            labels_df.where("doc_id % 2 = 0"),
            docs_df["source"],
            docs_df["lang"],
        ),
        labels_df,
    )
    assert keep_rates[True] > 0.98 and keep_rates[False] < 0.03


@pytest.fixture(scope="module")
def site_rows(spark):
    """Return documents and labels where the text is constant, so only host and path predict quality."""
    rng = Random(2)
    site_sizes = {
        ("good", "a"): 120,
        ("good", "spam"): 60,
        ("good", "new"): 1,
        ("bad", "a"): 120,
        ("bad", "b"): 60,
    }
    site_sizes |= {("tiny", "a"): 2, (None, "a"): 3, ("bad", None): 1}
    sites = [site for site, size in site_sizes.items() for _ in range(size)]
    records = [(doc_id, "the same text", *site) for doc_id, site in enumerate(sites)]
    sample_label = lambda host, path: (host == "good" and path != "spam") != (
        rng.random() < 0.1
    )
    labels_df = make_labels_df(
        spark,
        [
            (doc_id, sample_label(host, path))
            for doc_id, _, host, path in records
            if doc_id % 4
        ],
    )
    return (
        create_small_table(
            spark, records, "doc_id long, text string, site string, folder string"
        ),
        labels_df,
    )


def test_site_priors_dominate_uninformative_text_and_shrink_for_sparse_sites(site_rows):
    docs_df, labels_df = site_rows
    scored_df = site_quality(docs_df, labels_df, docs_df["site"], docs_df["folder"])
    means = {
        tuple(row[:2]): row[2:]
        for row in rows(
            scored_df.groupBy("host", "path").avg("p_host", "p_path", "p_good")
        )
    }
    global_mean = means[None, "a"][0]
    assert means["good", "a"][2] > 0.7
    assert (
        max(means[site][2] for site in [("good", "spam"), ("bad", "a"), ("bad", "b")])
        < 0.3
    )
    assert (
        means["good", "new"][1] == pytest.approx(means["good", "new"][0])
        and means["good", "new"][0] > 0.5
    )
    assert (
        means["bad", None][1]
        == means["bad", None][0]
        < global_mean
        == pytest.approx(means[None, "a"][1])
    )
    assert abs(means["tiny", "a"][0] - global_mean) < abs(
        means["good", "a"][0] - global_mean
    )
    repartitioned_df = docs_df.repartition(5)
    assert_same_rows(
        site_quality(
            repartitioned_df,
            labels_df,
            repartitioned_df["site"],
            repartitioned_df["folder"],
        ),
        scored_df,
    )


def compute_expected_posteriors(scored_rows, labels_by_id):
    """Return (p_host, p_path, p_good) by doc_id, computed from each row's host, path and p_document."""
    outcomes = {
        row.doc_id: float(labels_by_id.get(row.doc_id, row.p_document))
        for row in scored_rows
    }
    mean = fmean(outcomes.values())
    variance = pvariance(outcomes.values())
    known_labels = [
        labels_by_id[doc_id] for doc_id in outcomes if doc_id in labels_by_id
    ]
    ids_by_host = defaultdict(list)
    ids_by_path = defaultdict(list)
    for row in scored_rows:
        if row.host is not None:
            ids_by_host[row.host].append(row.doc_id)
            if row.path is not None:
                ids_by_path[row.host, row.path].append(row.doc_id)

    def estimate_rate(ids, excluded_ids, prior_mean, prior_strength):
        included_ids = set(ids) - set(excluded_ids)
        return (
            sum(outcomes[doc_id] for doc_id in included_ids)
            + prior_strength * prior_mean
        ) / (len(included_ids) + prior_strength)

    def estimate_strength(groups):
        groups = [
            (len(ids), estimate_rate(ids, (), 0, 0) - expected)
            for ids, expected in groups
            if len(ids) > 1
        ]
        between_variance = sum(
            n * residual**2 - variance for n, residual in groups
        ) / sum(n - 1 for n, _ in groups)
        return (
            min(max(variance / between_variance - 1, 1), 1e6)
            if between_variance > 0
            else 1e6
        )

    host_strength = estimate_strength((ids, mean) for ids in ids_by_host.values())
    path_strength = estimate_strength(
        (ids, estimate_rate(ids_by_host[host], ids, mean, host_strength))
        for (host, _), ids in ids_by_path.items()
        if ids != ids_by_host[host]
    )
    base_rate = (sum(known_labels) + 0.5) / (len(known_labels) + 1)
    posteriors = {}
    for row in scored_rows:
        p_host = estimate_rate(ids_by_host[row.host], [row.doc_id], mean, host_strength)
        p_path = estimate_rate(
            ids_by_path[row.host, row.path], [row.doc_id], p_host, path_strength
        )
        good_weight = row.p_document * p_path / base_rate
        bad_weight = (1 - row.p_document) * (1 - p_path) / (1 - base_rate)
        posteriors[row.doc_id] = (
            p_host,
            p_path,
            good_weight / (good_weight + bad_weight),
        )
    return posteriors


def assert_expected_posteriors(scored_df, labels_df):
    scored_rows = scored_df.collect()
    expected = compute_expected_posteriors(scored_rows, dict(rows(labels_df)))
    for row in scored_rows:
        assert (row.p_host, row.p_path, row.p_good) == pytest.approx(
            expected[row.doc_id], abs=1e-9
        )


def test_priors_and_posteriors_match_reference(site_rows):
    docs_df, labels_df = site_rows
    assert_expected_posteriors(
        site_quality(docs_df, labels_df, docs_df["site"], docs_df["folder"]), labels_df
    )


def test_classifier_learns_all_predictive_words(spark):
    rng = Random(4)
    common_words = [f"c{i:03}" for i in range(30)]
    # Negative examples differ only by containing one of 400 synthetic words.
    choose_last_word = lambda doc_id: (
        f"b{doc_id // 16:03}" if doc_id < 6400 else rng.choice(common_words)
    )
    texts = [
        (doc_id, " ".join([*rng.sample(common_words, 12), choose_last_word(doc_id)]))
        for doc_id in range(12_800)
    ]
    docs_df = documents(spark, texts)
    labels_df = make_labels_df(spark, [(doc_id, doc_id >= 6400) for doc_id, _ in texts])
    keep_rates = compute_holdout_keep_rates(
        site_quality(
            docs_df, labels_df.where("doc_id % 2 = 0"), F.lit(None), F.lit(None)
        ),
        labels_df,
    )
    assert keep_rates == {True: 1.0, False: 0.0}


def test_recovers_prior_strength_of_known_beta_distribution(spark):
    rng = np.random.default_rng(3)
    sizes = rng.integers(1, 200, 3000)
    totals = rng.binomial(sizes, rng.beta(6, 14, len(sizes)))
    groups_df = create_small_table(
        spark,
        zip(sizes.tolist(), totals.tolist(), [0.3] * len(sizes)),
        "n long, total long, expected double",
    )
    assert estimate_prior_strength(groups_df, 0.3 * 0.7) == pytest.approx(20, rel=0.15)


def test_keeps_unlabeled_edge_case_rows_unless_blank(spark):
    texts = make_edge_case_rows()
    docs_df = documents(spark, texts)
    scored_df = site_quality(
        docs_df, make_labels_df(spark, []), docs_df["host"], F.lit(None)
    )
    assert rows(scored_df.select("doc_id", "p_good", "kept")) == sort_rows(
        (doc_id, 0.5, bool((text or "").strip())) for doc_id, text in texts
    )


def test_parses_host_and_path_from_urls(spark):
    urls_df = create_small_table(
        spark,
        [
            ("https://WWW.Example.com/en/1?x=2",),
            ("http://a.example/top",),
            ("not a url",),
            (None,),
        ],
        "url string",
    )
    assert list(
        map(tuple, urls_df.select(*parse_host_and_path(F.col("url"))).collect())
    ) == [("example.com", "en"), ("a.example", ""), (None, None), (None, None)]


def test_handles_empty_input(spark):
    docs_df = documents(spark, [])
    labels_df = make_labels_df(spark, [(1, True)])
    assert (
        drop_rejected(docs_df, labels_df).count()
        == site_quality(docs_df, labels_df, docs_df["host"], docs_df["path"]).count()
        == 0
    )
