"""Test the audit against sequentially applied filters, and check that its Bloom prepass has no false negatives."""

from collections import Counter
from itertools import permutations
from random import Random

import pytest
from pyspark.sql import functions as F

from emberline.llm.counting_bloom import BloomSettings, DuplicateBloomFilter
from emberline.llm.filter_audit import (
    audit_filters,
    failed_filters,
    rank_orders_by_cost,
    standard_filters,
)
from emberline.support.small_tables import create_small_table
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    spaced_words,
)
from tests.support import rows

LABEL_SCHEMA = "doc_id long, quality int, toxic int"
SATURATED_BLOOM_SETTINGS = BloomSettings(
    counters_per_row=1, shard_counters=8, broadcast_bytes=2
)


def compute_expected_audit(docs, labels):
    def get_failures(doc_id, text):
        words = spaced_words(text)
        same_text_ids = (
            other_id
            for other_id, _, other_text in docs
            if (other_text or "") == text and other_id is not None
        )
        return {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * sum("A" <= char <= "Z" for char in text) > 2 * len(text),
            "D": any(char in text for char in "#$%&*|"),
            "E": any(doc_id is None or other_id < doc_id for other_id in same_text_ids),
        }

    good_ids, toxic_ids = (
        {label[0] for label in labels if label[i] == 1} - {None} for i in (1, 2)
    )
    expected = []
    for group_key in {source or "" for _, source, _ in docs}:
        evaluated = [
            (doc_id, get_failures(doc_id, text or ""))
            for doc_id, source, text in docs
            if (source or "") == group_key
        ]
        steps, shapley = [], Counter()
        for order in permutations("ABCDE"):
            remaining = evaluated
            for step, filter_id in enumerate(order, 1):
                removed = [
                    doc_id for doc_id, failures in remaining if failures[filter_id]
                ]
                remaining = [doc for doc in remaining if not doc[1][filter_id]]
                failure_counts = [
                    sum(failures.values())
                    for _, failures in evaluated
                    if failures[filter_id]
                ]
                removed_by_label = (
                    sum(doc_id in labelled_ids for doc_id in removed)
                    for labelled_ids in (good_ids, toxic_ids)
                )
                metrics = (
                    len(remaining),
                    len(removed),
                    len(failure_counts) - len(removed),
                    failure_counts.count(1),
                    *removed_by_label,
                )
                steps.append((filter_id, (group_key, "".join(order), step, *metrics)))
                shapley[filter_id] += len(removed)
        expected += [(*row, shapley[filter_id]) for filter_id, row in steps]
    return sort_rows(expected)


def run_audit(spark, docs, labels, **options):
    docs_df = create_small_table(
        spark, docs, "doc_id long, source string, text string"
    ).repartition(3)
    docs_df = docs_df.withColumns(
        dict.fromkeys(
            (*CONFLICTING_COLUMN_NAMES, "mask", "suspect", "toxic", "step"),
            F.lit("own"),
        )
    )
    labels_df = create_small_table(spark, labels, LABEL_SCHEMA)
    return audit_filters(
        docs_df,
        standard_filters(docs_df["text"]),
        docs_df["source"],
        labels_df,
        **options,
    )


@pytest.mark.parametrize("bloom", [BloomSettings(), SATURATED_BLOOM_SETTINGS])
def test_audit_matches_sequential_filtering_for_every_order(spark, bloom):
    rng = Random(12)
    boundary_texts = [" ".join(map(str, range(n))) for n in (199, 200)]
    boundary_texts += ["a a", "a a a", "A" + "é" * 49, "A" + "é" * 48]
    texts = boundary_texts + [
        generate_text(rng, rng.choice((30, 250))) * rng.choice((1, 1, 4))
        for _ in range(20)
    ]
    texts += [text.title() for text in texts[::3]] + [f"{text}|" for text in texts[::4]]
    records = [
        *enumerate(texts + rng.choices(texts, k=30)),
        *make_edge_case_rows(),
        (None, texts[9]),
        (-9, texts[8]),
    ]
    docs = [
        (doc_id, rng.choice(["a", "b", "", None]), text) for doc_id, text in records
    ]
    labels = [
        (doc_id, rng.choice((0, 1, None)), rng.choice((0, 1, None)))
        for doc_id, _ in records[::2] * 2
    ]
    assert rows(
        run_audit(spark, docs + docs[:9], labels, bloom=bloom)
    ) == compute_expected_audit(docs + docs[:9], labels)


@pytest.mark.parametrize(
    ("settings", "most_suspect"),
    [
        (BloomSettings(), 5),
        (BloomSettings(shard_counters=2**14), 40),
        (BloomSettings(4, 32, 2**14, 3 * 2**11), 400),
    ],
)
def test_bloom_prepass_has_no_false_negatives_and_few_false_positives(
    spark, settings, most_suspect
):
    # Cover duplicates within one task, duplicates across two tasks, and one heavily skewed value.
    values_df = (
        spark.range(0, 20_000, 1, 4)
        .union(spark.range(200))
        .union(spark.range(-400, 0).selectExpr("id | 1"))
    )
    values_df = values_df.union(spark.range(9000).selectExpr("bigint(NULL)"))
    candidates_df = values_df.filter(
        DuplicateBloomFilter.fit(values_df, F.col("id"), settings).may_repeat(
            F.col("id")
        )
    )
    candidate_ids = {row.id for row in candidates_df.distinct().collect()}
    duplicate_ids = {None, *range(200), *range(-399, 0, 2)}
    assert (
        duplicate_ids <= candidate_ids
        and len(candidate_ids - duplicate_ids) <= most_suspect
    )


def test_audits_custom_filters(spark):
    docs_df = create_small_table(
        spark, [(1, "x"), (2, "x"), (3, None)], "doc_id long, text string"
    )
    empty_labels_df = create_small_table(spark, [], LABEL_SCHEMA)
    result_df = audit_filters(
        docs_df,
        {"x": docs_df["text"] == "x"},
        F.lit("all"),
        empty_labels_df,
        duplicates="2",
    )
    assert rows(result_df.select("filter_order", "step", "kept", "shapley")) == [
        ("2x", 1, 2, 1),
        ("2x", 2, 1, 3),
        ("x2", 1, 1, 3),
        ("x2", 2, 1, 1),
    ]
    # All three documents reach the first filter. One remains after x, and two after deduplication.
    assert rows(rank_orders_by_cost(result_df, {"x": 1, "2": 10})) == [
        ("2x", 32.0, 2),
        ("x2", 13.0, 1),
    ]
    assert rows(rank_orders_by_cost(result_df, {"x": 1})) == [
        ("2x", 2.0, 1),
        ("x2", 3.0, 2),
    ]
    with pytest.raises(ValueError, match="letter of its own"):
        audit_filters(docs_df, {"E": F.lit(True)}, F.lit(""), empty_labels_df)


def test_lists_failed_filters_per_document(spark):
    long_text = " ".join(map(str, range(200)))
    texts = [
        (1, long_text),
        (1, long_text),
        (2, long_text),
        (3, "A A A A #"),
        (4, None),
        (5, ""),
        (None, long_text),
    ]
    docs_df = create_small_table(spark, texts, "doc_id long, text string").withColumn(
        "mask", F.lit("own")
    )
    expected = [
        (1, "", 2),
        (2, "E", 1),
        (3, "ABCD", 1),
        (4, "A", 1),
        (5, "AE", 1),
        (None, "E", 1),
    ]
    assert rows(
        failed_filters(docs_df, standard_filters(docs_df["text"]))
    ) == sort_rows(expected)


def test_handles_empty_input(spark):
    result_df = run_audit(spark, [], [])
    assert result_df.count() == 0 and [dtype for _, dtype in result_df.dtypes] == [
        "string",
        "string",
        "int",
        *["bigint"] * 7,
    ]
