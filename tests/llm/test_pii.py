"""Tests for PII detection. All addresses and numbers are synthetic."""

import math
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from emberline.llm.boosting import BoostedTrees
from emberline.llm.pii import PiiDetector, detect_pii
from emberline.llm.pii_candidates import find_candidates, build_feature_matrix
from emberline.llm.pii_examples import generate_pii_examples
from emberline.llm.pii_rules import find_rule_spans
from emberline.sources.tables import read_table
from tests.llm.corpus import documents, make_edge_case_rows, sort_rows
from tests.llm.test_quality import find_leaf
from tests.support import get_physical_plan, rows


@pytest.fixture(scope="module")
def detector(spark, medium_dir):
    return PiiDetector.fit(
        generate_pii_examples(read_table(spark, medium_dir, "documents"))
    )


def plain_rule_spans(text):
    extract_digits = lambda value: [int(char) for char in value if char.isdigit()]
    passes_luhn = (
        lambda digits: (
            sum(digits[::-2])
            + sum([0, 2, 4, 6, 8, 1, 3, 5, 7, 9][digit] for digit in digits[-2::-2])
        )
        % 10
        == 0
    )
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@given(
    st.lists(
        st.sampled_from(
            [
                "a",
                "@",
                "b.c",
                ".",
                ".1",
                ".0255",
                "256",
                "+1",
                " ",
                "-",
                "(",
                "4111",
                "1111",
                "4111111111111111",
                "é",
                "٣",
            ]
        ),
        max_size=30,
    )
)
def test_rule_spans_match_reference_regexes(fragments):
    assert [
        span[:3] for span in find_rule_spans("".join(fragments))
    ] == plain_rule_spans("".join(fragments))


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(1).integers(0, 10, (3000, 4)).astype(np.uint8)
    labels = (features[:, 0] > 2) ^ (features[:, 1] > 6)
    model = BoostedTrees.fit(features[:2000], labels[:2000], n_trees=20, depth=3)
    assert ((model.probabilities(features[2000:]) > 0.5) == labels[2000:]).all()


def test_exact_match_precision_and_recall_on_holdout(spark, small_dir, detector):
    examples = generate_pii_examples(
        read_table(spark, small_dir, "documents"), 1500, seed=7
    ).toArrow()
    detections = detector.detect(examples["text"].to_pylist())
    predicted_spans = {
        (i, *span[:3]) for i, spans in enumerate(detections) for span in spans
    }
    model_spans = {
        (i, *span[:3])
        for i, spans in enumerate(detections)
        for span in spans
        if not span.by_rule
    }
    true_spans = {
        (i, *span.values())
        for i, spans in enumerate(examples["spans"].to_pylist())
        for span in spans
    }
    assert len(predicted_spans & true_spans) > 0.95 * len(true_spans)
    assert (
        len(model_spans & true_spans) > 0.97 * len(model_spans) > 0.5 * len(true_spans)
    )


def compute_expected_selection(text, detector):
    """Return the rule matches plus above-threshold candidates selected by greedy non-maximum suppression."""
    trees = list(
        zip(detector.trees.features, detector.trees.cuts, detector.trees.leaves)
    )

    def predict_probability(span):
        (row,) = build_feature_matrix([(text, span)])
        return 1 / (
            1 + math.exp(-sum(leaves[find_leaf(row, *tree)] for *tree, leaves in trees))
        )

    candidates = {
        span[:3]: p
        for span in find_candidates(text)
        if (p := predict_probability(span)) > detector.thresholds[span.kind]
    }
    selected = plain_rule_spans(text)
    rule_offsets = {
        offset for _, start, end in selected for offset in range(start, end)
    }
    while candidates:
        best = max(candidates, key=candidates.get)
        selected += [] if set(range(*best[1:])) <= rule_offsets else [best]
        candidates = {
            span: p
            for span, p in candidates.items()
            if span[2] <= best[1] or best[2] <= span[1]
        }
    return sorted(selected)


def test_spans_match_reference_greedy_selection(spark, small_dir, detector):
    texts = (
        generate_pii_examples(read_table(spark, small_dir, "documents"), 300, seed=8)
        .toArrow()["text"]
        .to_pylist()
    )
    results = (
        detect_pii(documents(spark, enumerate(texts)), detector)
        .orderBy("doc_id")
        .collect()
    )
    assert [sorted(span[:3] for span in row.spans) for row in results] == [
        compute_expected_selection(t, detector) for t in texts
    ]


def test_context_disambiguates_similar_formats(spark, detector):
    redactions = {
        "\U0001f525 she was born on 14.3.1987 there": "\U0001f525 she was born on <BIRTH_DATE> there",
        "it was published 14.3.1987 there": "it was published 14.3.1987 there",
        "please call 2125550147 today": "please call <PHONE> today",
        "about order 2125550147 today": "about order 2125550147 today",
        "ask jo.doe [at] example [dot] org or jo@example.org": "ask <EMAIL> or <EMAIL>",
        "ring +1 (212) 555-0147 now": "ring <PHONE> now",
    }
    result_df = detect_pii(
        documents(spark, enumerate(redactions)), detector, redact=True
    )
    assert [row[1] for row in rows(result_df.select("doc_id", "redacted"))] == list(
        redactions.values()
    )


def test_detection_has_few_false_positives_and_no_shuffle(spark, large_dir, detector):
    result_df = detect_pii(read_table(spark, large_dir, "documents"), detector)
    assert "Exchange" not in get_physical_plan(result_df)
    assert (
        result_df.filter(
            "size(spans) > 0 AND NOT exists(spans, span -> span.by_rule)"
        ).count()
        <= 5
    )


def test_handles_edge_cases_without_catastrophic_backtracking(spark, detector):
    texts = [
        *make_edge_case_rows(),
        (1, "7" * 100_000),
        (2, "a" * 200_000 + "@b.c"),
        (3, "0" * 5000 + ".1.2.3"),
        (4, "@" * 50_000),
    ]
    expected = {2: [("email", 0, 200_004)], 3: [("ip", 0, 5006)]}
    results = detect_pii(documents(spark, texts), detector).collect()
    get_rule_spans = lambda row: [tuple(span)[:3] for span in row.spans if span.by_rule]
    assert sort_rows((row.doc_id, get_rule_spans(row)) for row in results) == sort_rows(
        (doc_id, expected.get(doc_id, [])) for doc_id, _ in texts
    )


def test_handles_empty_input(spark, detector):
    empty_df = documents(spark, [])
    assert detect_pii(empty_df, detector).count() == 0
    untrained_detector = PiiDetector.fit(generate_pii_examples(empty_df, 10).limit(0))
    assert [
        span.kind for span in untrained_detector.detect(["a@b.c 212-555-0147"])[0]
    ] == ["email"]
