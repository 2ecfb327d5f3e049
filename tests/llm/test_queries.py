"""Tests that the built-in corpus queries match SQL or pure-Python references on the sample tables."""

from hashlib import sha256
from itertools import groupby
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from emberline.llm import queries, queries_sql
from emberline.llm.frames import BATCH_BYTES_SETTING
from emberline.llm.lm_scoring import ModelSettings
from emberline.llm.quality_rules import rule_statistics
from emberline.llm.tokenization import tokenizer_path
from emberline.sources.tables import read_table
from tests.llm import (
    test_chat_rotation,
    test_embedding_dedup,
    test_lm_scoring,
    test_pii,
    test_quality,
)
from tests.llm.corpus import sort_rows
from tests.llm.test_words import compute_expected_statistics
from tests.support import assert_same_rows, rows, run_sql


@pytest.fixture(scope="module")
def texts(spark, medium_dir):
    return dict(
        rows(read_table(spark, medium_dir, "documents").select("doc_id", "text"))
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_overlap,
        queries.jaccard_components,
        queries.deduplicated_lines,
        queries.source_divergences,
        queries.filter_interactions,
    ],
)
def test_queries_match_reference_sql(spark, medium_dir, query):
    assert_same_rows(
        query(spark, medium_dir),
        run_sql(getattr(queries_sql, query.__name__.upper()), medium_dir),
    )


def test_quality_rule_statistics_match_reference(spark, medium_dir, texts):
    expected = sort_rows(
        (doc_id, *compute_expected_statistics(text).values())
        for doc_id, text in texts.items()
    )
    assert (
        rows(
            queries.quality_rule_results(spark, medium_dir).select(
                "doc_id", *compute_expected_statistics("")
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    ("query", "kinds", "plain_spans"),
    [
        (
            queries.personal_data_spans,
            ("email", "ip", "card", "phone"),
            test_pii.plain_rule_spans,
        ),
    ],
)
def test_span_reports_include_all_rule_matches(
    spark, medium_dir, texts, query, kinds, plain_spans
):
    report = query(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in report) == sorted(texts) and any(
        row.spans for row in report
    )
    for row in report:
        spans = plain_spans(texts[row.doc_id])
        expected_entries = [":".join(map(str, span)) for span in spans]
        assert [row[f"n_{kind}"] for kind in kinds] == [
            sum(span[0] == kind for span in spans) for kind in kinds
        ]
        assert (
            row.base_sha256 == sha256(",".join(expected_entries).encode()).hexdigest()
        )
        assert [
            entry for entry in row.spans.split(",") if entry in expected_entries
        ] == expected_entries


def test_packed_pieces_match_reference_tokenizer(spark, medium_dir, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.PACKING_TOKENIZER))
    expected = []
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        pieces = [ids[start : start + 4096] for start in range(0, len(ids), 4096)]
        expected += [
            (doc_id, i, 4096 * i, len(piece), crc32(piece))
            for i, piece in enumerate(pieces)
        ]
    assert rows(
        queries.packed_pieces(spark, medium_dir).select(
            "doc_id", "piece", "start", "length", "ids_crc32"
        )
    ) == sort_rows(expected)


def test_target_similarity_scores_match_reference(spark, medium_dir, texts):
    target_ids = {
        doc_id
        for doc_id, is_good in rows(
            queries.load_training_quality_labels(spark, medium_dir)
        )
        if is_good
    }
    expected = test_lm_scoring.compute_expected_scores(
        list(texts.items()), lambda doc_id: doc_id in target_ids, ModelSettings()
    )
    result_df = queries.target_similarity_scores(spark, medium_dir).select(
        "doc_id", "n_tokens", "target_bits", "background_bits"
    )
    assert np.array(sorted(rows(result_df))) == pytest.approx(
        np.array(sorted(expected)), rel=1e-9
    )


def test_quality_by_site_matches_reference_posteriors(spark, medium_dir, texts):
    result_df = queries.quality_by_site(spark, medium_dir)
    assert sorted(row.doc_id for row in result_df.dropna().collect()) == sorted(texts)
    test_quality.assert_expected_posteriors(
        result_df, queries.load_training_quality_labels(spark, medium_dir)
    )


def test_chats_are_rotated_for_every_speaker(spark, medium_dir):
    turns = sorted(
        rows(
            read_table(spark, medium_dir, "conversations").select(
                "conv_id", "turn", "role", "text"
            )
        )
    )
    expected = {}
    for _, dialogue in groupby(turns, lambda turn: turn[0]):
        expected |= test_chat_rotation.compute_expected_examples(list(dialogue))
    assert (
        test_chat_rotation.reassemble_examples(queries.rotated_chats(spark, medium_dir))
        == expected
    )


def test_only_queries_modify_session_config(spark, small_dir):
    spark.conf.unset(BATCH_BYTES_SETTING)
    rule_statistics(read_table(spark, small_dir, "documents")).collect()
    assert spark.conf.get(BATCH_BYTES_SETTING, None) is None
    queries.load_format_labels(spark, small_dir)
    assert spark.conf.get(BATCH_BYTES_SETTING, None)


def test_embedding_components_match_brute_force_reference(spark, medium_dir):
    embeddings = rows(
        read_table(spark, medium_dir, "embeddings").select(
            "vec_id", "embedding", "label"
        )
    )
    assert rows(
        queries.embedding_components(spark, medium_dir)
    ) == test_embedding_dedup.compute_expected_components(embeddings)
