"""Tests that each corpus pipeline stage removes exactly the records injected for it."""

from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from emberline.support.small_tables import create_small_table
from emberline.support.workspace import write_and_read
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    write_tables,
)
from tests.llm.test_words import compute_expected_statistics
from tests.support import rows


def write_data_folder(spark, folder, texts, labels=(), benchmark_items=()):
    return write_tables(
        spark,
        folder,
        documents=documents(spark, texts).withColumn(
            "n_chars", F.length("text").cast("long")
        ),
        labels=create_small_table(spark, labels, "doc_id long, quality int, toxic int"),
        benchmark=create_small_table(
            spark, benchmark_items, "item_id long, text string"
        ),
    )


def test_each_stage_removes_expected_documents(spark, tmp_path):
    rng = Random(1)
    clean = {doc_id: generate_text(rng, 300) for doc_id in range(60)}
    benchmark_text = generate_text(rng, 20)
    passage = generate_text(rng, 60, 99)
    single_line = generate_text(rng, 400, 999)
    # Inject corrupted, duplicated and benchmark-contaminated texts.
    low_quality = {
        doc_id: generate_text(rng, 300).replace(" ", "### ") for doc_id in range(60, 70)
    } | {70: "too short", 71: None}
    injected = {
        80: clean[0],
        81: f"{generate_text(rng, 99)}\n{passage}",
        82: f"{passage}\n{(unique_suffix := generate_text(rng, 99))}",
    }
    injected |= {
        83: single_line,
        84: f"{single_line} end",
        85: f"{generate_text(rng, 99)} {benchmark_text}",
    }
    injected[86] = f"{clean[1]}\nall that is left of a near copy"
    labels = [(doc_id, int(doc_id < 60), 0) for doc_id in range(0, 70, 2)]
    data_dir = write_data_folder(
        spark,
        tmp_path,
        (clean | low_quality | injected).items(),
        labels,
        [(1, benchmark_text)],
    )

    docs_df, removed_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        result_df = write_and_read(
            stage(spark, docs_df, data_dir), f"{tmp_path}/{name}"
        )
        removed_ids[name] = {row.doc_id for row in docs_df.collect()} - {
            row.doc_id for row in result_df.collect()
        }
        if name != "packing":
            assert result_df.dtypes == docs_df.dtypes
            docs_df = result_df
    assert list(removed_ids.values()) == [set(low_quality), {80, 86}, {84}, {85}, set()]
    expected_texts = clean | {81: injected[81], 82: unique_suffix, 83: single_line}
    assert sorted(rows(docs_df.select("doc_id", "text", "n_chars"))) == [
        (doc_id, text, len(text)) for doc_id, text in expected_texts.items()
    ]
    assert rows(corpus_pipeline.run(spark, data_dir)) == rows(result_df)


def passes_heuristic_filters(text):
    counts = compute_expected_statistics(text)
    return counts["n_words"] >= 50 and 2 * counts["n_repeat_words"] <= counts["n_words"]


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        (
            "quality_rules",
            lambda texts: [row for row in texts if passes_heuristic_filters(row[1])],
        ),
        ("line_dedup", list),
        ("jaccard_join", set),
        ("decontamination", list),
    ],
)
def test_filter_stages_handle_edge_cases(spark, tmp_path, name, kept):
    data_dir = write_data_folder(
        spark,
        tmp_path,
        make_edge_case_rows(),
        [(9020, 1, None), (None, 0, 0), (-5, None, 1)],
        [(None, None)],
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, data_dir)
    assert result_df.dtypes == docs_df.dtypes and rows(
        result_df.select("doc_id", "text")
    ) == sort_rows(kept(make_edge_case_rows()))


def test_packs_all_edge_case_rows_and_splits_only_long_documents(spark):
    pieces = corpus_pipeline.pack_sequences(
        spark, documents(spark, make_edge_case_rows()), ""
    ).collect()
    assert sort_rows(row.doc_id for row in pieces if row.piece == 0) == sort_rows(
        doc_id for doc_id, _ in make_edge_case_rows()
    )
    assert {row.doc_id for row in pieces if row.length == 1} == {
        None,
        9000,
        9001,
        9002,
        9021,
    }
    assert {row.doc_id for row in pieces if row.piece} == {9005, 9006, 9007}


def test_run_on_empty_input_cleans_up_stage_checkpoints(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, []))
    assert packed_df.count() == 0 and "sequence_id" in packed_df.columns
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("corpus-stages*"))
