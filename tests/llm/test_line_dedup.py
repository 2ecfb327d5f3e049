"""Test line deduplication against a brute-force search over runs of lines."""

from collections import Counter
from random import Random

import pytest

from emberline.llm import frames
from emberline.llm.line_dedup import LineDedupSettings, delete_repeated_runs
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    make_edge_case_rows,
    sort_rows,
    generate_text,
)
from tests.support import get_physical_plan, rows


def compute_expected_line_dedup(texts, settings, max_run_lines=50):
    seen, results = set(), []
    doc_frequencies = Counter(
        run
        for _, text in texts
        for run in {(line.strip(" \t\v\f\r"),) for line in text.split("\n")}
    )
    for doc_id, text in sorted(texts):
        lines = text.split("\n")
        nonblank_lines = [
            (i, content)
            for i, line in enumerate(lines)
            if (content := line.strip(" \t\v\f\r"))
        ]
        deleted = set()
        for start in range(len(nonblank_lines)):
            for end in range(
                start + 1, min(start + max_run_lines, len(nonblank_lines)) + 1
            ):
                line_indices, run = zip(*nonblank_lines[start:end])
                is_long = (
                    len(run) >= settings.min_lines
                    or sum(map(len, run)) >= settings.min_chars
                )
                if (
                    is_long
                    or settings.min_documents
                    and doc_frequencies[run] >= settings.min_documents
                ):
                    deleted |= set(line_indices) if run in seen else set()
                    seen.add(run)
        results.append(
            (
                doc_id,
                "\n".join(line for i, line in enumerate(lines) if i not in deleted),
            )
        )
    return sort_rows(results)


@pytest.mark.parametrize("min_documents", [None, 20])
@pytest.mark.parametrize("lengths", [(), (4, 40), (1, 100), (2, 10**6)])
def test_removes_duplicate_runs_and_keeps_first_occurrence(
    spark, lengths, min_documents
):
    settings = LineDedupSettings(*lengths, min_documents=min_documents)
    rng = Random(3)
    line_pool = [
        generate_text(rng, n_words, 99) for n_words in (1, 1, 2, 3, 5, 8, 60)
    ] + ["", "  "]
    generate_line = lambda: (
        rng.choice(line_pool) + rng.choice(("", "", " ", "\r"))
        if rng.random() < 0.85
        else generate_text(rng, 4)
    )
    texts = [
        (doc_id, "\n".join(generate_line() for _ in range(rng.randint(1, 14))))
        for doc_id in rng.sample(range(999), 80)
    ]
    result_df = delete_repeated_runs(documents(spark, texts), settings)
    assert (
        rows(result_df.select("doc_id", "text"))
        == compute_expected_line_dedup(texts, settings)
        != sort_rows(texts)
    )


def test_preserves_repeated_braces_in_source_code(spark):
    texts = [
        (doc_id, f"int f{doc_id}(void) {{\n    return {doc_id};\n}}")
        for doc_id in range(40)
    ]
    assert rows(
        delete_repeated_runs(documents(spark, texts)).select("doc_id", "text")
    ) == sort_rows(texts)


def test_min_documents_deduplicates_frequent_short_lines(spark):
    texts = [(doc_id, f"Share this\nown {doc_id}\nRead on") for doc_id in range(19)]
    # "Read on" reaches twenty occurrences, but appears in only nineteen distinct documents.
    texts += [texts[5], (19, "own 19\n Share this ")]
    expected = [
        (doc_id, text.replace("Share this\n", "") if doc_id else text)
        for doc_id, text in texts[:-1]
    ]
    result_df = delete_repeated_runs(
        documents(spark, texts), LineDedupSettings(min_documents=20)
    )
    assert rows(result_df.select("doc_id", "text")) == sort_rows(
        [*expected, (19, "own 19")]
    )


def test_detects_duplicate_run_whose_lines_first_appeared_separately(spark):
    texts = [
        (1, "a\n1\nb\n2\nc"),
        (2, "x\na\nb\nc"),
        (3, "y\na\n\nb\nc\nz"),
        (4, "a\nb"),
    ]
    result_df = delete_repeated_runs(documents(spark, texts), deleted_column="deleted")
    assert rows(
        result_df.where("size(deleted) > 0").select("doc_id", "text", "deleted")
    ) == [(3, "y\n\nz", [2, 4, 5])]


@pytest.mark.parametrize("broadcast_rows", [frames.BROADCAST_ROWS, -1])
def test_preserves_edge_case_rows_and_extra_columns(spark, broadcast_rows, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    texts = make_edge_case_rows()
    duplicates = [(9999, texts[7][1] + "\nend"), (None, texts[8][1])]
    docs_df = documents(spark, [*texts, *duplicates])
    result_df = delete_repeated_runs(docs_df)
    assert result_df.columns == docs_df.columns
    assert rows(result_df.select("doc_id", "text")) == sort_rows(
        [*texts, (9999, "end"), (None, "")]
    )
    assert rows(result_df.select(*CONFLICTING_COLUMN_NAMES).distinct()) == [
        tuple(f"own {name}" for name in CONFLICTING_COLUMN_NAMES)
    ]


def test_handles_empty_input(spark):
    assert delete_repeated_runs(documents(spark, [])).count() == 0


def test_physical_plans_contain_no_python_udfs(spark, monkeypatch):
    docs_df = documents(spark, [(1, "a")])
    plans, original_write = [], frames.write_and_read
    monkeypatch.setattr(
        frames,
        "write_and_read",
        lambda df, path: plans.append(get_physical_plan(df))
        or original_write(df, path),
    )
    plans.append(get_physical_plan(delete_repeated_runs(docs_df)))
    assert len(plans) > 1 and not any(
        keyword in "".join(plans) for keyword in ("Python", "Arrow", "Pandas")
    )
