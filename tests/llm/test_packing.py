"""Tests that sequence packing preserves all tokens, respects the maximum length and needs little padding."""

import math
from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from emberline.llm import tokenization
from emberline.llm.packing import (
    SHARD_STRIDE,
    BestFitPacker,
    PackingSettings,
    pack_documents,
    pack_pieces,
    assemble_sequences,
)
from emberline.llm.tokenization import Encoder, tokenizer_path
from tests.llm.corpus import documents, make_edge_case_rows, sort_rows, generate_text
from tests.support import get_physical_plan, rows

WORDS_FILE = tokenizer_path("word_bpe_49k.json")
BYTES_FILE = tokenizer_path("byte_bpe_50k.json")


def compute_expected_best_fit(lengths, capacity, max_open):
    """Return the free capacity of each item's best-fit bin just before the item is placed."""
    open_capacities, selected_capacities = [], []
    for length in lengths:
        best_fit = min(
            (remaining for remaining in open_capacities if remaining >= length),
            default=None,
        )
        if best_fit is not None:
            open_capacities.remove(best_fit)
        selected_capacities.append(best_fit or capacity)
        open_capacities = sorted([*open_capacities, selected_capacities[-1] - length])[
            (selected_capacities[-1] == length) :
        ]
        open_capacities = open_capacities[-max_open:]
    return selected_capacities


@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 6))
def test_packer_selects_best_fit_bin_and_closes_fullest(lengths, max_open):
    packer = BestFitPacker(20, max_open)
    used_capacity = defaultdict(int)
    for length, free_capacity in zip(
        lengths, compute_expected_best_fit(lengths, 20, max_open)
    ):
        bin_id, offset = packer.place(length)
        assert offset == used_capacity[bin_id] == 20 - free_capacity
        used_capacity[bin_id] += length


@pytest.mark.parametrize("path", [WORDS_FILE, BYTES_FILE])
def test_encoder_matches_reference_tokenizer(path, monkeypatch):
    monkeypatch.setattr(tokenization, "CACHE_WORDS", 50)
    tokenizer = Tokenizer.from_file(path)
    encoder = Encoder(open(path, encoding="utf-8").read())
    rng = Random(4)
    fragments = [
        "It's",
        "'ll",
        " ",
        "\n",
        "\t",
        " ",
        "\x1c",
        "é",
        "́",
        "ΟΔΟΣ",
        "İ",
        "12",
        "<|endoftext|>",
        "?!",
        "\U0001f525",
        "ab",
    ]
    for _ in range(20):
        texts = [
            None,
            "",
            *("".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(10)),
        ]
        ids, bounds = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:end].tolist() for start, end in zip(bounds, bounds[1:])
        ] == expected


def test_documents_round_trip_through_packed_sequences(spark):
    rng = Random(5)
    settings = PackingSettings(max_tokens=256, open_sequences=8, waves=40)
    texts = [
        *make_edge_case_rows(),
        (1, "a " * 255),
        (2, "a " * 256),
        *((doc_id, generate_text(rng, rng.randint(1, 150))) for doc_id in range(3, 99)),
    ]
    pieces_df = pack_documents(documents(spark, texts), WORDS_FILE, settings)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces_df).collect()
    }
    pieces = pieces_df.collect()
    assert all(len(row.ids) == 4 * row.length <= 4 * 256 for row in sequences.values())
    assert all(
        sequences[row.sequence_id].ids[4 * row.offset : 4 * (row.offset + row.length)]
        == row.ids
        for row in pieces
    )

    tokenizer = Tokenizer.from_file(WORDS_FILE)
    expected = []
    for doc_id, text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [
            (doc_id, start // 256, start, ids[start : start + 256])
            for start in range(0, len(ids), 256)
        ]
    assert sort_rows(
        (row.doc_id, row.piece, row.start, np.frombuffer(row.ids, "<u4").tolist())
        for row in pieces
    ) == sort_rows(expected)


def test_packing_is_near_optimal_and_independent_of_partitioning(spark):
    rng = Random(6)
    texts = [
        (doc_id, "a " * int(min(rng.lognormvariate(6.5, 1), 20_000)))
        for doc_id in range(2000)
    ]
    single_partition_rows, multi_partition_rows = (
        rows(
            pack_documents(documents(spark, texts, n), WORDS_FILE).select(
                "doc_id", "piece", "length", "sequence_id", "offset"
            )
        )
        for n in (1, 5)
    )
    assert single_partition_rows == multi_partition_rows
    assert len({row[3] for row in single_partition_rows}) <= 1.005 * math.ceil(
        sum(row[2] for row in single_partition_rows) / 4096
    )


@pytest.mark.parametrize(
    "doc_id",
    ["id", "IF(id < 100000, 0, id)"],
    ids=["distinct rows", "one repeated row"],
)
def test_pairs_long_and_short_pieces_in_balanced_shards(spark, doc_id):
    columns = (
        f"{doc_id} AS doc_id",
        "0L AS digest",
        "0 AS piece",
        "IF(id < 100000, 2100L, 1900L) AS length",
    )
    sequence_lengths_df = (
        pack_pieces(spark.range(200_000).selectExpr(*columns))
        .groupBy("sequence_id")
        .sum("length")
    )
    shard_stats_df = sequence_lengths_df.groupBy(
        F.expr(f"sequence_id DIV {SHARD_STRIDE}")
    ).agg(F.count("*"), F.max("sum(length)"))
    _, counts, max_lengths = zip(*shard_stats_df.collect())
    assert (
        sum(counts) <= 102_000
        and max(counts) < 1.1 * min(counts)
        and max(max_lengths) <= 4096
    )


def test_packs_duplicate_rows_deterministically_without_sorting_token_ids(spark):
    texts = [(doc_id % 5, "a " * (30 + 20 * (doc_id % 5))) for doc_id in range(300)]
    settings = PackingSettings(max_tokens=256, open_sequences=16, waves=2)
    single_partition_df, multi_partition_df = (
        pack_documents(documents(spark, texts, n), WORDS_FILE, settings) for n in (1, 4)
    )
    assert rows(single_partition_df) == rows(multi_partition_df)
    (arrow_node,) = (
        line
        for line in get_physical_plan(single_partition_df).splitlines()
        if "MapInArrow" in line
    )
    assert (
        "ShuffledHashJoin" in get_physical_plan(single_partition_df)
        and "ids#" not in arrow_node
    )


def test_handles_empty_input(spark):
    assert (
        assemble_sequences(pack_documents(documents(spark, []), WORDS_FILE)).count()
        == 0
    )
