"""Tests that the vectorized word tokenizer and text statistics match pure-Python references on arbitrary text."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from emberline.llm.text_statistics import compute_text_statistics
from emberline.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    encode_blobs,
    encode_deltas,
    lengths_to_bounds,
    split_batches,
    decode_blobs,
    decode_deltas,
)
from tests.llm.corpus import plain_words, spaced_words

TEXT = st.one_of(
    st.text(max_size=60),
    st.text("aB é#|\n\t\v\x00\x1c .", max_size=80),
    st.text("ab \n", max_size=80),
)
TEXTS = st.lists(st.one_of(st.none(), TEXT), max_size=6)


def compute_expected_statistics(text):
    words = spaced_words(text)
    lines = [line for line in (text or "").split("\n") if spaced_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                start + offset
                for start, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        ),
    }


@given(TEXTS)
def test_tokenization_matches_reference_regexes(texts):
    array = pa.array(["sliced away", *texts], pa.string())[1:]
    for words, tokenize in [
        (TokenizedTexts(array), spaced_words),
        (TokenizedTexts(array, ALPHANUMERIC, lower=True), plain_words),
    ]:
        expected = [word for text in texts for word in tokenize(text)]
        assert words.counts.tolist() == [len(tokenize(text)) for text in texts]
        assert words.strings(np.arange(len(words))).to_pylist() == expected
        assert (
            len(set(words.hashes))
            == len(set(expected))
            == len(set(zip(words.hashes, expected)))
        )


@given(TEXTS)
def test_text_statistics_match_reference(texts):
    counts = compute_text_statistics(TokenizedTexts(pa.array(texts, pa.string())))
    for i, text in enumerate(texts):
        assert {
            name: counts[name][i] for name in compute_expected_statistics(text)
        } == compute_expected_statistics(text)


def test_long_word_hashes_depend_on_all_bytes_and_their_order():
    words = [
        "a" * 8 + "b" * 8 + "c" * 8,
        "a" * 8 + "c" * 8 + "b" * 8,
        "a" * 5000,
        "a" * 4999 + "b",
        "a",
        "a\0",
    ]
    assert len(set(TokenizedTexts(pa.array([" ".join(words)])).hashes)) == len(words)


def test_split_batches_preserves_rows_and_order():
    batch = pa.record_batch(
        {"text": ["a" * 100, None, "b" * 5000, "", *["c" * 100] * 50]}
    )
    slices = list(split_batches([batch, batch.slice(0, 0)], size=1000))
    assert len(slices) > 5 and pa.Table.from_batches(slices).equals(
        pa.Table.from_batches([batch])
    )


def test_decode_blobs_handles_sliced_arrays():
    values, bounds = decode_blobs(
        encode_blobs(np.arange(10), np.array([0, 3, 3, 7, 10]))[1:3], np.int64
    )
    assert values.tolist() == [3, 4, 5, 6] and bounds.tolist() == [0, 0, 4]


@given(st.lists(st.lists(st.integers(0, 2**64 - 1)).map(sorted), max_size=5))
def test_sorted_hashes_round_trip_through_delta_encoding(sorted_runs):
    hashes = np.array(sum(sorted_runs, []), np.uint64)
    bounds = lengths_to_bounds([len(run) for run in sorted_runs])
    assert [
        array.tolist() for array in decode_deltas(encode_deltas(hashes, bounds))
    ] == [hashes.tolist(), bounds.tolist()]
