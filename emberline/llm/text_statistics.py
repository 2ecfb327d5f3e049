"""Surface-level text statistics used by the quality operators."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

from emberline.llm.words import (
    NON_ASCII,
    DIGITS,
    GOLDEN_GAMMA,
    LOWER_CASE,
    UPPER_CASE,
    TokenizedTexts,
    all_bytes_but,
    byte_class,
    hash_spans,
    lookup_indices,
    run_starts,
    run_sums,
)

REPEAT_WINDOW = 3
SHORT_WORD_BYTES = 3

_WHITE_SPACE = b" \t\n\v\f\r"
_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_CHARACTER_COUNTS = {
    "word_chars": byte_class(all_bytes_but(_WHITE_SPACE + _UTF8_CONTINUATION_BYTES)),
    "n_symbols": byte_class(b"#*$%&|<>"),
    "n_capitals": byte_class(UPPER_CASE),
    "n_punctuation": byte_class(
        all_bytes_but(_WHITE_SPACE + DIGITS + LOWER_CASE + UPPER_CASE + NON_ASCII)
    ),
}
_LETTER = np.frombuffer(byte_class(LOWER_CASE + UPPER_CASE + NON_ASCII), bool)

STATISTICS = (
    "n_words",
    *_CHARACTER_COUNTS,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_short_words",
    "n_plain_words",
)


def compute_text_statistics(tokens: TokenizedTexts) -> dict[str, np.ndarray]:
    """Compute `STATISTICS` for each text, with words delimited by ASCII whitespace.

    word_chars      code points in words
    n_symbols       characters in #*$%&|<>
    n_capitals      letters A-Z
    n_punctuation   ASCII characters other than letters, digits and whitespace
    n_lines         non-blank lines, split on line feeds
    n_dup_lines     non-blank lines that duplicate an earlier line
    n_repeat_words  words in a repeated trigram, including its first occurrence
    n_short_words   words of at most three bytes
    n_plain_words   words that begin and end with a letter
    """
    content = np.frombuffer(tokens.content, np.uint8)
    counts = {"n_words": tokens.counts.astype(np.int64)}
    counts |= {
        name: run_sums(tokens.marked(table), tokens.text_bounds)
        for name, table in _CHARACTER_COUNTS.items()
    }
    counts["n_lines"], counts["n_dup_lines"] = _count_lines(tokens, content)
    counts["n_repeat_words"] = run_sums(_in_repeated_window(tokens), tokens.bounds)
    counts["n_short_words"] = run_sums(
        tokens.ends - tokens.starts <= SHORT_WORD_BYTES, tokens.bounds
    )
    counts["n_plain_words"] = run_sums(
        _LETTER[content[tokens.starts]] & _LETTER[content[tokens.ends - 1]],
        tokens.bounds,
    )
    return counts


def normalize_counts(counts: Mapping[str, np.ndarray]) -> np.ndarray:
    """Convert counts to length-normalized ratios, with one row per text."""
    n_words, n_chars, n_lines = (
        np.maximum(counts[name], 1) for name in ("n_words", "word_chars", "n_lines")
    )
    return np.column_stack(
        [
            counts["word_chars"] / n_words,
            counts["n_symbols"] / n_words,
            counts["n_capitals"] / n_chars,
            counts["n_punctuation"] / n_chars,
            counts["n_dup_lines"] / n_lines,
            counts["n_repeat_words"] / n_words,
            counts["n_short_words"] / n_words,
            counts["n_plain_words"] / n_words,
        ]
    )


def _count_lines(
    tokens: TokenizedTexts, content: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    ends = np.flatnonzero(content == ord("\n"))
    starts = np.concatenate([[0], ends[:-1] + 1])
    has_words = np.searchsorted(tokens.starts, starts) < np.searchsorted(
        tokens.starts, ends
    )
    starts, ends = starts[has_words], ends[has_words]
    text_idx = np.searchsorted(tokens.text_bounds, starts, side="right") - 1
    _, first_indices = np.unique(
        hash_spans(tokens.content, starts, ends)
        + text_idx.astype(np.uint64) * GOLDEN_GAMMA,
        return_index=True,
    )
    n_lines = np.bincount(text_idx, minlength=len(tokens.counts))
    return n_lines, n_lines - np.bincount(
        text_idx[first_indices], minlength=len(tokens.counts)
    )


def _in_repeated_window(tokens: TokenizedTexts) -> np.ndarray:
    starts, hashes = tokens.shingles(REPEAT_WINDOW)
    shingle_keys = tokens.keyed_by_text(hashes, starts)
    sorted_keys = np.sort(shingle_keys)
    repeated_starts = starts[
        lookup_indices(shingle_keys, np.unique(sorted_keys[~run_starts(sorted_keys)]))
        >= 0
    ]
    covered = np.zeros(len(tokens), bool)
    for offset in range(REPEAT_WINDOW):
        covered[repeated_starts + offset] = True
    return covered
